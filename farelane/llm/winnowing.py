"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

A rolling hash is computed for every n-gram of `gram` words. The minimum of each `window` consecutive
hashes (the rightmost on ties) is kept with its position. Two texts that share a passage of
`gram + window - 1` words are therefore guaranteed to share a fingerprint hash, wherever the passage
occurs, while a shared passage of fewer than `gram` words produces no match.

Everything uses per-row array expressions, so there is no shuffle and runtime is linear in text length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from farelane.functions.codes import as_column

GRAM_WORDS = 5
WINDOW_GRAMS = 6

# A word is a run of letters, combining marks and digits. Each kana or Chinese character counts as one word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]]+|[{_CJK_RANGES}]"


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS
) -> DataFrame:
    """Add a `fingerprint` column by applying `winnow` to each row's full `text`."""
    return docs.withColumn("fingerprint", winnow("text", gram, window))


def winnow(
    text: Column | str, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS
) -> Column:
    """Return a text's fingerprint: ordered structs of a zero-based word `position` and its n-gram's 64-bit `hash`.

    Case, punctuation and whitespace are ignored. A text shorter than one n-gram or window produces one
    entry. A text without words is treated as a single word, and a null or empty text produces no entries.
    """
    if gram < 1 or window < 1:
        raise ValueError("A gram and a window hold at least one item")
    text = as_column(text)

    def build_fingerprint(words: Column) -> Column:
        word_hashes = when(
            size(words) > 0, transform(words, lambda word: xxhash64(word))
        )
        gram_hashes = _let(
            word_hashes.otherwise(array(xxhash64(text))),
            lambda hashes: _rolling_hashes(hashes, gram),
        )
        return _let(gram_hashes, lambda hashes: select_minima(hashes, window))

    fingerprint = _let(
        regexp_extract_all(lower(text), lit(_WORD), 0), build_fingerprint
    )
    return when(text != "", fingerprint).otherwise(array())


def select_minima(hashes: Column, window: int) -> Column:
    """Return the distinct rightmost minima of all sliding windows over a non-empty array, as `position` and `hash`.

    A window's minimum is the smaller of the minima of two shorter windows that cover it, so the
    window size is built up by doubling.
    """

    def argmin(left: Column, right: Column) -> Column:
        return when(hashes[left] < hashes[right], left).otherwise(right)

    def widen_windows(positions: Column, step: Column) -> Column:
        # If the array is too short for this step, compare the first position with the last.
        num_windows = greatest(size(positions) - step, lit(1))
        return zip_with(
            F.slice(positions, 1, num_windows),
            F.slice(positions, -num_windows, num_windows),
            argmin,
        )

    steps = [
        min(1 << power, window - (1 << power))
        for power in range((window - 1).bit_length())
    ]
    initial_positions = sequence(lit(0), size(hashes) - 1).cast("array<int>")
    min_positions = aggregate(
        lit(steps).cast("array<int>"), initial_positions, widen_windows
    )
    return transform(
        array_distinct(min_positions),
        lambda pos: struct(pos.alias("position"), hashes[pos].alias("hash")),
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    first_hashes = as_column(first)["hash"]
    second_hashes = as_column(second)["hash"]
    jaccard = try_divide(
        size(array_intersect(first_hashes, second_hashes)),
        size(array_union(first_hashes, second_hashes)),
    )
    return coalesce(jaccard, when(size(first_hashes) + size(second_hashes) == 0, 1.0))


def shared_fingerprint_entries(first: Column | str, second: Column | str) -> Column:
    """Return the entries of `first` whose hash also occurs in `second`. Their positions locate the shared passages."""
    first_entries = as_column(first)
    # Array lookups are linear scans, so split the common hashes into buckets first.
    num_buckets = sqrt(size(first_entries)).cast("int") + 1

    def build_buckets(common_hashes: Column) -> Column:
        bucket_ids = sequence(lit(0), num_buckets - 1)
        return transform(
            bucket_ids,
            lambda bucket_id: F.filter(
                common_hashes, lambda value: pmod(value, num_buckets) == bucket_id
            ),
        )

    def filter_shared_entries(buckets: Column) -> Column:
        return F.filter(
            first_entries,
            lambda entry: array_contains(
                buckets[pmod(entry["hash"], num_buckets)], entry["hash"]
            ),
        )

    return _let(
        _let(
            array_intersect(first_entries["hash"], as_column(second)["hash"]),
            build_buckets,
        ),
        filter_shared_entries,
    )


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as space-separated `position:HASH` entries, with hashes in hexadecimal."""
    formatted_entries = transform(
        fingerprint,
        lambda entry: concat(entry["position"], lit(":"), F.hex(entry["hash"])),
    )
    return array_join(formatted_entries, " ")


def _rolling_hashes(word_hashes: Column, gram: int) -> Column:
    """Compute the cyclic polynomial hash (Cohen, 1997) of every `gram` consecutive word hashes, or of all if fewer.

    Each update rotates the hash left by one bit and XORs in the next word's hash. Spark SQL has no
    prefix scan over arrays, so each step updates the hashes at all positions at once.
    """
    num_grams = greatest(size(word_hashes) - gram + 1, lit(1))

    def update_hash(acc: Column, word_hash: Column) -> Column:
        return (
            shiftleft(acc, 1)
            .bitwiseOR(shiftrightunsigned(acc, 63))
            .bitwiseXOR(word_hash)
        )

    slice_starts = F.slice(
        sequence(lit(1), least(lit(gram), size(word_hashes))), 2, gram
    )
    initial_hashes = F.slice(word_hashes, 1, num_grams).cast("array<bigint>")
    return aggregate(
        slice_starts,
        initial_hashes,
        lambda acc, start: zip_with(
            acc, F.slice(word_hashes, start, num_grams), update_hash
        ),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inlined in a lambda, it would be re-evaluated for every element."""
    return transform(array(value), func)[0]
