import random

import pytest
import regex
import xxhash
from pyspark.sql.functions import lit

from farelane.llm import winnowing
from tests.llm.corpus import assert_columns_preserved, documents, prose
from tests.support.frames import make_df


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def reference_winnow(text, gram=winnowing.GRAM_WORDS, window=winnowing.WINDOW_GRAMS):
    """Compute a fingerprint with the published winnowing algorithm: a rolling hash and a scan of every window."""
    words = regex.findall(
        r"[\p{Han}\p{Hiragana}]|[\p{L}\p{M}\p{N}]+", (text or "").lower()
    ) or [text] * bool(text)
    word_hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    rolling = 0
    hashes = []
    for pos, word_hash in enumerate(word_hashes):
        rolling = (
            rotate_left(rolling, 1)
            ^ word_hash
            ^ (rotate_left(word_hashes[pos - gram], gram) if pos >= gram else 0)
        )
        if pos + 1 >= min(gram, len(word_hashes)):
            hashes.append(rolling - 2**64 * (rolling >> 63))
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window, 0) + 1)
    )
    selected = {
        min(reversed(positions), key=hashes.__getitem__)
        for positions in windows
        if positions
    }
    return [(pos, hashes[pos]) for pos in sorted(selected)]


def test_select_minima_matches_published_example(spark):
    hashes = lit([77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98])
    minima = spark.range(1).select(winnowing.select_minima(hashes, 4)).first()[0]
    assert minima == [(3, 17), (6, 17), (8, 8), (11, 39), (15, 17)]


@pytest.mark.parametrize(("gram", "window"), [(5, 6), (1, 1), (2, 8), (3, 11)])
def test_fingerprints_match_rolling_hash_reference(spark, gram, window):
    text_with_ties = " ".join(random.Random(1).choices("ab", k=200))
    texts = [
        *(prose(num_words, num_words) for num_words in range(25)),
        "a " * 30,
        text_with_ties,
    ]
    for row in winnowing.fingerprint_documents(
        documents(spark, texts), gram, window
    ).collect():
        assert row.fingerprint == reference_winnow(row.text, gram, window)


def test_detects_passages_at_guarantee_threshold_but_not_below_noise_threshold(spark):
    def make_pair(n, length):
        passage = [f"p{n}x{i}" for i in range(length)]
        first, second = ([f"{side}{n}x{i}" for i in range(40)] for side in "ab")
        return (
            n,
            length,
            " ".join(first[:n] + passage + first[n:]),
            " ".join(second[:7] + passage + second[7:]),
        )

    guarantee_threshold = winnowing.GRAM_WORDS + winnowing.WINDOW_GRAMS - 1
    rows = [
        make_pair(n, length)
        for n in range(41)
        for length in (guarantee_threshold, winnowing.GRAM_WORDS - 1)
    ]
    shared_positions = winnowing.shared_fingerprint_entries(
        winnowing.winnow("a"), winnowing.winnow("b")
    )["position"]
    pairs_df = make_df(spark, "n int, size int, a string, b string", rows)
    for n, length, positions in pairs_df.select(
        "n", "size", shared_positions
    ).collect():
        assert bool(positions) == (length == guarantee_threshold)
        assert all(n <= pos <= n + length - winnowing.GRAM_WORDS for pos in positions)


def test_similarity_reflects_text_overlap(spark):
    first, second, third = (prose(seed, 2_000) for seed in range(3))
    rows = [
        (first, first.upper().replace(" ", " , ")),
        (f"{first} {second}", f"{first} {third}"),
        (first, second),
    ]
    pairs_df = make_df(
        spark, "a string, b string", [*rows, (None, ""), ("", "word"), ("...", "!!!")]
    )
    similarities = [
        row[0]
        for row in pairs_df.select(
            winnowing.fingerprint_similarity(*map(winnowing.winnow, "ab"))
        ).collect()
    ]
    assert similarities == [1, pytest.approx(1 / 3, abs=0.03), 0, 1, 0, 0]


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffle(odd, empty, capsys):
    result_df = winnowing.fingerprint_documents(odd)
    for text, fingerprint, formatted in result_df.select(
        "text", "fingerprint", winnowing.format_fingerprint("fingerprint")
    ).collect():
        assert fingerprint == reference_winnow(text)
        assert formatted.split() == [
            f"{pos}:{value % 2**64:X}" for pos, value in fingerprint
        ]
    assert_columns_preserved(result_df, "fingerprint")
    assert winnowing.fingerprint_documents(empty).collect() == []
    result_df.explain()
    assert not regex.search("Python|Exchange", capsys.readouterr().out)
