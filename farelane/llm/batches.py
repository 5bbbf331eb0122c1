"""Helpers for running vectorized code over text columns in Arrow batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.functions.codes import unique_column_name
from farelane.workspace import ship_package

# Intermediate arrays use roughly 20x the memory of the input text.
SLICE_SIZE = 3 << 20

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size for text, unless already configured.

    Each batch is copied several times off-heap, and Spark's default limit is tuned for narrow rows.
    """
    ship_package(spark)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(SLICE_SIZE * 7 // 8))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(coalesce(column, lit("")))


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to slices of `input_cols` in an Arrow UDF.

    The first input must be a string or array column and determines the slice size. Other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches), 0):
            results = zip(func(*batch.columns), fields, strict=True)
            yield pa.StructArray.from_arrays(
                [pa.array(values, field.type) for values, field in results],
                fields=fields,
            )

    prepare_workers(df.sparkSession)
    temp_col = unique_column_name(df, "computed")
    # Mark as nondeterministic so filters on the output are not pushed below this projection, re-evaluating the UDF.
    result = compute_udf.asNondeterministic()(struct(*input_cols))
    return (
        df.withColumn(temp_col, result)
        .withColumns({field: col(temp_col)[field] for field in output_schema.names})
        .drop(temp_col)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int
) -> Iterator[pa.RecordBatch]:
    """Split batches so `column` has at most `SLICE_SIZE` bytes or elements. Oversized rows get their own slice."""
    for batch in batches:
        offsets = get_offsets(batch.column(column))
        start = 0
        while start < len(batch):
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + SLICE_SIZE, "right")) - 1,
                start + 1,
            )
            yield batch[start:stop]
            start = stop
        # Arrow's memory pool would otherwise retain freed memory that NumPy and later tasks cannot use.
        pa.default_memory_pool().release_unused()


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the array's buffer, followed by the final end offset."""
    dtype = values.type
    is_large = (
        pa.types.is_large_string(dtype)
        or pa.types.is_large_binary(dtype)
        or pa.types.is_large_list(dtype)
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets of the texts within it."""
    offsets = get_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts. The words of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def find_words(word_mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the maximal runs of bytes set in `word_mask`, splitting at the text boundaries in `offsets`."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(word_mask & ~continues_word[1:])
    return WordSpans(
        starts, inclusive_ends - starts + 1, np.searchsorted(starts, offsets)
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function (Steele, Lea and Flood, 2014)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word over all of its bytes."""
    chunks = uint64_windows(data)
    hashes = splitmix64(
        chunks[words.starts] & LOW_BYTE_MASKS[np.minimum(words.lengths, 8)]
    )
    long_word_ids = np.flatnonzero(words.lengths > 8)
    tail_counts = (words.lengths[long_word_ids] - 1) // 8
    word_ids = np.repeat(long_word_ids, tail_counts)
    tail_starts = lengths_to_offsets(tail_counts)[:-1]
    byte_offsets = 8 * (
        np.arange(len(word_ids)) - np.repeat(tail_starts, tail_counts) + 1
    )
    tail_chunks = (
        chunks[words.starts[word_ids] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(words.lengths[word_ids] - byte_offsets, 8)]
    )
    hashes[long_word_ids] += np.add.reduceat(
        splitmix64(tail_chunks ^ splitmix64(byte_offsets.view(np.uint64))), tail_starts
    )
    return splitmix64(hashes + words.lengths.view(np.uint64))
