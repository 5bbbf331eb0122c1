"""Word shingle sets, pruned to the shingles that occur in more than one set.

Most shingles in a corpus occur only once and cannot contribute to an intersection. Finding the rest is
the only step of a similarity join that processes every shingle. Each slice of texts partitions its
hashes into buckets, packs them into one binary chunk per bucket, and gets the chunks back filtered to
the hashes that were received more than once. Each hash is shuffled with its set's index in the slice, so
it costs ten bytes no matter how many buckets the set is spread over.

A shingle that repeats within a slice is already known to be shared. It stays on its document rows and
each task emits it only once, so a common passage does not create a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from farelane.llm.batches import (
    lengths_to_offsets,
    find_words,
    hash_words,
    to_list_array,
    prepare_workers,
    splitmix64,
    slice_batches,
    get_utf8_buffer,
    sanitize_text,
)
from farelane.workspace import materialize

TEXT_BYTES_PER_BUCKET = 24 << 20

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Sentinel set index for a shingle shared by several sets within one slice.
_MULTIPLE_SETS = np.iinfo(np.uint16).max

_SHARED_SHINGLES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "shingles": pa.list_(pa.int64()),
    }
)

# A set marker maps a `digest` to its index in a slice (`place`) and the number of slices that emitted it (`senders`).
_SET_MARKER_SCHEMA = pa.schema({"place": pa.int32(), "senders": pa.int64()})

# A chunk packs hashes and their set indices (`places`). The reducer adds each hash's occurrence count (`arrivals`).
_PACKED_DTYPES = {"hashes": np.int64, "places": np.uint16, "arrivals": np.int32}

# Union schema for document, set marker and chunk rows. Columns that do not apply to a row's type are null.
_SHUFFLE_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        ("slice", pa.int64()),
        *_SHARED_SHINGLES_SCHEMA,
        *_SET_MARKER_SCHEMA,
        *((name, pa.binary()) for name in _PACKED_DTYPES),
    ]
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `shingle_size` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_size` words produces one shingle, and a text with no words produces none.
    """
    data, offsets = get_utf8_buffer(texts)
    words = find_words((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    padded = np.insert(
        hash_words(_LOWERCASE_TABLE[data], words),
        np.repeat(words.bounds[1:], shingle_size),
        0,
    )
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for position, multiplier in enumerate(
        splitmix64(np.arange(shingle_size, dtype=np.uint64)) | np.uint64(1)
    ):
        hashes += padded[position : position + len(hashes)] * multiplier
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    stops = starts + np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    return [
        _deduplicate_sorted(hashes[start:stop].view(np.int64))
        for start, stop in zip(starts, stops, strict=True)
    ]


def find_shared_shingles(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Materialize a 128-bit `digest` of each document's shingle set and the shingles it shares with other sets.

    The result has one row per document with `doc_id`, `digest` (null for an empty set) and `n_shingles`.
    A set may have one extra row, identified only by its digest. The `shingles` arrays of rows with the
    same digest may overlap; their union is the shingles that also occur in a different set.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes | int] = set()
        capped_batches = (
            batch[start : start + _MULTIPLE_SETS]
            for batch in batches
            for start in range(0, len(batch), _MULTIPLE_SETS)
        )
        for slice_id, doc_slice in enumerate(
            slice_batches(capped_batches, "text"), TaskContext.get().partitionId() << 32
        ):
            yield from _map_slice(
                slice_id,
                doc_slice["doc_id"],
                shingle_sets(doc_slice["text"], shingle_size),
                num_buckets,
                seen,
            )

    prepare_workers(spark)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    # Sort so that a retried task produces the same slices and emits the same chunks.
    mapped = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        map_partition, from_arrow_schema(_SHUFFLE_SCHEMA)
    )
    by_bucket = mapped.repartitionById(num_buckets, col("bucket")).groupBy("bucket")
    reduced = materialize(by_bucket.applyInArrow(_reduce_bucket, mapped.schema))
    by_slice = (
        reduced.where(col("slice").isNotNull())
        .repartition(num_buckets, "slice")
        .groupBy("slice")
    )
    merged = by_slice.applyInArrow(
        _merge_slice_results, from_arrow_schema(_SHARED_SHINGLES_SCHEMA)
    )
    return (
        reduced.where(col("n_shingles").isNotNull())
        .select(*_SHARED_SHINGLES_SCHEMA.names)
        .union(materialize(merged))
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    sorted_values = np.sort(values)
    return (
        pd.Index(
            _deduplicate_sorted(
                sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
            )
        ).get_indexer(values)
        >= 0
    )


def _build_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch from `columns`, filling the remaining fields of `schema` with nulls."""
    nulls = [None] * len(next(iter(columns.values())))
    return pa.record_batch(
        [pa.array(columns.get(field.name, nulls), field.type) for field in schema],
        schema=schema,
    )


def _pack_chunks(offsets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack each column into binary chunks, one per pair of consecutive `offsets`."""

    def to_binary_array(values: np.ndarray) -> pa.Array:
        byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
        )

    return {
        name: to_binary_array(np.ascontiguousarray(values, _PACKED_DTYPES[name]))
        for name, values in columns.items()
    }


def _unpack_chunks(table: pa.Table, column: str) -> np.ndarray:
    """Unpack and concatenate all binary chunks in `column`."""
    return np.frombuffer(
        b"".join(get_utf8_buffer(array)[0] for array in table[column].chunks),
        _PACKED_DTYPES[column],
    )


def _map_slice(
    slice_id: int,
    doc_ids: pa.Array,
    sets: list[np.ndarray],
    num_buckets: int,
    seen: set,
) -> Iterator[pa.RecordBatch]:
    """Yield a slice's document rows (with the shingles that repeat within the slice), set markers and chunks.

    Digests and repeated hashes already in `seen` are not emitted again. New ones are added to `seen` in place.
    """
    digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
    new_indices = sorted(
        {
            digest: index for index, digest in enumerate(digests) if digest not in seen
        }.values()
    )
    hashes = np.concatenate([sets[0][:0], *(sets[index] for index in new_indices)])
    set_indices = np.repeat(
        np.array(new_indices, np.uint16),
        np.array([len(sets[index]) for index in new_indices], int),
    )
    is_duplicate = _duplicate_mask(hashes)
    yield _build_batch(
        _SHUFFLE_SCHEMA,
        bucket=(xxhash.xxh32_intdigest(b"".join(digests)) + np.arange(len(sets)))
        % num_buckets,
        doc_id=doc_ids,
        digest=[
            digest if len(shingles) else None
            for digest, shingles in zip(digests, sets, strict=True)
        ],
        n_shingles=[len(shingles) for shingles in sets],
        shingles=to_list_array(
            hashes[is_duplicate],
            lengths_to_offsets(
                np.bincount(set_indices[is_duplicate], minlength=len(sets))
            ),
        ),
    )
    yield _build_batch(
        _SHUFFLE_SCHEMA,
        bucket=[int.from_bytes(digests[index]) % num_buckets for index in new_indices],
        slice=[slice_id] * len(new_indices),
        digest=[digests[index] for index in new_indices],
        place=new_indices,
    )
    shared_hashes = np.array(
        [
            value
            for value in _deduplicate_sorted(hashes[is_duplicate]).tolist()
            if value not in seen
        ],
        np.int64,
    )
    seen.update(digests, shared_hashes.tolist())
    hashes = np.concatenate([hashes[~is_duplicate], shared_hashes])
    set_indices = np.concatenate(
        [
            set_indices[~is_duplicate],
            np.full(len(shared_hashes), _MULTIPLE_SETS, np.uint16),
        ]
    )
    yield _partition_hashes(slice_id, hashes, set_indices, num_buckets)


def _partition_hashes(
    slice_id: int, hashes: np.ndarray, set_indices: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Partition a slice's hashes into buckets and return one chunk per non-empty bucket."""
    bucket = (((hashes >> 33) + (1 << 30)) * num_buckets >> 31).astype(
        np.min_scalar_type(-num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    offsets = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-2))
    packed = _pack_chunks(offsets, hashes=hashes[order], places=set_indices[order])
    return _build_batch(
        _SHUFFLE_SCHEMA,
        bucket=bucket[order[offsets[:-1]]],
        slice=np.full(len(offsets) - 1, slice_id),
        **packed,
    )


def _reduce_bucket(bucket: pa.Table) -> pa.Table:
    """Return a bucket's document rows, the first marker of each set, and its chunks filtered to duplicate hashes."""
    documents = bucket.filter(bucket["n_shingles"].is_valid()).cast(_SHUFFLE_SCHEMA)
    markers = (
        bucket.select(["digest", "slice", "place"])
        .drop_null()
        .to_pandas()
        .sort_values("slice")
    )
    markers["senders"] = markers.groupby("digest", sort=False)["slice"].transform(
        "size"
    )
    first_markers = _build_batch(_SHUFFLE_SCHEMA, **markers.drop_duplicates("digest"))
    return pa.Table.from_batches(
        [*documents.to_batches(), first_markers, _filter_duplicate_hashes(bucket)],
        _SHUFFLE_SCHEMA,
    )


def _filter_duplicate_hashes(bucket: pa.Table) -> pa.RecordBatch:
    """Keep only the hashes that occur more than once in the bucket, dropping any chunks left empty."""
    hashes = _unpack_chunks(bucket, "hashes")
    set_indices = _unpack_chunks(bucket, "places")
    duplicate_indices = np.flatnonzero(_duplicate_mask(hashes))
    codes = pd.factorize(hashes[duplicate_indices])[0]
    is_single_set = set_indices[duplicate_indices] != _MULTIPLE_SETS
    keep_indices = duplicate_indices[is_single_set]
    hash_counts = np.bincount(codes)[codes[is_single_set]]
    lengths = (
        pc.binary_length(bucket["hashes"]).fill_null(0).to_numpy() // hashes.itemsize
    )
    offsets = np.searchsorted(keep_indices, lengths_to_offsets(lengths))
    packed = _pack_chunks(
        offsets,
        hashes=hashes[keep_indices],
        places=set_indices[keep_indices],
        arrivals=hash_counts,
    )
    return _build_batch(
        _SHUFFLE_SCHEMA, slice=bucket["slice"].combine_chunks(), **packed
    ).filter(np.diff(offsets) > 0)


def _merge_slice_results(answers: pa.Table) -> pa.Table:
    """Collect the shared hashes of each set with a marker in this slice, ignoring matches with its exact duplicates."""
    hashes, set_indices, hash_counts = (
        _unpack_chunks(answers, column) for column in _PACKED_DTYPES
    )
    markers = (
        answers.select(["digest", *_SET_MARKER_SCHEMA.names])
        .drop_null()
        .sort_by("place")
    )
    set_counts = np.full(_MULTIPLE_SETS, np.iinfo(np.int32).max)
    set_counts[markers["place"].to_numpy()] = markers["senders"].to_numpy()
    shared_indices = np.flatnonzero(hash_counts > set_counts[set_indices])
    shared_indices = shared_indices[
        np.argsort(set_indices[shared_indices], kind="stable")
    ]
    offsets = np.searchsorted(
        set_indices[shared_indices],
        np.append(markers["place"].to_numpy(), _MULTIPLE_SETS),
    )
    sets = _build_batch(
        _SHARED_SHINGLES_SCHEMA,
        digest=markers["digest"].combine_chunks(),
        shingles=to_list_array(hashes[shared_indices], offsets),
    )
    return pa.table(sets.filter(np.diff(offsets) > 0))
