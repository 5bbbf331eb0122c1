"""Store a corpus as one sequence of token ids in Simple-8b files that tasks write and read in parallel.

A folder contains one `part-<n>.s8b` file per consecutive `doc_id` range and a Parquet `manifest`,
written last, with each file's start offset in the sequence. File layout (all numbers little-endian):

    blocks      `simple8b` blocks with a fixed number of ids; the last block may have fewer
    offsets     per block: byte offset, size and CRC-32
    documents   per document: id, a flag for whether the id is non-null, and token count
    trailer     block count, document count, ids per block, and magic bytes
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from farelane.llm import simple8b
from farelane.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    prepare_workers,
    slice_batches,
    sanitize_text,
)
from farelane.llm.encoders import Encoder
from farelane.llm.files import write_partitions
from farelane.sources.storage import Storage, resolve_filesystem
from farelane.workspace import get_task_count

BLOCK_IDS = 1 << 17
DOCS_PER_FILE = 100_000

_IDS_PER_READ = 1 << 21
_MAGIC_BYTES = b"S8BIDS01"
_TRAILER = struct.Struct("<QQQ8s")
_BLOCK_DTYPE = np.dtype([("offset", "<u8"), ("size", "<u4"), ("crc", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<u4")])


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int = 0,
    block_ids: int = BLOCK_IDS,
    docs_per_file: int = DOCS_PER_FILE,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and write the ids in `doc_id` order to an empty or new `folder`.

    Returns the manifest: `file`, `n_docs`, `n_tokens`, `n_bytes` and `start`. A null text produces only
    `end_id`. Null `doc_id`s sort first, and rows with a duplicate `doc_id` are all written, ordered by text.
    Other columns are ignored, and empty input produces an empty manifest.

    Each task sorts and writes one file of about `docs_per_file` documents, or fewer if needed to use all cores.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(
        stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]
    ) -> dict[str, int]:
        encoded = (
            (batch["doc_id"], broadcast_encoder.value.encode(batch["text"]))
            for batch in slice_batches(batches, "text")
        )
        lengths = _write_file(stream, encoded, end_id, block_ids)
        return {"n_docs": len(lengths), "n_tokens": int(lengths.sum())}

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    num_partitions = max(math.ceil(docs.count() / docs_per_file), get_task_count(spark))
    # Include a text prefix in the partition key to avoid skew from null or heavily duplicated ids.
    partitioned_df = texts_df.repartitionByRange(
        num_partitions, "doc_id", substring("text", 1, 32)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    files_df = write_partitions(
        sorted_df, folder, ".s8b", write_partition, "n_docs bigint, n_tokens bigint"
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    With `as_bytes`, `ids` is a binary value of little-endian unsigned 32-bit integers instead of an
    array. A corrupt file raises an error.
    """
    folder = Storage(spark, str(folder)).qualified(str(folder))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = resolve_filesystem(f"{folder}/{entry['file']}")
            with filesystem.open_input_file(path) as stream:
                yield from TokenFile(stream).documents(entry["start"], as_bytes)

    prepare_workers(spark)
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return (
        _read_manifest(spark, folder)
        .repartitionByRange(get_task_count(spark), "file")
        .mapInArrow(read_partition, schema)
    )


class TokenFile:
    """Random-access reader for a single token file, suitable for a training job's data loader."""

    def __init__(self, stream: pa.NativeFile):
        trailer_offset = stream.size() - _TRAILER.size
        trailer = stream.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC_BYTES):
            raise ValueError("This is not a whole token file")
        n_blocks, n_docs, self._block_ids, _ = _TRAILER.unpack(trailer)
        index_size = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_docs * _DOCUMENT_DTYPE.itemsize
        )
        index_bytes = stream.read_at(index_size, trailer_offset - index_size)
        self._stream = stream
        self._blocks = np.frombuffer(index_bytes, _BLOCK_DTYPE, n_blocks)
        self._documents = np.frombuffer(
            index_bytes, _DOCUMENT_DTYPE, offset=self._blocks.nbytes
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids in `[start, stop)`, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, self._block_ids)
        decoded = [np.empty(0, "<u4")]
        for offset, size, crc in self._blocks[
            first_block : -(-stop // self._block_ids)
        ].tolist():
            block = self._stream.read_at(size, offset)
            if zlib.crc32(block) != crc:
                raise ValueError(
                    f"The block at byte {offset} of a token file is damaged"
                )
            decoded.append(simple8b.decode_block(block))
        return np.concatenate(decoded)[offset_in_block : offset_in_block + stop - start]

    def documents(self, file_start: int, as_bytes: bool) -> Iterator[pa.RecordBatch]:
        """Yield this file's rows for `read_token_files` in batches of a few million token ids."""
        offsets = lengths_to_offsets(self._documents["length"])
        start = 0
        while start < len(self._documents):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + _IDS_PER_READ)),
                len(self._documents),
            )
            rows, batch_offsets = (
                self._documents[start:stop],
                offsets[start : stop + 1] - offsets[start],
            )
            ids = self.ids(offsets[start], offsets[stop]).view("<i4")
            values = (
                [chunk.tobytes() for chunk in np.split(ids, batch_offsets[1:-1])]
                if as_bytes
                else to_list_array(ids, batch_offsets)
            )
            doc_ids = pa.array(rows["doc_id"].copy(), mask=~rows["has_id"])
            doc_starts = file_start + offsets[start:stop]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": doc_starts,
                    "n_tokens": np.diff(batch_offsets),
                    "ids": values,
                }
            )
            start = stop


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def _write_file(
    stream: pa.NativeFile,
    encoded_batches: Iterable[tuple[pa.Array, pa.ListArray]],
    end_id: int,
    block_ids: int,
) -> np.ndarray:
    """Write batches of (document ids, token ids) to one file and return each document's token count."""
    block_index = []
    doc_batches = []
    pending_ids = np.empty(0, np.int32)

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), block_ids):
            block = simple8b.encode_block(ids[start : start + block_ids])
            block_index.append((stream.tell(), len(block), zlib.crc32(block)))
            stream.write(block)

    for doc_ids, tokens in encoded_batches:
        rows = np.zeros(len(tokens), _DOCUMENT_DTYPE)
        lengths = tokens.value_lengths().to_numpy()
        rows["doc_id"], rows["has_id"], rows["length"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
            lengths + 1,
        )
        doc_batches.append(rows)
        pending_ids = np.concatenate(
            [
                pending_ids,
                np.insert(tokens.flatten().to_numpy(), np.cumsum(lengths), end_id),
            ]
        )
        ready_ids, pending_ids = np.split(
            pending_ids, [len(pending_ids) - len(pending_ids) % block_ids]
        )
        write_blocks(ready_ids)
    write_blocks(pending_ids)
    doc_index = np.concatenate(doc_batches)
    stream.write(np.array(block_index, _BLOCK_DTYPE).tobytes() + doc_index.tobytes())
    stream.write(
        _TRAILER.pack(len(block_index), len(doc_index), block_ids, _MAGIC_BYTES)
    )
    return doc_index["length"]
