"""Write one file per partition in any format, safely under task retries and speculative execution."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from farelane.llm.batches import prepare_workers
from farelane.sources.storage import Storage, resolve_filesystem
from farelane.workspace import materialize

PartitionWriter = Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], dict[str, int]]


def write_partitions(
    df: DataFrame, folder: str, suffix: str, writer: PartitionWriter, stats_schema: str
) -> DataFrame:
    """Write each non-empty partition to `part-<n><suffix>` using `writer`. `folder` must be empty or new.

    Returns a manifest with each `file`, its `n_bytes`, and the `stats_schema` columns reported by `writer`.
    Every task attempt writes to its own staging file. Files from the attempts Spark accepted are renamed
    only after all tasks succeed, so a job that fails while writing leaves no output files.
    """
    storage = Storage(df.sparkSession, str(folder))
    folder = storage.qualified(str(folder))
    storage.require_empty(folder)

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            name = f"part-{TaskContext.get().partitionId():08d}{suffix}"
            staging_uri = f"{staging_dir}/{uuid.uuid4().hex}"
            filesystem, path = resolve_filesystem(staging_uri)
            with filesystem.open_output_stream(path, buffer_size=1 << 20) as stream:
                stats = writer(stream, chain([first_batch], batches))
                entry = {
                    "draft": staging_uri,
                    "file": name,
                    "n_bytes": stream.tell(),
                } | stats
            yield pa.RecordBatch.from_pylist([entry])

    prepare_workers(df.sparkSession)
    with storage.temporary_folder(folder, "_drafts") as staging_dir:
        manifest = materialize(
            df.mapInArrow(
                stage_partition,
                f"draft string, file string, n_bytes bigint, {stats_schema}",
            )
        )
        for entry in manifest.select("draft", "file").coalesce(1).toLocalIterator():
            storage.move(entry.draft, f"{folder}/{entry.file}")
    return manifest.drop("draft")
