"""Batch and streaming data source for a directory of submitted workbooks.

Spark's built-in file sources skip empty files and names that start with `_` or `.`. Companies that
submit such workbooks must be notified, so this source does its own file listing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, timestamp_millis
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from farelane.sources.storage import Storage, resolve_filesystem
from farelane.workspace import ship_package, get_task_count

_FILE_ARROW_SCHEMA = pyarrow.schema(
    {
        "archivo": pyarrow.string(),
        "saved": pyarrow.int64(),
        "contenido": pyarrow.binary(),
    }
)


def read_workbook_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read one row per .xlsx file at or under `path`, or stream the files as they are added or modified.

    `archivo` is the path relative to `path`. `carpeta` is its top-level directory, which identifies the submitter.
    """
    ship_package(spark)
    spark.dataSource.register(_WorkbookDataSource)
    reader = (spark.readStream if streaming else spark.read).format(
        _WorkbookDataSource.name()
    )
    files_df = reader.option("tasks", get_task_count(spark)).load(
        Storage(spark, str(path)).qualified(str(path))
    )
    return files_df.select(
        "archivo",
        regexp_extract("archivo", "^([^/]*)/", 1).alias("carpeta"),
        timestamp_millis("saved").cast("timestamp_ntz").alias("modificado"),
        "contenido",
    )


class _WorkbookDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "submitted_workbooks"

    def schema(self) -> StructType:
        return from_arrow_schema(_FILE_ARROW_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _WorkbookBatchReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _WorkbookStreamReader(self.options)


class _WorkbookReaderBase:
    def __init__(self, options: dict[str, str]):
        self._root = options["path"]
        self._tasks = int(options["tasks"])

    def read(self, partition: InputPartition) -> Iterator[pyarrow.RecordBatch]:
        """Yield one record batch per file. With plain rows, Spark would buffer 10,000 regardless of their size."""
        fs, root = resolve_filesystem(self._root)
        for path, mtime_ms, _ in partition.value:
            name = (
                path.rpartition("/")[2]
                if path == root
                else path.removeprefix(f"{root}/")
            )
            try:
                with fs.open_input_file(path) as stream:
                    content = stream.read()
            except (FileNotFoundError, PermissionError):
                content = None
            yield pyarrow.record_batch(
                [[name], [mtime_ms], [content]], schema=_FILE_ARROW_SCHEMA
            )

    def _listing(self) -> dict[str, tuple[str, int, int]]:
        """Return each workbook's path, modification time and size, keyed by a short hash of all three."""
        fs, root = resolve_filesystem(self._root)
        root_info = fs.get_file_info(root)
        infos = (
            [root_info]
            if root_info.is_file
            else fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
        )
        files = (
            (f.path, f.mtime_ns // 10**6, f.size)
            for f in infos
            if f.is_file and f.path.lower().endswith(".xlsx")
        )
        return {
            hashlib.blake2b(repr(file).encode(), digest_size=8).hexdigest(): file
            for file in sorted(files)
        }

    def _dealt(self, files: list[tuple[str, int, int]]) -> list[InputPartition]:
        return [
            InputPartition(files[task :: self._tasks])
            for task in range(min(self._tasks, len(files) or 1))
        ]


class _WorkbookBatchReader(_WorkbookReaderBase, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self._dealt(list(self._listing().values()))


class _WorkbookStreamReader(_WorkbookReaderBase, DataSourceStreamReader):
    """Uses the directory's file listing as the offset, so new files with old modification times are still read."""

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": list(self._listing())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        new_keys = set(end["files"]).difference(start["files"])
        return self._dealt(
            [file for key, file in self._listing().items() if key in new_keys]
        )
