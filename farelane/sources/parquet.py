"""Plain Parquet tables with staged, recoverable commits.

A table is an ordinary directory of Parquet files that any tool can read and may have written.
Overwriting it in place loses the table if the job fails midway, and is not possible while the job is
reading from it. Data is therefore staged first and only moved into place once the write is complete:

    <path>/[<partition>=<value>/]part-*.parquet    current data
    <path>/_staged/<number>-<id>/                  staged, uncommitted data
    <path>/_changes/<number>.json                  commit log entry, written before any files are moved
    <path>/_replaced/<number>/                     files replaced by a commit; one such directory is the backup

Other readers ignore names that start with `_`. An interrupted commit is completed by the next run.
Data from earlier runs is never deleted; `unused_folders` lists what a retention job may remove. Only
one writer per table is supported at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, IntegralType, StructType

from farelane.functions.codes import as_column
from farelane.sources.errors import (
    MissingBackupError,
    MissingTableError,
    IncompleteCommitError,
)
from farelane.sources.storage import Storage
from farelane.workspace import materialize

log = logging.getLogger(__name__)

# Compact a partition once appends leave it with more than MAX_SMALL_FILES files under SMALL_FILE_BYTES.
MAX_SMALL_FILES = 16
SMALL_FILE_BYTES = 16 << 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Transaction logs and metadata files in which other tools track a directory's data files.
_METADATA_NAMES = ("_delta_log", "_spark_metadata", "_metadata", "_common_metadata")


class Load(NamedTuple):
    """Identifies a batch of rows from a source. Each source's batches are applied in `number` order."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """A table version: its `folder` relative to the table path, its schema and the last load applied per source."""

    number: int
    folder: str
    schema: dict
    partition_by: str | None
    loads: dict[str, int] = field(default_factory=dict)

    @property
    def shape(self) -> tuple[dict[str, str], str | None]:
        return {
            c.name: c.dataType.simpleString() for c in StructType.fromJson(self.schema)
        }, self.partition_by


@dataclass(frozen=True)
class _PendingCommit:
    """A commit log entry that replaces the `outgoing` files and partitions with those in `live.folder`."""

    number: int = 0
    live: Version | None = None
    backup: Version | None = None
    outgoing: list[str] = field(default_factory=list)


class ParquetTable:
    """Writer-side handle to the table at `path`, optionally partitioned by one date or integer column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self._storage = Storage(spark, self.path)
        self._known = _PendingCommit()

    def __str__(self) -> str:
        return self.path

    def sibling(self, suffix: str) -> ParquetTable:
        """Return the unpartitioned table at `<path>_<suffix>`."""
        return ParquetTable(self.spark, f"{self.path}_{suffix}")

    def exists(self) -> bool:
        return self._latest().number > 0 or bool(self._entries(self.path))

    def is_managed(self) -> bool:
        """Return whether this library has ever started a write to this path."""
        return self._storage.exists(f"{self.path}/_staged")

    def divided_by(self) -> str | None:
        """Return the partition column recorded in the latest commit, if any."""
        live = self._latest().live
        return live and live.partition_by

    def has_backup(self) -> bool:
        return self._latest().backup is not None

    def includes(self, load: Load) -> bool:
        """Return whether `load` has already been applied."""
        live = self._settled().live
        return live is not None and live.loads.get(load.source, -1) >= load.number

    def require_settled(self) -> None:
        """Raise if a commit is in progress or was interrupted. Intended for readers, which must not move files."""
        if self._is_unfinished(self._latest()):
            raise IncompleteCommitError(
                f"{self} is in the middle of a change; wait, or rerun the job that writes it"
            )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Consume the result before its files are replaced."""
        if (live := self._current()) is None:
            raise MissingTableError(f"{self} holds no table")
        return self._read(
            live, self.path, self._entries(self.path, live.partition_by, partitions)
        )

    def read_backup(self) -> DataFrame:
        return self.read_version(self._backup())

    def read_version(self, version: Version) -> DataFrame:
        """Read a staged or backup version."""
        folder = f"{self.path}/{version.folder}"
        return self._read(version, folder, self._entries(folder))

    def stage(self, df: DataFrame, arranged: bool = False) -> Version:
        """Write `df` to a staging directory hidden from readers. It can only be published by the next commit.

        Set `arranged` to skip the shuffle when each partition's rows are already clustered in a few tasks.
        """
        number = self._settled().number + 1
        if number == 1 and (
            found := [
                n for n in _METADATA_NAMES if self._storage.exists(f"{self.path}/{n}")
            ]
        ):
            raise ValueError(
                f"{self} cannot be taken over: its readers follow {found[0]}, and would miss the change"
            )
        folder = f"_staged/{number:010d}-{uuid.uuid4().hex}"
        if self.partition_by is None:
            writer = df.write
        elif isinstance(df.schema[self.partition_by].dataType, DateType | IntegralType):
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            writer = (
                df if arranged else df.hint("rebalance", self.partition_by)
            ).write.partitionBy(self.partition_by)
        else:
            raise TypeError(f"{self} can only be divided by a date or an integer")
        writer.parquet(f"{self.path}/{folder}")
        return Version(number, folder, df.schema.jsonValue(), self.partition_by)

    def stage_dated(self, df: DataFrame) -> tuple[Version, DataFrame]:
        """Stage rows with a non-null partition value and return the rest separately, in one pass over `df`."""
        staged = self.stage(df)
        folder = f"{self.path}/{staged.folder}"
        null_partitions = self._entries(folder, self.partition_by, [None])
        null_partition_df = materialize(self._read(staged, folder, null_partitions))
        for partition in null_partitions:
            for name in self._storage.names(f"{folder}/{partition}"):
                self._storage.remove_file(f"{folder}/{partition}/{name}")
            self._storage.remove_emptied(f"{folder}/{partition}")
        return staged, null_partition_df

    def promote(self, staged: Version) -> None:
        """Commit a staged version and keep the data it replaces as the backup."""
        old = self._current()
        self._commit(
            staged,
            old and replace(old, folder=_get_replaced_folder(staged.number)),
            self._entries(self.path),
        )

    def publish(self, df: DataFrame) -> None:
        """Overwrite the data and schema, keeping the previous version as the backup."""
        self.promote(self.stage(df))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the data and schema, leaving any existing backup unchanged."""
        self._commit(self.stage(df), self._latest().backup, self._entries(self.path))

    def update(
        self,
        data: DataFrame | Version,
        replacing: Collection[object] | None,
        load: Load | None = None,
    ) -> None:
        """Drop the partitions in `replacing` (all if None), add `data` and record `load` in a single commit."""
        new = data if isinstance(data, Version) else self.stage(data)
        old = self._current() or new
        dropped = self._entries(self.path, old.partition_by, replacing)
        retained = set(self._entries(self.path)).difference(dropped)
        if retained and old.shape != new.shape:
            raise ValueError(
                f"The new rows do not have the columns and partitions of {self}"
            )
        appended_partitions = retained.intersection(
            self._entries(f"{self.path}/{new.folder}")
        )
        loads = old.loads | ({load.source: load.number} if load else {})
        self._commit(replace(new, loads=loads), self._latest().backup, dropped)
        if retained:
            self.compact(partitions=appended_partitions)

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append `df`, or do nothing if `load` has already been applied."""
        if load is None or not self.includes(load):
            self.update(df, replacing=(), load=load)

    def compact(
        self, max_files: int = MAX_SMALL_FILES, partitions: Iterable[str] | None = None
    ) -> None:
        """Compact the given partition directories (all by default) that have more than `max_files` small files."""
        live, small_files = self._current(), []
        partition_dirs = self._entries(self.path) if partitions is None else partitions
        for prefix in (
            [f"{name}/" for name in partition_dirs]
            if live and live.partition_by
            else [""]
        ):
            files = [prefix + name for name in self._entries(f"{self.path}/{prefix}")]
            if len(files) > max_files:
                files = [
                    name
                    for name in files
                    if self._storage.size(f"{self.path}/{name}") < SMALL_FILE_BYTES
                ]
                small_files += files if len(files) > max_files else []
        if small_files:
            df = self._read(live, self.path, small_files).hint("rebalance")
            compacted = ParquetTable(self.spark, self.path, live.partition_by).stage(df)
            self._commit(
                replace(compacted, loads=live.loads), self._latest().backup, small_files
            )

    def restore(self) -> None:
        """Roll the table back to its backup. Raises `MissingBackupError` if there is none."""
        self._record(
            _PendingCommit(
                self._latest().number + 1,
                self._backup(),
                None,
                self._entries(self.path),
            )
        )

    def recover(self) -> None:
        """Complete any commit logged by an interrupted run and discard its uncommitted staged data.

        Claiming that run's commit number also fences it off, so it cannot publish if it resumes.
        """
        latest = self._settled()
        next_prefix = f"{latest.number + 1:010d}"
        uncommitted = [
            name
            for name in self._storage.names(f"{self.path}/_staged")
            if name.startswith(next_prefix)
        ]
        if uncommitted and (live := self._current()):
            log.warning(
                "Discarding unfinished writes of %s: %s", self, ", ".join(uncommitted)
            )
            self._record(
                _PendingCommit(
                    latest.number + 1,
                    replace(live, folder="_staged/nothing"),
                    latest.backup,
                )
            )

    def partitions_in(self, df: DataFrame) -> dict[str | None, int] | None:
        """Return the row count per partition value in `df`, or None if the table is unpartitioned."""
        if self.partition_by is None:
            return None
        counts_df = df.groupBy(col(self.partition_by).alias("value")).count()
        return dict(counts_df.select(col("value").cast("string"), "count").collect())

    def unused_folders(self) -> list[str]:
        """List directories of replaced or discarded data that neither the table nor its backup references."""
        self.require_settled()
        latest = self._latest()
        list_dir = self._storage.names
        folders = (
            f"{kind}/{name}"
            for kind in ("_replaced", "_staged")
            for name in list_dir(f"{self.path}/{kind}")
        )
        stale = (
            folder
            for folder in folders
            if folder.partition("/")[2] < f"{latest.number + 1:010d}"
        )
        unused = (
            f"{self.path}/{folder}"
            for folder in stale
            if not latest.backup or folder != latest.backup.folder
        )
        return [folder for folder in unused if list_dir(folder)]

    def _entries(
        self,
        folder: str,
        column: str | None = None,
        values: Iterable[object] | None = None,
    ) -> list[str]:
        """List the Parquet files and partition directories in `folder`, or only the partitions matching `values`."""
        names = self._storage.names(folder)
        if values is not None:
            partition_dirs = {
                f"{column}={_NULL_PARTITION if value is None else value}"
                for value in values
            }
            return [name for name in names if name in partition_dirs]
        is_parquet = self._storage.is_parquet_file
        return [
            name
            for name in names
            if "=" in name
            or name.endswith(".parquet")
            or is_parquet(f"{folder}/{name}")
        ]

    def _read(self, version: Version, folder: str, entries: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema)
        paths = [f"{folder}/{name}" for name in entries]
        if entries and entries == self._storage.names(folder):
            paths = [folder]
        elif entries:
            reader = reader.option("basePath", folder)
        return reader.parquet(*paths).select(*map(as_column, schema.names))

    def _current(self) -> Version | None:
        """Return the current version, inferring the schema and partitioning if another tool wrote the data."""
        live = self._settled().live
        if live is not None or not (entries := self._entries(self.path)):
            return live
        column, separator, _ = entries[0].partition("=")
        first = f"{self.path}/{entries[0]}"
        sample_df = self.spark.read.parquet(
            first if not separator and self._storage.exists(first) else self.path
        )
        return Version(
            0, "", sample_df.schema.jsonValue(), column if separator else None
        )

    def _backup(self) -> Version:
        if (backup := self._settled().backup) is None:
            raise MissingBackupError(f"{self} has no backup")
        return backup

    def _note(self, number: int, extension: str = "json") -> str:
        return f"{self.path}/_changes/{number:010d}.{extension}"

    def _latest(self) -> _PendingCommit:
        """Return the latest commit, using exponential search from the cached one to avoid listing the log."""
        number, step = self._known.number, 1
        while step:
            found = self._storage.exists(self._note(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        if number != self._known.number:
            record = json.loads(self._storage.read_text(self._note(number)))
            versions = {
                key: record[key] and Version(**record[key])
                for key in ("live", "backup")
            }
            self._known = _PendingCommit(**record | versions)
        return self._known

    def _is_unfinished(self, commit: _PendingCommit) -> bool:
        return commit.number > 0 and not self._storage.exists(
            self._note(commit.number, "done")
        )

    def _settled(self) -> _PendingCommit:
        if self._is_unfinished(commit := self._latest()):
            self._carry_out(commit)
        return commit

    def _commit(
        self, staged: Version, backup: Version | None, replaced_entries: list[str]
    ) -> None:
        self._record(_PendingCommit(staged.number, staged, backup, replaced_entries))
        self._storage.remove_emptied(f"{self.path}/{staged.folder}")

    def _record(self, commit: _PendingCommit) -> None:
        """Log a commit and apply it. Raises `FileExistsError` if another writer has claimed its number."""
        self._storage.create_file(
            self._note(commit.number), json.dumps(asdict(commit)).encode()
        )
        self._known = commit
        self._carry_out(commit)

    def _carry_out(self, commit: _PendingCommit) -> None:
        """Apply a commit's file moves. Idempotent, so it can be retried after a failure at any point."""
        storage = self._storage
        source = f"{self.path}/{commit.live.folder}"
        for name in commit.outgoing:
            if not storage.exists(
                replaced_path := f"{self.path}/{_get_replaced_folder(commit.number)}/{name}"
            ):
                storage.move(f"{self.path}/{name}", replaced_path)
        existing = set(storage.names(self.path))
        for name in storage.names(source):
            entries = (
                [f"{name}/{file}" for file in storage.names(f"{source}/{name}")]
                if name in existing
                else [name]
            )
            for entry in entries:
                storage.move(f"{source}/{entry}", f"{self.path}/{entry}")
        self._changed()
        storage.create_file(self._note(commit.number, "done"), b"")

    def _changed(self) -> None:
        """Hook for subclasses, called after a commit's files have been moved."""


class LiveTable(ParquetTable):
    """A table updated by every streaming micro-batch. Files written by this run are deleted when it replaces them."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        super().__init__(spark, path, partition_by)
        self._own_files: set[str] = set()

    def _commit(
        self, staged: Version, backup: Version | None, replaced_entries: list[str]
    ) -> None:
        self._own_files |= self._files_in(staged.folder)
        super()._commit(staged, backup, replaced_entries)
        replaced_folder = _get_replaced_folder(staged.number)
        if replaced_entries and (backup is None or backup.folder != replaced_folder):
            for name in self._own_files & self._files_in(replaced_folder):
                self._storage.remove_file(f"{self.path}/{replaced_folder}/{name}")
                self._own_files.remove(name)
            self._storage.remove_emptied(f"{self.path}/{replaced_folder}")

    def _files_in(self, folder: str) -> set[str]:
        root = f"{self.path}/{folder}"
        names = self._storage.names(root)
        if self.partition_by is None:
            return set(names)
        return {
            f"{name}/{file}"
            for name in names
            for file in self._storage.names(f"{root}/{name}")
        }


def _get_replaced_folder(number: int) -> str:
    return f"_replaced/{number:010d}"
