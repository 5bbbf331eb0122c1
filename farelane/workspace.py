"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="farelane-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application exits."""
    shared_folder = get_shared_folder(spark)
    return Storage(spark, shared_folder).scratch_folder(shared_folder, prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a scratch table that is kept until the application exits.

    Besides truncating lineage, this gives downstream joins accurate size statistics and enables
    column pruning for each reader.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, "scratch"))


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits, so long-running jobs do not leak storage."""
    shared_folder = get_shared_folder(df.sparkSession)
    with Storage(df.sparkSession, shared_folder).temporary_folder(
        shared_folder, "scratch"
    ) as folder:
        yield _write_and_reload(df, folder)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config until the block exits. Does nothing if it already has that value.

    Other threads share the session, so use this only for configs that do not affect results.
    """
    previous_value = spark.conf.get(name)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    # Shuffle files are never reused once the table is written, so free their disk space immediately.
    with session_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy work, which Spark's size-based partitioning would under-parallelize."""
    context = spark.sparkContext
    if _is_local(spark):
        return context.defaultParallelism
    return max(
        context.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that tasks can import it on executors where it is not installed.

    Does nothing when running from an archive, which `--py-files` has already distributed.
    """
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    storage = Storage(spark, path)
    storage.create_file(path, buffer.getvalue())
    context.addPyFile(storage.qualified(path))
    _contexts_with_package.add(context)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
