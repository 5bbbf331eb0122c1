"""Helpers to read any supported source and to overwrite, back up and restore any supported target."""

from __future__ import annotations

from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from farelane.schemas import require_columns
from farelane.sources.errors import MissingBackupError, TableExistsError
from farelane.sources.jdbc import JdbcQuery, JdbcTable
from farelane.sources.parquet import ParquetTable
from farelane.sources.storage import Storage
from farelane.sources.submissions import read_workbook_files


@dataclass(frozen=True)
class CatalogTable:
    """A source backed by a table or view in the session catalog."""

    name: str


@dataclass(frozen=True)
class WorkbookFolder:
    """A source backed by a directory of .xlsx files, with one row per file."""

    path: str


Table = ParquetTable | JdbcTable
Target = Table | str | PathLike
Source = Target | JdbcQuery | CatalogTable | WorkbookFolder | DataFrame


def open_table(spark: SparkSession, target: Target) -> Table:
    """Return `target` if it is already a table, otherwise the Parquet table at that path."""
    return target if isinstance(target, Table) else ParquetTable(spark, str(target))


def read_source(
    spark: SparkSession, source: Source, schema: StructType | None = None
) -> DataFrame:
    """Read a source. If `schema` is given, raise on missing columns and cast to the declared types."""
    if isinstance(source, str | PathLike):
        df = _read_path(spark, str(source), schema)
    elif isinstance(source, CatalogTable):
        df = spark.table(source.name)
    elif isinstance(source, WorkbookFolder):
        df = read_workbook_files(spark, source.path)
    elif isinstance(source, JdbcQuery):
        df = source.read(spark)
    else:
        df = source if isinstance(source, DataFrame) else source.read()
    if schema is None:
        return df
    require_columns(df.columns, schema.names, source)
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        field for field in schema if actual_types.get(field.name) != field.dataType
    ]
    return df.withColumns(
        {
            field.name: col(field.name).cast(field.dataType)
            for field in mismatched_fields
        }
    )


def _read_path(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    table = ParquetTable(spark, path)
    if table.is_managed():
        table.require_settled()
        return table.read()
    df = spark.read.parquet(path)
    if schema is None:
        return df
    # The Parquet reader fills declared but missing columns with nulls, so validate the actual columns first.
    require_columns(df.columns, schema.names, path)
    return spark.read.schema(schema).parquet(path)


def source_exists(spark: SparkSession, source: Source) -> bool:
    """Return whether there is anything to read at `source`."""
    if isinstance(source, CatalogTable):
        return spark.catalog.tableExists(source.name)
    if isinstance(source, str | PathLike):
        table = ParquetTable(spark, str(source))
        return table.exists() or bool(Storage(spark, table.path).names(table.path))
    return source.exists() if isinstance(source, Table) else True


def overwrite_table(df: DataFrame, target: Target) -> DataFrame:
    """Overwrite a table's data and schema and return its new contents. A failed write leaves it unchanged."""
    table = open_table(df.sparkSession, target)
    table.overwrite(df)
    return table.read()


def publish_table(df: DataFrame, target: Target) -> DataFrame:
    """Like `overwrite_table`, but keep the previous version as the table's backup."""
    table = open_table(df.sparkSession, target)
    table.publish(df)
    return table.read()


def publish_partitions(df: DataFrame, table: ParquetTable) -> DataFrame:
    """Add or overwrite only the partitions present in `df`, such as days (dynamic partition overwrite)."""
    staged = table.stage(df)
    table.update(staged, replacing=table.partitions_in(table.read_version(staged)))
    return table.read()


def restore_table(
    spark: SparkSession, target: Target, snapshot: Target | None = None
) -> DataFrame:
    """Roll back the last publish, consuming the backup, or restore from `snapshot`, which is preserved.

    Raises `MissingBackupError` and leaves the table unchanged if there is nothing to restore from.
    """
    table = open_table(spark, target)
    if snapshot is None:
        table.restore()
    elif source_exists(spark, snapshot):
        table.overwrite(read_source(spark, snapshot))
    else:
        raise MissingBackupError(f"There is no snapshot at {snapshot}")
    return table.read()


def snapshot_table(
    spark: SparkSession, source: Source, backup: Target, if_not_exists: bool = True
) -> DataFrame:
    """Copy a table to `backup` and return the copy.

    An existing copy is never overwritten: it is returned, or `TableExistsError` is raised if `if_not_exists` is false.
    """
    if not source_exists(spark, backup):
        overwrite_table(read_source(spark, source), backup)
    elif not if_not_exists:
        raise TableExistsError(f"{backup} exists already")
    return read_source(spark, backup)
