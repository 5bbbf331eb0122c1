"""Load the route catalog from workbooks submitted by companies."""

from __future__ import annotations

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelane.functions.times import midnight
from farelane.plans import versions
from farelane.sources.tables import Table, Target, open_table, overwrite_table
from farelane.sources.workbooks import (
    read_sheets,
    get_rejected_files,
    read_workbook_files,
)
from farelane.workspace import scratch_table

log = logging.getLogger(__name__)


class CatalogLoadResult(NamedTuple):
    """Output of a catalog load: the catalog rows and the rejected files with their rejection reasons."""

    rows: DataFrame
    rejected: DataFrame


def load_route_catalog(
    spark: SparkSession,
    workbooks: str | DataFrame,
    target: Target,
    as_of: dt.date | None = None,
) -> CatalogLoadResult:
    """Overwrite `target` with the rows from `workbooks`, a directory or a DataFrame with one row per file.

    Loads all valid files by default. If `as_of` is set, loads only each company's latest valid file
    modified before that date. Rejected files are recorded in the `<target>_rejected` table.
    """
    files_df = (
        workbooks
        if isinstance(workbooks, DataFrame)
        else read_workbook_files(spark, workbooks)
    )
    table = open_table(spark, target)
    with scratch_table(read_sheets(files_df)) as sheets_df:
        rejected_df = _report_rejected(sheets_df, table.sibling("rejected"))
        selected_df = sheets_df
        if as_of is not None:
            selected_df = versions.get_latest_sheets(
                sheets_df.filter(col("modificado") < midnight(as_of))
            )
        return CatalogLoadResult(
            overwrite_table(versions.catalog_rows(selected_df), table), rejected_df
        )


def _report_rejected(sheets_df: DataFrame, table: Table) -> DataFrame:
    rejected_df = overwrite_table(get_rejected_files(sheets_df), table)
    if rejected_count := rejected_df.count():
        log.warning(
            "Rejected %d workbooks; %s gives the reason for each", rejected_count, table
        )
    return rejected_df


def upsert_route_catalog(files_df: DataFrame, target: Target) -> DataFrame:
    """Upsert workbook files into the master catalog. The merge is idempotent and order-independent.

    Each row is stored with its source file, timestamp and `row_no`, so an older row never overwrites it.
    """
    table = open_table(files_df.sparkSession, target)
    existing_df = table.read() if table.exists() else None
    return overwrite_table(
        versions.master_catalog(read_sheets(files_df), existing_df), table
    )
