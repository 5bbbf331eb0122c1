"""A live route catalogue built from the workbooks that companies submit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelane.operators.filters import filter_not_null
from farelane.plans.versions import (
    ENTRY_COLUMNS,
    get_latest_records,
    extract_route_entries,
)
from farelane.sources.parquet import LiveTable, Load
from farelane.sources.workbooks import (
    FILE_COLUMNS,
    read_sheets,
    get_rejected_files,
    get_valid_files,
)
from farelane.streaming.runner import start_batches
from farelane.workspace import scratch_table


def start_catalog_workbooks(
    files: DataFrame, path: str, every: dt.timedelta | None = None
) -> StreamingQuery:
    """Replace a company's routes whenever a newer valid workbook arrives in its folder.

    Each current file also gets a marker row with a null route, so that a header-only version still
    supersedes older files that arrive late; `get_current_routes` filters those rows out.
    Rejected files are appended to the table `<path>_rejected`.
    """
    table = LiveTable(files.sparkSession, path)

    def process_batch(batch: DataFrame, load: Load) -> None:
        with scratch_table(read_sheets(batch)) as sheets:
            table.sibling("rejected").append(get_rejected_files(sheets), load)
            entries = extract_route_entries(sheets).unionByName(
                get_valid_files(sheets), allowMissingColumns=True
            )
            if table.exists():
                entries = entries.unionByName(table.read())
            latest_files = get_latest_records(
                entries.select(*FILE_COLUMNS), ["carpeta"]
            )
            table.overwrite(
                entries.join(latest_files, FILE_COLUMNS, "left_semi").distinct()
            )

    return start_batches(files, path, process_batch, every)


def get_current_routes(catalog: DataFrame) -> DataFrame:
    """Return the routes of each company's current workbook from the live catalogue, excluding marker rows."""
    return filter_not_null(catalog, "ruta_hex").select(
        "carpeta", "archivo", *ENTRY_COLUMNS
    )
