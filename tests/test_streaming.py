"""Check that streaming tables are unaffected by arrival order, micro-batch boundaries and failures."""

import datetime as dt
import os
import random

import pytest
from farelane.queries.events import DISTINCT_EVENTS_SQL
from farelane.sources.submissions import read_workbook_files
from farelane.sources.tables import read_source
from farelane.streaming import catalog, routes
from tests.support.books import workbook
from tests.support.frames import parse_ts, collect_multiset, connect_duckdb, events


def hourly_services(stream, path, details):
    return routes.start_hourly_services(stream, details, path)


def test_only_newer_valid_workbook_replaces_company_routes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    catalog_path = str(tmp_path / "catalog")

    def ingest_workbooks(*files):
        for name, modified_at, content in files:
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / name).write_bytes(content)
            os.utime(input_dir / name, (parse_ts(modified_at).timestamp(),) * 2)
        catalog.start_catalog_workbooks(
            read_workbook_files(spark, input_dir, streaming=True), catalog_path
        ).awaitTermination()
        return collect_multiset(
            catalog.get_current_routes(read_source(spark, catalog_path)),
            "archivo",
            "ruta_hex",
        )

    two_row_workbook = workbook(["ruta_hex"], ["a1"], ["a1"])
    assert ingest_workbooks(
        ("x/1.xlsx", "2024-05-01", two_row_workbook),
        ("y/1.xlsx", "2024-05-01", two_row_workbook),
    ) == {
        ("x/1.xlsx", "a1"): 2,
        ("y/1.xlsx", "a1"): 2,
    }
    assert ingest_workbooks(("y/2.xlsx", "2024-06-01", workbook(["ruta_hex"]))) == {
        ("x/1.xlsx", "a1"): 2
    }
    # The newer file for company x is deliberately truncated.
    assert ingest_workbooks(
        ("x/2.xlsx", "2024-07-01", two_row_workbook[:99]),
        ("y/0.xlsx", "2024-01-01", two_row_workbook),
    ) == {("x/1.xlsx", "a1"): 2}
    assert collect_multiset(
        read_source(spark, f"{catalog_path}_rejected"), "archivo", "status"
    ) == {("x/2.xlsx", "unreadable"): 1}
    assert ingest_workbooks(
        ("x/_3.xlsx", "2024-07-02", two_row_workbook), ("y/.3.xlsx", "2024-07-02", b"")
    ) == {("x/_3.xlsx", "a1"): 2}
    assert collect_multiset(
        read_source(spark, f"{catalog_path}_rejected"), "archivo"
    ) == {"x/2.xlsx": 1, "y/.3.xlsx": 1}
