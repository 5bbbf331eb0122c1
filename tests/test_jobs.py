"""Tests for jobs that persist results: idempotency, failure recovery and output files."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from farelane.jobs import nightly
from farelane.queries.common import RUN_DATE
from farelane.queries.regularity import REGULARITY_REPORT_SQL
from farelane.queries.services import (
    COMPANY_SERVICES_SQL,
    DAILY_SERVICES_SQL,
    export_company_workbooks,
)
from farelane.queries.validations import VALIDATION_REPORT_SQL
from farelane.schemas import REFRESH_STAMPS, MissingColumnsError
from farelane.sources.inputs import Inputs
from farelane.sources.tables import read_source
from tests.support.books import parse_first_sheet
from tests.support.frames import (
    parse_ts,
    collect_multiset,
    day,
    events,
    with_failing_task,
)


def override_sources(inputs, **sources):
    return Inputs(inputs.spark, inputs.sources | sources)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def nulls_last(values):
    return [(value is None, value) for value in values]


def read_report_rows(path, num_columns):
    """Return the header and data rows of a report workbook."""
    _, cells = parse_first_sheet(Path(path).read_bytes())
    assert min(cells) == 10
    header, *rows = (
        tuple(row.get(chr(65 + col_index)) for col_index in range(num_columns))
        for row in cells.values()
    )
    return header, rows


def test_company_workbooks_contain_sorted_rows_per_company(spark, data_dir, duck):
    actual = Counter()
    for file in export_company_workbooks(spark, data_dir).collect():
        header, rows = read_report_rows(file.path, 4)
        assert (header, file.file_no, file.row_count) == (
            ("route", "fecha", "hora", "idsam"),
            1,
            len(rows),
        )
        assert rows == sorted(rows, key=nulls_last)
        actual.update((*row, file.id_eot_catalogo) for row in rows)
    assert actual == Counter(duck.sql(COMPANY_SERVICES_SQL).fetchall())


def test_nightly_run_resumes_after_failure_and_rerun_is_noop(
    spark, inputs, duck, tmp_path
):
    targets = nightly.NightlyTargets.in_folder(tmp_path)
    with pytest.raises(Exception, match="broken on purpose"):
        nightly.run_nightly(
            override_sources(inputs, gremios=with_failing_task(inputs.associations())),
            RUN_DATE,
            targets,
        )
    mtimes_after_failure = get_file_mtimes(
        tmp_path / "catalogo_rutas"
    ) | get_file_mtimes(tmp_path / "servicios_diarios")
    ledger = collect_multiset(nightly.run_nightly(inputs, RUN_DATE, targets))
    assert ledger == {
        ("load_route_catalog", 1, read_source(spark, targets.catalog).count()): 1,
        ("daily_services", 1, len(duck.sql(DAILY_SERVICES_SQL).fetchall())): 1,
        ("regularity_report", 2, len(duck.sql(REGULARITY_REPORT_SQL).fetchall())): 1,
        ("validation_report", 2, len(duck.sql(VALIDATION_REPORT_SQL).fetchall())): 1,
    }
    mtimes_after_success = get_file_mtimes(tmp_path)
    assert mtimes_after_failure.items() <= mtimes_after_success.items()
    assert collect_multiset(nightly.run_nightly(inputs, RUN_DATE, targets)) == ledger
    assert get_file_mtimes(tmp_path) == mtimes_after_success


def test_nightly_run_rejects_missing_columns_before_writing(inputs, tmp_path):
    invalid_inputs = override_sources(inputs, eots=inputs.companies().drop("gre_id"))
    with pytest.raises(MissingColumnsError, match="gre_id"):
        nightly.run_nightly(
            invalid_inputs, RUN_DATE, nightly.NightlyTargets.in_folder(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []


def test_nightly_run_writes_empty_results_for_empty_inputs(spark, inputs, tmp_path):
    empty_inputs = Inputs(
        spark,
        {
            name: read_source(spark, source).limit(0)
            for name, source in inputs.sources.items()
        },
    )
    targets = nightly.NightlyTargets.in_folder(tmp_path)
    assert collect_multiset(nightly.run_nightly(empty_inputs, RUN_DATE, targets)) == {
        (job, 1, 0): 1 for job in nightly.JOBS
    }
    assert read_report_rows(targets.validations, 1) == (("gre_nombre",), [])
