"""Test the workbook queries against row-by-row reference implementations in plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import groupby, pairwise
from zipfile import BadZipFile

import pytest

from farelane.queries import services, workbooks
from farelane.queries.common import WITH_EVENTS
from farelane.queries.publishing import OVERWRITE_TABLE_SQL
from farelane.schemas import ROUTES
from tests.support.books import parse_first_sheet
from tests.support.frames import parse_ts, collect_multiset

DETAIL_COLUMNS = ("sentido", "origen", "destino", "identificador_troncal")
CELL_TYPES = (str, bool, dt.date, int, float)


@dataclass
class ParsedWorkbook:
    name: str
    folder: str
    saved: dt.datetime
    status: str
    headers: list[str]
    rows: list[dict]

    def entries(self, normalize_code=str.upper):
        route_rows = [row for row in self.rows if "ruta_hex" in row]
        return [
            (
                normalize_code(text(row, "ruta_hex")),
                *(text(row, column) for column in DETAIL_COLUMNS),
            )
            for row in route_rows
        ]


def text(row, header):
    return str(row[header]) if header in row else None


def parse_workbook(name, folder, modified_at, content):
    try:
        _, cells = parse_first_sheet(content)
    except BadZipFile:
        return ParsedWorkbook(name, folder, modified_at, "unreadable", [], [])
    headers = {column: header.lower() for column, header in cells.pop(1, {}).items()}
    if len(set(headers.values())) < len(headers):
        return ParsedWorkbook(name, folder, modified_at, "header_clash", [], [])
    rows = [
        {headers[column]: value for column, value in row.items() if value != ""}
        for row in cells.values()
    ]
    rows = [row for row in rows if row]
    return ParsedWorkbook(
        name,
        folder,
        modified_at,
        "ok" if rows else "empty",
        list(headers.values()),
        rows,
    )


@pytest.fixture(scope="module")
def files(duck):
    """Return all parsed workbooks, ordered by modification time, oldest first."""
    sql = "SELECT archivo, carpeta, modificado, contenido FROM libros_catalogo ORDER BY modificado, archivo"
    return [parse_workbook(*row) for row in duck.sql(sql).fetchall()]


@pytest.fixture(scope="module")
def sound(files):
    return [file for file in files if file.status in ("ok", "empty")]


@pytest.fixture(scope="module")
def trunks(sound):
    """Return each route's trunk IDs keyed by workbook modification time, in chronological order."""
    history_by_route = defaultdict(dict)
    for file in sound:
        for entry in file.entries():
            history_by_route[entry[0]][file.saved] = entry[-1]
    return dict(history_by_route)


def test_load_route_catalog(spark, data_dir, sound):
    def cast_value(row, column):
        if column not in ("ruta_dec", "id_eot_catalogo"):
            return text(row, column)
        return (
            int(row[column])
            if type(row.get(column)) is int or str(row.get(column)).isdigit()
            else None
        )

    expected = Counter(
        (file.name, *(cast_value(row, column) for column in ROUTES.names))
        for file in sound
        for row in file.rows
    )
    assert collect_multiset(workbooks.load_route_catalog(spark, data_dir)) == expected


def test_workbook_audit(spark, data_dir, files, sound):
    def audit_file(file):
        expected_columns = set(ROUTES.names)
        actual_columns = set(file.headers)
        return (
            len(file.rows),
            ",".join(sorted(expected_columns - actual_columns)),
            ",".join(sorted(actual_columns - expected_columns)),
        )

    expected = Counter(
        (file.name, file.status, *(audit_file(file) if file in sound else [None] * 3))
        for file in files
    )
    assert {file.status for file in files} == {
        "ok",
        "empty",
        "unreadable",
        "header_clash",
    }
    assert collect_multiset(workbooks.workbook_audit(spark, data_dir)) == expected


def test_infer_workbook_schema(spark, data_dir, sound):
    spark_types = {
        (int,): "bigint",
        (float,): "double",
        (int, float): "double",
        (dt.date,): "date",
        (bool,): "boolean",
    }
    expected = Counter()
    for header, file_count in Counter(
        header for file in sound for header in file.headers
    ).items():
        type_counts = Counter(
            type(row[header]) for file in sound for row in file.rows if header in row
        )
        inferred_type = spark_types.get(
            tuple(cell_type for cell_type in CELL_TYPES if type_counts[cell_type]),
            "string",
        )
        expected[
            header,
            file_count,
            *(type_counts[cell_type] for cell_type in CELL_TYPES),
            inferred_type,
        ] += 1
    assert (
        collect_multiset(workbooks.infer_workbook_schema(spark, data_dir)) == expected
    )


def test_upsert_route_catalog(spark, data_dir, sound):
    latest_by_key = {
        entry[:2]: (*entry, file.name, file.saved)
        for file in sound
        for entry in file.entries()
    }
    assert collect_multiset(workbooks.upsert_route_catalog(spark, data_dir)) == Counter(
        latest_by_key.values()
    )


def test_catalog_version_changes(spark, data_dir, sound):
    expected = Counter()
    for folder in {file.folder for file in sound}:
        for old, new in pairwise(file for file in sound if file.folder == folder):
            for entry in set(old.entries()) ^ set(new.entries()):
                expected[
                    folder,
                    new.name,
                    old.name,
                    "added" if entry in new.entries() else "removed",
                    *entry,
                ] += 1
    assert (
        collect_multiset(workbooks.catalog_version_changes(spark, data_dir)) == expected
    )


def test_route_trunk_history(spark, data_dir, trunks):
    expected = Counter()
    for route, history in trunks.items():
        changes = [
            next(group)
            for _, group in groupby(history.items(), key=lambda item: item[1])
        ]
        expected.update(
            (route, start, end, trunk)
            for (start, trunk), (end, _) in pairwise([*changes, (None, None)])
        )
    assert collect_multiset(workbooks.route_trunk_history(spark, data_dir)) == expected


def test_validations_by_catalog_version(spark, data_dir, duck, trunks):
    validations_sql = f"{WITH_EVENTS} SELECT upper(idrutaestacion), t, month_start FROM e WHERE validation AND t IS NOT NULL"
    expected = Counter()
    for route, event_time, month in duck.sql(validations_sql).fetchall():
        trunks_as_of_event = [
            trunk
            for modified_at, trunk in trunks.get(route, {}).items()
            if modified_at <= event_time
        ]
        expected[
            month,
            bool(trunks_as_of_event),
            trunks_as_of_event[-1] if trunks_as_of_event else None,
        ] += 1
    actual = collect_multiset(workbooks.validations_by_catalog_version(spark, data_dir))
    assert actual == Counter(
        (*group_key, count) for group_key, count in expected.items()
    )


def test_daily_services_from_workbooks(spark, data_dir, duck, sound):
    catalog = defaultdict(list)
    for file in {
        file.folder: file for file in sound if file.saved < parse_ts("2024-07-03")
    }.values():
        for row in file.rows:
            route_code = str(row.get("ruta_hex")).upper()
            details = text(row, "sentido"), text(row, "identificador_troncal")
            catalog[route_code].append(
                (text(row, "eot"), route_code, *details, file.name)
            )
    expected = Counter(
        (device, str(route).upper(), fecha, hora, *match)
        for device, route, fecha, hora in duck.sql(OVERWRITE_TABLE_SQL).fetchall()
        for match in catalog.get(str(route).upper(), [[None] * 5])
    )
    assert (
        collect_multiset(services.daily_services_from_workbooks(spark, data_dir))
        == expected
    )
