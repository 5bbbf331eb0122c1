"""Synthetic rows and files that cover the jobs' boundary conditions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelane.sources.inputs import TABLE_NAMES
from tests.support.books import workbook
from tests.support.frames import parse_ts, event

# Reporting period and load boundaries, a clock reset to the epoch, and a midnight DST gap in the test time zone.
_BOUNDARY_DAYS = (
    "1969-12-31 1970-01-01 2022-12-31 2023-01-01 2023-12-31 2024-01-01 2024-02-29 2024-03-10 2024-05-31 2024-06-01"
    " 2024-06-02 2024-06-03 2024-06-23 2024-06-24 2024-06-25 2024-06-29 2024-06-30 2024-07-01 2024-07-02 2024-07-03"
).split()
_TIME_OFFSETS = [0, 0, 0, 0, 1e-6, -1e-6, -0.5, -1, 60, 60.000001, 120]
_ARRIVAL_DELAYS = [0, 0, 1, 6, 30, 30, 24 * 7, 24 * 35, -3]
_ROUTES = ["00A0"] * 6 + [
    "00a0",
    "00A0 ",
    "A0",
    "00EC",
    "00ec",
    "0158",
    "00D4",
    "FFFF",
    "None",
    "none",
    "",
    " ",
    "ñ😀",
]
_COUNTERS = [-70, 0, 60, 2**25 - 5, 2**32, 2**45 - 5]


def make_edge_case_events(count: int = 2_500, seed: int = 1) -> list[dict]:
    """Generate events for a few devices and cards on a half-hour grid, with ties, nulls, duplicates and late arrivals."""
    rng = random.Random(seed)
    rows: list[dict] = []
    while len(rows) < count:
        event_time = parse_ts(rng.choice(_BOUNDARY_DAYS)) + dt.timedelta(
            minutes=30 * rng.randrange(49), seconds=rng.choice(_TIME_OFFSETS)
        )
        row = event(
            event_time,
            rng.choice(["S1"] * 5 + ["s1", "S", "S12", "", " ", *"ABCDEF"]),
            rng.choice(_ROUTES),
            consecutivoevento=rng.choice(_COUNTERS) + rng.randrange(140),
            serialmediopago=rng.choice(["0", "0", "0", "00", "1", "23", "3", ""]),
            idproducto=rng.choice(["4d4f", "4d4f", "4553", "4553", "4D4F"]),
            iddispositivo=f"V{rng.randrange(3_000)}",
            montoevento=Decimal(
                rng.choice(["1.50", "0.00", "-3.25", "9999999999999999.99"])
            ),
            tipoevento=rng.choice([4, 4, 4, 4, 8, 10]),
            fecharecepcion=event_time + dt.timedelta(hours=rng.choice(_ARRIVAL_DELAYS)),
        )
        rows.append(
            {
                name: None if rng.random() < 0.04 else value
                for name, value in row.items()
            }
        )
        while rng.random() < 0.3:
            rows.append(rows[-1] | rng.choice(_make_duplicate_variants(row)))
    return rows


def _make_duplicate_variants(row: dict) -> list[dict]:
    """Return column overrides that turn `row` into a resend, a modified duplicate or a repeat tap."""
    repeat_taps = [
        {"fechahoraevento": row["fechahoraevento"] + dt.timedelta(seconds=delay)}
        for delay in (60, 61, 1800, 7200)
    ]
    return [
        {},
        {"fecharecepcion": parse_ts("2024-07-01")},
        {"montoevento": None},
        {"idrutaestacion": "00EC"},
        *repeat_taps,
    ]


def _make_edge_case_workbooks() -> list[dict]:
    headers = [
        "RUTA_HEX",
        "Sentido",
        "identificador_troncal",
        "ruta_dec",
        "Año",
        "origen",
    ]
    valid_workbook = workbook(
        headers,
        ["00a0", "ida", "T1", "160", 2001],
        [None],
        ["00A0", "ida", "T2", 1.5],
        [120, None, None],
    )
    # The last three files are deliberately invalid.
    files = [
        ("x/uno.xlsx", "2024-02-29 12:00:00", valid_workbook),
        (
            "x/dos ñ.xlsx",
            "2024-02-29 12:00:00",
            workbook(headers, ["00A0", "ida", "T3", " 7", None, "a_xD83D_b"]),
        ),
        (
            "x/tres.xlsx",
            "2024-06-24 10:30:00",
            workbook(headers, ["00A0", "ida", None, -4], [None, "vuelta"]),
        ),
        (
            "y/uno.xlsx",
            "2024-06-24 10:31:00",
            workbook(headers, ["00A0", "ida", "T9"], ["00A0", "ida", "T9"]),
        ),
        ("y/vacío.xlsx", "2024-07-03 00:00:00", workbook(headers)),
        ("x/cortado.xlsx", "2024-07-01 00:00:00", valid_workbook[:300]),
        ("x/nada.xlsx", "2024-07-01 00:00:00", b""),
        ("z/choque.xlsx", "2024-07-01 00:00:00", workbook(["EOT", "eot"], ["a", "b"])),
    ]
    return [
        {
            "archivo": name,
            "carpeta": name.partition("/")[0],
            "modificado": parse_ts(modified_at),
            "contenido": content,
        }
        for name, modified_at, content in files
    ]


def write_edge_case_tables(source: Path, target: Path) -> Path:
    """Copy the tables from `source` to `target`, appending the edge-case rows."""
    extra_rows = {
        "c_transacciones": make_edge_case_events(),
        "libros_catalogo": _make_edge_case_workbooks(),
        "catalogo_rutas": [
            {},
            {"ruta_hex": "", "id_eot_catalogo": 1001},
            {"ruta_hex": "00A1\n", "eot": "ñ"},
        ],
        "eots": [{}, {"cod_catalogo": 1001, "gre_id": 2}],
        "gremios": [{}, {"gre_id": 2, "gre_nombre": "Again"}],
    }
    for name in TABLE_NAMES:
        table = pq.read_table(source / f"{name}.parquet")
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows.get(name, []), table.schema)]
        )
        pq.write_table(combined, target / f"{name}.parquet")
    return target
