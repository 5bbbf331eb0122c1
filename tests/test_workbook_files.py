"""Tests for reading and writing .xlsx files."""

import os
from pathlib import Path

import pytest

from farelane.jobs.catalog import load_route_catalog
from farelane.sources import submissions, xlsx
from farelane.sources.workbooks import ingest_workbooks
from tests.support.books import parse_first_sheet, build_raw_workbook, workbook
from tests.support.frames import parse_ts, collect_multiset, day


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_sheet_rows(path):
    return parse_first_sheet(Path(path).read_bytes())[1]


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ("<c><v>120.0</v></c>", ("whole", "120")),
        ("<c><v>1.2E2</v></c>", ("whole", "120")),
        ("<c><v>-9007199254740993</v></c>", ("whole", "-9007199254740993")),
        ("<c><v>0.10000000000000001</v></c>", ("fraction", "0.1")),
        ('<c s="1"><v>45474</v></c>', ("date", "2024-07-01")),
        ('<c s="2"><v>45474.5</v></c>', ("date", "2024-07-01 12:00:00")),
        ('<c s="3"><v>12</v></c>', ("whole", "12")),
        ('<c t="b"><v>0</v></c>', ("boolean", "false")),
        ('<c t="str"><f>A1</f><v>007</v></c>', ("text", "007")),
        ('<c t="s"><v>0</v></c>', ("text", "two runs")),
        # Synthetic, deliberately malformed escapes: a surrogate pair, a lone surrogate, and an escaped escape sequence.
        (
            '<c t="inlineStr"><is><t>_xD83D__xDE8C_a_xDE8C__x000D_</t></is></c>',
            ("text", "🚌a\r"),
        ),
        (
            '<c t="inlineStr"><is><t>_xD83D_b_x005F_x0041_</t></is></c>',
            ("text", "b_x0041_"),
        ),
    ],
)
def test_parses_cell_type_and_value(cell, expected):
    content = build_raw_workbook(
        f'<row/><row><c/><c t="inlineStr"><is><t/></is></c>{cell}</row>',
        strings="<si><r><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si>",
        formats='<numFmt numFmtId="164" formatCode="dd/mm/yy hh:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;km&quot;"/>',
        styles='<xf numFmtId="164"/><xf numFmtId="165"/>',
    )
    assert xlsx.read_first_sheet(content) == {2: {3: expected}}


def test_parses_dates_using_workbook_date_system():
    content = build_raw_workbook(
        '<row r="7"><c r="AB7" s="1"><v>1</v></c></row>',
        settings='<workbookPr date1904="1"/>',
    )
    assert xlsx.read_first_sheet(content) == {7: {28: ("date", "1904-01-02")}}


def test_ingests_folder_into_single_table_with_inferred_schema(spark, tmp_path):
    files = {
        "a/Líneas 100%.xlsx": workbook(
            ["KM", "Desde", "n.º"], [1, day("2024-01-02"), 5], [None, None, None]
        ),
        "b/c/rutas.XLSX": workbook(
            ["n.º", "km", "Activa", "Archivo"], ["x", 2.5, True, 9]
        ),
        "b/notes.txt": b"not a workbook",
    }
    df = ingest_workbooks(spark, write_files(tmp_path / "año nuevo", files))
    assert df.dtypes == [
        ("archivo", "string"),
        ("activa", "boolean"),
        ("archivo_", "bigint"),
        ("desde", "date"),
        ("km", "double"),
        ("n.º", "string"),
    ]
    assert collect_multiset(df) == {
        ("a/Líneas 100%.xlsx", None, None, day("2024-01-02"), 1.0, "5"): 1,
        ("b/c/rutas.XLSX", True, 9, None, 2.5, "x"): 1,
    }


def test_loads_or_rejects_every_file_without_data_loss(spark, tmp_path):
    def build_text_row(*values):
        return (
            "<row>"
            + "".join(
                f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values
            )
            + "</row>"
        )

    numeric_row = f'<row><c s="1"><v>45444.739583333336</v></c><c><v>{10**22 + 1}</v></c><c><v>{10**40}</v></c></row>'
    files = {
        "x/_v2.xlsx": build_raw_workbook(
            build_text_row("Desde", "Folio", "Enorme") + numeric_row * 2
        ),
        "_old/.hidden.xlsx": workbook(["ruta_hex", "desde"], ["a1", day("2024-06-02")]),
        "x/zero.xlsx": b"",
        "x/wide.xlsx": build_raw_workbook(
            build_text_row(*(f"h{n:05d}" for n in range(16_384)))
            + build_text_row(*range(16_384))
        ),
    }
    result = load_route_catalog(
        spark, write_files(tmp_path / "in", files), tmp_path / "catalog"
    )
    assert collect_multiset(result.rejected, "archivo", "status") == {
        ("x/zero.xlsx", "unreadable"): 1
    }
    assert collect_multiset(result.rows, "archivo", "desde", "folio", "enorme") == {
        ("x/_v2.xlsx", parse_ts("2024-06-01 17:45"), 10**22 + 1, str(10**40)): 2,
        ("_old/.hidden.xlsx", parse_ts("2024-06-02"), None, None): 1,
        ("x/wide.xlsx", None, None, None): 1,
    }
    wide_row = result.rows.filter("archivo = 'x/wide.xlsx'").first().asDict()
    cells = {
        name: value
        for name, value in (wide_row | wide_row["other_cells"]).items()
        if name.startswith("h")
    }
    assert cells == {f"h{n:05d}": str(n) for n in range(16_384)}


def test_rejects_workbook_exceeding_uncompressed_size_limit(monkeypatch):
    monkeypatch.setattr(xlsx, "MAX_UNPACKED_BYTES", 5_000)
    with pytest.raises(ValueError, match="unpacks to over"):
        xlsx.read_first_sheet(workbook(["x" * 5_000]))


def test_catalog_load_preserves_extra_columns_and_reports_invalid_files(
    spark, tmp_path
):
    route_ids = [7, -7, "007", "-7", " 7", "7\n", 7.5, True, "9" * 30]
    valid_content = workbook(
        ["RUTA_DEC", "Ruta_Hex", "Km"], *([route_id, 120, 3] for route_id in route_ids)
    )
    # These three files are deliberately invalid.
    invalid_files = {
        "x/cut.xlsx": valid_content[:200],
        "x/xml.xlsx": build_raw_workbook("<row>"),
        "x/clash.xlsx": workbook(["EOT", "eot"]),
    }
    result = load_route_catalog(
        spark,
        write_files(tmp_path / "in", invalid_files | {"x/good.xlsx": valid_content}),
        tmp_path / "catalog",
    )
    assert collect_multiset(result.rows, "ruta_dec") == {7: 2, -7: 1, None: 6}
    assert collect_multiset(result.rows, "archivo", "ruta_hex", "km", "eot") == {
        ("x/good.xlsx", "120", 3, None): 9
    }
    rejected = {
        row.archivo: (row.status, row.reason) for row in result.rejected.collect()
    }
    assert rejected.keys() == invalid_files.keys()
    assert rejected["x/clash.xlsx"] == (
        "header_clash",
        "Headers 'EOT' and 'eot' clash once lower-cased",
    )
    assert rejected["x/cut.xlsx"] == (
        "unreadable",
        "BadZipFile: File is not a zip file",
    )


def test_reader_yields_one_batch_per_file(tmp_path):
    files = {f"{i}.xlsx": workbook(["n"], [i]) for i in range(3)}
    source = submissions._WorkbookDataSource(
        {"path": write_files(tmp_path, files), "tasks": "1"}
    )
    reader = source.reader(source.schema())
    (partition,) = reader.partitions()
    batches = [
        batch.select(["archivo", "contenido"]).to_pylist()
        for batch in reader.read(partition)
    ]
    assert batches == [
        [{"archivo": name, "contenido": content}] for name, content in files.items()
    ]
