"""Helpers that build and parse XLSX workbooks independently of the code under test."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)
_RELATIONSHIP_TYPE_BASE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def build_raw_workbook(
    rows_xml: str,
    strings: str = "",
    formats: str = "",
    styles: str = "",
    settings: str = "",
) -> bytes:
    """Build a workbook whose first sheet contains the given `<row>` elements.

    That sheet is stored second in the archive. Style 1 is a date format.
    """
    rels = {"b": ("worksheet", "/xl/b.xml"), "a": ("worksheet", "a.xml")}
    rels |= {"s": ("sharedStrings", "s.xml"), "f": ("styles", "f.xml")}
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIP_TYPE_BASE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in rels.items()
    )
    parts = {
        "_rels/.rels": f'<Relationships {_RELATIONSHIPS_XMLNS}><Relationship Id="w" Type="{_RELATIONSHIP_TYPE_BASE}/officeDocument"'
        ' Target="xl/workbook.xml"/></Relationships>',
        "xl/_rels/workbook.xml.rels": f"<Relationships {_RELATIONSHIPS_XMLNS}>{rels_xml}</Relationships>",
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIP_TYPE_BASE}">{settings}<sheets>'
        '<sheet name="Rutas" sheetId="2" r:id="b"/><sheet name="Borrador" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/a.xml": f'<worksheet {_SPREADSHEET_XMLNS}><sheetData><row r="1"><c r="A1"><v>0</v></c></row></sheetData></worksheet>',
        "xl/b.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/s.xml": f"<sst {_SPREADSHEET_XMLNS}>{strings}</sst>",
        "xl/f.xml": f"<styleSheet {_SPREADSHEET_XMLNS}><numFmts>{formats}</numFmts>"
        f'<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>{styles}</cellXfs></styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(*rows: list) -> bytes:
    """Build a workbook from rows of Python values. The first row is the header."""

    def render_value(value: object) -> str:
        match value:
            case None:
                return ">"
            case bool():
                return f' t="b"><v>{value:d}</v>'
            case dt.date():
                return f' s="1"><v>{(value - _EXCEL_EPOCH.date()).days}</v>'
            case str():
                return f' t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
        return f"><v>{value}</v>"

    def render_row(row_number: int, values: list) -> str:
        cells = "".join(
            f'<c r="{chr(65 + col_index)}{row_number}"{render_value(value)}</c>'
            for col_index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return build_raw_workbook(
        "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
    )


def parse_first_sheet(content: bytes) -> tuple[str, dict[int, dict[str, object]]]:
    """Return the first sheet's name and its cell values, keyed by row number and column letters."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(path: str, tag: str) -> list:
        archive_path = path[1:] if path.startswith("/") else f"xl/{path}"
        return minidom.parseString(archive.read(archive_path)).getElementsByTagName(tag)

    def extract_text(node, tag: str) -> str:
        raw = "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )
        unescaped = re.sub(
            "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), raw
        )
        decoded = re.sub(
            "[\ud800-\udbff][\udc00-\udfff]", _decode_surrogate_pair, unescaped
        )
        return re.sub("[\ud800-\udfff]", "", decoded)

    rels = find_elements("_rels/workbook.xml.rels", "Relationship")
    shared_string_paths = [
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Type").endswith("sharedStrings")
    ]
    strings = [
        extract_text(item, "t")
        for path in shared_string_paths
        for item in find_elements(path, "si")
    ]
    sheet = find_elements("workbook.xml", "sheet")[0]
    path = next(
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == sheet.getAttribute("r:id")
    )
    rows: dict[int, dict[str, object]] = {}
    for cell in find_elements(path, "c"):
        cell_type = cell.getAttribute("t")
        raw_value = extract_text(cell, "v")
        if cell_type == "inlineStr":
            value = extract_text(cell, "t")
        elif not raw_value:
            continue
        elif cell_type:
            value = strings[int(raw_value)] if cell_type == "s" else raw_value == "1"
        elif cell.getAttribute("s"):
            timestamp = _EXCEL_EPOCH + dt.timedelta(
                seconds=round(float(raw_value) * 86_400)
            )
            value = timestamp.date() if cell.getAttribute("s") == "1" else timestamp
        else:
            value = (
                int(float(raw_value))
                if float(raw_value).is_integer()
                else float(raw_value)
            )
        col_letters, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        rows.setdefault(int(row_number), {})[col_letters] = value
    return sheet.getAttribute("name"), rows


def _decode_surrogate_pair(pair: re.Match) -> str:
    high, low = map(ord, pair[0])
    return chr(0x10000 + (high - 0xD800) * 0x400 + low - 0xDC00)
