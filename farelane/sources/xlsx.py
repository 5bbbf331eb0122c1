"""Cell values in and out of one .xlsx file (ECMA-376), for the tasks that read and write workbooks."""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterable
from decimal import Decimal
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.sax.saxutils import quoteattr

MAX_SHEET_ROWS = 1_048_576

# A sheet is held in memory, so a workbook that unpacks to more than this is refused.
MAX_UNPACKED_BYTES = 1 << 30

# A cell is its stored kind and its value as text.
CELL_KINDS = ("text", "boolean", "date", "whole", "fraction")
Cell = tuple[str, str]

# Built-in number formats that show a date or a time.
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}

# Dates are stored as days since one of these.
EXCEL_EPOCH = dt.date(1899, 12, 30)
_EXCEL_EPOCH_1904 = dt.date(1904, 1, 1)

_LOOKUP_PARTS = ("sharedStrings", "styles")
_ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')


def read_first_sheet(
    content: bytes, keep_empty_text: bool = False
) -> dict[int, dict[int, Cell]]:
    """The non-empty cells of the first tab, by row and column number. Raises if it is unreadable."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if sum(part.file_size for part in archive.infolist()) > MAX_UNPACKED_BYTES:
            raise ValueError(f"The workbook unpacks to over {MAX_UNPACKED_BYTES} bytes")
        book_path = dict(_links(archive, "").values())["officeDocument"]
        book = ElementTree.fromstring(archive.read(book_path))
        links = _links(archive, book_path)
        tabs = (
            links[value]
            for tab in book.find("{*}sheets")
            for key, value in tab.items()
            if key.endswith("}id")
        )
        parts = {
            kind: ElementTree.fromstring(archive.read(path))
            for kind, path in links.values()
            if kind in _LOOKUP_PARTS
        }
        with archive.open(
            next(path for kind, path in tabs if kind == "worksheet")
        ) as sheet:
            reader = _SheetReader(
                book, *(parts.get(kind, Element(kind)) for kind in _LOOKUP_PARTS)
            )
            return reader.rows(sheet, keep_empty_text)


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """The kind and path of each part that `part` links to, by link id."""
    folder, name = posixpath.split(part)
    links = {}
    for link in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, link.get("Target"))).lstrip(
            "/"
        )
        links[link.get("Id")] = (link.get("Type").rpartition("/")[2], path)
    return links


class _SheetReader:
    """Reads cells with their workbook's shared strings, number formats and date system."""

    def __init__(self, book: Element, strings: Element, styles: Element):
        namespace = book.tag.removesuffix("workbook")
        self._row, self._value, self._text, self._run = (
            namespace + name for name in ("row", "v", "t", "r")
        )
        self._strings = [self._rich_text(item) for item in strings]
        formats = set(_DATE_FORMAT_IDS)
        for custom in styles.iterfind("{*}numFmts/{*}numFmt"):
            if re.search(
                "[dmyhs]",
                _FORMAT_LITERALS.sub("", custom.get("formatCode")),
                re.IGNORECASE,
            ):
                formats.add(int(custom.get("numFmtId")))
        numbered = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        self._date_styles = {
            str(number)
            for number, style in numbered
            if int(style.get("numFmtId", 0)) in formats
        }
        from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in book.iterfind("{*}workbookPr")
        )
        self._day_zero = dt.datetime.combine(
            _EXCEL_EPOCH_1904 if from_1904 else EXCEL_EPOCH, dt.time()
        )

    def rows(
        self, sheet: BinaryIO, keep_empty_text: bool
    ) -> dict[int, dict[int, Cell]]:
        rows: dict[int, dict[int, Cell]] = {}
        row_no = 0
        for _, row in ElementTree.iterparse(sheet):
            if row.tag != self._row:
                continue
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            for element in row:
                column_no = _parse_column_number(element.get("r", "")) or column_no + 1
                cell = self._cell(element)
                if cell[1] or (keep_empty_text and len(element)):
                    rows.setdefault(row_no, {})[column_no] = cell
            row.clear()
        return rows

    def _cell(self, cell: Element) -> Cell:
        stored_as = cell.get("t")
        value = cell.findtext(self._value, "")
        if stored_as == "inlineStr":
            return "text", "".join(map(self._rich_text, cell))
        if not value or stored_as in ("str", "e"):
            return "text", _decode_escapes(value)
        if stored_as == "s":
            return "text", self._strings[int(value)]
        if stored_as == "b":
            return "boolean", "true" if value in ("1", "true") else "false"
        if stored_as == "d":
            return "date", value
        number = (
            int(value) if value.lstrip("-").isdigit() else Decimal(repr(float(value)))
        )
        if (
            cell.get("s", "0") in self._date_styles
            and 0 <= number < (dt.datetime.max - self._day_zero).days + 1
        ):
            moment = self._day_zero + dt.timedelta(
                milliseconds=round(number * 86_400_000)
            )
            return "date", moment.isoformat(" ").removesuffix(" 00:00:00")
        return (
            ("whole", str(int(number)))
            if number == int(number)
            else ("fraction", f"{number:f}")
        )

    def _rich_text(self, item: Element) -> str:
        text = item.findtext(self._text, "")
        for run in item.findall(self._run):
            text += run.findtext(self._text, "")
        return _decode_escapes(text)


def _decode_escapes(text: str) -> str:
    """Decode `_xHHHH_` escapes, joining surrogate pairs and deleting unpaired surrogates."""
    if "_x" not in text:
        return text
    units = _ESCAPE_PATTERN.sub(lambda found: chr(int(found[1], 16)), text)
    return units.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "ignore")


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# The parts that are the same in every written workbook. Cell style 1 shows a date, style 2 a time.
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}"><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/>'
        '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'
    ),
}


def write_sheet(file: BinaryIO, name: str, rows: Iterable[str]) -> None:
    """Stream pieces of `<row>` markup into a workbook with one sheet."""
    book = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<sheets><sheet name={quoteattr(name)} sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for path, part in (_FIXED_PARTS | {"xl/workbook.xml": book}).items():
            archive.writestr(path, _XML_DECLARATION + part)
        with archive.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
            )
            for piece in rows:
                sheet.write(piece.encode())
            sheet.write(b"</sheetData></worksheet>")
