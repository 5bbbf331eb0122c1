"""Read folders of Excel workbooks as DataFrames.

Tasks parse each file's first worksheet into *sheet rows*, so cells can be selected, cast and compared with
regular DataFrame operations. Sheet rows have the file's `archivo`, `carpeta` and `modificado`, plus:

- `row_no`: the row number in the sheet. Every file has a row 1, which holds its metadata.
- `cells`: from row 2 on, the non-empty cells keyed by lower-cased header, each with a `kind` and a `text`.
- `status`, `reason`, `headers`, `row_count`: in row 1, the file's status (`ok`, `empty`,
  `unreadable` or `header_clash`), rejection reason, headers and number of data rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    inline,
    length,
    lit,
    map_entries,
    map_filter,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from farelane.sources import xlsx
from farelane.sources.submissions import read_workbook_files
from farelane.workspace import materialize, ship_package, get_task_count

log = logging.getLogger(__name__)

FILE_COLUMNS = ["archivo", "carpeta", "modificado"]
REJECTED_STATUSES = ("unreadable", "header_clash")

_SHEET_ROW_SCHEMA = (
    "archivo string, carpeta string, modificado timestamp_ntz, row_no bigint,"
    " cells map<string, struct<kind: string, text: string>>,"
    " status string, reason string, headers array<string>, row_count bigint"
)
_ROWS_PER_BATCH = 10_000

# Only the most common headers become columns. Cells under the remaining headers go into one map column.
MAX_COLUMNS = 256
_OTHER_CELLS_TYPE = MapType(StringType(), StringType())

# A column gets the first of these types that represents all its cells losslessly, falling back to string.
_SPARK_TYPES = {
    "bigint": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "boolean": BooleanType(),
}


def read_sheets(files: DataFrame) -> DataFrame:
    """Parse every file into sheet rows. An invalid file yields only its metadata row and never fails the job."""
    schema = StructType.fromDDL(_SHEET_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_workbook(content: bytes | None) -> list[dict]:
        if content is None:
            return [
                {
                    "row_no": 1,
                    "status": "unreadable",
                    "reason": "The file could not be opened",
                }
            ]
        try:
            rows = xlsx.read_first_sheet(content)
        except Exception as error:
            return [
                {
                    "row_no": 1,
                    "status": "unreadable",
                    "reason": f"{type(error).__name__}: {error}",
                }
            ]
        columns: dict[str, int] = {}
        header_cells = rows.pop(1, {})
        for column_no, (_, header) in header_cells.items():
            first_column_no = columns.setdefault(header.lower(), column_no)
            if first_column_no != column_no:
                reason = f"Headers {header_cells[first_column_no][1]!r} and {header!r} clash once lower-cased"
                return [{"row_no": 1, "status": "header_clash", "reason": reason}]
        metadata = {
            "row_no": 1,
            "status": "ok" if rows else "empty",
            "headers": list(columns),
            "row_count": len(rows),
        }
        return [metadata] + [
            {
                "row_no": row_no,
                "cells": [
                    (name, cells[index])
                    for name, index in columns.items()
                    if index in cells
                ],
            }
            for row_no, cells in rows.items()
        ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for file in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            for row in parse_workbook(file.pop("contenido")):
                buffer.append(file | row)
                if len(buffer) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer = []
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    ship_package(files.sparkSession)
    # Parsing costs far more per byte than reading, so repartition the files across all cores first.
    repartitioned = files.select(*FILE_COLUMNS, "contenido").repartition(
        get_task_count(files.sparkSession), "archivo"
    )
    return repartitioned.mapInArrow(parse_batches, schema)


def summarize_files(sheets: DataFrame) -> DataFrame:
    """Return one row per file, with its `status`, `reason`, `headers` and `row_count`."""
    return sheets.where(col("row_no") == 1).drop("row_no", "cells")


def get_valid_files(sheets: DataFrame) -> DataFrame:
    """Return the files that can be loaded, including those with no data rows."""
    return (
        summarize_files(sheets)
        .where(~col("status").isin(*REJECTED_STATUSES))
        .select(*FILE_COLUMNS)
    )


def get_rejected_files(sheets: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, with their `status` and `reason`."""
    return (
        summarize_files(sheets)
        .where(col("status").isin(*REJECTED_STATUSES))
        .select(*FILE_COLUMNS, "status", "reason")
    )


def get_data_rows(sheets: DataFrame) -> DataFrame:
    """Return the non-empty rows below the header row."""
    return sheets.where(col("row_no") > 1).select(*FILE_COLUMNS, "row_no", "cells")


def cell(header: str, data_type: DataType | None = None) -> Column:
    """Return the cell under `header` as text or cast to `data_type`; null if empty, missing or not castable.

    Integer types accept only whole numbers and all-digit text.
    """
    raw_cell = try_element_at("cells", lit(header))
    text = raw_cell["text"]
    if isinstance(data_type, IntegralType):
        text = when((raw_cell["kind"] == "whole") | text.rlike(r"\A[0-9]+\z"), text)
    return text if data_type is None else text.try_cast(data_type)


def _explode_cells(sheets: DataFrame) -> DataFrame:
    """Return one (`column_name`, `kind`, `text`) row per cell and per header. Headers have the kind `header`."""

    def to_struct(name: Column, kind: Column, text: Column) -> Column:
        return struct(name.alias("column_name"), kind.alias("kind"), text.alias("text"))

    headers = transform("headers", lambda name: to_struct(name, lit("header"), name))
    values = transform(
        map_entries("cells"),
        lambda kv: to_struct(kv["key"], kv["value"]["kind"], kv["value"]["text"]),
    )
    return sheets.select(inline(coalesce(headers, values)))


def profile_columns(sheets: DataFrame) -> DataFrame:
    """Return each header's number of `files`, cell counts by kind and coarse inferred type."""
    counts = (
        _explode_cells(sheets)
        .groupBy("column_name")
        .agg(
            count_if(col("kind") == "header").alias("files"),
            *(
                count_if(col("kind") == kind).alias(f"{kind}_cells")
                for kind in xlsx.CELL_KINDS
            ),
        )
    )
    kind_counts = {kind: col(f"{kind}_cells") for kind in xlsx.CELL_KINDS}
    total = sum(kind_counts.values())
    inferred_type = (
        when(total == 0, "string")
        .when(kind_counts["whole"] == total, "bigint")
        .when(kind_counts["whole"] + kind_counts["fraction"] == total, "double")
        .when(kind_counts["date"] == total, "date")
        .when(kind_counts["boolean"] == total, "boolean")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type)


def infer_schema(sheets: DataFrame) -> StructType:
    """Infer a single lossless schema for all sheets, with columns sorted in code-point order.

    If there are more than `MAX_COLUMNS` headers, the map column `other_cells` is appended.
    """
    kind, text = col("kind"), col("text")
    is_whole = kind == "whole"
    number = text.try_cast(_SPARK_TYPES["decimal"])
    is_datetime = (kind == "date") & text.try_cast("timestamp_ntz").isNotNull()
    type_checks = {
        "bigint": is_whole & text.try_cast("bigint").isNotNull(),
        "decimal": is_whole & number.isNotNull(),
        "double": (kind == "fraction") | is_whole & (F.abs(number) <= 2**53),
        "date": is_datetime & (length(text) == len("YYYY-MM-DD")),
        "timestamp": is_datetime,
        "boolean": kind == "boolean",
    }
    cell_count = count_if(kind != "header")
    inferred_type = coalesce(
        *(
            when((cell_count > 0) & (count_if(type_checks[name]) == cell_count), name)
            for name in _SPARK_TYPES
        )
    )
    columns = (
        _explode_cells(sheets)
        .groupBy("column_name")
        .agg(
            inferred_type,
            count_if(kind == "header").alias("files"),
            cell_count.alias("cells"),
        )
        .orderBy(desc("files"), desc("cells"), "column_name")
        .take(MAX_COLUMNS + 1)
    )
    schema = StructType()
    for name, type_name, *_ in sorted(columns[:MAX_COLUMNS]):
        schema.add(name, _SPARK_TYPES.get(type_name, StringType()))
    return (
        schema.add(_make_unique_name("other_cells", schema), _OTHER_CELLS_TYPE)
        if len(columns) > MAX_COLUMNS
        else schema
    )


def apply_schema(sheets: DataFrame, schema: StructType) -> DataFrame:
    """Project every data row to `archivo` and the columns of `schema`.

    A map column collects the text of all cells that have no column of their own. A sheet column
    named `archivo` is suffixed with underscores to avoid a name collision.
    """
    column_names = [
        field.name for field in schema if field.dataType != _OTHER_CELLS_TYPE
    ]
    other_cells = transform_values(
        map_filter("cells", lambda name, _: ~name.isin(column_names)),
        lambda _, value: value["text"],
    )
    values = (
        (
            other_cells
            if field.dataType == _OTHER_CELLS_TYPE
            else cell(field.name, field.dataType)
        )
        for field in schema
    )
    output_names = (
        _make_unique_name(name, schema) if name == "archivo" else name
        for name in schema.names
    )
    return (
        get_data_rows(sheets).select("archivo", *values).toDF("archivo", *output_names)
    )


def _make_unique_name(name: str, schema: StructType) -> str:
    return _make_unique_name(f"{name}_", schema) if name in schema.names else name


def ingest_workbooks(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Load the data rows of all valid workbooks under `path`, inferring a schema if none is given.

    Logs a warning with the number of rejected files; `jobs.catalog.load_route_catalog` also stores the reasons.
    """
    sheets = materialize(read_sheets(read_workbook_files(spark, path)))
    if rejected_count := get_rejected_files(sheets).count():
        log.warning("%d workbooks under %s cannot be loaded", rejected_count, path)
    return apply_schema(sheets, infer_schema(sheets) if schema is None else schema)
