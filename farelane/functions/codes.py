"""Column expressions for event keys and route codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, ltrim, nullif, trim, upper


def as_column(column: Column | str) -> Column:
    """Return a Column as is, or resolve a string as a literal column name, escaping dots and backticks."""
    if isinstance(column, str):
        return col("`" + column.replace("`", "``") + "`")
    return column


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df` (case-insensitive)."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def event_key(
    device: Column | str = "idsam",
    sequence: Column | str = "consecutivoevento",
    card: Column | str = "serialmediopago",
) -> Column:
    """Concatenate device, sequence number and card without a separator. Returns null if any part is null."""
    return concat(
        *(as_column(part).cast("string") for part in (device, sequence, card))
    )


def normalize_route(
    code: Column | str = "idrutaestacion", null_value: str = "NONE"
) -> Column:
    """Return the route code as an uppercase, untrimmed string, replacing null with `null_value`."""
    return coalesce(upper(as_column(code).cast("string")), lit(null_value))


def canonicalize_route(code: Column | str) -> Column:
    """Uppercase the code and strip surrounding spaces and leading zeros. Returns null if the result is empty."""
    return nullif(ltrim(trim(upper(code)), lit("0")), lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether a string is null, empty or contains only spaces."""
    return coalesce(trim(text), lit("")) == ""
