"""Generic transformations that rename or clean DataFrame columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import decode, encode, regexp_replace
from pyspark.sql.types import StringType

from farelane.functions.codes import as_column

# The three bytes of an encoded surrogate, U+D800 to U+DFFF, read as ISO-8859-1 characters.
_SURROGATE_BYTES = r"\xED[\xA0-\xBF][\x80-\xBF]"


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `mapping` (old name to new name), in mapping order."""
    return df.select(*(as_column(old).alias(new) for old, new in mapping.items()))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name, raising `ValueError` if two names would collide."""
    original_names: dict[str, str] = {}
    for name in df.columns:
        lower_name = name.lower()
        if lower_name in original_names:
            raise ValueError(
                f"Columns {original_names[lower_name]!r} and {name!r} clash once lower-cased"
            )
        original_names[lower_name] = name
    return df.toDF(*original_names)


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Remove surrogate code points, which UTF-8 cannot encode, from every string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: _strip_surrogates(as_column(name)) for name in string_cols}
    )


def _strip_surrogates(text: Column) -> Column:
    # Match on bytes: decoding as UTF-8 would make surrogates indistinguishable from genuine U+FFFD characters.
    latin1_text = decode(text.cast("binary"), "ISO-8859-1")
    return encode(regexp_replace(latin1_text, _SURROGATE_BYTES, ""), "ISO-8859-1").cast(
        "string"
    )
