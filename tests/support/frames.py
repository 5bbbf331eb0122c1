"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.schemas import RECEIVED_EVENTS, ROUTES
from farelane.sources.inputs import TABLE_NAMES

parse_ts = dt.datetime.fromisoformat
day = dt.date.fromisoformat


def event(
    time: str | dt.datetime | None = "2024-07-02 08:00",
    device="S1",
    route="00A0",
    **columns,
) -> dict:
    """Build a validation event with no arrival delay. `columns` overrides the default values."""
    time = parse_ts(time) if isinstance(time, str) else time
    return {
        "idsam": device,
        "consecutivoevento": 1,
        "serialmediopago": "C1",
        "fechahoraevento": time,
        "idproducto": "4d4f",
        "identidad": "E1",
        "iddispositivo": "V1",
        "montoevento": Decimal("1.50"),
        "tipoevento": 4,
        "idrutaestacion": route,
        "fecharecepcion": time,
    } | columns


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, RECEIVED_EVENTS, list(rows))


def routes(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, ROUTES, list(rows))


def with_failing_task(df: DataFrame) -> DataFrame:
    """The rows of `df`, followed by a task that fails with `broken on purpose`."""
    first_field = df.schema[0]
    failing_col = (
        raise_error("broken on purpose")
        .cast(first_field.dataType)
        .alias(first_field.name)
    )
    return df.unionByName(
        df.sparkSession.range(1).select(failing_col), allowMissingColumns=True
    )


def collect_multiset(df: DataFrame, *columns) -> Counter:
    """Collect the rows as a multiset of tuples, or of scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `result` has the same column names, types and rows as the output of `sql`.

    Row order is ignored, and floating-point values are compared with a relative tolerance of 1e-11.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connection.sql(sql).to_arrow_table()
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (c.name, "ascending")
        for c in sorted(actual.schema, key=lambda c: pa.types.is_floating(c.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.schema:
        actual_values = actual[column.name]
        expected_values = expected[column.name]
        if pa.types.is_floating(column.type):
            assert actual_values.is_null() == expected_values.is_null(), column.name
            np.testing.assert_allclose(
                actual_values.to_numpy(),
                expected_values.to_numpy(),
                rtol=1e-11,
                err_msg=column.name,
            )
        else:
            assert actual_values.to_pylist() == expected_values.to_pylist(), column.name
