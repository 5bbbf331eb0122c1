"""Versioning and change tracking for the route lists that companies submit as workbooks.

`sheets` is the output of `sources.workbooks.read_sheets`. Materialize it first, or the files are
parsed again on every use. Recency is determined by file modification time, then file name, then
row number; the highest value is the latest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    count,
    inline,
    lit,
    sort_array,
    struct,
    upper,
    when,
)
from pyspark.sql.types import StructType

from farelane.functions.periods import period_start
from farelane.functions.times import (
    DAY,
    HOUR,
    event_date,
    event_hour,
    interval,
    midnight,
    time_bucket,
)
from farelane.operators.filters import filter_not_null, timed_validations
from farelane.operators.lookups import join_lookup
from farelane.operators.sequences import with_adjacent_value, with_running_aggregate
from farelane.schemas import EVENT_TIME, ROUTES
from farelane.sources.workbooks import (
    FILE_COLUMNS,
    cell,
    get_data_rows,
    summarize_files,
    infer_schema,
    get_valid_files,
    apply_schema,
)
from farelane.workspace import materialize

ENTRY_COLUMNS = ["ruta_hex", "sentido", "origen", "destino", "identificador_troncal"]

_RECENCY_COLUMNS = ["modificado", "archivo", "row_no"]


def workbook_audit(sheets: DataFrame) -> DataFrame:
    """Report each file's load status, data row count, and missing and extra headers."""
    expected_headers = lit(ROUTES.names)
    return summarize_files(sheets).select(
        "archivo",
        "status",
        "row_count",
        array_join(sort_array(array_except(expected_headers, "headers")), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except("headers", expected_headers)), ",").alias(
            "extra_columns"
        ),
    )


def catalog_rows(sheets: DataFrame) -> DataFrame:
    """Return all data rows with the catalogue schema, followed by any extra columns with inferred types."""
    extra_fields = [
        field for field in infer_schema(sheets) if field.name not in ROUTES.names
    ]
    return apply_schema(sheets, StructType([*ROUTES, *extra_fields]))


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key. Uses map-side aggregation and can be reapplied to its own output."""
    order_cols = [
        name for name in _RECENCY_COLUMNS if name in df.columns and name not in keys
    ]
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def get_latest_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheet rows of the latest valid file in each folder."""
    return sheets.join(
        get_latest_records(get_valid_files(sheets), ["carpeta"]),
        FILE_COLUMNS,
        "left_semi",
    )


def extract_route_entries(sheets: DataFrame) -> DataFrame:
    """Return the file metadata, `row_no` and raw `ENTRY_COLUMNS` values of rows with a non-null route code."""
    entries = get_data_rows(sheets).select(
        *FILE_COLUMNS, "row_no", *(cell(name).alias(name) for name in ENTRY_COLUMNS)
    )
    return filter_not_null(entries, "ruta_hex")


def master_catalog(sheets: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return the latest entry per route and direction across `sheets` and an optional `existing` result."""
    entries = extract_route_entries(sheets).withColumn("ruta_hex", upper("ruta_hex"))
    entries = entries.select(*ENTRY_COLUMNS, "archivo", "modificado", "row_no")
    return get_latest_records(
        entries if existing is None else entries.unionByName(existing),
        ["ruta_hex", "sentido"],
    )


def catalog_version_changes(sheets: DataFrame) -> DataFrame:
    """Diff each valid file against the previous one in its folder, returning the `added` and `removed` entries."""
    files = with_adjacent_value(
        get_valid_files(sheets),
        "previous_file",
        "archivo",
        keys=["carpeta"],
        order=["modificado", "archivo"],
        slices=[time_bucket("modificado", DAY)],
    )
    file_pair_keys = ["carpeta", "archivo", "previous_file"]
    signed_files = array(
        struct(col("archivo").alias("listed_in"), lit(1).alias("sign")),
        struct(col("previous_file").alias("listed_in"), lit(-1).alias("sign")),
    )
    entries = extract_route_entries(sheets).withColumn("ruta_hex", upper("ruta_hex"))
    return (
        filter_not_null(files, "previous_file")
        .select(*file_pair_keys, inline(signed_files))
        .join(
            entries.select(col("archivo").alias("listed_in"), *ENTRY_COLUMNS),
            "listed_in",
        )
        .groupBy(*file_pair_keys, *ENTRY_COLUMNS)
        .agg((F.min("sign") + F.max("sign")).alias("balance"))
        .filter(col("balance") != 0)
        .select(
            *file_pair_keys,
            when(col("balance") > 0, "added").otherwise("removed").alias("change_type"),
            *ENTRY_COLUMNS,
        )
    )


def _get_trunk_changes(sheets: DataFrame) -> DataFrame:
    """Return one row per `valid_from` timestamp at which a `route` first appears or its `troncal` changes."""
    entries = extract_route_entries(sheets).select(
        upper("ruta_hex").alias("route"),
        *_RECENCY_COLUMNS,
        col("identificador_troncal").alias("troncal"),
    )
    route_versions = with_adjacent_value(
        get_latest_records(entries, ["route", "modificado"]).drop("archivo", "row_no"),
        "before",
        struct("troncal"),
        keys=["route"],
        order=["modificado"],
        slices=[time_bucket("modificado", DAY)],
    )
    changes = route_versions.filter(~col("before").eqNullSafe(struct("troncal")))
    return materialize(
        changes.select("route", col("modificado").alias("valid_from"), "troncal")
    )


def route_trunk_history(sheets: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each route's trunk; `valid_to` is exclusive and null for the current row."""
    periods = with_adjacent_value(
        _get_trunk_changes(sheets),
        "valid_to",
        "valid_from",
        keys=["route"],
        order=["valid_from"],
        slices=[time_bucket("valid_from", DAY)],
        following=True,
    )
    return periods.select("route", "valid_from", "valid_to", "troncal")


def validations_by_catalog_version(tx: DataFrame, sheets: DataFrame) -> DataFrame:
    """Count monthly validations per trunk, using the catalogue version in effect at the time of each tap.

    Exact timestamps are only needed for hours in which the route changed trunk; all other hours are
    pre-aggregated before the shuffle. The as-of join then unions the counts and changes in time order,
    so no tap is compared with more than one version.
    """
    changes = _get_trunk_changes(sheets)
    change_hours = changes.select(
        "route", time_bucket("valid_from").alias("hour"), lit(True).alias("changing")
    )
    taps = timed_validations(tx).select(
        upper("idrutaestacion").alias("route"), EVENT_TIME
    )
    hour_start = midnight(event_date()) + interval(HOUR) * event_hour()
    counts = (
        join_lookup(
            taps.withColumn("hour", time_bucket()),
            change_hours.distinct(),
            ["route", "hour"],
        )
        .groupBy(
            "route",
            when(col("changing"), col(EVENT_TIME)).otherwise(hour_start).alias("time"),
        )
        .agg(count("*").alias("validaciones"))
    )
    is_change = col("valid_from").isNotNull()
    merged = with_running_aggregate(
        counts.unionByName(
            changes.withColumn("time", col("valid_from")), allowMissingColumns=True
        ),
        "version",
        F.max,
        when(is_change, struct("valid_from", "troncal")),
        keys=["route"],
        order=["time", is_change.desc()],
        slice_by=time_bucket("time", DAY),
    )
    return (
        merged.filter(~is_change)
        .groupBy(
            period_start("time", "month").alias("month_start"),
            col("version").isNotNull().alias("listed"),
            col("version.troncal").alias("troncal"),
        )
        .agg(F.sum("validaciones").alias("validaciones"))
    )
