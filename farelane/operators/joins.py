"""Joins between traffic and the route catalogue.

Route codes are not unique in the catalogue, so a duplicate code fans out its traffic rows. Joins on
route code are null-safe; null company and association IDs never match.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper, when

from farelane.operators.columns import project_columns
from farelane.operators.filters import filter_not_null
from farelane.operators.lookups import join_lookup

_HIERARCHY_COLUMNS = {
    "gre_id": "gre_id",
    "gre_nombre": "gre_nombre",
    "cod_catalogo": "cod_catalogo",
    "eot_nombre": "eot",
    "identificador_troncal": "troncal",
    "ruta_hex": "ruta_hex",
}


def route_hierarchy(
    routes: DataFrame, companies: DataFrame, associations: DataFrame
) -> DataFrame:
    """Return each route with its trunk, company and association, dropping routes with no company or association."""
    route_keys = routes.select(
        "ruta_hex",
        "identificador_troncal",
        col("id_eot_catalogo").alias("cod_catalogo"),
    )
    joined = route_keys.join(companies, "cod_catalogo").join(associations, "gre_id")
    return project_columns(joined, _HIERARCHY_COLUMNS)


def catalogued_routes(routes: DataFrame) -> DataFrame:
    """Return the catalogue's distinct non-null route codes, uppercased, as `route`."""
    return (
        filter_not_null(routes, "ruta_hex")
        .select(upper("ruta_hex").alias("route"))
        .distinct()
    )


def enrich_activity(activity: DataFrame, routes: DataFrame) -> DataFrame:
    """Left join activity to the route catalogue, keeping activity on unknown routes."""
    return join_lookup(activity, routes, {"idrutaestacion": "ruta_hex"})


def attach_hierarchy(hierarchy: DataFrame, measures: DataFrame) -> DataFrame:
    """Right join the hierarchy to per-route measures, keeping every measure and dropping idle routes."""
    return hierarchy.join(
        measures, col("ruta_hex").eqNullSafe(col("idrutaestacion")), "right"
    )


def reconcile_routes(hierarchy: DataFrame, counts: DataFrame) -> DataFrame:
    """Full outer join the hierarchy to per-route counts, keeping idle routes and uncatalogued traffic."""
    return hierarchy.join(
        counts, col("ruta_hex").eqNullSafe(col("idrutaestacion")), "full"
    )


def day_column(day: dt.date) -> str:
    """Return the name of the report column that holds a day's validations."""
    return f"validaciones_{day:%Y%m%d}"


def align_daily_counts(counts_by_day: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Pivot `validaciones` per route and `fecha` into one column per day, with null for missing days."""
    if not days:
        raise ValueError("A report needs at least one day")
    # Conditional sums support whole-stage codegen and need one shuffle, whereas `pivot` needs two.
    daily_sums = (
        F.sum(when(col("fecha") == day, col("validaciones"))).alias(day_column(day))
        for day in dict.fromkeys(days)
    )
    return (
        counts_by_day.filter(col("fecha").isin(*days))
        .groupBy("idrutaestacion")
        .agg(*daily_sums)
    )
