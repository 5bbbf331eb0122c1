"""Prediction of the route a device serves, used to impute missing or unknown routes on events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    desc_nulls_last,
    last,
    least,
    lit,
    struct,
    upper,
    when,
)

from farelane.functions.codes import canonicalize_route
from farelane.functions.times import event_date, interval
from farelane.operators.filters import (
    device_observations,
    filter_not_null,
    operating_events,
)
from farelane.operators.joins import catalogued_routes
from farelane.operators.lookups import join_lookup
from farelane.operators.sequences import assign_overlapping_slices
from farelane.plans.runs import MAX_SHIFT_GAP
from farelane.schemas import EVENT_TIME
from farelane.workspace import materialize

# Half-life of the exponential decay applied to past service days.
HALF_LIFE_DAYS = 14


def predict_device_routes(
    tx: DataFrame, routes: DataFrame, first_day: dt.date
) -> DataFrame:
    """Return the `predicted_route` per device and day from `first_day` on, and whether it was correct (`hit`).

    Each earlier day on which a device served a catalogued route is a recency-weighted vote for that
    route. A device without such history falls back to the most common usual route across devices.
    """
    catalogue = catalogued_routes(routes)
    observations = device_observations(tx).select(
        "idsam", event_date().alias("fecha"), upper("idrutaestacion").alias("code")
    )
    service_days = materialize(
        join_lookup(observations, catalogue, {"code": "route"}).drop("code").distinct()
    )
    top_routes = materialize(
        usual_routes(filter_not_null(service_days, "route"), first_day)
    )
    return (
        service_days.filter(col("fecha") >= first_day)
        .join(top_routes, "idsam", "left")
        .withColumns(
            {
                "has_history": col("usual_route").isNotNull(),
                "predicted_route": coalesce(
                    "usual_route", lit(_most_common_route(top_routes, catalogue))
                ),
            }
        )
        .groupBy("idsam", "fecha", "has_history", "predicted_route")
        .agg(
            count("route").alias("known_routes"),
            bool_or(col("route") == col("predicted_route")).alias("hit"),
        )
        .select(
            "idsam", "fecha", "has_history", "known_routes", "predicted_route", "hit"
        )
    )


def usual_routes(service_days: DataFrame, first_day: dt.date) -> DataFrame:
    """Return each device's `usual_route`: the `route` with the most recency-weighted days before `first_day`."""
    weight = F.pow(0.5, datediff(lit(first_day), "fecha") / HALF_LIFE_DAYS)
    return (
        service_days.filter(col("fecha") < first_day)
        .groupBy("idsam", "route")
        # Integer weights sum exactly in any order, which keeps tie-breaking deterministic.
        .agg(F.sum(ceil(weight * 10**12)).alias("votes"))
        .groupBy("idsam")
        .agg(F.min(struct(-col("votes"), "route"))["route"].alias("usual_route"))
    )


def _most_common_route(top_routes: DataFrame, catalogue: DataFrame) -> str | None:
    device_counts = top_routes.groupBy(col("usual_route").alias("route")).count()
    top_row = (
        catalogue.join(device_counts, "route", "left")
        .orderBy(desc_nulls_last("count"), "route")
        .first()
    )
    return top_row.route if top_row else None


def attribute_missing_routes(
    tx: DataFrame, routes: DataFrame, within: dt.timedelta = MAX_SHIFT_GAP
) -> DataFrame:
    """Return operating events with a missing or uncatalogued route code, each with an imputed `route`.

    `basis` is `spelling` if the code matches a catalogued route, ignoring spaces and leading zeros.
    Otherwise it is `neighbour` if the device was observed on a catalogued route at most `within` before
    or after; the nearest observation is used, with ties going to the earlier one. If neither applies,
    `route` and `basis` are null.
    """
    catalogue = catalogued_routes(routes)
    canonical_lookup = catalogue.groupBy(
        canonicalize_route("route").alias("loose")
    ).agg(F.min("route").alias("respelled"))
    events = join_lookup(
        operating_events(tx).withColumn("code", upper("idrutaestacion")),
        catalogue,
        {"code": "route"},
    )
    unmatched = (
        events.filter(col("route").isNull())
        .drop("route")
        .withColumn("loose", canonicalize_route("code"))
    )
    unmatched = join_lookup(
        unmatched, filter_not_null(canonical_lookup, "loose"), ["loose"]
    )
    unmatched = unmatched.join(
        materialize(_nearest_routes(device_observations(events), within)),
        ["idsam", EVENT_TIME],
        "left",
    )
    basis = when(col("respelled").isNotNull(), "spelling").when(
        col("nearest").isNotNull(), "neighbour"
    )
    return unmatched.select(
        *tx.columns,
        coalesce("respelled", "nearest").alias("route"),
        basis.alias("basis"),
    )


def _nearest_routes(observations: DataFrame, within: dt.timedelta) -> DataFrame:
    """Find the `nearest` known route in time for each device and timestamp with a null `route`."""
    event_time = col(EVENT_TIME)
    routes_by_timestamp = observations.groupBy("idsam", EVENT_TIME).agg(
        F.min("route").alias("route"), bool_or(col("route").isNull()).alias("lacking")
    )
    slice_window = Window.partitionBy("idsam", "slice").rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_known = last(
        when(col("route").isNotNull(), struct(event_time.alias("time"), "route")),
        ignorenulls=True,
    )
    gap_before = event_time - col("before.time")
    gap_after = col("after.time") - event_time
    max_gap = interval(within)
    nearest = when(gap_before <= least(gap_after, max_gap), col("before.route")).when(
        gap_after <= max_gap, col("after.route")
    )
    return (
        assign_overlapping_slices(
            routes_by_timestamp, EVENT_TIME, back=within, ahead=within
        )
        .withColumn("before", last_known.over(slice_window.orderBy(event_time)))
        .withColumn("after", last_known.over(slice_window.orderBy(event_time.desc())))
        .filter(col("at_home") & col("lacking"))
        .select("idsam", EVENT_TIME, nearest.alias("nearest"))
    )
