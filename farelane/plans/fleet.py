"""Fleet metrics over time: size, turnover and device sharing by route and company."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    upper,
)

from farelane.functions.periods import period_start
from farelane.functions.times import event_hour
from farelane.operators.activity import daily_activity, event_date_column
from farelane.operators.filters import (
    device_observations,
    filter_before,
    filter_not_null,
    filter_previous_period,
)
from farelane.operators.graphs import group_linked_members
from farelane.operators.joins import catalogued_routes
from farelane.operators.lookups import join_lookup, join_null_safe
from farelane.schemas import EVENT_TIME
from farelane.workspace import materialize

# Routes operated jointly by many companies, regardless of the owner listed in the catalogue.
JOINT_TRUNKS = ("00A0",)


def rolling_route_fleet(tx: DataFrame, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """Count exact distinct devices per route and day, and over each trailing window of `spans` days.

    Each device-day emits +1 on its date and -1 when it leaves the window or the device is next active,
    whichever comes first. A running sum of these deltas by date gives the distinct count.
    """
    spans = sorted({1, *spans})
    deltas = [struct(col("fecha"), lit(0).alias("leaves"))] + [
        struct(
            least("next_day", date_add("fecha", span)).alias("fecha"),
            lit(span).alias("leaves"),
        )
        for span in spans
    ]
    entry_count = count_if(col("leaves") == 0)
    running_window = Window.partitionBy("idrutaestacion").orderBy("fecha")
    return (
        daily_activity(device_observations(tx))
        .withColumn(
            "next_day",
            lead("fecha").over(
                Window.partitionBy("idrutaestacion", "idsam").orderBy("fecha")
            ),
        )
        .select("idrutaestacion", inline(array(*deltas)))
        .groupBy("idrutaestacion", "fecha")
        .agg(
            *(
                (entry_count - count_if(col("leaves") == span)).alias(
                    f"devices_{span}d"
                )
                for span in spans
            )
        )
        .withColumns(
            {
                f"devices_{span}d": F.sum(f"devices_{span}d").over(running_window)
                for span in spans
            }
        )
        .filter(col("devices_1d") > 0)
    )


def fleet_turnover(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Count the devices each route retained, gained and lost between consecutive complete months."""
    current_month_start = as_of.replace(day=1)
    is_active = col("now")
    was_active = col("before")
    return (
        device_observations(filter_before(tx, current_month_start))
        .select(
            "idrutaestacion",
            "idsam",
            period_start(EVENT_TIME, "month").alias("month_start"),
        )
        .distinct()
        .withColumn("months_later", explode(lit([0, 1])))
        .groupBy(
            "idrutaestacion",
            "idsam",
            add_months("month_start", "months_later").alias("month_start"),
        )
        .agg(
            (F.min("months_later") == 0).alias("now"),
            (F.max("months_later") == 1).alias("before"),
        )
        .filter(col("month_start") < current_month_start)
        .groupBy("idrutaestacion", "month_start")
        .agg(
            count_if(is_active).alias("devices"),
            count_if(is_active & was_active).alias("kept"),
            count_if(is_active & ~was_active).alias("gained"),
            count_if(~is_active).alias("lost"),
        )
    )


def device_service_streaks(tx: DataFrame) -> DataFrame:
    """Return each device's streaks of consecutive operating days (gaps and islands).

    Each window partition holds at most one row per date.
    """
    device_window = Window.partitionBy("idsam").orderBy("fecha")
    return (
        device_observations(tx)
        .select("idsam", event_date_column(tx))
        .distinct()
        .withColumns(
            {
                "spell": date_sub("fecha", row_number().over(device_window)),
                "idle_days": datediff("fecha", lag("fecha").over(device_window)) - 1,
            }
        )
        .groupBy("idsam", "spell")
        .agg(
            F.min("fecha").alias("first_date"),
            F.max("fecha").alias("last_date"),
            count("*").cast("int").alias("active_days"),
            min_by("idle_days", "fecha").alias("idle_days_before"),
        )
        .drop("spell")
    )


def devices_across_companies(tx: DataFrame, routes: DataFrame) -> DataFrame:
    """For each pair of companies, count the devices that served routes of both on the same day.

    Only single-company routes are included. To avoid a self-join on events, pairs are generated once
    per device and distinct daily set of companies. The size of that set is bounded by the catalogue.
    """
    owners_df = (
        filter_not_null(routes, "ruta_hex")
        .groupBy(upper("ruta_hex").alias("route"))
        .agg(
            F.min("id_eot_catalogo").alias("company"),
            F.max("id_eot_catalogo").alias("last_company"),
        )
        .filter(col("company") == col("last_company"))
        .drop("last_company")
    )
    events_df = device_observations(tx).select(
        "idsam", event_date_column(tx), upper("idrutaestacion").alias("route")
    )
    return (
        join_lookup(events_df, owners_df, ["route"], "inner")
        .select("idsam", "fecha", "company")
        .distinct()
        .groupBy("idsam", "fecha")
        .agg(sort_array(collect_list("company")).alias("companies"))
        .filter(size("companies") > 1)
        .groupBy("idsam", "companies")
        .agg(count("*").alias("days"), F.max("fecha").alias("last_date"))
        .withColumn("company_a", explode("companies"))
        .withColumn(
            "company_b",
            explode(F.filter("companies", lambda company: company > col("company_a"))),
        )
        .groupBy("company_a", "company_b")
        .agg(
            count_distinct("idsam").alias("devices"),
            F.sum("days").alias("device_days"),
            F.max("last_date").alias("last_date"),
        )
    )


def vehicle_groups(tx: DataFrame) -> DataFrame:
    """Group SAM modules into connected components, linked by the validators they were installed in.

    In a group with more `modules` than `validators`, counting modules overstates the number of vehicles.
    """
    components_df = materialize(group_linked_members(tx, "idsam", via="iddispositivo"))
    sizes_df = components_df.groupBy("group_id").agg(
        count_distinct("idsam").alias("modules"),
        count_distinct("iddispositivo").alias("validators"),
    )
    return join_null_safe(
        components_df.select("idsam", "group_id").distinct(),
        materialize(sizes_df),
        ["group_id"],
    )


def fleet_pools(tx: DataFrame, routes: DataFrame, as_of: dt.date) -> DataFrame:
    """Assign catalogued routes to a `pool`: a connected component of routes that shared devices last month."""
    events_df = device_observations(filter_previous_period(tx, "month", as_of))
    route_devices_df = events_df.select(upper("idrutaestacion").alias("route"), "idsam")
    matched_df = join_lookup(
        route_devices_df, catalogued_routes(routes), ["route"], "inner"
    )
    pools_df = materialize(
        group_linked_members(matched_df, "route", via="idsam").withColumnRenamed(
            "group_id", "pool"
        )
    )
    sizes_df = pools_df.groupBy("pool").agg(
        count_distinct("route").alias("pool_routes"),
        count_distinct("idsam").alias("pool_devices"),
    )
    members_df = pools_df.select("route", "pool").distinct()
    return members_df.join(sizes_df, "pool").select(
        "route", "pool", "pool_routes", "pool_devices"
    )


def shared_route_split(
    tx: DataFrame, routes: DataFrame, joint: Sequence[str] = JOINT_TRUNKS
) -> DataFrame:
    """Split monthly device-hours on shared routes among the companies whose devices served them.

    A route is shared if it is in `joint` or is listed under several companies. Each month, a device is
    attributed to the company on whose exclusive routes it has the most device-hours. Ties resolve to the
    smallest id, and the company is null if the device served no exclusive route. `share` is the fraction
    of the route's monthly total.
    """
    company_col = "id_eot_catalogo"
    device_keys = ["month_start", "idsam"]
    owners = filter_not_null(routes, "ruta_hex", company_col).groupBy(
        upper("ruta_hex").alias("route")
    )
    owners = owners.agg(
        F.min(company_col).alias("owner"),
        (F.min(company_col) != F.max(company_col)).alias("disputed"),
    )
    hours_df = filter_not_null(device_observations(tx), "idrutaestacion").select(
        "idsam",
        upper("idrutaestacion").alias("route"),
        event_date_column(tx),
        event_hour(),
    )
    monthly_df = (
        hours_df.distinct()
        .groupBy(period_start("fecha", "month").alias("month_start"), "idsam", "route")
        .count()
    )
    is_shared = col("route").isin([code.upper() for code in joint]) | col("disputed")
    activity_df = materialize(
        join_lookup(monthly_df, owners, ["route"]).withColumn("shared", is_shared)
    )
    device_companies_df = (
        activity_df.filter(~col("shared"))
        .groupBy(*device_keys, "owner")
        .agg(F.sum("count").alias("hours"))
        .groupBy(*device_keys)
        .agg(F.min(struct(-col("hours"), "owner"))["owner"].alias(company_col))
    )
    route_total = F.sum("device_hours").over(Window.partitionBy("month_start", "route"))
    return (
        activity_df.filter("shared")
        .join(device_companies_df, device_keys, "left")
        .groupBy("month_start", "route", company_col)
        .agg(count("*").alias("devices"), F.sum("count").alias("device_hours"))
        .withColumn("share", col("device_hours") / route_total)
    )
