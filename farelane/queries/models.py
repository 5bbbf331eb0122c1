"""Queries that train and apply models on the events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farelane.models import (
    clocks,
    day_types,
    device_faults,
    device_routes,
    forecasts,
    late_arrivals,
    route_clusters,
    timetables,
)
from farelane.queries.common import (
    CATALOGUED_ROUTES_CTE,
    EVENT_FIELDS,
    RUN_DATE,
    WITH_EVENTS,
)
from farelane.sources.inputs import Inputs

# Training cutoffs: models are trained on earlier days and applied from these dates onward.
FORECAST_FROM = dt.date(2024, 7, 1)
CLASSIFY_FROM = dt.date(2024, 6, 1)


def forecast_route_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route's validations for the coming week and return them with the actuals."""
    return forecasts.forecast_route_validations(
        Inputs.from_folder(spark, data_dir).events(), FORECAST_FROM
    )


def forecast_hourly_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast device counts per route and hour for the coming week and return them with the actuals."""
    return forecasts.forecast_hourly_fleet(
        Inputs.from_folder(spark, data_dir).events(), FORECAST_FROM
    )


def estimate_unreceived_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the late-arriving validations missing from the morning report, per day and ticketing operator."""
    return late_arrivals.estimate_unreceived_validations(
        Inputs.from_folder(spark, data_dir).received_events()
    )


def cluster_route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into four groups by their weekday demand profile."""
    return route_clusters.cluster_route_profiles(
        Inputs.from_folder(spark, data_dir).events()
    )


def predict_device_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's route for each day and report whether the prediction was correct."""
    inputs = Inputs.from_folder(spark, data_dir)
    return device_routes.predict_device_routes(
        inputs.events(), inputs.routes(), FORECAST_FROM
    )


def attribute_missing_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating events that have no catalogued route, each with an imputed route where possible."""
    inputs = Inputs.from_folder(spark, data_dir)
    return device_routes.attribute_missing_routes(inputs.events(), inputs.routes())


ATTRIBUTE_MISSING_ROUTES_SQL = f"""{WITH_EVENTS}, {CATALOGUED_ROUTES_CTE},
known AS (FROM e WHERE sighting AND upper(idrutaestacion) IN (FROM catalogued)),
guessed AS (
    SELECT {EVENT_FIELDS},
           (SELECT min(c.route) FROM catalogued c
            WHERE nullif(ltrim(trim(c.route, ' '), '0'), '') = ltrim(trim(upper(idrutaestacion), ' '), '0')) AS spelled,
           (SELECT k.route FROM known k WHERE k.idsam = e.idsam AND abs(epoch_us(k.t) - epoch_us(e.t)) <= 7200e6
            ORDER BY abs(epoch_us(k.t) - epoch_us(e.t)), k.t, k.route LIMIT 1) AS nearest
    FROM e ANTI JOIN catalogued ON catalogued.route = upper(idrutaestacion) WHERE operating
)
SELECT {EVENT_FIELDS}, coalesce(spelled, nearest) AS route,
       CASE WHEN spelled IS NOT NULL THEN 'spelling' WHEN nearest IS NOT NULL THEN 'neighbour' END AS basis
FROM guessed
"""


def classify_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recent date's day type from its traffic pattern to detect holidays."""
    return day_types.classify_day_types(
        Inputs.from_folder(spark, data_dir).events(), CLASSIFY_FROM
    )


def score_faulty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all devices for inspection by how far their faults exceed the fleet baseline."""
    return device_faults.score_faulty_devices(
        Inputs.from_folder(spark, data_dir).received_events()
    )


def repair_device_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, correcting timestamps where the device clock was reset or ran ahead."""
    return clocks.repair_device_clocks(
        Inputs.from_folder(spark, data_dir).received_events()
    )


def infer_route_timetables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's typical service hours, running time and frequency bands by day type."""
    inputs = Inputs.from_folder(spark, data_dir)
    return timetables.infer_route_timetables(inputs.events(), inputs.routes(), RUN_DATE)


def timetable_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yesterday's departures in each band of the inferred timetables and flag under-served bands."""
    inputs = Inputs.from_folder(spark, data_dir)
    return timetables.timetable_adherence(inputs.events(), inputs.routes(), RUN_DATE)
