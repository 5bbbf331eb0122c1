"""Approximate queries based on sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs.validations import store_card_sketches
from farelane.plans import estimates
from farelane.queries.common import RUN_DATE, WITH_EVENTS
from farelane.sources.inputs import Inputs
from farelane.workspace import new_scratch_path


def approx_route_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct device counts used in all nine operating averages."""
    return estimates.approx_route_devices(
        Inputs.from_folder(spark, data_dir).events(), RUN_DATE
    )


def approx_cards_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily card sketches per route, then use them to estimate distinct riders per period."""
    events = Inputs.from_folder(spark, data_dir).events()
    return estimates.approx_cards_rollup(
        store_card_sketches(events, new_scratch_path(spark, "card-sketches"))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of event ingestion delay per ticketing operator and month."""
    return estimates.approx_delay_quantiles(
        Inputs.from_folder(spark, data_dir).received_events()
    )


def approx_heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cards that account for at least 0.1% of all validations."""
    return estimates.approx_heavy_cards(Inputs.from_folder(spark, data_dir).events())


APPROX_HEAVY_CARDS_SQL = f"""{WITH_EVENTS}
SELECT serialmediopago, count(*) AS validations_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM e WHERE validation AND serialmediopago IS NOT NULL GROUP BY serialmediopago
QUALIFY validations_estimate * 1000 >= total
"""
