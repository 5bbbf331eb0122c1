"""Classification of dates as weekday, Saturday or Sunday from their traffic, used to detect holidays."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    get,
    lit,
    median,
    sequence,
    sqrt,
    when,
)

from farelane.functions.periods import DAY_TYPES, day_type
from farelane.functions.times import event_date, event_hour
from farelane.operators.filters import filter_not_null, operating_events
from farelane.schemas import EVENT_TIME
from farelane.workspace import materialize

# Length of the trailing window whose median is the baseline for a day's volume.
BASELINE_DAYS = 14

# Inclusive hour ranges for the early peak, late morning and evening.
_PARTS_OF_DAY = ((4, 6), (8, 11), (17, 22))


def classify_day_types(tx: DataFrame, first_day: dt.date) -> DataFrame:
    """Return each date from `first_day` on with its calendar `tipo_dia` and the type predicted from traffic.

    A Gaussian naive Bayes model is trained on the earlier dates. A date whose `predicted` type differs
    from the calendar is a holiday candidate. Without training data, every date is predicted as a weekday.
    """
    daily_features = materialize(day_features(tx))
    training_days = daily_features.filter((col("fecha") < first_day) & col("has_level"))
    labels = sorted(
        row.tipo_dia
        for row in training_days.select("tipo_dia").distinct().take(len(DAY_TYPES))
    )
    scoring_days = daily_features.filter(col("fecha") >= first_day)
    if len(labels) < 2:
        return scoring_days.select(
            "fecha",
            "tipo_dia",
            "events",
            lit([*labels, DAY_TYPES[0]][0]).alias("predicted"),
        )
    feature_vector = array_to_vector(col("features"))
    # Weight samples by baseline traffic, since days in high-volume periods are less noisy.
    model = NaiveBayes(modelType="gaussian", weightCol="level").fit(
        training_days.withColumns(
            {
                "features": feature_vector,
                "label": array_position(lit(labels), col("tipo_dia")) - 1,
            }
        )
    )
    predicted = get(lit(labels), col("prediction").cast("int")).alias("predicted")
    return model.transform(scoring_days.withColumn("features", feature_vector)).select(
        "fecha", "tipo_dia", "events", predicted
    )


def day_features(tx: DataFrame) -> DataFrame:
    """Build features per date: volume relative to the baseline `level`, and its share in each part of the day."""
    day_part_shares = [
        count_if(event_hour().between(first_hour, last_hour)) / count("*")
        for first_hour, last_hour in _PARTS_OF_DAY
    ]
    daily_traffic = (
        filter_not_null(operating_events(tx), EVENT_TIME)
        .groupBy(event_date().alias("fecha"))
        .agg(count("*").alias("events"), array(*day_part_shares).alias("shares"))
    )
    is_current_day = col("days_later") == 0
    return (
        daily_traffic.withColumn(
            "days_later", explode(sequence(lit(0), lit(BASELINE_DAYS)))
        )
        .groupBy(date_add("fecha", "days_later").alias("fecha"))
        .agg(
            F.max(when(is_current_day, col("events"))).alias("events"),
            F.max(when(is_current_day, col("shares"))).alias("shares"),
            median(when(~is_current_day, col("events"))).alias("level"),
        )
        .filter(col("events").isNotNull())
        .select(
            "fecha",
            day_type("fecha").alias("tipo_dia"),
            "events",
            "level",
            col("level").isNotNull().alias("has_level"),
            array_prepend(
                "shares", sqrt(col("events") / coalesce("level", "events"))
            ).alias("features"),
        )
    )
