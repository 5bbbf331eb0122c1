"""Clustering of routes by their hourly weekday demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, broadcast, col, lit, when

from farelane.functions.codes import normalize_route
from farelane.functions.times import event_hour
from farelane.operators.activity import count_validations
from farelane.operators.filters import filter_day_type, timed_validations
from farelane.workspace import materialize

_HOURS = range(24)

# K-means can produce an empty cluster, in which case it is restarted with a different seed.
_NUM_RESTARTS = 10

# K-means initialization samples per partition, so a reproducible fit requires fixed partitioning and row order.
_PARTITIONS = 8


def route_profiles(tx: DataFrame, min_validations: int) -> DataFrame:
    """Return weekday `validaciones` and hourly shares (`profile`) for routes with at least `min_validations`."""
    weekday_validations = filter_day_type(timed_validations(tx), "lun_vie")
    total = F.sum("validaciones")
    hourly_shares = (
        F.sum(when(col("hora") == hour, col("validaciones")).otherwise(0)) / total
        for hour in _HOURS
    )
    return (
        count_validations(
            weekday_validations,
            [normalize_route().alias("route"), event_hour().alias("hora")],
        )
        .groupBy("route")
        .agg(total.alias("validaciones"), array(*hourly_shares).alias("profile"))
        .filter(col("validaciones") >= min_validations)
    )


def cluster_route_profiles(
    tx: DataFrame, clusters: int = 4, min_validations: int = 50
) -> DataFrame:
    """Return each route's k-means `cluster_id` and its squared `distance` to the cluster centroid."""
    profiles = materialize(route_profiles(tx, min_validations))
    clustered = _assign_clusters(profiles, clusters)
    centroids = clustered.groupBy("cluster_id").agg(
        array(*(avg(col("profile")[h]) for h in _HOURS)).alias("centre")
    )
    squared_distance = sum(
        (col("profile")[hour] - col("centre")[hour]) ** 2 for hour in _HOURS
    )
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "route", "validaciones", "cluster_id", squared_distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    distinct_profiles = sorted(
        row.profile for row in profiles.select("profile").distinct().take(clusters + 1)
    )
    if len(distinct_profiles) <= clusters:
        profile_array = array(*map(lit, distinct_profiles)).cast("array<array<double>>")
        return profiles.withColumn(
            "cluster_id", array_position(profile_array, col("profile")).cast("int") - 1
        )
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    training_df = (
        features_df.repartition(_PARTITIONS, "route")
        .sortWithinPartitions("route")
        .cache()
    )
    try:
        kmeans = KMeans(
            k=clusters, predictionCol="cluster_id", initSteps=5, maxIter=100, tol=0
        )
        for seed in range(_NUM_RESTARTS):
            model = kmeans.fit(training_df, {kmeans.seed: seed})
            if all(model.summary.clusterSizes):
                break
    finally:
        training_df.unpersist()
    return model.transform(features_df).drop("features")
