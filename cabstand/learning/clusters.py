"""Cluster zones by their hourly pickup profiles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.session import run_concurrently
from cabstand.sources.tables import materialize

HOURS = range(24)


def hourly_profiles(trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Return the trip count and ``profile`` (24 hourly pickup shares) of each zone with at least ``min_trips``."""
    shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in HOURS
    )
    return (
        trips.dropna(subset=["pickup_datetime", "pickup_location_id"])
        .groupBy(
            F.col("pickup_location_id").alias("location_id"),
            F.hour("pickup_datetime").alias("hour"),
        )
        .count()
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("trips"),
            F.expr(f"array({shares_sql})").alias("profile"),
        )
        .where(F.col("trips") >= min_trips)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster zones with k-means and add ``cluster_id``, the smallest ``location_id`` in each cluster.

    K-means runs to convergence from several fixed seeds. The model with the most non-empty clusters is selected, with
    ties broken by lowest training cost. With at most ``num_clusters`` distinct profiles, each forms its own cluster.
    """
    profiles = materialize(profiles.orderBy("location_id"), "zone-profiles")
    if profiles.select("profile").distinct().count() <= num_clusters:
        assignments = profiles.withColumn("cluster", F.col("profile"))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = partial(
            KMeans,
            k=num_clusters,
            predictionCol="cluster",
            initSteps=4,
            tol=0.0,
            maxIter=300,
        )
        models = run_concurrently(
            points.sparkSession,
            lambda seed: kmeans(seed=seed).fit(points),
            range(num_runs),
        )
        best_model = min(
            models,
            key=lambda m: (
                -sum(map(bool, m.summary.clusterSizes)),
                m.summary.trainingCost,
            ),
        )
        assignments = best_model.transform(points)
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min("location_id").alias("cluster_id")
    )
    return assignments.join(cluster_ids, "cluster").select(
        *profiles.columns, "cluster_id"
    )


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Return the zone count and mean profile of each cluster."""
    means = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("zones"), F.expr(f"array({means})").alias("profile")
    )
