"""Analyses of the zone graph over the raw tables or the built target at ``location``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.graph.communities import find_communities
from cabstand.graph.paths import shortest_paths
from cabstand.graph.rank import pagerank
from cabstand.models.fact import trip_duration_minutes
from cabstand.models.trips import ROUTE_KEY, get_clean_trips
from cabstand.operators.ranking import exact_percentiles
from cabstand.sources.raw import Sources
from cabstand.sources.tables import materialize

MIN_TRIPS_PER_LINK = 3
MAX_LINK_MINUTES = 180


def zone_flow_rank(spark: SparkSession, location: str) -> DataFrame:
    """Compute each zone's PageRank, weighted by trip count, along with its total departures and arrivals."""
    sources = Sources.at(spark, location)
    flows = _count_zone_flows(sources)
    totals = (
        flows.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, departures, arrivals)"
        )
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    scores = pagerank(sources.zones.selectExpr("location_id AS node"), flows).join(
        totals, "node", "left"
    )
    return scores.fillna(0).selectExpr(
        "node AS location_id", "departures", "arrivals", "score"
    )


def zone_fastest_paths(spark: SparkSession, location: str) -> DataFrame:
    """Compute the shortest travel times between zones, using each route's median duration as its edge length."""
    durations = (
        get_clean_trips(
            Sources.at(spark, location), "dropoff_datetime", "dropoff_location_id"
        )
        .where("pickup_location_id != dropoff_location_id")
        .select(*ROUTE_KEY, trip_duration_minutes())
        .toDF("source", "target", "minutes")
        .where(F.col("minutes").between(1, MAX_LINK_MINUTES))
    )
    medians = exact_percentiles(
        durations, ["source", "target"], "minutes", {"length": 50}
    )
    edges = materialize(
        medians.where(F.col("n") >= MIN_TRIPS_PER_LINK).drop("n"), "zone-links"
    )
    return (
        shortest_paths(edges)
        .join(
            edges.withColumnRenamed("length", "direct_minutes"),
            ["source", "target"],
            "left",
        )
        .withColumnsRenamed(
            {
                "source": "from_location_id",
                "target": "to_location_id",
                "length": "minutes",
            }
        )
    )


def zone_communities(spark: SparkSession, location: str) -> DataFrame:
    """Cluster zones into service areas by trip flow, with modularity at least as high as grouping by borough."""
    sources = Sources.at(spark, location)
    edges = (
        _count_zone_flows(sources)
        .where("source != target")
        .selectExpr(
            "stack(2, source, target, target, source) AS (source, target)", "weight"
        )
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    trip_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("trips")
    )
    borough_id = F.min("location_id").over(Window.partitionBy("borough"))
    borough_communities = sources.zones.select(
        F.col("location_id").alias("node"), borough_id.alias("community")
    )
    communities = find_communities(
        edges, borough_communities.join(trip_counts, "node", "left_semi")
    )
    return trip_counts.join(communities, "node").toDF(
        "location_id", "trips", "community_id"
    )


def _count_zone_flows(sources: Sources) -> DataFrame:
    """Count clean trips (``weight``) per ``source`` and ``target`` zone, keeping only zones in the lookup table."""
    flows = (
        get_clean_trips(sources, "dropoff_location_id")
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("source", "target", "weight")
    )
    for join_key in ("source", "target"):
        flows = flows.join(
            sources.zones.select(F.col("location_id").alias(join_key)),
            join_key,
            "left_semi",
        )
    return materialize(flows, "zone-flows")
