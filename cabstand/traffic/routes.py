"""Traffic metrics for zone-to-zone routes and airports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.numbers import share
from cabstand.functions.times import day_of, month_of
from cabstand.models.dimensions import add_zone_names
from cabstand.models.fact import trip_duration_minutes
from cabstand.models.trips import ROUTE_KEY
from cabstand.operators.ranking import exact_percentiles, top_n_per_group
from cabstand.reports.revenue import trip_and_revenue_aggregates

RUSH_HOUR_CONDITION = (
    "weekday(pickup_datetime) < 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18)"
)
AIRPORT_SERVICE_ZONE = "Airport"
FLAT_FARE_RATE_CODE = 2


def get_top_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by trip count per service and month, breaking ties by ascending location ids."""
    group_keys = ("service_type", "pickup_month")
    monthly = (
        trips.dropna(subset=["pickup_datetime", *ROUTE_KEY])
        .groupBy(
            "service_type",
            month_of("pickup_datetime").alias("pickup_month"),
            *ROUTE_KEY,
        )
        .agg(*trip_and_revenue_aggregates())
    )
    ranked = top_n_per_group(
        monthly, group_keys, ["trips DESC", *ROUTE_KEY], top_n, "route_rank"
    )
    enriched = add_zone_names(ranked, zones, "pickup", "dropoff")
    return enriched.select(
        *group_keys,
        "route_rank",
        *ROUTE_KEY,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        "revenue",
    )


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Return the exact p50, p90 and p99 of positive trip durations per route, split by rush hour and off-peak."""
    durations = (
        trips.dropna(subset=ROUTE_KEY)
        .select(
            *ROUTE_KEY,
            F.expr(RUSH_HOUR_CONDITION).alias("rush_hour"),
            trip_duration_minutes(),
        )
        .where("trip_duration_minutes > 0")
    )
    percents = {f"p{percent}_minutes": percent for percent in (50, 90, 99)}
    percentiles = exact_percentiles(
        durations, [*ROUTE_KEY, "rush_hour"], "trip_duration_minutes", percents
    )
    return percentiles.withColumnRenamed("n", "trips")


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode each trip into pickup and dropoff rows with ``direction`` ('from' or 'to'), ``location_id`` and ``time``.

    Endpoints with a null zone or timestamp are dropped.
    """
    endpoints = "stack(2, 'from', pickup_location_id, pickup_datetime, 'to', dropoff_location_id, dropoff_datetime)"
    return trips.selectExpr(
        "*", f"{endpoints} AS (direction, location_id, time)"
    ).dropna(subset=["location_id", "time"])


def compute_airport_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return daily trip counts, revenue and the share of flat-fare trips per airport and direction."""
    airports = zones.where(F.col("service_zone") == AIRPORT_SERVICE_ZONE).selectExpr(
        "location_id", "zone AS airport"
    )
    flat_fare_count = F.count_if(F.col("rate_code_id") == FLAT_FARE_RATE_CODE)
    return (
        explode_trip_endpoints(trips)
        .join(airports, "location_id")
        .groupBy(
            "location_id", day_of("time").alias("traffic_date"), "direction", "airport"
        )
        .agg(
            *trip_and_revenue_aggregates(),
            share(flat_fare_count, F.count("*")).alias("flat_fare_share"),
        )
    )
