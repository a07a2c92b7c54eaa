"""Traffic and fleet reports over the raw tables or the built target at ``location``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.models.trips import get_clean_trips, trip_count_upper_bound
from cabstand.sources.raw import Sources
from cabstand.traffic import demand, routes
from cabstand.traffic.concurrency import compute_daily_peak_concurrency
from cabstand.traffic.fleet import compute_min_trip_chains
from cabstand.traffic.pooling import compute_pooling_potential
from cabstand.traffic.waiting import compute_waits_after_dropoff

_DROPOFF_COLUMNS = ("dropoff_datetime", "dropoff_location_id")


def top_routes_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten busiest zone-to-zone routes per service and month."""
    sources = Sources.at(spark, location)
    return routes.get_top_routes(
        get_clean_trips(sources, "dropoff_location_id", "total_amount"), sources.zones
    )


def route_duration_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Return exact p50, p90 and p99 trip durations per route, split by rush hour and off-peak."""
    return routes.compute_duration_percentiles(
        get_clean_trips(Sources.at(spark, location), *_DROPOFF_COLUMNS)
    )


def airport_traffic_daily(spark: SparkSession, location: str) -> DataFrame:
    """Return daily trip counts and revenue to and from each airport."""
    sources = Sources.at(spark, location)
    return routes.compute_airport_traffic(
        get_clean_trips(sources, *_DROPOFF_COLUMNS, "rate_code_id", "total_amount"),
        sources.zones,
    )


def demand_by_weekday_hour(spark: SparkSession, location: str) -> DataFrame:
    """Return demand and average speed per borough, weekday and hour."""
    sources = Sources.at(spark, location)
    return demand.compute_weekly_demand_pattern(
        get_clean_trips(sources, "dropoff_datetime", "trip_distance"), sources.zones
    )


def zone_demand_spikes(
    spark: SparkSession, location: str, first_day: date = date(2019, 1, 29)
) -> DataFrame:
    """Return hourly pickup spikes per zone. Requires four weeks of history before ``first_day``."""
    return demand.detect_demand_spikes(
        get_clean_trips(Sources.at(spark, location)), first_day
    )


def zone_net_flow_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Return the net vehicle flow (arrivals minus departures) per zone and hour."""
    return demand.net_flow(
        get_clean_trips(Sources.at(spark, location), *_DROPOFF_COLUMNS)
    )


def peak_concurrent_trips(spark: SparkSession, location: str) -> DataFrame:
    """Return the peak number of concurrent trips per service and day."""
    sources = Sources.at(spark, location)
    return compute_daily_peak_concurrency(
        get_clean_trips(sources, "dropoff_datetime"), trip_count_upper_bound(sources)
    )


def wait_to_next_pickup(spark: SparkSession, location: str) -> DataFrame:
    """Return wait times between a dropoff and the next pickup in the same zone."""
    sources = Sources.at(spark, location)
    return compute_waits_after_dropoff(
        get_clean_trips(sources, *_DROPOFF_COLUMNS), trip_count_upper_bound(sources)
    )


def poolable_trips(spark: SparkSession, location: str) -> DataFrame:
    """Count the trips that could have shared a vehicle, per zone and month."""
    return compute_pooling_potential(
        get_clean_trips(
            Sources.at(spark, location), "dropoff_location_id", "passenger_count"
        )
    )


def minimum_fleet_chains(spark: SparkSession, location: str) -> DataFrame:
    """Return the minimum number of trip chains needed per day without repositioning empty vehicles between zones."""
    sources = Sources.at(spark, location)
    return compute_min_trip_chains(
        get_clean_trips(sources, *_DROPOFF_COLUMNS),
        trip_count=trip_count_upper_bound(sources),
    )
