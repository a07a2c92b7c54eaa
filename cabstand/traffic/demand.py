"""Hourly demand metrics: weekly patterns, spike detection and net vehicle flow."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import share
from cabstand.functions.times import (
    HOUR,
    MINUTE,
    day_of,
    hour_start,
    micros_between,
    wall_clock,
)
from cabstand.models.dimensions import add_zone_names
from cabstand.traffic.routes import explode_trip_endpoints

BASELINE_WEEKS = 4


def compute_weekly_demand_pattern(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickups and average speed per borough, weekday (1 is Monday) and hour. Speed excludes outlier trips."""
    is_plausible = F.expr("trip_distance > 0 AND trip_distance <= 100") & F.col(
        "elapsed"
    ).between(MINUTE, 3 * HOUR)
    miles, hours = (
        F.sum(F.when(is_plausible, value))
        for value in (F.col("trip_distance"), F.col("elapsed") / HOUR)
    )
    return (
        add_zone_names(trips.where("pickup_datetime IS NOT NULL"), zones, "pickup")
        .withColumns(
            {
                "weekday": F.weekday("pickup_datetime") + 1,
                "pickup_hour": F.hour("pickup_datetime"),
                "elapsed": micros_between("pickup_datetime", "dropoff_datetime"),
            }
        )
        .groupBy("pickup_borough", "weekday", "pickup_hour")
        .agg(F.count("*").alias("trips"), share(miles, hours).alias("speed_mph"))
        .withColumn(
            "week_share",
            share("trips", F.sum("trips").over(Window.partitionBy("pickup_borough"))),
        )
        .select(
            "pickup_borough",
            "weekday",
            "pickup_hour",
            "trips",
            "week_share",
            "speed_mph",
        )
    )


def detect_demand_spikes(
    trips: DataFrame, first_day: date, min_score: float = 3
) -> DataFrame:
    """Return the hours from ``first_day`` onward in which a zone's pickups far exceeded its baseline.

    The baseline is the mean for the same weekday and hour over the preceding weeks. The score is the excess over the
    baseline, divided by a smoothed Poisson standard deviation.
    """
    same_hour_of_week = Window.partitionBy(
        "pickup_location_id", F.weekday("hour_start"), F.hour("hour_start")
    )
    baseline_window = same_hour_of_week.orderBy(
        F.unix_date(day_of("hour_start"))
    ).rangeBetween(-7 * BASELINE_WEEKS, -7)
    return (
        trips.dropna(subset=["pickup_datetime", "pickup_location_id"])
        .groupBy(
            "pickup_location_id", hour_start("pickup_datetime").alias("hour_start")
        )
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "baseline",
            F.coalesce(F.sum("trips").over(baseline_window), F.lit(0)) / BASELINE_WEEKS,
        )
        .withColumn("score", F.expr("(trips - baseline) / sqrt(baseline + 1)"))
        .where(
            (F.col("score") >= min_score)
            & (F.col("hour_start") >= wall_clock(first_day))
        )
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Return arrivals, departures and net flow per zone and hour, with the cumulative net flow since midnight."""
    day_window = Window.partitionBy("location_id", day_of("hour_start")).orderBy(
        "hour_start"
    )
    return (
        explode_trip_endpoints(trips)
        .groupBy("location_id", hour_start("time").alias("hour_start"))
        .agg(
            F.expr("count_if(direction = 'from')").alias("departures"),
            F.expr("count_if(direction = 'to')").alias("arrivals"),
        )
        .withColumn("net_flow", F.expr("arrivals - departures"))
        .withColumn("day_balance", F.sum("net_flow").over(day_window))
    )
