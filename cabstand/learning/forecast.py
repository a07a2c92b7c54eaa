"""Forecast daily pickups per zone several weeks ahead."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import share
from cabstand.functions.times import day_of, in_time_range

HALF_LIFE_DAYS = 42
# Prior strength: at this many trips per weekday, zone and citywide weekday seasonality have equal weight.
PATTERN_PRIOR_TRIPS = 200


def daily_pickups(
    staged: DataFrame, zones: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count one service's distinct trips for every zone in ``zones`` and ``day`` in the period, filling gaps with 0."""
    counts = (
        staged.where(
            in_time_range("pickup_datetime", first_day, last_day + timedelta(days=1))
        )
        .select("vendor_id", "pickup_datetime", "pickup_location_id")
        .distinct()
        .groupBy(
            F.col("pickup_location_id").alias("location_id"),
            day_of("pickup_datetime").alias("day"),
        )
        .agg(F.count("*").alias("trips"))
    )
    date_spine = zones.select(
        "location_id",
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"),
    )
    return date_spine.join(counts, ["location_id", "day"], "left").fillna(0)


def forecast_pickups(daily: DataFrame, first_forecast_day: date) -> DataFrame:
    """Forecast the days in ``daily`` from ``first_forecast_day`` onward, using only earlier days.

    A zone's rate is its recency-weighted level times a weekday seasonality factor, shrunk toward the citywide factor
    for low-volume zones. ``forecast_trips`` approximates the Poisson median at that rate, which minimizes absolute
    error. ``baseline_trips`` is a seasonal naive forecast that repeats the last week.
    """
    daily = daily.withColumn("weekday", F.weekday("day"))
    decay_weight = F.pow(
        0.5, F.datediff(F.lit(first_forecast_day), "day") / HALF_LIFE_DAYS
    )
    by_zone = Window.partitionBy("location_id")
    by_weekday = Window.partitionBy("weekday")
    city_factor = F.coalesce(
        share(F.sum("own_rate").over(by_weekday), F.sum("level").over(by_weekday)),
        F.lit(1.0),
    )
    zone_weight = F.col("evidence") / (F.col("evidence") + PATTERN_PRIOR_TRIPS)
    rates = (
        daily.where(F.col("day") < first_forecast_day)
        .groupBy("location_id", "weekday")
        .agg(
            (F.sum(decay_weight * F.col("trips")) / F.sum(decay_weight)).alias(
                "own_rate"
            ),
            F.sum("trips").alias("seen"),
            F.max_by("trips", "day").alias("baseline_trips"),
        )
        .withColumns(
            {
                "level": F.avg("own_rate").over(by_zone),
                "evidence": F.avg("seen").over(by_zone),
            }
        )
        .withColumn(
            "rate",
            zone_weight * F.col("own_rate")
            + (1 - zone_weight) * F.col("level") * city_factor,
        )
    )
    poisson_median = F.expr(
        "IF(rate > ln(2), greatest(floor(rate + 1 / 3 - 0.02 / rate), 1), 0)"
    ).cast("double")
    return (
        daily.where(F.col("day") >= first_forecast_day)
        .join(rates, ["location_id", "weekday"], "left")
        .select(
            "location_id",
            F.col("day").alias("forecast_date"),
            F.col("trips").alias("actual_trips"),
            poisson_median.alias("forecast_trips"),
            "baseline_trips",
        )
    )


def forecast_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecast and of the baseline."""
    errors = forecast.selectExpr(
        "sum(abs(forecast_trips - actual_trips)) AS absolute_error",
        "sum(abs(baseline_trips - actual_trips)) AS baseline_error",
    )
    return errors.first().asDict()
