"""Peak number of concurrent trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.times import day_of
from cabstand.operators.layout import repartition_by_row_count


def compute_daily_peak_concurrency(
    trips: DataFrame, trip_count: int | None = None
) -> DataFrame:
    """Return the peak number of concurrent trips per service and date, and when it was first reached.

    A trip is active over the half-open interval [pickup, dropoff), which may span several days. Concurrency is a
    running sum over all pickups and dropoffs of a service. To avoid computing it in a single task, each minute and
    then each day is aggregated to its net change and peak, and only the daily aggregates are summed sequentially.
    ``trip_count`` is used to size the partitions and may be an estimate.
    """
    events = (
        trips.where("dropoff_datetime > pickup_datetime")
        .selectExpr(
            "service_type",
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (start, change)",
        )
        .withColumns(
            {
                "day": day_of("start"),
                "minute": F.expr("60 * hour(start) + minute(start)"),
            }
        )
    )
    deltas = (
        repartition_by_row_count(
            events, trip_count and 2 * trip_count, "day", "minute", "service_type"
        )
        .groupBy("day", "minute", "service_type", "start")
        .agg(F.sum("change").alias("change"))
        .selectExpr("*", "change AS rise", "start AS risen_at")
    )
    minute_stats = _merge_intervals(deltas, F.col("day"), F.col("minute"))
    day_stats = _merge_intervals(minute_stats, day_of("start")).withColumn(
        "day", day_of("start")
    )

    day_window = Window.partitionBy("service_type").orderBy("day")
    # Forward-fill trips still active at the end of a day up to the next day with events.
    last_date = F.when(
        F.col("closing") > 0, F.date_sub(F.lead("day").over(day_window), 1)
    ).otherwise(F.col("day"))
    dates = (
        day_stats.withColumn("closing", F.sum("change").over(day_window))
        .withColumns({"opening": F.expr("closing - change"), "last_date": last_date})
        .withColumn("service_date", F.explode(F.sequence("day", "last_date")))
    )
    midnight = F.col("service_date").cast("timestamp_ntz")
    no_events = F.expr("service_date > day")
    starts_at_peak = (F.col("start") > midnight) & (F.col("rise") <= 0)
    peak = (
        F.when(no_events, F.col("closing"))
        .when(starts_at_peak, F.col("opening"))
        .otherwise(F.expr("opening + rise"))
    )
    peak_at = F.when(no_events | starts_at_peak, midnight).otherwise(F.col("risen_at"))
    peaks = dates.select(
        "service_type",
        "service_date",
        peak.alias("peak_trips"),
        peak_at.alias("peak_at"),
    )
    return peaks.where("peak_trips > 0")


def _merge_intervals(intervals: DataFrame, *period_cols: Column) -> DataFrame:
    """Merge time intervals into one per period and service.

    Each interval has a ``start``, the net ``change`` in active trips, and ``rise``, the maximum cumulative change
    after any of its timestamps, first reached at ``risen_at``.
    """
    period_keys = {f"period_{i}": column for i, column in enumerate(period_cols)}
    period_window = Window.partitionBy(*period_keys, "service_type").orderBy("start")
    return (
        intervals.withColumns(period_keys)
        .withColumn(
            "height",
            F.sum("change").over(period_window) - F.col("change") + F.col("rise"),
        )
        .withColumn(
            "summit",
            F.max("height").over(Window.partitionBy(*period_keys, "service_type")),
        )
        .groupBy(*period_keys, "service_type")
        .agg(
            F.min("start").alias("start"),
            F.sum("change").alias("change"),
            F.max("height").alias("rise"),
            F.expr("min(IF(height = summit, risen_at, NULL))").alias("risen_at"),
        )
        .drop(*period_keys)
    )
