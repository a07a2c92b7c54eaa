"""Wait time from a dropoff to the next pickup in the same zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import floor_div, share
from cabstand.functions.times import HOUR, SECOND, epoch_micros
from cabstand.operators.layout import repartition_by_row_count
from cabstand.traffic.routes import explode_trip_endpoints


def compute_waits_after_dropoff(
    trips: DataFrame, trip_count: int | None = None
) -> DataFrame:
    """Aggregate the wait from dropoff to next pickup by service, zone and hour of day.

    Returns the number of dropoffs, the number followed by a pickup within an hour, and the mean wait of the latter.

    This is a forward as-of join, implemented as one sort per zone and hourly bucket to spread skewed zones across
    tasks. Waits over an hour are excluded, so each bucket only needs its own events and the next hour's first pickup.
    ``trip_count`` is used to size the partitions and may be an estimate.
    """
    zone_keys = ("service_type", "location_id")
    is_pickup = F.col("direction") == "from"
    events = (
        explode_trip_endpoints(trips)
        .withColumn("time", epoch_micros("time"))
        .withColumn(
            "hours_back",
            F.explode(F.when(is_pickup, F.lit([0, 1])).otherwise(F.lit([0]))),
        )
        .withColumn("hour", floor_div("time", HOUR) - F.col("hours_back"))
    )
    events = repartition_by_row_count(
        events, trip_count and 3 * trip_count, "hour", *zone_keys
    )
    # Aggregate each bucket to one row per timestamp, plus one row for all pickups replicated from the next hour.
    events_by_time = events.groupBy(
        "hour", *zone_keys, F.expr("IF(hours_back = 0, time, NULL)")
    ).agg(
        F.min("time").alias("time"),
        F.min(F.when(is_pickup, F.col("time"))).alias("pickup"),
        F.count_if(~is_pickup).alias("dropoffs"),
    )
    lookahead_window = (
        Window.partitionBy("hour", *zone_keys)
        .orderBy(F.desc("time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    served_dropoffs = F.when(F.col("wait") <= HOUR, F.col("dropoffs")).otherwise(0)
    return (
        events_by_time.withColumn(
            "wait", F.min("pickup").over(lookahead_window) - F.col("time")
        )
        .where("dropoffs > 0")
        .groupBy(
            *zone_keys, F.expr("CAST(pmod(hour, 24) AS INT)").alias("dropoff_hour")
        )
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.sum(served_dropoffs).alias("served"),
            share(
                F.sum(served_dropoffs * (F.col("wait") / SECOND)),
                F.sum(served_dropoffs),
            ).alias("mean_wait_seconds"),
        )
    )
