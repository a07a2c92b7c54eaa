"""Ride-pooling potential: trips that could have shared a vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import floor_div, share
from cabstand.functions.times import MINUTE, epoch_micros, month_of
from cabstand.models.trips import ROUTE_KEY

_WINDOWS_PER_BLOCK = 24


def compute_pooling_potential(
    trips: DataFrame, max_gap: int = 5 * MINUTE, seats: int = 4
) -> DataFrame:
    """Count poolable trips and their matches per pickup zone and month.

    Two trips match if they share a route, start within ``max_gap`` microseconds of each other and have at most
    ``seats`` passengers combined. Matches are counted as the difference of two running counts per party size, without
    materializing pairs. Each route is split into time blocks, and trips near a block boundary are replicated to the
    adjacent block.
    """
    block_width = max_gap * _WINDOWS_PER_BLOCK
    blocks = F.sequence(
        floor_div(f"(time - {max_gap})", block_width),
        floor_div(f"(time + {max_gap})", block_width),
    )
    candidates = (
        trips.dropna(subset=["pickup_datetime", *ROUTE_KEY])
        .where("passenger_count >= 1")
        .withColumn("time", epoch_micros("pickup_datetime"))
        .withColumn("block", F.explode(blocks))
    )
    block_window = Window.partitionBy("block", *ROUTE_KEY).orderBy("time")
    through_end = block_window.rangeBetween(Window.unboundedPreceding, max_gap)
    before_start = block_window.rangeBetween(Window.unboundedPreceding, -max_gap - 1)
    passengers = F.col("passenger_count")
    match_count = F.lit(0)
    for party_size in range(1, seats):
        eligible_count = F.count_if(passengers <= seats - party_size)
        matches = (
            eligible_count.over(through_end)
            - eligible_count.over(before_start)
            - int(party_size <= seats - party_size)
        )
        match_count = F.when(passengers == party_size, matches).otherwise(match_count)
    return (
        candidates.withColumn("partners", match_count)
        .where(F.col("block") == floor_div("time", block_width))
        .groupBy(
            "pickup_location_id", month_of("pickup_datetime").alias("pickup_month")
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("partners") > 0).alias("poolable"),
            F.sum("partners").alias("partner_links"),
        )
        .withColumn("poolable_share", share("poolable", "trips"))
    )
