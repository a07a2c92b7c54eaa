"""Minimum number of trip chains needed to serve a day's trips without repositioning empty vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import floor_div
from cabstand.functions.times import MINUTE, day_of, epoch_micros
from cabstand.models.trips import ROUTE_KEY
from cabstand.operators.layout import repartition_by_row_count
from cabstand.traffic.routes import explode_trip_endpoints

_QUEUE_KEYS = ("location_id", "pickup_date", "service_type")
_WAITS_PER_BLOCK = 6

# Queue state: `handovers` counts dropoffs matched to pickups so far; `supply` is that plus the vehicles still waiting.
_EMPTY_QUEUE_STATE = "named_struct('handovers', 0L, 'supply', 0L)"
_UNLIMITED_QUEUE_STATE = "named_struct('handovers', 0L, 'supply', shiftleft(1L, 60))"
_APPLY_EVENT_LAMBDA = """(queue, now) -> named_struct(
    'handovers', least(queue.supply + now.arrivals, queue.handovers + least(now.recent_arrivals, now.departures)),
    'supply', least(queue.supply + now.arrivals, queue.handovers + now.recent_arrivals))"""
_APPLY_CHUNK_LAMBDA = """(queue, piece) -> named_struct(
    'handovers', least(queue.supply + piece.if_empty.handovers, queue.handovers + piece.if_full.handovers),
    'supply', least(queue.supply + piece.if_empty.supply, queue.handovers + piece.if_full.supply))"""


def compute_min_trip_chains(
    trips: DataFrame,
    max_wait: int = 30 * MINUTE,
    piece_size: int = 10_000,
    trip_count: int | None = None,
) -> DataFrame:
    """Count trips and the exact minimum number of chains covering each trip once, per service and pickup date.

    A trip may follow one that ended in its pickup zone at most ``max_wait`` microseconds earlier. Each such match
    saves a chain, and zones do not compete for vehicles, so each zone is an independent queue. Assigning waiting
    vehicles to departures in FIFO order maximizes the number of matches.

    Although a queue is sequential, it is processed in chunks of at most ``piece_size`` timestamps. Each chunk is
    simulated twice: starting with no vehicles and with unlimited vehicles. Starting with ``w`` vehicles, each result
    is ``min(if_empty + w, if_full)``, so the chunks can be combined exactly afterwards.

    ``trip_count`` is used to size the partitions and may be an estimate.
    """
    sorted_events = "sort_array(collect_list(struct(time, arrivals, departures, recent_arrivals))) AS instants"
    chunks = (
        _build_queue_events(trips, max_wait, trip_count)
        .groupBy("block", *_QUEUE_KEYS, F.expr(f"place DIV {piece_size} AS piece"))
        .agg(F.expr("sum(departures) AS trips"), F.expr(sorted_events))
        .selectExpr(
            "*",
            f"aggregate(instants, {_EMPTY_QUEUE_STATE}, {_APPLY_EVENT_LAMBDA}) AS if_empty",
            f"aggregate(instants, {_UNLIMITED_QUEUE_STATE}, {_APPLY_EVENT_LAMBDA}) AS if_full",
        )
    )
    chunk_results = "sort_array(collect_list(struct(block, piece, if_empty, if_full)))"
    match_count = f"aggregate({chunk_results}, {_EMPTY_QUEUE_STATE}, {_APPLY_CHUNK_LAMBDA}).handovers AS handovers"
    queue_totals = chunks.groupBy(*_QUEUE_KEYS).agg(
        F.expr("sum(trips) AS trips"), F.expr(match_count)
    )
    return queue_totals.groupBy("service_type", "pickup_date").agg(
        F.expr("sum(trips) AS trips"), F.expr("sum(trips - handovers) AS chains")
    )


def _build_queue_events(
    trips: DataFrame, max_wait: int, trip_count: int | None
) -> DataFrame:
    """Count arrivals, departures and arrivals within the last ``max_wait``, per queue and timestamp.

    Each queue is split into time blocks that are sorted in parallel; ``place`` is the row number within a block.
    """
    block_width = max_wait * _WAITS_PER_BLOCK
    is_arrival = F.col("direction") == "to"
    # Replicate arrivals near the end of a block to the next block, where they still count as recent.
    last_block = F.when(
        is_arrival, floor_div(f"(time + {max_wait})", block_width)
    ).otherwise(floor_div("time", block_width))
    block_window = Window.partitionBy("block", *_QUEUE_KEYS).orderBy("time")
    expired = F.sum("arrivals").over(
        block_window.rangeBetween(Window.unboundedPreceding, -max_wait - 1)
    )
    recent_arrivals = F.sum("arrivals").over(block_window) - F.coalesce(
        expired, F.lit(0)
    )
    valid_trips = trips.dropna(subset=ROUTE_KEY).where(
        "dropoff_datetime > pickup_datetime"
    )
    events = (
        explode_trip_endpoints(
            valid_trips.withColumn("pickup_date", day_of("pickup_datetime"))
        )
        .withColumn("time", epoch_micros("time"))
        .withColumn(
            "block", F.explode(F.sequence(floor_div("time", block_width), last_block))
        )
    )
    return (
        repartition_by_row_count(
            events, trip_count and 2 * trip_count, "block", *_QUEUE_KEYS
        )
        .groupBy("block", *_QUEUE_KEYS, "time")
        .agg(
            F.count_if(is_arrival).alias("arrivals"),
            F.count_if(~is_arrival).alias("departures"),
        )
        .withColumns(
            {
                "recent_arrivals": recent_arrivals,
                "place": F.row_number().over(block_window),
            }
        )
        .where(F.col("block") == floor_div("time", block_width))
    )
