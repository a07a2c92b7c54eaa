"""Detect near-duplicate trips, which a meter resent with timestamps a few seconds off and deduplication misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import floor_div
from cabstand.functions.times import HOUR, SECOND, epoch_micros
from cabstand.models.trips import ROUTE_KEY, trip_id
from cabstand.operators.components import connected_components
from cabstand.sources.tables import materialize

_MATCH_KEY = ("service_type", "vendor_id", *ROUTE_KEY)
_TIME_BLOCK_SIZE = 6 * HOUR
# A grid cell and its four forward neighbors. Adjacency is symmetric, so the other four are covered from their side.
_NEIGHBOR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def group_near_duplicates(trips: DataFrame, tolerance: int = 5 * SECOND) -> DataFrame:
    """Group clean trips of one vendor and route whose pickups and dropoffs both match within ``tolerance`` microseconds.

    Grouping is transitive. Returns each trip in a group of two or more, with the id of the group's earliest trip and
    the group size. Trip pairs are never enumerated, so the cost stays linear even with heavy skew on one route.
    """
    candidates = materialize(_find_candidate_runs(trips, tolerance), "echo-candidates")
    components = connected_components(_link_runs(candidates, tolerance)).toDF(
        "run", "component"
    )
    runs = (
        candidates.groupBy("run")
        .agg(F.min("start").alias("start"), F.count("*").alias("trips"))
        .join(components, "run", "left")
        .withColumn("component", F.coalesce("component", "run"))
    )
    groups = runs.groupBy("component").agg(
        F.min_by("run", "start").alias("group_id"), F.sum("trips").alias("group_size")
    )
    grouped_runs = runs.select("run", "component").join(
        groups.where("group_size > 1"), "component"
    )
    return candidates.join(grouped_runs, "run").select(
        "trip_id", "group_id", "group_size"
    )


def _find_candidate_runs(trips: DataFrame, tolerance: int) -> DataFrame:
    """Return near-duplicate candidates, each with a ``run``: the first trip id in its sequence of consecutive matches.

    A single sort per route and time block filters out nearly all trips and resolves most groups. Matches that cross
    a block boundary or are separated by an unrelated trip are handled by :func:`_link_runs`.
    """
    timestamped_trips = trips.dropna(
        subset=[*ROUTE_KEY, "pickup_datetime", "dropoff_datetime"]
    ).withColumns(
        {
            "start": epoch_micros("pickup_datetime"),
            "end": epoch_micros("dropoff_datetime"),
        }
    )
    block_window = Window.partitionBy(
        "block", *ROUTE_KEY, "vendor_id", "service_type"
    ).orderBy("start")
    start, end = F.col("start"), F.col("end")
    near_previous = start - F.lag(start).over(block_window) <= tolerance
    near_next = F.lead(start).over(block_window) - start <= tolerance
    near_boundary = F.pmod(start + tolerance, F.lit(_TIME_BLOCK_SIZE)) <= 2 * tolerance
    continues_run = near_previous & (
        F.abs(end - F.lag(end).over(block_window)) <= tolerance
    )
    run_start_id = F.when(F.col("continues_run"), None).otherwise(F.col("trip_id"))
    return (
        timestamped_trips.withColumn("block", floor_div("start", _TIME_BLOCK_SIZE))
        .withColumns(
            {
                "candidate": near_previous | near_next | near_boundary,
                "continues_run": continues_run,
            }
        )
        .where("candidate")
        .select("*", trip_id())
        .withColumn("run", F.last(run_start_id, ignorenulls=True).over(block_window))
        .select("trip_id", *_MATCH_KEY, "start", "end", "run")
    )


def _link_runs(candidates: DataFrame, tolerance: int) -> DataFrame:
    """Return enough edges to connect all runs in the same group, with at most five edges per trip.

    Trips are bucketed into a grid of pickup time by dropoff time, with a cell size of ``tolerance``. All trips in a
    cell match. A trip matches one in a forward neighbor if the latter's offset within its cell is no greater along
    each direction of the step. A running minimum over both cells finds such a trip if one exists.
    """
    offset_roles = [(dx, dy, ahead) for dx, dy in _NEIGHBOR_OFFSETS for ahead in (0, 1)]
    roles_sql = ", ".join(
        f"named_struct('dx', {dx}, 'dy', {dy}, 'ahead', {ahead})"
        for dx, dy, ahead in offset_roles
    )
    points = candidates.selectExpr("*", f"inline(array({roles_sql}))").withColumns(
        {
            "column": floor_div("start", tolerance) - F.expr("ahead * dx"),
            "row": floor_div("end", tolerance) - F.expr("ahead * dy"),
            "x": F.expr(f"dx * pmod(start, {tolerance})"),
            "y": F.expr(f"dy * pmod(end, {tolerance})"),
        }
    )
    cell_pair_window = Window.partitionBy(
        "column", "row", "dx", "dy", *_MATCH_KEY
    ).orderBy("x")
    return (
        points.withColumn(
            "nearest",
            F.expr("min(IF(ahead = 1, struct(y, run), NULL))").over(cell_pair_window),
        )
        .where("ahead = 0 AND nearest.y <= y AND nearest.run != run")
        .selectExpr("run AS a", "nearest.run AS b")
        .distinct()
    )
