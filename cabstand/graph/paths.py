"""All-pairs shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.sources.tables import materialize

# Path cost is length * _HOP_SCALE + hops, so a single comparison orders by length and breaks ties by hop count.
_HOP_SCALE = 1 << 28


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over ``edges`` from ``source`` to ``target`` with a positive integer ``length``.

    Returns ``source``, ``target``, the minimum ``length`` and the fewest hops (``legs``) at that length. Unreachable
    pairs are omitted. Each iteration adds one edge to only those paths that improved in the previous iteration.
    """
    edge_costs = edges.select(
        "source",
        "target",
        (F.col("length").cast("bigint") * _HOP_SCALE + 1).alias("cost"),
    )
    paths = frontier = materialize(
        edge_costs.groupBy("source", "target").agg(F.min("cost").alias("cost")), "paths"
    )
    next_hops = paths.toDF("target", "next", "step")
    while not frontier.isEmpty():
        candidates = frontier.join(next_hops, "target").selectExpr(
            "source", "next AS target", "cost + step AS cost"
        )
        previous = paths.selectExpr("source", "target", "cost", "cost AS earlier")
        grouped = previous.unionByName(candidates, allowMissingColumns=True).groupBy(
            "source", "target"
        )
        paths = materialize(
            grouped.agg(F.min("cost").alias("cost"), F.min("earlier").alias("earlier")),
            "paths",
        )
        frontier = paths.where("NOT cost <=> earlier")
    return paths.where("source != target").selectExpr(
        "source",
        "target",
        f"cost DIV {_HOP_SCALE} AS length",
        f"CAST(cost % {_HOP_SCALE} AS INT) AS legs",
    )
