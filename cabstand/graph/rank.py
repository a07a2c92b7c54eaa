"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.sources.tables import materialize

_ITERATIONS_PER_CHECKPOINT = 8


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the ``score`` of each ``node``, given ``edges`` from ``source`` to ``target`` with a positive ``weight``.

    Dangling nodes (those without outgoing edges) distribute their score evenly over all nodes, so the scores sum to 1.
    Iteration stops when the total absolute change in scores is less than ``tolerance``.

    The uniform contribution (teleportation plus dangling mass) only scales the fixed point, so it is held constant for
    several iterations. These form a single query plan with one shuffle per iteration, and the scores are renormalized
    to sum to 1 after each checkpoint.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes = materialize(
        nodes.select("node").join(out_weights, "node", "left"), "rank-nodes"
    )
    transitions = edges.withColumnRenamed("source", "node").join(nodes, "node")
    transitions = materialize(
        transitions.selectExpr(
            "node", "target", f"{damping}D * weight / outgoing AS share"
        ),
        "rank-shares",
    )
    num_nodes = nodes.count()
    scores = nodes.select("node", F.lit(1 / max(num_nodes, 1)).alias("score"))
    non_dangling_mass = 1.0
    while num_nodes:
        previous = scores.toDF("node", "previous")
        uniform_scores = nodes.select(
            "node", F.lit((1 - damping * non_dangling_mass) / num_nodes).alias("score")
        )
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            contributions = scores.join(transitions, "node").selectExpr(
                "target AS node", "score * share AS score"
            )
            scores = (
                contributions.union(uniform_scores)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        scores = materialize(scores.join(previous, "node").join(nodes, "node"), "ranks")
        agg_exprs = (
            "sum(score)",
            "sum(IF(outgoing > 0, score, 0))",
            "sum(abs(score - previous))",
        )
        total, non_dangling_total, delta = scores.selectExpr(*agg_exprs).first()
        scores = scores.select("node", (F.col("score") / total).alias("score"))
        non_dangling_mass = non_dangling_total / total
        if delta < tolerance:
            break
    return scores
