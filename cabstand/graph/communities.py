"""Weighted Louvain community detection (Blondel, Guillaume, Lambiotte and Lefebvre, 2008) with parallel node moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.sources.tables import materialize

# Use a loose threshold for the first local moving phase, since merging communities undoes much of the fine-tuning.
_COARSE_MIN_GAIN = 0.05


def find_communities(
    edges: DataFrame, initial_communities: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Cluster the nodes so that no single-node move or community merge increases modularity by more than ``min_gain``.

    ``edges`` must list each edge in both directions, with ``source``, ``target`` and an integer ``weight``.
    ``initial_communities`` assigns every ``node`` an integer ``community`` and serves as a baseline: if the search from
    singleton communities ends with lower modularity, the baseline is optimized instead, so the result is never worse.
    Each community is labelled with its smallest node ID. All sums are exact, so the result is deterministic.
    """
    graph = _Graph(edges)
    baseline = graph.members(initial_communities)
    membership = graph.improved(graph.singles, min_gain)
    if graph.modularity(membership) < graph.modularity(baseline):
        membership = graph.improved(baseline, min_gain)
    labels = membership.groupBy("community").agg(F.min("node").alias("name"))
    return membership.join(labels, "community").selectExpr("node", "name AS community")


class _Graph:
    """A graph with materialized edges. Membership DataFrames have ``node``, ``degree`` and ``community`` columns.

    Modularity gains are in units of ``2 / total ** 2``, where ``total`` is the sum of all edge weights.
    """

    def __init__(self, edges: DataFrame):
        self._edges = materialize(
            edges.selectExpr("source AS node", "target", "weight"), "community-edges"
        )
        degrees = self._edges.groupBy("node").agg(F.sum("weight").alias("degree"))
        self.singles = materialize(
            degrees.withColumn("community", F.col("node")), "communities"
        )
        self._total = float(self.singles.agg(F.sum("degree")).first()[0] or 1)

    def members(self, communities: DataFrame) -> DataFrame:
        return self.singles.drop("community").join(
            communities.select("node", "community"), "node"
        )

    def modularity(self, membership: DataFrame) -> float:
        internal_share = F.sum(F.expr("IF(source = target, weight, 0)")) / self._total
        degree_share = F.sum("weight") / self._total
        term = (
            (internal_share - degree_share * degree_share)
            .cast("decimal(20, 15)")
            .alias("term")
        )
        terms = self._between(membership).groupBy("source").agg(term)
        return float(terms.agg(F.sum("term")).first()[0] or 0)

    def improved(self, membership: DataFrame, min_gain: float) -> DataFrame:
        """Alternate between moving individual nodes and merging communities until modularity converges."""
        membership = self._settled(membership, max(min_gain, _COARSE_MIN_GAIN))
        while True:
            coarse_graph = _Graph(self._between(membership))
            previous = membership
            merged = coarse_graph._settled(coarse_graph.singles, min_gain)
            if merged is not coarse_graph.singles:
                mapping = merged.selectExpr("node AS community", "community AS merged")
                membership = membership.join(mapping, "community").selectExpr(
                    "node", "degree", "merged AS community"
                )
                membership = materialize(membership, "communities")
            membership = self._settled(membership, min_gain)
            if membership is previous:
                return membership

    def _between(self, membership: DataFrame) -> DataFrame:
        """Return the edges of the aggregated graph, which has one node per community."""
        target_communities = membership.selectExpr(
            "node AS target", "community AS other"
        )
        labelled_edges = self._edges.join(membership, "node").join(
            target_communities, "target"
        )
        return (
            labelled_edges.groupBy("community", "other")
            .agg(F.sum("weight"))
            .toDF("source", "target", "weight")
        )

    def _settled(self, membership: DataFrame, min_gain: float) -> DataFrame:
        """Run the local moving phase until the total gain of the best candidate moves is at most ``min_gain``.

        Returns the same ``membership`` object if no node moved.
        """
        while True:
            candidates = materialize(self._best_moves(membership), "moves")
            if (
                2 * (candidates.agg(F.sum("gain")).first()[0] or 0)
                <= min_gain * self._total**2
            ):
                return membership
            membership = materialize(self._safely_moved(candidates), "communities")

    def _best_moves(self, membership: DataFrame) -> DataFrame:
        """Add each node's best community as ``other`` (its current one if none is better), along with the ``gain``."""
        community_degrees = membership.groupBy(F.col("community").alias("other")).agg(
            F.sum("degree").alias("size")
        )
        target_communities = membership.selectExpr(
            "node AS target", "community AS other"
        )
        # Add zero-weight self-loops so that each node's current community is always a candidate.
        edges = self._edges.where("node != target").union(
            membership.selectExpr("node", "node", "0L")
        )
        candidates = (
            edges.join(target_communities, "target")
            .groupBy("node", "other")
            .agg(F.sum("weight").alias("tie"))
        )
        candidates = candidates.join(membership, "node").join(
            community_degrees, "other"
        )
        is_current = F.col("other") == F.col("community")
        score = self._total * F.col("tie") - F.expr(
            "double(degree) * (size - IF(other = community, degree, 0))"
        )
        best = F.min(F.struct((-score).alias("cost"), ~is_current, "other"))
        return candidates.groupBy("node", "degree", "community").agg(
            best["other"].alias("other"),
            (-best["cost"] - F.max(F.when(is_current, score))).alias("gain"),
        )

    def _safely_moved(self, candidates: DataFrame) -> DataFrame:
        """Apply each move whose gain stays positive even if all higher-ranked moves are also applied.

        This ensures that modularity increases in every iteration. A higher-ranked move can reduce the gain in two ways:
        it has the same source or destination community, or it moves a neighbour out of this node's destination
        community or into its source community.
        """
        moves = candidates.where("gain > 0")
        neighbour_moves = moves.selectExpr(
            "node AS target",
            "community AS leaves",
            "other AS enters",
            "gain AS its_gain",
        )
        conflict_weights = (
            moves.join(self._edges, "node")
            .join(neighbour_moves, "target")
            .where("its_gain > gain OR its_gain = gain AND target < node")
            .groupBy("node")
            .agg(
                F.expr(
                    "sum(weight * (int(leaves = other) + int(enters = community))) AS parted"
                )
            )
        )
        windows = (
            Window.partitionBy(key).orderBy(F.desc("gain"), "node")
            for key in ("community", "other")
        )
        preceding_degree = sum(
            F.sum("degree").over(window) - F.col("degree") for window in windows
        )
        penalty = (
            self._total * F.coalesce("parted", F.lit(0))
            + F.col("degree").cast("double") * preceding_degree
        )
        community = F.when(F.col("gain") > penalty, F.col("other")).otherwise(
            F.col("community")
        )
        return candidates.join(conflict_weights, "node", "left").select(
            "node", "degree", community.alias("community")
        )
