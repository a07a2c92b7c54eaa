"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.sources.tables import materialize

_PASSES_BY_ID = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` linked by undirected ``edges`` (``a``, ``b``) with its ``component``, a representative node.

    Each iteration maps every node to the one with the smallest hash among itself and its neighbours. This removes a
    constant fraction of the nodes on average, so even a long chain converges in O(log n) iterations. The first
    iterations compare node ids instead, which immediately contracts stars centred on their smallest node.
    """
    edges = materialize(edges.where("a != b").select("a", "b"), "links")
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        incident_edges = edges.select(
            F.explode(F.array("a", "b")).alias("node"), "a", "b"
        )
        hashed = (
            F.struct(
                F.xxhash64(end, F.lit(len(mappings))).alias("hash"),
                F.col(end).alias("id"),
            )
            for end in "ab"
        )
        representative = (
            F.min(F.least("a", "b"))
            if len(mappings) < _PASSES_BY_ID
            else F.min(F.least(*hashed))["id"]
        )
        mapping = materialize(
            incident_edges.groupBy("node").agg(representative.alias("component")),
            "moves",
        )
        mappings.append(mapping)
        for end in "ab":
            edges = edges.join(mapping.toDF(end, f"new_{end}"), end)
        edges = edges.select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        edges = materialize(edges.where("a != b").distinct(), "links")

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
