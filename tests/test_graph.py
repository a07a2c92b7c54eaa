import itertools
import random

import numpy as np
import pytest

from cabstand.graph.communities import find_communities
from cabstand.graph.paths import shortest_paths
from cabstand.graph.queries import zone_communities
from cabstand.graph.rank import pagerank
from cabstand.models.trips import ROUTE_KEY, get_clean_trips
from cabstand.sources.raw import Sources
from cabstand.sources.tables import create_local_df
from tests.support import collect_sorted_rows


def make_edges_df(spark, edges, value_col="weight"):
    return create_local_df(
        spark, edges, {"source": "bigint", "target": "bigint", value_col: "bigint"}
    )


def modularity(weights: np.ndarray, labels) -> float:
    weights = weights / weights.sum()
    labels = np.asarray(labels)
    degrees = weights.sum(axis=1)
    return (
        (weights - np.outer(degrees, degrees)) * (labels[:, None] == labels[None, :])
    ).sum()


def compute_max_modularity_gain(weights: np.ndarray, labels: list) -> float:
    candidates = (
        [*labels[:node], label, *labels[node + 1 :]]
        for node in range(len(labels))
        for label in set(labels)
    )
    return max(modularity(weights, candidate) for candidate in candidates) - modularity(
        weights, labels
    )


def test_pagerank_matches_closed_form_solution(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 1, 1), (1, 2, 2), (1, 0, 2), (2, 3, 5)]
    transitions = np.zeros((5, 5))
    for source, target, weight in edges:
        transitions[target, source] = weight
    transitions[:, 3:] = 1
    expected = np.linalg.solve(
        np.eye(5) - 0.85 * transitions / transitions.sum(axis=0), np.full(5, 0.15 / 5)
    )
    scores_df = pagerank(spark.range(5).toDF("node"), make_edges_df(spark, edges))
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected, abs=1e-12
    )


def test_shortest_paths_minimize_length_then_hop_count(spark):
    rng = random.Random(0)
    nodes = [-5, 0, 1, 2, 3, 4, 7, 2**40]
    edges = {
        pair: rng.randint(1, 3)
        for pair in rng.sample(list(itertools.permutations(nodes, 2)), 14)
    }
    shortest = {pair: (length, 1) for pair, length in edges.items()}
    for via, source, target in itertools.product(nodes, repeat=3):
        if source != target and (source, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                a + b for a, b in zip(shortest[source, via], shortest[via, target])
            )
            shortest[source, target] = min(
                shortest.get((source, target), candidate), candidate
            )
    edges_df = make_edges_df(
        spark, [(*pair, length) for pair, length in edges.items()], "length"
    )
    assert collect_sorted_rows(shortest_paths(edges_df)) == sorted(
        (*pair, *path) for pair, path in shortest.items()
    )


@pytest.mark.parametrize(
    "groups",
    [[7, 7, 7, 8, 8, 8, 8, 9, 9, 9, 9, 9], [7] * 12],
    ids=["misplaced", "one group"],
)
def test_community_detection_recovers_cliques(spark, groups):
    cliques = [range(0, 4), range(4, 8), range(8, 12)]
    edges = [
        (a, b, 5) for clique in cliques for a, b in itertools.permutations(clique, 2)
    ] + [(3, 4, 1), (4, 3, 1)]
    initial_df = create_local_df(
        spark, enumerate(groups), {"node": "bigint", "community": "bigint"}
    )
    communities_df = find_communities(make_edges_df(spark, edges), initial_df)
    assert collect_sorted_rows(communities_df) == [
        (node, clique[0]) for clique in cliques for node in clique
    ]


def test_empty_graph_returns_empty_results(spark):
    nodes_df = spark.range(0).toDF("node")
    assert pagerank(nodes_df, make_edges_df(spark, [])).collect() == []
    assert shortest_paths(make_edges_df(spark, [], "length")).collect() == []
    assert (
        find_communities(
            make_edges_df(spark, []), nodes_df.selectExpr("node", "node AS community")
        ).collect()
        == []
    )


def test_zone_communities_are_locally_optimal_and_match_or_exceed_borough_modularity(
    spark, tables
):
    sources = Sources(spark, tables)
    boroughs = dict(collect_sorted_rows(sources.zones, "location_id", "borough"))
    routes = collect_sorted_rows(
        get_clean_trips(sources, "dropoff_location_id"), *ROUTE_KEY
    )
    routes = [(a, b) for a, b in routes if a != b and a in boroughs and b in boroughs]
    zones = sorted({zone for route in routes for zone in route})
    weights = np.zeros((len(zones), len(zones)))
    np.add.at(weights, tuple(np.searchsorted(zones, routes).T), 1)
    weights += weights.T

    assignments = collect_sorted_rows(zone_communities(spark, tables))
    labels = [community for *_, community in assignments]
    assert [row[:2] for row in assignments] == list(zip(zones, weights.sum(axis=1)))
    assert all(label == zones[labels.index(label)] for label in labels)
    assert modularity(weights, labels) >= modularity(
        weights, [repr(boroughs[zone]) for zone in zones]
    )
    assert compute_max_modularity_gain(weights, labels) <= 1e-4
    assert collect_sorted_rows(zone_communities(spark, tables)) == assignments
