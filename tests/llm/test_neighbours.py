import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from cabstand.llm import queries
from cabstand.llm.hilbert import hilbert_keys
from cabstand.llm.neighbours import CurveIndex, SearchConfig, nearest_neighbours
from cabstand.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_data_folder, collect_sorted_rows


def make_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    ).repartition(3)


def brute_force_neighbours(rows, query_modulus):
    neighbours = []
    for query_id, query in (row for row in sorted(rows) if row[0] % query_modulus == 0):
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:10]
        neighbours += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
    return neighbours


def compute_recall(result, rows, query_modulus):
    """Return recall against brute-force search, after checking each query's ranks, ordering and distances."""
    actual = collect_sorted_rows(result)
    expected = brute_force_neighbours(rows, query_modulus)
    vectors = dict(rows)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    distances = [
        math.dist(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances, 1e-14)
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_need_only_a_narrow_window(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 32))[
        rng.integers(150, size=6000)
    ] + 0.15 * rng.normal(size=(6000, 32))
    rows = list(enumerate((vectors + 100).tolist()))
    df = make_embeddings_df(spark, rows)
    index = CurveIndex(
        df, df.where("vec_id % 20 = 0"), SearchConfig(sample_queries=40, segment=200)
    )
    window = index.measure_window()
    assert window < 30
    assert compute_recall(index.search(window), rows, 20) >= 0.9


def test_calibrated_window_generalizes_to_unsampled_queries(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(4000, 48)).tolist()))
    df = make_embeddings_df(spark, rows)
    result = nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), SearchConfig(sample_queries=40, segment=500)
    )
    assert compute_recall(result, rows, 20) >= 0.9


def test_result_is_independent_of_curve_batch_size(spark):
    df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(600, 16)).tolist())
    )
    configs = (
        SearchConfig(curves=5, window=12, curves_at_once=batch_size)
        for batch_size in (2, 5)
    )
    multi_batch, single_batch = (
        collect_sorted_rows(nearest_neighbours(df, df.where("vec_id < 30"), config))
        for config in configs
    )
    assert multi_batch == single_batch and len(single_batch) == 300


def test_ties_are_broken_by_smallest_id_with_many_duplicate_vectors(spark):
    rows = [
        (vec_id, [1.0, 2.0] if vec_id % 3 else [1.0, 3.0])
        for vec_id in range(-50, 2000)
    ] + [(3000, [1.0, 2.5])]
    df = make_embeddings_df(spark, rows)
    result = nearest_neighbours(
        df, df.where("vec_id % 100 = 0"), SearchConfig(window=30)
    )
    assert collect_sorted_rows(result) == brute_force_neighbours(rows, 100)


def test_heavily_duplicated_rows_count_once(spark):
    rows = [(vec_id, [1.0, float(vec_id // 15)]) for vec_id in range(30)]
    df = make_embeddings_df(spark, rows + rows[:2] * 5000)
    result = nearest_neighbours(
        df, df.where("vec_id % 10 = 0"), SearchConfig(window=30)
    )
    assert collect_sorted_rows(result) == brute_force_neighbours(rows, 10)


def test_invalid_rows_are_excluded(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [4.0, 4.0]), (2, [1e-30, 0.0]), (3, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows[:2],
        (None, [1.0, 0.1]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_conflicting_columns(make_embeddings_df(spark, rows))
    expected = [
        (*row[:3], pytest.approx(row[3]))
        for row in brute_force_neighbours(valid_rows, 1)
    ]
    assert collect_sorted_rows(nearest_neighbours(df, df)) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_no_candidates_or_no_queries(spark, rows):
    df = make_embeddings_df(spark, rows)
    assert nearest_neighbours(df, df.where("vec_id = 0")).collect() == []


def test_query_schema_and_recall_on_sample(spark):
    embeddings = pq.read_table(
        f"{get_data_folder('sf0.1')}/embeddings.parquet"
    ).to_pydict()
    result = queries.nearest_embeddings(spark, get_data_folder("sf0.1"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result, list(zip(embeddings["vec_id"], embeddings["embedding"])), 100
        )
        >= 0.9
    )
