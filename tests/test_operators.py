import itertools
import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabstand.functions.numbers import floor_div
from cabstand.operators.components import connected_components
from cabstand.operators.conform import (
    SchemaMismatchError,
    conform_to_schema,
    enforce_schema,
)
from cabstand.operators.joins import join_null_safe
from cabstand.operators.ranking import (
    exact_percentiles,
    explode_range,
    add_running_totals,
)
from cabstand.sources.tables import create_local_df
from tests.support import collect_sorted_rows


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_local_df(
        spark, [(None, "a"), (1, "b"), (2, "c")], {"key": "int", "left": "string"}
    )
    right_df = create_local_df(
        spark, [(None, "x"), (1, "y")], {"key": "int", "right": "string"}
    )
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["key"], "left")) == [
        (None, "a", "x"),
        (1, "b", "y"),
        (2, "c", None),
    ]


def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(0)
    groups = {
        group: [
            (position, rng.randint(-5, 5))
            for position in sorted(rng.sample(range(-99, 99), 60))
        ]
        for group in (None, 1)
    }
    rows = [(group, *row) for group, group_rows in groups.items() for row in group_rows]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), {"g": "int", "at": "bigint", "w": "bigint"}
    )
    expected = [
        (group, position, w, running_total, sum(w for _, w in group_rows))
        for group, group_rows in groups.items()
        for (position, w), running_total in zip(
            group_rows, itertools.accumulate(w for _, w in group_rows)
        )
    ]
    assert (
        collect_sorted_rows(
            add_running_totals(
                df, ["g"], "at", floor_div("at", 16), {"sum": F.col("w")}
            )
        )
        == expected
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(1)
    groups = {
        size: sorted(rng.randint(0, 9) for _ in range(size))
        for size in (1, 2, 4, 7, 100, 101)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    df = create_local_df(spark, rows, {"size": "int", "value": "int"})
    expected = [
        (n, n, *(values[math.ceil(p * n / 100) - 1] for p in (25, 99)))
        for n, values in groups.items()
    ]
    assert (
        collect_sorted_rows(
            exact_percentiles(df, ["size"], "value", {"low": 25, "high": 99})
        )
        == expected
    )


def test_explode_range_emits_all_values_across_chunks(spark):
    ranges_df = create_local_df(
        spark,
        [(1, 10), (20, 20), (5, 4), (None, 3)],
        {"low": "bigint", "high": "bigint"},
    )
    assert collect_sorted_rows(
        explode_range(ranges_df, "low", "high", "n", chunk=3), "n"
    ) == [(n,) for n in [*range(1, 11), 20]]


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = range(20)
    star = range(100, 130)
    ring = range(200, 204)
    edges = [
        *itertools.pairwise(chain),
        *((115, leaf) for leaf in star),
        *itertools.pairwise([*ring, 200]),
        (1, 0),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, {"a": "int", "b": "int"})
    )
    members_df = components_df.groupBy("component").agg(
        F.array_sort(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(members_df, "nodes") == [
        (list(nodes),) for nodes in (chain, star, ring)
    ]


def test_enforce_schema_reports_every_mismatch(spark):
    schema = {"a": "int", "b": "string", "c": "double"}
    assert enforce_schema(spark.sql("SELECT 1D c, 'x' b, 1 a"), schema).columns == [
        "a",
        "b",
        "c",
    ]
    with pytest.raises(SchemaMismatchError) as exc_info:
        enforce_schema(spark.sql("SELECT 1L a, 'x' b, 'y' b, 1 d"), schema)
    assert sorted(exc_info.value.differences) == [
        ("a", "wrong_type"),
        ("b", "unexpected"),
        ("c", "missing"),
        ("d", "unexpected"),
    ]


def test_conform_to_schema_matches_names_case_insensitively_and_casts(spark):
    df = spark.sql(
        "SELECT 'x' extra, 2.5D CODE, '7.25' Fare, 'junk' tip, 1000000000L At, 3 zone"
    )
    schema = {"at": "timestamp_ntz", "code": "bigint", "zone": "bigint"}
    schema |= {"fare": "double", "tip": "double", "no": "date"}
    conformed_df = conform_to_schema(df, schema)
    assert dict(conformed_df.dtypes) == schema
    assert collect_sorted_rows(conformed_df) == [
        (datetime(1970, 1, 1, 0, 0, 1), 3, 3, 7.25, None, None)
    ]
