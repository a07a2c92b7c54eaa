"""Regression tests for the physical plans of queries that process every trip."""

import re
from datetime import date, timedelta

import pytest

from cabstand.cli import discover_queries
from cabstand.functions.times import in_months
from cabstand.models.fact import fact_rows
from cabstand.models.revenue import (
    monthly_revenue,
    raw_monthly_revenue,
    get_report_trips,
)
from cabstand.models.staging import stage_all_trips
from cabstand.models.trips import (
    get_clean_trips,
    keep_preferred,
    keep_preferred_by_time,
)
from cabstand.plans.fact_store import FactStore
from cabstand.sources.raw import Sources
from tests.made_up import NOON, make_trip
from tests.support import assert_equal_frames, extract_shuffles, written_plans

# HotSpot does not JIT-compile methods above this bytecode size, which makes a scan several times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_fact_uses_one_shuffle_with_map_side_deduplication(spark, tables, plan_of):
    plan = plan_of(fact_rows(Sources(spark, tables)))
    assert (
        count("Exchange", plan),
        count("BroadcastHashJoin", plan),
        count("WindowGroupLimit", plan),
    ) == (1, 3, 2)


def test_clustered_fact_shuffles_once_by_time_before_adding_id_and_labels(
    spark, tables, plan_of
):
    (shuffle,) = extract_shuffles(
        plan_of(fact_rows(Sources(spark, tables), clustered=True))
    )
    assert "_slot" in shuffle
    assert not re.search("trip_id|_zone|_description", shuffle)


def test_skewed_pickup_times_are_partially_deduplicated_before_shuffle(
    sources_of, plan_of
):
    normal_trips = [
        make_trip(NOON + timedelta(hours=hour), vendorid=2) for hour in range(-300, 300)
    ]
    skewed_trips = [
        make_trip(pickup_time, minutes)
        for pickup_time in (NOON, None)
        for minutes in range(400)
    ]
    staged_df = stage_all_trips(sources_of(normal_trips + skewed_trips))
    deduplicated_df = keep_preferred_by_time(staged_df, rows_per_slot=100)
    assert "Partial" in plan_of(deduplicated_df)
    assert_equal_frames(deduplicated_df, keep_preferred(staged_df))


def test_merge_pushes_down_batch_time_ranges(spark, tmp_path, sources_of, plan_of):
    fact_store = FactStore(spark, str(tmp_path / "fact"))
    fact_store.rebuild(
        fact_rows(
            sources_of(
                [make_trip(NOON + timedelta(days=day)) for day in range(10)]
                + [make_trip(None)]
            )
        )
    )
    batch_df = fact_rows(
        sources_of([make_trip(), make_trip(NOON + timedelta(days=5)), make_trip(None)])
    )
    candidates_df = fact_store.read().where(fact_store.at_times_of(batch_df))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(pickup_datetime,2019-01-20T12:00",
        plan_of(candidates_df),
    )
    assert candidates_df.count() == 3


def test_non_contiguous_month_filter_is_pushed_down_to_raw_scan(spark, tables, plan_of):
    months = [date(year, 3, 1) for year in range(1950, 2030)]
    plan = plan_of(
        fact_rows(Sources(spark, tables)).where(in_months("pickup_datetime", months))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(tpep_pickup_datetime,1950-03-01", plan
    )


def test_load_shuffles_text_only_for_rejected_lines(spark, tables):
    with written_plans() as plans:
        discover_queries()["load_raw_trips"](spark, tables)
    text_shuffles = [
        shuffle
        for plan in plans
        for shuffle in extract_shuffles(plan)
        if re.search("line_text|fare_amount", shuffle)
    ]
    assert text_shuffles and all("bad_value" in shuffle for shuffle in text_shuffles)


def test_anomaly_scores_do_not_shuffle_trips_on_constant_key(spark, tables, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scores_df = discover_queries()["trip_anomaly_scores"](session, tables)
    trip_shuffles = [
        shuffle
        for shuffle in extract_shuffles(plan_of(scores_df))
        if "trip_id" in shuffle
    ]
    assert len(trip_shuffles) == 3 and all(
        re.search(r"hashpartitioning\(\w+_close", shuffle) for shuffle in trip_shuffles
    )
    assert (
        scores_df.where("anomaly_score >= 0").count()
        == fact_rows(Sources(spark, tables)).count()
    )


@pytest.mark.parametrize(
    "build",
    [fact_rows, lambda sources: raw_monthly_revenue(sources.records)],
    ids=["fact", "raw"],
)
def test_generated_methods_stay_below_jit_size_limit(spark, tables, capsys, build):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    build(Sources(session, tables)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )


def test_report_adds_one_shuffle_and_skips_trip_id_hash(spark, tables, plan_of):
    plan = plan_of(monthly_revenue(get_report_trips(Sources(spark, tables))))
    assert count("Exchange", plan) == 2
    assert "md5" not in plan


def test_service_and_time_filters_are_pushed_down_to_raw_scan(spark, tables, plan_of):
    march_df = fact_rows(Sources(spark, tables)).where(
        in_months("pickup_datetime", [date(2019, 3, 1)])
    )
    plan = plan_of(march_df.where("service_type = 'Yellow'"))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(tpep_pickup_datetime,2019-03-01", plan
    )
    assert "lpep_pickup_datetime" not in plan


def test_deduplication_prunes_unused_amount_columns(spark, tables, plan_of):
    assert "amount" not in plan_of(
        get_clean_trips(Sources(spark, tables), "dropoff_location_id")
    )


def test_lookups_too_large_to_broadcast_are_shuffled(spark, tables, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    shuffled_df = fact_rows(Sources(session, tables))
    assert "Broadcast" not in plan_of(shuffled_df)
    assert_equal_frames(shuffled_df, fact_rows(Sources(spark, tables)))


def test_reports_avoid_cross_joins_single_partition_shuffles_and_python_udfs(
    spark, tables, plan_of
):
    for name, query in discover_queries().items():
        if query.__module__.split(".")[1] in ("reports", "traffic"):
            plan = plan_of(query(spark, tables))
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|SinglePartition|Python", plan
            ), name
