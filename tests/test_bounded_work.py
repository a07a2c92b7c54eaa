"""Check that data per task stays bounded as tables grow and full trip rows are shuffled only once. All data is synthetic."""

import gzip
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cabstand.cli import discover_queries
from cabstand.ingest.deliveries import Inbox
from cabstand.models.fact import fact_rows
from cabstand.models.staging import stage_all_trips
from cabstand.models.trips import keep_preferred, keep_preferred_by_time
from cabstand.operators import fingerprints, layout
from cabstand.operators.merge import DuplicateKeyError, merge_into, prepare_merge
from cabstand.plans.fact_store import FactStore, diff_against_rebuild, find_missed_trips
from cabstand.plans.warehouse import Target, Warehouse
from cabstand.session import limit_split_size
from cabstand.sources.published import PublishedTable
from cabstand.sources.raw import Sources
from cabstand.streaming.fact import StreamingFactTable
from cabstand.streaming.landing import Landing
from tests.made_up import NOON, make_trip
from tests.support import (
    assert_equal_frames,
    collect_sorted_rows,
    extract_shuffles,
    written_plans,
)


@pytest.fixture
def table(spark, tmp_path):
    published = PublishedTable(spark, str(tmp_path / "table"), ["part"])
    published.replace(make_rows_from_ids(spark.range(40, numPartitions=4), "old"))
    return published


@pytest.fixture
def plans_of(spark, tables):
    """Return a function that runs a query and captures the plans of all its writes, with the result's plan last."""

    def capture_plans(query_name: str) -> str:
        with written_plans() as plans:
            discover_queries()[query_name](spark, tables).write.format("noop").mode(
                "overwrite"
            ).save()
        return "\n".join(plans)

    return capture_plans


@pytest.fixture
def tasks_grow_with_trips(spark, tables, plans_of, monkeypatch):
    """Return a check that a query repartitions a column once, with a task count that scales with pickups and dropoffs."""
    monkeypatch.setattr(
        layout, "ROWS_PER_TASK", Sources(spark, tables).records.count() // 20
    )

    def check(query_name: str, column: str) -> bool:
        shuffles = find_shuffles_with_columns(
            plans_of(query_name), column, "REPARTITION_BY_NUM", "hashpartitioning"
        )
        return (
            len(shuffles) == 1
            and int(re.search(r", (\d+)\), REPARTITION", shuffles[0])[1]) >= 40
        )

    return check


def make_rows_from_ids(ids_df, value: str):
    return ids_df.selectExpr("id", "'a' AS part", f"'{value}' AS value")


def has_partial_window_group_limit(plan: str) -> bool:
    return bool(re.search(r"pickup_datetime.*row_number\(\), 1, Partial", plan))


def find_shuffles_with_columns(plan: str, *columns: str) -> list[str]:
    return [
        shuffle
        for shuffle in extract_shuffles(plan)
        if all(name in shuffle for name in columns)
    ]


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_skewed_day_is_split_across_time_slots(sources_of):
    staged_df = stage_all_trips(
        sources_of(
            [make_trip(NOON + timedelta(seconds=5 * step)) for step in range(1000)]
        )
    )
    deduped_df = keep_preferred_by_time(staged_df, rows_per_slot=100)
    assert get_max_partition_rows(deduped_df) <= 150
    assert_equal_frames(deduped_df, keep_preferred(staged_df))


def test_merge_above_broadcast_limit_does_not_shuffle_target_values(spark, table):
    with written_plans() as plans:
        merge = prepare_merge(
            table,
            make_rows_from_ids(spark.range(0, 50, 5), "new"),
            ["id"],
            max_broadcast_keys=4,
        )
    assert not find_shuffles_with_columns("\n".join(plans), "value")
    expected = [(n, "old" if n % 5 else "new") for n in (*range(40), 40, 45)]
    assert collect_sorted_rows(table.read(merge.after), "id", "value") == expected


def test_merge_handles_fingerprint_collisions(spark, table, monkeypatch):
    monkeypatch.setattr(fingerprints, "fingerprint", lambda key: F.xxhash64(*key) % 2)
    merge = merge_into(table, make_rows_from_ids(spark.range(38, 45), "new"), ["id"])
    assert (merge.inserted, merge.updated) == (5, 2)
    assert collect_sorted_rows(table.read(), "id", "value") == [
        (n, "old" if n < 38 else "new") for n in range(45)
    ]
    with pytest.raises(DuplicateKeyError):
        merge_into(
            table,
            make_rows_from_ids(spark.range(3).union(spark.range(1)), "new"),
            ["id"],
        )


def test_overlapping_writes_restore_original_split_size(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_size = spark.conf.get(conf_key)
    first = limit_split_size(spark, 1000)
    second = limit_split_size(spark, 1000)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "1000"
    assert spark.conf.get(conf_key) == original_size


def test_loads_and_compaction_do_not_shuffle_fact_rows(plans_of):
    plan = plans_of("fact_compaction")
    assert not find_shuffles_with_columns(
        plan, "trip_id", "fare_amount"
    ) and not has_partial_window_group_limit(plan)


def test_batch_loads_sort_only_within_time_slots(plans_of):
    assert not has_partial_window_group_limit(plans_of("fact_restart_after_stop"))


def test_full_build_assigns_at_most_one_time_slot_per_task(sources_of):
    staged_df = stage_all_trips(
        sources_of(
            [make_trip(NOON + timedelta(hours=hour)) for hour in range(2000)]
            + [make_trip(None)]
        )
    )
    deduped_df = keep_preferred_by_time(staged_df, rows_per_slot=100)
    assert get_max_partition_rows(deduped_df) <= 100 and deduped_df.count() == 2001


def test_rebuild_diff_returns_only_changed_trips_and_detects_swapped_nulls(sources_of):
    unchanged = [make_trip(NOON + timedelta(hours=hour)) for hour in range(1, 50)]
    stored_df = fact_rows(sources_of([*unchanged, make_trip(extra=None, mta_tax=0.5)]))
    new_df, old_df = diff_against_rebuild(
        sources_of([*unchanged, make_trip(extra=0.5, mta_tax=None), make_trip(None)]),
        stored_df,
    )
    assert (new_df.count(), old_df.count()) == (2, 1)
    missed_df = find_missed_trips(new_df, old_df)
    assert collect_sorted_rows(missed_df, "finding", "changed_columns") == [
        ("missing", []),
        ("stale", ["extra", "mta_tax"]),
    ]


def test_stream_deduplicates_against_stored_rows_without_trip_key_shuffle(
    spark, tmp_path, sources_of
):
    job = StreamingFactTable(spark, str(tmp_path / "fact"))
    landing = Landing(spark, str(tmp_path / "landing"))
    records = [
        make_trip(NOON, 20),
        make_trip(None, 5),
        make_trip(NOON, 10),
        make_trip(None, 5),
    ]
    with written_plans() as plans:
        for sources in (sources_of(records[:2]), sources_of(records[2:])):
            sources.green.write.mode("append").parquet(f"{landing.folder}/green")
            sources.yellow.write.mode("append").parquet(f"{landing.folder}/yellow")
            job.start(landing, sources.zones, sources.payment_types).awaitTermination()
    assert all(
        "_slot" in shuffle
        for shuffle in find_shuffles_with_columns("\n".join(plans), "vendor_id")
    )
    assert_equal_frames(job.read(), fact_rows(sources_of(records)))


def test_relabel_limits_sort_input_per_task(spark, tmp_path, sources_of):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Make Spark treat each tiny file as 10 MB when planning splits.
    session.conf.set("spark.sql.files.openCostInBytes", "10m")
    sources = sources_of(
        [make_trip(NOON + timedelta(minutes=minute)) for minute in range(60)]
    )
    fact = FactStore(session, str(tmp_path / "fact"))
    fact.rebuild(fact_rows(sources).repartition(6))
    assert (
        fact.relabel(sources.zones.withColumn("zone", F.lit("Renamed"))).count() == 60
    )
    assert len(fact.file_sizes(fact.current())) == 3


def test_expiry_query_builds_and_merge_sort_only_within_time_slots(plans_of):
    assert not has_partial_window_group_limit(plans_of("fact_expire_superseded"))


def test_large_models_use_zstd_and_data_tests_do_not_shuffle_ids(
    spark, tables, tmp_path
):
    warehouse = Warehouse(spark, Target.named("prod", tables, str(tmp_path)))
    warehouse.build()
    for name in ("trips_unioned", "trips_deduplicated", "fct_trips"):
        assert all(
            file.endswith(".zstd.parquet")
            for file in warehouse.table(name).inputFiles()
        )
    with written_plans() as plans:
        warehouse.test(["fct_trips"])
    plan = "\n".join(plans)
    assert find_shuffles_with_columns(
        plan, "_fingerprint"
    ) and not find_shuffles_with_columns(plan, "trip_id")


def test_backfill_sorts_only_within_time_slots(plans_of):
    assert not has_partial_window_group_limit(plans_of("fact_month_backfill"))


def test_affected_month_refresh_sorts_only_within_time_slots(plans_of):
    assert not has_partial_window_group_limit(plans_of("fact_refresh_touched_months"))


def test_wait_to_next_pickup_has_bounded_task_size(tasks_grow_with_trips):
    assert tasks_grow_with_trips("wait_to_next_pickup", "hour")


def test_not_null_check_sorts_only_within_time_slots(plans_of):
    assert not has_partial_window_group_limit(plans_of("check_not_null_rows"))


def test_minimum_fleet_chains_has_bounded_task_size(tasks_grow_with_trips):
    assert tasks_grow_with_trips("minimum_fleet_chains", "block")


def test_unpacked_deliveries_are_stored_with_zstd(spark, tmp_path):
    (tmp_path / "month.csv.gz").write_bytes(gzip.compress(b'place,fare\n"a,\nb",1\n'))
    inbox = Inbox(spark, str(tmp_path), quoted=True)
    lines_df = inbox.open(inbox.files).lines
    assert collect_sorted_rows(lines_df, "line_text") == [('"a,\nb",1',)]
    assert {file.split(".")[-2] for file in lines_df.inputFiles()} == {"zstd"}


def test_peak_concurrent_trips_has_bounded_task_size(tasks_grow_with_trips):
    assert tasks_grow_with_trips("peak_concurrent_trips", "minute")


def test_not_null_check_limits_shuffle_input_per_task(spark, tmp_path, sources_of):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Make Spark treat each tiny file as 10 MB when planning splits.
    session.conf.set("spark.sql.files.openCostInBytes", "10m")
    sources = sources_of(
        [make_trip(NOON + timedelta(minutes=minute)) for minute in range(60)]
        + [make_trip(None)]
    )
    sources.yellow.repartition(30).write.parquet(
        str(tmp_path / "yellow_tripdata.parquet")
    )
    sources.green.write.parquet(str(tmp_path / "green_tripdata.parquet"))
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    violations_df = discover_queries()["check_not_null_rows"](session, str(tmp_path))
    assert collect_sorted_rows(violations_df, "column_name") == [("pickup_datetime",)]
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= 15
