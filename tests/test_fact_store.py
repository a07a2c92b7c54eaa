from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabstand.models.fact import fact_rows
from cabstand.models.revenue import monthly_revenue
from cabstand.operators.conform import SchemaMismatchError
from cabstand.plans.batch_ledger import BatchLoader
from cabstand.plans.fact_store import FactStore, publish_candidates
from cabstand.plans.months import get_affected_months
from cabstand.plans.report_store import ReportStore
from cabstand.schemas import GREEN
from cabstand.sources.published import partition_of
from cabstand.sources.raw import Sources
from tests.made_up import NOON, make_trip
from tests.support import (
    SimulatedCrash,
    assert_equal_frames,
    collect_sorted_rows,
    stopping_at,
)

MICROSECOND = timedelta(microseconds=1)
MARCH = datetime(2019, 3, 5, 8)


@pytest.fixture
def fact(spark, tmp_path):
    return FactStore(spark, str(tmp_path / "fact"))


@pytest.fixture
def fact_of(sources_of):
    return lambda *tables: fact_rows(sources_of(*tables))


def read_vendor_ids(fact: FactStore) -> list[int]:
    return [vendor_id for vendor_id, in collect_sorted_rows(fact.read(), "vendor_id")]


def test_loads_only_trips_after_watermark_unless_full_refresh(fact, fact_of):
    fact.load_newer(fact_of([make_trip(vendorid=1)]))
    pickups = {1: NOON, 2: NOON - MICROSECOND, 3: NOON, 4: None, 5: NOON + MICROSECOND}
    all_trips_df = fact_of(
        [make_trip(pickup, vendorid=vendor_id) for vendor_id, pickup in pickups.items()]
    )
    for _ in range(2):
        fact.load_newer(all_trips_df)
        assert read_vendor_ids(fact) == [1, 5]
    fact.load_newer(all_trips_df, full_refresh=True)
    assert read_vendor_ids(fact) == [1, 2, 3, 4, 5]


def test_loads_nothing_when_all_stored_pickup_times_are_null(fact, fact_of):
    fact.load_newer(fact_of([make_trip(None)]))
    fact.load_newer(fact_of([make_trip(vendorid=2)]))
    assert read_vendor_ids(fact) == [1]


def test_loads_all_non_null_pickups_when_no_watermark_precedes_now(fact, fact_of):
    fact.load_newer(fact_of([make_trip(datetime(2088, 1, 1))]))
    fact.load_newer(
        fact_of([make_trip(vendorid=2), make_trip(None, vendorid=3)]), now=MARCH
    )
    assert read_vendor_ids(fact) == [1, 2]


def test_lagging_service_requires_per_service_watermark(fact, fact_of):
    green_trips = [make_trip(MARCH, service=GREEN)]
    fact.load_newer(fact_of([], green_trips))
    all_trips_df = fact_of(
        [make_trip(vendorid=2), make_trip(None, vendorid=3)], green_trips
    )
    fact.load_newer(all_trips_df)
    assert read_vendor_ids(fact) == [1]
    fact.load_newer(all_trips_df, per_service=True)
    assert read_vendor_ids(fact) == [1, 2]


def test_future_pickup_blocks_incremental_load_unless_now_is_set(fact, fact_of):
    initial_trips = [
        make_trip(),
        make_trip(MARCH + timedelta(days=9), vendorid=2),
        make_trip(datetime(2088, 1, 1), vendorid=3),
    ]
    fact.load_newer(fact_of(initial_trips))
    all_trips_df = fact_of(
        [
            *initial_trips,
            make_trip(MARCH, vendorid=4),
            make_trip(NOON - MICROSECOND, vendorid=5),
        ]
    )
    fact.load_newer(all_trips_df)
    assert read_vendor_ids(fact) == [1, 2, 3]
    fact.load_newer(all_trips_df, now=MARCH + timedelta(days=1))
    assert read_vendor_ids(fact) == [1, 2, 3, 4]


@pytest.mark.parametrize("clustered", [False, True])
def test_every_file_is_sorted_by_pickup_time(spark, tables, fact, clustered):
    fact.rebuild(
        fact_rows(Sources(spark, tables), clustered=clustered).sortWithinPartitions(
            "trip_id"
        )
    )
    for file in Path(fact.path).rglob("*.parquet"):
        pickup_times = (
            pq.ParquetFile(file).read(["pickup_datetime"])[0].drop_null().to_pylist()
        )
        assert pickup_times == sorted(pickup_times)
    assert not clustered or len(fact.stored_files()) == len(fact.current().partitions)


def test_schema_mismatch_is_rejected_before_writing(spark, tmp_path, fact, fact_of):
    df = fact_of([make_trip()])
    with pytest.raises(SchemaMismatchError):
        fact.load_newer(df.drop("extra"))
    assert not (tmp_path / "fact").exists()
    results_df = publish_candidates(
        spark, {"good": df, "bad": df.withColumnRenamed("extra", "more")}, str(tmp_path)
    )
    assert collect_sorted_rows(results_df) == [
        ("bad", False, "extra", "missing", 0),
        ("bad", False, "more", "unexpected", 0),
        ("good", True, None, None, 1),
    ]
    assert not (tmp_path / "bad").exists()


def test_backfill_rewrites_only_selected_months(fact, fact_of):
    fact.rebuild(
        fact_of([make_trip(), make_trip(MARCH)], [make_trip(MARCH, service=GREEN)])
    )
    paths_before = fact.current().paths
    restated_df = fact_of(
        [make_trip(vendorid=2), make_trip(MARCH, vendorid=3)],
        [make_trip(MARCH, service=GREEN, vendorid=4)],
    )
    fact.backfill(restated_df, [("Yellow", date(2019, 3, 1))])
    assert read_vendor_ids(fact) == [1, 1, 3]
    assert {partition_of(folder) for folder in paths_before ^ fact.current().paths} == {
        ("Yellow", "2019-03-01")
    }


def test_relabel_updates_only_names_and_is_idempotent(fact, sources_of):
    trips = [make_trip(), make_trip(MARCH, pulocationid=3, dolocationid=3)]
    zones = [
        (1, "North", "Quay", None),
        (2, "South", "Harbour", None),
        (3, "North", "Unknown Zone", None),
    ]
    updated_sources = sources_of(trips, taxi_zone_lookup=zones)
    fact.rebuild(fact_rows(sources_of(trips)))
    paths_before = fact.current().paths
    changes_df = fact.relabel(updated_sources.zones)
    assert collect_sorted_rows(
        changes_df, "pickup_zone", "pickup_changed", "dropoff_changed"
    ) == [("Quay", True, False)]
    assert_equal_frames(fact.read(), fact_rows(updated_sources))
    assert len(paths_before & fact.current().paths) == 1
    version = fact.current()
    assert fact.relabel(updated_sources.zones).isEmpty()
    assert fact.current() == version


def test_restart_loads_remaining_batches_without_reprocessing(spark, fact, fact_of):
    batches = {
        1: fact_of([make_trip()]),
        2: fact_of([make_trip(total_amount=4.0), make_trip(MARCH, vendorid=2)]),
        3: fact_of([]),
    }
    with stopping_at(FactStore, "publish", call=2), pytest.raises(SimulatedCrash):
        BatchLoader(fact).load(batches)
    assert collect_sorted_rows(fact.read(), "total_amount") == [(10,)]
    restarted_loader = BatchLoader(FactStore(spark, fact.path))
    assert restarted_loader.load(batches) == [2, 3]
    assert restarted_loader.load(batches) == []
    assert collect_sorted_rows(restarted_loader.ledger()) == [
        (1, 1, 0, 1, 10),
        (2, 1, 1, 2, 14),
        (3, 0, 0, 2, 14),
    ]


def test_report_refresh_recomputes_only_affected_months(spark, tmp_path, sources_of):
    late_file = {"file_month": date(2019, 4, 1)}
    late_trips = [
        make_trip(**late_file),
        make_trip(vendorid=2, **late_file),
        make_trip(None, **late_file),
        make_trip(MARCH, vendorid=None, **late_file),
    ]
    sources = sources_of([make_trip(), make_trip(MARCH), *late_trips])
    report = ReportStore(spark, str(tmp_path / "report"))
    report.rebuild(sources.files_through(date(2019, 3, 1)))
    paths_before = report.current().paths
    affected_months = get_affected_months(sources.files_after(date(2019, 3, 1)))
    assert affected_months == {("Yellow", date(2019, 1, 1)), ("Yellow", None)}
    report.refresh(sources, affected_months)
    assert {
        partition_of(folder) for folder in paths_before & report.current().paths
    } == {("Yellow", "2019-03-01")}
    assert_equal_frames(report.read(), monthly_revenue(fact_rows(sources)))
