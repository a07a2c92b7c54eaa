from datetime import date, datetime
from pathlib import Path

import pytest

from cabstand.cli import discover_queries
from cabstand.models.fact import fact_rows
from cabstand.models.revenue import monthly_revenue
from cabstand.plans.fact_store import FactStore
from cabstand.plans.revenue_job import run_revenue_job
from cabstand.plans.scheduled import run_scheduled_update
from cabstand.plans.warehouse import BuildError, Target, Warehouse
from cabstand.schemas import GREEN
from cabstand.session import JOB_ERRORS
from cabstand.sources.raw import Sources
from tests.made_up import make_trip, write_tables
from tests.support import (
    SimulatedCrash,
    assert_equal_frames,
    collect_sorted_rows,
    stopping_at,
)


def test_model_failure_skips_only_downstream_models_and_rerun_succeeds(spark, tmp_path):
    raw_path = write_tables(
        tmp_path / "raw", yellow_tripdata=[make_trip(fare_amount=1e300)]
    )
    target = Target.named("prod", raw_path, str(tmp_path))
    with pytest.raises(BuildError) as exc_info:
        Warehouse(spark, target).build()
    assert list(exc_info.value.failed) == ["trips_unioned"]
    assert exc_info.value.skipped == [
        "trips_deduplicated",
        "fct_trips",
        "dim_vendors",
        "monthly_zone_revenue",
    ]
    assert Warehouse(spark, target).table("dim_zones").count() == 6

    write_tables(
        tmp_path / "raw",
        yellow_tripdata=[make_trip(), make_trip()],
        green_tripdata=[make_trip(service=GREEN)],
    )
    for _ in range(2):
        Warehouse(spark, target).build()
    row_counts = dict(
        collect_sorted_rows(
            Warehouse(spark, target).inventory(), "model_name", "row_count"
        )
    )
    assert (
        row_counts["trips_unioned"],
        row_counts["trips_deduplicated"],
        row_counts["fct_trips"],
    ) == (3, 2, 2)
    assert spark.table("stg_yellow_trips").count() == 2


def test_dev_target_filters_date_range_and_isolates_tables(spark, tmp_path):
    pickups = [
        datetime(2018, 12, 31, 23, 59, 59),
        datetime(2019, 1, 1),
        datetime(2019, 2, 1),
        None,
    ]
    write_tables(
        tmp_path / "raw-dev",
        yellow_tripdata=[
            make_trip(pickup, file_month=date(2019, 5, 1)) for pickup in pickups
        ],
    )
    warehouse = Warehouse(
        spark,
        Target.named("dev", f"{tmp_path}/raw-{{target}}", str(tmp_path / "warehouse")),
    )
    warehouse.build()
    assert collect_sorted_rows(warehouse.table("fct_trips"), "pickup_datetime") == [
        (datetime(2019, 1, 1),)
    ]
    assert spark.table("dev_stg_yellow_trips").count() == 1
    assert [folder.name for folder in (tmp_path / "warehouse").iterdir()] == ["dev"]
    assert Sources.at(spark, f"warehouse:{warehouse.target.output}").yellow.count() == 1


def test_changed_target_settings_trigger_full_refresh(spark, tmp_path):
    raw_path = write_tables(
        tmp_path / "raw",
        yellow_tripdata=[make_trip(total_amount=2.5), make_trip(datetime(2019, 2, 9))],
    )
    january, february, march = (date(2019, month, 1) for month in (1, 2, 3))

    def make_warehouse(*pickup_range: date, **settings) -> Warehouse:
        return Warehouse(
            spark,
            Target.named("dev", raw_path, str(tmp_path), pickup_range, **settings),
        )

    def build_report(warehouse: Warehouse) -> list[tuple]:
        warehouse.build()
        return collect_sorted_rows(
            warehouse.table("monthly_zone_revenue"),
            "revenue_month",
            "revenue_monthly_total_amount",
        )

    assert build_report(make_warehouse(february, march)) == [(february, 10)]
    with pytest.raises(ValueError, match="other settings"):
        make_warehouse(january, february).backfill({("Yellow", january)})
    assert build_report(make_warehouse(january, february)) == [(january, 2.5)]
    assert build_report(make_warehouse(january, february, whole_amounts=True)) == [
        (january, 3)
    ]


def test_scheduled_update_reports_failures_and_is_idempotent(spark, tmp_path):
    raw_path = write_tables(
        tmp_path / "raw", yellow_tripdata=[make_trip(dolocationid=99)]
    )
    target = Target.named("prod", raw_path, str(tmp_path))
    checked_at = datetime(2019, 1, 15, 13)
    report_df, failures = run_scheduled_update(spark, target, checked_at)
    assert failures == ["fct_trips.relationships.dropoff_location_id", "green_tripdata"]
    assert len(rows := collect_sorted_rows(report_df)) == 43
    assert (
        collect_sorted_rows(run_scheduled_update(spark, target, checked_at).report)
        == rows
    )

    write_tables(tmp_path / "raw", yellow_tripdata=[make_trip(fare_amount=1e300)])
    statuses = dict(
        collect_sorted_rows(
            run_scheduled_update(spark, target, checked_at).report, "name", "status"
        )
    )
    assert [statuses[name] for name in ("dim_zones", "trips_unioned", "fct_trips")] == [
        "built",
        "failed",
        "skipped",
    ]


def test_backfill_keeps_report_consistent_with_fact_table_after_crash(spark, tmp_path):
    pickup_by_month = {
        date(2019, 1, 1): datetime(2019, 1, 9),
        date(2019, 2, 1): datetime(2019, 2, 9),
        None: None,
    }
    initial_rows = [make_trip(pickup) for pickup in pickup_by_month.values()]
    raw_path = write_tables(tmp_path / "raw", yellow_tripdata=initial_rows)
    warehouse = Warehouse(spark, Target.named("prod", raw_path, str(tmp_path)))
    warehouse.build()
    write_tables(
        tmp_path / "raw",
        yellow_tripdata=initial_rows
        + [make_trip(pickup, vendorid=2) for pickup in pickup_by_month.values()],
    )
    january_partition, february_partition, null_partition = (
        {("Yellow", month)} for month in pickup_by_month
    )

    warehouse.backfill(january_partition)
    assert collect_sorted_rows(
        warehouse.table("monthly_zone_revenue"), "total_monthly_trips"
    ) == [(1,), (1,), (2,)]
    with stopping_at(FactStore, "publish", after=True), pytest.raises(SimulatedCrash):
        warehouse.backfill(february_partition)
    warehouse.backfill(null_partition)
    assert_equal_frames(
        warehouse.table("monthly_zone_revenue"),
        monthly_revenue(fact_rows(warehouse.sources)),
    )


def test_catalog_exposes_latest_models_to_other_sessions(spark, tmp_path):
    raw_path = write_tables(
        tmp_path / "raw", yellow_tripdata=[make_trip(), make_trip(None)]
    )
    warehouse = Warehouse(
        spark,
        Target.named("prod", raw_path, str(tmp_path / "city's own"), namespace="taxi"),
    )
    warehouse.build()
    write_tables(tmp_path / "raw", yellow_tripdata=[make_trip(total_amount=3.0)])
    warehouse.backfill({("Yellow", date(2019, 1, 1))})
    other_session = spark.newSession()
    assert_equal_frames(other_session.table("taxi.fct_trips"), warehouse.fact.read())
    assert collect_sorted_rows(
        other_session.table("taxi.monthly_zone_revenue"), "revenue_monthly_total_amount"
    ) == [(3,), (10,)]


@pytest.fixture(scope="module")
def built_target(spark, tables, tmp_path_factory) -> str:
    warehouse = Warehouse(
        spark, Target.named("prod", tables, str(tmp_path_factory.mktemp("warehouse")))
    )
    warehouse.build()
    return f"warehouse:{warehouse.target.output}"


@pytest.mark.parametrize(
    "name", ["payment_mix_monthly", "card_tip_rates", "zone_revenue_as_of_pickup"]
)
def test_query_on_built_target_does_not_scan_raw_trips(
    spark, tables, built_target, name
):
    query = discover_queries()[name]
    result_df = query(spark, built_target)
    assert not any("tripdata" in file for file in result_df.inputFiles())
    assert_equal_frames(result_df, query(spark, tables))


def test_revenue_job_reads_nanosecond_timestamps_and_overwrites_output(spark, tmp_path):
    nanosecond_rows = [
        {**make_trip(total_amount=total), "lpep_pickup_datetime": 1548979199_999999999}
        for total in (0.1, 0.2, -0.3)
    ]
    raw_path = write_tables(
        tmp_path / "raw",
        green_lake_nanos=nanosecond_rows,
        yellow_tripdata=[make_trip(None, vendorid=None)],
    )
    for green_table in ("green_tripdata", "green_lake_nanos"):
        input_paths = (
            f"{raw_path}/{green_table}.parquet",
            f"{raw_path}/yellow_tripdata.parquet",
        )
        report_df = run_revenue_job(spark, *input_paths, str(tmp_path / "report"))
    assert collect_sorted_rows(
        report_df, "service_type", "revenue_month", "revenue_monthly_total_amount"
    ) == [
        ("green", datetime(2019, 1, 1), 0.0),
        ("yellow", None, 10.0),
    ]


def test_revenue_job_applies_storage_config_per_run(spark, tmp_path):
    write_tables(tmp_path / "raw", yellow_tripdata=[make_trip()])
    names = ("raw/green_tripdata.parquet", "raw/yellow_tripdata.parquet", "out")
    paths = [f"viewfs://taxi/data/{name}" for name in names]
    storage_conf = {
        "fs.viewfs.mounttable.taxi.link./data": tmp_path.as_uri(),
        "fs.viewfs.impl.disable.cache": "true",
    }
    assert collect_sorted_rows(
        run_revenue_job(spark, *paths, storage_conf), "revenue_monthly_total_amount"
    ) == [(10,)]
    assert (tmp_path / "out" / "_SUCCESS").exists()
    with pytest.raises(JOB_ERRORS):
        run_revenue_job(spark, *paths)


@pytest.mark.parametrize(
    "output",
    [
        "{raw}",
        "file://{raw}/green_tripdata.parquet/",
        "{raw}/yellow_tripdata.parquet/x",
    ],
)
def test_revenue_job_rejects_output_path_overlapping_input(spark, sources_of, output):
    raw_path = sources_of([make_trip()]).location
    input_paths = (
        f"{raw_path}/green_tripdata.parquet",
        f"{raw_path}/yellow_tripdata.parquet",
    )
    with pytest.raises(ValueError, match="overlaps"):
        run_revenue_job(spark, *input_paths, output.format(raw=raw_path))
    assert Path(raw_path, "yellow_tripdata.parquet").is_file()
