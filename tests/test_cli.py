from datetime import date, datetime

from cabstand.cli import main
from cabstand.schemas import GREEN
from cabstand.sources.raw import Sources
from tests.made_up import make_trip, write_gzip, write_tables
from tests.support import collect_sorted_rows


def test_convert_and_load_follow_the_given_schedule(spark, tmp_path, capsys):
    write_gzip(
        tmp_path / "inbox" / "yellow_tripdata_2024-02.csv.gz", "vendorid", "1", "2"
    )
    assert (
        main(
            f"convert --inbox {tmp_path}/inbox --lake {tmp_path}/lake --expect yellow:2023-12:2024-02".split()
        )
        == 0
    )
    assert main(f"load --lake {tmp_path}/lake --output {tmp_path}/raw".split()) == 0
    assert "yellow_tripdata: 2 rows" in capsys.readouterr().out
    assert (
        collect_sorted_rows(Sources(spark, f"{tmp_path}/raw").yellow, "file_month")
        == [(date(2024, 2, 1),)] * 2
    )


def test_backfill_updates_report_and_failed_data_tests_set_exit_code(spark, tmp_path):
    target_args = f"--sources {tmp_path}/raw --warehouse {tmp_path}/warehouse"
    write_tables(tmp_path / "raw", yellow_tripdata=[make_trip()])
    assert main(f"build {target_args}".split()) == 0
    assert main(f"test {target_args}".split()) == 0
    write_tables(
        tmp_path / "raw",
        yellow_tripdata=[make_trip(), make_trip(datetime(2019, 1, 2), dolocationid=99)],
    )
    assert (
        main(f"backfill {target_args} --service yellow --months 2019-01".split()) == 0
    )
    report_df = spark.read.parquet(f"{tmp_path}/warehouse/prod/monthly_zone_revenue")
    assert collect_sorted_rows(report_df, "total_monthly_trips") == [(2,)]
    assert main(f"test {target_args}".split()) == 1


def test_late_files_can_be_previewed_then_loaded_and_queried(spark, tmp_path):
    target_args = f"--sources {tmp_path}/raw --warehouse {tmp_path}/warehouse".split()
    write_tables(tmp_path / "raw", yellow_tripdata=[make_trip()])
    assert main(["build", *target_args]) == 0
    late_trip = make_trip(
        datetime(2019, 1, 2), total_amount=None, file_month=date(2019, 2, 1)
    )
    write_tables(tmp_path / "raw", yellow_tripdata=[make_trip(), late_trip])
    assert main(["test", "--preview", *target_args]) == 1
    assert main(["test", *target_args]) == 0
    assert main(["refresh", "--files-after", "2019-01", *target_args]) == 0
    query = "SELECT vendor_name, count(*) AS trips FROM fct_trips JOIN dim_vendors USING (vendor_id) GROUP BY 1"
    assert main(["sql", query, "--save", f"{tmp_path}/answer", *target_args]) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer"), "trips") == [
        (2,)
    ]


def test_files_superseded_by_compaction_expire(spark, tmp_path, capsys):
    target_args = f"--sources {tmp_path}/raw --warehouse {tmp_path}/warehouse".split()
    for days in ([1], [1, 2]):
        write_tables(
            tmp_path / "raw",
            yellow_tripdata=[make_trip(datetime(2019, 1, day)) for day in days],
        )
        assert main(["build", *target_args]) == 0
    capsys.readouterr()
    assert main(["compact", *target_args]) == 0
    assert main(["expired", *target_args]) == 0
    assert capsys.readouterr().out.strip() == "2 files before, 1 after"
    assert main(["expired", "--retention-days", "0", *target_args]) == 0
    assert capsys.readouterr().out.count("pickup_month=2019-01-01") == 2


def test_zone_lookup_changes_propagate_to_report_without_reload(
    spark, tmp_path, capsys
):
    target_args = f"--sources {tmp_path}/raw --warehouse {tmp_path}/warehouse".split()
    write_tables(tmp_path / "raw", yellow_tripdata=[make_trip()])
    assert main(["build", *target_args]) == 0
    write_tables(tmp_path / "raw", taxi_zone_lookup=[(1, "North", "Quay", None)])
    assert main(["relabel", *target_args]) == 0
    assert "1 trips changed" in capsys.readouterr().out
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/warehouse/prod/monthly_zone_revenue"),
        "pickup_zone",
    ) == [("Quay",)]
    # The trip's dropoff zone is no longer in the lookup, but only the fact table's tests would catch that.
    assert main(["test", "--select", "dim_zones", *target_args]) == 0


def test_stale_sources_set_exit_code(sources_of):
    assert main(["fresh", "--sources", sources_of([make_trip()]).location]) == 1
    fresh_location = sources_of([make_trip()], [make_trip(service=GREEN)]).location
    assert main(["fresh", "--sources", fresh_location, "--at", "2019-01-15T13:00"]) == 0


def test_named_query_result_can_be_saved(spark, tmp_path, sources_of):
    location = sources_of([make_trip()]).location
    assert (
        main(
            f"query late_arrival_profile --sources {location} --save {tmp_path}/lags".split()
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/lags"), "lag_months", "row_count"
    ) == [(0, 1)]
