import os
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cabstand.models.staging import stage_all_trips
from cabstand.session import run_concurrently
from cabstand.sources.files import (
    CHECKPOINT_SETTING,
    Folder,
    CommitLog,
    freeing_scratch,
    new_scratch_folder,
)
from cabstand.sources.lake import load_readable_files, read_with_schema_drift
from cabstand.sources.raw import Sources
from cabstand.sources.seeds import load_seeds, read_seed
from cabstand.sources.tables import materialize, refresh_table, replace_table
from tests.made_up import make_trip
from tests.support import assert_equal_frames, collect_sorted_rows


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    first = new_scratch_folder(session, "step")
    second = new_scratch_folder(session, "step")
    assert first != second
    assert first.startswith("hdfs:///shared/cabstand/app-1/step-")


def test_scratch_cleanup_deletes_only_folders_created_in_context(spark):
    def get_folder(df) -> Folder:
        return Folder(spark, df.inputFiles()[0].rpartition("/")[0])

    outer_folder = get_folder(materialize(spark.range(1), "kept"))
    with freeing_scratch(spark):
        inner_folders = run_concurrently(
            spark,
            lambda prefix: get_folder(materialize(spark.range(1), prefix)),
            ["a", "b"],
        )
        assert all(folder.exists() for folder in inner_folders)
    assert [folder.exists() for folder in (outer_folder, *inner_folders)] == [
        True,
        False,
        False,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_folder(make_fake_cluster_session({}), "step")


def test_commit_log_entries_are_never_overwritten(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "journal"))
    assert commit_log.latest() == (0, {})
    commit_log.write(1, {"state": "größer"})
    with pytest.raises(FileExistsError):
        commit_log.write(1, {"state": "rival"})
    assert commit_log.latest() == (1, {"state": "größer"})
    CommitLog(spark, str(tmp_path / "journal")).append({"state": "by another run"})
    assert (
        run_concurrently(spark, CommitLog.latest, [commit_log] * 8)
        == [(2, {"state": "by another run"})] * 8
    )


def test_local_session_uses_temp_folder_without_modifying_config():
    session = make_fake_cluster_session({})
    session.sparkContext.master = "local[2]"
    assert new_scratch_folder(session, "step").startswith("file:")
    assert session.conf == {}


@pytest.mark.parametrize("output", ["", "notes.txt"])
def test_replace_table_does_not_overwrite_non_table_path(spark, tmp_path, output):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path / output))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_refresh_table_preserves_data_on_failure_and_can_read_from_target(
    spark, tmp_path
):
    stored_df = refresh_table(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        refresh_table(
            stored_df.selectExpr("IF(id = 1, raise_error('lost'), id) AS id"),
            str(tmp_path),
        )
    assert collect_sorted_rows(
        refresh_table(stored_df.selectExpr("id + 5 AS id"), str(tmp_path))
    ) == [(5,), (6,)]


def test_amounts_can_be_read_as_whole_numbers(spark, sources_of):
    location = sources_of(
        [make_trip(mta_tax=0.5, extra=-0.5, improvement_surcharge=0.3)]
    ).location
    df = Sources(spark, location, whole_amounts=True).yellow
    assert collect_sorted_rows(df, "mta_tax", "extra", "improvement_surcharge") == [
        (1, -1, 0)
    ]


def test_amount_overflow_raises_with_ansi_mode_disabled(spark, sources_of):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    with pytest.raises(PySparkException, match="does not fit"):
        stage_all_trips(
            Sources(session, sources_of([make_trip(fare_amount=-1e15)]).location)
        ).collect()


def test_sources_resolve_from_catalog(spark, sources_of):
    file_sources = sources_of([make_trip(), make_trip(vendorid=2)])
    spark.sql("CREATE DATABASE raw_zone")
    file_sources.yellow.withColumnRenamed("vendorid", "VendorID").write.saveAsTable(
        "raw_zone.yellow_tripdata"
    )
    assert_equal_frames(Sources(spark, "catalog:raw_zone").yellow, file_sources.yellow)


def test_sources_can_be_filtered_by_file_month(sources_of):
    sources = sources_of(
        [
            make_trip(file_month=date(2019, month, 1), vendorid=month)
            for month in (1, 2, 3)
        ]
    )
    assert collect_sorted_rows(
        sources.files_after(date(2019, 1, 1)).files_through(date(2019, 2, 1)).yellow,
        "vendorid",
    ) == [(2,)]


def test_files_with_schema_drift_are_cast_to_target_schema(spark, tmp_path):
    timestamp = datetime(2019, 3, 10, 2, 30)
    files = {
        "01.parquet": {
            "At": pa.array([timestamp], pa.timestamp("us")),
            "Code": pa.array([3], pa.int32()),
        },
        "02 late.parquet": {
            "at": pa.array([timestamp], pa.timestamp("ns")),
            "code": pa.array([2.5]),
        },
        "03.parquet": {
            "CODE": pa.array(["3.0"]),
            "AT": pa.array([str(timestamp)]),
            "fee": pa.nulls(1),
        },
        "04/part-0.parquet": {
            "at": pa.array([1552185000 * 10**9 + 999]),
            "code": pa.array([3]),
        },
        "05/part-0.parquet": {
            "at": pa.array([timestamp], pa.timestamp("us", "UTC")),
            "code": pa.array([3]),
        },
    }
    for name, columns in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / name)
    df = read_with_schema_drift(
        spark, str(tmp_path), {"at": "timestamp_ntz", "code": "bigint", "fee": "double"}
    )
    assert collect_sorted_rows(df) == [(timestamp, 3, None)] * len(files)


def test_reads_mixed_schemas_appended_to_same_folder(spark, tmp_path):
    for literal in ("3L", "2.5D", "'3.0'"):
        spark.range(2, numPartitions=2).selectExpr(f"{literal} AS code").write.mode(
            "append"
        ).parquet(str(tmp_path))
    assert (
        collect_sorted_rows(
            read_with_schema_drift(spark, str(tmp_path), {"code": "bigint"})
        )
        == [(3,)] * 6
    )


def test_corrupt_parquet_files_are_reported_and_skipped(spark, tmp_path):
    lake_dir = tmp_path / "the lake"
    lake_dir.mkdir()
    arrow_table = pa.table({"n": range(20_000)})
    pq.write_table(arrow_table.slice(0, 3), lake_dir / "sound.parquet")
    pq.write_table(arrow_table.slice(0, 0), lake_dir / "no rows.parquet")
    pq.write_table(
        arrow_table.slice(0, 0).replace_schema_metadata({"note": "x" * (2 << 20)}),
        lake_dir / "wide footer.parquet",
    )
    pq.write_table(pa.table({"N": [3.0]}), lake_dir / "drifted.parquet")
    # Synthetic, deliberately corrupted files. torn.parquet keeps a valid footer and first row group.
    pq.write_table(
        arrow_table,
        lake_dir / "torn.parquet",
        row_group_size=10_000,
        use_dictionary=False,
    )
    content = bytearray((lake_dir / "torn.parquet").read_bytes())
    second_group_offset = (
        pq.read_metadata(lake_dir / "torn.parquet")
        .row_group(1)
        .column(0)
        .data_page_offset
    )
    content[second_group_offset : second_group_offset + 64] = b"\xff" * 64
    for name, corrupt_bytes in {
        "torn": content,
        "cut": content[:500],
        "void": b"",
    }.items():
        (lake_dir / f"{name}.parquet").write_bytes(corrupt_bytes)

    loaded_df, file_status_df = load_readable_files(
        spark, str(lake_dir), {"n": "bigint"}, str(tmp_path / "table")
    )
    assert collect_sorted_rows(loaded_df, "n") == [(0,), (1,), (2,), (3,)]
    assert {
        path.rpartition("/")[2]: tuple(outcome)
        for path, *outcome in file_status_df.collect()
    } == {
        "sound.parquet": (True, 3),
        "no%20rows.parquet": (True, 0),
        "wide%20footer.parquet": (True, 0),
        "drifted.parquet": (True, 1),
        "torn.parquet": (False, 0),
        "cut.parquet": (False, 0),
        "void.parquet": (False, 0),
    }
    assert len(list(lake_dir.iterdir())) == 7


def test_load_seeds_preserves_labels_and_overwrites_on_reload(spark, tmp_path):
    zones_csv = '"locationid","borough","zone","service_zone"\n1,NA,"N/A",NULL\n'
    zones_csv += '2,,"", pad \n3,"a,b","say ""hi""","é\nè\\"\n'
    (tmp_path / "taxi_zone_lookup.csv").write_text(zones_csv, encoding="utf-8")
    for payments_csv in ("1,Card\r\n2,Cash\r\n", "3,Free\r\n"):
        (tmp_path / "payment_type_lookup.csv").write_bytes(
            f"payment_type,description\r\n{payments_csv}".encode()
        )
        load_seeds(spark, str(tmp_path), str(tmp_path / "lookups"))
    sources = Sources(spark, str(tmp_path / "lookups"))
    assert collect_sorted_rows(sources.zones) == [
        (1, "NA", "N/A", "NULL"),
        (2, None, "", " pad "),
        (3, "a,b", 'say "hi"', "é\nè\\"),
    ]
    assert collect_sorted_rows(sources.payment_types) == [(3, "Free")]


@pytest.mark.parametrize("text", ["label,code\n1,2\n", "code,label\nnine,x\n"])
def test_read_seed_raises_on_invalid_header_or_value(spark, tmp_path, text):
    (tmp_path / "seed.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_seed(
            spark, str(tmp_path / "seed.csv"), {"code": "bigint", "label": "string"}
        ).collect()


def test_recursive_listing_handles_empty_files_and_special_characters(spark, tmp_path):
    root = tmp_path / "in box%20"
    mtimes = {"empty.csv": 1_500_000_000_123, "a=1/b c/d%41.gz": 1_600_000_000_000}
    for name, millis in mtimes.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).touch()
        os.utime(root / name, ns=(0, millis * 1_000_000))
    assert Folder(spark, f"{root}/").modification_times() == mtimes
