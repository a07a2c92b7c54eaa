"""Ingestion tests. All input files are synthetic, and some are deliberately corrupted."""

import os
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabstand.ingest.audits import month_coverage
from cabstand.ingest.convert import (
    Lake,
    convert_deliveries,
    normalize_header,
    plan_conversion,
)
from cabstand.ingest.deliveries import FILE_COLUMNS, MANIFEST, Inbox
from cabstand.ingest.load import RawLoader, expected_ledger
from cabstand.ingest.records import split_records
from cabstand.models.fact import fact_rows
from cabstand.models.revenue import monthly_revenue
from cabstand.models.staging import stage_trips
from cabstand.plans.corrections import apply_corrections
from cabstand.plans.end_to_end import StorageLayout, run_pipeline
from cabstand.plans.fact_store import FactStore
from cabstand.plans.revenue_job import run_revenue_job
from cabstand.schemas import GREEN
from cabstand.sources.files import CommitLog
from cabstand.sources.published import partition_of
from cabstand.sources.tables import create_local_df
from tests.made_up import write_gzip
from tests.support import (
    SimulatedCrash,
    assert_equal_frames,
    collect_sorted_rows,
    stopping_at,
    written_plans,
)

HEADER = "VendorID,lpep_pickup_datetime,PULocationID,total_amount"
LINE = "1,2019-01-05 10:00:00,1,12.5"


def green(month: int) -> str:
    return f"green_tripdata_2019-{month:02d}.csv.gz"


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box+1"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def convert(spark, inbox, lake):
    return lambda: collect_sorted_rows(
        convert_deliveries(Inbox(spark, str(inbox)), lake),
        "file_name",
        "status",
        "row_count",
    )


def test_invalid_and_duplicate_header_names_get_positional_names():
    names = normalize_header(" VendorID ,vendorid,,a b,line_id")
    assert names == ["vendorid", "_field_2", "_field_3", "_field_4", "_field_5"]


def test_conversion_isolates_bad_files_and_rerun_skips_converted_files(
    inbox, lake, convert
):
    write_gzip(inbox / green(1), HEADER, LINE, "  ", "2", LINE, line_break="\r\n")
    write_gzip(inbox / green(2), HEADER, LINE, LINE + ",surplus")
    write_gzip(inbox / green(3), HEADER, *(f"{i},,{i**3}" for i in range(30_000)))
    (inbox / green(3)).write_bytes((inbox / green(3)).read_bytes()[:-2000])
    (inbox / green(4)).write_bytes(b"not gzip at all")
    write_gzip(inbox / green(5), HEADER)
    write_gzip(inbox / green(6))
    write_gzip(inbox / "notes.csv.gz", HEADER, LINE)
    expected = {name: (name, "failed", None) for name in map(green, range(1, 7))}
    expected |= {
        green(1): (green(1), "converted", 3),
        green(5): (green(5), "converted", 0),
    }
    assert convert() == [*expected.values(), ("notes.csv.gz", "unlisted", None)]
    lake_df = lake.read(lake.months(), ["vendorid", "total_amount"])
    rows = collect_sorted_rows(lake_df, "line_id", "vendorid", "total_amount")
    assert rows == [(2, "1", "12.5"), (4, "2", None), (5, "1", "12.5")]

    write_gzip(inbox / green(2), HEADER, LINE)
    expected |= {name: (name, "skipped", None) for name in (green(1), green(5))}
    expected |= {green(2): (green(2), "converted", 1)}
    assert convert()[:-1] == list(expected.values())


def test_checksum_failure_does_not_trigger_second_scan(inbox, convert):
    for month in (1, 2):
        write_gzip(inbox / green(month), HEADER, LINE)
    content = (inbox / green(1)).read_bytes()
    (inbox / green(1)).write_bytes(content[:-8] + b"\0\0\0\0" + content[-4:])
    with written_plans() as plans:
        assert convert() == [(green(1), "failed", None), (green(2), "converted", 1)]
    assert sum("MapInArrow" in plan for plan in plans) == 1


@pytest.mark.parametrize("size", [1, 2, 5, 100])
def test_split_records_is_independent_of_chunk_size(size):
    def parse_records(data: bytes, quoted: bool) -> list[bytes]:
        chunks = (data[start : start + size] for start in range(0, len(data), size))
        return [
            record
            for batch in split_records(chunks, quoted)
            for record in batch.to_pylist()
        ]

    assert parse_records(b'a,"b\r\n""c"""\r\n\nd', quoted=True) == [
        b'a,"b\r\n""c"""',
        b"",
        b"d",
    ]
    assert parse_records(b'a,"b\r\nc\n', quoted=False) == [b'a,"b', b"c"]


def test_conversion_preserves_quoted_fields_and_isolates_misquoted_files(
    spark, tmp_path, inbox, lake
):
    header = '"Place, in full",note,"VendorID"'
    write_gzip(
        inbox / green(1), header, '"a,\n""É""\\",, 1', '"", ,"x"', line_break="\r\n"
    )
    write_gzip(inbox / green(2), header, '"never closed,,1')
    write_gzip(inbox / green(3), header, 'a 5" pipe,,1', 'another 5" pipe,,1')
    report_df = convert_deliveries(Inbox(spark, str(inbox), quoted=True), lake)
    assert collect_sorted_rows(report_df, "file_name", "status") == list(
        zip(map(green, (1, 2, 3)), ["converted", "failed", "failed"])
    )
    columns = ["_field_1", "note", "vendorid"]
    assert collect_sorted_rows(lake.read(lake.months(), columns), *columns) == [
        ("", " ", "x"),
        ('a,\n"É"\\', None, " 1"),
    ]
    loader = RawLoader(spark, str(tmp_path / "raw"))
    assert loader.load(lake)["green_tripdata"] == 1
    assert collect_sorted_rows(loader.rejected(), "line_number", "line_text") == [
        (3, '""," ","x"')
    ]


def test_corrections_recover_from_crashes_and_rewrite_only_changed_months(
    spark, tmp_path, inbox, sources_of
):
    def write_deliveries(
        arrival_time: int, lines_by_month: dict[int, list[str]]
    ) -> Inbox:
        for month, lines in lines_by_month.items():
            write_gzip(path := inbox / str(arrival_time) / green(month), HEADER, *lines)
            os.utime(path, (arrival_time, arrival_time))
        return Inbox(spark, str(inbox))

    root = str(tmp_path / "root")
    lookups_path = sources_of().location
    march, april, may = (
        f"1,2019-0{month}-05 10:00:00,1,{month}" for month in (3, 4, 5)
    )
    layout = StorageLayout.at(spark, root, lookups_path)
    layout.take_in(
        write_deliveries(
            1,
            {
                1: [LINE, "bad"],
                2: [march, "1,2019-02-05 10:00:00,1,2"],
                3: [march],
                4: [april],
            },
        )
    )
    paths_before = layout.warehouse.fact.current().paths
    corrections_inbox = write_deliveries(
        2,
        {
            1: [LINE.replace("12.5", "13"), may],
            2: [],
            3: [march],
            4: [april + ",unsound"],
        },
    )

    for cls, method_name in ((RawLoader, "load"), (FactStore, "publish")):
        with stopping_at(cls, method_name, after=True), pytest.raises(SimulatedCrash):
            apply_corrections(spark, corrections_inbox, lookups_path, root)
    changes = collect_sorted_rows(
        apply_corrections(spark, corrections_inbox, lookups_path, root),
        "change",
        "old_total",
        "new_total",
    )
    assert changes == [
        ("deleted", 2, None),
        ("inserted", None, 5),
        ("updated", 12.5, 13),
    ]
    version = layout.warehouse.fact.current()
    rebuilt_df = fact_rows(layout.warehouse.sources)
    assert {partition_of(path)[1] for path in paths_before & version.paths} == {
        "2019-03-01",
        "2019-04-01",
    }
    assert_equal_frames(layout.warehouse.fact.read(), rebuilt_df)
    assert_equal_frames(
        StorageLayout.at(spark, root, lookups_path).warehouse.table(
            "monthly_zone_revenue"
        ),
        monthly_revenue(rebuilt_df),
    )
    assert layout.loader.rejected().isEmpty()
    assert (
        apply_corrections(spark, corrections_inbox, lookups_path, root).isEmpty()
        and layout.warehouse.fact.current() == version
    )


def test_duplicate_file_names_resolve_to_earliest_valid_delivery(inbox, convert):
    for arrival_order, (folder, lines) in enumerate(
        [("c", [LINE + ",x"]), ("b", [LINE] * 2), ("a", [LINE] * 3)]
    ):
        write_gzip(inbox / folder / green(1), HEADER, *lines)
        os.utime(
            inbox / folder / green(1), (1000 + arrival_order, 1000 + arrival_order)
        )
    assert convert() == [
        (green(1), "converted", 2),
        (green(1), "failed", None),
        (green(1), "skipped", None),
    ]


def test_multipart_delivery_requires_matching_headers(spark, inbox, lake, convert):
    for entry, second_header in {"january": HEADER, "february": HEADER.upper()}.items():
        write_gzip(inbox / entry / "1.gz", HEADER, "1", "2")
        write_gzip(inbox / entry / "2.gz", second_header, "3", "4", "5")
    manifest_rows = [
        (m, green(m), datetime(2019, 9, 1), entry)
        for m, entry in enumerate(["january", "february", "lost"], 1)
    ]
    create_local_df(
        spark, manifest_rows, {**FILE_COLUMNS, "entry": "string"}
    ).write.parquet(str(inbox / MANIFEST))
    assert convert() == [
        (green(1), "converted", 5),
        (green(2), "failed", None),
        (green(3), "failed", None),
    ]
    lake_df = lake.read(lake.months(), ["vendorid"])
    assert collect_sorted_rows(lake_df, "line_id", "vendorid") == [
        (i + 1, str(i)) for i in range(1, 6)
    ]


def test_crashed_runs_commit_nothing_and_reruns_are_idempotent(
    spark, tmp_path, inbox, lake, convert
):
    bad_line = "x , never,1"
    write_gzip(inbox / green(1), HEADER, LINE, "", bad_line, " 2.5 ,,")
    loader = RawLoader(spark, str(tmp_path / "raw"))
    with stopping_at(CommitLog, "write"), pytest.raises(SimulatedCrash):
        convert()
    assert lake.months() == []
    assert convert() == [(green(1), "converted", 3)]
    with stopping_at(CommitLog, "write"), pytest.raises(SimulatedCrash):
        loader.load(lake)
    assert (
        loader.load(lake)
        == loader.load(lake)
        == {"green_tripdata": 2, "yellow_tripdata": 0}
    )

    assert collect_sorted_rows(
        loader.table(GREEN), "vendorid", "total_amount", "tip_amount"
    ) == [(1, 12.5, None), (3, None, None)]
    rejected_rows = collect_sorted_rows(
        loader.rejected(),
        "line_number",
        "bad_fields",
        "bad_column",
        "bad_value",
        "line_text",
    )
    assert rejected_rows == [(4, 2, "vendorid", "x", bad_line)]
    coverage_df = month_coverage(Inbox(spark, str(inbox)), loader.ledger()).where(
        "status != 'missing'"
    )
    assert collect_sorted_rows(coverage_df) == [
        ("green", date(2019, 1, 1), 1, "loaded", 3, 2, 1)
    ]
    assert collect_sorted_rows(
        expected_ledger(plan_conversion(Inbox(spark, str(inbox))))
    ) == collect_sorted_rows(loader.ledger())


def test_end_to_end_from_deliveries_to_both_revenue_reports(
    spark, tmp_path, inbox, sources_of
):
    root = str(tmp_path / "root")
    lookups_path = sources_of().location
    write_gzip(inbox / green(2), HEADER, "1,2019-02-05 10:00:00,1,1")
    assert run_pipeline(spark, str(inbox), lookups_path, root).tests.passed

    write_gzip(inbox / green(1), HEADER, LINE, LINE)
    write_gzip(
        inbox / "yellow_tripdata_2019-01.csv.gz", "TOTAL_AMOUNT, vendorid", "7,2", "8,"
    )
    result = run_pipeline(spark, str(inbox), lookups_path, root)
    assert result.raw_row_counts == {"green_tripdata": 3, "yellow_tripdata": 2}
    assert not result.tests.passed
    assert collect_sorted_rows(
        result.report,
        "pickup_zone",
        "revenue_month",
        "service_type",
        "revenue_monthly_total_amount",
    ) == [
        ("Harbour", date(2019, 1, 1), "Green", Decimal("12.5")),
        ("Harbour", date(2019, 2, 1), "Green", 1),
        ("Unknown Zone", None, "Yellow", 7),
    ]
    revenue_by_zone_id_df = run_revenue_job(
        spark,
        f"{root}/lake/service=green",
        f"{root}/lake/service=yellow",
        f"{root}/report",
    )
    assert collect_sorted_rows(
        revenue_by_zone_id_df, "revenue_zone", "revenue_monthly_total_amount"
    ) == [(None, 15), (1, 1), (1, 25)]


def test_external_parquet_months_load_once_despite_schema_drift(spark, tmp_path):
    pickup_time = datetime(2019, 1, 5, 10)
    data_by_month = {
        1: {
            "VendorID": [1.0],
            "lpep_pickup_datetime": [str(pickup_time)],
            "RatecodeID": [2.0],
            "note": ["x"],
        },
        2: {
            "lpep_pickup_datetime": pa.array([pickup_time], pa.timestamp("ns")),
            "vendorid": [1],
            "ratecodeid": [2],
        },
    }
    (tmp_path / "lake" / "green").mkdir(parents=True)
    files = {
        month: tmp_path / "lake" / "green" / f"green_tripdata_2019-{month:02d}.parquet"
        for month in (1, 2, 3)
    }
    for month, columns in data_by_month.items():
        pq.write_table(pa.table(columns), files[month])
    files[3].write_bytes(b"PAR1 and then the upload broke off")

    loader = RawLoader(spark, str(tmp_path / "raw"))
    assert loader.load_parquet(str(tmp_path / "lake")) == {
        "green_tripdata": 2,
        "yellow_tripdata": 0,
    }
    pq.write_table(pa.table(data_by_month[2]), files[3])
    pq.write_table(pa.table({"vendorid": [7, 8]}), files[1])
    assert loader.load_parquet(str(tmp_path / "lake"))["green_tripdata"] == 3
    staged_df = stage_trips(loader.table(GREEN), GREEN)
    assert (
        collect_sorted_rows(staged_df, "vendor_id", "pickup_datetime", "rate_code_id")
        == [(1, pickup_time, 2)] * 3
    )
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


def test_parquet_load_quarantines_bad_rows_and_skips_corrupt_month(spark, tmp_path):
    folders = [
        tmp_path / "the lake" / "service=green" / f"file_month=2019-0{month}-01"
        for month in (1, 2)
    ]
    for folder in folders:
        folder.mkdir(parents=True)
    string_columns = {
        "lpep_pickup_datetime": ["never", " 2019-01-05 10:00:00 ", " "],
        "total_amount": ["abc", "1.5", None],
    }
    pq.write_table(pa.table(string_columns), folders[0] / "a.parquet")
    pq.write_table(
        pa.table({"VendorID": [2.5, float("nan")]}), folders[0] / "b.parquet"
    )
    pq.write_table(
        pa.table({"tip_amount": [0.5] * 100}), corrupt_file := folders[1] / "c.parquet"
    )
    corrupt_file.write_bytes(b"PAR1" + b"\xff" * 40 + corrupt_file.read_bytes()[44:])

    loader = RawLoader(spark, str(tmp_path / "raw"))
    for _ in range(2):
        assert loader.load_parquet(str(tmp_path / "the lake")) == {
            "green_tripdata": 3,
            "yellow_tripdata": 0,
        }
    loaded_rows = collect_sorted_rows(
        loader.table(GREEN), "vendorid", "lpep_pickup_datetime"
    )
    assert loaded_rows == [(None, None), (None, datetime(2019, 1, 5, 10)), (3, None)]
    rejected_rows = collect_sorted_rows(
        loader.rejected_records(),
        "bad_columns",
        "original.total_amount",
        "original.vendorid",
    )
    assert rejected_rows == [
        (["pickup_datetime", "total_amount"], "abc", None),
        (["vendorid"], None, "NaN"),
    ]
    counts_per_file = [
        (file.rpartition("/")[2], *counts)
        for file, *counts, _, _ in collect_sorted_rows(loader.file_report())
    ]
    assert counts_per_file == [("a.parquet", 2, 1), ("b.parquet", 1, 1)]
    assert collect_sorted_rows(loader.ledger()) == [
        ("green", date(2019, 1, 1), 5, 3, 2)
    ]
