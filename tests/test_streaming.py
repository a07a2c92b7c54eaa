"""Streaming recovery tests: jobs crash after writing a batch, before or after publishing it, and are then restarted."""

import itertools
import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabstand.models.fact import fact_rows
from cabstand.models.revenue import raw_monthly_revenue
from cabstand.schemas import GREEN, SERVICES, YELLOW
from cabstand.sources.published import PublishedTable
from cabstand.sources.raw import Sources
from cabstand.streaming.demand import BoroughDemandWindows, ZonePickupSessions
from cabstand.streaming.fact import StreamingFactTable
from cabstand.streaming.landing import Landing
from cabstand.streaming.monitor import QualityMonitor
from cabstand.streaming.raw import loaded_files, start_raw_load
from cabstand.streaming.revenue import StreamingRevenue
from tests.made_up import NAN, make_arrow_table, generate_edge_case_trips, make_trip
from tests.support import assert_equal_frames, collect_sorted_rows, stopping_at

MIDNIGHT = datetime(1970, 1, 1)
MINUTE = timedelta(minutes=1)


@pytest.fixture
def landing(spark, tmp_path):
    for service in SERVICES:
        (tmp_path / "landing" / service.name).mkdir(parents=True)
    return Landing(spark, str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def land(landing):
    """Return a function that writes one Parquet file per list of rows to the landing zone, in the order given."""
    file_numbers = itertools.count(1)

    def write_files(*batches, service=YELLOW):
        for rows, file_number in zip(batches, file_numbers):
            path = f"{landing.folder}/{service.name}/{file_number}.parquet"
            pq.write_table(make_arrow_table(service.table, rows), path)
            os.utime(path, (file_number, file_number))

    return write_files


def stop_and_resume(start_query, publish_call: int, published: bool):
    with stopping_at(
        PublishedTable, "publish", publish_call, after=published
    ), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_raw_load_ingests_each_file_exactly_once(spark, tmp_path, landing, land):
    raw_path = str(tmp_path / "raw")
    for batches in (
        [[make_trip(), make_trip()], [make_trip(None, total_amount=NAN)]],
        [],
        [[make_trip(file_month=date(2019, 2, 1))]],
    ):
        land(*batches)
        for query in start_raw_load(landing, raw_path):
            query.awaitTermination()
    assert collect_sorted_rows(
        loaded_files(spark, raw_path), "loaded_in_run", "row_count", "revenue"
    ) == [(1, 3, 20), (3, 1, 10)]
    assert Sources(spark, raw_path).yellow.count() == 4
    assert len(os.listdir(f"{landing.folder}/yellow")) == 3


def test_streaming_fact_deduplication_is_independent_of_arrival_order(
    spark, tmp_path, landing, land, sources_of
):
    first_batch = [
        make_trip(datetime(2087, 1, 1)),
        make_trip(payment_type=None),
        make_trip(vendorid=2, minutes=5),
        make_trip(None, minutes=9),
    ]
    second_batch = [
        make_trip(payment_type=5),
        make_trip(vendorid=2, minutes=6),
        make_trip(None, minutes=8),
        make_trip(datetime(2009, 1, 1)),
    ]
    green_batch = [make_trip(service=GREEN)]
    land(first_batch, second_batch)
    land(green_batch, service=GREEN)
    sources = sources_of(first_batch + second_batch, green_batch)
    job = StreamingFactTable(spark, str(tmp_path / "fact"))
    stop_and_resume(
        lambda: job.start(landing, sources.zones, sources.payment_types),
        publish_call=2,
        published=False,
    )
    assert_equal_frames(job.read(), fact_rows(sources))


def test_late_trips_and_discarded_duplicates_do_not_rewrite_files_until_compaction(
    spark, tmp_path, landing, land, sources_of
):
    batches = [
        [make_trip()],
        [make_trip(), make_trip(minutes=11), make_trip(vendorid=2)],
        [make_trip()],
    ]
    sources = sources_of(sum(batches, []))
    job = StreamingFactTable(spark, str(tmp_path / "fact"), max_folders=1)
    snapshot_paths = []
    for rows in batches:
        land(rows)
        job.start(landing, sources.zones, sources.payment_types).awaitTermination()
        snapshot_paths.append(job.table.current().paths)
    assert snapshot_paths[0] < snapshot_paths[1]
    assert list(map(len, snapshot_paths)) == [1, 2, 1]
    assert_equal_frames(job.read(), fact_rows(sources))


def test_streaming_revenue_matches_batch_report(
    spark, tmp_path, landing, land, sources_of
):
    rows = generate_edge_case_trips(YELLOW, 200, seed=0)
    land(rows[:90], rows[90:])
    job = StreamingRevenue(spark, str(tmp_path / "revenue"))
    stop_and_resume(lambda: job.start(landing), publish_call=2, published=True)
    assert_equal_frames(job.read(), raw_monthly_revenue(sources_of(rows).records))


def test_replayed_batch_is_not_double_counted_in_windows(
    spark, tmp_path, landing, land, sources_of
):
    land(
        [make_trip(MIDNIGHT), make_trip(None), make_trip(MIDNIGHT, pulocationid=4)],
        [make_trip(MIDNIGHT - MINUTE, pulocationid=99)],
    )
    job = BoroughDemandWindows(spark, str(tmp_path / "windows"))
    zones_df = sources_of().zones
    stop_and_resume(
        lambda: job.start(landing, zones_df), publish_call=2, published=True
    )
    expected_windows = {
        None: {-60: 1, -45: 2, -30: 2, -15: 2, 0: 1},
        "North": {-45: 1, -30: 1, -15: 1, 0: 1},
    }
    assert collect_sorted_rows(
        job.read(), "pickup_borough", "window_start", "pickups", "revenue"
    ) == [
        (borough, MIDNIGHT + minutes * MINUTE, pickups, 10 * pickups)
        for borough, counts in expected_windows.items()
        for minutes, pickups in counts.items()
    ]


def test_late_row_merges_sessions_across_month_boundary(spark, tmp_path, landing, land):
    land(
        *(
            [make_trip(MIDNIGHT + m * MINUTE) for m in minutes]
            for minutes in ([-15, -5, 15, 25.001], [5], [-25, -25])
        )
    )
    job = ZonePickupSessions(spark, str(tmp_path / "periods"))
    stop_and_resume(lambda: job.start(landing), publish_call=2, published=True)
    assert collect_sorted_rows(job.read()) == [
        (1, MIDNIGHT - 25 * MINUTE, MIDNIGHT + 15 * MINUTE, 6)
    ]


def test_quality_monitor_recovers_from_crash_between_table_commits(
    spark, tmp_path, landing, land, sources_of
):
    land(
        [make_trip(), make_trip(None, vendorid=None)],
        [make_trip(dolocationid=99), make_trip(pulocationid=None, total_amount=NAN)],
    )
    job = QualityMonitor(spark, str(tmp_path / "monitor"))
    zones_df = sources_of().zones
    stop_and_resume(
        lambda: job.start(landing, zones_df), publish_call=4, published=False
    )
    assert collect_sorted_rows(job.read()) == [
        ("Yellow", date(2019, 1, 1), 4, 1, 1, 0, 1, 2, 0.5)
    ]
    assert collect_sorted_rows(job.quarantine.read(), "failed_tests") == [
        (["no_vendor", "no_pickup_time"],),
        (["orphan_zone"],),
    ]
