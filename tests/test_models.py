import hashlib
from datetime import date, datetime

import pytest

from cabstand.models.dimensions import get_current_zones
from cabstand.models.fact import FACT_COLUMNS, fact_rows
from cabstand.models.revenue import monthly_revenue
from cabstand.models.staging import stage_all_trips
from cabstand.models.trips import TRIP_KEY, get_clean_trips, keep_preferred
from cabstand.schemas import GREEN
from cabstand.sources.raw import Sources
from tests.made_up import make_trip
from tests.support import assert_equal_frames, collect_sorted_rows


def test_staging_drops_null_vendors_and_defaults_missing_yellow_columns(sources_of):
    green_trips = [make_trip(service=GREEN, trip_type="junk", ratecodeid="2.5")]
    sources = sources_of(
        [make_trip(), make_trip(), make_trip(vendorid=None)], green_trips
    )
    staged_rows = collect_sorted_rows(
        stage_all_trips(sources),
        "service_type",
        "rate_code_id",
        "trip_type",
        "ehail_fee",
    )
    assert staged_rows == [
        ("Green", 3, None, None),
        ("Yellow", 1, 1, 0),
        ("Yellow", 1, 1, 0),
    ]


def test_deduplication_keeps_earliest_dropoff_and_sorts_nulls_last(sources_of):
    same_pickup_trips = [
        make_trip(minutes=None, tip_amount=0.0),
        make_trip(minutes=20, tip_amount=1.0),
        make_trip(minutes=5, tip_amount=2.0),
    ]
    null_pickup_trips = [
        make_trip(None, payment_type=None, pulocationid=None),
        make_trip(None, payment_type=5, pulocationid=None),
    ]
    fact_df = fact_rows(sources_of(same_pickup_trips + null_pickup_trips))
    assert dict(fact_df.dtypes) == FACT_COLUMNS
    assert collect_sorted_rows(
        fact_df, "trip_duration_minutes", "tip_amount", "payment_type"
    ) == [(None, 1, 5), (5, 2, 1)]


def test_trip_ids_and_labels(sources_of):
    rows = [
        make_trip(
            datetime(2019, 3, 10, 2, 30, 0, 250_000), payment_type=None, dolocationid=99
        ),
        make_trip(payment_type=9),
    ]
    first, second = fact_rows(sources_of(rows)).orderBy("payment_type").collect()
    assert (
        first.trip_id == hashlib.md5(b"1-2019-03-10 02:30:00.25-1-Yellow").hexdigest()
    )
    assert (first.payment_type, first.payment_type_description, first.dropoff_zone) == (
        0,
        "Not stated",
        None,
    )
    assert second.payment_type_description == "Unknown"
    assert (second.pickup_borough, second.dropoff_borough) == ("North", "South")


@pytest.mark.parametrize(
    "columns", [(), ("dropoff_location_id",), ("tip_amount", "rate_code_id")]
)
def test_column_pruned_deduplication_matches_full_deduplication(spark, tables, columns):
    sources = Sources(spark, tables)
    full_df = keep_preferred(stage_all_trips(sources))
    assert_equal_frames(
        get_clean_trips(sources, *columns), full_df.select(*TRIP_KEY, *columns)
    )


def test_report_merges_same_name_zones_but_not_unknown_zones(sources_of):
    fact_df = fact_rows(
        sources_of([make_trip(pulocationid=zone) for zone in (1, 2, 3, 4, 5, 99, None)])
    )
    assert collect_sorted_rows(
        monthly_revenue(fact_df),
        "pickup_zone",
        "total_monthly_trips",
        "revenue_monthly_extra",
    ) == [
        ("Harbour", 2, None),
        ("Harbour ", 1, None),
        ("Unknown Zone", 1, None),
        ("Unknown Zone", 3, None),
    ]


def test_current_zones_use_latest_revision(sources_of):
    revisions = [
        (9, 1, date(2019, 1, 1), "B", "older", None),
        (2, 1, date(2019, 5, 1), None, "latest", None),
        (1, 1, date(2019, 5, 1), "B", "overruled", None),
        (3, 7, date(2019, 5, 1), "B", "new", None),
    ]
    zones = [(1, "A", "first", None), (2, "A", "unedited", None)]
    sources = sources_of(taxi_zone_lookup=zones, taxi_zone_revisions=revisions)
    zones = collect_sorted_rows(
        get_current_zones(sources.zones, sources.zone_revisions),
        "location_id",
        "borough",
        "zone",
    )
    assert zones == [(1, None, "latest"), (2, "A", "unedited"), (7, "B", "new")]
