"""Test each query on a small set of synthetic trips against hand-calculated expected results.

By default, a trip goes from zone 1 ('Harbour', North) to zone 2 ('Harbour', South, an airport) at noon on Tuesday
2019-01-15. It covers 2 miles in 10 minutes, with a fare of 9 and a tip of 1, paid by card.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cabstand.cli import discover_queries
from cabstand.schemas import GREEN, YELLOW
from tests.made_up import NAN, NOON, make_trip, write_tables
from tests.support import collect_sorted_rows

JANUARY, FEBRUARY, APRIL = (date(2019, month, 1) for month in (1, 2, 4))


def at(**offset) -> datetime:
    return NOON + timedelta(**offset)


def green(pickup=NOON, **overrides) -> dict:
    return make_trip(pickup, service=GREEN, **overrides)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a query on the given rows and collects the selected columns, with decimals as floats."""

    def run_query(
        query_name: str,
        yellow=(),
        green=(),
        columns: str = "",
        where: str = "true",
        **other_tables
    ) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / query_name,
            yellow_tripdata=yellow,
            green_tripdata=green,
            **other_tables
        )
        rows = collect_sorted_rows(
            discover_queries()[query_name](spark, data_dir).where(where),
            *columns.split()
        )
        return [
            tuple(
                float(value) if isinstance(value, Decimal) else value for value in row
            )
            for row in rows
        ]

    return run_query


def test_revenue_rollup_distinguishes_subtotals_from_null_groups(answer):
    rows = [
        make_trip(),
        make_trip(at(days=1), total_amount=None),
        make_trip(None, pulocationid=4, total_amount=-3.0),
    ]
    assert answer(
        "revenue_rollup",
        rows,
        columns="depth revenue_month pickup_zone trips revenue tips active_days",
    ) == [
        (0, None, None, 3, 7, 3, 2),
        (1, None, None, 3, 7, 3, 2),
        (2, None, None, 1, -3, 1, 0),
        (2, JANUARY, None, 2, 10, 2, 2),
        (3, None, None, 1, -3, 1, 0),
        (3, JANUARY, None, 2, 10, 2, 2),
        (4, None, None, 1, -3, 1, 0),
        (4, JANUARY, "Harbour", 2, 10, 2, 2),
    ]


def test_zone_revenue_trend_compares_calendar_months(answer):
    totals = {
        (2019, 1): 10.0,
        (2019, 2): -5.0,
        (2019, 3): 4.0,
        (2019, 5): 1.0,
        (2020, 1): 15.0,
    }
    rows = [
        make_trip(datetime(*month, 9), total_amount=total)
        for month, total in totals.items()
    ]
    assert [row[4:] for row in answer("zone_revenue_trend", rows)] == [
        (None, None, None, None, 10),
        (10, None, -1.5, None, 5),
        (-5, None, None, None, 9),
        (None, None, None, None, 10),
        (None, 10, None, 0.5, 15),
    ]


def test_top_zones_per_borough_computes_share_of_total_borough_revenue(answer):
    zones = [(zone, "North", "Same name", None) for zone in (1, 2, 3, 4)]
    rows = [
        make_trip(pulocationid=zone, total_amount=total)
        for zone, total in {1: 1.0, 2: 2.0, 3: 5.0, 4: 2.0}.items()
    ]
    columns = "zone_rank pickup_location_id borough_share"
    actual = answer(
        "top_zones_per_borough", rows, columns=columns, taxi_zone_lookup=zones
    )
    assert actual == [(1, 3, 0.5), (2, 2, 0.2), (3, 4, 0.2)]


def test_service_share_by_zone(answer):
    assert answer(
        "service_share_by_zone",
        [make_trip(), make_trip(pulocationid=None)],
        [green(total_amount=4.0)],
    ) == [
        (None, JANUARY, 0, 1, 0, 10, 0, "Yellow"),
        (1, JANUARY, 1, 1, 4, 10, 0.5, "Tie"),
    ]


def test_daily_zone_revenue_rolling_windows_end_on_current_day(answer):
    rows = [
        make_trip(datetime(2018, 12, 31)),
        make_trip(datetime(2019, 1, 1)),
        make_trip(datetime(2019, 1, 8), total_amount=1.0),
    ]
    predicate = "location_id = 1 AND revenue_date < '2019-02-01' AND day(revenue_date) IN (1, 7, 8, 28, 29)"
    assert [
        row[2:] for row in answer("daily_zone_revenue_rolling", rows, where=predicate)
    ] == [
        (1, 10, 10, 10),
        (0, 0, 10, 10),
        (1, 1, 1, 11),
        (0, 0, 0, 11),
        (0, 0, 0, 1),
    ]


def test_zone_revenue_as_of_pickup_uses_latest_revision_per_day(answer):
    revisions = [
        (7, 1, NOON.date(), "East", "Quay", None),
        (3, 1, NOON.date(), "West", "Pier", None),
    ]
    rows = [
        make_trip(at(hours=-13)),
        make_trip(at(hours=-12)),
        make_trip(),
        make_trip(None),
    ]
    columns = "borough zone revenue_month trips"
    assert answer(
        "zone_revenue_as_of_pickup",
        rows,
        columns=columns,
        taxi_zone_revisions=revisions,
    ) == [
        ("East", "Quay", JANUARY, 2),
        ("North", "Harbour", None, 1),
        ("North", "Harbour", JANUARY, 1),
    ]


def test_congestion_surcharge_by_flow_counts_every_raw_row(answer):
    rows = [
        make_trip(vendorid=None, congestion_surcharge=charge)
        for charge in (2.5, 2.5, 0.0, NAN)
    ]
    assert answer("congestion_surcharge_by_flow", rows) == [
        (JANUARY, "North", "South", 4, 2, 1, 5, 40, 0.125)
    ]


def test_payment_mix_monthly_merges_codes_that_share_a_label(answer):
    rows = [
        make_trip(at(minutes=i), payment_type=code)
        for i, code in enumerate([None, 5, 1, 9])
    ]
    assert answer(
        "payment_mix_monthly",
        rows,
        columns="payment_type_description trips trip_share revenue_share",
    ) == [
        ("Card", 1, 0.25, 0.25),
        ("Not stated", 2, 0.5, 0.5),
        ("Unknown", 1, 0.25, 0.25),
    ]


def test_card_tip_rates(answer):
    payments = [
        (10.0, 0.0, 1),
        (30.0, 15.0, 1),
        (10.0, 9.0, 2),
        (10.0, -1.0, 1),
        (0.0, 1.0, 1),
    ]
    rows = [
        make_trip(at(minutes=i), fare_amount=fare, tip_amount=tip, payment_type=code)
        for i, (fare, tip, code) in enumerate(payments)
    ]
    assert answer("card_tip_rates", rows) == [
        ("Yellow", "North", 12, 2, 0.5, 0.375, 0.25)
    ]


def test_check_not_null_rows_reports_one_row_per_null_column(answer):
    rows = [make_trip(None, total_amount=None), make_trip(total_amount=0.0)]
    assert answer("check_not_null_rows", rows, columns="column_name") == [
        ("pickup_datetime",),
        ("total_amount",),
    ]


def test_check_unique_trip_keys_distinguishes_exact_duplicates_from_versions(answer):
    rows = [
        make_trip(),
        make_trip(),
        make_trip(total_amount=-10.0),
        make_trip(None),
        make_trip(None),
        make_trip(vendorid=2),
    ]
    assert answer("check_unique_trip_keys", rows) == [
        (1, None, 1, "Yellow", 2, 1, 10, 10),
        (1, NOON, 1, "Yellow", 3, 2, -10, 10),
    ]


def test_check_accepted_codes(answer):
    rows = [
        make_trip(ratecodeid=99),
        make_trip(at(days=1), ratecodeid=99, payment_type=None),
        make_trip(None, store_and_fwd_flag="n"),
    ]
    assert answer("check_accepted_codes", rows, [green(payment_type="2.5")]) == [
        ("Green", "payment_type", "3", 1, NOON, NOON),
        ("Yellow", "rate_code_id", "99", 2, NOON, at(days=1)),
        ("Yellow", "store_and_fwd_flag", "n", 1, None, None),
    ]


def test_check_zone_relationships_allows_null_ids_and_unnamed_zones(answer):
    rows = [
        make_trip(pulocationid=98, dolocationid=99),
        make_trip(pulocationid=None, dolocationid=4),
    ]
    actual = answer("check_zone_relationships", rows, columns="column_name location_id")
    assert actual == [("dropoff_location_id", 99), ("pickup_location_id", 98)]


def test_check_report_grain_detects_collision_with_default_zone_name(answer):
    rows = [make_trip(pulocationid=zone) for zone in (1, 2, 3, 4, 99)]
    assert answer("check_report_grain", rows) == [
        ("Unknown Zone", JANUARY, "Yellow", 2, 3)
    ]


def test_top_routes_monthly_keeps_top_ten_and_breaks_ties_by_id(answer):
    rows = [
        make_trip(at(minutes=i), dolocationid=zone)
        for i, zone in enumerate([*range(1, 13), 12, None])
    ]
    actual = answer(
        "top_routes_monthly",
        rows,
        columns="route_rank dropoff_location_id trips revenue",
    )
    assert actual == [
        (1, 12, 2, 20),
        *((zone + 1, zone, 1, 10) for zone in range(1, 10)),
    ]


def test_route_duration_percentiles_are_observed_values(answer):
    rows = [make_trip(at(seconds=minutes), minutes) for minutes in range(12)]
    rows += [make_trip(at(hours=4), 40), make_trip(at(days=4, hours=4), 50)]
    assert answer("route_duration_percentiles", rows) == [
        (1, 2, False, 12, 6, 11, 50),
        (1, 2, True, 1, 40, 40, 40),
    ]


def test_airport_traffic_daily_uses_pickup_date_outbound_and_dropoff_date_inbound(
    answer,
):
    overnight_trip = make_trip(at(hours=11), 90, pulocationid=5, ratecodeid=2)
    rows = [
        overnight_trip,
        make_trip(at(days=1), ratecodeid=None),
        make_trip(dolocationid=3),
    ]
    assert answer("airport_traffic_daily", rows) == [
        (2, date(2019, 1, 16), "to", "Harbour", 2, 20, 0.5),
        (5, date(2019, 1, 15), "from", "Harbour ", 1, 10, 1),
    ]


def test_demand_by_weekday_hour_excludes_outliers_from_speed_only(answer):
    rows = [
        make_trip(),
        make_trip(at(minutes=1), 20, trip_distance=4.0),
        make_trip(at(minutes=2), 181),
        make_trip(at(days=5), 0.5),
    ]
    assert answer("demand_by_weekday_hour", rows) == [
        ("North", 2, 12, 3, 0.75, 12),
        ("North", 7, 12, 1, 0.25, None),
    ]


def test_zone_demand_spikes_counts_empty_hours_as_zero(answer):
    pickups_by_day = {0: 12, 21: 9, 22: 2}
    rows = [
        make_trip(at(days=day, minutes=minute))
        for day, count in pickups_by_day.items()
        for minute in range(count)
    ]
    assert answer("zone_demand_spikes", rows) == [(1, at(days=21), 9, 3, 3)]


def test_zone_net_flow_hourly_resets_running_total_at_midnight(answer):
    rows = [
        make_trip(),
        make_trip(at(hours=11), 30),
        make_trip(at(hours=11), 90, pulocationid=2, dolocationid=1),
    ]
    assert answer("zone_net_flow_hourly", rows, where="location_id = 1") == [
        (1, NOON, 1, 0, -1, -1),
        (1, at(hours=11), 1, 0, -1, -2),
        (1, at(hours=12), 0, 1, 1, 1),
    ]


def test_layer_reconciliation(answer):
    rows = [
        make_trip(),
        make_trip(minutes=5, total_amount=4.0),
        make_trip(vendorid=None, total_amount=0.0005),
    ]
    assert answer("layer_reconciliation", rows) == [
        ("Yellow", JANUARY, 3, 1, 1, 1, 14.001, 0.001, 10, 4)
    ]


def test_revenue_reports_reconciliation(answer):
    rows = [
        make_trip(),
        make_trip(),
        make_trip(pulocationid=2),
        make_trip(pulocationid=99, vendorid=None, total_amount=None),
        make_trip(None),
    ]
    assert answer("revenue_reports_reconciliation", rows) == [
        ("Harbour", JANUARY, "Yellow", 30, 20, 10, False),
        ("Unknown Zone", JANUARY, "Yellow", 0, 0, 0, True),
    ]


def test_incremental_mark_losses(answer):
    february_batch = [
        make_trip(at(days=days), file_month=FEBRUARY) for days in (-1, 0, 1, 20)
    ]
    columns = "new_trips lost_to_shared_mark lost_to_own_mark"
    actual = answer(
        "incremental_mark_losses",
        [make_trip(), *february_batch],
        [green(at(days=2))],
        columns,
        "month(file_month) = 2",
    )
    assert actual == [(3, 2, 1)]


def test_revenue_rounding_impact(answer):
    rows = [
        make_trip(at(minutes=minute), mta_tax=0.5, improvement_surcharge=0.3)
        for minute in (0, 1)
    ]
    actual = answer(
        "revenue_rounding_impact",
        rows,
        columns="charge revenue error error_share",
        where="error != 0",
    )
    assert actual == [("improvement_surcharge", 0.6, -0.6, -1), ("mta_tax", 1, 1, 1)]


def test_fare_total_audit(answer):
    rows = [
        *(make_trip(total_amount=total) for total in (NAN, 10.01, 10.02, 7.0, 9.0)),
        make_trip(congestion_surcharge=2.5),
    ]
    assert answer(
        "fare_total_audit", rows, columns="verdict row_count net_gap largest_gap"
    ) == [
        ("balanced", 1, 0.01, 0.01),
        ("no_total", 1, None, None),
        ("over", 1, 0.02, 0.02),
        ("surcharge_twice", 1, -2.5, 2.5),
        ("under", 2, -4, 3),
    ]


def test_fare_outliers_by_route_flags_fares_strictly_beyond_three_iqrs(answer):
    fares = [6.0, 7.0, 10.0, 10.0, 10.0, 11.0, 11.0, 11.0, 14.0, 14.5]
    rows = [make_trip(at(minutes=i), fare_amount=fare) for i, fare in enumerate(fares)]
    rows += [{**row, "pulocationid": 3} for row in rows[1:]]
    actual = answer(
        "fare_outliers_by_route",
        rows,
        columns="fare_amount lower_quartile upper_quartile side",
    )
    assert actual == [(6, 10, 11, "low"), (14.5, 10, 11, "high")]


def test_raw_column_profile(answer):
    rows = [make_trip(extra=extra) for extra in (None, NAN, 0.0, -0.0, -1.0, 2.0, 2.0)]
    actual = answer("raw_column_profile", rows, where="column_name = 'extra'")
    assert actual == [("Yellow", JANUARY, "extra", 7, 2, 2, 1, 3, -1, 2)]


def test_fare_distribution_drift_requires_previous_calendar_month(answer):
    fares_by_month = {
        JANUARY: [1.0, 2.0, 3.0, 4.0],
        FEBRUARY: [3.5, 4.0, NAN],
        APRIL: [9.0],
    }
    rows = [
        make_trip(fare_amount=fare, file_month=month)
        for month, fares in fares_by_month.items()
        for fare in fares
    ]
    actual = answer(
        "fare_distribution_drift", rows, where="column_name = 'fare_amount'"
    )
    assert actual == [("Yellow", FEBRUARY, "fare_amount", 2, 4, 0.75)]


def test_safe_cast_losses(answer):
    rows = [
        green(trip_type=raw_value)
        for raw_value in ("", "01", "01", "1e20", "2.5", None)
    ]
    assert [
        row[1:]
        for row in answer(
            "safe_cast_losses", [], rows, where="column_name = 'trip_type'"
        )
    ] == [
        ("", None, "lost", 1),
        ("01", 1, "kept", 2),
        ("1e20", None, "lost", 1),
        ("2.5", 3, "rounded", 1),
    ]


def test_vendor_scorecard(answer):
    rows = [
        make_trip(),
        make_trip(store_and_fwd_flag="Y"),
        make_trip(at(hours=1), 0),
        make_trip(at(hours=2), None),
        make_trip(vendorid=2),
    ]
    assert answer("vendor_scorecard", [*rows, make_trip(vendorid=None)]) == [
        (1, "Yellow", JANUARY, 4, 3, 0.75, 0.25, 0.25, 0.5),
        (2, "Yellow", JANUARY, 1, 1, 0.25, 0, 0, 0),
    ]


def test_approx_heavy_routes(answer):
    rows = [make_trip()] * 1997 + [
        make_trip(dolocationid=zone) for zone in (3, 3, 4, None)
    ]
    assert answer("approx_heavy_routes", rows) == [
        ("Yellow", 1, 2, 1997, 2000),
        ("Yellow", 1, 3, 2, 2000),
    ]


def deliveries(*files: list[str]) -> dict[str, list]:
    """Build the CSV tables for successive deliveries of one file name, each given as a header followed by data lines."""
    lines = [
        (file_id, line)
        for file_id, (_, *data_lines) in enumerate(files)
        for line in data_lines
    ]
    return {
        "trip_csv_files": [
            (i, "yellow_tripdata_2019-01.csv.gz", at(days=i), file[0])
            for i, file in enumerate(files)
        ],
        "trip_csv_lines": [
            (file_id, line_id, line) for line_id, (file_id, line) in enumerate(lines)
        ],
    }


def test_csv_type_inference(answer):
    assert answer(
        "csv_type_inference",
        **deliveries([" A ,b,c", "1,1e3,2", " -2 ,2.5", "  ", "x,x,x,too wide"])
    ) == [
        (0, 1, "A", 0, 2, 0, 0, "bigint"),
        (0, 2, "b", 0, 0, 1, 1, "string"),
        (0, 3, "c", 1, 1, 0, 0, "double"),
    ]


def test_csv_header_drift(answer):
    header = ",".join(
        [" Note ", *(name.upper() for name in YELLOW.columns if name != "extra")]
    )
    csv_tables = deliveries([header, "x,1", " ,1", ""])
    actual = answer(
        "csv_header_drift", columns="column_name drift affected_lines", **csv_tables
    )
    assert actual == [("extra", "missing", 2), ("note", "extra", 1)]


def test_csv_redelivery_changes_counts_duplicate_lines_separately(answer):
    actual = answer(
        "csv_redelivery_changes",
        **deliveries(["h", "a", "a", "b"], ["h", "c", "a"], ["H", "a", "c", " "])
    )
    assert [(row[0], *row[2:]) for row in actual] == [
        (1, 0, False, 1, 1, 2),
        (2, 1, True, 2, 0, 0),
    ]
