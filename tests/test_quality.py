import itertools
import random
from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from cabstand.models.fact import fact_rows
from cabstand.quality.data_tests import (
    AcceptedValues,
    NotNull,
    Relationships,
    Unique,
    UniqueCombination,
    run_data_tests,
)
from cabstand.quality.echoes import group_near_duplicates
from cabstand.quality.fares import match_reversals
from cabstand.quality.freshness import check_freshness
from cabstand.quality.plausibility import quarantine_implausible_trips
from cabstand.quality.profiles import check_file_volumes
from cabstand.quality.queries import revenue_restatements
from cabstand.quality.suite import WAREHOUSE_TESTS
from cabstand.sources.tables import create_local_df
from tests.made_up import make_trip
from tests.support import collect_sorted_rows


def test_suite_declares_33_tests():
    counts_by_type = Counter(test.name for test in set(WAREHOUSE_TESTS))
    assert counts_by_type == {
        "not_null": 22,
        "unique": 5,
        "accepted_values": 3,
        "relationships": 2,
        "unique_combination": 1,
    }


def test_each_data_test_type_returns_expected_violations(spark, tmp_path):
    rows = [(1, "a"), (1, "b"), (2, "B"), (3, "B"), (None, None), (None, None)]
    child_df = create_local_df(spark, rows, {"id": "bigint", "kind": "string"})
    tables = {"child": child_df, "parent": spark.range(3).toDF("key")}
    expected_violations = {
        NotNull("child", "id"): [(None, None), (None, None)],
        NotNull("parent", "key"): [],
        Unique("child", "id"): [(1, 2)],
        UniqueCombination("child", "id,kind"): [(None, None, 2)],
        AcceptedValues("child", "kind", ("a", "b")): [("B",)],
        Relationships("child", "id", "parent", "key"): [(3, "B")],
    }
    for test, expected in expected_violations.items():
        assert collect_sorted_rows(test.violations(tables.get)) == expected
    results_df, passed = run_data_tests(
        spark, list(expected_violations), tables.get, str(tmp_path / "results")
    )
    assert not passed
    assert collect_sorted_rows(results_df) == sorted(
        (
            test.model,
            test.name,
            test.column,
            len(violations),
            "fail" if violations else "pass",
        )
        for test, violations in expected_violations.items()
    )


def test_invalid_data_test_reports_error_without_blocking_others(spark, tmp_path):
    tests = [NotNull("numbers", "no_such_column"), Unique("numbers", "id")]
    results_df, passed = run_data_tests(
        spark, tests, {"numbers": spark.range(3)}.get, str(tmp_path / "results")
    )
    assert not passed
    assert collect_sorted_rows(results_df, "test_name", "violations", "status") == [
        ("not_null", None, "error"),
        ("unique", 0, "pass"),
    ]


def test_freshness_thresholds(sources_of):
    latest_pickup = datetime(2019, 1, 31, 12)
    status_by_age = {24: "pass", 24.001: "warn", 48: "warn", 49: "error"}
    sources = sources_of([make_trip(latest_pickup), make_trip(datetime(2019, 2, 1))])
    checks_df = check_freshness(
        sources,
        [latest_pickup + timedelta(hours=h) for h in status_by_age],
        replay=True,
    )
    assert collect_sorted_rows(checks_df, "source_name", "age_hours", "status") == [
        *[("green_tripdata", None, "error")] * len(status_by_age),
        *(("yellow_tripdata", *outcome) for outcome in status_by_age.items()),
    ]


def test_live_freshness_check_includes_current_month_file(sources_of):
    sources = sources_of(
        [make_trip(datetime(2019, 1, 31)), make_trip(datetime(2019, 2, 15, 11))]
    )
    assert collect_sorted_rows(
        check_freshness(sources, [datetime(2019, 2, 15, 12)]), "age_hours", "status"
    )[-1] == (1, "pass")


def test_volume_check_flags_gaps_drops_and_surges(sources_of):
    volume_by_month = {1: (31, 2), 2: (27, 2), 3: (31, 1), 4: (30, 4), 9: (30, 9)}
    rows = [
        make_trip(datetime(2019, month, day + 1))
        for month, (days, trips_per_day) in volume_by_month.items()
        for day in range(days)
        for _ in range(trips_per_day)
    ]
    rows.append(make_trip(datetime(2019, 1, 28), file_month=date(2019, 2, 1)))
    volumes = collect_sorted_rows(
        check_file_volumes(sources_of(rows).records),
        "file_month",
        "missing_days",
        "status",
    )
    assert [row[1:] for row in volumes] == [
        (0, "ok"),
        (1, "gaps"),
        (0, "drop"),
        (0, "surge"),
        (0, "ok"),
    ]


def test_late_arriving_inserts_and_updates_restate_monthly_revenue(spark, sources_of):
    late_arrival = {"file_month": date(2019, 3, 1)}
    rows = [
        make_trip(),
        make_trip(minutes=5, total_amount=4.0, **late_arrival),
        make_trip(vendorid=2, total_amount=1.0, **late_arrival),
        make_trip(None),
    ]
    restated_df = revenue_restatements(spark, sources_of(rows).location)
    assert collect_sorted_rows(restated_df) == [
        ("Yellow", date(2019, 1, 1), 1, 10, 2, 5, -5, -0.5)
    ]


def test_each_charge_matches_at_most_one_reversal(sources_of):
    transactions = [
        (10.0, 3),
        (10.0, 1),
        (-10.0, 2),
        (-10.0004, 2),
        (-10.0, 4),
        (7.0, 1),
        (0.0, 1),
        (-0.0004, 1),
    ]
    rows = [
        make_trip(total_amount=total, file_month=date(2019, month, 1), vendorid=None)
        for total, month in transactions
    ]
    records_df = sources_of(rows).records
    matches_df = match_reversals(records_df).select(
        "reversal_number", F.month("reversal_month"), F.month("charge_month")
    )
    assert collect_sorted_rows(matches_df) == [(1, 2, 1), (2, 2, 3), (3, 4, None)]


def test_quarantine_splits_trips_and_preserves_columns(tmp_path, sources_of):
    rows = [
        make_trip(minutes=360, passenger_count=None),
        make_trip(None, vendorid=2, fare_amount=0.0, total_amount=None),
    ]
    trips_df = fact_rows(sources_of(rows))
    plausible_df, quarantined_df = quarantine_implausible_trips(
        trips_df, str(tmp_path / "screened")
    )
    assert plausible_df.columns == trips_df.columns == quarantined_df.columns[:-1]
    assert collect_sorted_rows(plausible_df, "vendor_id") == [(1,)]
    assert collect_sorted_rows(quarantined_df, "vendor_id", "reasons") == [
        (2, ["pickup_time", "fare", "total"])
    ]


def test_near_duplicate_groups_match_brute_force(sources_of):
    rng = random.Random(0)
    midnight = datetime(1970, 1, 1)
    random_intervals = [
        (rng.randint(-60_000, 60_000) / 1000, rng.randint(0, 150_000) / 1000)
        for _ in range(600)
    ]
    interleaved_chains = [
        (500 + 2.5 * step, 900 + 2.5 * step + 100 * (step % 2)) for step in range(24)
    ]
    rows = [
        make_trip(
            midnight + timedelta(seconds=start),
            tpep_dropoff_datetime=midnight + timedelta(seconds=end),
        )
        for start, end in random_intervals + interleaved_chains
    ]
    trips_df = fact_rows(sources_of(rows))
    trip_times = {
        row.trip_id: (row.pickup_datetime, row.dropoff_datetime)
        for row in trips_df.collect()
    }
    groups = {trip_id: {trip_id} for trip_id in trip_times}
    for a, b in itertools.combinations(trip_times, 2):
        if all(
            abs(x - y) <= timedelta(seconds=5)
            for x, y in zip(trip_times[a], trip_times[b])
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (trip_id, min(group, key=trip_times.get), len(group))
        for trip_id, group in groups.items()
        if len(group) > 1
    ]
    assert len({group_id for _, group_id, _ in expected}) > 20
    assert collect_sorted_rows(
        group_near_duplicates(trips_df.drop("trip_id"))
    ) == sorted(expected)
