import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from cabstand.models.trips import get_clean_trips
from cabstand.sources.raw import Sources
from cabstand.traffic.concurrency import compute_daily_peak_concurrency
from cabstand.traffic.fleet import compute_min_trip_chains
from cabstand.traffic.pooling import compute_pooling_potential
from cabstand.traffic.waiting import compute_waits_after_dropoff
from tests.made_up import make_trip
from tests.support import collect_sorted_rows

MIDNIGHT = datetime(2019, 2, 1)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
COLUMNS = ("dropoff_datetime", "dropoff_location_id", "passenger_count")


@pytest.fixture
def trips_of(sources_of):
    return lambda rows: get_clean_trips(sources_of(rows), *COLUMNS)


def brute_force_min_chains(trips_df) -> list[tuple]:
    """Compute the minimum path cover size per service and day, using augmenting paths over all pairs of trips."""
    daily_trips = defaultdict(list)
    for row in trips_df.dropna(
        subset=["pickup_location_id", "dropoff_location_id"]
    ).collect():
        if (
            row.pickup_datetime
            and row.dropoff_datetime
            and row.dropoff_datetime > row.pickup_datetime
        ):
            daily_trips[row.service_type, row.pickup_datetime.date()].append(row)

    def can_chain(a, b) -> bool:
        wait = b.pickup_datetime - a.dropoff_datetime
        return (
            a.dropoff_location_id == b.pickup_location_id
            and timedelta(0) <= wait <= 30 * MINUTE
        )

    def augment(
        a: int,
        successors: list[list[int]],
        predecessors: dict[int, int],
        visited: set[int],
    ) -> bool:
        for b in successors[a]:
            if b not in visited:
                visited.add(b)
                if b not in predecessors or augment(
                    predecessors[b], successors, predecessors, visited
                ):
                    predecessors[b] = a
                    return True
        return False

    path_covers = []
    for group_key, rows in daily_trips.items():
        successors, predecessors = [
            [i for i, b in enumerate(rows) if can_chain(a, b)] for a in rows
        ], {}
        path_covers.append(
            (
                *group_key,
                len(rows),
                sum(
                    not augment(a, successors, predecessors, set())
                    for a in range(len(rows))
                ),
            )
        )
    return sorted(path_covers)


def test_min_trip_chains_match_brute_force_on_busy_days(trips_of):
    rng = random.Random(0)
    rows = [
        make_trip(
            MIDNIGHT
            + timedelta(days=day, minutes=5 * rng.randrange(288))
            + rng.choice([0, 0, 1]) * MICROSECOND,
            minutes=5 * rng.randint(1, 12),
            vendorid=rng.randrange(99),
            pulocationid=rng.randint(1, 2),
            dolocationid=rng.randint(1, 2),
        )
        for day, count in enumerate([40, 100, 200, 400])
        for _ in range(count)
    ]
    trips_df = trips_of(rows)
    assert (
        collect_sorted_rows(compute_min_trip_chains(trips_df))
        == collect_sorted_rows(compute_min_trip_chains(trips_df, piece_size=3))
        == brute_force_min_chains(trips_df)
    )


def test_min_trip_chains_match_brute_force_on_edge_cases(spark, tables):
    trips_df = get_clean_trips(Sources(spark, tables), *COLUMNS)
    assert collect_sorted_rows(
        compute_min_trip_chains(trips_df)
    ) == brute_force_min_chains(trips_df)


def test_peak_concurrency_counts_multi_day_trip_each_day_with_exclusive_end(trips_of):
    minutes_per_day = 24 * 60
    rows = [
        make_trip(MIDNIGHT - MINUTE, 3 * minutes_per_day + 1),
        make_trip(MIDNIGHT + 10 * MINUTE, 5),
        make_trip(MIDNIGHT + 15 * MINUTE, 5),
    ]
    assert collect_sorted_rows(
        compute_daily_peak_concurrency(trips_of(rows)),
        "service_date",
        "peak_trips",
        "peak_at",
    ) == [
        (date(2019, 1, 31), 1, MIDNIGHT - MINUTE),
        (date(2019, 2, 1), 2, MIDNIGHT + 10 * MINUTE),
        (date(2019, 2, 2), 1, datetime(2019, 2, 2)),
        (date(2019, 2, 3), 1, datetime(2019, 2, 3)),
    ]


def test_wait_time_is_strictly_positive_and_at_most_one_hour(trips_of):
    arrivals = [
        make_trip(MIDNIGHT - 11 * MINUTE),
        make_trip(MIDNIGHT - 11 * MINUTE - MICROSECOND, dolocationid=3),
    ]
    departures = [
        make_trip(MIDNIGHT + minutes * MINUTE, None, pulocationid=zone)
        for minutes, zone in [(-1, 2), (59, 2), (59, 3)]
    ]
    waits_df = compute_waits_after_dropoff(trips_of(arrivals + departures))
    assert collect_sorted_rows(waits_df) == [
        ("Yellow", 2, 23, 1, 1, 3600),
        ("Yellow", 3, 23, 1, 0, None),
    ]


def test_pooling_applies_five_minute_and_four_seat_limits_across_months(trips_of):
    pickups = [
        (-MINUTE, 2),
        (4 * MINUTE, 2),
        (4 * MINUTE + MICROSECOND, 1),
        (0 * MINUTE, 4),
    ]
    rows = [
        make_trip(MIDNIGHT + offset, passenger_count=passengers)
        for offset, passengers in pickups
    ]
    pooling_stats = collect_sorted_rows(
        compute_pooling_potential(trips_of(rows)),
        "pickup_month",
        "trips",
        "poolable",
        "partner_links",
    )
    assert pooling_stats == [(date(2019, 1, 1), 1, 1, 1), (date(2019, 2, 1), 3, 2, 3)]
