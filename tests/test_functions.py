import hashlib
import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException

from cabstand.functions import labels, numbers, times
from cabstand.sources.tables import create_local_df
from tests.made_up import INF, NAN
from tests.support import collect_sorted_rows


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each input value, supplied as column ``x``."""

    def evaluate_expression(expression, data_type, values):
        return [
            result
            for result, in create_local_df(spark, zip(values), {"x": data_type})
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_amount_rounding_matches_decimal_half_up(evaluate):
    rng = random.Random(0)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 12), rng.randint(2, 6))
        for _ in range(3000)
    ]
    values += [0.0005, -0.0005, 1.0005, 8.3455, 999999999.9995, 1e14, -0.0]
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        for value in values
    ]
    assert evaluate(numbers.amount("x"), "double", values) == expected


def test_non_finite_amounts_become_null(evaluate):
    assert evaluate(numbers.amount("x"), "double", [NAN, INF, -INF, None]) == [None] * 4


def test_out_of_range_amount_raises_unless_using_wide_decimal(evaluate):
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        evaluate(numbers.amount("x"), "double", [1e15])
    assert evaluate(numbers.wide_amount("x"), "double", [1e20]) == [Decimal(10**20)]


def test_parses_integers_from_strings(evaluate):
    exact = {
        "3": 3,
        " 2 ": 2,
        "01": 1,
        "1.0": 1,
        "+1.": 1,
        "2.5e1": 25,
        "100e-2": 1,
        "0e99": 0,
    }
    exact[str(2**63 - 1)] = 2**63 - 1
    rounded = {
        "1.7": 2,
        "2.5": 3,
        "-2.5": -3,
        ".5": 1,
        "1e-999999999": 0,
        "1." + "0" * 50 + "1": 1,
    }
    invalid = dict.fromkeys(
        [
            "",
            "abc",
            "1e20",
            "9" * 19,
            "1e999999999999",
            "٢",
            "1d",
            "0x1",
            "NaN",
            "1\n",
            ".",
            None,
        ]
    )
    cases = exact | rounded | invalid
    assert evaluate(numbers.integer_from_text("x"), "string", cases) == list(
        cases.values()
    )
    assert evaluate(numbers.has_fraction("x"), "string", exact | rounded) == [
        False
    ] * len(exact) + [True] * len(rounded)


def test_converts_doubles_to_integers(evaluate):
    cases = {
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        -(2.0**63): -(2**63),
        2.0**63: None,
        NAN: None,
        -INF: None,
    }
    assert evaluate(numbers.integer_from_double("x"), "double", cases) == list(
        cases.values()
    )


def test_magnitude_buckets_are_non_decreasing(evaluate):
    buckets = evaluate(
        numbers.magnitude_bucket("x"),
        "double",
        [-INF, -1e308, -5.0, -1e-9, 0.0, 0.1, 0.2, 7.0, 1e308, INF],
    )
    assert buckets == sorted(buckets)
    assert len(set(buckets)) == 8


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2019-01-01 00:00:59", "2019-01-01 00:01:01", 1),
        ("2019-01-01 00:01:01", "2019-01-01 00:00:59", -1),
        ("2019-01-01 00:01:00", "2019-01-01 00:01:59", 0),
        ("1969-12-31 23:59:59", "1970-01-01 00:00:00", 1),
        ("2019-03-10 02:30:00", "2019-03-10 03:30:00", 60),
        ("2019-01-01 00:00:00", None, None),
    ],
)
def test_minutes_between_counts_wall_clock_boundaries(evaluate, start, end, minutes):
    minutes_expr = times.minutes_between(f"TIMESTAMP_NTZ'{start}'", "x")
    assert evaluate(
        minutes_expr, "timestamp_ntz", [end and datetime.fromisoformat(end)]
    ) == [minutes]


def test_timestamp_in_dst_gap_is_not_shifted(evaluate):
    dst_gap_time = datetime(2019, 3, 10, 2, 30, 0, 7)
    assert evaluate(times.hour_start("x"), "timestamp_ntz", [dst_gap_time]) == [
        datetime(2019, 3, 10, 2)
    ]
    assert evaluate(times.epoch_micros("x"), "timestamp_ntz", [dst_gap_time]) == [
        1552185000_000007
    ]


def test_nanoseconds_are_truncated_toward_zero(evaluate):
    cases = {
        1546301400123456789: datetime(2019, 1, 1, 0, 10, 0, 123456),
        -1999: datetime(1969, 12, 31, 23, 59, 59, 999999),
        -999: datetime(1970, 1, 1),
    }
    assert evaluate(times.time_from_nanos("x"), "bigint", cases) == list(cases.values())


def test_parses_only_valid_timestamps_in_exact_format(evaluate):
    invalid = [
        "2019-02-30 10:00:00",
        "2019-01-01",
        "2019-01-01T10:00:00",
        "2019-01-01 10:00:00.5",
        " 2019-01-01 10:00:00",
    ]
    parsed = evaluate(
        times.time_from_text("x"), "string", ["2020-02-29 23:59:59", *invalid]
    )
    assert parsed == [datetime(2020, 2, 29, 23, 59, 59)] + [None] * len(invalid)


@pytest.mark.parametrize(
    "chosen", [slice(0), slice(10, 14), slice(0, 9, 2), slice(0, None, 2)]
)
def test_month_filter_handles_contiguous_and_non_contiguous_months(evaluate, chosen):
    months = [None, *times.month_range(date(2015, 1, 1), date(2022, 12, 1))]
    month_starts = [month and datetime(month.year, month.month, 1) for month in months]
    matches = evaluate(
        times.in_months("x", months[chosen]), "timestamp_ntz", month_starts
    )
    assert [month for month, is_match in zip(months, matches) if is_match] == months[
        chosen
    ]


def test_surrogate_key_distinguishes_null_from_empty_string(evaluate):
    expected = [
        hashlib.md5(f"7-{part}".encode()).hexdigest()
        for part in ("", labels.NULL_KEY_PART)
    ]
    assert evaluate(labels.surrogate_key("7", "x"), "string", ["", None]) == expected


def test_unmapped_codes_have_null_label(evaluate):
    label_expr = labels.code_label("x", {1: "one", 4: "four"})
    assert evaluate(label_expr, "bigint", [1, 3, 4, None]) == [
        "one",
        None,
        "four",
        None,
    ]


def test_matching_condition_names_preserves_order(evaluate):
    names_expr = labels.matching_condition_names({"small": "x < 5", "odd": "x % 2 = 1"})
    assert evaluate(names_expr, "bigint", [1, 7, 8, None]) == [
        ["small", "odd"],
        ["odd"],
        [],
        [],
    ]


def test_optimized_sums_match_exact_decimal_sums(spark):
    edge_cases = [
        0.0005,
        2.675,
        99999.999,
        99999.9996,
        1e5,
        1e8,
        999999999.9,
        999999999.9996,
        1e9,
        123456789012.3455,
        9e14,
    ]
    groups = [[a, sign * b] for a in edge_cases for b in edge_cases for sign in (1, -1)]
    groups += [
        [0.1, 0.2, -0.3],
        [9e14, 0.001, -9e14],
        [9e14] * 20,
        [NAN, INF, None],
        [-INF, 1.0],
    ]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    df = create_local_df(spark, rows, {"group": "int", "x": "double"}).withColumn(
        "staged", numbers.amount("x")
    )
    sums_df = df.groupBy("group").agg(
        numbers.staged_amount_sum("staged"), numbers.raw_amount_sum("x")
    )
    for values, (_, staged, raw) in zip(
        groups, collect_sorted_rows(sums_df), strict=True
    ):
        finite_values = [
            value for value in values if value is not None and math.isfinite(value)
        ]
        exact = sum(
            Decimal(repr(value)).quantize(Decimal("0.001"), ROUND_HALF_UP)
            for value in finite_values
        )
        assert (staged, raw) == (
            (exact, pytest.approx(float(exact), rel=1e-15, abs=0))
            if finite_values
            else (None, None)
        )


def test_raw_amount_sum_handles_extreme_values(spark):
    df = create_local_df(spark, [(1e300,), (2.5,), (-1e300,)], {"x": "double"})
    assert collect_sorted_rows(df.agg(numbers.raw_amount_sum("x"))) == [(2.5,)]
