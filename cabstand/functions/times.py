"""Wall-clock time arithmetic.

On ``timestamp_ntz`` values Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert via the session time
zone, which shifts timestamps that fall in a daylight saving gap. The expressions here avoid those functions.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_MAX_PUSHED_RANGES = 32


def wall_clock(value: date | datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def day_of(name: str) -> Column:
    return F.expr(f"CAST({name} AS DATE)")


def month_of(name: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(CAST({name} AS DATE), 'MM')")


def month_number(name: str) -> Column:
    """Return the number of calendar months since year 0, for computing differences between months."""
    return F.expr(f"year({name}) * 12 + month({name}) - 1")


def hour_start(name: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(
        f"CAST(CAST({name} AS DATE) AS TIMESTAMP_NTZ) + hour({name}) * INTERVAL '1' HOUR"
    )


def minutes_between(start: str, end: str) -> Column:
    """Count the minute boundaries crossed from ``start`` to ``end``: 00:00:59 to 00:01:01 is 1. May be negative."""
    return F.expr(f"""
        1440L * datediff(CAST({end} AS DATE), CAST({start} AS DATE))
        + 60 * (hour({end}) - hour({start})) + minute({end}) - minute({start})""")


def micros_between(start: str, end: str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) * {SECOND} AS BIGINT)")


def epoch_micros(name: str) -> Column:
    """Return the exact number of microseconds since 1970-01-01 00:00 in wall-clock time."""
    return micros_between(_EPOCH, name)


def time_from_nanos(name: str) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncating toward zero to microsecond precision."""
    return F.expr(f"{_EPOCH} + ({name} DIV 1000) * INTERVAL '0.000001' SECOND")


def time_from_text(name: str) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format. Invalid values become null."""
    return F.expr(parse_timestamp_sql(name))


def parse_timestamp_sql(expr: str) -> str:
    """Return the SQL for :func:`time_from_text`, for use inside a larger expression."""
    return f"CASE WHEN {expr} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({expr} AS TIMESTAMP_NTZ) END"


def in_time_range(name: str, start: date | datetime, end: date | datetime) -> Column:
    """Check whether the timestamp is in ``[start, end)``. The predicate is pushed down to the Parquet scan."""
    return (F.col(name) >= wall_clock(start)) & (F.col(name) < wall_clock(end))


def month_range(first: date, last: date) -> list[date]:
    """Return the first day of each month from ``first`` to ``last``, both inclusive."""
    month_indices = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def span_pushdown_filter(name: str, spans: Collection[tuple[int, int]]) -> Column:
    """Build a Parquet pushdown predicate that matches every timestamp in the spans, possibly with false positives.

    Each span is an inclusive (start, end) pair of :func:`epoch_micros` values. Spans are merged across the smallest
    gaps until few enough remain for Parquet to evaluate.
    """
    if not spans:
        return F.lit(False)
    spans = sorted(spans)
    gaps = [(end, start) for (_, end), (start, _) in pairwise(spans) if start > end + 1]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_PUSHED_RANGES - 1]
    )
    bounds = [
        spans[0][0],
        *(bound for gap in largest_gaps for bound in gap),
        spans[-1][1],
    ]
    timestamps = [
        f"{_EPOCH} + {micros}L * INTERVAL '0.000001' SECOND" for micros in bounds
    ]
    predicates = (
        f"{name} >= {lower} AND {name} <= {upper}"
        for lower, upper in zip(timestamps[::2], timestamps[1::2])
    )
    return F.expr(" OR ".join(predicates))


def in_months(name: str, months: Collection[date | None]) -> Column:
    """Check whether the timestamp falls in one of ``months``, given as month start dates. ``None`` matches nulls.

    Range predicates covering the months are pushed down to the Parquet scan, even if the months are not contiguous.
    """
    month_starts = sorted(month for month in months if month is not None)
    day_spans = [
        ((month - date(1970, 1, 1)).days, monthrange(month.year, month.month)[1])
        for month in month_starts
    ]
    condition = span_pushdown_filter(
        name, [(start * DAY, (start + length) * DAY - 1) for start, length in day_spans]
    )
    condition &= month_of(name).isin(month_starts)
    return F.isnull(name) | condition if None in months else condition
