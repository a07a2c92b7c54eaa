"""Column expressions for monetary amounts, integers and ratios, using half-away-from-zero rounding throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.schemas import AMOUNT_SUM_TYPE

_NUMBER_PATTERN = r"^ *[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
# Matches nearly every code: '2', or '2.0' after a round trip through a floating-point column.
_SIMPLE_CODE_PATTERN = r"^[0-9]{1,18}(\.0)?\z"
# Matches zero with any exponent, or a number with an exponent so negative that expanding it would stall the task.
_ZERO_OR_UNDERFLOW_PATTERN = r"^ *[+-]?[0.]+[eE]|^[^eE]*[eE]-0*[1-9][0-9]{5,} *\z"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return F.expr(f"CASE WHEN abs({name}) < double('inf') THEN {name} END")


def amount(name: str, precision: int = 18) -> Column:
    """Cast a double to a decimal with scale 3. NaN and infinities become null; overflow raises an error.

    The result matches a plain cast, which Spark performs via a string. Values that need no rounding are cast via an
    interval instead, which uses integer arithmetic and is three times as fast.
    """
    decimal_type = f"DECIMAL({precision}, 3)"
    interval_sql = f"{name} * INTERVAL '1' SECOND"
    # Raise explicitly, because a cast returns null on overflow when ANSI mode is off.
    return F.expr(f"""
        CASE WHEN {_needs_no_rounding(name)} THEN CAST({interval_sql} AS {decimal_type})
             WHEN abs({name}) < double('inf')
             THEN coalesce(CAST({name} AS {decimal_type}), raise_error('an amount does not fit {decimal_type}'))
        END""")


def wide_amount(name: str) -> Column:
    """Apply :func:`amount` with precision 38 to allow for extreme outliers in reports that sum uncleaned raw rows."""
    return amount(name, precision=38)


def amount_sum(value: Column | str) -> Column:
    """Return the exact sum of an amount column, or null if it has no non-null values."""
    return F.sum(value).cast(AMOUNT_SUM_TYPE)


def amount_sum_or_zero(value: Column | str) -> Column:
    """Return the exact sum of an amount column, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(AMOUNT_SUM_TYPE)


def staged_amount_sum(name: str) -> Column:
    """Compute :func:`amount_sum` of a staged amount, optimized for reports that sum many columns over all trips.

    Spark sums high-precision decimals as objects but low-precision ones as integers, so the part below 100,000 is
    summed separately.
    """
    is_small = f"abs({name}) < 100000"
    low_part = f"CAST(IF({is_small}, {name}, {name} % 100000) AS DECIMAL(8, 3))"
    high_part = f"IF({is_small}, 0L, {name} DIV 100000)"
    return F.expr(
        f"CAST(sum({high_part}) * 100000BD + sum({low_part}) AS {AMOUNT_SUM_TYPE})"
    )


def raw_amount_sum(name: str) -> Column:
    """Sum doubles rounded as in :func:`amount`. Return a double, or null if there are no finite values.

    Billions and thousandths are summed separately as integral values, so a charge and its reversal cancel exactly, at
    about half the cost of a decimal sum.
    """
    decimal_sql = f"CAST({name} AS DECIMAL(22, 3))"
    billions = f"""
        CASE WHEN abs({name}) < 1e8 THEN 0D
             WHEN abs({name}) < 1e18 THEN ({decimal_sql} DIV 1000000000) * 1e9
             WHEN abs({name}) < double('inf') THEN {name}
        END"""
    thousandths = f"""
        CASE WHEN {_needs_no_rounding(name)} THEN bigint(rint({name} * 1e3))
             WHEN abs({name}) < 1e18 THEN bigint({decimal_sql} % 1000000000 * 1000)
             ELSE 0L
        END"""
    return F.expr(f"(sum({billions}) * 1e3 + sum({thousandths})) / 1e3")


def integer_from_text(name: str) -> Column:
    """Parse an ASCII decimal string and round it to a bigint. Invalid or out-of-range values become null."""
    # Cast to bigint via a string, because the optimizer assumes a try_cast between numeric types never returns null.
    return F.expr(f"""
        CASE WHEN {name} RLIKE r'{_SIMPLE_CODE_PATTERN}' THEN CAST(substring_index({name}, '.', 1) AS BIGINT)
             WHEN {name} RLIKE r'(?={_NUMBER_PATTERN})(?:{_ZERO_OR_UNDERFLOW_PATTERN})' THEN 0L
             WHEN {name} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast(string(try_cast({name} AS DECIMAL(19, 0))) AS BIGINT)
        END""")


def has_fraction(name: str) -> Column:
    """Check whether a numeric string has a nonzero fractional part. Inspects digits, so no precision limit applies."""
    integer_part, fraction, exponent = (
        F.regexp_extract(name, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    return (num_digits > 0) & (
        num_digits - F.length(integer_part)
        > F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    )


def integer_from_double(name: str) -> Column:
    """Round a double to a bigint. Non-finite or out-of-range values become null."""
    return F.expr(f"""
        CASE WHEN {name} >= -pow(2, 63) AND {name} < pow(2, 63)
             THEN CAST(IF({name} = rint({name}), {name}, round({name})) AS BIGINT)
        END""")


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is not positive."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def floor_div(name: str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.expr(f"({name} - pmod({name}, {divisor})) DIV {divisor}")


def magnitude_bucket(name: str) -> Column:
    """Map a double to a log-scale bucket about 6% wide. The mapping is monotonically non-decreasing."""
    return F.expr(f"floor(16 * sign({name}) * log1p(least(abs({name}), 1e300) * 1e2))")


def _needs_no_rounding(name: str) -> str:
    return f"abs({name}) < 1e9 AND rint({name} * 1e3) / 1e3 = {name}"
