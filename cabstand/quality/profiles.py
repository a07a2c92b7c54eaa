"""Data profiling for the raw files and their vendors. Profiles cover all raw rows, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import (
    has_fraction,
    integer_from_text,
    magnitude_bucket,
    share,
)
from cabstand.functions.times import month_number, month_of
from cabstand.operators.ranking import add_running_totals
from cabstand.schemas import GREEN, YELLOW
from cabstand.sources.tables import materialize

FILE_KEY = ("service_type", "file_month")
MEASURES = ("fare_amount", "total_amount", "trip_distance")

_SHARED_NUMERIC_COLUMNS = {
    name: dtype
    for name, dtype in YELLOW.raw_columns.items()
    if dtype in ("bigint", "double") and GREEN.raw_columns.get(name) == dtype
}


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute null (including NaN), zero, negative and exact distinct counts and range per file and numeric column."""
    # Keep ids in a separate bigint column, because two large ids can cast to the same double.
    stack_args = (
        (
            f"'{name}', double({name}), {name}"
            if dtype == "bigint"
            else f"'{name}', nanvl({name}, NULL), bigint(NULL)"
        )
        for name, dtype in _SHARED_NUMERIC_COLUMNS.items()
    )
    unpivot_expr = f"stack({len(_SHARED_NUMERIC_COLUMNS)}, {', '.join(stack_args)}) AS (column_name, value, id)"
    values = records.selectExpr(*FILE_KEY, unpivot_expr)
    count_conditions = {
        "null_count": "value IS NULL",
        "zero_count": "value = 0",
        "negative_count": "value < 0",
    }
    return (
        values.groupBy(*values.columns)
        .count()
        .groupBy(*FILE_KEY, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                F.expr(f"sum(IF({condition}, count, 0))").alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def profile_arrival_lags(records: DataFrame) -> DataFrame:
    """Count each file's rows by arrival lag (calendar months since pickup), with individual and cumulative shares."""
    lag = (month_number("file_month") - month_number("pickup_datetime")).alias(
        "lag_months"
    )
    file_window = Window.partitionBy(*FILE_KEY)
    dated_row_count = F.sum(F.when(F.isnotnull("lag_months"), F.col("row_count")))
    running_window = file_window.orderBy(F.asc_nulls_first("lag_months"))
    return (
        records.groupBy(*FILE_KEY, lag)
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "share": share("row_count", F.sum("row_count").over(file_window)),
                "cumulative_share": share(
                    dated_row_count.over(running_window),
                    dated_row_count.over(file_window),
                ),
            }
        )
    )


def check_file_volumes(
    records: DataFrame, lookback_months: int = 3, tolerance: float = 0.4
) -> DataFrame:
    """Compare each monthly file's row count with the mean of the files in the previous ``lookback_months`` months.

    The status is the first that applies: 'gaps' (days in the file's month with no pickups), 'drop' or 'surge' (relative
    deviation from the mean exceeds ``tolerance``), otherwise 'ok'. This detects truncated files and duplicate loads.
    """
    day_bitmask = "IF(trunc(CAST(pickup_datetime AS DATE), 'MM') = file_month, shiftleft(1L, day(pickup_datetime)), 0)"
    lookback_window = (
        Window.partitionBy("service_type")
        .orderBy(month_number("file_month"))
        .rangeBetween(-lookback_months, -1)
    )
    status = (
        F.when(F.col("missing_days") > 0, "gaps")
        .when(F.col("change") < -tolerance, "drop")
        .when(F.col("change") > tolerance, "surge")
        .otherwise("ok")
    )
    return (
        records.groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.expr(
                f"day(last_day(file_month)) - bit_count(bit_or({day_bitmask})) AS missing_days"
            ),
        )
        .withColumn("usual_rows", F.avg("row_count").over(lookback_window))
        .withColumn("change", share(F.expr("row_count - usual_rows"), "usual_rows"))
        .withColumn("status", status)
    )


def measure_distribution_drift(records: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each file's fares, totals and distances from the prior month.

    Operates on value counts, each of which is used as 'current' for its own month and as 'previous' for the next.
    """
    group_keys = [*FILE_KEY, "column_name"]
    value_counts = (
        records.unpivot(list(FILE_KEY), list(MEASURES), "column_name", "value")
        .where("value IS NOT NULL AND NOT isnan(value)")
        .groupBy(*group_keys, "value")
        .count()
    )
    stack_expr = "stack(2, file_month, count, 0L, add_months(file_month, 1), 0L, count) AS (file_month, now, before)"
    paired_counts = (
        materialize(value_counts, "value-counts")
        .selectExpr("service_type", "column_name", "value", stack_expr)
        .groupBy(*group_keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    weights = {"current": F.col("now"), "previous": F.col("before")}
    cdf_diff = F.abs(
        share("current", "current_total") - share("previous", "previous_total")
    )
    return (
        add_running_totals(
            paired_counts, group_keys, "value", magnitude_bucket("value"), weights
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("now").alias("value_count"),
            F.sum("before").alias("previous_count"),
            F.max(cdf_diff).alias("drift"),
        )
        .where("value_count > 0 AND previous_count > 0")
    )


def profile_code_casts(green_df: DataFrame) -> DataFrame:
    """Report whether the staging cast preserves, rounds or nulls each distinct string in the green code columns."""
    outcome = (
        F.when(F.isnull("parsed_value"), "lost")
        .when(has_fraction("raw_value"), "rounded")
        .otherwise("kept")
    )
    return (
        green_df.unpivot([], list(GREEN.text_codes), "column_name", "raw_value")
        .where("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("parsed_value", integer_from_text("raw_value"))
        .select(
            "column_name",
            "raw_value",
            "parsed_value",
            outcome.alias("outcome"),
            "row_count",
        )
    )


def score_vendors(records: DataFrame) -> DataFrame:
    """Compute market share and data quality metrics per vendor, service and pickup month.

    The metrics are the shares of duplicate rows, store-and-forward rows and rows with invalid timestamps.
    """
    per_trip = (
        records.where("vendorid IS NOT NULL")
        .groupBy(
            F.col("vendorid").alias("vendor_id"),
            "service_type",
            "pickup_datetime",
            "pulocationid",
        )
        .agg(
            F.count("*").alias("records"),
            F.expr("count_if(store_and_fwd_flag = 'Y')").alias("held"),
            F.expr("count_if(dropoff_datetime > pickup_datetime)").alias("well_timed"),
        )
    )
    market_window = Window.partitionBy("service_type", "pickup_month")
    return (
        per_trip.groupBy(
            "vendor_id",
            "service_type",
            month_of("pickup_datetime").alias("pickup_month"),
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("records", "held", "well_timed")),
            F.count("*").alias("trips"),
        )
        .withColumns(
            {
                "market_share": share("trips", F.sum("trips").over(market_window)),
                "repeat_share": share(F.expr("records - trips"), "records"),
                "held_share": share("held", "records"),
                "bad_clock_share": share(F.expr("records - well_timed"), "records"),
            }
        )
        .drop("held", "well_timed")
    )
