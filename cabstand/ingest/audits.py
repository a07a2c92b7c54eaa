"""Audit ingested files for completeness, schema drift and changes between deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import amount_sum, amount_sum_or_zero, wide_amount
from cabstand.ingest.convert import Lake
from cabstand.ingest.deliveries import (
    SCHEDULE,
    Deliveries,
    Expected,
    field_count,
    split_csv_line,
    has_text,
)
from cabstand.schemas import SERVICES
from cabstand.sources.lake import RecoveryResult
from cabstand.sources.tables import create_local_df


def month_coverage(
    deliveries: Deliveries, ledger: DataFrame, schedule: Sequence[Expected] = SCHEDULE
) -> DataFrame:
    """Return the delivery count, row counts and status ('loaded', 'failed' or 'missing') of each expected month."""
    expected_df = create_local_df(
        ledger.sparkSession,
        [(*month, month.file_name) for month in schedule],
        {"service": "string", "file_month": "date", "file_name": "string"},
    )
    delivery_counts = deliveries.files.groupBy("file_name").agg(
        F.count("*").alias("deliveries")
    )
    status = (
        F.when(F.col("converted_rows").isNotNull(), "loaded")
        .when(F.col("deliveries").isNotNull(), "failed")
        .otherwise("missing")
    )
    count_columns = ("converted_rows", "loaded_rows", "rejected_rows")
    return (
        expected_df.join(delivery_counts, "file_name", "left")
        .join(ledger, ["service", "file_month"], "left")
        .select(
            "service",
            "file_month",
            "deliveries",
            status.alias("status"),
            *count_columns,
        )
        .fillna(0)
    )


def infer_column_types(deliveries: Deliveries) -> DataFrame:
    """Count values by type for each column of each delivery, and report the type a naive reader would infer.

    An integer column with even one missing value is inferred as 'double', which causes type drift between months.
    Blank lines and lines with more fields than the header are ignored.
    """
    headers, lines = deliveries.open(deliveries.files)
    header_widths = headers.select("file_id", field_count("header_line").alias("width"))
    # Replacing each digit sequence with 0 reduces the lines to a few distinct patterns, so only those need splitting.
    line_patterns = lines.groupBy(
        "file_id", F.regexp_replace("line_text", "[0-9]+", "0").alias("shape")
    ).count()
    value = F.trim("value")
    value_type = (
        F.when(value == "", "missing")
        .when(value.isin("0", "-0"), "whole")
        .when(value.isin("0.0", "-0.0"), "fraction")
        .otherwise("text")
    )
    type_counts = (
        line_patterns.where(has_text("shape"))
        .join(header_widths, "file_id")
        .where(field_count("shape") <= F.col("width"))
        .select(
            "file_id",
            "count",
            F.posexplode(split_csv_line("shape")).alias("place", "value"),
        )
        .withColumn("kind", value_type)
        .groupBy("file_id", "place")
        .agg(
            F.sum("count").alias("present"),
            *(
                F.expr(f"sum(IF(kind = '{name}', count, 0)) AS {name}_values")
                for name in ("whole", "fraction", "text")
            ),
        )
    )
    inferred_type = (
        F.when(F.expr("text_values > 0 OR lines = 0"), "string")
        .when(F.expr("whole_values = lines"), "bigint")
        .otherwise("double")
    )
    return (
        headers.select(
            "file_id",
            F.posexplode(split_csv_line("header_line")).alias("place", "field"),
        )
        .join(type_counts, ["file_id", "place"], "left")
        .fillna(0)
        # Every line has a first field, so the maximum per-field count equals the line count.
        .withColumn("lines", F.max("present").over(Window.partitionBy("file_id")))
        .select(
            "file_id",
            (F.col("place") + 1).alias("field_number"),
            F.trim("field").alias("column_name"),
            F.expr("lines - whole_values - fraction_values - text_values").alias(
                "missing_values"
            ),
            "whole_values",
            "fraction_values",
            "text_values",
            inferred_type.alias("inferred_type"),
        )
    )


def header_drift(deliveries: Deliveries) -> DataFrame:
    """Return each delivery's 'missing' and 'extra' columns, with the number of lines that lose a value as a result."""
    expected_columns = F.coalesce(
        *(
            F.when(F.col("file_name").startswith(f"{s.name}_"), F.lit(list(s.columns)))
            for s in SERVICES
        )
    )
    files = deliveries.files.withColumn("expected", expected_columns).where(
        "expected IS NOT NULL"
    )
    headers, lines = deliveries.open(files)
    drifted_columns = F.concat(
        F.array_except("expected", "found"), F.array_except("found", "expected")
    )
    drift_df = (
        files.join(headers, "file_id")
        .withColumn(
            "found",
            F.transform(
                split_csv_line("header_line"), lambda field: F.lower(F.trim(field))
            ),
        )
        .select(
            "file_id",
            "file_name",
            "found",
            F.explode(drifted_columns).alias("column_name"),
        )
        # array_position returns 0 for a missing column.
        .withColumn("place", F.expr("CAST(array_position(found, column_name) AS INT)"))
    )
    affected_counts = (
        lines.where(has_text("line_text"))
        .join(drift_df.select("file_id", "place").distinct(), "file_id")
        .where(
            (F.col("place") == 0)
            | (F.trim(F.get(split_csv_line("line_text"), F.col("place") - 1)) != "")
        )
        .groupBy("file_id", "place")
        .agg(F.count("*").alias("affected_lines"))
    )
    return drift_df.join(affected_counts, ["file_id", "place"], "left").select(
        "file_id",
        "column_name",
        "file_name",
        F.when(F.col("place") == 0, "missing").otherwise("extra").alias("drift"),
        F.coalesce("affected_lines", F.lit(0)).alias("affected_lines"),
    )


def redelivery_changes(deliveries: Deliveries) -> DataFrame:
    """Diff each redelivered file against the previous delivery with the same file name.

    Conversion skips months that are already converted, so a corrected file would otherwise go unnoticed. Non-blank
    lines are compared as exact text, ignoring order and counting duplicates.
    """
    file_window = Window.partitionBy("file_name").orderBy("arrived_at", "file_id")
    files = deliveries.files.withColumns(
        {
            "previous_file_id": F.lag("file_id").over(file_window),
            "next_file_id": F.lead("file_id").over(file_window),
        }
    ).where("previous_file_id IS NOT NULL OR next_file_id IS NOT NULL")
    headers, lines = deliveries.open(files)

    stack_expr = "stack(2, nvl2(previous_file_id, file_id, NULL), 1, next_file_id, 0) AS (file_id, is_later)"
    change_counts = (
        lines.where(has_text("line_text"))
        .join(files, "file_id")
        .selectExpr("line_text", stack_expr)
        .where("file_id IS NOT NULL")
        .groupBy("file_id", "line_text")
        .agg(F.expr("sum(is_later) AS later"), F.expr("sum(1 - is_later) AS earlier"))
        .groupBy("file_id")
        .agg(
            F.expr("sum(least(later, earlier)) AS lines_kept"),
            F.expr("sum(greatest(later - earlier, 0)) AS lines_added"),
            F.expr("sum(greatest(earlier - later, 0)) AS lines_removed"),
        )
    )
    header_changed = ~F.col("header_line").eqNullSafe(
        F.lag("header_line").over(file_window)
    )
    return (
        files.join(headers, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "previous_file_id",
            header_changed.alias("header_changed"),
        )
        .where("previous_file_id IS NOT NULL")
        .join(change_counts, "file_id", "left")
        .fillna(0)
    )


def salvage_by_month(recovery: RecoveryResult) -> DataFrame:
    """Return the recovered row count and revenue for each ``file_month=`` partition of a corrupted lake.

    The status is 'loaded' if all of the month's files were readable, 'corrupt' if none were, and 'partial' otherwise.
    """
    month = (
        F.regexp_extract("source_file", r".*/file_month=([0-9-]+)/", 1)
        .try_cast("date")
        .alias("file_month")
    )
    status = (
        F.when(F.every("readable"), "loaded")
        .when(F.some("readable"), "partial")
        .otherwise("corrupt")
    )
    status_df = recovery.files.groupBy(month).agg(
        status.alias("status"), F.sum("row_count").alias("row_count")
    )
    revenue_df = recovery.rows.groupBy("file_month").agg(
        amount_sum(wide_amount("total_amount")).alias("revenue")
    )
    return status_df.join(revenue_df, "file_month", "left")


def lake_revenue_by(lake: Lake, column: str) -> DataFrame:
    """Return control totals (row count and revenue) for the converted data by service, file month and ``column``."""
    df = lake.read(lake.months(), [column, "total_amount"])
    df = df.withColumn("_total", F.col("total_amount").try_cast("double"))
    agg_exprs = F.count("*").alias("row_count"), amount_sum_or_zero(
        wide_amount("_total")
    ).alias("revenue")
    return df.groupBy("service", "file_month", column).agg(*agg_exprs)
