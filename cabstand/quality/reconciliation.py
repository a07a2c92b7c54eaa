"""Reconcile the raw tables with the published warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import (
    amount_sum_or_zero,
    share,
    staged_amount_sum,
    wide_amount,
)
from cabstand.functions.times import month_of
from cabstand.models.dimensions import add_zone_names
from cabstand.models.revenue import REPORT_GRAIN, UNKNOWN_ZONE
from cabstand.models.staging import CHARGES, COLUMN_RENAMES
from cabstand.models.trips import TRIP_KEY
from cabstand.operators.joins import join_null_safe
from cabstand.quality.profiles import FILE_KEY
from cabstand.schemas import AMOUNT_SUM_TYPE
from cabstand.sources.tables import materialize


def reconcile_layers(records: DataFrame, trips: DataFrame) -> DataFrame:
    """Break down raw row counts and amounts into null-vendor, duplicate and retained, per service and pickup month."""
    group_keys = ("service_type", month_of("pickup_datetime").alias("pickup_month"))
    vendor_is_null = F.isnull("vendorid")
    raw_totals = (
        records.withColumn("total_amount", wide_amount("total_amount"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(vendor_is_null).alias("no_vendor_rows"),
            amount_sum_or_zero("total_amount").alias("raw_total"),
            amount_sum_or_zero(F.when(vendor_is_null, F.col("total_amount"))).alias(
                "no_vendor_total"
            ),
        )
    )
    clean_totals = trips.groupBy(*group_keys).agg(
        F.count("*").alias("kept_rows"),
        amount_sum_or_zero("total_amount").alias("kept_total"),
    )
    return (
        join_null_safe(
            raw_totals, clean_totals, ["service_type", "pickup_month"], "left"
        )
        .fillna(0)
        .selectExpr(
            "service_type",
            "pickup_month",
            "raw_rows",
            "no_vendor_rows",
            "raw_rows - no_vendor_rows - kept_rows AS repeat_rows",
            "kept_rows",
            "raw_total",
            "no_vendor_total",
            f"CAST(raw_total - no_vendor_total - kept_total AS {AMOUNT_SUM_TYPE}) AS repeat_total",
            "kept_total",
        )
    )


def compute_restatements(initial_trips: DataFrame, final_trips: DataFrame) -> DataFrame:
    """Compare initially reported trip counts and revenue with the final figures, per service and pickup month.

    A late-arriving row adds a trip or, if deduplication retains it, changes a trip's total, so revenue can also fall.
    """
    group_keys = ("service_type", month_of("pickup_datetime").alias("pickup_month"))
    initial_totals, final_totals = (
        trips.where("pickup_datetime IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias(f"{stage}_trips"),
            amount_sum_or_zero("total_amount").alias(f"{stage}_revenue"),
        )
        for stage, trips in (("first", initial_trips), ("final", final_trips))
    )
    return (
        initial_totals.join(final_totals, ["service_type", "pickup_month"], "right")
        .fillna(0)
        .withColumn(
            "revision",
            F.expr(f"CAST(final_revenue - first_revenue AS {AMOUNT_SUM_TYPE})"),
        )
        .withColumn("revision_share", share("revision", "first_revenue"))
    )


def count_watermark_losses(records: DataFrame) -> DataFrame:
    """Count the new trips with a pickup time in each monthly file, and how many a monthly incremental load would skip.

    The load reads only pickups after its high watermark, the latest pickup in earlier months' files: ``shared_mark``
    across both services, or ``own_mark`` for the file's service. One far-future timestamp makes it skip all new trips.
    """
    valid_records = records.withColumnsRenamed(COLUMN_RENAMES).dropna(
        subset=["vendor_id", "pickup_datetime"]
    )
    prior_files_window = Window.orderBy(F.unix_date("file_month")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = {
        "shared_mark": F.max("newest").over(prior_files_window),
        "own_mark": F.max("newest").over(
            prior_files_window.partitionBy("service_type")
        ),
    }
    file_watermarks = (
        valid_records.groupBy(*FILE_KEY)
        .agg(F.max("pickup_datetime").alias("newest"))
        .withColumns(watermarks)
    )
    return (
        valid_records.groupBy(*TRIP_KEY)
        .agg(F.min("file_month").alias("file_month"))
        .join(materialize(file_watermarks, "file-marks"), list(FILE_KEY))
        .groupBy(*FILE_KEY, *watermarks)
        .agg(
            F.count("*").alias("new_trips"),
            *(
                F.expr(
                    f"count_if(pickup_datetime <= {watermark}) AS lost_to_{watermark}"
                )
                for watermark in watermarks
            ),
        )
    )


def measure_rounding_impact(trips: DataFrame) -> DataFrame:
    """Compare exact revenue with the sum of amounts rounded to whole dollars, per service, pickup month and charge.

    Rounding errors do not cancel out: a 50-cent tax always rounds up to a dollar, and a 30-cent surcharge down to zero.
    """
    charge_totals = (
        F.struct(
            F.lit(charge).alias("charge"),
            staged_amount_sum(charge).alias("revenue"),
            staged_amount_sum(f"round({charge})").alias("rounded_revenue"),
        )
        for charge in CHARGES
    )
    return (
        trips.groupBy("service_type", month_of("pickup_datetime").alias("pickup_month"))
        .agg(F.array(*charge_totals).alias("charges"))
        .select("service_type", "pickup_month", F.inline("charges"))
        .fillna(0)
        .withColumn(
            "error", F.expr(f"CAST(rounded_revenue - revenue AS {AMOUNT_SUM_TYPE})")
        )
        .withColumn("error_share", share("error", "revenue"))
    )


def reconcile_reports(
    records: DataFrame, report: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return each zone name, month and service whose raw revenue differs from, or is missing in, the clean report."""
    raw_totals = (
        add_zone_names(
            records.withColumnRenamed("pulocationid", "pickup_location_id"),
            zones,
            "pickup",
        )
        .fillna({"pickup_zone": UNKNOWN_ZONE})
        .groupBy(
            "pickup_zone",
            month_of("pickup_datetime").alias("revenue_month"),
            "service_type",
        )
        .agg(amount_sum_or_zero(wide_amount("total_amount")).alias("raw_total"))
    )
    clean_totals = report.groupBy(*REPORT_GRAIN).agg(
        amount_sum_or_zero("revenue_monthly_total_amount").alias("clean_total")
    )
    return (
        join_null_safe(raw_totals, clean_totals, REPORT_GRAIN, "left")
        .withColumn("only_in_raw", F.isnull("clean_total"))
        .fillna(0)
        .withColumn(
            "difference", F.expr(f"CAST(raw_total - clean_total AS {AMOUNT_SUM_TYPE})")
        )
        .where("only_in_raw OR difference != 0")
        .select(*REPORT_GRAIN, "raw_total", "clean_total", "difference", "only_in_raw")
    )
