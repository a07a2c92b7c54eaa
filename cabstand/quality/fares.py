"""Fare audits: totals that differ from their line items, reversal matching, and per-route outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import amount, amount_sum, wide_amount
from cabstand.models.staging import CHARGES, COLUMN_RENAMES
from cabstand.models.trips import ROUTE_KEY, trip_id
from cabstand.operators.joins import join_null_safe
from cabstand.operators.ranking import exact_percentiles, explode_range
from cabstand.schemas import AMOUNT_SUM_TYPE
from cabstand.sources.tables import materialize

LINE_ITEMS = (
    *(name for name in CHARGES if name != "total_amount"),
    "congestion_surcharge",
)
_REVERSAL_MATCH_KEY = (
    "service_type",
    "vendor_id",
    "pickup_datetime",
    "pickup_location_id",
    "amount",
)


def audit_totals(records: DataFrame) -> DataFrame:
    """Count raw rows per service, vendor and file by how their total compares with the sum of their line items.

    A difference of up to one cent is 'balanced'. 'surcharge_twice' is a known meter bug: the congestion surcharge is
    also included in the extras, so the line items exceed the total by exactly that amount.
    """
    difference = F.expr(
        "total_amount - ("
        + " + ".join(f"coalesce({item}, 0)" for item in LINE_ITEMS)
        + ")"
    )
    status = (
        F.when(F.isnull("total_amount"), "no_total")
        .when(F.expr("abs(gap) <= 0.01"), "balanced")
        .when(F.expr("gap = -congestion_surcharge"), "surcharge_twice")
        .when(F.expr("gap > 0"), "over")
        .otherwise("under")
    )
    return (
        records.withColumns(
            {name: wide_amount(name) for name in (*LINE_ITEMS, "total_amount")}
        )
        .withColumn("gap", difference.cast(AMOUNT_SUM_TYPE))
        .groupBy(
            "service_type",
            F.col("vendorid").alias("vendor_id"),
            "file_month",
            status.alias("verdict"),
        )
        .agg(
            F.count("*").alias("row_count"),
            amount_sum("gap").alias("net_gap"),
            F.max(F.abs("gap")).alias("largest_gap"),
        )
    )


def match_reversals(records: DataFrame) -> DataFrame:
    """Return one row per reversal (negative total), with the file month of the charge it cancels, or null if unmatched.

    Among rows with the same trip and absolute total, the k-th reversal by file month cancels the k-th charge. Rows are
    pre-aggregated per file month, so matching compares sequence number ranges however many duplicates a meter sent.
    """

    def count_by_key_and_month(condition: str, count_column: str) -> DataFrame:
        df = records.where(condition).withColumnsRenamed(COLUMN_RENAMES)
        df = df.withColumn("amount", F.abs(amount("total_amount")))
        return df.groupBy(*_REVERSAL_MATCH_KEY, "file_month").agg(
            F.count("*").alias(count_column)
        )

    # Materialize the reversals so Spark knows their size. If small, it drops unmatched charges before the shuffle.
    reversals = materialize(
        count_by_key_and_month("total_amount < 0", "reversals").where("amount > 0"),
        "reversals",
    )
    charges = join_null_safe(
        count_by_key_and_month("total_amount > 0", "charges"),
        reversals.select(*_REVERSAL_MATCH_KEY),
        _REVERSAL_MATCH_KEY,
        "left_semi",
    )
    key_window = Window.partitionBy(*_REVERSAL_MATCH_KEY)
    running_window = key_window.orderBy("file_month")
    charge_range = F.when(F.col("charges") > 0, F.struct("last_charge", "file_month"))
    ranges = (
        reversals.unionByName(charges, allowMissingColumns=True)
        .withColumns(
            {
                "last_reversal": F.sum("reversals").over(running_window),
                "last_charge": F.sum("charges").over(running_window),
            }
        )
        .withColumn("charge_ranges", F.collect_list(charge_range).over(key_window))
        .withColumn("first_reversal", F.expr("last_reversal - reversals + 1"))
    )
    match = F.array_min(
        F.filter(
            "charge_ranges",
            lambda charge: charge.last_charge >= F.col("reversal_number"),
        )
    )
    return explode_range(
        ranges, "first_reversal", "last_reversal", "reversal_number"
    ).select(
        *_REVERSAL_MATCH_KEY,
        "reversal_number",
        F.col("file_month").alias("reversal_month"),
        match.file_month.alias("charge_month"),
    )


def find_route_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` interquartile ranges outside their route's quartiles."""
    fares = trips.dropna(subset=ROUTE_KEY).where("fare_amount > 0")
    quartiles = exact_percentiles(
        fares, ROUTE_KEY, "fare_amount", {"lower_quartile": 25, "upper_quartile": 75}
    )
    # Materialize the quartiles so Spark knows their size and can broadcast them, if small, instead of shuffling trips.
    quartiles = materialize(quartiles.where(F.col("n") >= min_trips), "route-quartiles")
    margin = (F.col("upper_quartile") - F.col("lower_quartile")) * iqr_multiplier
    fare = F.col("fare_amount")
    side = F.when(fare > F.col("upper_quartile") + margin, "high").when(
        fare < F.col("lower_quartile") - margin, "low"
    )
    return (
        fares.join(quartiles, list(ROUTE_KEY))
        .withColumn("side", side)
        .where("side IS NOT NULL")
        .select(
            trip_id(),
            *ROUTE_KEY,
            "fare_amount",
            "lower_quartile",
            "upper_quartile",
            "side",
        )
    )
