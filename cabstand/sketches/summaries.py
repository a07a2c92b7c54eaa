"""Single-pass aggregations over the raw records. Only partial aggregates are shuffled, never the raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import month_of
from cabstand.quality.profiles import FILE_KEY, MEASURES

PERCENTILES = (5, 25, 50, 75, 95, 99)
_SKETCHES = ("trips", "routes")
# 2 ** 14 registers: about 16 KB per sketch and a standard error of 0.8%.
_LG_CONFIG_K = 14


def distinct_sketches(records_df: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog trip and route sketches per monthly file, excluding null vendors."""
    # xxhash64 ignores nulls, so the null flags prevent (null, 5) and (5, null) from colliding.
    trip_hash = F.expr(
        "xxhash64(vendorid, pickup_datetime IS NULL, pickup_datetime, pulocationid IS NULL, pulocationid)"
    )
    route_hash = F.expr(
        "IF(pulocationid IS NULL OR dolocationid IS NULL, NULL, xxhash64(pulocationid, dolocationid))"
    )
    sketch_exprs = (
        F.hll_sketch_agg(hash_col, _LG_CONFIG_K).alias(name)
        for name, hash_col in zip(_SKETCHES, (trip_hash, route_hash))
    )
    return (
        records_df.where("vendorid IS NOT NULL")
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("row_count"), *sketch_exprs)
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes from sketches, per file and rolled up per service (null ``file_month``)."""
    merged_df = sketches_df.groupingSets(
        [list(FILE_KEY), ["service_type"]], *FILE_KEY
    ).agg(
        F.sum("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in _SKETCHES),
    )
    # An unmerged sketch's estimate depends on input order. A self-union makes it order-independent.
    estimate_exprs = (
        F.hll_sketch_estimate(F.hll_union(name, name)).alias(f"approx_{name}")
        for name in _SKETCHES
    )
    return merged_df.select(*FILE_KEY, "row_count", *estimate_exprs)


def estimate_quantiles(
    records_df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of fares, totals and distances per service and pickup month, ignoring nulls and NaN.

    Each estimate is an actual input value with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    summary_exprs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, probabilities, accuracy).alias("estimate"),
        )
        for name in MEASURES
    )
    group_cols = ("service_type", "pickup_month")
    return (
        records_df.withColumns(
            {name: F.expr(f"nanvl({name}, NULL)") for name in MEASURES}
        )
        .groupBy("service_type", month_of("pickup_datetime").alias("pickup_month"))
        .agg(F.array(*summary_exprs).alias("summaries"))
        .select(
            *group_cols,
            F.inline("summaries"),
            F.lit(list(percentiles)).alias("percentile"),
        )
        .select(
            *group_cols,
            "column_name",
            "value_count",
            F.inline(F.arrays_zip("percentile", "estimate")),
        )
        .select(*group_cols, "column_name", "percentile", "value_count", "estimate")
    )


def find_frequent_routes(
    records_df: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return the routes that account for at least ``1 / support_denominator`` of their service's rows.

    Zone pairs have bounded cardinality, so each task's partial aggregate is no larger than a sketch would be, and the
    counts are exact.
    """
    route_counts_df = (
        records_df.dropna(subset=["pulocationid", "dolocationid"])
        .groupBy("service_type", "pulocationid", "dolocationid")
        .count()
        .toDF(
            "service_type", "pickup_location_id", "dropoff_location_id", "approx_rows"
        )
    )
    totals_df = route_counts_df.groupBy("service_type").agg(
        F.sum("approx_rows").alias("service_rows")
    )
    return route_counts_df.join(totals_df, "service_type").where(
        F.col("approx_rows") * support_denominator >= F.col("service_rows")
    )
