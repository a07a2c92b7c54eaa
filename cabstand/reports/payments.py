"""Payment method and tipping reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import magnitude_bucket, share
from cabstand.models.dimensions import add_zone_names
from cabstand.models.trips import CARD_PAYMENT
from cabstand.operators.ranking import add_cumulative_ranks, value_at_rank
from cabstand.reports.revenue import revenue_month, trip_and_revenue_aggregates

TIP_ELIGIBLE_FILTER = f"payment_type = {CARD_PAYMENT} AND pickup_datetime IS NOT NULL AND fare_amount > 0 AND tip_amount >= 0"
"""Filter for trips with reliable tip amounts. Cash trips are excluded because their tips are rarely recorded."""


def payment_mix(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by service, month and payment type, with shares of each service's monthly total."""
    month_window = Window.partitionBy("service_type", "revenue_month")
    return (
        trips.groupBy("service_type", revenue_month(), "payment_type_description")
        .agg(*trip_and_revenue_aggregates())
        .withColumns(
            {
                "trip_share": share("trips", F.sum("trips").over(month_window)),
                "revenue_share": share("revenue", F.sum("revenue").over(month_window)),
            }
        )
    )


def tip_rates(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute card tip metrics by service, pickup borough and hour, including the exact median tip-to-fare ratio."""
    group_keys = ("service_type", "pickup_borough", "pickup_hour")
    histogram = (
        add_zone_names(trips.where(TIP_ELIGIBLE_FILTER), zones, "pickup")
        .withColumn("pickup_hour", F.hour("pickup_datetime"))
        .groupBy(*group_keys, "tip_amount", "fare_amount")
        .count()
        .withColumn("rate", share("tip_amount", "fare_amount"))
    )
    lower_median = value_at_rank("rate", F.expr("(n + 1) DIV 2"))
    upper_median = value_at_rank("rate", F.expr("n DIV 2 + 1"))
    return (
        add_cumulative_ranks(histogram, group_keys, "rate", magnitude_bucket("rate"))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("trips"),
            share(F.expr("sum(IF(tip_amount > 0, count, 0))"), F.sum("count")).alias(
                "tipped_share"
            ),
            share(
                F.expr("sum(tip_amount * count)"), F.expr("sum(fare_amount * count)")
            ).alias("tip_rate"),
            ((lower_median + upper_median) / 2).alias("median_tip_rate"),
        )
    )
