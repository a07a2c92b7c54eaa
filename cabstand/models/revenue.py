"""Monthly revenue reports: deduplicated trips by zone name, and raw records by zone id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.numbers import (
    finite_or_null,
    raw_amount_sum,
    share,
    staged_amount_sum,
)
from cabstand.functions.times import month_of
from cabstand.models.dimensions import add_zone_names
from cabstand.models.staging import CHARGES
from cabstand.models.trips import get_clean_trips
from cabstand.sources.raw import Sources

UNKNOWN_ZONE = "Unknown Zone"
REPORT_GRAIN = ("pickup_zone", "revenue_month", "service_type")
RAW_CHARGES = (
    *(name for name in CHARGES if name != "ehail_fee"),
    "congestion_surcharge",
)


def revenue_column_name(charge: str) -> str:
    return "revenue_monthly_" + ("fare" if charge == "fare_amount" else charge)


def get_report_trips(sources: Sources) -> DataFrame:
    """Return deduplicated trips with the fact columns required by :func:`monthly_revenue`."""
    return add_zone_names(
        get_clean_trips(sources, "passenger_count", "trip_distance", *CHARGES),
        sources.zones,
        "pickup",
    )


def aggregate_by_zone_and_month(trips: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate trips by pickup zone name, month and service.

    Zones with the same name are grouped together. Null zone names are labelled 'Unknown Zone' after aggregation, so
    they remain separate from any actual zone with that name.
    """
    grouped = trips.groupBy(
        "pickup_zone",
        month_of("pickup_datetime").alias("revenue_month"),
        "service_type",
    )
    return grouped.agg(*aggregates).withColumn(
        "pickup_zone", F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE))
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Build the main report of revenue, trip counts and averages using :func:`aggregate_by_zone_and_month`."""
    return aggregate_by_zone_and_month(
        fact,
        *(
            staged_amount_sum(charge).alias(revenue_column_name(charge))
            for charge in CHARGES
        ),
        F.count("*").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        share(staged_amount_sum("trip_distance"), F.count("trip_distance")).alias(
            "avg_monthly_trip_distance"
        ),
    )


def raw_monthly_revenue(records: DataFrame) -> DataFrame:
    """Compute revenue and averages by pickup zone id, month and service over all raw rows, including duplicates.

    Amounts are summed at three decimal places, so a charge and its reversal cancel exactly. Also supports streaming.
    """
    return records.groupBy(
        F.col("pulocationid").alias("revenue_zone"),
        month_of("pickup_datetime").cast("timestamp_ntz").alias("revenue_month"),
        F.lower("service_type").alias("service_type"),
    ).agg(
        *(
            raw_amount_sum(charge).alias(revenue_column_name(charge))
            for charge in RAW_CHARGES
        ),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg(finite_or_null("trip_distance")).alias("avg_monthly_trip_distance"),
    )
