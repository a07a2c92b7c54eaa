"""Revenue and payment reports over the raw tables or the built target at ``location``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.models.dimensions import build_zone_history
from cabstand.models.trips import get_clean_trips, get_full_trips
from cabstand.reports import payments, revenue
from cabstand.sources.raw import Sources


def revenue_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue by zone, with borough, month and service subtotals and a grand total."""
    sources = Sources.at(spark, location)
    return revenue.rollup_revenue(
        get_clean_trips(sources, "tip_amount", "total_amount"), sources.zones
    )


def zone_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly zone revenue with month-over-month growth, year-over-year growth and year-to-date totals."""
    return revenue.zone_trend(
        get_clean_trips(Sources.at(spark, location), "total_amount")
    )


def top_zones_per_borough(spark: SparkSession, location: str) -> DataFrame:
    """Return the top three pickup zones by revenue for each borough and month."""
    sources = Sources.at(spark, location)
    return revenue.top_zones(get_clean_trips(sources, "total_amount"), sources.zones)


def service_share_by_zone(spark: SparkSession, location: str) -> DataFrame:
    """Compare green and yellow taxi trips and revenue by pickup zone and month."""
    return revenue.service_shares(
        get_clean_trips(Sources.at(spark, location), "total_amount")
    )


def daily_zone_revenue_rolling(
    spark: SparkSession,
    location: str,
    start_date: date = date(2019, 1, 1),
    end_date: date = date(2020, 12, 31),
) -> DataFrame:
    """Return a gap-filled daily revenue series for every zone, with rolling 7-day and 28-day sums."""
    sources = Sources.at(spark, location)
    return revenue.rolling_daily_revenue(
        get_clean_trips(sources, "total_amount"), sources.zones, start_date, end_date
    )


def zone_revenue_as_of_pickup(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly revenue by borough and zone, using their names as of each trip's pickup date."""
    sources = Sources.at(spark, location)
    zone_history = build_zone_history(sources.zones, sources.zone_revisions)
    return revenue.revenue_by_historical_zone(
        get_clean_trips(sources, "total_amount"), zone_history
    )


def congestion_surcharge_by_flow(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly record counts and congestion surcharges by pickup and dropoff borough."""
    sources = Sources.at(spark, location)
    return revenue.surcharge_by_flow(sources.records, sources.zones)


def payment_mix_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Return trips and revenue by payment method for each service and month."""
    return payments.payment_mix(get_full_trips(Sources.at(spark, location)))


def card_tip_rates(spark: SparkSession, location: str) -> DataFrame:
    """Return tip rates for card payments by service, pickup borough and hour of day."""
    sources = Sources.at(spark, location)
    return payments.tip_rates(
        get_clean_trips(sources, "fare_amount", "tip_amount", "payment_type"),
        sources.zones,
    )
