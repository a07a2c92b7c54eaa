"""Revenue by location and period. Revenue is the sum of ``total_amount``, including negatives, with nulls as 0."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import (
    amount_sum,
    amount_sum_or_zero,
    finite_or_null,
    share,
    wide_amount,
)
from cabstand.functions.times import day_of, month_number, month_of
from cabstand.models.dimensions import add_zone_names
from cabstand.models.staging import COLUMN_RENAMES
from cabstand.operators.ranking import top_n_per_group
from cabstand.schemas import GREEN, SERVICES, YELLOW

HIERARCHY = ("service_type", "revenue_month", "pickup_borough", "pickup_zone")


def revenue_month() -> Column:
    return month_of("pickup_datetime").alias("revenue_month")


def trip_and_revenue_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("trips"), amount_sum_or_zero("total_amount").alias(
        "revenue"
    )


def rollup_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up totals over the service, month, borough and zone hierarchy. Depth 0 is the grand total.

    The grouping sets expand each input row into five, so trips are pre-aggregated by service, zone and month, with
    active days stored as a bitmask. Bitmasks can only be merged within a month, so the sum across months comes last.
    """
    monthly = trips.groupBy("service_type", "pickup_location_id", revenue_month()).agg(
        *trip_and_revenue_aggregates(),
        amount_sum_or_zero("tip_amount").alias("tips"),
        F.expr("bit_or(shiftleft(1L, day(pickup_datetime))) AS days"),
    )
    sums = (
        F.sum("trips").alias("trips"),
        amount_sum("revenue").alias("revenue"),
        amount_sum("tips").alias("tips"),
    )
    grouping_sets = [
        ["month", *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)
    ]
    return (
        add_zone_names(monthly, zones, "pickup")
        .withColumn("month", F.col("revenue_month"))
        .groupingSets(grouping_sets, "month", *HIERARCHY)
        .agg(
            F.expr(f"{len(HIERARCHY)} - bit_count(grouping_id()) AS depth"),
            *sums,
            F.bit_or("days").alias("days"),
        )
        .groupBy("depth", *HIERARCHY)
        .agg(*sums, F.expr("sum(ifnull(bit_count(days), 0)) AS active_days"))
    )


def zone_trend(trips: DataFrame) -> DataFrame:
    """Compute monthly revenue by zone and service, with month-over-month, year-over-year and year-to-date metrics."""
    series_keys = ("pickup_location_id", "service_type")
    series_window = Window.partitionBy(*series_keys).orderBy(
        month_number("revenue_month")
    )
    ytd_window = Window.partitionBy(*series_keys, F.year("revenue_month")).orderBy(
        "revenue_month"
    )
    return (
        trips.dropna(subset=["pickup_datetime", "pickup_location_id"])
        .groupBy(*series_keys, revenue_month())
        .agg(amount_sum_or_zero("total_amount").alias("revenue"))
        .withColumns(
            {
                "previous_month": F.max("revenue").over(
                    series_window.rangeBetween(-1, -1)
                ),
                "previous_year": F.max("revenue").over(
                    series_window.rangeBetween(-12, -12)
                ),
            }
        )
        .withColumns(
            {
                "month_growth": share(
                    F.expr("revenue - previous_month"), "previous_month"
                ),
                "year_growth": share(
                    F.expr("revenue - previous_year"), "previous_year"
                ),
                "year_to_date": F.sum("revenue").over(ytd_window),
            }
        )
    )


def top_zones(trips: DataFrame, zones: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top pickup zones by revenue for each borough and month, breaking ties by lowest location ID."""
    group_keys = ("pickup_borough", "revenue_month")
    monthly = (
        trips.where("pickup_datetime IS NOT NULL")
        .groupBy("pickup_location_id", revenue_month())
        .agg(amount_sum_or_zero("total_amount").alias("revenue"))
    )
    candidates = (
        add_zone_names(monthly, zones, "pickup")
        .where("pickup_borough IS NOT NULL")
        .withColumn(
            "borough_share",
            share("revenue", F.sum("revenue").over(Window.partitionBy(*group_keys))),
        )
    )
    ranked = top_n_per_group(
        candidates,
        group_keys,
        ["revenue DESC", "pickup_location_id"],
        top_n,
        "zone_rank",
    )
    return ranked.select(
        *group_keys,
        "zone_rank",
        "pickup_location_id",
        "pickup_zone",
        "revenue",
        "borough_share",
    )


def service_shares(trips: DataFrame) -> DataFrame:
    """Pivot trips and revenue by service for each pickup zone and month, and identify the service with more trips."""
    service_filters = {
        service.name: F.col("service_type") == service.label for service in SERVICES
    }
    trip_diff = F.expr("green_trips - yellow_trips")
    return (
        trips.groupBy("pickup_location_id", revenue_month())
        .agg(
            *(
                F.count_if(condition).alias(f"{name}_trips")
                for name, condition in service_filters.items()
            ),
            *(
                amount_sum_or_zero(F.when(condition, F.col("total_amount"))).alias(
                    f"{name}_revenue"
                )
                for name, condition in service_filters.items()
            ),
        )
        .withColumns(
            {
                "green_share": share(
                    "green_trips", F.expr("green_trips + yellow_trips")
                ),
                "leader": F.when(trip_diff > 0, GREEN.label)
                .when(trip_diff < 0, YELLOW.label)
                .otherwise("Tie"),
            }
        )
    )


def rolling_daily_revenue(
    trips: DataFrame, zones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute rolling 7-day and 28-day revenue for every zone in ``zones`` and every date in the inclusive range."""
    date_spine = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
        "revenue_date"
    )
    daily = (
        trips.where(day_of("pickup_datetime").between(start_date, end_date))
        .groupBy(
            F.col("pickup_location_id").alias("location_id"),
            day_of("pickup_datetime").alias("revenue_date"),
        )
        .agg(*trip_and_revenue_aggregates())
    )
    zone_window = Window.partitionBy("location_id").orderBy("revenue_date")
    return (
        zones.select("location_id", date_spine)
        .join(daily, ["location_id", "revenue_date"], "left")
        .fillna(0)
        .withColumns(
            {
                f"revenue_{n}d": F.sum("revenue").over(
                    zone_window.rowsBetween(1 - n, 0)
                )
                for n in (7, 28)
            }
        )
    )


def revenue_by_historical_zone(trips: DataFrame, zone_history: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by borough and zone name, using a point-in-time join on the pickup date.

    ``zone_history`` is the output of :func:`~cabstand.models.dimensions.build_zone_history`. Trips with a null pickup
    time use the original names, before any revision.
    """
    join_condition = F.expr("""
        pickup_location_id = location_id
        AND (valid_from IS NULL OR valid_from <= day)
        AND (valid_to IS NULL OR day IS NULL OR day < valid_to)""")
    return (
        trips.groupBy(
            "service_type", "pickup_location_id", day_of("pickup_datetime").alias("day")
        )
        .agg(*trip_and_revenue_aggregates())
        .join(zone_history, join_condition, "left")
        .groupBy(
            "borough", "zone", month_of("day").alias("revenue_month"), "service_type"
        )
        .agg(F.sum("trips").alias("trips"), amount_sum("revenue").alias("revenue"))
    )


def surcharge_by_flow(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate monthly record counts and congestion surcharges by pickup and dropoff borough.

    Raw records are used because the fact table does not include the surcharge.
    """
    return (
        add_zone_names(
            records.withColumnsRenamed(COLUMN_RENAMES), zones, "pickup", "dropoff"
        )
        .withColumn("congestion_surcharge", finite_or_null("congestion_surcharge"))
        .groupBy(revenue_month(), "pickup_borough", "dropoff_borough")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("congestion_surcharge") > 0).alias("charged_rows"),
            F.count_if(F.isnull("congestion_surcharge")).alias("unreported_rows"),
            amount_sum_or_zero(wide_amount("congestion_surcharge")).alias("surcharge"),
            amount_sum_or_zero(wide_amount("total_amount")).alias("revenue"),
        )
        .withColumn("surcharge_share", share("surcharge", "revenue"))
    )
