"""Find the rows that fail data tests, with enough context to fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.labels import matching_condition_names
from cabstand.models.dimensions import VENDOR_NAMES, add_zone_names
from cabstand.models.revenue import REPORT_GRAIN, aggregate_by_zone_and_month
from cabstand.models.trips import ROUTE_KEY, TRIP_KEY, trip_id
from cabstand.quality.data_tests import repeated
from cabstand.quality.suite import REQUIRED_TRIP_COLUMNS

# The documented values of each code column. Valid payment types come from their lookup table.
ACCEPTED_CODES = {
    "vendor_id": tuple(VENDOR_NAMES),
    "rate_code_id": (1, 2, 3, 4, 5, 6),
    "trip_type": (1, 2),
    "store_and_fwd_flag": ("Y", "N"),
}


def missing_values(trips: DataFrame) -> DataFrame:
    """Return one row for each required column that is null in a clean trip."""
    # The id is a hash, so it cannot be null and is computed for the failing trips only.
    null_conditions = {
        name: f"{name} IS NULL" for name in REQUIRED_TRIP_COLUMNS if name != "trip_id"
    }
    return trips.select(
        trip_id(),
        F.explode(matching_condition_names(null_conditions)).alias("column_name"),
        "service_type",
        "vendor_id",
        "pickup_location_id",
        "pickup_datetime",
        "total_amount",
    )


def find_duplicate_trip_keys(staged_trips: DataFrame) -> DataFrame:
    """Return the duplicate trip keys in staging. ``versions`` counts the distinct rows: 1 means exact duplicates."""
    versions = staged_trips.groupBy(*staged_trips.columns).count()
    return (
        versions.groupBy(*TRIP_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("total_amount").alias("lowest_total"),
            F.max("total_amount").alias("highest_total"),
        )
        .where("row_count > 1")
    )


def find_invalid_codes(staged_trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Return each undocumented code with its row count and its first and last pickup time. Nulls are ignored."""
    invalid_conditions = {
        name: ~F.col(name).isin(*codes) for name, codes in ACCEPTED_CODES.items()
    }
    invalid_conditions["payment_type"] = F.isnull("listed")
    invalid_values = (
        F.when(is_invalid, F.col(name).cast("string")).alias(name)
        for name, is_invalid in invalid_conditions.items()
    )
    return (
        staged_trips.join(
            payment_types.select("payment_type", F.lit(True).alias("listed")),
            "payment_type",
            "left",
        )
        .select("service_type", "pickup_datetime", *invalid_values)
        .unpivot(
            ["service_type", "pickup_datetime"],
            list(invalid_conditions),
            "column_name",
            "bad_value",
        )
        .where("bad_value IS NOT NULL")
        .groupBy("service_type", "column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def find_orphan_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per clean trip and non-null pickup or dropoff zone id that is missing from the zone dimension."""
    return (
        trips.withColumns({"_pickup": F.col("pickup_location_id")})
        .unpivot(
            ["vendor_id", "pickup_datetime", "_pickup", "service_type"],
            list(ROUTE_KEY),
            "column_name",
            "location_id",
        )
        .withColumnRenamed("_pickup", "pickup_location_id")
        .where("location_id IS NOT NULL")
        .join(zones, "location_id", "left_anti")
        .select(
            trip_id(), "column_name", "location_id", "service_type", "pickup_datetime"
        )
    )


def find_duplicate_report_rows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zone, month and service combinations that are duplicated in the revenue report of the clean trips."""
    report = aggregate_by_zone_and_month(
        add_zone_names(trips, zones, "pickup"), F.count("*").alias("trips")
    )
    return repeated(
        report, REPORT_GRAIN, F.sum("trips").alias("trips")
    ).withColumnRenamed("row_count", "report_rows")
