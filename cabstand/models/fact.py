"""Trip fact table: deduplicated trips with pickup and dropoff zone names and trip duration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from cabstand.functions.times import minutes_between
from cabstand.models.dimensions import add_zone_names
from cabstand.models.staging import CHARGES, stage_all_trips
from cabstand.models.trips import deduplicate_trips
from cabstand.schemas import AMOUNT_TYPE
from cabstand.sources.raw import Sources

FACT_COLUMNS = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "service_type": "string",
    "rate_code_id": "bigint",
    "pickup_location_id": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dropoff_location_id": "bigint",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "bigint",
    "trip_distance": AMOUNT_TYPE,
    "trip_type": "bigint",
    "trip_duration_minutes": "bigint",
    **dict.fromkeys(CHARGES, AMOUNT_TYPE),
    "payment_type": "bigint",
    "payment_type_description": "string",
}
"""Schema contract of the fact table. All writes must match these column names and types."""


def trip_duration_minutes() -> Column:
    return minutes_between("pickup_datetime", "dropoff_datetime").alias(
        "trip_duration_minutes"
    )


def trip_fact(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one fact row per deduplicated trip, keeping outliers. Extra columns follow ``FACT_COLUMNS``."""
    extra_columns = [name for name in trips.columns if name not in FACT_COLUMNS]
    enriched = add_zone_names(
        trips.select("*", trip_duration_minutes()), zones, "pickup", "dropoff"
    )
    return enriched.selectExpr(*FACT_COLUMNS, *extra_columns)


def fact_rows(
    sources: Sources, extra_columns: tuple[str, ...] = (), clustered: bool = False
) -> DataFrame:
    """Build the fact table from the raw tables with a single shuffle.

    Filters on service or pickup time are pushed down through deduplication to the raw scan. Set ``clustered`` for all
    but small batches: it costs an extra scan of the pickup times, but bounds task size and produces few files.
    """
    trips = deduplicate_trips(
        stage_all_trips(sources, extra_columns),
        sources.payment_types,
        extra_columns,
        clustered,
    )
    return trip_fact(trips, sources.zones)
