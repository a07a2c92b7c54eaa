"""Staging models that standardise column names and types across the green and yellow feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabstand.functions.numbers import amount, integer_from_text
from cabstand.schemas import AMOUNT_TYPE, GREEN, YELLOW, Service
from cabstand.sources.raw import Sources

CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

STAGED_COLUMNS = (
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *CHARGES,
    "payment_type",
)

COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

STREET_HAIL = 1


def stage_trips(
    raw: DataFrame, service: Service, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Rename and cast raw columns to the warehouse schema, dropping rows with a null vendor.

    Distances and amounts are cast to exact decimals. String codes are parsed leniently: invalid values become null
    and the row is kept. ``extra_columns`` lists additional raw columns to include.
    """
    casts = {
        name: amount(name)
        for name, dtype in service.columns.items()
        if dtype == "double"
    }
    casts |= {name: integer_from_text(name) for name in service.text_codes}
    renames = {**COLUMN_RENAMES, **service.time_names}
    raw_names = {renames.get(name, name): name for name in service.columns}
    select_exprs = (
        f"{raw_names[name]} AS {name}"
        for name in (*STAGED_COLUMNS, *extra_columns)
        if name in raw_names
    )
    return (
        raw.where("vendorid IS NOT NULL").withColumns(casts).selectExpr(*select_exprs)
    )


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Union the staged green and yellow trips. Yellow trips are always street hails with no e-hail fee."""
    green = green.selectExpr("*", f"'{GREEN.label}' AS service_type")
    yellow = yellow.selectExpr(
        "*",
        f"CAST({STREET_HAIL} AS BIGINT) AS trip_type",
        f"CAST(0 AS {AMOUNT_TYPE}) AS ehail_fee",
        f"'{YELLOW.label}' AS service_type",
    )
    return green.unionByName(yellow)


def stage_all_trips(sources: Sources, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Stage and union the green and yellow trips, keeping duplicates."""
    return union_services(
        stage_trips(sources.green, GREEN, extra_columns),
        stage_trips(sources.yellow, YELLOW, extra_columns),
    )
