"""The models restated in DuckDB SQL, over views named like the source tables. The tests compare the two."""

CHARGES = "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount"
MONTH = "CAST(date_trunc('month', pickup_datetime) AS DATE)"
REVENUE = "coalesce(sum(total_amount), 0)"


def amount(value: str, precision: int = 18) -> str:
    return f"CASE WHEN isfinite({value}) THEN CAST(CAST({value} AS VARCHAR) AS DECIMAL({precision}, 3)) END"


def parse_decimal(value: str) -> str:
    text = f"trim(CAST({value} AS VARCHAR), ' ')"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DECIMAL(38, 15)) END"


def parse_code(value: str) -> str:
    return f"TRY_CAST(round({parse_decimal(value)}) AS BIGINT)"


def _select_amounts(names: str) -> str:
    return ", ".join(f"{amount(name)} AS {name}" for name in names.split(", "))


def _staged_green_sql(source: str) -> str:
    return f"""
        SELECT vendorid AS vendor_id, {parse_code("ratecodeid")} AS rate_code_id,
               pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
               lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
               store_and_fwd_flag, passenger_count, {_select_amounts("trip_distance")},
               {parse_code("trip_type")} AS trip_type, {_select_amounts(CHARGES)}, {parse_code("payment_type")} AS payment_type
        FROM {source} WHERE vendorid IS NOT NULL"""


def _staged_yellow_sql(source: str) -> str:
    return f"""
        SELECT vendorid AS vendor_id, ratecodeid AS rate_code_id,
               pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
               tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
               store_and_fwd_flag, passenger_count, {_select_amounts("trip_distance")},
               {_select_amounts(CHARGES.replace("ehail_fee, ", ""))}, payment_type
        FROM {source} WHERE vendorid IS NOT NULL"""


def _unioned_trips_sql(green: str, yellow: str) -> str:
    return f"""
        SELECT *, 'Green' AS service_type FROM ({_staged_green_sql(green)})
        UNION ALL BY NAME
        SELECT *, 1::BIGINT AS trip_type, 0::DECIMAL(18, 3) AS ehail_fee, 'Yellow' AS service_type
        FROM ({_staged_yellow_sql(yellow)})"""


def _first_record_per_trip_sql(green: str, yellow: str) -> str:
    """The smallest record of each trip. DuckDB compares structs field by field, with nulls last."""
    return f"""
        SELECT md5(array_to_string(
                   [coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN
                    [vendor_id::VARCHAR, pickup_datetime::VARCHAR, pickup_location_id::VARCHAR, service_type]], '-'))
               AS trip_id,
               vendor_id, service_type, pickup_location_id, pickup_datetime, record.*
        FROM (SELECT vendor_id, pickup_datetime, pickup_location_id, service_type,
                     min(struct_pack(dropoff_datetime, dropoff_location_id, rate_code_id, store_and_fwd_flag,
                                     passenger_count, trip_distance, trip_type, {CHARGES}, payment_type)) AS record
              FROM ({_unioned_trips_sql(green, yellow)}) GROUP BY ALL)"""


def _deduplicated_trips_sql(green: str, yellow: str) -> str:
    return f"""
        SELECT trip_id, vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
               pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
               {CHARGES}, coalesce(t.payment_type, 0) AS payment_type,
               coalesce((SELECT description FROM payment_type_lookup p
                         WHERE p.payment_type = coalesce(t.payment_type, 0)), 'Unknown') AS payment_type_description
        FROM ({_first_record_per_trip_sql(green, yellow)}) t"""


def fact_sql(green: str, yellow: str) -> str:
    """The fact for two relations of raw rows."""
    return f"""
        SELECT trip_id, vendor_id, service_type, rate_code_id,
               pickup_location_id, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
               dropoff_location_id, destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
               pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
               (epoch_us(date_trunc('minute', dropoff_datetime)) - epoch_us(date_trunc('minute', pickup_datetime)))
                   // 60000000 AS trip_duration_minutes,
               {CHARGES}, payment_type, payment_type_description
        FROM ({_deduplicated_trips_sql(green, yellow)})
        LEFT JOIN taxi_zone_lookup origin ON origin.locationid = pickup_location_id
        LEFT JOIN taxi_zone_lookup destination ON destination.locationid = dropoff_location_id"""


def filtered_fact_sql(condition: str, yellow_condition: str | None = None) -> str:
    """The fact for the raw rows that meet a condition."""
    green = f"(FROM green_tripdata WHERE {condition})"
    return fact_sql(
        green, f"(FROM yellow_tripdata WHERE {yellow_condition or condition})"
    )


def monthly_revenue_sql(fact: str) -> str:
    sums = ", ".join(
        f"sum({c}) AS revenue_monthly_{c.replace('fare_amount', 'fare')}"
        for c in CHARGES.split(", ")
    )
    return f"""
        SELECT * REPLACE (coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone)
        FROM (SELECT pickup_zone, {MONTH} AS revenue_month, service_type, {sums}, count(*) AS total_monthly_trips,
                     avg(passenger_count) AS avg_monthly_passenger_count,
                     avg(trip_distance) AS avg_monthly_trip_distance
              FROM ({fact}) GROUP BY ALL)"""


RAW_RECORDS = """
    SELECT * EXCLUDE (ratecodeid, payment_type)
             RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime),
           'Green' AS service_type
    FROM green_tripdata
    UNION ALL BY NAME
    SELECT * EXCLUDE (ratecodeid, payment_type)
             RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime),
           'Yellow' AS service_type
    FROM yellow_tripdata"""

STG_GREEN_TRIPS = _staged_green_sql("green_tripdata")
STG_YELLOW_TRIPS = _staged_yellow_sql("yellow_tripdata")
TRIPS_UNIONED = _unioned_trips_sql("green_tripdata", "yellow_tripdata")
TRIPS_DEDUPLICATED = _deduplicated_trips_sql("green_tripdata", "yellow_tripdata")
FCT_TRIPS = fact_sql("green_tripdata", "yellow_tripdata")
MONTHLY_ZONE_REVENUE = monthly_revenue_sql(FCT_TRIPS)

DIM_ZONES = "SELECT * RENAME (locationid AS location_id) FROM taxi_zone_lookup"

DIM_VENDORS = f"""
    SELECT vendor_id, vendor_name
    FROM (SELECT vendor_id FROM ({FCT_TRIPS}) GROUP BY ALL)
    LEFT JOIN (VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc.'), (4, 'Unknown/Other'))
        AS known(vendor_id, vendor_name) USING (vendor_id)"""
