"""DuckDB reference SQL for testing the deterministic queries. Runs on views named after the source tables."""

from cabstand.models.sql import FCT_TRIPS, MONTH, RAW_RECORDS

APPROX_HEAVY_ROUTES = f"""
    SELECT service_type, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
           count(*) AS approx_rows, (sum(count(*)) OVER (PARTITION BY service_type))::BIGINT AS service_rows
    FROM ({RAW_RECORDS}) WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY 1, 2, 3 QUALIFY approx_rows >= 0.001 * service_rows"""

STRATIFIED_TRIP_SAMPLE = f"""
    SELECT trip_id, service_type, {MONTH} AS pickup_month, pickup_borough, total_amount,
           count(*) OVER stratum / ceil(count(*) OVER stratum / 100) AS weight
    FROM ({FCT_TRIPS})
    WINDOW stratum AS (PARTITION BY service_type, {MONTH}, pickup_borough)
    QUALIFY row_number() OVER (stratum ORDER BY trip_id) <= ceil(count(*) OVER stratum / 100)"""
