"""DuckDB reference queries that tests compare with each job's output. They read views named after the source tables."""

from cabstand.ingest.sql import LOAD_CORRECTED_TRIPS, LOAD_RAW_TRIPS
from cabstand.models import sql as models
from cabstand.models.sql import (
    FCT_TRIPS,
    MONTH,
    MONTHLY_ZONE_REVENUE,
    RAW_RECORDS,
    amount,
    filtered_fact_sql,
)

_RAW_SUMS = ", ".join(
    f"sum({amount(name, 38)})::DOUBLE AS revenue_monthly_{name.replace('fare_amount', 'fare')}"
    for name in (
        *models.CHARGES.replace("ehail_fee, ", "").split(", "),
        "congestion_surcharge",
    )
)

REVENUE_BY_ZONE_ID = f"""
    SELECT pulocationid AS revenue_zone, {MONTH}::TIMESTAMP AS revenue_month, lower(service_type) AS service_type,
           {_RAW_SUMS}, avg(passenger_count) AS avg_monthly_passenger_count,
           avg(trip_distance) FILTER (WHERE isfinite(trip_distance)) AS avg_monthly_trip_distance
    FROM ({RAW_RECORDS}) GROUP BY ALL"""

_MODELS = {
    "stg_green_trips": ("view", 19, models.STG_GREEN_TRIPS),
    "stg_yellow_trips": ("view", 17, models.STG_YELLOW_TRIPS),
    "trips_unioned": ("table", 20, models.TRIPS_UNIONED),
    "trips_deduplicated": ("table", 22, models.TRIPS_DEDUPLICATED),
    "dim_zones": ("table", 4, models.DIM_ZONES),
    "fct_trips": ("incremental", 27, FCT_TRIPS),
    "dim_vendors": ("table", 2, models.DIM_VENDORS),
    "monthly_zone_revenue": ("table", 14, MONTHLY_ZONE_REVENUE),
}

BUILD_ALL_MODELS = " UNION ALL ".join(
    f"SELECT '{name}' AS model_name, '{materialization}' AS stored_as, {column_count} AS column_count,"
    f" count(*) AS row_count FROM ({query})"
    for name, (materialization, column_count, query) in _MODELS.items()
)

BUILD_DEV_TARGET = (
    f"FROM ({MONTHLY_ZONE_REVENUE}) WHERE revenue_month = DATE '2019-01-01'"
)

_VIOLATIONS = {
    "not_null": "FROM {model} WHERE {column} IS NULL",
    "unique": "SELECT {column} FROM {model} GROUP BY ALL HAVING count({column}) > 1",
    "accepted_values": "SELECT DISTINCT {column} FROM {model} WHERE {column} NOT IN ('Green', 'Yellow')",
    "relationships": "FROM {model} ANTI JOIN dim_zones ON location_id = {column} WHERE {column} IS NOT NULL",
    "unique_combination": "SELECT {column} FROM {model} GROUP BY ALL HAVING count(*) > 1",
}

_DATA_TESTS = (
    ("not_null", "stg_green_trips stg_yellow_trips", "vendor_id pickup_datetime"),
    (
        "not_null",
        "trips_deduplicated fct_trips",
        "vendor_id service_type pickup_datetime total_amount",
    ),
    ("not_null unique", "trips_deduplicated fct_trips", "trip_id"),
    ("not_null unique", "dim_zones", "location_id"),
    ("not_null unique", "dim_vendors", "vendor_id"),
    ("not_null unique", "payment_type_lookup", "payment_type"),
    ("not_null", "monthly_zone_revenue", "pickup_zone revenue_month service_type"),
    (
        "not_null",
        "monthly_zone_revenue",
        "revenue_monthly_total_amount total_monthly_trips",
    ),
    (
        "accepted_values",
        "trips_deduplicated fct_trips monthly_zone_revenue",
        "service_type",
    ),
    ("relationships", "fct_trips", "pickup_location_id dropoff_location_id"),
    (
        "unique_combination",
        "monthly_zone_revenue",
        "pickup_zone,revenue_month,service_type",
    ),
)

_ALL_MODELS = ", ".join(f"{name} AS ({model[2]})" for name, model in _MODELS.items())

_TEST_RESULTS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model_name, '{test}' AS test_name, '{column}' AS column_name, count(*) AS violations,
               IF(violations = 0, 'pass', 'fail') AS status
        FROM ({_VIOLATIONS[test].format(model=model, column=column)})"""
    for tests, tested_models, columns in _DATA_TESTS
    for test in tests.split()
    for model in tested_models.split()
    for column in columns.split()
)

DATA_TEST_SUITE = f"WITH {_ALL_MODELS} {_TEST_RESULTS}"

FCT_TRIPS_INCREMENTAL = f"""
    WITH run_1 AS ({filtered_fact_sql("file_month <= '2019-03-01'")}),
    run_2 AS (FROM run_1 UNION ALL FROM ({filtered_fact_sql("file_month <= '2019-06-01'")})
              WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM run_1))
    FROM run_2 UNION ALL FROM ({FCT_TRIPS}) WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM run_2)"""


def _unpivot_sql(table: str) -> str:
    values_sql = f"SELECT trip_id, [COLUMNS(* EXCLUDE trip_id)::VARCHAR] FROM {table}"
    return f"(UNPIVOT ({values_sql}) ON COLUMNS(* EXCLUDE trip_id) INTO NAME name VALUE value)"


FACT_MISSED_LATE_TRIPS = f"""
    WITH rebuilt AS ({FCT_TRIPS}), loaded AS ({FCT_TRIPS_INCREMENTAL}),
    changes AS (SELECT trip_id, list(name ORDER BY name) AS names
                FROM {_unpivot_sql("rebuilt")} r JOIN {_unpivot_sql("loaded")} l USING (trip_id, name)
                WHERE r.value[1] IS DISTINCT FROM l.value[1] GROUP BY ALL)
    SELECT trip_id, IF(names IS NULL, 'missing', 'stale') AS finding, r.service_type, r.pickup_datetime,
           coalesce(names, []) AS changed_columns, r.total_amount AS rebuilt_total, l.total_amount AS stored_total
    FROM rebuilt r LEFT JOIN loaded l USING (trip_id) LEFT JOIN changes USING (trip_id)
    WHERE l.trip_id IS NULL OR names IS NOT NULL"""

FACT_INCREMENTAL_PER_SERVICE = f"""
    WITH run_1 AS ({filtered_fact_sql("file_month <= '2019-06-01'", "file_month <= '2019-03-01'")})
    SELECT *, 1 AS loaded_in_run FROM run_1
    UNION ALL
    SELECT *, 2 FROM ({FCT_TRIPS}) t
    WHERE pickup_datetime > (SELECT coalesce(max(pickup_datetime), '-infinity') FROM run_1 s
                             WHERE s.service_type = t.service_type)"""

_RECORDS_WITH_SURCHARGE = models.TRIPS_UNIONED.replace(
    "vendorid AS vendor_id,",
    f"vendorid AS vendor_id, {amount('congestion_surcharge')} AS congestion_surcharge,",
)

FACT_APPEND_NEW_COLUMNS = f"""
    WITH run_1 AS ({filtered_fact_sql("file_month <= '2019-03-01'")}),
    surcharges AS (
        SELECT DISTINCT ON (vendor_id, pickup_datetime, pickup_location_id, service_type)
               struct_pack(vendor_id, pickup_datetime, pickup_location_id, service_type) AS trip, congestion_surcharge
        FROM ({_RECORDS_WITH_SURCHARGE})
        ORDER BY dropoff_datetime, dropoff_location_id, rate_code_id, store_and_fwd_flag, passenger_count,
                 trip_distance, trip_type, {models.CHARGES}, payment_type, congestion_surcharge)
    FROM run_1
    UNION ALL BY NAME
    SELECT * EXCLUDE (store_and_fwd_flag, trip)
    FROM ({FCT_TRIPS}) JOIN surcharges
        ON trip IS NOT DISTINCT FROM struct_pack(vendor_id, pickup_datetime, pickup_location_id, service_type)
    WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM run_1)"""

FACT_MERGE_UPSERT = f"""
    WITH target AS ({filtered_fact_sql("file_month <= '2019-04-01'")}),
    batch AS ({filtered_fact_sql("file_month > '2019-04-01'")})
    SELECT *, IF(trip_id IN (SELECT trip_id FROM target), 'updated', 'inserted') AS merge_action FROM batch
    UNION ALL
    SELECT *, 'kept' FROM target ANTI JOIN batch USING (trip_id)"""

_BACKFILLED = "(service_type = 'Yellow' AND pickup_datetime >= '2019-03-01' AND pickup_datetime < '2019-05-01')"

FACT_MONTH_BACKFILL = f"""
    FROM ({filtered_fact_sql("file_month <= '2019-04-01'")}) WHERE {_BACKFILLED} IS NOT TRUE
    UNION ALL
    FROM ({FCT_TRIPS}) WHERE {_BACKFILLED}"""

FACT_REFRESH_TOUCHED_MONTHS = FCT_TRIPS

FACT_RESTART_AFTER_STOP = f"""
    WITH sent AS (
        SELECT 1 AS batch, trip_id, total_amount FROM ({filtered_fact_sql("file_month < '2019-03-01'")})
        UNION ALL
        SELECT 2, trip_id, total_amount
        FROM ({filtered_fact_sql("file_month >= '2019-03-01' AND file_month < '2019-06-01'")})
        UNION ALL
        SELECT 3, trip_id, total_amount FROM ({filtered_fact_sql("file_month >= '2019-06-01'")})),
    versions AS (
        SELECT *, lag(batch) OVER trip AS earlier, lead(batch, 1, 4) OVER trip AS later
        FROM sent WINDOW trip AS (PARTITION BY trip_id ORDER BY batch))
    SELECT batch_number,
           count(*) FILTER (WHERE batch = batch_number AND earlier IS NULL) AS inserted,
           count(*) FILTER (WHERE batch = batch_number AND earlier IS NOT NULL) AS updated,
           count(trip_id) AS table_rows, {models.REVENUE} AS table_revenue
    FROM (VALUES (1), (2), (3)) AS t(batch_number)
    LEFT JOIN versions ON batch <= batch_number AND batch_number < later GROUP BY ALL"""

FACT_ZONE_LABEL_REFRESH = f"""
    WITH latest AS (SELECT DISTINCT ON (locationid) * FROM taxi_zone_revisions
                    ORDER BY valid_from DESC, revision_id DESC),
    renamed AS (
        SELECT trip_id, t AS old,
               IF(p.locationid IS NULL, pickup_borough, p.borough) AS pickup_borough,
               IF(p.locationid IS NULL, pickup_zone, p.zone) AS pickup_zone,
               IF(d.locationid IS NULL, dropoff_borough, d.borough) AS dropoff_borough,
               IF(d.locationid IS NULL, dropoff_zone, d.zone) AS dropoff_zone
        FROM ({FCT_TRIPS}) t
        LEFT JOIN latest p ON p.locationid = pickup_location_id
        LEFT JOIN latest d ON d.locationid = dropoff_location_id)
    SELECT * EXCLUDE old,
           (pickup_borough, pickup_zone) IS DISTINCT FROM (old.pickup_borough, old.pickup_zone) AS pickup_changed,
           (dropoff_borough, dropoff_zone) IS DISTINCT FROM (old.dropoff_borough, old.dropoff_zone) AS dropoff_changed
    FROM renamed WHERE pickup_changed OR dropoff_changed"""

MONTHLY_REVENUE_REFRESH = f"""
    SELECT *, EXISTS (FROM ({RAW_RECORDS}) late
                      WHERE file_month > '2020-06-01' AND vendorid IS NOT NULL AND late.service_type = r.service_type
                        AND {MONTH} IS NOT DISTINCT FROM revenue_month) AS refreshed
    FROM ({MONTHLY_ZONE_REVENUE}) r"""

_UPDATED_MODELS = {name: model[2] for name, model in _MODELS.items()} | {
    "fct_trips": f"""
        WITH run_1 AS ({filtered_fact_sql("file_month <= '2019-06-01'")})
        FROM run_1 UNION ALL FROM ({FCT_TRIPS}) WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM run_1)""",
    "dim_vendors": "SELECT DISTINCT vendor_id FROM fct_trips",
    "monthly_zone_revenue": models.monthly_revenue_sql("FROM fct_trips"),
}

_MODEL_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS name, count(*) AS row_count FROM {name}" for name in _MODELS
)

WAREHOUSE_SCHEDULED_RUN = f"""
    WITH {", ".join(f"{name} AS ({query})" for name, query in _UPDATED_MODELS.items())}
    SELECT 'freshness' AS stage, name,
           CASE WHEN newest_pickup >= '2020-12-30 23:00:00' THEN 'pass'
                WHEN newest_pickup >= '2020-12-29 23:00:00' THEN 'warn' ELSE 'error' END AS status,
           newest_pickup, NULL::BIGINT AS row_count, NULL::BIGINT AS violations
    FROM (SELECT 'green_tripdata' AS name, max(lpep_pickup_datetime) AS newest_pickup FROM green_tripdata
          UNION ALL SELECT 'yellow_tripdata', max(tpep_pickup_datetime) FROM yellow_tripdata)
    UNION ALL
    SELECT 'model', name, 'built', NULL, row_count, NULL FROM ({_MODEL_ROWS})
    UNION ALL
    SELECT 'test', model_name || '.' || test_name || '.' || column_name, status, NULL, NULL, violations
    FROM ({_TEST_RESULTS})"""


def _incremental_load_sql(target_table: str, source_sql: str, now: str) -> str:
    watermark = f"SELECT coalesce(max(pickup_datetime), '-infinity') FROM {target_table} WHERE pickup_datetime <= '{now}'"
    return f"""
        WITH batch AS (FROM ({source_sql}) WHERE pickup_datetime > ({watermark}))
        FROM batch UNION ALL FROM {target_table} ANTI JOIN batch USING (trip_id)"""


FACT_INCREMENTAL_IGNORING_FUTURE = f"""
    WITH run_1 AS ({filtered_fact_sql("file_month <= '2019-07-01'")}),
    run_2 AS ({_incremental_load_sql("run_1", filtered_fact_sql("file_month <= '2020-03-01'"), "2020-04-10")})
    FROM ({_incremental_load_sql("run_2", FCT_TRIPS, "2021-01-10")})"""

_LOAD_NUMBER = " + ".join(
    f"(file_month >= '2019-{month}-01')::INT" for month in ("03", "05", "07")
)
_LOADS = " UNION ALL ".join(
    f"SELECT *, {n} AS run FROM ({filtered_fact_sql(f'{_LOAD_NUMBER} = {n}')})"
    for n in range(4)
)

FACT_COMPACTION = (
    f"SELECT DISTINCT ON (trip_id) * EXCLUDE run FROM ({_LOADS}) ORDER BY run"
)

FACT_EXPIRE_SUPERSEDED = f"""
    SELECT expiry_date, table_rows, table_revenue, table_rows + superseded AS stored_rows
    FROM (SELECT count(*) AS table_rows, {models.REVENUE} AS table_revenue
          FROM ({filtered_fact_sql("file_month <= '2019-04-01'")})),
         (SELECT DATE '2019-05-20' AS expiry_date, count(*) AS superseded
          FROM ({filtered_fact_sql("file_month <= '2019-02-01'")})
          UNION ALL SELECT DATE '2019-07-01', 0)
    UNION ALL
    SELECT DATE '2021-03-01', count(*), {models.REVENUE}, count(*) FROM ({FACT_MERGE_UPSERT})"""


def loaded_fact_sql(load_sql: str) -> str:
    """Return SQL that builds the fact table from the result of a delivery load query."""
    green_sql, yellow_sql = (
        f"""(SELECT * RENAME (pickup_datetime AS {prefix}_pickup_datetime,
                              dropoff_datetime AS {prefix}_dropoff_datetime)
             FROM loaded WHERE service = '{service}')"""
        for service, prefix in (("green", "lpep"), ("yellow", "tpep"))
    )
    return f"WITH loaded AS ({load_sql}) {models.fact_sql(green_sql, yellow_sql)}"


APPLY_CORRECTED_DELIVERIES = f"""
    SELECT trip_id,
           IF(a.trip_id IS NULL, 'inserted', IF(b.trip_id IS NULL, 'deleted', 'updated')) AS change,
           coalesce(a.service_type, b.service_type) AS service_type,
           coalesce(a.pickup_datetime, b.pickup_datetime) AS pickup_datetime,
           a.total_amount AS old_total, b.total_amount AS new_total
    FROM ({loaded_fact_sql(LOAD_RAW_TRIPS)}) a FULL JOIN ({loaded_fact_sql(LOAD_CORRECTED_TRIPS)}) b USING (trip_id)
    WHERE a IS DISTINCT FROM b"""
