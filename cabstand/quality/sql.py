"""The quality queries restated in DuckDB SQL, over views named like the source tables. The tests compare the two."""

from cabstand.models.sql import (
    CHARGES,
    MONTH,
    MONTHLY_ZONE_REVENUE,
    RAW_RECORDS,
    REVENUE,
    TRIPS_DEDUPLICATED,
    TRIPS_UNIONED,
    amount,
    filtered_fact_sql,
    parse_code,
    parse_decimal,
)

SOURCE_FRESHNESS = f"""
    SELECT lower(c.service_type) || '_tripdata' AS source_name, checked_at, max(pickup_datetime) AS newest_pickup,
           (epoch_us(checked_at) - epoch_us(newest_pickup)) / 3600e6 AS age_hours,
           CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
               AS status
    FROM (SELECT service_type,
                 unnest(['2019-07-01', '2019-07-02', '2019-07-03', '2021-01-02']::DATE[]) + TIME '12:00' AS checked_at
          FROM (VALUES ('Green'), ('Yellow')) AS t(service_type)) c
    LEFT JOIN ({RAW_RECORDS}) r ON r.service_type = c.service_type AND file_month < date_trunc('month', checked_at)
    GROUP BY c.service_type, checked_at"""

CHECK_NOT_NULL_ROWS = f"WITH trips AS ({TRIPS_DEDUPLICATED}) " + " UNION ALL ".join(
    f"""SELECT trip_id, '{name}' AS column_name, service_type, vendor_id, pickup_location_id, pickup_datetime,
               total_amount
        FROM trips WHERE {name} IS NULL"""
    for name in (
        "trip_id",
        "vendor_id",
        "service_type",
        "pickup_datetime",
        "total_amount",
    )
)

CHECK_UNIQUE_TRIP_KEYS = f"""
    SELECT vendor_id, pickup_datetime, pickup_location_id, service_type, count(*) AS row_count,
           count(DISTINCT t) AS versions, min(total_amount) AS lowest_total, max(total_amount) AS highest_total
    FROM ({TRIPS_UNIONED}) t GROUP BY ALL HAVING row_count > 1"""

_ACCEPTED_CODES = {
    "vendor_id": "1, 2, 4",
    "rate_code_id": "1, 2, 3, 4, 5, 6",
    "trip_type": "1, 2",
    "payment_type": "SELECT payment_type FROM payment_type_lookup",
    "store_and_fwd_flag": "'Y', 'N'",
}

CHECK_ACCEPTED_CODES = f"WITH staged AS ({TRIPS_UNIONED}) " + " UNION ALL ".join(
    f"""SELECT service_type, '{name}' AS column_name, {name}::VARCHAR AS bad_value, count(*) AS row_count,
               min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
        FROM staged WHERE {name} IS NOT NULL AND {name} NOT IN ({values}) GROUP BY ALL"""
    for name, values in _ACCEPTED_CODES.items()
)

CHECK_ZONE_RELATIONSHIPS = f"WITH trips AS ({TRIPS_DEDUPLICATED}) " + " UNION ALL ".join(
    f"""SELECT trip_id, '{name}' AS column_name, {name} AS location_id, service_type, pickup_datetime
        FROM trips WHERE {name} IS NOT NULL AND {name} NOT IN (SELECT locationid FROM taxi_zone_lookup)"""
    for name in ("pickup_location_id", "dropoff_location_id")
)

CHECK_REPORT_GRAIN = f"""
    SELECT pickup_zone, revenue_month, service_type, count(*) AS report_rows, sum(total_monthly_trips)::BIGINT AS trips
    FROM ({MONTHLY_ZONE_REVENUE}) GROUP BY ALL HAVING report_rows > 1"""

LAYER_RECONCILIATION = f"""
    SELECT service_type, {MONTH} AS pickup_month,
           count(*) FILTER (WHERE layer != 'kept') AS raw_rows,
           count(*) FILTER (WHERE layer = 'no vendor') AS no_vendor_rows,
           count(*) FILTER (WHERE layer = 'staged') - count(*) FILTER (WHERE layer = 'kept') AS repeat_rows,
           count(*) FILTER (WHERE layer = 'kept') AS kept_rows,
           sum(IF(layer != 'kept', total, 0)) AS raw_total,
           sum(IF(layer = 'no vendor', total, 0)) AS no_vendor_total,
           sum(CASE layer WHEN 'staged' THEN total WHEN 'kept' THEN -total ELSE 0 END) AS repeat_total,
           sum(IF(layer = 'kept', total, 0)) AS kept_total
    FROM (SELECT service_type, pickup_datetime, IF(vendorid IS NULL, 'no vendor', 'staged') AS layer,
                 coalesce({amount("total_amount", 38)}, 0) AS total
          FROM ({RAW_RECORDS})
          UNION ALL
          SELECT service_type, pickup_datetime, 'kept', coalesce(total_amount, 0) FROM ({TRIPS_DEDUPLICATED}))
    GROUP BY ALL"""

REVENUE_REPORTS_RECONCILIATION = f"""
    SELECT pickup_zone, revenue_month, service_type, coalesce(sum(raw), 0) AS raw_total,
           coalesce(sum(clean), 0) AS clean_total, raw_total - clean_total AS difference,
           bool_and(is_raw) AS only_in_raw
    FROM (SELECT coalesce(zone, 'Unknown Zone') AS pickup_zone, {MONTH} AS revenue_month, service_type,
                 {amount("total_amount", 38)} AS raw, NULL AS clean, true AS is_raw
          FROM ({RAW_RECORDS}) LEFT JOIN taxi_zone_lookup ON locationid = pulocationid
          UNION ALL
          SELECT pickup_zone, revenue_month, service_type, NULL, revenue_monthly_total_amount, false
          FROM ({MONTHLY_ZONE_REVENUE}))
    GROUP BY pickup_zone, revenue_month, service_type HAVING only_in_raw OR difference != 0"""

_ON_TIME_FACT = filtered_fact_sql(
    "file_month <= lpep_pickup_datetime", "file_month <= tpep_pickup_datetime"
)

REVENUE_RESTATEMENTS = f"""
    WITH first_report AS (
        SELECT service_type, {MONTH} AS pickup_month, count(*) AS trips, {REVENUE} AS revenue
        FROM ({_ON_TIME_FACT}) GROUP BY ALL),
    final_report AS (
        SELECT service_type, {MONTH} AS pickup_month, count(*) AS final_trips, {REVENUE} AS final_revenue
        FROM ({TRIPS_DEDUPLICATED}) WHERE pickup_datetime IS NOT NULL GROUP BY ALL)
    SELECT service_type, pickup_month, coalesce(trips, 0) AS first_trips, coalesce(revenue, 0) AS first_revenue,
           final_trips, final_revenue, final_revenue - first_revenue AS revision,
           IF(first_revenue > 0, revision / first_revenue, NULL) AS revision_share
    FROM final_report LEFT JOIN first_report USING (service_type, pickup_month)"""

INCREMENTAL_MARK_LOSSES = f"""
    WITH timed AS (FROM ({RAW_RECORDS}) WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL),
    judged AS (
        SELECT service_type, file_month, pickup_datetime,
               (SELECT max(e.pickup_datetime) FROM timed e WHERE e.file_month < t.file_month) AS shared_mark,
               (SELECT max(e.pickup_datetime) FROM timed e
                WHERE e.file_month < t.file_month AND e.service_type = t.service_type) AS own_mark
        FROM (SELECT DISTINCT ON (service_type, vendorid, pickup_datetime, pulocationid) *
              FROM timed ORDER BY file_month) t)
    SELECT service_type, file_month, shared_mark, own_mark, count(*) AS new_trips,
           count(*) FILTER (WHERE pickup_datetime <= shared_mark) AS lost_to_shared_mark,
           count(*) FILTER (WHERE pickup_datetime <= own_mark) AS lost_to_own_mark
    FROM judged GROUP BY ALL"""

REVENUE_ROUNDING_IMPACT = f"""
    SELECT service_type, {MONTH} AS pickup_month, charge, coalesce(sum(paid), 0) AS revenue,
           coalesce(sum(round(paid)), 0) AS rounded_revenue, rounded_revenue - revenue AS error,
           IF(revenue > 0, (rounded_revenue - revenue) / revenue, NULL) AS error_share
    FROM ({TRIPS_DEDUPLICATED}) UNPIVOT INCLUDE NULLS (paid FOR charge IN ({CHARGES}))
    GROUP BY 1, 2, 3"""

_LINE_ITEMS = CHARGES.replace("total_amount", "congestion_surcharge").split(", ")

FARE_TOTAL_AUDIT = f"""
    SELECT service_type, vendorid AS vendor_id, file_month,
           CASE WHEN gap IS NULL THEN 'no_total' WHEN gap BETWEEN -0.01 AND 0.01 THEN 'balanced'
                WHEN gap + {amount("congestion_surcharge", 38)} = 0 THEN 'surcharge_twice'
                WHEN gap > 0 THEN 'over' ELSE 'under' END AS verdict,
           count(*) AS row_count, sum(gap) AS net_gap, max(abs(gap)) AS largest_gap
    FROM (SELECT *, {amount("total_amount", 38)} - {" - ".join(f"coalesce({amount(i, 38)}, 0)" for i in _LINE_ITEMS)} AS gap
          FROM ({RAW_RECORDS}))
    GROUP BY ALL"""

FARE_REVERSAL_MATCHING = f"""
    WITH numbered AS (
        SELECT struct_pack(service_type, vendor_id := vendorid, pickup_datetime, pickup_location_id := pulocationid,
                           amount := abs(total)) AS charge,
               total, file_month, row_number() OVER (PARTITION BY charge, total ORDER BY file_month) AS k
        FROM (SELECT *, {amount("total_amount")} AS total FROM ({RAW_RECORDS})))
    SELECT unnest(r.charge), r.k AS reversal_number, r.file_month AS reversal_month, c.file_month AS charge_month
    FROM (FROM numbered WHERE total < 0) r
    LEFT JOIN (FROM numbered WHERE total > 0) c ON c.charge IS NOT DISTINCT FROM r.charge AND c.k = r.k"""

FARE_OUTLIERS_BY_ROUTE = f"""
    WITH trips AS (FROM ({TRIPS_DEDUPLICATED}) WHERE fare_amount > 0),
    routes AS (
        SELECT * EXCLUDE fares, fares[ceil(len(fares) / 4)::INT] AS lower_quartile,
               fares[ceil(3 * len(fares) / 4)::INT] AS upper_quartile
        FROM (SELECT pickup_location_id, dropoff_location_id, list(fare_amount ORDER BY fare_amount) AS fares
              FROM trips GROUP BY ALL HAVING count(*) >= 10))
    SELECT trip_id, pickup_location_id, dropoff_location_id, fare_amount, lower_quartile, upper_quartile,
           CASE WHEN fare_amount - upper_quartile > 3 * (upper_quartile - lower_quartile) THEN 'high'
                WHEN lower_quartile - fare_amount > 3 * (upper_quartile - lower_quartile) THEN 'low' END AS side
    FROM trips JOIN routes USING (pickup_location_id, dropoff_location_id) WHERE side IS NOT NULL"""

TRIP_PLAUSIBILITY_QUARANTINE = f"""
    FROM (SELECT trip_id, service_type, pickup_datetime, [reason FOR reason IN [
              IF(pickup_datetime >= '2019-01-01' AND pickup_datetime < '2021-01-01', NULL, 'pickup_time'),
              IF(dropoff_datetime IS NULL
                 OR epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) NOT BETWEEN 1 AND 21600000000,
                 'duration', NULL),
              IF(NOT (trip_distance > 0 AND trip_distance <= 100), 'distance', NULL),
              IF(NOT (fare_amount > 0 AND fare_amount <= 500), 'fare', NULL),
              IF(total_amount >= 0, NULL, 'total'),
              IF(passenger_count NOT BETWEEN 1 AND 6, 'passengers', NULL)] IF reason IS NOT NULL] AS reasons
          FROM ({TRIPS_DEDUPLICATED}))
    WHERE len(reasons) > 0"""

NEAR_DUPLICATE_TRIP_GROUPS = f"""
    WITH RECURSIVE trips AS ({TRIPS_DEDUPLICATED}),
    links AS (
        SELECT a.trip_id, b.trip_id AS other
        FROM trips a JOIN trips b USING (service_type, vendor_id, pickup_location_id, dropoff_location_id)
        WHERE a.trip_id != b.trip_id
          AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 5000000
          AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 5000000),
    reach AS (FROM links UNION SELECT reach.trip_id, links.other FROM reach JOIN links ON links.trip_id = reach.other)
    SELECT reach.trip_id, arg_min(other, pickup_datetime) AS group_id, count(*) AS group_size
    FROM reach JOIN trips ON trips.trip_id = other GROUP BY ALL"""

_PROFILED_COLUMNS = """
    vendorid pulocationid dolocationid passenger_count trip_distance fare_amount extra mta_tax tip_amount tolls_amount
    improvement_surcharge total_amount congestion_surcharge""".split()

RAW_COLUMN_PROFILE = f"WITH records AS ({RAW_RECORDS}) " + " UNION ALL ".join(
    f"""SELECT service_type, file_month, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count(x) AS null_count, count(*) FILTER (WHERE x = 0) AS zero_count,
               count(*) FILTER (WHERE x < 0) AS negative_count, count(DISTINCT x) AS distinct_count,
               min(x)::DOUBLE AS min_value, max(x)::DOUBLE AS max_value
        FROM (SELECT service_type, file_month, IF(isnan({name}), NULL, {name}) AS x FROM records) GROUP BY ALL"""
    for name in _PROFILED_COLUMNS
)

LATE_ARRIVAL_PROFILE = f"""
    WITH lags AS (
        SELECT service_type, file_month, date_diff('month', {MONTH}, file_month)::INT AS lag_months,
               count(*) AS row_count
        FROM ({RAW_RECORDS}) GROUP BY ALL)
    SELECT l.*, l.row_count / sum(o.row_count) AS share,
           sum(o.row_count) FILTER (WHERE o.lag_months <= l.lag_months)
               / sum(o.row_count) FILTER (WHERE o.lag_months IS NOT NULL) AS cumulative_share
    FROM lags l JOIN lags o USING (service_type, file_month)
    GROUP BY l.service_type, l.file_month, l.lag_months, l.row_count"""

FILE_VOLUME_CHECK = f"""
    WITH files AS (
        SELECT service_type, file_month, count(*) AS row_count,
               day(last_day(file_month)) - count(DISTINCT day(pickup_datetime)) FILTER (WHERE {MONTH} = file_month)
                   AS missing_days
        FROM ({RAW_RECORDS}) GROUP BY 1, 2),
    compared AS (
        SELECT *, (SELECT avg(row_count) FROM files e WHERE e.service_type = f.service_type
                   AND date_diff('month', e.file_month, f.file_month) BETWEEN 1 AND 3) AS usual_rows
        FROM files f)
    SELECT *, (row_count - usual_rows) / usual_rows AS change,
           CASE WHEN missing_days > 0 THEN 'gaps' WHEN change < -0.4 THEN 'drop' WHEN change > 0.4 THEN 'surge'
                ELSE 'ok' END AS status
    FROM compared"""

FARE_DISTRIBUTION_DRIFT = f"""
    WITH cells AS (
        FROM (UNPIVOT (SELECT service_type, file_month, fare_amount, total_amount, trip_distance FROM ({RAW_RECORDS}))
              ON fare_amount, total_amount, trip_distance INTO NAME column_name VALUE x)
        WHERE NOT isnan(x)),
    pooled AS (
        SELECT *, 1 AS own FROM cells
        UNION ALL
        SELECT * REPLACE ((file_month + INTERVAL 1 MONTH)::DATE AS file_month), 0 FROM cells)
    SELECT service_type, file_month, column_name, sum(own)::BIGINT AS value_count,
           sum(1 - own)::BIGINT AS previous_count, max(abs(gap)) AS drift
    FROM (SELECT *, sum(own) OVER below / sum(own) OVER whole - sum(1 - own) OVER below / sum(1 - own) OVER whole AS gap
          FROM pooled WINDOW whole AS (PARTITION BY service_type, file_month, column_name),
                             below AS (PARTITION BY service_type, file_month, column_name ORDER BY x))
    GROUP BY ALL HAVING value_count > 0 AND previous_count > 0"""

SAFE_CAST_LOSSES = f"""
    SELECT column_name, raw_value, {parse_code("raw_value")} AS parsed_value,
           CASE WHEN parsed_value IS NULL THEN 'lost'
                WHEN parsed_value = {parse_decimal("raw_value")} THEN 'kept' ELSE 'rounded' END AS outcome,
           count(*) AS row_count
    FROM (UNPIVOT (SELECT ratecodeid, trip_type, payment_type FROM green_tripdata)
          ON COLUMNS(*) INTO NAME column_name VALUE raw_value)
    GROUP BY column_name, raw_value"""

VENDOR_SCORECARD = f"""
    SELECT * EXCLUDE (held, mistimed),
           trips / sum(trips) OVER (PARTITION BY service_type, pickup_month) AS market_share,
           (records - trips) / records AS repeat_share, held / records AS held_share,
           mistimed / records AS bad_clock_share
    FROM (SELECT vendorid AS vendor_id, service_type, {MONTH} AS pickup_month, count(*) AS records,
                 count(DISTINCT (pickup_datetime, pulocationid)) AS trips,
                 count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS held,
                 count(*) FILTER (WHERE (dropoff_datetime > pickup_datetime) IS NOT TRUE) AS mistimed
          FROM ({RAW_RECORDS}) WHERE vendorid IS NOT NULL GROUP BY ALL)"""
