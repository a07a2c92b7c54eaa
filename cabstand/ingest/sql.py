"""DuckDB reference SQL that the tests compare with the ingestion queries. Views are named after the source tables."""

_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

_RAW_COLUMNS = """
    SELECT 'green' AS service, column_name AS name FROM (DESCRIBE green_tripdata) WHERE name != 'file_month'
    UNION ALL
    SELECT 'yellow', column_name AS name FROM (DESCRIBE yellow_tripdata) WHERE name != 'file_month'"""

_INTEGER_COLUMNS = (
    "vendorid",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "payment_type",
    "trip_type",
)

_EXPECTED_MONTHS = """
    SELECT service, month::DATE AS file_month,
           service || '_tripdata_' || strftime(month, '%Y-%m') || '.csv.gz' AS file_name
    FROM (SELECT service, unnest(generate_series(DATE '2019-01-01', last, INTERVAL 1 MONTH)) AS month
          FROM (VALUES ('green', DATE '2020-12-01'), ('yellow', DATE '2019-07-01')) AS t(service, last))"""

_LINES = "SELECT *, string_split(line_text, ',') AS fields FROM trip_csv_lines WHERE trim(line_text, ' ') != ''"

_ARRIVED_EARLIER = "(e.arrived_at, e.file_id) < (j.arrived_at, j.file_id)"

DELIVERY_OUTCOMES = f"""
    WITH judged AS (
        SELECT f.*, service, file_month,
               (SELECT count(*) FROM ({_LINES}) l WHERE l.file_id = f.file_id) AS lines,
               coalesce(trim(header_line, ' ') != '', false) AND NOT EXISTS (
                   FROM ({_LINES}) l
                   WHERE l.file_id = f.file_id AND len(fields) > len(string_split(header_line, ','))) AS sound
        FROM trip_csv_files f LEFT JOIN ({_EXPECTED_MONTHS}) USING (file_name))
    SELECT *, CASE WHEN service IS NULL THEN 'unlisted'
                   WHEN EXISTS (FROM judged e WHERE e.file_name = j.file_name AND e.sound
                                AND {_ARRIVED_EARLIER}) THEN 'skipped'
                   WHEN sound THEN 'converted' ELSE 'failed' END AS status
    FROM judged j"""

_CONVERTED_LINES = f"FROM ({_LINES}) JOIN (FROM ({DELIVERY_OUTCOMES}) WHERE status = 'converted') USING (file_id)"

_HEADER_FIELDS = """
    SELECT file_id, file_name, trim(unnest(names), ' ') AS field, generate_subscripts(names, 1) AS place,
           len(names) AS width
    FROM (SELECT *, string_split(header_line, ',') AS names FROM trip_csv_files)"""

_HEADER_NAMES = f"""
    SELECT file_id, file_name, lower(field) AS name, min(place) AS place FROM ({_HEADER_FIELDS}) GROUP BY ALL"""

_CELLS = f"""
    SELECT line_id, name, place, nullif(trim(fields[place], ' '), '') AS value,
           value IS NOT NULL AND NOT CASE
               WHEN name = 'store_and_fwd_flag' THEN true
               WHEN name LIKE '%datetime'
                   THEN regexp_full_match(value, '{_TIMESTAMP_PATTERN}') AND TRY_CAST(value AS TIMESTAMP) IS NOT NULL
               WHEN name IN {_INTEGER_COLUMNS}
                   THEN regexp_full_match(value, '{_NUMBER_PATTERN}')
                        AND TRY_CAST(TRY_CAST(value AS DECIMAL(38, 0)) AS BIGINT) IS NOT NULL
               ELSE regexp_full_match(value, '{_NUMBER_PATTERN}') END AS bad
    FROM ({_CONVERTED_LINES}) JOIN ({_HEADER_NAMES}) USING (file_id) JOIN ({_RAW_COLUMNS}) USING (service, name)"""


def _cast_field_sql(name: str) -> str:
    value = f"any_value(value) FILTER (WHERE NOT bad AND name IN ('{name}', 'lpep_{name}', 'tpep_{name}'))"
    if name in _INTEGER_COLUMNS:
        return f"({value})::DECIMAL(38, 0)::BIGINT AS {name}"
    sql_type = (
        "TIMESTAMP"
        if name.endswith("datetime")
        else "VARCHAR" if name.endswith("flag") else "DOUBLE"
    )
    return f"({value})::{sql_type} AS {name}"


_LOADED_NAMES = """
    vendorid pickup_datetime dropoff_datetime store_and_fwd_flag ratecodeid pulocationid dolocationid passenger_count
    trip_distance fare_amount extra mta_tax tip_amount tolls_amount ehail_fee improvement_surcharge total_amount
    payment_type trip_type congestion_surcharge""".split()

LOAD_RAW_TRIPS = f"""
    SELECT line_id, service, file_month, {", ".join(map(_cast_field_sql, _LOADED_NAMES))}
    FROM ({_CONVERTED_LINES}) LEFT JOIN ({_CELLS}) USING (line_id)
    GROUP BY ALL HAVING NOT coalesce(bool_or(bad), false)"""

# Same as LOAD_RAW_TRIPS, but uses each month's latest valid delivery instead of the earliest.
LOAD_CORRECTED_TRIPS = LOAD_RAW_TRIPS.replace(
    _ARRIVED_EARLIER, _ARRIVED_EARLIER.replace("<", ">")
)

LOAD_REJECTED_ROWS = f"""
    SELECT line_id, file_name, line_number, bad_fields, bad_column, bad_value, line_text
    FROM (SELECT line_id, count(*)::INT AS bad_fields, arg_min(name, place) AS bad_column,
                 arg_min(value, place) AS bad_value
          FROM ({_CELLS}) WHERE bad GROUP BY ALL)
    JOIN (SELECT *, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_number
          FROM trip_csv_lines) USING (line_id)
    JOIN trip_csv_files USING (file_id)"""

INGEST_MONTH_COVERAGE = f"""
    SELECT service, file_month, coalesce(arrived, 0) AS deliveries,
           CASE WHEN arrived IS NULL THEN 'missing' WHEN lines IS NULL THEN 'failed' ELSE 'loaded' END AS status,
           coalesce(lines, 0) AS converted_rows, coalesce(loaded, 0) AS loaded_rows,
           converted_rows - loaded_rows AS rejected_rows
    FROM ({_EXPECTED_MONTHS})
    LEFT JOIN (SELECT file_name, count(*) AS arrived, max(lines) FILTER (WHERE status = 'converted') AS lines
               FROM ({DELIVERY_OUTCOMES}) GROUP BY ALL) USING (file_name)
    LEFT JOIN (SELECT service, file_month, count(*) AS loaded FROM ({LOAD_RAW_TRIPS}) GROUP BY ALL)
        USING (service, file_month)"""

CSV_TYPE_INFERENCE = rf"""
    SELECT file_id, place::INT AS field_number, field AS column_name,
           count(line_id) FILTER (WHERE value = '') AS missing_values,
           count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS whole_values,
           count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS fraction_values,
           count(line_id) - missing_values - whole_values - fraction_values AS text_values,
           CASE WHEN text_values > 0 OR count(line_id) = 0 THEN 'string'
                WHEN missing_values + fraction_values = 0 THEN 'bigint' ELSE 'double' END AS inferred_type
    FROM (SELECT h.file_id, place, field, line_id, coalesce(trim(fields[place], ' '), '') AS value
          FROM ({_HEADER_FIELDS}) h LEFT JOIN ({_LINES}) l ON l.file_id = h.file_id AND len(fields) <= width)
    GROUP BY file_id, place, field"""

_LATER_LINES = f"SELECT file_id, line_text FROM resent JOIN ({_LINES}) USING (file_id)"
_EARLIER_LINES = f"SELECT r.file_id, line_text FROM resent r JOIN ({_LINES}) l ON l.file_id = previous_file_id"

CSV_REDELIVERY_CHANGES = f"""
    WITH resent AS (
        SELECT file_id, file_name, lag(file_id) OVER same_name AS previous_file_id,
               header_line IS DISTINCT FROM lag(header_line) OVER same_name AS header_changed
        FROM trip_csv_files WINDOW same_name AS (PARTITION BY file_name ORDER BY arrived_at, file_id)
        QUALIFY previous_file_id IS NOT NULL),
    kept AS ({_LATER_LINES} INTERSECT ALL {_EARLIER_LINES}),
    added AS ({_LATER_LINES} EXCEPT ALL {_EARLIER_LINES}),
    removed AS ({_EARLIER_LINES} EXCEPT ALL {_LATER_LINES})
    SELECT *, (SELECT count(*) FROM kept WHERE file_id = resent.file_id) AS lines_kept,
           (SELECT count(*) FROM added WHERE file_id = resent.file_id) AS lines_added,
           (SELECT count(*) FROM removed WHERE file_id = resent.file_id) AS lines_removed
    FROM resent"""

CSV_HEADER_DRIFT = f"""
    WITH expected AS (
        SELECT file_id, file_name, name
        FROM trip_csv_files JOIN ({_RAW_COLUMNS}) ON starts_with(file_name, service || '_')
        WHERE header_line IS NOT NULL),
    drift AS (
        SELECT file_id, file_name, name, place
        FROM (FROM ({_HEADER_NAMES}) SEMI JOIN expected USING (file_id)) found
        FULL JOIN expected USING (file_id, file_name, name)
        WHERE found.name IS NULL OR expected.name IS NULL)
    SELECT file_id, name AS column_name, file_name, IF(place IS NULL, 'missing', 'extra') AS drift,
           count(line_id) FILTER (WHERE place IS NULL OR trim(fields[place], ' ') != '') AS affected_lines
    FROM drift LEFT JOIN ({_LINES}) USING (file_id) GROUP BY ALL"""


def _parse_timestamp_sql(name: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, '{_TIMESTAMP_PATTERN}') THEN TRY_CAST({name} AS TIMESTAMP) END"


_PASSTHROUGH_COLUMNS = "trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount"

LAKE_TYPE_ALIGNMENT = f"""
    SELECT vendorid, make_timestamp(lpep_pickup_datetime // 1000) AS pickup_datetime,
           make_timestamp(lpep_dropoff_datetime // 1000) AS dropoff_datetime, store_and_fwd_flag, ratecodeid,
           pulocationid, dolocationid, passenger_count, {_PASSTHROUGH_COLUMNS}, payment_type, congestion_surcharge,
           'green' AS service_type
    FROM green_lake_nanos
    UNION ALL
    SELECT TRY_CAST(round(vendorid) AS BIGINT), {_parse_timestamp_sql("tpep_pickup_datetime")},
           {_parse_timestamp_sql("tpep_dropoff_datetime")}, store_and_fwd_flag, TRY_CAST(round(ratecodeid) AS BIGINT),
           pulocationid, dolocationid, TRY_CAST(round(passenger_count) AS BIGINT), {_PASSTHROUGH_COLUMNS},
           TRY_CAST(round(payment_type) AS BIGINT), congestion_surcharge, 'yellow'
    FROM yellow_lake_text"""
