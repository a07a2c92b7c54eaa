"""DuckDB SQL equivalents of the traffic queries, over views named after the source tables. Used in parity tests."""

from cabstand.models.sql import FCT_TRIPS, MONTH, REVENUE

_TRIPS_WITH_ROUTE = f"(FROM ({FCT_TRIPS}) WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL)"

_TRIP_ENDPOINTS = f"""(
    WITH trips AS ({FCT_TRIPS})
    FROM (SELECT *, 'from' AS direction, pickup_location_id AS location_id, pickup_datetime AS moment FROM trips
          UNION ALL
          SELECT *, 'to', dropoff_location_id, dropoff_datetime FROM trips)
    WHERE location_id IS NOT NULL AND moment IS NOT NULL)"""

TOP_ROUTES_MONTHLY = f"""
    SELECT service_type, pickup_month,
           (row_number() OVER (PARTITION BY service_type, pickup_month
                               ORDER BY trips DESC, pickup_location_id, dropoff_location_id))::INT AS route_rank,
           * EXCLUDE (service_type, pickup_month)
    FROM (SELECT service_type, {MONTH} AS pickup_month, pickup_location_id, dropoff_location_id, pickup_zone,
                 dropoff_zone, count(*) AS trips, {REVENUE} AS revenue
          FROM {_TRIPS_WITH_ROUTE} WHERE pickup_datetime IS NOT NULL GROUP BY ALL)
    QUALIFY route_rank <= 10"""

ROUTE_DURATION_PERCENTILES = f"""
    SELECT * EXCLUDE sorted, {", ".join(f"sorted[ceil({k} * trips / 100)::INT] AS p{k}_minutes" for k in (50, 90, 99))}
    FROM (SELECT pickup_location_id, dropoff_location_id,
                 isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18) AS rush_hour,
                 count(*) AS trips, list(trip_duration_minutes ORDER BY trip_duration_minutes) AS sorted
          FROM {_TRIPS_WITH_ROUTE} WHERE trip_duration_minutes > 0 GROUP BY ALL)"""

AIRPORT_TRAFFIC_DAILY = f"""
    SELECT location_id, moment::DATE AS traffic_date, direction, zone AS airport, count(*) AS trips,
           {REVENUE} AS revenue, avg(IF(rate_code_id = 2, 1, 0)) AS flat_fare_share
    FROM {_TRIP_ENDPOINTS} JOIN taxi_zone_lookup ON locationid = location_id WHERE service_zone = 'Airport' GROUP BY ALL"""

DEMAND_BY_WEEKDAY_HOUR = f"""
    SELECT pickup_borough, isodow(pickup_datetime)::INT AS weekday, hour(pickup_datetime)::INT AS pickup_hour,
           count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS week_share,
           (sum(trip_distance) FILTER (WHERE credible))::DOUBLE / (sum(micros) FILTER (WHERE credible) / 3600e6)
               AS speed_mph
    FROM (SELECT *, epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS micros,
                 trip_distance > 0 AND trip_distance <= 100 AND micros BETWEEN 60000000 AND 10800000000 AS credible
          FROM ({FCT_TRIPS}) WHERE pickup_datetime IS NOT NULL)
    GROUP BY 1, 2, 3"""

ZONE_DEMAND_SPIKES = f"""
    WITH hourly AS (
        SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips
        FROM ({FCT_TRIPS}) WHERE pickup_location_id IS NOT NULL GROUP BY ALL),
    history AS (
        SELECT pickup_location_id, hour_start + to_days(unnest([7, 14, 21, 28])) AS hour_start, trips AS earlier
        FROM hourly)
    SELECT pickup_location_id, hour_start, trips, coalesce(sum(earlier), 0) / 4 AS baseline,
           (trips - baseline) / sqrt(baseline + 1) AS score
    FROM hourly LEFT JOIN history USING (pickup_location_id, hour_start)
    WHERE hour_start >= '2019-01-29' GROUP BY 1, 2, 3 HAVING score >= 3"""

ZONE_NET_FLOW_HOURLY = f"""
    SELECT *, arrivals - departures AS net_flow,
           (sum(arrivals - departures) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
               AS day_balance
    FROM (SELECT location_id, date_trunc('hour', moment) AS hour_start,
                 count(*) FILTER (WHERE direction = 'from') AS departures,
                 count(*) FILTER (WHERE direction = 'to') AS arrivals
          FROM {_TRIP_ENDPOINTS} GROUP BY ALL)"""

PEAK_CONCURRENT_TRIPS = f"""
    WITH pieces AS (
        SELECT service_type, pickup_datetime, dropoff_datetime,
               unnest(range(pickup_datetime::DATE::TIMESTAMP, dropoff_datetime, INTERVAL 1 DAY)) AS midnight
        FROM ({FCT_TRIPS}) WHERE dropoff_datetime > pickup_datetime),
    changes AS (
        SELECT service_type, midnight, greatest(pickup_datetime, midnight) AS moment, 1 AS change FROM pieces
        UNION ALL
        SELECT service_type, midnight, dropoff_datetime, -1 FROM pieces)
    SELECT DISTINCT ON (service_type, midnight) service_type, midnight::DATE AS service_date,
           (sum(change) OVER (PARTITION BY service_type, midnight ORDER BY moment))::BIGINT AS peak_trips,
           moment AS peak_at
    FROM changes ORDER BY peak_trips DESC, peak_at"""

WAIT_TO_NEXT_PICKUP = f"""
    WITH ends AS {_TRIP_ENDPOINTS}
    SELECT service_type, location_id, hour(moment)::INT AS dropoff_hour, count(*) AS dropoffs,
           count(*) FILTER (WHERE wait <= 3600) AS served, avg(wait) FILTER (WHERE wait <= 3600) AS mean_wait_seconds
    FROM (SELECT d.service_type, d.location_id, d.moment, (epoch_us(p.moment) - epoch_us(d.moment)) / 1e6 AS wait
          FROM (FROM ends WHERE direction = 'to') d ASOF LEFT JOIN (FROM ends WHERE direction = 'from') p
              ON p.service_type = d.service_type AND p.location_id = d.location_id AND d.moment < p.moment)
    GROUP BY ALL"""

POOLABLE_TRIPS = f"""
    WITH parties AS (FROM {_TRIPS_WITH_ROUTE} WHERE pickup_datetime IS NOT NULL AND passenger_count >= 1),
    links AS (
        SELECT a.trip_id, count(*) AS partners
        FROM parties a JOIN parties b USING (pickup_location_id, dropoff_location_id)
        WHERE a.trip_id != b.trip_id AND a.passenger_count <= 4 - b.passenger_count
          AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 300000000
        GROUP BY ALL)
    SELECT pickup_location_id, {MONTH} AS pickup_month, count(*) AS trips, count(partners) AS poolable,
           coalesce(sum(partners), 0)::BIGINT AS partner_links, count(partners) / count(*) AS poolable_share
    FROM parties LEFT JOIN links USING (trip_id) GROUP BY ALL"""
