"""The reports restated in DuckDB SQL, over views named like the source tables. The tests compare the two."""

from cabstand.models.sql import FCT_TRIPS, MONTH, RAW_RECORDS, REVENUE, amount

_TRIPS = f"(SELECT *, {MONTH} AS revenue_month FROM ({FCT_TRIPS}))"
_LEVELS = ("service_type", "revenue_month", "pickup_borough", "pickup_zone")

REVENUE_ROLLUP = f"WITH trips AS {_TRIPS} " + " UNION ALL ".join(
    f"""SELECT {depth} AS depth, {", ".join([*_LEVELS[:depth], *(f"NULL AS {name}" for name in _LEVELS[depth:])])},
               count(*) AS trips, {REVENUE} AS revenue, coalesce(sum(tip_amount), 0) AS tips,
               count(DISTINCT pickup_datetime::DATE) AS active_days
        FROM trips GROUP BY ({", ".join(_LEVELS[:depth])}) HAVING count(*) > 0"""
    for depth in range(5)
)

ZONE_REVENUE_TREND = f"""
    WITH monthly AS (
        SELECT pickup_location_id, service_type, revenue_month, {REVENUE} AS revenue
        FROM {_TRIPS} WHERE revenue_month IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY ALL)
    SELECT m.*,
           max(o.revenue) FILTER (WHERE o.revenue_month = m.revenue_month - INTERVAL 1 MONTH) AS previous_month,
           max(o.revenue) FILTER (WHERE o.revenue_month = m.revenue_month - INTERVAL 1 YEAR) AS previous_year,
           IF(previous_month > 0, (m.revenue - previous_month)::DOUBLE / previous_month, NULL) AS month_growth,
           IF(previous_year > 0, (m.revenue - previous_year)::DOUBLE / previous_year, NULL) AS year_growth,
           sum(o.revenue) FILTER (WHERE o.revenue_month BETWEEN date_trunc('year', m.revenue_month) AND m.revenue_month)
               AS year_to_date
    FROM monthly m JOIN monthly o USING (pickup_location_id, service_type)
    GROUP BY m.pickup_location_id, m.service_type, m.revenue_month, m.revenue"""

TOP_ZONES_PER_BOROUGH = f"""
    SELECT pickup_borough, revenue_month,
           (row_number() OVER (borough ORDER BY revenue DESC, pickup_location_id))::INT AS zone_rank,
           pickup_location_id, pickup_zone, revenue,
           IF(sum(revenue) OVER borough > 0, revenue::DOUBLE / sum(revenue) OVER borough, NULL) AS borough_share
    FROM (SELECT pickup_borough, revenue_month, pickup_location_id, pickup_zone, {REVENUE} AS revenue
          FROM {_TRIPS} WHERE revenue_month IS NOT NULL AND pickup_borough IS NOT NULL GROUP BY ALL)
    WINDOW borough AS (PARTITION BY pickup_borough, revenue_month) QUALIFY zone_rank <= 3"""

SERVICE_SHARE_BY_ZONE = f"""
    SELECT pickup_location_id, revenue_month,
           count(*) FILTER (WHERE service_type = 'Green') AS green_trips,
           count(*) FILTER (WHERE service_type = 'Yellow') AS yellow_trips,
           coalesce(sum(total_amount) FILTER (WHERE service_type = 'Green'), 0) AS green_revenue,
           coalesce(sum(total_amount) FILTER (WHERE service_type = 'Yellow'), 0) AS yellow_revenue,
           green_trips / count(*) AS green_share,
           ['Yellow', 'Tie', 'Green'][2 + sign(green_trips - yellow_trips)] AS leader
    FROM {_TRIPS} GROUP BY pickup_location_id, revenue_month"""

DAILY_ZONE_REVENUE_ROLLING = f"""
    WITH calendar AS (
        SELECT locationid AS location_id,
               unnest(generate_series(DATE '2019-01-01', DATE '2020-12-31', INTERVAL 1 DAY))::DATE AS revenue_date
        FROM taxi_zone_lookup)
    SELECT *, sum(revenue) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
           sum(revenue) OVER (days RANGE INTERVAL 27 DAY PRECEDING) AS revenue_28d
    FROM (SELECT location_id, revenue_date, count(trip_id) AS trips, {REVENUE} AS revenue
          FROM calendar LEFT JOIN {_TRIPS} ON pickup_location_id = location_id AND pickup_datetime::DATE = revenue_date
          GROUP BY ALL)
    WINDOW days AS (PARTITION BY location_id ORDER BY revenue_date)"""

ZONE_REVENUE_AS_OF_PICKUP = f"""
    SELECT borough, zone, revenue_month, service_type, count(*) AS trips, {REVENUE} AS revenue
    FROM (SELECT DISTINCT ON (trip_id) t.*, IF(revision_id IS NULL, pickup_borough, r.borough) AS borough,
                 IF(revision_id IS NULL, pickup_zone, r.zone) AS zone
          FROM {_TRIPS} t
          LEFT JOIN taxi_zone_revisions r ON locationid = pickup_location_id AND valid_from <= pickup_datetime
          ORDER BY valid_from DESC, revision_id DESC)
    GROUP BY ALL"""

CONGESTION_SURCHARGE_BY_FLOW = f"""
    SELECT {MONTH} AS revenue_month, p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS row_count,
           count(*) FILTER (WHERE isfinite(congestion_surcharge) AND congestion_surcharge > 0) AS charged_rows,
           count(*) FILTER (WHERE isfinite(congestion_surcharge) IS NOT TRUE) AS unreported_rows,
           coalesce(sum({amount("congestion_surcharge", 38)}), 0) AS surcharge,
           coalesce(sum({amount("total_amount", 38)}), 0) AS revenue,
           IF(revenue > 0, surcharge::DOUBLE / revenue, NULL) AS surcharge_share
    FROM ({RAW_RECORDS})
    LEFT JOIN taxi_zone_lookup p ON p.locationid = pulocationid
    LEFT JOIN taxi_zone_lookup d ON d.locationid = dolocationid
    GROUP BY 1, 2, 3"""

PAYMENT_MIX_MONTHLY = f"""
    SELECT *, trips / sum(trips) OVER whole AS trip_share,
           IF(sum(revenue) OVER whole > 0, revenue::DOUBLE / sum(revenue) OVER whole, NULL) AS revenue_share
    FROM (SELECT service_type, revenue_month, payment_type_description, count(*) AS trips, {REVENUE} AS revenue
          FROM {_TRIPS} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY service_type, revenue_month)"""

CARD_TIP_RATES = f"""
    SELECT service_type, pickup_borough, hour(pickup_datetime)::INT AS pickup_hour, count(*) AS trips,
           avg((tip_amount > 0)::INT) AS tipped_share, sum(tip_amount)::DOUBLE / sum(fare_amount) AS tip_rate,
           median(tip_amount::DOUBLE / fare_amount) AS median_tip_rate
    FROM {_TRIPS} WHERE payment_type = 1 AND pickup_datetime IS NOT NULL AND fare_amount > 0 AND tip_amount >= 0
    GROUP BY ALL"""
