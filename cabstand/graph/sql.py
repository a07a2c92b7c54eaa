"""DuckDB reference SQL for testing graph queries with a unique solution. Reads views named after the source tables."""

from cabstand.models.sql import FCT_TRIPS

ZONE_FLOW_RANK = f"""
    WITH RECURSIVE flows AS (
        SELECT pickup_location_id AS source, dropoff_location_id AS target, count(*) AS weight
        FROM ({FCT_TRIPS})
        WHERE source IN (SELECT locationid FROM taxi_zone_lookup)
          AND target IN (SELECT locationid FROM taxi_zone_lookup)
        GROUP BY ALL),
    zones AS (
        SELECT locationid AS location_id, count(*) OVER () AS n,
               (SELECT coalesce(sum(weight), 0) FROM flows WHERE source = locationid)::BIGINT AS departures,
               (SELECT coalesce(sum(weight), 0) FROM flows WHERE target = locationid)::BIGINT AS arrivals
        FROM taxi_zone_lookup),
    ranks AS (
        SELECT 0 AS step, location_id, departures, 1 / n AS score FROM zones
        UNION ALL
        SELECT step + 1, z.location_id, z.departures,
               0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + sum(IF(z.departures = 0, score, 0)) OVER () / n)
        FROM ranks JOIN zones z USING (location_id)
        LEFT JOIN (SELECT target, sum(score * weight / departures) AS received
                   FROM ranks JOIN flows ON source = location_id GROUP BY ALL) ON target = z.location_id
        WHERE step < 200)
    SELECT location_id, zones.departures, arrivals, score FROM ranks JOIN zones USING (location_id) WHERE step = 200"""

ZONE_FASTEST_PATHS = f"""
    WITH RECURSIVE links AS (
        SELECT pickup_location_id AS source, dropoff_location_id AS target,
               list(trip_duration_minutes ORDER BY trip_duration_minutes)[ceil(count(*) / 2)::INT] AS direct_minutes
        FROM ({FCT_TRIPS}) WHERE source != target AND trip_duration_minutes BETWEEN 1 AND 180
        GROUP BY ALL HAVING count(*) >= 3),
    paths(origin, reached, cost) USING KEY (origin, reached) AS (
        SELECT source, target, [direct_minutes, 1] FROM links
        UNION ALL
        SELECT p.origin, target, min([p.cost[1] + direct_minutes, p.cost[2] + 1]) AS better
        FROM paths p JOIN links ON source = p.reached
        LEFT JOIN recurring.paths known ON known.origin = p.origin AND known.reached = target
        GROUP BY ALL HAVING min(known.cost) IS NULL OR better < min(known.cost))
    SELECT origin AS from_location_id, reached AS to_location_id, cost[1] AS minutes, cost[2]::INT AS legs,
           direct_minutes
    FROM paths LEFT JOIN links ON source = origin AND target = reached WHERE origin != reached"""
