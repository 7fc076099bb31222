"""DuckDB SQL for stop visits, stop areas and inferred stops."""

from tramlake.queries.snapshot_sql import WITH_SNAPSHOT

GEOFENCED_STOP_VISITS = f"""{WITH_SNAPSHOT},
moments AS (
    SELECT vehicle_id, recorded_at, CASE WHEN squared_distance <= 250000 THEN stop_id END AS stop_id
    FROM usable JOIN nearest USING (position_id) WHERE vehicle_id <> ''
    QUALIFY position_id = min(position_id) OVER (PARTITION BY vehicle_id, recorded_at)
),
breaks AS (
    SELECT *, (
        stop_id = lag(stop_id) OVER track AND recorded_at - lag(recorded_at) OVER track <= INTERVAL 30 MINUTE
    ) IS NOT TRUE AS is_new
    FROM moments WINDOW track AS (PARTITION BY vehicle_id ORDER BY recorded_at)
)
SELECT vehicle_id, min(recorded_at) AS arrived_at, stop_id, max(recorded_at) AS last_seen_at, count(*) AS reports
FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY vehicle_id ORDER BY recorded_at) AS visit FROM breaks)
WHERE stop_id IS NOT NULL GROUP BY vehicle_id, visit, stop_id"""

STOP_GEOFENCE_GROUPS = f"""{WITH_SNAPSHOT},
links AS (
    SELECT a.stop_id AS reached, b.stop_id AS next
    FROM sites a JOIN sites b ON (a.y - b.y) * (a.y - b.y) + (a.x - b.x) * (a.x - b.x) <= 250000
),
paths AS (
    SELECT stop_id, stop_id AS reached FROM sites
    UNION
    SELECT stop_id, next FROM paths JOIN links USING (reached)
),
trips AS (SELECT stop_id, count(*) AS n FROM usage JOIN nearest USING (position_id) GROUP BY stop_id)
SELECT stop_id, area_id, count(*) OVER area AS area_stops, coalesce(sum(n) OVER area, 0)::BIGINT AS area_trips
FROM (SELECT stop_id, min(reached) AS area_id FROM paths GROUP BY stop_id) LEFT JOIN trips USING (stop_id)
WINDOW area AS (PARTITION BY area_id)"""

INFER_STOPS_FROM_POSITIONS = f"""{WITH_SNAPSHOT},
dense AS (
    SELECT [(latitude * 1000000)::BIGINT // 200, (longitude * 1000000)::BIGINT // 200] AS cell,
        count(*) AS n, sum(latitude) AS latitudes, sum(longitude) AS longitudes
    FROM positions JOIN nearest USING (position_id)
    WHERE speed = 0 AND latitude BETWEEN 47 AND 48 AND longitude BETWEEN 18.5 AND 19.5
        AND (squared_distance <= 250000) IS NOT TRUE
    GROUP BY cell HAVING n >= 3
),
links AS (
    SELECT a.cell AS reached, b.cell AS next
    FROM dense a JOIN dense b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
),
paths AS (SELECT cell, cell AS reached FROM dense UNION SELECT cell, next FROM paths JOIN links USING (reached))
SELECT halt[1] AS lat_cell, halt[2] AS lon_cell, count(*) AS cells, sum(n)::BIGINT AS reports,
    sum(latitudes) / sum(n) AS latitude, sum(longitudes) / sum(n) AS longitude
FROM dense JOIN (SELECT cell, min(reached) AS halt FROM paths GROUP BY cell) USING (cell) GROUP BY halt"""
