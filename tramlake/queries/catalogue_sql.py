"""DuckDB SQL for the route, stop and time dimensions."""

from tramlake.queries.snapshot_sql import WITH_SNAPSHOT, build_catalogue_ctes

LOAD_ROUTE_DIMENSION = f"{WITH_SNAPSHOT} SELECT * FROM routes"

LOAD_STOP_DIMENSION = f"{WITH_SNAPSHOT} SELECT * FROM stops"

# SQL cannot read zip archives, so these two queries read the extracted records from an extra view, ``delivered``.
DELIVERED_RECORDS = """
SELECT archive_id, member, record_no, timezone('UTC', loaded_at) AS loaded_at,
    payload->>if(member = 'routes.txt', 'route_id', 'stop_id') AS entry_id,
    payload->>if(member = 'routes.txt', 'route_long_name', 'stop_name') AS entry_name,
    len([cell FOR cell IN (payload->>'$.*') IF cell <> ''])::INT AS filled_cells, payload
FROM delivered"""

_SELECT_DELIVERED = """
SELECT [1, epoch_us(loaded_at), archive_id], lpad(record_no::VARCHAR, 19, '0'), loaded_at, payload::JSON
FROM delivered"""

CATALOGUE_CHANGES = f"""{WITH_SNAPSHOT},
all_route_rows AS (FROM staged_routes UNION ALL {_SELECT_DELIVERED} WHERE member = 'routes.txt'),
all_stop_rows AS (FROM staged_stops UNION ALL {_SELECT_DELIVERED} WHERE member = 'stops.txt'),
{build_catalogue_ctes("all_route_rows", "all_stop_rows", prefix="final_")},
entries AS (
    SELECT 'route' AS dimension, route_id AS entry_id, route_name AS entry_name, agency_id, route_type,
        route_id IN (SELECT route_id FROM routes) AS existed,
        route_id IN (SELECT route_id FROM (FROM routes INTERSECT FROM final_routes)) AS same
    FROM final_routes
    UNION ALL BY NAME
    SELECT 'stop' AS dimension, stop_id AS entry_id, stop_name AS entry_name, latitude, longitude, zone_id,
        stop_id IN (SELECT stop_id FROM stops) AS existed,
        stop_id IN (SELECT stop_id FROM (FROM stops INTERSECT FROM final_stops)) AS same
    FROM final_stops
)
SELECT * EXCLUDE (existed, same),
    CASE WHEN same THEN 'unchanged' WHEN existed THEN 'updated' ELSE 'inserted' END AS outcome
FROM entries"""

EXTEND_TIME_DIMENSION = f"""{WITH_SNAPSHOT}
SELECT hour_ts, hour_ts::DATE AS calendar_date, hour(hour_ts)::SMALLINT AS hour_of_day,
    dayofweek(hour_ts)::SMALLINT AS day_of_week, week(hour_ts)::SMALLINT AS iso_week,
    month(hour_ts)::SMALLINT AS calendar_month, year(hour_ts)::SMALLINT AS calendar_year,
    isodow(hour_ts) > 5 AS is_weekend, false AS is_holiday
FROM (
    SELECT date_trunc('hour', recorded_at) AS hour_ts FROM positions WHERE recorded_at IS NOT NULL
    UNION
    FROM generate_series(TIMESTAMP '2025-01-07 23:00:00', TIMESTAMP '2025-01-16 23:00:00', INTERVAL 1 HOUR)
)"""
