"""DuckDB SQL for vehicle loads and route performance."""

from tramlake.queries.snapshot_sql import (
    ACTIVITY_METRICS,
    DELAY_METRICS,
    RESOLVED_ROUTE,
    WITH_SNAPSHOT,
)


def _extract_field(path: str, default: str) -> str:
    return f"CASE WHEN json_exists(record, '$.{path}') THEN record->>'$.{path}' ELSE '{default}' END"


FEED_RECORDS = f"""
vehicle_responses AS (
    SELECT DISTINCT poll_id, source_system, timezone('UTC', received_at) AS recorded_at,
        try_cast(payload AS JSON) AS document
    FROM vehicle_polls
),
feed_texts AS (
    SELECT *, {_extract_field("location.lat", "0")} AS lat_text, {_extract_field("location.lon", "0")} AS lon_text,
        {_extract_field("bearing", "0")} AS bearing_text, {_extract_field("speed", "0")} AS speed_text,
        {_extract_field("lastUpdateTime", "0")} AS clock_text
    FROM (
        SELECT poll_id, recorded_at, unnest(records) AS record, unnest(range(len(records)))::INT AS list_index
        FROM (SELECT *, document->'$.data.list[*]' AS records FROM vehicle_responses)
    )
),
feed_records AS (
    SELECT poll_id, list_index,
        {_extract_field("vehicleId", "")} AS vehicle_id,
        {_extract_field("tripId", "")} AS trip_id,
        {_extract_field("routeId", "")} AS route_id,
        try_cast(lat_text AS DECIMAL(9, 6)) AS latitude, try_cast(lon_text AS DECIMAL(9, 6)) AS longitude,
        try_cast(bearing_text AS DECIMAL(5, 2)) AS bearing, try_cast(speed_text AS DECIMAL(5, 2)) AS speed,
        try_cast(clock_text AS BIGINT) AS last_update_time, recorded_at, record::VARCHAR AS raw_data,
        CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(record, '$.location') <> 'OBJECT' THEN 'bad_location'
            WHEN list_count([lat_text, lon_text, bearing_text, speed_text, clock_text])
                > list_count([latitude, longitude, bearing, speed, last_update_time]) THEN 'bad_number'
        END AS reason
    FROM feed_texts
),
poll_usage AS (
    SELECT date_trunc('hour', recorded_at) AS hour_ts, vehicle_id, {RESOLVED_ROUTE} AS route_id
    FROM feed_records WHERE reason IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY vehicle_id IS NULL
        OR row_number() OVER (PARTITION BY vehicle_id, hour_ts ORDER BY recorded_at, poll_id, list_index) = 1
)"""

# raw_data is equal in value to the query's, but spells numbers differently.
STAGED_REPORTS = f"{WITH_SNAPSHOT}, {FEED_RECORDS} SELECT * EXCLUDE reason FROM feed_records WHERE reason IS NULL"

LOAD_VEHICLE_FACTS = f"""{WITH_SNAPSHOT}
SELECT position_id, hour_ts, route_id, stop_id, trip_id, vehicle_id, delay_seconds,
    NULL::DECIMAL(5, 2) AS occupancy_pct, 1 AS events_count
FROM usage JOIN nearest USING (position_id)"""

USAGE_STAR_VIEW = f"""{WITH_SNAPSHOT}
SELECT position_id, vehicle_id, delay_seconds, hour_ts, service_date, hour_of_day,
    dayofweek(hour_ts)::INT AS day_of_week, isodow(hour_ts) > 5 AS is_weekend,
    route_id, route_name, route_type, agency_id, stop_id, stop_name, zone_id
FROM usage JOIN nearest USING (position_id) JOIN routes USING (route_id) LEFT JOIN stops USING (stop_id)"""

MERGE_POLLS_INTO_USAGE = f"""{WITH_SNAPSHOT}, {FEED_RECORDS}
SELECT hour_ts, route_id, count(*) FILTER (NOT added) AS trips_before, count(*) FILTER (added) AS trips_added,
    {ACTIVITY_METRICS}
FROM (
    SELECT hour_ts, vehicle_id, route_id, false AS added FROM usage
    UNION ALL
    SELECT *, true FROM poll_usage ANTI JOIN usage USING (hour_ts, vehicle_id)
)
GROUP BY hour_ts, route_id HAVING trips_added > 0"""

BUILD_TRANSPORT_EVENTS = f"""{WITH_SNAPSHOT}
SELECT position_id, 'position-' || position_id AS event_id, replace(route_id, 'BKK_', '') AS route_id,
    stop_id, trip_id, vehicle_id, delay_seconds, latitude, longitude, recorded_at,
    CASE WHEN last_update_time BETWEEN 1 AND 253402300799 THEN make_timestamp(last_update_time * 1000000) END
        AS source_timestamp,
    TIMESTAMP '2025-01-14 23:30:00' AS loaded_at, 'VEHICLE_FEED' AS source_system
FROM positions JOIN nearest USING (position_id)
WHERE recorded_at IS NOT NULL AND stop_id IS NOT NULL AND replace(route_id, 'BKK_', '') <> ''"""

NEAREST_STOP = (
    f"{WITH_SNAPSHOT} SELECT position_id, stop_id, squared_distance FROM nearest"
)

ROUTE_HOURLY_PERFORMANCE = f"{WITH_SNAPSHOT} SELECT * FROM performance"

REFRESH_ROUTE_KPIS = f"""{WITH_SNAPSHOT}
SELECT service_date, route_id, {ACTIVITY_METRICS}, {DELAY_METRICS}
FROM usage WHERE service_date < DATE '2025-01-14' GROUP BY ALL"""

REFRESH_ACTIVITY_KPIS = f"""{WITH_SNAPSHOT},
finished AS (
    SELECT *, service_date AS kpi_date FROM usage JOIN nearest USING (position_id)
    WHERE service_date < DATE '2025-01-14'
),
figures AS (
    SELECT kpi_date, route_id, NULL::VARCHAR AS stop_id, {ACTIVITY_METRICS}, {DELAY_METRICS} FROM finished GROUP BY ALL
    UNION ALL
    SELECT kpi_date, NULL::VARCHAR, stop_id, {ACTIVITY_METRICS}, {DELAY_METRICS}
    FROM finished WHERE stop_id IS NOT NULL GROUP BY ALL
)
SELECT * REPLACE (metric_value::DECIMAL(18, 4) AS metric_value)
FROM (
    UNPIVOT figures ON COLUMNS(* EXCLUDE (kpi_date, route_id, stop_id))
    INTO NAME metric_name VALUE metric_value
)"""

REFRESH_FLEET_UTILIZATION = f"""{WITH_SNAPSHOT},
tracked AS (
    SELECT *, radians(latitude) AS y FROM routed_positions
    WHERE recorded_at IS NOT NULL AND vehicle_id <> ''
        AND latitude BETWEEN 47 AND 48 AND longitude BETWEEN 18.5 AND 19.5
    QUALIFY position_id = min(position_id) OVER (PARTITION BY vehicle_id, recorded_at)
),
legs AS (
    SELECT recorded_at::DATE AS service_date, route_id, vehicle_id, recorded_at AS began,
        lead(recorded_at) OVER track AS ended,
        2 * 6371 * asin(sqrt(
            sin(radians(lead(latitude) OVER track - latitude) / 2) ** 2
            + cos(y) * cos(lead(y) OVER track) * sin(radians(lead(longitude) OVER track - longitude) / 2) ** 2
        )) AS km
    FROM tracked WINDOW track AS (PARTITION BY vehicle_id ORDER BY recorded_at)
    QUALIFY ended - began <= INTERVAL 30 MINUTE
),
under_way AS (
    SELECT service_date, route_id, instant, count(*) AS running
    FROM (SELECT DISTINCT service_date, route_id, began AS instant FROM legs) JOIN legs USING (service_date, route_id)
    WHERE began <= instant AND instant < ended GROUP BY ALL
)
FROM (
    SELECT service_date, route_id, count(DISTINCT vehicle_id) AS vehicles,
        sum(epoch_us(ended) - epoch_us(began)) / 3600e6 AS vehicle_hours, sum(km) AS vehicle_km
    FROM legs GROUP BY ALL
) JOIN (
    SELECT service_date, route_id, max(running) AS peak_vehicles,
        first(instant ORDER BY running DESC, instant) AS peak_at
    FROM under_way GROUP BY ALL
) USING (service_date, route_id)"""

SCAN_TIME_RANGE = f"""{WITH_SNAPSHOT}
SELECT position_id, vehicle_id, route_id, latitude, longitude, delay_seconds, recorded_at
FROM positions WHERE recorded_at >= '2024-12-23 06:00:00' AND recorded_at < '2025-01-06'"""
