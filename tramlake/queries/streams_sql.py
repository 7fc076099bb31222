"""DuckDB SQL for the expected output of each stream after all input has been processed."""

from tramlake.queries.snapshot_sql import (
    ACTIVITY_METRICS,
    KNOWN_ROUTE_COUNT,
    MEASURE_LIST,
    WITH_SNAPSHOT,
)
from tramlake.queries.vehicles_sql import FEED_RECORDS
from tramlake.queries.weather_sql import TIMELY_POLLED_FACTS, WEATHER_RESPONSES

STREAM_VEHICLE_POLLS = f"""{WITH_SNAPSHOT}, {FEED_RECORDS}
SELECT hour_ts, route_id, {ACTIVITY_METRICS} FROM poll_usage GROUP BY ALL"""

STREAM_TRANSPORT_EVENTS = f"""{WITH_SNAPSHOT}, {FEED_RECORDS}
SELECT poll_id, list_index, 'poll-' || poll_id || '-' || list_index AS event_id,
    replace(route_id, 'BKK_', '') AS route_id,
    (
        SELECT min(struct_pack(distance := north * north + east * east, stop_id := stop_id)).stop_id
        FROM (
            SELECT stop_id, y - (latitude * 1000000)::BIGINT AS north, x - (longitude * 1000000)::BIGINT AS east
            FROM sites
        )
    ) AS stop_id,
    trip_id, vehicle_id, latitude, longitude, bearing, (speed * 3.6)::DOUBLE AS speed_kmh, recorded_at,
    CASE WHEN last_update_time BETWEEN 1 AND 253402300799 THEN make_timestamp(last_update_time * 1000000) END
        AS source_timestamp,
    source_system
FROM feed_records JOIN vehicle_responses USING (poll_id, recorded_at)
WHERE reason IS NULL AND latitude + longitude IS NOT NULL AND replace(route_id, 'BKK_', '') <> ''
    AND EXISTS (FROM sites)"""

STREAM_QUALITY_GATE = f"""{WITH_SNAPSHOT}, {FEED_RECORDS}, {WEATHER_RESPONSES},
judged_reports AS (
    SELECT *, [
        latitude + longitude IS NULL,
        (latitude < 47 OR latitude > 48 OR longitude < 18.5 OR longitude > 19.5) IS TRUE,
        (bearing < 0 OR bearing > 360) IS TRUE,
        (last_update_time::HUGEINT * 1000000 > epoch_us(recorded_at)) IS TRUE
    ] AS faults, list_contains(faults, true) AS faulty
    FROM feed_records WHERE reason IS NULL
),
judged_weather AS (
    SELECT *, [
        (abs(temperature_c) > 50) IS TRUE, (humidity_pct < 0 OR humidity_pct > 100) IS TRUE,
        (wind_speed_ms < 0 OR wind_speed_ms > 50) IS TRUE, recorded_at > loaded_at,
        loaded_at - recorded_at > INTERVAL 2 HOUR
    ] AS faults, list_contains(faults, true) AS faulty
    FROM accepted_weather
),
judged AS (
    SELECT 'vehicle' AS feed, date_trunc('hour', recorded_at) AS hour_ts,
        ['located', 'bounding_box', 'bearing', 'not_future', 'admitted'] AS rules, faults, faulty,
        vehicle_id IS NULL OR row_number() OVER (
            PARTITION BY faulty, vehicle_id, hour_ts ORDER BY recorded_at, poll_id, list_index
        ) = 1 AS wins
    FROM judged_reports
    UNION ALL
    SELECT 'weather', date_trunc('hour', loaded_at),
        ['temperature', 'humidity', 'wind', 'not_future', 'fresh', 'admitted'], faults, faulty,
        row_number() OVER (
            PARTITION BY faulty, location_code, date_trunc('hour', recorded_at)
            ORDER BY recorded_at DESC, loaded_at DESC, poll_id DESC
        ) = 1
    FROM judged_weather
)
SELECT feed, hour_ts, rule_name, count(*) FILTER (NOT failed) AS passed_count, count(*) FILTER (failed) AS failed_count,
    CASE WHEN rule_name = 'admitted' THEN count(*) FILTER (wins AND NOT failed) END AS fact_rows
FROM (SELECT *, unnest(rules) AS rule_name, unnest(list_append(faults, faulty)) AS failed FROM judged)
GROUP BY feed, hour_ts, rule_name"""

STREAM_WEATHER_POLLS = TIMELY_POLLED_FACTS

STREAM_FIRST_PER_HOUR = f"""{WITH_SNAPSHOT}
SELECT position_id, vehicle_id, hour_ts, recorded_at, feed_route_id AS route_id FROM usage"""

STREAM_ROUTE_HOURLY = f"""{WITH_SNAPSHOT}
SELECT hour_ts, route_id, {ACTIVITY_METRICS}
FROM (
    FROM usable
    QUALIFY vehicle_id IS NULL OR position_id = min(position_id) OVER (PARTITION BY vehicle_id, hour_ts)
)
GROUP BY ALL"""

STREAM_DROP_LATE_WEATHER = f"""{WITH_SNAPSHOT}
SELECT location_code, recorded_at, observation_id, loaded_at, {MEASURE_LIST}
FROM observations WHERE loaded_at BETWEEN recorded_at AND recorded_at + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY location_code, recorded_at ORDER BY loaded_at, observation_id) = 1"""

STREAM_ACTIVE_FLEET = f"""{WITH_SNAPSHOT}
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT vehicle_id) AS active_vehicles, {KNOWN_ROUTE_COUNT} AS active_routes
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, recorded_at) - to_minutes(unnest(range(0, 60, 10))) AS window_start
    FROM usable
)
GROUP BY window_start"""

STREAM_USAGE_WITH_WEATHER = f"""{WITH_SNAPSHOT}
SELECT hour_ts, route_id, total_trips, temperature_c, precipitation_mm
FROM performance LEFT JOIN hourly_weather USING (hour_ts)"""

STREAM_VEHICLE_SESSIONS = f"""{WITH_SNAPSHOT},
silences AS (
    SELECT *, recorded_at - lag(recorded_at) OVER (PARTITION BY vehicle_id ORDER BY recorded_at) AS silence
    FROM positions WHERE vehicle_id <> '' AND recorded_at IS NOT NULL
)
SELECT vehicle_id, min(recorded_at) AS session_start, max(recorded_at) AS session_end, count(*) AS reports
FROM (
    SELECT *,
        count(*) FILTER (silence > INTERVAL 30 MINUTE) OVER (PARTITION BY vehicle_id ORDER BY recorded_at)
            AS session
    FROM silences
)
GROUP BY vehicle_id, session"""
