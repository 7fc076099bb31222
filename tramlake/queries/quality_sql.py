"""DuckDB SQL for data quality and retention."""

from tramlake.queries.snapshot_sql import KNOWN_ROUTE_COUNT, WITH_SNAPSHOT
from tramlake.queries.vehicles_sql import FEED_RECORDS
from tramlake.queries.weather_sql import WEATHER_RESPONSES

_WITH_FLAGS = f"""{WITH_SNAPSHOT},
position_flags AS (
    SELECT position_id, vehicle_id, recorded_at,
        (latitude < 47 OR latitude > 48 OR longitude < 18.5 OR longitude > 19.5) IS TRUE AS outside_box,
        (bearing < 0 OR bearing > 360) IS TRUE AS bad_bearing,
        (last_update_time::HUGEINT * 1000000 > epoch_us(recorded_at)) IS TRUE AS future_time,
        latitude + longitude IS NULL AS unlocated
    FROM positions
),
weather_flags AS (
    SELECT observation_id, location_code, recorded_at,
        (abs(temperature_c) > 50) IS TRUE AS bad_temperature,
        (humidity_pct < 0 OR humidity_pct > 100) IS TRUE AS bad_humidity,
        (wind_speed_ms < 0 OR wind_speed_ms > 50) IS TRUE AS bad_wind,
        recorded_at > loaded_at AS future_time, loaded_at - recorded_at > INTERVAL 2 HOUR AS too_old
    FROM observations
)"""

# The quality report without its sample rows.
QUALITY_COUNTS = f"""{_WITH_FLAGS}
SELECT table_name, rule_name, count(*) FILTER (NOT failed) AS passed_count,
    count(*) FILTER (failed) AS failed_count, TIMESTAMP '2025-01-14 23:30:00' AS checked_at
FROM (
    SELECT 'vehicle_positions' AS table_name,
        unnest(['located', 'bounding_box', 'bearing', 'not_future']) AS rule_name,
        unnest([unlocated, outside_box, bad_bearing, future_time]) AS failed
    FROM position_flags
    UNION ALL
    SELECT 'weather_observations', unnest(['temperature', 'humidity', 'wind', 'not_future', 'fresh']),
        unnest([bad_temperature, bad_humidity, bad_wind, future_time, too_old])
    FROM weather_flags
)
GROUP BY table_name, rule_name"""

REJECTED_FEED_RECORDS = f"""{WITH_SNAPSHOT}, {FEED_RECORDS}, {WEATHER_RESPONSES}
SELECT 'vehicle' AS feed, poll_id, list_index, recorded_at AS received_at, reason
FROM feed_records WHERE reason IS NOT NULL
UNION ALL
SELECT 'vehicle', poll_id, -1, recorded_at, 'bad_json'
FROM vehicle_responses WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT 'weather', poll_id, -1, loaded_at, reason FROM parsed_weather WHERE reason IS NOT NULL"""

CHECK_VEHICLE_RANGES = f"""{_WITH_FLAGS}
SELECT * EXCLUDE unlocated FROM position_flags WHERE outside_box OR bad_bearing OR future_time"""

CHECK_WEATHER_READINGS = f"""{_WITH_FLAGS}
SELECT DISTINCT * FROM weather_flags WHERE bad_temperature OR bad_humidity OR bad_wind OR future_time OR too_old"""

CHECK_REFERENCES = f"""{WITH_SNAPSHOT}
SELECT table_name, missing_value, column_name, count(*) AS row_count
FROM (
    SELECT 'vehicle_positions', replace(route_id, 'BKK_', ''), 'route_id' FROM positions
    UNION ALL SELECT 'route_predictions', route_id, 'route_id' FROM route_predictions
    UNION ALL SELECT 'weather_observations', weather_code, 'weather_code' FROM observations
) held(table_name, missing_value, column_name)
ANTI JOIN (
    SELECT route_id, 'route_id' FROM routes UNION ALL SELECT weather_code, 'weather_code' FROM weather_types
) known(missing_value, column_name) USING (missing_value, column_name)
WHERE missing_value IS NOT NULL GROUP BY ALL"""


def _duplicate_keys_sql(name: str, relation: str, *key_exprs: str) -> str:
    not_null_filter = " AND ".join(f"({expr}) IS NOT NULL" for expr in key_exprs)
    return f"""
SELECT '{name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS checked_rows, count(*) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows
FROM (SELECT count(*) AS n FROM {relation} WHERE {not_null_filter} GROUP BY {", ".join(key_exprs)})"""


CHECK_UNIQUE_KEYS = WITH_SNAPSHOT + " UNION ALL ".join(
    [
        _duplicate_keys_sql(
            "vehicle_positions",
            "positions",
            "vehicle_id",
            "date_trunc('hour', recorded_at)",
        ),
        _duplicate_keys_sql(
            "weather_observations", "observations", "location_code", "recorded_at"
        ),
        _duplicate_keys_sql(
            "gtfs_routes_raw", "staged_routes", "loaded_at", "cells->>'route_id'"
        ),
        _duplicate_keys_sql(
            "gtfs_stops_raw", "staged_stops", "loaded_at", "cells->>'stop_id'"
        ),
        _duplicate_keys_sql("weather_types", "weather_types", "weather_code"),
        _duplicate_keys_sql(
            "route_predictions",
            "route_predictions",
            "forecast_date",
            "route_id",
            "hour_of_day",
        ),
    ]
)

CHECK_CONSTRAINTS = """
WITH forecasts AS (
    SELECT *, concat_ws('|', forecast_date, route_id, hour_of_day) AS row_ref FROM route_predictions
)
SELECT 'vehicle_positions' AS table_name, position_id::VARCHAR AS row_ref, 'route_id_not_null' AS constraint_name
FROM vehicle_positions WHERE route_id IS NULL
UNION ALL
SELECT 'vehicle_positions', position_id, 'recorded_at_not_null' FROM vehicle_positions WHERE recorded_at IS NULL
UNION ALL
SELECT 'route_predictions', row_ref, 'predicted_trips_not_null' FROM forecasts WHERE predicted_trips IS NULL
UNION ALL
SELECT 'route_predictions', row_ref, 'hour_range' FROM forecasts WHERE hour_of_day NOT BETWEEN 0 AND 23
UNION ALL
SELECT 'demand_export', line_no, 'day_of_week_range' FROM demand_export
WHERE isfinite(try_cast(day_of_week AS DOUBLE)) AND try_cast(day_of_week AS DOUBLE) NOT BETWEEN 0 AND 6"""

LOAD_COVERAGE = f"""{WITH_SNAPSHOT},
calendar AS (
    SELECT unnest(generate_series(min(recorded_at::DATE), max(recorded_at::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM positions
),
staged AS (SELECT position_id, recorded_at::DATE AS day, latitude + longitude IS NULL AS unlocated FROM positions)
SELECT day AS service_date, count(position_id) AS staged_rows, count(*) FILTER (unlocated) AS unlocated_rows,
    count(*) FILTER (NOT unlocated AND hour_ts IS NULL) AS duplicate_rows, count(hour_ts) AS usage_rows,
    count(*) FILTER (route_id = 'UNKNOWN') AS unknown_route_rows, count(DISTINCT hour_ts) AS hours_covered,
    {KNOWN_ROUTE_COUNT} AS routes_covered, count(DISTINCT vehicle_id) AS vehicles_covered
FROM calendar LEFT JOIN staged USING (day) LEFT JOIN usage USING (position_id) GROUP BY day"""


def _retention_sql(name: str, time_col: str, days: int) -> str:
    return f"""
SELECT '{name}' AS table_name, {days} AS retention_days, count(*) FILTER (expired) AS rows_dropped,
    count(DISTINCT ts::DATE) FILTER (expired) AS days_dropped, count(*) FILTER (NOT expired) AS rows_kept,
    min(ts) FILTER (NOT expired) AS oldest_kept
FROM (SELECT timezone('UTC', {time_col}) AS ts, (ts < DATE '2025-01-14' - {days}) IS TRUE AS expired FROM {name})"""


APPLY_RETENTION = " UNION ALL ".join(
    [
        _retention_sql("vehicle_polls", "received_at", 7),
        _retention_sql("weather_polls", "received_at", 7),
        _retention_sql("vehicle_positions", "recorded_at", 90),
        _retention_sql("weather_observations", "recorded_at", 180),
    ]
)
