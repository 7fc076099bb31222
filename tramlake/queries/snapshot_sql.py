"""DuckDB SQL for the base datasets shared by most reports.

The SQL prioritizes readability over performance: nearest stops, for example, are found by brute force. It expects
each input table as a view of the same name, and returns timezone-naive UTC timestamps.
"""

MEASURES = ("temperature_c", "humidity_pct", "wind_speed_ms", "precipitation_mm")
MEASURE_LIST = ", ".join(MEASURES)
WEATHER_MEANS = ", ".join(f"avg({name}) AS {name}" for name in MEASURES)

ACTIVITY_METRICS = (
    "count(*) AS total_trips, count(DISTINCT vehicle_id) AS unique_vehicles"
)
KNOWN_ROUTE_COUNT = "count(DISTINCT nullif(route_id, 'UNKNOWN'))"
DELAY_METRICS = "round(avg(delay_seconds))::INT AS avg_delay_seconds, sum(delay_seconds)::BIGINT AS total_delay_seconds"
TRANSPORT_MODE = """
CASE route_type WHEN '0' THEN 'tram' WHEN '1' THEN 'metro' WHEN '3' THEN 'bus' WHEN '11' THEN 'trolleybus'
    ELSE 'other' END"""
RESOLVED_ROUTE = """
CASE WHEN replace(route_id, 'BKK_', '') IN (SELECT route_id FROM routes) THEN replace(route_id, 'BKK_', '')
    ELSE 'UNKNOWN' END"""


def parse_iso_timestamp(text: str) -> str:
    """Build a SQL expression that parses an ISO 8601 string to a UTC timestamp, or null if it is invalid."""
    with_offset = f"if(regexp_matches({text}, 'T.*[Z+-]'), replace({text}, 'Z', '+00'), {text} || '+00')"
    parsed_ts = (
        f"try_strptime({with_offset}, ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z'])"
    )
    # Validate the date first because strptime would roll 30 February over into March.
    return f"CASE WHEN try_cast(left({text}, 10) AS DATE) IS NOT NULL THEN timezone('UTC', {parsed_ts}) END"


def build_catalogue_ctes(
    route_relation: str, stop_relation: str, prefix: str = ""
) -> str:
    """Build route and stop dimension CTEs from relations with columns ``(load, place, loaded_at, cells)``."""
    return f"""
{prefix}route_loads AS (
    SELECT cells->>'route_id' AS route_id, * FROM {route_relation} WHERE route_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY route_id, load ORDER BY place DESC) = 1
),
{prefix}routes AS (
    SELECT route_id,
        coalesce(newest->>'route_long_name', newest->>'route_short_name') AS route_name,
        oldest->>'agency_id' AS agency_id,
        try_cast(regexp_extract(newest->>'route_type', '^ *([+-]?[0-9]+) *$', 1) AS INT)::VARCHAR AS route_type,
        valid_from, NULL::DATE AS valid_to
    FROM (
        SELECT route_id, first(cells ORDER BY load) AS oldest, last(cells ORDER BY load) AS newest,
            timezone('UTC', first(loaded_at ORDER BY load))::DATE AS valid_from
        FROM {prefix}route_loads GROUP BY route_id
    )
    UNION ALL BY NAME
    SELECT 'UNKNOWN' AS route_id WHERE 'UNKNOWN' NOT IN (SELECT route_id FROM {prefix}route_loads)
),
{prefix}stops AS (
    SELECT cells->>'stop_id' AS stop_id, cells->>'stop_name' AS stop_name,
        try_cast(cells->>'stop_lat' AS DECIMAL(9, 6)) AS latitude,
        try_cast(cells->>'stop_lon' AS DECIMAL(9, 6)) AS longitude,
        cells->>'zone_id' AS zone_id
    FROM {stop_relation}
    WHERE stop_id IS NOT NULL AND coalesce(cells->>'location_type', '') IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY load DESC, place DESC) = 1
)"""


_STAGED_COLUMNS = "[0, epoch_us(loaded_at)] AS load, staged_id AS place, loaded_at, try_cast(payload AS JSON) AS cells"

WITH_SNAPSHOT = f"""
WITH RECURSIVE
staged_routes AS (SELECT {_STAGED_COLUMNS} FROM gtfs_routes_raw),
staged_stops AS (SELECT {_STAGED_COLUMNS} FROM gtfs_stops_raw),
{build_catalogue_ctes("staged_routes", "staged_stops")},
positions AS (SELECT * REPLACE (timezone('UTC', recorded_at) AS recorded_at) FROM vehicle_positions),
routed_positions AS (SELECT * REPLACE ({RESOLVED_ROUTE} AS route_id), route_id AS feed_route_id FROM positions),
usable AS (
    SELECT *, date_trunc('hour', recorded_at) AS hour_ts, recorded_at::DATE AS service_date,
        hour(recorded_at)::INT AS hour_of_day
    FROM routed_positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND recorded_at IS NOT NULL
),
usage AS (
    SELECT * FROM usable
    QUALIFY vehicle_id IS NULL
        OR row_number() OVER (PARTITION BY vehicle_id, hour_ts ORDER BY recorded_at, position_id) = 1
),
performance AS (SELECT hour_ts, route_id, {ACTIVITY_METRICS}, {DELAY_METRICS} FROM usage GROUP BY ALL),
sites AS (
    SELECT stop_id, (latitude * 1000000)::BIGINT AS y, (longitude * 1000000)::BIGINT AS x
    FROM stops WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
nearest AS (
    SELECT position_id, unnest(min(struct_pack(
        squared_distance := (p.y - s.y) * (p.y - s.y) + (p.x - s.x) * (p.x - s.x), stop_id := stop_id
    )))
    FROM (
        SELECT position_id, (latitude * 1000000)::BIGINT AS y, (longitude * 1000000)::BIGINT AS x
        FROM positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ) p LEFT JOIN sites s ON true
    GROUP BY position_id
),
observations AS (
    SELECT * REPLACE (timezone('UTC', recorded_at) AS recorded_at, timezone('UTC', loaded_at) AS loaded_at)
    FROM weather_observations
),
readings AS (
    SELECT *, date_trunc('hour', recorded_at) AS hour_ts, coalesce(description, 'Unknown') AS weather_condition
    FROM observations LEFT JOIN weather_types USING (weather_code)
    QUALIFY row_number() OVER (
        PARTITION BY location_code, hour_ts ORDER BY recorded_at DESC, loaded_at DESC, observation_id DESC
    ) = 1
),
hourly_weather AS (SELECT hour_ts, {WEATHER_MEANS} FROM readings GROUP BY hour_ts)"""
