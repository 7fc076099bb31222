"""DuckDB SQL for the weather ingestion and dashboard queries."""

from tramlake.queries.snapshot_sql import (
    MEASURE_LIST,
    WITH_SNAPSHOT,
    parse_iso_timestamp,
)

_TYPED_MEASURES = """
try_cast(texts[1] AS DECIMAL(5, 2)) AS temperature_c, try_cast(texts[2] AS DECIMAL(5, 2)) AS humidity_pct,
try_cast(texts[3] AS DECIMAL(6, 2)) AS wind_speed_ms, try_cast(texts[4] AS DECIMAL(6, 2)) AS precipitation_mm"""


def _extract_hourly_value(field: str, place: str) -> str:
    return f"(document->>('$.hourly.{field}[' || {place} || ']'))"


def _extract_current_nonzero(field: str) -> str:
    value_expr = f"(document->>'$.current_weather.{field}')"
    return f"CASE WHEN try_cast({value_expr} AS DOUBLE) IS DISTINCT FROM 0 THEN {value_expr} END"


def _select_latest_per_hour(observations: str) -> str:
    return f"""(
    SELECT *, date_trunc('hour', recorded_at) AS hour_ts
    FROM ({observations}) LEFT JOIN weather_types USING (weather_code)
    QUALIFY row_number() OVER (
        PARTITION BY location_code, hour_ts ORDER BY recorded_at DESC, loaded_at DESC, observation_id DESC
    ) = 1
)"""


WEATHER_RESPONSES = f"""
weather_documents AS (
    SELECT DISTINCT poll_id, location_code, timezone('UTC', received_at) AS loaded_at,
        try_cast(payload AS JSON) AS document
    FROM weather_polls
),
weather_responses AS (
    SELECT *, CASE WHEN stated IS NULL THEN loaded_at ELSE {parse_iso_timestamp("stated")} END AS recorded_at
    FROM (
        SELECT *, coalesce(
            nullif(document->>'$.current_weather.time', ''), nullif(document->>'$.hourly.time[0]', '')
        ) AS stated
        FROM weather_documents
    )
),
parsed_weather AS (
    SELECT poll_id, location_code, recorded_at, loaded_at, {_TYPED_MEASURES},
        document->>'$.current_weather.weathercode' AS weather_code,
        CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN recorded_at IS NULL THEN 'bad_time'
            WHEN list_count(texts) > list_count([{MEASURE_LIST}]) THEN 'bad_number'
        END AS reason
    FROM (
        SELECT *, [
            coalesce({_extract_current_nonzero("temperature")}, {_extract_hourly_value("temperature_2m", "0")}),
            {_extract_hourly_value("relative_humidity_2m", "0")},
            coalesce({_extract_current_nonzero("windspeed")}, {_extract_hourly_value("wind_speed_10m", "0")}),
            {_extract_hourly_value("precipitation", "0")}
        ] AS texts
        FROM weather_responses
    )
),
accepted_weather AS (SELECT * EXCLUDE reason FROM parsed_weather WHERE reason IS NULL)"""

_WITH_RESPONSES = f"{WITH_SNAPSHOT}, {WEATHER_RESPONSES}"
_POLLED = "SELECT *, poll_id AS observation_id FROM accepted_weather"

PARSE_WEATHER_POLLS = f"{_WITH_RESPONSES} SELECT * FROM accepted_weather"

PARSE_WEATHER_MATCHING_HOUR = f"""{_WITH_RESPONSES},
indexed AS (
    SELECT *, coalesce(list_position(
        [date_trunc('hour', {parse_iso_timestamp("t")}) FOR t IN (document->>'$.hourly.time[*]')],
        date_trunc('hour', recorded_at)
    ) - 1, 0)::INT AS hourly_index
    FROM weather_responses WHERE json_type(document) = 'OBJECT' AND recorded_at IS NOT NULL
),
chosen AS (
    SELECT *, [
        coalesce(document->>'$.current_weather.temperature', {_extract_hourly_value("temperature_2m", "hourly_index")}),
        {_extract_hourly_value("relative_humidity_2m", "hourly_index")},
        coalesce(document->>'$.current_weather.windspeed', {_extract_hourly_value("wind_speed_10m", "hourly_index")}),
        {_extract_hourly_value("precipitation", "hourly_index")}
    ] AS texts, (try_cast(texts[3] AS DECIMAL(18, 8)) * 100000000::HUGEINT)::HUGEINT AS scaled_kmh
    FROM indexed
),
typed AS (
    SELECT * REPLACE (
        try_cast(sign(scaled_kmh) * ((abs(scaled_kmh) + 1800000) // 3600000) * 0.01 AS DECIMAL(6, 2))
        AS wind_speed_ms
    )
    FROM (SELECT *, {_TYPED_MEASURES} FROM chosen)
)
SELECT poll_id, location_code, recorded_at, hourly_index, {MEASURE_LIST}
FROM typed WHERE list_count(texts) = list_count([{MEASURE_LIST}])"""

LATEST_WEATHER_PAYLOADS = """
SELECT poll_id, row_number() OVER (ORDER BY received_at DESC, poll_id)::INT AS batch_rank, location_code,
    received_at, payload
FROM (SELECT DISTINCT * REPLACE (timezone('UTC', received_at) AS received_at) FROM weather_polls)
WHERE received_at > '2025-01-12 23:30:00' QUALIFY batch_rank <= 200"""

LATEST_HOURLY_FORECAST = f"""{_WITH_RESPONSES},
entries AS (
    SELECT *, {parse_iso_timestamp("time_text")} AS forecast_ts, [
        {_extract_hourly_value("temperature_2m", "place")}, {_extract_hourly_value("relative_humidity_2m", "place")},
        {_extract_hourly_value("wind_speed_10m", "place")}, {_extract_hourly_value("precipitation", "place")}
    ] AS texts
    FROM (
        SELECT * EXCLUDE times, unnest(times) AS time_text, unnest(range(len(times))) AS place
        FROM (SELECT *, document->>'$.hourly.time[*]' AS times FROM weather_documents)
    )
)
SELECT location_code, forecast_ts, issued_at, {_TYPED_MEASURES}, versions
FROM (
    SELECT location_code, forecast_ts, max(loaded_at) AS issued_at, count(DISTINCT poll_id) AS versions,
        last(texts ORDER BY loaded_at, poll_id, place) AS texts
    FROM entries WHERE forecast_ts > loaded_at GROUP BY ALL
)"""

LOAD_WEATHER_FACTS = f"""{_WITH_RESPONSES}
SELECT location_code, hour_ts, observation_id, {MEASURE_LIST}, weather_code, description, severity
FROM {_select_latest_per_hour(f"FROM observations UNION ALL BY NAME {_POLLED}")}"""

TIMELY_POLLED_FACTS = f"""{_WITH_RESPONSES}
SELECT location_code, hour_ts, poll_id, {MEASURE_LIST}, weather_code, description
FROM {_select_latest_per_hour(f"{_POLLED} WHERE recorded_at > loaded_at - INTERVAL 48 HOUR")}"""

REFRESH_WEATHER_KPIS = f"""{WITH_SNAPSHOT},
known AS (
    SELECT *, recorded_at::DATE AS kpi_date,
        CASE WHEN kpi_date < '2025-01-07' THEN TIMESTAMP '2025-01-10 02:00:00' ELSE '2025-01-14 02:00:00' END
            AS computed_at
    FROM observations WHERE loaded_at <= computed_at
    QUALIFY row_number() OVER (
        PARTITION BY location_code, date_trunc('hour', recorded_at)
        ORDER BY recorded_at DESC, loaded_at DESC, observation_id DESC
    ) = 1
),
sums AS (
    SELECT kpi_date, location_code, metric_name, computed_at, (sum(value) * 10000)::BIGINT AS total,
        CASE WHEN metric_name = 'total_precip_day' THEN 1 ELSE count(*) END AS divisor
    FROM (
        UNPIVOT known
        ON temperature_c AS avg_temp_day, precipitation_mm AS total_precip_day, wind_speed_ms AS wind_speed_avg_day
        INTO NAME metric_name VALUE value
    )
    GROUP BY kpi_date, location_code, metric_name, computed_at
)
SELECT kpi_date, location_code, metric_name,
    (sign(total) * ((2 * abs(total) + divisor) // (2 * divisor)) * 0.0001)::DECIMAL(18, 4) AS metric_value,
    computed_at
FROM sums"""

CURRENT_CONDITIONS = f"""{WITH_SNAPSHOT}
SELECT location_code, recorded_at, temperature_c, humidity_pct, wind_speed_ms, description
FROM observations LEFT JOIN weather_types USING (weather_code) WHERE recorded_at <= '2025-01-14 23:30:00'
QUALIFY row_number() OVER (
    PARTITION BY location_code ORDER BY recorded_at DESC, loaded_at DESC, observation_id DESC
) = 1"""

WEATHER_TRENDS = f"""{WITH_SNAPSHOT}
SELECT grain, date_trunc(unit, hour_ts)::DATE AS period_start, location_code, count(*) AS readings,
    avg(temperature_c) AS avg_temperature_c, avg(humidity_pct) AS avg_humidity_pct
FROM readings, (VALUES ('daily', 'day'), ('weekly', 'week')) grains(grain, unit) GROUP BY ALL"""

WEATHER_DISTRIBUTION = f"""{WITH_SNAPSHOT}
SELECT weather_condition, count(*) AS readings, count(*) / (SELECT count(*) FROM readings) AS share
FROM readings GROUP BY weather_condition"""

WIND_BY_HOUR = f"""{WITH_SNAPSHOT}
SELECT hour(hour_ts)::INT AS hour_of_day, count(*) AS readings, min(wind_speed_ms) AS min_wind_ms,
    avg(wind_speed_ms) AS avg_wind_ms, max(wind_speed_ms) AS max_wind_ms
FROM readings WHERE wind_speed_ms IS NOT NULL GROUP BY ALL"""

HUMIDITY_VS_TEMPERATURE = f"""{WITH_SNAPSHOT}
SELECT hour_ts, count(*) AS readings, avg(temperature_c) AS temperature_c, avg(humidity_pct) AS humidity_pct
FROM readings WHERE temperature_c IS NOT NULL AND humidity_pct IS NOT NULL GROUP BY hour_ts"""
