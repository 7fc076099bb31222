"""DuckDB SQL for training data, forecasts and forecast accuracy."""

from tramlake.queries.snapshot_sql import MEASURES, TRANSPORT_MODE, WITH_SNAPSHOT

_DEFAULTED_WEATHER = """
coalesce(temperature_c, 10) AS temperature_c, coalesce(humidity_pct, 70) AS humidity_pct,
coalesce(wind_speed_ms, 5) AS wind_speed_ms, coalesce(precipitation_mm, 0) AS precipitation_mm"""
_ERRORS = "count(*) AS pairs, avg(abs(error_trips)) AS mae, sqrt(avg(error_trips ** 2)) AS rmse"

_WITH_HISTORY = f"""{WITH_SNAPSHOT},
codes AS (
    SELECT route_id, (row_number() OVER (ORDER BY route_id) - 1)::INT AS route_code
    FROM usage WHERE route_id <> 'UNKNOWN' GROUP BY route_id
),
demand AS (
    SELECT route_id, hour(hour_ts)::INT AS hour_of_day, 3 AS day_of_week,
        avg(unique_vehicles) AS avg_unique_vehicles, avg(avg_delay_seconds) AS avg_delay_seconds,
        count(*) AS sample_count
    FROM performance WHERE dayname(hour_ts) = 'Wednesday' AND hour_ts >= '2024-12-18' AND hour_ts < '2025-01-15'
    GROUP BY route_id, hour_of_day
),
last_week AS (
    SELECT hour(hour_ts)::INT AS hour_of_day, count(*) AS readings, avg(COLUMNS({list(MEASURES)}))
    FROM readings WHERE hour_ts::DATE BETWEEN '2025-01-08' AND '2025-01-14' GROUP BY hour_of_day
),
compared AS (
    SELECT *, predicted_trips - actual_trips AS error_trips
    FROM route_predictions LEFT JOIN (
        SELECT service_date AS forecast_date, route_id, hour_of_day, count(*) AS actual_trips
        FROM usage GROUP BY ALL
    ) USING (forecast_date, route_id, hour_of_day)
),
pairs AS (
    SELECT * REPLACE (coalesce(model_version, 'unknown') AS model_version)
    FROM compared WHERE error_trips IS NOT NULL
)"""


def _number_or_zero(text: str) -> str:
    return (
        f"CASE WHEN isfinite(try_cast({text} AS DOUBLE)) THEN {text}::DOUBLE ELSE 0 END"
    )


_CLEAN_FEATURES = ", ".join(
    f"{_number_or_zero(name)} AS {name}"
    for name in ("unique_vehicles", *MEASURES, "day_of_week", "is_holiday")
)
CLEAN_DEMAND_EXPORT = f"""
SELECT line_no, {_CLEAN_FEATURES}, {_number_or_zero("replace(total_trips, ',', '')")} AS total_trips
FROM demand_export"""

BUILD_TRAINING_SET = f"""{_WITH_HISTORY}
SELECT hour_ts, route_id, route_code, hour(hour_ts)::INT AS hour_of_day, dayofweek(hour_ts)::INT AS day_of_week,
    (isodow(hour_ts) > 5)::INT AS is_weekend, 0 AS is_holiday, month(hour_ts)::INT AS calendar_month,
    coalesce(COLUMNS({["unique_vehicles", "avg_delay_seconds", *MEASURES]}), 0)::DOUBLE, total_trips
FROM performance JOIN codes USING (route_id) LEFT JOIN hourly_weather USING (hour_ts)"""

ENCODE_ROUTES = f"""{_WITH_HISTORY}
SELECT route_id, coalesce(route_code, -1) AS route_code
FROM routes LEFT JOIN codes USING (route_id) WHERE route_id <> 'UNKNOWN'"""

DEMAND_PROFILE = f"{_WITH_HISTORY} SELECT * FROM demand"

WEATHER_PROFILE = (
    f"{_WITH_HISTORY} SELECT hour_of_day, readings, {_DEFAULTED_WEATHER} FROM last_week"
)

FORECAST_FEATURES = f"""{_WITH_HISTORY}
SELECT route_id, hour_of_day, DATE '2025-01-15' AS forecast_date,
    row_number() OVER (ORDER BY hour_of_day, route_id) AS row_no,
    day_of_week, 0 AS is_weekend, 0 AS is_holiday, 1 AS calendar_month,
    coalesce(avg_unique_vehicles, 5) AS unique_vehicles, coalesce(avg_delay_seconds, 0) AS avg_delay_seconds,
    {_DEFAULTED_WEATHER}
FROM demand LEFT JOIN last_week USING (hour_of_day) WHERE route_id <> 'UNKNOWN'"""

UPSERT_PROFILE_FORECAST = f"""{_WITH_HISTORY},
incoming AS (
    SELECT DATE '2025-01-15' AS forecast_date, route_id, hour_of_day,
        round_even(avg_unique_vehicles, 0)::INT AS predicted_trips, 'profile_v1' AS model_version
    FROM demand WHERE route_id <> 'UNKNOWN'
)
FROM incoming
UNION ALL
FROM route_predictions ANTI JOIN incoming USING (forecast_date, route_id, hour_of_day)"""

PREDICTED_VS_ACTUAL = f"{_WITH_HISTORY} SELECT * FROM compared"

ACCURACY_BY_ROUTE_TYPE = f"""{_WITH_HISTORY}
SELECT {TRANSPORT_MODE} AS transport_mode, {_ERRORS}
FROM pairs JOIN routes USING (route_id) GROUP BY transport_mode"""

ACCURACY_TREND = f"""{_WITH_HISTORY}
SELECT forecast_date, model_version, {_ERRORS}, avg(error_trips) AS bias FROM pairs GROUP BY ALL"""

FORECAST_R2 = f"""{_WITH_HISTORY}
SELECT model_version, count(*) AS pairs, sum(error_trips ** 2) AS sse, sum((actual_trips - mean) ** 2) AS sst,
    1 - sse / nullif(sst, 0) AS r2
FROM (SELECT *, avg(actual_trips) OVER (PARTITION BY model_version) AS mean FROM pairs)
GROUP BY model_version"""

ROUTE_FORECAST_TOTALS = f"""{WITH_SNAPSHOT}
SELECT forecast_date, route_id, route_name, sum(predicted_trips)::BIGINT AS predicted_trips,
    count(*) AS hours_forecast,
    row_number() OVER (PARTITION BY forecast_date ORDER BY sum(predicted_trips) DESC, route_id)::INT
        AS route_rank
FROM route_predictions LEFT JOIN routes USING (route_id) WHERE predicted_trips IS NOT NULL
GROUP BY forecast_date, route_id, route_name"""

# Expected backtest rows, excluding the model's predictions.
BACKTEST_EXAMPLES = f"""{WITH_SNAPSHOT}
SELECT this.hour_ts, this.route_id, this.total_trips AS actual_trips,
    avg(past.unique_vehicles) AS profile_vehicles
FROM performance this JOIN performance past ON this.route_id = past.route_id
    AND date_diff('hour', past.hour_ts, this.hour_ts) IN (168, 336, 504, 672)
WHERE this.hour_ts >= '2025-01-08' AND this.route_id <> 'UNKNOWN' GROUP BY ALL"""
