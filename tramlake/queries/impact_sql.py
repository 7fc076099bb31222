"""DuckDB SQL for the impact of weather on transport usage."""

from tramlake.queries.snapshot_sql import (
    ACTIVITY_METRICS,
    MEASURES,
    MEASURE_LIST,
    WEATHER_MEANS,
    WITH_SNAPSHOT,
)

_MEASURE_PAIRS = f"unnest({list(MEASURES)}) AS metric_x, unnest([{MEASURE_LIST}]) AS x"
_CORRELATION = (
    "CASE WHEN isfinite(corr(x, y)) THEN round(corr(x, y), 4)::DECIMAL(6, 4) END"
)

_WITH_ALIGNED = f"""{WITH_SNAPSHOT},
grains(grain, unit) AS (VALUES ('hourly', 'hour'), ('daily', 'day')),
aligned AS (
    FROM (SELECT grain, date_trunc(unit, hour_ts) AS period_start, {ACTIVITY_METRICS} FROM usage, grains GROUP BY ALL)
    JOIN (
        SELECT grain, date_trunc(unit, hour_ts) AS period_start, count(*) AS readings, {WEATHER_MEANS}
        FROM readings, grains GROUP BY ALL
    ) USING (grain, period_start)
)"""

ALIGN_USAGE_WEATHER = f"{_WITH_ALIGNED} SELECT * FROM aligned"

USAGE_VS_TEMPERATURE = f"""{WITH_SNAPSHOT}
SELECT hour_ts, unique_vehicles, temperature_c
FROM (SELECT hour_ts, {ACTIVITY_METRICS} FROM usage GROUP BY hour_ts) FULL JOIN hourly_weather USING (hour_ts)"""

RAIN_IMPACT = f"""{_WITH_ALIGNED}
SELECT precipitation_mm > 0 AS is_wet, count(*) AS hour_count, avg(total_trips) AS avg_trips,
    avg(unique_vehicles) AS avg_vehicles
FROM aligned WHERE grain = 'hourly' AND precipitation_mm IS NOT NULL GROUP BY is_wet"""

WEATHER_IMPACT_BY_ROUTE = f"""{WITH_SNAPSHOT}
SELECT route_id, weather_condition, count(DISTINCT hour_ts) AS active_hours, count(*) AS total_trips,
    total_trips / active_hours AS avg_hourly_trips, avg(delay_seconds) AS avg_delay_seconds
FROM usage JOIN (
    SELECT hour_ts, weather_condition FROM readings GROUP BY hour_ts, weather_condition
    QUALIFY row_number() OVER (PARTITION BY hour_ts ORDER BY count(*) DESC, weather_condition) = 1
) USING (hour_ts)
GROUP BY route_id, weather_condition"""

# The two correlation reports without their p-values.
NETWORK_PEARSON = f"""{_WITH_ALIGNED}
SELECT grain, metric_x, metric_y, count(x) AS pairs, {_CORRELATION} AS pearson_r
FROM (
    UNPIVOT (SELECT *, {_MEASURE_PAIRS} FROM aligned) ON total_trips, unique_vehicles INTO NAME metric_y VALUE y
)
GROUP BY grain, metric_x, metric_y"""

ROUTE_PEARSON = f"""{_WITH_ALIGNED}
SELECT grain, route_id, metric_x, count(x) AS pairs, {_CORRELATION} AS pearson_r
FROM (
    SELECT grain, date_trunc(unit, hour_ts) AS period_start, route_id, count(*) AS y
    FROM usage, grains WHERE route_id <> 'UNKNOWN' GROUP BY ALL
) JOIN (SELECT *, {_MEASURE_PAIRS} FROM aligned) USING (grain, period_start)
GROUP BY grain, route_id, metric_x HAVING pairs > 0"""

WEATHER_RANK_CORRELATION = f"""{_WITH_ALIGNED},
pairs AS (
    SELECT grain, metric_x, round(x::DECIMAL(18, 10), 2) AS measure, total_trips
    FROM (SELECT *, {_MEASURE_PAIRS} FROM aligned)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY grain, metric_x ORDER BY measure) AS x_place,
        row_number() OVER (PARTITION BY grain, metric_x ORDER BY total_trips) AS y_place
    FROM pairs WHERE measure IS NOT NULL
),
ranked AS (
    SELECT grain, metric_x, avg(x_place) OVER (PARTITION BY grain, metric_x, measure) AS x,
        avg(y_place) OVER (PARTITION BY grain, metric_x, total_trips) AS y
    FROM numbered
)
SELECT grain, metric_x, count(x) AS pairs, {_CORRELATION} AS spearman_rho
FROM (SELECT grain, unnest({list(MEASURES)}) AS metric_x FROM grains) LEFT JOIN ranked USING (grain, metric_x)
GROUP BY grain, metric_x"""
