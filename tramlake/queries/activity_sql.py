"""DuckDB SQL for fleet, route and stop activity."""

from tramlake.queries.snapshot_sql import (
    ACTIVITY_METRICS,
    KNOWN_ROUTE_COUNT,
    TRANSPORT_MODE,
    WITH_SNAPSHOT,
)

_SHARE = "count(*) / (SELECT count(*) FROM usage) AS share"
_CHANGE = """
this.total_trips - earlier.total_trips AS trips_change,
100 * (this.total_trips - earlier.total_trips) / earlier.total_trips AS trips_change_pct"""

_WITH_RANKING = f"""{WITH_SNAPSHOT},
ranking AS (
    SELECT route_id, row_number() OVER (ORDER BY count(DISTINCT vehicle_id) DESC, route_id)::INT AS route_rank,
        route_name, {ACTIVITY_METRICS}
    FROM usage JOIN routes USING (route_id) WHERE route_id <> 'UNKNOWN' GROUP BY route_id, route_name
)"""

FLEET_STATUS_NOW = f"""{WITH_SNAPSHOT},
so_far AS (SELECT *, max(hour_ts) OVER () AS last_hour FROM usage WHERE recorded_at <= '2025-01-14 23:30:00')
SELECT max(hour_ts) AS latest_hour, count(DISTINCT vehicle_id) FILTER (hour_ts = last_hour) AS active_vehicles,
    {KNOWN_ROUTE_COUNT} FILTER (service_date = '2025-01-14') AS active_routes
FROM so_far"""

VEHICLES_BY_HOUR = f"""{WITH_SNAPSHOT}
SELECT service_date, hour_of_day, count(DISTINCT vehicle_id) AS unique_vehicles
FROM (SELECT DISTINCT service_date, unnest(range(24))::INT AS hour_of_day FROM usage)
LEFT JOIN usage USING (service_date, hour_of_day) GROUP BY ALL"""

TOP_ROUTES = f"{_WITH_RANKING} SELECT * FROM ranking WHERE route_rank <= 10"

ROUTE_TYPE_DISTRIBUTION = f"""{WITH_SNAPSHOT}
SELECT {TRANSPORT_MODE} AS transport_mode, {ACTIVITY_METRICS}, {KNOWN_ROUTE_COUNT} AS active_routes, {_SHARE}
FROM usage JOIN routes USING (route_id) GROUP BY transport_mode"""

SPEED_BY_ROUTE = f"""{WITH_SNAPSHOT}
SELECT route_id, hour(recorded_at)::INT AS hour_of_day, count(*) AS reports, avg(speed) * 3.6 AS avg_speed_kmh
FROM routed_positions WHERE speed IS NOT NULL AND recorded_at IS NOT NULL GROUP BY ALL"""

DELAY_BY_ROUTE = f"""{WITH_SNAPSHOT}
SELECT route_id, count(*) AS total_trips, count(delay_seconds) AS delay_reports,
    avg(delay_seconds) AS avg_delay_seconds, max(delay_seconds) AS max_delay_seconds
FROM usage GROUP BY route_id"""

ROUTE_DRILL_DOWN = f"""{_WITH_RANKING}
SELECT service_date, route_id, {ACTIVITY_METRICS}, count(DISTINCT hour_ts) AS active_hours,
    count(DISTINCT stop_id) AS stops_served, avg(delay_seconds) AS avg_delay_seconds,
    first(hour_of_day ORDER BY hour_trips DESC, hour_of_day) AS peak_hour
FROM (
    SELECT *, count(*) OVER (PARTITION BY hour_ts) AS hour_trips
    FROM usage JOIN nearest USING (position_id)
    WHERE route_id = (SELECT route_id FROM ranking WHERE route_rank = 1)
)
GROUP BY service_date, route_id"""

BUSIEST_STOPS = f"""{WITH_SNAPSHOT}
SELECT stop_id, row_number() OVER (ORDER BY total_trips DESC, stop_id)::INT AS stop_rank, stop_name,
    latitude, longitude, total_trips, unique_vehicles
FROM (SELECT stop_id, {ACTIVITY_METRICS} FROM usage JOIN nearest USING (position_id) GROUP BY stop_id)
JOIN stops USING (stop_id) QUALIFY stop_rank <= 50"""

DASHBOARD_ROLLUPS = f"""{WITH_SNAPSHOT}
SELECT rollup_level,
    CASE WHEN rollup_level LIKE 'date%' THEN service_date::VARCHAR ELSE 'all' END AS period,
    CASE WHEN rollup_level LIKE '%route' THEN route_id WHEN rollup_level LIKE '%mode' THEN {TRANSPORT_MODE}
        ELSE 'all' END AS member,
    {ACTIVITY_METRICS}, avg(delay_seconds) AS avg_delay_seconds
FROM usage JOIN routes USING (route_id),
    unnest(['date_route', 'date_mode', 'date', 'route', 'mode', 'total']) levels(rollup_level)
GROUP BY ALL"""

HOURLY_ACTIVITY = f"{WITH_SNAPSHOT} SELECT hour_of_day, {ACTIVITY_METRICS}, {_SHARE} FROM usage GROUP BY hour_of_day"

DAILY_TREND = f"""{WITH_SNAPSHOT}
SELECT service_date, {ACTIVITY_METRICS}, {KNOWN_ROUTE_COUNT} AS active_routes FROM usage GROUP BY service_date"""

WEEKDAY_VS_WEEKEND = f"""{WITH_SNAPSHOT},
hours AS (
    SELECT isodow(service_date) > 5 AS is_weekend, service_date, hour_of_day, {ACTIVITY_METRICS} FROM usage GROUP BY ALL
),
kinds AS (SELECT is_weekend, count(DISTINCT service_date) AS day_count FROM hours GROUP BY is_weekend)
SELECT is_weekend, hour_of_day, day_count, sum(total_trips)::BIGINT AS total_trips,
    sum(total_trips) / day_count AS avg_trips, sum(unique_vehicles) / day_count AS avg_vehicles
FROM hours JOIN kinds USING (is_weekend) GROUP BY is_weekend, hour_of_day, day_count"""

WEEKLY_TREND = f"""{WITH_SNAPSHOT},
weeks AS (SELECT date_trunc('week', hour_ts)::DATE AS week_start, {ACTIVITY_METRICS} FROM usage GROUP BY ALL)
SELECT this.*, {_CHANGE}
FROM weeks this LEFT JOIN weeks earlier ON earlier.week_start + 7 = this.week_start"""

MONTHLY_COMPARISON = f"""{WITH_SNAPSHOT},
months AS (
    SELECT date_trunc('month', hour_ts)::DATE AS month_start, {ACTIVITY_METRICS},
        count(DISTINCT service_date) AS active_days, total_trips / active_days AS avg_daily_trips
    FROM usage GROUP BY month_start
)
SELECT this.*, {_CHANGE}
FROM months this LEFT JOIN months earlier ON earlier.month_start + INTERVAL 1 MONTH = this.month_start"""

_HOUR_CELLS = ", ".join(
    f"count(*) FILTER (hour_of_day = {hour}) AS h{hour:02d}" for hour in range(24)
)
HOURLY_HEATMAP = f"""{WITH_SNAPSHOT}
SELECT dayofweek(hour_ts)::INT AS day_of_week, {_HOUR_CELLS} FROM usage GROUP BY day_of_week"""

COMPARE_PERIODS = f"""{WITH_SNAPSHOT}
SELECT period_name, count(hour_ts) AS total_trips, count(DISTINCT vehicle_id) AS unique_vehicles,
    count(DISTINCT service_date) AS active_days, total_trips / nullif(active_days, 0) AS avg_daily_trips,
    avg(delay_seconds) AS avg_delay_seconds
FROM (
    VALUES ('summer', '2024-07-01', '2024-08-31'), ('pilot', '2024-10-01', '2024-11-30'),
        ('december', '2024-12-01', '2024-12-31'), ('holidays', '2024-12-23', '2025-01-05'),
        ('january', '2025-01-01', '2025-01-31')
) periods(period_name, first_day, last_day)
LEFT JOIN usage ON service_date BETWEEN first_day::DATE AND last_day::DATE GROUP BY period_name"""

DELAY_ANOMALIES = f"""{WITH_SNAPSHOT}
SELECT this.hour_ts, this.route_id, this.avg_delay_seconds, count(*) AS baseline_hours,
    avg(past.avg_delay_seconds) AS baseline_mean, stddev_samp(past.avg_delay_seconds) AS baseline_sd,
    (this.avg_delay_seconds - baseline_mean) / baseline_sd AS z_score
FROM performance this JOIN performance past ON this.route_id = past.route_id
    AND past.hour_ts >= this.hour_ts - INTERVAL 168 HOUR AND past.hour_ts < this.hour_ts
WHERE this.route_id <> 'UNKNOWN' AND past.avg_delay_seconds IS NOT NULL
GROUP BY this.hour_ts, this.route_id, this.avg_delay_seconds
HAVING baseline_hours >= 6 AND count(DISTINCT past.avg_delay_seconds) > 1 AND round(abs(z_score), 11) > 3"""

# Exact counts for validating the approximate distinct counts.
EXACT_DISTINCT_VEHICLES = f"""{WITH_SNAPSHOT}
SELECT coalesce(month, 'all') AS period, coalesce(route, '*') AS route_id, count(*) AS reports,
    count(DISTINCT nullif(vehicle_id, '')) AS vehicles, count(DISTINCT nullif(trip_id, '')) AS trip_ids
FROM (SELECT *, strftime(recorded_at, '%Y-%m') AS month, route_id AS route FROM routed_positions)
WHERE recorded_at IS NOT NULL GROUP BY CUBE (month, route)"""

# Sorted delay values for validating the approximate percentiles.
SORTED_DELAYS = f"""{WITH_SNAPSHOT}
SELECT coalesce(route_id, '*') AS route_id, list(delay_seconds ORDER BY delay_seconds) AS delays
FROM routed_positions WHERE delay_seconds IS NOT NULL GROUP BY ROLLUP (route_id)"""
