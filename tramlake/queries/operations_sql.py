"""DuckDB SQL for warehouse operations and dashboards."""

from tramlake.queries.activity_sql import (
    DASHBOARD_ROLLUPS,
    DELAY_ANOMALIES,
    WEEKLY_TREND,
)
from tramlake.queries.impact_sql import NETWORK_PEARSON
from tramlake.queries.snapshot_sql import WITH_SNAPSHOT
from tramlake.queries.vehicles_sql import FEED_RECORDS, REFRESH_ROUTE_KPIS
from tramlake.queries.weather_sql import WEATHER_RESPONSES

# Tag every row ever stored with the time it becomes available to load; historical rows are available to all runs.
OPERATE_WAREHOUSE = f"""{WITH_SNAPSHOT}, {FEED_RECORDS}, {WEATHER_RESPONSES},
all_reports AS (
    SELECT position_id::VARCHAR AS id, vehicle_id, latitude, longitude, recorded_at, TIMESTAMP '-infinity' AS arrival
    FROM positions
    UNION ALL
    SELECT poll_id || '#' || list_index, vehicle_id, latitude, longitude, recorded_at, recorded_at
    FROM feed_records WHERE reason IS NULL
),
all_weather AS (
    SELECT observation_id AS id, location_code, recorded_at, TIMESTAMP '-infinity' AS arrival FROM observations
    UNION
    SELECT poll_id, location_code, recorded_at, loaded_at FROM accepted_weather
),
ever_stored AS (
    SELECT 'staged_vehicle_polls' AS table_name, recorded_at AS dated, recorded_at AS arrival FROM vehicle_responses
    UNION ALL SELECT 'staged_weather_polls', loaded_at, loaded_at FROM weather_documents
    UNION ALL SELECT 'raw_reports', recorded_at, arrival FROM all_reports
    UNION ALL SELECT 'raw_weather', recorded_at, arrival FROM all_weather
    UNION ALL
    SELECT 'usage_fact', min(recorded_at), min(arrival) FROM all_reports
    WHERE latitude + longitude IS NOT NULL AND recorded_at IS NOT NULL
    GROUP BY date_trunc('hour', recorded_at), vehicle_id, if(vehicle_id IS NULL, id, '')
    UNION ALL
    SELECT 'weather_fact', min(recorded_at), min(arrival) FROM all_weather
    GROUP BY date_trunc('hour', recorded_at), location_code
),
horizons AS (
    SELECT *, run_time::DATE - kept_days AS horizon, earlier_run::DATE - kept_days AS earlier_horizon
    FROM (
        VALUES (TIMESTAMP '2025-01-13 23:30:00', NULL), ('2025-01-14 23:30:00', TIMESTAMP '2025-01-13 23:30:00')
    ) runs(run_time, earlier_run), (
        VALUES ('staged_vehicle_polls', 7), ('staged_weather_polls', 7), ('raw_reports', 90), ('raw_weather', 180),
            ('usage_fact', NULL), ('weather_fact', NULL)
    ) policies(table_name, kept_days)
)
SELECT run_time, horizons.table_name,
    count(*) FILTER (dated < horizon) - count(*) FILTER (dated < earlier_horizon AND arrival <= earlier_run)
        AS rows_expired,
    count(arrival) FILTER ((dated < horizon) IS NOT TRUE) AS rows_readable,
    min(dated::DATE) FILTER ((dated < horizon) IS NOT TRUE) AS oldest_date
FROM horizons LEFT JOIN ever_stored ON horizons.table_name = ever_stored.table_name AND arrival <= run_time
GROUP BY ALL"""

SERVE_DASHBOARDS = f"""
WITH points AS (
    SELECT 'trips_by_mode' AS chart, member, try_cast(period AS DATE) AS dated, total_trips::DOUBLE AS amount
    FROM ({DASHBOARD_ROLLUPS}) WHERE rollup_level = 'date_mode'
    UNION ALL SELECT 'total_delay', route_id, service_date, total_delay_seconds FROM ({REFRESH_ROUTE_KPIS})
    UNION ALL SELECT 'speed', route_id, recorded_at::DATE, speed * 3.6 FROM ({WITH_SNAPSHOT} FROM routed_positions)
    UNION ALL SELECT 'delay_alerts', route_id, hour_ts::DATE, 1 FROM ({DELAY_ANOMALIES})
    UNION ALL SELECT 'weekly_change', week_start::VARCHAR, week_start, trips_change FROM ({WEEKLY_TREND})
    UNION ALL
    SELECT 'correlation', metric_x, NULL, pearson_r FROM ({NETWORK_PEARSON})
    WHERE grain = 'hourly' AND metric_y = 'total_trips'
),
filtered AS (
    SELECT *, if(chart = 'correlation' OR dated BETWEEN '2024-12-16' AND '2024-12-29', amount, NULL) AS earlier,
        if(chart = 'correlation' OR dated BETWEEN '2024-12-30' AND '2025-01-12', amount, NULL) AS later
    FROM points
)
SELECT chart, member, if(chart = 'speed', avg(earlier), sum(earlier)) AS earlier_value,
    if(chart = 'speed', avg(later), sum(later)) AS later_value
FROM filtered GROUP BY chart, member HAVING count(earlier) + count(later) > 0"""

HOLIDAY_SERVICE_IMPACT = f"""{WITH_SNAPSHOT},
holidays AS (SELECT unnest([DATE '2024-12-25', DATE '2024-12-26', DATE '2025-01-01']) AS holiday_date),
compared_days AS (
    SELECT *, count(*) OVER (PARTITION BY holiday_date) - 1 AS ordinary_days
    FROM holidays, (SELECT DISTINCT service_date FROM usage)
    WHERE holiday_date IN (SELECT service_date FROM usage) AND (
        service_date = holiday_date
        OR holiday_date - service_date IN (7, 14, 21, 28) AND service_date NOT IN (FROM holidays)
    )
)
SELECT holiday_date, route_id, count(*) FILTER (service_date = holiday_date) AS holiday_trips, ordinary_days,
    count(*) FILTER (service_date < holiday_date) / nullif(ordinary_days, 0) AS ordinary_trips,
    holiday_trips / nullif(ordinary_trips, 0) AS service_ratio
FROM compared_days JOIN usage USING (service_date) GROUP BY holiday_date, route_id, ordinary_days"""
