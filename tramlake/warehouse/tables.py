"""Warehouse table definitions, grouped by layer."""

from tramlake.sources import inputs
from tramlake.sources.landing import VEHICLE_SOURCE, WEATHER_SOURCE
from tramlake.warehouse.table import Table

# Staging: ingested data with short retention.

VEHICLE_POLLS = Table(
    "staging.vehicle_polls",
    inputs.VEHICLE_POLLS,
    key=("poll_id",),
    dated_by="received_at",
    retention_days=7,
)
WEATHER_POLLS = Table(
    "staging.weather_polls",
    inputs.WEATHER_POLLS,
    key=("poll_id",),
    dated_by="received_at",
    retention_days=7,
)
VEHICLE_REPORTS = Table(
    "staging.vehicle_reports",
    "poll_id string, list_index int, vehicle_id string, trip_id string, route_id string, "
    "latitude decimal(9,6), longitude decimal(9,6), bearing decimal(5,2), speed decimal(5,2), "
    "last_update_time bigint, recorded_at timestamp, raw_data string",
    key=("poll_id", "list_index"),
    dated_by="recorded_at",
    retention_days=7,
)

_GTFS_STAGING_SCHEMA = f"{inputs.STAGED_CATALOGUE}, archive_id bigint, record_no bigint"
GTFS_ROUTES = Table(
    "staging.gtfs_routes",
    _GTFS_STAGING_SCHEMA,
    key=("staged_id",),
    dated_by="loaded_at",
)
GTFS_STOPS = Table(
    "staging.gtfs_stops", _GTFS_STAGING_SCHEMA, key=("staged_id",), dated_by="loaded_at"
)

# One quarantine table per feed, so that the feeds' jobs can run concurrently.
QUARANTINES = {
    feed: Table(
        f"staging.{feed}_quarantine",
        "source_id string, list_index int, received_at timestamp, reason string, raw_data string",
        key=("source_id", "list_index"),
        dated_by="received_at",
        required=("source_id", "reason"),
    )
    for feed in (
        "vehicle",
        "weather",
        "gtfs",
        "position",
        "observation",
        "gated_vehicle",
        "gated_weather",
    )
}

# Raw: typed historical data. Backfilled reports are keyed by position_id, polled reports by (poll_id, list_index).

VEHICLE_POSITIONS = Table(
    "raw.vehicle_positions",
    f"{inputs.VEHICLE_POSITIONS}, poll_id string, list_index int, source_system string",
    key=("position_id", "poll_id", "list_index"),
    dated_by="recorded_at",
    defaults={"source_system": VEHICLE_SOURCE},
    sorted_by=("recorded_at",),
    retention_days=90,
)
TRANSPORT_EVENTS = Table(
    "raw.transport_events",
    "position_id bigint, poll_id string, list_index int, event_id string, route_id string, stop_id string, "
    "trip_id string, vehicle_id string, delay_seconds int, latitude decimal(9,6), longitude decimal(9,6), "
    "bearing decimal(5,2), speed_kmh double, recorded_at timestamp, source_timestamp timestamp, "
    "loaded_at timestamp, source_system string",
    key=VEHICLE_POSITIONS.key,
    dated_by="recorded_at",
    required=(
        "event_id",
        "route_id",
        "stop_id",
        "recorded_at",
        "loaded_at",
        "source_system",
    ),
    defaults={"source_system": VEHICLE_SOURCE},
    stamped="loaded_at",
    sorted_by=("route_id", "recorded_at"),
    retention_days=90,
)
WEATHER_OBSERVATIONS = Table(
    "raw.weather_observations",
    inputs.WEATHER_OBSERVATIONS,
    key=("observation_id",),
    dated_by="recorded_at",
    required=(
        "observation_id",
        "location_code",
        "recorded_at",
        "loaded_at",
        "source_system",
    ),
    defaults={"source_system": WEATHER_SOURCE},
    stamped="loaded_at",
    sorted_by=("location_code", "recorded_at"),
    retention_days=180,
)

# Dimensions.

DIM_TIME = Table(
    "warehouse.dim_time",
    "time_key bigint, hour_ts timestamp, calendar_date date, hour_of_day smallint, day_of_week smallint, "
    "iso_week smallint, calendar_month smallint, calendar_year smallint, is_weekend boolean, "
    "is_holiday boolean",
    key=("time_key",),
    required=(
        "time_key",
        "hour_ts",
        "calendar_date",
        "hour_of_day",
        "day_of_week",
        "is_holiday",
    ),
    defaults={"is_holiday": False},
)
DIM_ROUTE = Table(
    "warehouse.dim_route",
    "route_key bigint, route_id string, route_name string, agency_id string, route_type string, "
    "valid_from date, valid_to date",
    key=("route_id",),
    required=("route_key", "route_id"),
)
DIM_STOP = Table(
    "warehouse.dim_stop",
    "stop_key bigint, stop_id string, stop_name string, latitude decimal(9,6), longitude decimal(9,6), "
    "zone_id string",
    key=("stop_id",),
    required=("stop_key", "stop_id"),
)
DIM_WEATHER_TYPE = Table(
    "warehouse.dim_weather_type",
    inputs.WEATHER_TYPES,
    key=("weather_code",),
    required=("weather_key", "weather_code"),
)

# Facts.

FACT_USAGE = Table(
    "warehouse.fact_transport_usage",
    "position_id bigint, poll_id string, list_index int, time_key bigint, route_key bigint, stop_key bigint, "
    "trip_id string, vehicle_id string, delay_seconds int, occupancy_pct decimal(5,2), events_count int",
    key=("position_id", "poll_id", "list_index"),
    dated_by="time_key",
    required=("time_key", "route_key"),
    defaults={"events_count": 1},
    foreign_keys={"time_key": DIM_TIME, "route_key": DIM_ROUTE, "stop_key": DIM_STOP},
    sorted_by=("time_key", "route_key"),
)
FACT_WEATHER = Table(
    "warehouse.fact_weather_conditions",
    f"time_key bigint, weather_key bigint, {inputs.WEATHER_OBSERVATIONS}",
    key=("location_code", "time_key"),
    dated_by="time_key",
    required=("location_code", "time_key"),
    foreign_keys={"time_key": DIM_TIME, "weather_key": DIM_WEATHER_TYPE},
)

_PERFORMANCE_COLUMNS = "total_trips bigint, unique_vehicles bigint, avg_delay_seconds int, total_delay_seconds bigint"
ROUTE_HOURS = Table(
    "warehouse.fact_route_hours",
    f"time_key bigint, route_key bigint, {_PERFORMANCE_COLUMNS}",
    key=("time_key", "route_key"),
    dated_by="time_key",
    required=("time_key", "route_key"),
    foreign_keys={"time_key": DIM_TIME, "route_key": DIM_ROUTE},
)
ROUTE_DAYS = Table(
    "warehouse.fact_route_days",
    f"service_date date, route_key bigint, {_PERFORMANCE_COLUMNS}",
    key=("service_date", "route_key"),
    dated_by="service_date",
    partitioned_by="month",
    required=("service_date", "route_key"),
    foreign_keys={"route_key": DIM_ROUTE},
)
FLEET_UTILIZATION = Table(
    "warehouse.fact_fleet_utilization",
    "service_date date, route_id string, vehicles bigint, vehicle_hours double, vehicle_km double, "
    "peak_vehicles bigint, peak_at timestamp",
    key=("service_date", "route_id"),
    dated_by="service_date",
    partitioned_by="month",
)
ROUTE_OUTLOOK = Table(
    "warehouse.route_outlook",
    "route_id string, hour_ts timestamp, issued_at timestamp, predicted_trips double, risk_score double",
    key=("route_id", "hour_ts"),
    dated_by="hour_ts",
    required=("route_id", "hour_ts", "issued_at", "predicted_trips", "risk_score"),
    stamped="issued_at",
)
DELAY_RISK = Table(
    "warehouse.delay_risk_scores",
    "hour_ts timestamp, route_id string, high_delay boolean, risk_score double",
    key=("hour_ts", "route_id"),
    dated_by="hour_ts",
)
PREDICTIONS = Table(
    "warehouse.fact_route_predictions",
    inputs.ROUTE_PREDICTIONS,
    key=("forecast_date", "route_id", "hour_of_day"),
    dated_by="forecast_date",
    required=("forecast_date", "route_id", "hour_of_day", "predicted_trips"),
)

# Summaries.

# One long-form table, partitioned by metric family and then by month, so that a job rewrites only its own family.
KPI_DAILY = {
    family: Table(
        f"warehouse.kpi_daily.family={family}",
        "kpi_date date, location_code string, route_key bigint, stop_key bigint, metric_name string, "
        "metric_value decimal(18,4), computed_at timestamp",
        key=("kpi_date", "location_code", "route_key", "stop_key", "metric_name"),
        dated_by="kpi_date",
        partitioned_by="month",
        required=("kpi_date", "metric_name", "metric_value", "computed_at"),
        stamped="computed_at",
        foreign_keys={"route_key": DIM_ROUTE, "stop_key": DIM_STOP},
    )
    for family in ("weather", "activity")
}
CORRELATIONS = Table(
    "warehouse.correlation_results",
    "grain string, route_id string, metric_x string, metric_y string, pairs bigint, pearson_r decimal(6,4), "
    "p_value decimal(6,4), computed_at timestamp",
    key=("computed_at", "grain", "route_id", "metric_x", "metric_y"),
    dated_by="computed_at",
    required=("grain", "metric_x", "metric_y", "computed_at"),
    defaults={"metric_y": "total_trips"},
    stamped="computed_at",
)
ACTIVITY_ROLLUPS = Table(
    "warehouse.activity_rollups",
    "rollup_level string, period string, member string, total_trips bigint, unique_vehicles bigint, "
    "avg_delay_seconds double, service_date date",
    key=("rollup_level", "period", "member"),
    dated_by="service_date",
    partitioned_by="month",
    sorted_by=("rollup_level", "period"),
)
ROUTE_SKETCHES = Table(
    "warehouse.route_day_sketches",
    "service_date date, route_id string, reports bigint, vehicles binary, trip_ids binary",
    key=("service_date", "route_id"),
    dated_by="service_date",
    partitioned_by="month",
)

# Tables maintained by streaming queries.

FIRST_REPORTS = Table(
    "warehouse.first_reports",
    "position_id bigint, vehicle_id string, hour_ts timestamp, recorded_at timestamp, route_id string",
    key=("position_id",),
    dated_by="hour_ts",
)
TIMELY_READINGS = Table(
    "warehouse.timely_readings",
    "location_code string, recorded_at timestamp, observation_id string, loaded_at timestamp, "
    "temperature_c decimal(5,2), humidity_pct decimal(5,2), wind_speed_ms decimal(6,2), "
    "precipitation_mm decimal(6,2)",
    key=("location_code", "recorded_at"),
    dated_by="recorded_at",
)
SIGHTINGS = Table(
    "warehouse.vehicle_sightings",
    "time_key bigint, vehicle_id string, route_id string, slots int",
    dated_by="time_key",
)
ACTIVE_FLEET = Table(
    "warehouse.active_fleet",
    "time_key bigint, window_start timestamp, window_end timestamp, active_vehicles bigint, active_routes bigint",
    key=("window_start",),
    dated_by="time_key",
    partitioned_by="month",
)
ROUTE_HOUR_WEATHER = Table(
    "warehouse.route_hour_weather",
    "time_key bigint, route_key bigint, total_trips bigint, temperature_c double, precipitation_mm double",
    key=("time_key", "route_key"),
    dated_by="time_key",
    foreign_keys={"time_key": DIM_TIME, "route_key": DIM_ROUTE},
)
VEHICLE_SESSIONS = Table(
    "warehouse.vehicle_sessions",
    "vehicle_id string, session_start timestamp, session_end timestamp, reports bigint, last_batch bigint",
    key=("vehicle_id", "session_end"),
    dated_by="session_end",
)

# Metadata.

JOB_LOG = Table(
    "metadata.job_log",
    "run_time timestamp, job_name string, attempt int, step_no int, status string, records_processed bigint, "
    "error_message string, start_time timestamp, end_time timestamp",
    key=("run_time", "job_name", "attempt"),
    dated_by="run_time",
    required=("job_name", "status", "start_time"),
)
CONSUMED_BATCHES = Table(
    "metadata.consumed_batches",
    "batch_id string, consumed_at timestamp",
    key=("batch_id",),
)
QUALITY_RESULTS = Table(
    "metadata.quality_results",
    "table_name string, rule_name string, passed_count bigint, failed_count bigint, checked_at timestamp, "
    "sample_rows string",
    key=("checked_at", "table_name", "rule_name"),
    dated_by="checked_at",
    required=("table_name", "rule_name", "passed_count", "failed_count", "checked_at"),
    stamped="checked_at",
)
EXPIRED_DAYS = Table(
    "metadata.expired_days",
    "table_name string, expired_day date, row_count bigint, folder string, removed boolean, run_time timestamp, "
    "written_until_ms bigint",
    key=("table_name", "expired_day", "written_until_ms"),
    stamped="run_time",
)
# Staged responses expire after a week. These tables permanently record which responses have been loaded.
LOADED_RESPONSES = {
    feed: Table(
        f"metadata.loaded_{feed}",
        "poll_id string, received_at timestamp",
        key=("poll_id",),
        dated_by="received_at",
    )
    for feed in ("vehicle_polls", "weather_polls")
}
TABLE_SIZES = Table(
    "metadata.table_sizes",
    "run_time timestamp, table_name string, rows_expired bigint, rows_readable bigint, oldest_date date",
    key=("run_time", "table_name"),
    stamped="run_time",
)
# Per-record quality gate results and their counts are dated by event hour (the hour of the fact row that the
# record is a candidate for). The quality gate log is dated by arrival hour.
QUALITY_GATE_RESULTS = {
    feed: Table(
        f"metadata.{feed}_verdicts",
        "time_key bigint, arrival_key bigint, poll_id string, list_index int, broken array<string>",
        key=("poll_id", "list_index"),
        dated_by="time_key",
    )
    for feed in ("vehicle", "weather")
}
_QUALITY_GATE_COUNT_COLUMNS = "feed string, rule_name string, passed_count bigint, failed_count bigint, fact_rows bigint"
QUALITY_GATE_COUNTS = {
    feed: Table(
        f"metadata.{feed}_tallies",
        f"time_key bigint, arrival_key bigint, {_QUALITY_GATE_COUNT_COLUMNS}",
        key=("time_key", "arrival_key", "rule_name"),
        dated_by="time_key",
        partitioned_by="month",
    )
    for feed in QUALITY_GATE_RESULTS
}
QUALITY_GATE_LOG = Table(
    "metadata.quality_gate_log",
    f"time_key bigint, {_QUALITY_GATE_COUNT_COLUMNS}",
    key=("feed", "time_key", "rule_name"),
    dated_by="time_key",
    partitioned_by="month",
)
MODEL_VERSIONS = Table(
    "metadata.model_versions",
    "model_version string, trained_at timestamp, trained_until date, training_rows bigint, "
    "max_depth int, max_bins int, compared_with string, compared_rows bigint, challenger_rmse double, "
    "champion_rmse double, promoted boolean, path string",
    key=("model_version",),
)

STAGING = (
    VEHICLE_POLLS,
    WEATHER_POLLS,
    VEHICLE_REPORTS,
    GTFS_ROUTES,
    GTFS_STOPS,
    *QUARANTINES.values(),
)
RAW = (VEHICLE_POSITIONS, TRANSPORT_EVENTS, WEATHER_OBSERVATIONS)
METADATA = (JOB_LOG, CONSUMED_BATCHES, QUALITY_RESULTS, EXPIRED_DAYS, MODEL_VERSIONS)
STAR_SCHEMA = (
    DIM_TIME,
    DIM_ROUTE,
    DIM_STOP,
    DIM_WEATHER_TYPE,
    FACT_USAGE,
    FACT_WEATHER,
    ROUTE_HOURS,
    ROUTE_DAYS,
)
