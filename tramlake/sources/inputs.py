"""Input table schemas and reader. Each table is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

VEHICLE_POSITIONS = (
    "position_id bigint, vehicle_id string, trip_id string, route_id string, latitude decimal(9,6), "
    "longitude decimal(9,6), bearing decimal(5,2), speed decimal(5,2), delay_seconds int, "
    "last_update_time bigint, recorded_at timestamp, raw_data string"
)
VEHICLE_POLLS = (
    "poll_id string, received_at timestamp, source_system string, payload string"
)
WEATHER_POLLS = f"{VEHICLE_POLLS}, location_code string"
WEATHER_OBSERVATIONS = (
    "observation_id string, location_code string, temperature_c decimal(5,2), humidity_pct decimal(5,2), "
    "wind_speed_ms decimal(6,2), precipitation_mm decimal(6,2), weather_code string, "
    "recorded_at timestamp, loaded_at timestamp, source_system string"
)
WEATHER_TYPES = (
    "weather_key bigint, weather_code string, description string, severity smallint"
)
STAGED_CATALOGUE = "staged_id string, loaded_at timestamp, payload string"
ARCHIVES = "archive_id bigint, fetched_at timestamp, zip_bytes binary"
ROUTE_PREDICTIONS = "forecast_date date, route_id string, hour_of_day int, predicted_trips int, model_version string"
DEMAND_EXPORT = (
    "line_no bigint, unique_vehicles string, temperature_c string, humidity_pct string, "
    "wind_speed_ms string, precipitation_mm string, day_of_week string, is_holiday string, total_trips string"
)

INPUT_SCHEMAS = {
    "vehicle_positions": VEHICLE_POSITIONS,
    "vehicle_polls": VEHICLE_POLLS,
    "weather_polls": WEATHER_POLLS,
    "weather_observations": WEATHER_OBSERVATIONS,
    "weather_types": WEATHER_TYPES,
    "gtfs_routes_raw": STAGED_CATALOGUE,
    "gtfs_stops_raw": STAGED_CATALOGUE,
    "gtfs_archives": ARCHIVES,
    "route_predictions": ROUTE_PREDICTIONS,
    "demand_export": DEMAND_EXPORT,
}


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")
