"""Replay historical data through the streaming jobs.

Input is written to a landing directory in batches. After each batch, the job resumes from its checkpoint,
processes all available files and stops, as it does when run on a schedule rather than continuously.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tramlake.functions.times import key_hour
from tramlake.operators.lookups import estimate_size_bytes
from tramlake.plans import vehicles
from tramlake.plans.catalogue import load_stop_dimension
from tramlake.plans.weather import load_weather_types
from tramlake.queries.snapshot import Snapshot
from tramlake.queries.warehouses import warehouse_with_catalogue, warehouse_with_routes
from tramlake.settings import WEATHER_MEASURES
from tramlake.sources.files import temporary_folder
from tramlake.sources.landing import BATCH_BYTES
from tramlake.sources.replay import land_in_batches
from tramlake.streaming import feeds, fleet
from tramlake.streaming.runner import TriggerConfig
from tramlake.warehouse import tables, views
from tramlake.warehouse.store import Warehouse


def _replay_stream(
    start_stream: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    *sources: tuple[DataFrame, str],
    file_format: str = "parquet",
) -> None:
    """Replay sources through a streaming job. Each source is a (DataFrame, arrival order column) pair."""
    with temporary_folder(warehouse.spark, "landing") as landing_dir:
        source_dirs = [f"{landing_dir}/source-{index}" for index in range(len(sources))]
        num_batches = max(
            3,
            math.ceil(sum(estimate_size_bytes(df) for df, _ in sources) / BATCH_BYTES),
        )
        batch_iterators = [
            land_in_batches(df, source_dir, file_format, arrival_col, num_batches)
            for (df, arrival_col), source_dir in zip(sources, source_dirs)
        ]
        # Files within a batch are not ordered by arrival, so they must be processed in a single micro-batch.
        for _ in zip(*batch_iterators):
            start_stream(
                warehouse, *source_dirs, TriggerConfig(every=None, batch_bytes=None)
            ).awaitTermination()


def _read_route_counts(warehouse: Warehouse) -> DataFrame:
    return views.route_hours(warehouse).select(
        "hour_ts", "route_id", "total_trips", "unique_vehicles"
    )


def stream_vehicle_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vehicle responses into the usage fact table, and return hourly route performance."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_catalogue(snapshot)
    polls = snapshot.table("vehicle_polls"), "received_at"
    _replay_stream(
        partial(feeds.stream_vehicles, loaders=[vehicles.load_polled_facts]),
        warehouse,
        polls,
        file_format="json",
    )
    return _read_route_counts(warehouse)


def stream_transport_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every polled report through staging into the event layer, with its position, bearing and speed."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_stop_dimension(warehouse, snapshot.table("gtfs_stops_raw"))
    start_stream = partial(
        feeds.stream_vehicles, loaders=[vehicles.load_transport_events]
    )
    _replay_stream(
        start_stream,
        warehouse,
        (snapshot.table("vehicle_polls"), "received_at"),
        file_format="json",
    )
    return warehouse.read(tables.TRANSPORT_EVENTS).drop(
        "position_id", "delay_seconds", "loaded_at"
    )


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply data quality rules to the vehicle and weather streams, and return hourly pass/fail counts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_catalogue(snapshot)
    load_weather_types(warehouse, snapshot.table("weather_types"))
    polls = [
        (snapshot.table(feed), "received_at")
        for feed in ("vehicle_polls", "weather_polls")
    ]
    _replay_stream(feeds.stream_quality_gate, warehouse, *polls, file_format="json")
    return warehouse.read(tables.QUALITY_GATE_LOG).select(
        "feed",
        key_hour("time_key").alias("hour_ts"),
        "rule_name",
        "passed_count",
        "failed_count",
        "fact_rows",
    )


def stream_weather_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weather responses into the weather fact table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_weather_types(warehouse, snapshot.table("weather_types"))
    polls = snapshot.table("weather_polls"), "received_at"
    _replay_stream(feeds.stream_weather, warehouse, polls, file_format="json")
    poll_id = col("observation_id").alias("poll_id")
    return views.readings(warehouse).select(
        "location_code",
        "hour_ts",
        poll_id,
        *WEATHER_MEASURES,
        "weather_code",
        "description",
    )


def stream_first_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the position stream to one record per vehicle and clock hour."""
    positions = Snapshot(spark, data_dir).positions()
    warehouse = Warehouse.scratch(spark)
    _replay_stream(fleet.stream_first_per_hour, warehouse, (positions, "recorded_at"))
    return warehouse.read(tables.FIRST_REPORTS)


def stream_route_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly route counts from positions in arrival order, including late-arriving polls."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_routes(snapshot)
    _replay_stream(
        feeds.stream_route_hourly, warehouse, (snapshot.positions(), "position_id")
    )
    return _read_route_counts(warehouse)


def stream_drop_late_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate weather readings, dropping late-arriving and future-dated records."""
    observations = Snapshot(spark, data_dir).observations()
    warehouse = Warehouse.scratch(spark)
    _replay_stream(feeds.stream_timely_readings, warehouse, (observations, "loaded_at"))
    return warehouse.read(tables.TIMELY_READINGS)


def stream_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active vehicles and routes over a one-hour window that slides every ten minutes."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_routes(snapshot)
    _replay_stream(
        fleet.stream_active_fleet, warehouse, (snapshot.positions(), "recorded_at")
    )
    return warehouse.read(tables.ACTIVE_FLEET).drop("time_key")


def stream_usage_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the position and weather streams into hourly route activity enriched with weather."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_routes(snapshot)
    positions = snapshot.positions(), "recorded_at"
    observations = snapshot.observations(), "loaded_at"
    _replay_stream(feeds.stream_usage_with_weather, warehouse, positions, observations)
    enriched_df = views.star_view(warehouse, tables.ROUTE_HOUR_WEATHER)
    return enriched_df.select(
        "hour_ts", "route_id", "total_trips", "temperature_c", "precipitation_mm"
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's positions into periods of continuous service, processing them in arrival order."""
    positions = Snapshot(spark, data_dir).positions()
    warehouse = Warehouse.scratch(spark)
    _replay_stream(fleet.stream_vehicle_sessions, warehouse, (positions, "position_id"))
    return warehouse.read(tables.VEHICLE_SESSIONS).drop("last_batch")
