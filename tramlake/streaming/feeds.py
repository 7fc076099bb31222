"""Streaming jobs that load the feeds into the warehouse layers.

Streams that read the same feed write to the same tables, so run only one of them per warehouse at a time.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tramlake.functions import measures
from tramlake.operators.frames import union_with_labels, split_malformed
from tramlake.operators.quality import MAX_READING_AGE
from tramlake.operators.ranking import first_per_key
from tramlake.operators.weather import flag_untimely
from tramlake.operators.weather_feed import parse_weather
from tramlake.plans import gate, vehicles, weather
from tramlake.plans.quarantine import quarantine
from tramlake.session import run_concurrently
from tramlake.sources import landing
from tramlake.streaming.batches import split_by_label
from tramlake.streaming.runner import HOURLY, TEN_MINUTES, TriggerConfig, start_stream
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse


def stream_vehicles(
    warehouse: Warehouse,
    folder: str,
    pace: TriggerConfig = TEN_MINUTES,
    loaders: Sequence[vehicles.ReportLoader] = (
        vehicles.load_polled_facts,
        vehicles.load_transport_events,
    ),
) -> StreamingQuery:
    """Stream vehicle responses through the staging and raw layers into the fact tables and the event layer."""
    polls = landing.read_vehicle_feed(warehouse.spark, folder, True, pace.batch_bytes)
    return start_stream(
        warehouse,
        "vehicle_polls",
        polls,
        lambda df, _: vehicles.load_vehicle_polls(warehouse, df, loaders),
        pace,
    )


def stream_weather(
    warehouse: Warehouse,
    folder: str,
    pace: TriggerConfig = HOURLY,
    parse: weather.Parser = parse_weather,
) -> StreamingQuery:
    """Stream weather responses through staging and the raw observations into the weather fact table."""
    polls = landing.read_weather_feed(warehouse.spark, folder, True, pace.batch_bytes)
    load_batch = partial(weather.load_weather_polls, warehouse, parse=parse)
    return start_stream(
        warehouse, "weather_polls", polls, lambda df, _: load_batch(df), pace
    )


def _start_union_stream(
    warehouse: Warehouse,
    name: str,
    load_batch: Callable[..., object],
    pace: TriggerConfig,
    **sources: DataFrame
) -> StreamingQuery:
    """Union several sources into one streaming query, so that its target tables have a single writer."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batches_by_source = split_by_label(batch_df, "source", list(sources))
        load_batch(
            **{
                label: batches_by_source[label].select(*df.columns)
                for label, df in sources.items()
            }
        )

    return start_stream(
        warehouse, name, union_with_labels(sources, "source"), process_batch, pace
    )


def stream_quality_gate(
    warehouse: Warehouse,
    vehicle_folder: str,
    weather_folder: str,
    pace: TriggerConfig = TEN_MINUTES,
) -> StreamingQuery:
    """Load both feeds, exclude records that fail quality checks from the fact tables, and log hourly results."""
    sources = {
        "vehicle_polls": landing.read_vehicle_feed(
            warehouse.spark, vehicle_folder, True, pace.batch_bytes
        ),
        "weather_polls": landing.read_weather_feed(
            warehouse.spark, weather_folder, True, pace.batch_bytes
        ),
    }
    return _start_union_stream(
        warehouse,
        "quality_gate",
        partial(gate.load_through_gate, warehouse),
        pace,
        **sources
    )


def stream_route_hourly(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = TEN_MINUTES
) -> StreamingQuery:
    """Aggregate streamed positions into hourly route performance, updating past hours when polls arrive late.

    Only the first report to arrive is kept per vehicle and hour, so a stored row never has to be retracted.
    """
    positions = landing.read_position_stream(warehouse.spark, folder, pace.batch_bytes)
    load_batch = partial(vehicles.load_vehicle_facts, warehouse, order=["position_id"])
    return start_stream(
        warehouse, "route_hourly", positions, lambda df, _: load_batch(df), pace
    )


def stream_timely_readings(
    warehouse: Warehouse,
    folder: str,
    pace: TriggerConfig = HOURLY,
    max_age: timedelta = MAX_READING_AGE,
) -> StreamingQuery:
    """Insert the first on-time record for each reading, and quarantine late and future-dated observations."""

    def process_batch(observations: DataFrame, _batch_id: int) -> None:
        valid_df, rejected_df = split_malformed(flag_untimely(observations, max_age))
        deduplicated_df = first_per_key(
            valid_df, tables.TIMELY_READINGS.key, ["loaded_at", "observation_id"]
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse.insert_new, tables.TIMELY_READINGS, deduplicated_df),
            partial(
                quarantine,
                warehouse,
                "observation",
                rejected_df.distinct(),
                "observation_id",
                "loaded_at",
            ),
        )

    observations = landing.read_observation_stream(
        warehouse.spark, folder, pace.batch_bytes
    )
    return start_stream(warehouse, "timely_readings", observations, process_batch, pace)


def stream_usage_with_weather(
    warehouse: Warehouse,
    position_folder: str,
    observation_folder: str,
    pace: TriggerConfig = TEN_MINUTES,
) -> StreamingQuery:
    """Load the usage and weather facts and join hourly trips per route to weather, regardless of arrival order."""
    sources = {
        "positions": landing.read_position_stream(
            warehouse.spark, position_folder, pace.batch_bytes
        ),
        "observations": landing.read_observation_stream(
            warehouse.spark, observation_folder, pace.batch_bytes
        ),
    }
    # The usage fact does not need these columns, and they are only pruned from the scan if dropped here.
    sources["positions"] = sources["positions"].drop(
        "bearing", "speed", "last_update_time", "raw_data"
    )

    def load_batch(positions: DataFrame, observations: DataFrame) -> None:
        usage_load, weather_load = run_concurrently(
            warehouse.spark,
            partial(vehicles.append_usage, warehouse, positions),
            partial(weather.upsert_readings, warehouse, observations),
        )
        _refresh_route_hour_weather(warehouse, usage_load.hours | weather_load.hours)

    return _start_union_stream(
        warehouse, "usage_with_weather", load_batch, pace, **sources
    )


def _refresh_route_hour_weather(warehouse: Warehouse, hours: set[int]) -> None:
    usage = warehouse.read_hours(tables.FACT_USAGE, hours)
    readings = warehouse.read_hours(tables.FACT_WEATHER, hours)
    trips = usage.groupBy("time_key", "route_key").agg(measures.total_trips())
    weather_means = readings.groupBy("time_key").agg(*measures.weather_means())
    warehouse.revise_hours(
        tables.ROUTE_HOUR_WEATHER, trips.join(weather_means, "time_key", "left"), hours
    )
