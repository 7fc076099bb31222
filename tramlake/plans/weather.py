"""Load weather data into staging, the raw layer and the hourly fact table."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from tramlake.operators.frames import split_malformed, union_all
from tramlake.operators.hours import attach_time_key, checkpoint_with_hours
from tramlake.operators.polls import deduplicate_polls
from tramlake.operators.ranking import first_per_key
from tramlake.operators.weather import (
    drop_late,
    get_latest_hourly_readings,
    newest_first,
    resolve_weather_type,
    build_weather_type_dimension,
)
from tramlake.operators.weather_feed import parse_weather
from tramlake.plans.hours import LoadResult, register_hours
from tramlake.plans.quarantine import quarantine
from tramlake.session import checkpoint, run_concurrently
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse

# The hourly job loads observations that arrive this late into the raw layer but not the fact table.
LATE_WEATHER_THRESHOLD = timedelta(days=2)

# parse_weather, or a partial of it with other options.
Parser = Callable[..., DataFrame]


def load_weather_types(warehouse: Warehouse, weather_types: DataFrame) -> int:
    """Upsert the weather codes and their descriptions."""
    return warehouse.upsert(
        tables.DIM_WEATHER_TYPE, build_weather_type_dimension(weather_types)
    )


def stage_weather_polls(warehouse: Warehouse, polls: DataFrame) -> DataFrame:
    """Deduplicate and stage raw responses. Returns all distinct responses, including those already staged."""
    responses, hours = checkpoint_with_hours(
        attach_time_key(deduplicate_polls(polls), "received_at")
    )
    warehouse.insert_new(tables.WEATHER_POLLS, responses, hours)
    return responses


def quarantine_responses(warehouse: Warehouse, rejected: DataFrame) -> int:
    return quarantine(warehouse, "weather", rejected, "poll_id", "loaded_at")


def ingest_weather_polls(
    warehouse: Warehouse, polls: DataFrame, parse: Parser = parse_weather
) -> DataFrame:
    """Stage responses and parse them once, quarantine malformed ones and return the valid ones as observations."""
    observations, rejected = split_malformed(
        checkpoint(parse(stage_weather_polls(warehouse, polls), distinct=True))
    )
    quarantine_responses(warehouse, rejected)
    return observations.withColumnRenamed("poll_id", "observation_id").drop(
        "hourly_index", "raw_data"
    )


def store_observations(warehouse: Warehouse, observations: DataFrame) -> int:
    """Deduplicate observations and insert the new ones into the raw layer."""
    deduplicated = first_per_key(observations, ["observation_id"], ["loaded_at"])
    return warehouse.insert_new(tables.WEATHER_OBSERVATIONS, deduplicated)


def upsert_readings(warehouse: Warehouse, observations: DataFrame) -> LoadResult:
    """Upsert observations into the fact table, keeping the latest per location and hour regardless of load order."""

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return first_per_key(
            existing.unionByName(incoming), tables.FACT_WEATHER.key, newest_first()
        )

    readings, hours = checkpoint_with_hours(
        attach_time_key(get_latest_hourly_readings(observations))
    )
    register_hours(warehouse, hours)
    facts = resolve_weather_type(readings, warehouse.read(tables.DIM_WEATHER_TYPE))
    return LoadResult(
        warehouse.rewrite(tables.FACT_WEATHER, facts, merge_latest), hours
    )


def load_observations(
    warehouse: Warehouse, observations: DataFrame, admitted: DataFrame | None = None
) -> int:
    """Load observations into the raw layer and upsert them (or only ``admitted``, if given) into the fact table."""
    load_raw = partial(store_observations, warehouse, observations)
    load_facts = partial(
        upsert_readings, warehouse, observations if admitted is None else admitted
    )
    _, result = run_concurrently(warehouse.spark, load_raw, load_facts)
    return result.rows


def load_weather_polls(
    warehouse: Warehouse,
    polls: DataFrame,
    horizon: timedelta = LATE_WEATHER_THRESHOLD,
    parse: Parser = parse_weather,
) -> int:
    """Run the hourly job: stage responses, load the raw layer and upsert all but late arrivals into the fact table."""
    observations = ingest_weather_polls(warehouse, polls, parse)
    return load_observations(
        warehouse, observations, admitted=drop_late(observations, horizon)
    )


def backfill_weather(warehouse: Warehouse, polls: DataFrame, history: DataFrame) -> int:
    """Load responses together with typed historical observations, without filtering out late arrivals."""
    return load_observations(
        warehouse, union_all([history, ingest_weather_polls(warehouse, polls)])
    )
