"""Weather ingestion and dashboard queries."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tramlake.dashboards import weather as charts
from tramlake.operators import weather_feed
from tramlake.operators.frames import split_malformed
from tramlake.plans import kpis, weather
from tramlake.queries.snapshot import SNAPSHOT_TIME, Snapshot
from tramlake.settings import WEATHER_MEASURES
from tramlake.sources.files import temporary_folder
from tramlake.sources.landing import read_weather_feed
from tramlake.sources.replay import write_to_landing
from tramlake.warehouse import tables, views
from tramlake.warehouse.store import Warehouse


def parse_weather_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed weather responses and store the valid ones as typed observations."""
    warehouse = Warehouse.scratch(spark)
    with temporary_folder(spark, "landing") as landing_dir:
        write_to_landing(
            Snapshot(spark, data_dir).table("weather_polls"), landing_dir, "json"
        )
        observations = weather.ingest_weather_polls(
            warehouse, read_weather_feed(spark, landing_dir)
        )
    weather.store_observations(warehouse, observations)
    return warehouse.read(tables.WEATHER_OBSERVATIONS).select(
        col("observation_id").alias("poll_id"),
        "location_code",
        "recorded_at",
        "loaded_at",
        *WEATHER_MEASURES,
        "weather_code",
    )


def parse_weather_matching_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse weather polls, keeping zeros, using hourly values for the observed hour and converting wind from km/h."""
    polls = Snapshot(spark, data_dir).table("weather_polls")
    parsed = weather_feed.parse_weather(
        polls, zero_is_missing=False, hourly_pick="matching", wind_unit="km/h"
    )
    observations, _ = split_malformed(parsed)
    return observations.select(
        "poll_id", "location_code", "recorded_at", "hourly_index", *WEATHER_MEASURES
    )


def latest_weather_payloads(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest 200 weather responses from the last two days."""
    latest = weather_feed.get_latest_payloads(
        Snapshot(spark, data_dir).table("weather_polls"), as_of
    )
    return latest.select(
        "poll_id", "batch_rank", "location_code", "received_at", "payload"
    )


def latest_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the responses' hourly arrays and return the latest forecast per location and hour."""
    return weather_feed.get_latest_hourly_forecast(
        Snapshot(spark, data_dir).table("weather_polls")
    )


def load_weather_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load responses and stored observations into the weather fact table: one row per location and hour."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    weather.load_weather_types(warehouse, snapshot.table("weather_types"))
    weather.backfill_weather(
        warehouse, snapshot.table("weather_polls"), snapshot.observations()
    )
    return views.readings(warehouse).select(
        "location_code",
        "hour_ts",
        "observation_id",
        *WEATHER_MEASURES,
        "weather_code",
        "description",
        "severity",
    )


def refresh_weather_kpis(
    spark: SparkSession,
    data_dir: str,
    backfill_at: datetime = datetime(2025, 1, 10, 2, tzinfo=UTC),
    refreshes_at: Sequence[datetime] = (datetime(2025, 1, 14, 2, tzinfo=UTC),),
) -> DataFrame:
    """Backfill the daily weather KPIs, then refresh the trailing week as the nightly job does."""
    observations = Snapshot(spark, data_dir).observations()
    warehouse = Warehouse.scratch(spark)
    kpis.refresh_weather_kpis(
        warehouse, backfill_at, days_back=None, observations=observations
    )
    for as_of in refreshes_at:
        kpis.refresh_weather_kpis(warehouse, as_of, observations=observations)
    return warehouse.read(tables.KPI_DAILY["weather"]).drop("route_key", "stop_key")


def current_conditions(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest temperature, humidity, wind speed and condition for each location."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.described(
        charts.current_weather(snapshot.observations(), as_of)
    ).select(
        "location_code",
        "recorded_at",
        "temperature_c",
        "humidity_pct",
        "wind_speed_ms",
        "description",
    )


def weather_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's mean temperature and humidity by day and week."""
    return charts.weather_trends(Snapshot(spark, data_dir).readings())


def weather_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of readings per weather condition."""
    snapshot = Snapshot(spark, data_dir)
    return charts.weather_distribution(snapshot.described(snapshot.readings()))


def wind_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean and maximum wind speed by hour of day."""
    return charts.wind_by_hour(Snapshot(spark, data_dir).readings())


def humidity_vs_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean humidity and temperature for a scatter plot."""
    return charts.humidity_vs_temperature(Snapshot(spark, data_dir).readings())
