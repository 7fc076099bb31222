"""Incremental warehouse pipeline: load new data, apply retention, and report table sizes."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tramlake.operators.frames import union_with_labels
from tramlake.periods import as_utc
from tramlake.plans import catalogue, vehicles, weather
from tramlake.plans.batches import consume_once, load_new_responses
from tramlake.plans.build import run_jobs
from tramlake.plans.retention import apply_retention
from tramlake.session import run_concurrently
from tramlake.sources.inputs import read_input
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import Table, conform_to_schema

# Tables included in each run's size report, keyed by their name in the report.
WATCHED_TABLES = {
    "staged_vehicle_polls": tables.VEHICLE_POLLS,
    "staged_weather_polls": tables.WEATHER_POLLS,
    "raw_reports": tables.VEHICLE_POSITIONS,
    "raw_weather": tables.WEATHER_OBSERVATIONS,
    "usage_fact": tables.FACT_USAGE,
    "weather_fact": tables.FACT_WEATHER,
}


def operate(
    spark: SparkSession, landing_folder: str, warehouse_folder: str, as_of: datetime
) -> None:
    """Run one incremental load from the input tables in the landing folder. All state is stored in the warehouse.

    The first run backfills the typed historical data. Every run loads unprocessed responses received up to
    ``as_of`` and then applies retention. Each step is logged with its row count. A rerun with the same
    ``as_of`` resumes after a failure and is otherwise a no-op.
    """
    warehouse, as_of = Warehouse(spark, warehouse_folder), as_utc(as_of)
    source = partial(read_input, spark, landing_folder)

    def load_dimensions() -> int:
        gtfs_row_count = catalogue.load_dimensions(
            warehouse, source("gtfs_routes_raw"), source("gtfs_stops_raw")
        )
        return gtfs_row_count + weather.load_weather_types(
            warehouse, source("weather_types")
        )

    def backfill_history() -> int:
        load_reports = partial(
            vehicles.backfill_vehicles, warehouse, source("vehicle_positions")
        )
        load_readings = partial(
            weather.load_observations, warehouse, source("weather_observations")
        )
        return sum(run_concurrently(spark, load_reports, load_readings))

    def load_weather(polls: DataFrame) -> int:
        return weather.load_observations(
            warehouse, weather.ingest_weather_polls(warehouse, polls)
        )

    def load_responses() -> int:
        loaders = {
            "vehicle_polls": partial(vehicles.load_vehicle_polls, warehouse),
            "weather_polls": load_weather,
        }
        load_tasks = [
            partial(
                load_new_responses,
                warehouse,
                feed,
                source(feed).filter(col("received_at") <= as_of),
                load,
            )
            for feed, load in loaders.items()
        ]
        return sum(run_concurrently(spark, *load_tasks))

    jobs = {
        "load_dimensions": load_dimensions,
        "backfill_history": partial(
            consume_once, warehouse, "history", backfill_history
        ),
        "load_responses": load_responses,
        "apply_retention": partial(apply_retention, warehouse, as_of),
        "report_table_sizes": partial(
            report_table_sizes, Warehouse(spark, warehouse_folder), as_of
        ),
    }
    run_jobs(warehouse, jobs, as_of)


def report_table_sizes(warehouse: Warehouse, as_of: datetime) -> int:
    """Record each monitored table's remaining row count, oldest date and number of rows expired by this run."""
    expiry_log = warehouse.read(tables.EXPIRED_DAYS).filter(
        col("run_time") == as_utc(as_of)
    )

    def get_table_stats(table: Table) -> DataFrame:
        expired_count = expiry_log.filter(col("table_name") == table.name).agg(
            F.sum("row_count")
        )
        stats = warehouse.read(table).agg(
            count("*").alias("rows_readable"), F.min(table.day()).alias("oldest_date")
        )
        return stats.withColumn(
            "rows_expired", coalesce(expired_count.scalar(), lit(0))
        )

    sizes = union_with_labels(
        {name: get_table_stats(table) for name, table in WATCHED_TABLES.items()},
        "table_name",
    )
    return warehouse.insert_new(
        tables.TABLE_SIZES, conform_to_schema(sizes, tables.TABLE_SIZES, as_of)
    )
