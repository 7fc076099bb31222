"""Queries for data quality and retention."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit

from tramlake.functions.numbers import parse_number
from tramlake.functions.routes import normalize_route_id
from tramlake.functions.times import time_key
from tramlake.operators import quality
from tramlake.operators.catalogue import extract_payload_columns
from tramlake.operators.frames import union_with_labels, split_malformed, union_all
from tramlake.operators.vehicle_feed import parse_vehicle_polls
from tramlake.operators.weather_feed import parse_weather
from tramlake.plans import retention
from tramlake.plans.quality import audit_tables, report_feed_quality
from tramlake.plans.vehicles import quarantine_reports
from tramlake.plans.weather import quarantine_responses
from tramlake.queries.snapshot import SNAPSHOT_TIME, Snapshot
from tramlake.queries.warehouses import warehouse_with_usage
from tramlake.session import run_concurrently
from tramlake.warehouse import tables, views
from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import Table


def quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run data quality rules on positions and weather, and log pass/fail counts and sample rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    report_feed_quality(warehouse, snapshot.positions(), snapshot.observations(), as_of)
    return warehouse.read(tables.QUALITY_RESULTS)


def audit_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the usage star schema, and validate its stored tables against not-null, range and key constraints."""
    warehouse = warehouse_with_usage(Snapshot(spark, data_dir))
    audit_tables(
        warehouse, as_of, [tables.FACT_USAGE, *tables.FACT_USAGE.foreign_keys.values()]
    )
    return warehouse.read(tables.QUALITY_RESULTS)


def rejected_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return all malformed feed responses and vehicle records."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _, malformed_reports = split_malformed(
        parse_vehicle_polls(snapshot.table("vehicle_polls"))
    )
    _, malformed_responses = split_malformed(
        parse_weather(snapshot.table("weather_polls"))
    )
    quarantine_reports(warehouse, malformed_reports)
    quarantine_responses(warehouse, malformed_responses)
    return (
        views.quarantined_records(warehouse)
        .withColumnRenamed("source_id", "poll_id")
        .drop("raw_data")
    )


def check_vehicle_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag positions with coordinates outside the service area, invalid bearings or future timestamps."""
    return quality.check_vehicle_ranges(Snapshot(spark, data_dir).positions())


def check_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag observations that are out of range, future-dated or stale on arrival."""
    return quality.check_weather_readings(Snapshot(spark, data_dir).observations())


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of route IDs and weather codes against their dimension tables."""
    snapshot = Snapshot(spark, data_dir)
    routes = snapshot.routes()
    weather_types = snapshot.table("weather_types")
    foreign_keys = {
        "vehicle_positions": (normalize_route_id(), routes, "route_id"),
        "route_predictions": ("route_id", routes, "route_id"),
        "weather_observations": ("weather_code", weather_types, "weather_code"),
    }
    missing_keys = {
        name: quality.check_references(
            snapshot.table(name), foreign_key, dimension, key
        ).select("missing_value", lit(key).alias("column_name"), "row_count")
        for name, (foreign_key, dimension, key) in foreign_keys.items()
    }
    return union_with_labels(missing_keys, "table_name")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys in the input tables."""
    snapshot = Snapshot(spark, data_dir)

    def check_unique_per_load(name: str, id_col: str) -> DataFrame:
        return quality.check_unique(
            extract_payload_columns(snapshot.table(name), id_col), ["loaded_at", id_col]
        )

    duplicate_stats = {
        "vehicle_positions": quality.check_unique(
            snapshot.positions(), ["vehicle_id", time_key("recorded_at")]
        ),
        "weather_observations": quality.check_unique(
            snapshot.observations(), ["location_code", "recorded_at"]
        ),
        "gtfs_routes_raw": check_unique_per_load("gtfs_routes_raw", "route_id"),
        "gtfs_stops_raw": check_unique_per_load("gtfs_stops_raw", "stop_id"),
        "weather_types": quality.check_unique(
            snapshot.table("weather_types"), ["weather_code"]
        ),
        "route_predictions": quality.check_unique(
            snapshot.table("route_predictions"), tables.PREDICTIONS.key
        ),
    }
    return union_with_labels(duplicate_stats, "table_name")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input rows that violate the warehouse's not-null and calendar range constraints."""
    snapshot = Snapshot(spark, data_dir)
    constraints = {
        "vehicle_positions": (
            ["position_id"],
            quality.not_null_rules(["route_id", "recorded_at"]),
        ),
        "route_predictions": (
            tables.PREDICTIONS.key,
            quality.not_null_rules(["predicted_trips"])
            | {"hour_range": quality.out_of_range("hour_of_day")},
        ),
        "demand_export": (
            ["line_no"],
            {
                "day_of_week_range": quality.out_of_range(
                    "day_of_week", parse_number("day_of_week")
                )
            },
        ),
    }
    violations = {
        name: quality.list_violations(
            snapshot.table(name), rules, "constraint_name"
        ).select(concat_ws("|", *key_cols).alias("row_ref"), "constraint_name")
        for name, (key_cols, rules) in constraints.items()
    }
    return union_with_labels(violations, "table_name")


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged positions with usage for each day, including days with no data."""
    snapshot = Snapshot(spark, data_dir)
    return quality.load_coverage(snapshot.positions(), snapshot.usage())


def apply_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Apply retention to stored copies of the staging and raw tables, and report dropped and retained row counts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    targets = {
        "vehicle_polls": tables.VEHICLE_POLLS,
        "weather_polls": tables.WEATHER_POLLS,
        "vehicle_positions": tables.VEHICLE_POSITIONS,
        "weather_observations": tables.WEATHER_OBSERVATIONS,
    }
    run_concurrently(
        spark,
        *[
            partial(warehouse.append, targets[name], snapshot.table(name))
            for name in targets
        ]
    )
    retention.apply_retention(warehouse, as_of, targets.values())
    expired_days = warehouse.read(tables.EXPIRED_DAYS).filter("removed")

    def summarize_retention(table: Table) -> DataFrame:
        dropped_counts = expired_days.filter(col("table_name") == table.name).select(
            "row_count"
        )
        retained_timestamps = warehouse.read(table).select(
            table.instant().alias("kept_time")
        )
        return union_all([dropped_counts, retained_timestamps]).agg(
            lit(table.retention_days).alias("retention_days"),
            coalesce(F.sum("row_count"), lit(0)).alias("rows_dropped"),
            count("row_count").alias("days_dropped"),
            count_if(col("row_count").isNull()).alias("rows_kept"),
            F.min("kept_time").alias("oldest_kept"),
        )

    return union_with_labels(
        {name: summarize_retention(table) for name, table in targets.items()},
        "table_name",
    )
