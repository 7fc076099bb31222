"""Queries for the route, stop and time dimensions."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, map_values, size, try_element_at, when

from tramlake.operators.catalogue import classify_changes
from tramlake.operators.frames import union_with_labels
from tramlake.plans import catalogue, hours
from tramlake.queries.snapshot import SNAPSHOT_TIME, Snapshot
from tramlake.queries.warehouses import warehouse_with_catalogue, warehouse_with_routes
from tramlake.session import checkpoint
from tramlake.sources.files import temporary_folder
from tramlake.sources.gtfs import ROUTES_MEMBER, read_gtfs_archives
from tramlake.sources.replay import land_archives
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse


@contextmanager
def _read_delivered_records(snapshot: Snapshot) -> Iterator[DataFrame]:
    with temporary_folder(snapshot.spark, "deliveries") as landing_dir:
        land_archives(snapshot.table("gtfs_archives"), landing_dir)
        yield read_gtfs_archives(snapshot.spark, landing_dir)


def _read_dimension_entries(warehouse: Warehouse) -> DataFrame:
    """Union the route and stop dimensions, using common key, id and name columns."""
    dimensions = {"route": tables.DIM_ROUTE, "stop": tables.DIM_STOP}
    renamed = {
        name: warehouse.read(table).withColumnsRenamed(
            {f"{name}_{suffix}": f"entry_{suffix}" for suffix in ("key", "id", "name")}
        )
        for name, table in dimensions.items()
    }
    return union_with_labels(renamed, "dimension")


def stage_gtfs_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and stage the GTFS archives, and return every staged route and stop record."""
    warehouse = Warehouse.scratch(spark)
    with _read_delivered_records(Snapshot(spark, data_dir)) as records:
        catalogue.stage_deliveries(warehouse, records)
    staged = {
        member: warehouse.read(table)
        for member, table in catalogue.STAGING_TABLES.items()
    }

    def get_field(route_field: str, stop_field: str) -> Column:
        return try_element_at(
            "cells",
            when(col("member") == ROUTES_MEMBER, route_field).otherwise(stop_field),
        )

    return (
        union_with_labels(staged, "member")
        .withColumn("cells", from_json("payload", "map<string,string>"))
        .select(
            "archive_id",
            "member",
            "record_no",
            "loaded_at",
            get_field("route_id", "stop_id").alias("entry_id"),
            get_field("route_long_name", "stop_name").alias("entry_name"),
            size(F.filter(map_values("cells"), lambda value: value != "")).alias(
                "filled_cells"
            ),
            "payload",
        )
    )


def load_route_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged GTFS routes into the route dimension."""
    return (
        warehouse_with_routes(Snapshot(spark, data_dir))
        .read(tables.DIM_ROUTE)
        .drop("route_key")
    )


def load_stop_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged GTFS stops into the stop dimension, excluding stations and entrances."""
    warehouse = Warehouse.scratch(spark)
    catalogue.load_stop_dimension(
        warehouse, Snapshot(spark, data_dir).table("gtfs_stops_raw")
    )
    return warehouse.read(tables.DIM_STOP).drop("stop_key")


def refresh_gtfs_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert routes and stops from the GTFS archives, and label each row as inserted, updated or unchanged."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_catalogue(snapshot)
    metadata_cols = ("entry_key", "valid_from", "valid_to")
    before = checkpoint(_read_dimension_entries(warehouse).drop(*metadata_cols))
    with _read_delivered_records(snapshot) as records:
        catalogue.load_gtfs_dimensions(warehouse, records)
    return classify_changes(
        before,
        _read_dimension_entries(warehouse).drop(*metadata_cols),
        ["dimension", "entry_id"],
    )


def stable_dimension_keys(
    spark: SparkSession,
    data_dir: str,
    first_build: datetime = datetime(2024, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Return each dimension row's surrogate key after the initial load and after all subsequent GTFS loads."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    routes = snapshot.table("gtfs_routes_raw")
    stops = snapshot.table("gtfs_stops_raw")
    join_keys = ["dimension", "entry_id"]

    def load_and_read_keys(condition: Column, key_alias: str) -> DataFrame:
        catalogue.load_dimensions(
            warehouse, routes.filter(condition), stops.filter(condition)
        )
        return _read_dimension_entries(warehouse).select(
            *join_keys, col("entry_key").alias(key_alias)
        )

    before = checkpoint(
        load_and_read_keys(col("loaded_at") < first_build, "key_before")
    )
    after = load_and_read_keys(col("loaded_at") >= first_build, "key_after")
    existed = col("key_before").isNotNull().alias("existed_before")
    return after.join(before, join_keys, "left").select(
        *join_keys, existed, "key_before", "key_after"
    )


def extend_time_dimension(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Populate the time dimension with every observed hour, the past week and the next two days."""
    warehouse = Warehouse.scratch(spark)
    hours.extend_time_dimension(warehouse, Snapshot(spark, data_dir).positions(), as_of)
    return warehouse.read(tables.DIM_TIME).drop("time_key")
