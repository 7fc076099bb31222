"""Vehicle ingestion and route performance queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tramlake.functions.times import hour_of_day
from tramlake.operators import nearest
from tramlake.operators.usage import filter_located
from tramlake.periods import ALL_DAYS, DateRange, as_utc
from tramlake.plans import catalogue, kpis, vehicles
from tramlake.queries.snapshot import SNAPSHOT_TIME, Snapshot
from tramlake.queries.warehouses import (
    warehouse_with_catalogue,
    warehouse_with_routes,
    warehouse_with_usage,
)
from tramlake.sources.files import temporary_folder
from tramlake.sources.landing import read_vehicle_feed
from tramlake.sources.replay import write_to_landing
from tramlake.warehouse import tables, views
from tramlake.warehouse.store import Warehouse

_FIGURES = (
    "total_trips",
    "unique_vehicles",
    "avg_delay_seconds",
    "total_delay_seconds",
)


def stage_vehicle_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed feed responses into typed staging reports and quarantine malformed records."""
    warehouse = Warehouse.scratch(spark)
    with temporary_folder(spark, "landing") as landing_dir:
        write_to_landing(
            Snapshot(spark, data_dir).table("vehicle_polls"), landing_dir, "json"
        )
        vehicles.stage_vehicle_polls(warehouse, read_vehicle_feed(spark, landing_dir))
    return warehouse.read(tables.VEHICLE_REPORTS)


def load_vehicle_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load positions into the usage fact table: one row per vehicle and hour, with its route and nearest stop."""
    return views.usage(warehouse_with_usage(Snapshot(spark, data_dir))).select(
        "position_id",
        "hour_ts",
        "route_id",
        "stop_id",
        "trip_id",
        "vehicle_id",
        "delay_seconds",
        "occupancy_pct",
        "events_count",
    )


def usage_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage fact table joined to its time, route and stop dimensions."""
    return views.usage(warehouse_with_usage(Snapshot(spark, data_dir))).select(
        "position_id",
        "vehicle_id",
        "delay_seconds",
        "hour_ts",
        col("calendar_date").alias("service_date"),
        col("hour_of_day").cast("int"),
        col("day_of_week").cast("int"),
        "is_weekend",
        "route_id",
        "route_name",
        "route_type",
        "agency_id",
        "stop_id",
        "stop_name",
        "zone_id",
    )


def merge_polls_into_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new polls into the usage fact table and return the route-hours whose trip count increased."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_routes(snapshot)
    vehicles.load_vehicle_facts(warehouse, snapshot.positions())
    vehicles.load_vehicle_polls(warehouse, snapshot.table("vehicle_polls"))

    join_keys = list(tables.ROUTE_HOURS.key)
    poll_usage = warehouse.read(tables.FACT_USAGE).filter(col("poll_id").isNotNull())
    added_trip_counts = poll_usage.groupBy(*join_keys).agg(
        count("*").alias("trips_added")
    )
    trips_before = (col("total_trips") - col("trips_added")).alias("trips_before")
    updated_hours = views.route_hours(warehouse).join(added_trip_counts, join_keys)
    return updated_hours.select(
        "hour_ts",
        "route_id",
        trips_before,
        "trips_added",
        "total_trips",
        "unique_vehicles",
    )


def build_transport_events(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build the cleaned event layer, in which every row has a route, a stop and a timestamp."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    catalogue.load_stop_dimension(warehouse, snapshot.table("gtfs_stops_raw"))
    vehicles.load_transport_events(warehouse, snapshot.positions(), as_of=as_of)
    return warehouse.read(tables.TRANSPORT_EVENTS).drop(
        "poll_id", "list_index", "bearing", "speed_kmh"
    )


def nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every position that has coordinates to its nearest stop."""
    snapshot = Snapshot(spark, data_dir)
    matched = nearest.nearest_stop(
        filter_located(snapshot.positions()), snapshot.stops()
    )
    return matched.select("position_id", "stop_id", "squared_distance")


def route_hourly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts, vehicle counts and delays by route and hour."""
    return Snapshot(spark, data_dir).performance()


def refresh_route_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill the daily route KPIs, then run the nightly refresh for the previous day."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_routes(snapshot)
    vehicles.append_usage(warehouse, snapshot.positions())
    kpis.catch_up_route_kpis(warehouse, as_of)
    kpis.refresh_route_kpis(warehouse, as_of)
    return views.star_view(warehouse, tables.ROUTE_DAYS).select(
        "service_date", "route_id", *_FIGURES
    )


def refresh_activity_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Populate the long-format KPI table with per-route and per-stop metrics for every completed day."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_catalogue(snapshot)
    vehicles.append_usage(warehouse, snapshot.positions())
    kpis.refresh_activity_kpis(warehouse, as_of, DateRange.before(as_utc(as_of).date()))
    activity_kpis = views.star_view(warehouse, tables.KPI_DAILY["activity"])
    return activity_kpis.select(
        "kpi_date", "route_id", "stop_id", "metric_name", "metric_value"
    )


def refresh_fleet_utilization(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill daily vehicle-hours, kilometres and peak fleet size per route, then refresh the previous day."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_routes(snapshot)
    vehicles.store_reports(warehouse, snapshot.positions().drop("raw_data"))
    kpis.refresh_fleet_utilization(warehouse, as_of, ALL_DAYS)
    kpis.refresh_fleet_utilization(warehouse, as_of)
    return warehouse.read(tables.FLEET_UTILIZATION)


def scan_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 23, 6, tzinfo=UTC),
    end: datetime = datetime(2025, 1, 6, tzinfo=UTC),
) -> DataFrame:
    """Append positions to a date-partitioned table in morning and afternoon batches, then scan a time range."""
    positions = Snapshot(spark, data_dir).positions()
    warehouse = Warehouse.scratch(spark)
    is_afternoon = coalesce(hour_of_day("recorded_at") >= 12, lit(False))
    warehouse.append(tables.VEHICLE_POSITIONS, positions.filter(~is_afternoon))
    warehouse.append(tables.VEHICLE_POSITIONS, positions.filter(is_afternoon))
    return warehouse.scan(tables.VEHICLE_POSITIONS, start, end).select(
        "position_id",
        "vehicle_id",
        "route_id",
        "latitude",
        "longitude",
        "delay_seconds",
        "recorded_at",
    )
