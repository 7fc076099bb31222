"""Operational jobs on a preloaded warehouse. Each job reopens the warehouse and reads only persisted data."""

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tramlake.dashboards.board import Board
from tramlake.dashboards.overview import compare_filters
from tramlake.periods import DateRange
from tramlake.plans import hours, kpis, outlook, summaries, vehicles
from tramlake.plans.operate import operate
from tramlake.queries.snapshot import SNAPSHOT_TIME, Snapshot
from tramlake.queries.warehouses import warehouse_with_history, warehouse_with_routes
from tramlake.session import run_concurrently
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse

HOLIDAYS = (date(2024, 12, 25), date(2024, 12, 26), date(2025, 1, 1))


def operate_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (SNAPSHOT_TIME - timedelta(1), SNAPSHOT_TIME),
) -> DataFrame:
    """Run the nightly load and retention at each run time, and report expired and retained row counts per layer."""
    warehouse = Warehouse.scratch(spark)
    for as_of in run_times:
        operate(spark, data_dir, warehouse.root, as_of)
    return warehouse.read(tables.TABLE_SIZES)


def publish_route_outlook(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (
        datetime(2025, 1, 8, tzinfo=UTC),
        datetime(2025, 1, 12, tzinfo=UTC),
    ),
) -> DataFrame:
    """Publish week-ahead trip and delay risk forecasts per route and hour; later runs update overlapping hours."""
    warehouse = warehouse_with_history(Snapshot(spark, data_dir))
    for as_of in run_times:
        outlook.publish_route_outlook(Warehouse(spark, warehouse.root), as_of)
    return warehouse.read(tables.ROUTE_OUTLOOK)


def serve_dashboards(
    spark: SparkSession,
    data_dir: str,
    earlier: DateRange = DateRange(date(2024, 12, 16), date(2024, 12, 29)),
    later: DateRange = DateRange(date(2024, 12, 30), date(2025, 1, 12)),
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Compare six dashboard charts across two date ranges, using stored history and precomputed tables."""
    warehouse = warehouse_with_history(Snapshot(spark, data_dir))
    nightly_jobs = (kpis.catch_up_route_kpis, summaries.refresh_summaries)
    run_concurrently(spark, *[partial(job, warehouse, as_of) for job in nightly_jobs])
    return compare_filters(
        Board(Warehouse(spark, warehouse.root), as_of), earlier, later
    )


def holiday_service_impact(
    spark: SparkSession, data_dir: str, holidays: Collection[date] = HOLIDAYS
) -> DataFrame:
    """Flag holidays in the time dimension, and compare each route's holiday service with its non-holiday baseline."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_routes(snapshot)
    vehicles.load_vehicle_facts(warehouse, snapshot.positions())
    hours.flag_holidays(warehouse, holidays)
    date_range = DateRange(min(holidays, default=None), max(holidays, default=None))
    return Board(warehouse, SNAPSHOT_TIME, date_range).chart("holiday_service_impact")
