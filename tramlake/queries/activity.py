"""Queries for fleet, route and stop activity and trends."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tramlake.dashboards import fleet, trends
from tramlake.operators import delays, sketches
from tramlake.operators.nearest import nearest_stop
from tramlake.operators.usage import first_per_hour, filter_usable_reports
from tramlake.periods import DateRange, as_utc
from tramlake.plans import summaries
from tramlake.queries.snapshot import SNAPSHOT_TIME, Snapshot
from tramlake.session import checkpoint
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse

COMPARED_PERIODS = {
    "summer": DateRange(date(2024, 7, 1), date(2024, 8, 31)),
    "pilot": DateRange(date(2024, 10, 1), date(2024, 11, 30)),
    "december": DateRange(date(2024, 12, 1), date(2024, 12, 31)),
    "holidays": DateRange(date(2024, 12, 23), date(2025, 1, 5)),
    "january": DateRange(date(2025, 1, 1), date(2025, 1, 31)),
}


def fleet_status_now(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the dashboard KPIs for vehicles active now and routes active today."""
    snapshot = Snapshot(spark, data_dir)
    today = as_utc(as_of).date()
    as_of_filter = col("recorded_at") <= as_utc(as_of)
    # Duplicates affect neither the latest hour nor its distinct vehicle count, so skip deduplication.
    # Scan the full history only if there are no usable reports for today.
    reports = filter_usable_reports(snapshot.positions(DateRange.single(today))).filter(
        as_of_filter
    )
    if reports.isEmpty():
        reports = filter_usable_reports(snapshot.positions()).filter(as_of_filter)
    vehicles = fleet.active_vehicles(reports, as_of)
    routes = fleet.active_routes(
        snapshot.usage(DateRange.single(today)).filter(as_of_filter), today
    )
    return vehicles.withColumn("active_routes", routes.scalar())


def vehicles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active vehicles for all 24 hours of each day."""
    return fleet.vehicles_by_hour(Snapshot(spark, data_dir).vehicle_hours())


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by distinct vehicle count."""
    snapshot = Snapshot(spark, data_dir)
    return fleet.top_routes(snapshot.usage(), snapshot.routes())


def route_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by transport mode."""
    snapshot = Snapshot(spark, data_dir)
    return fleet.route_type_distribution(snapshot.usage(), snapshot.routes())


def speed_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean speed in km/h by route and hour of day."""
    return fleet.speed_by_route(Snapshot(spark, data_dir).routed_positions())


def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum delay per route."""
    return fleet.delay_by_route(Snapshot(spark, data_dir).usage())


def route_drill_down(
    spark: SparkSession, data_dir: str, route_id: str | None = None
) -> DataFrame:
    """Return daily activity, delay and stops served for one route, defaulting to the top-ranked route."""
    snapshot = Snapshot(spark, data_dir)
    usage = snapshot.usage().select(
        "hour_ts", "route_id", "vehicle_id", "delay_seconds", "latitude", "longitude"
    )
    if route_id is None:
        usage = checkpoint(usage)
        top_route = fleet.top_routes(usage, snapshot.routes(), k=1).first()
        route_id = top_route.route_id if top_route else None
    return fleet.route_days(
        nearest_stop(fleet.filter_by_route(usage, route_id), snapshot.stops())
    )


def busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fifty busiest stops with their coordinates."""
    snapshot = Snapshot(spark, data_dir)
    stops = checkpoint(snapshot.stops())
    return fleet.busiest_stops(
        nearest_stop(first_per_hour(snapshot.positions()), stops), stops
    )


def dashboard_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute activity by date, mode and route, with subtotals."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    summaries.refresh_rollups(warehouse, snapshot.usage(), snapshot.routes())
    return warehouse.read(tables.ACTIVITY_ROLLUPS).drop("service_date")


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of activity by hour of day."""
    return trends.hourly_activity(Snapshot(spark, data_dir).vehicle_hours())


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips, vehicles and active routes per day."""
    return trends.daily_trend(Snapshot(spark, data_dir).usage())


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average weekday and weekend activity by hour of day."""
    return trends.weekday_vs_weekend(Snapshot(spark, data_dir).vehicle_hours())


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly activity with the week-over-week change."""
    return trends.weekly_trend(Snapshot(spark, data_dir).vehicle_hours())


def monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity with the month-over-month change."""
    return trends.monthly_comparison(Snapshot(spark, data_dir).vehicle_hours())


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot activity into one row per day of week and one column per hour."""
    return trends.hourly_heatmap(Snapshot(spark, data_dir).vehicle_hours())


def compare_periods(
    spark: SparkSession,
    data_dir: str,
    periods: Mapping[str, DateRange] = COMPARED_PERIODS,
) -> DataFrame:
    """Compare activity and delay across date ranges, which may overlap."""
    positions = Snapshot(spark, data_dir).positions(
        DateRange.spanning(periods.values())
    )
    return trends.compare_periods(first_per_hour(positions), periods)


def delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route-hours whose delay is an outlier against the route's trailing seven-day baseline."""
    return delays.delay_anomalies(Snapshot(spark, data_dir).performance())


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay percentiles per route and for the whole network."""
    return delays.delay_percentiles(Snapshot(spark, data_dir).routed_positions())


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles and trip ids per route and month from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    summaries.refresh_sketches(warehouse, Snapshot(spark, data_dir).routed_positions())
    return sketches.monthly_estimates(warehouse.read(tables.ROUTE_SKETCHES))
