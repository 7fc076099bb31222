"""Queries for the impact of weather on transport usage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tramlake.dashboards import impact
from tramlake.operators import correlation, weather
from tramlake.plans.summaries import store_correlations
from tramlake.queries.snapshot import SNAPSHOT_TIME, Snapshot
from tramlake.settings import WEATHER_MEASURES
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse


def _round_trip_correlations(correlations: DataFrame, as_of: datetime) -> DataFrame:
    warehouse = Warehouse.scratch(correlations.sparkSession)
    store_correlations(warehouse, correlations, as_of)
    return warehouse.read(tables.CORRELATIONS).select(*correlations.columns)


def align_usage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join network activity to weather at hourly and daily grain."""
    snapshot = Snapshot(spark, data_dir)
    return weather.align_usage_weather(snapshot.vehicle_hours(), snapshot.readings())


def usage_vs_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly time series of active vehicles and temperature."""
    snapshot = Snapshot(spark, data_dir)
    return impact.usage_vs_temperature(snapshot.vehicle_hours(), snapshot.readings())


def rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean hourly activity in wet and dry hours."""
    snapshot = Snapshot(spark, data_dir)
    return impact.rain_impact(snapshot.vehicle_hours(), snapshot.readings())


def weather_impact_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's hourly activity and delay under different weather conditions."""
    snapshot = Snapshot(spark, data_dir)
    return impact.weather_impact_by_route(
        snapshot.usage(), snapshot.described(snapshot.readings())
    )


def weather_correlation(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Correlate network activity with each weather measure at hourly and daily grain, including p-values."""
    return _round_trip_correlations(
        correlation.weather_correlation(align_usage_weather(spark, data_dir)), as_of
    )


def route_weather_correlation(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Correlate trips per route with each weather measure at hourly and daily grain, including p-values."""
    snapshot = Snapshot(spark, data_dir)
    return _round_trip_correlations(
        correlation.route_weather_correlation(
            snapshot.performance(), snapshot.readings()
        ),
        as_of,
    )


def weather_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation between network trips and each weather measure."""
    return correlation.weather_rank_correlation(align_usage_weather(spark, data_dir))


def usage_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of hourly network trips on the four weather measures."""
    snapshot = Snapshot(spark, data_dir)
    hourly_df = weather.align_usage_weather(
        snapshot.vehicle_hours(), snapshot.readings(), ["hourly"]
    )
    regression_df = correlation.fit_least_squares(
        hourly_df, list(WEATHER_MEASURES), "total_trips"
    )
    return regression_df.withColumnRenamed("row_count", "hour_count")
