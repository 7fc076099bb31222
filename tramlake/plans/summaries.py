"""Precomputed summary tables that dashboards query instead of the fact tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tramlake.dashboards.fleet import activity_rollups
from tramlake.functions.times import day_start
from tramlake.operators.correlation import (
    route_weather_correlation,
    weather_correlation,
)
from tramlake.operators.frames import union_with_labels, union_all
from tramlake.operators.sketches import daily_sketches
from tramlake.operators.weather import weather_by_period
from tramlake.periods import ALL_DAYS, DateRange
from tramlake.session import run_concurrently
from tramlake.warehouse import tables, views
from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import conform_to_schema


def refresh_rollups(warehouse: Warehouse, usage: DataFrame, routes: DataFrame) -> None:
    """Overwrite the activity rollups. Distinct counts are not additive, so ``usage`` must cover the full history."""
    rollups = activity_rollups(usage, routes).withColumn(
        "service_date", col("period").try_cast("date")
    )
    warehouse.replace(tables.ACTIVITY_ROLLUPS, rollups)


def refresh_sketches(warehouse: Warehouse, reports: DataFrame) -> int:
    """Upsert sketches for each date and route in ``reports``, which must cover complete days."""
    return warehouse.upsert(tables.ROUTE_SKETCHES, daily_sketches(reports))


def store_correlations(
    warehouse: Warehouse, correlations: DataFrame, as_of: datetime
) -> int:
    """Upsert correlations with ``as_of`` as their run time. Network-wide results have a null route."""
    return warehouse.upsert(
        tables.CORRELATIONS, conform_to_schema(correlations, tables.CORRELATIONS, as_of)
    )


def _network_activity(warehouse: Warehouse) -> DataFrame:
    """Return hourly and daily trip and vehicle counts from the summary tables.

    A vehicle belongs to only one route per hour, so hourly vehicle counts are additive across routes.
    """
    count_cols = ("total_trips", "unique_vehicles")
    by_hour = views.route_hours(warehouse).groupBy(col("hour_ts").alias("period_start"))
    daily_rollups = warehouse.read(tables.ACTIVITY_ROLLUPS).filter(
        col("rollup_level") == "date"
    )
    return union_with_labels(
        {
            "hourly": by_hour.agg(*[F.sum(name).alias(name) for name in count_cols]),
            "daily": daily_rollups.select(
                day_start("service_date").alias("period_start"), *count_cols
            ),
        },
        "grain",
    )


def refresh_summaries(
    warehouse: Warehouse, as_of: datetime, sketch_days: DateRange = ALL_DAYS
) -> None:
    """Run the nightly refresh of rollups (one usage fact scan), sketches (from raw reports) and correlations."""
    run_concurrently(
        warehouse.spark,
        partial(
            refresh_rollups,
            warehouse,
            views.usage(warehouse),
            warehouse.read(tables.DIM_ROUTE),
        ),
        partial(refresh_sketches, warehouse, views.reports(warehouse, sketch_days)),
    )
    readings = views.readings(warehouse)
    activity_with_weather = _network_activity(warehouse).join(
        weather_by_period(readings), ["grain", "period_start"]
    )
    by_route = route_weather_correlation(views.route_hours(warehouse), readings)
    correlations = weather_correlation(activity_with_weather), by_route.withColumn(
        "metric_y", lit("total_trips")
    )
    store_correlations(warehouse, union_all(correlations), as_of)
