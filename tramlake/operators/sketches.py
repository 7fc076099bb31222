"""Approximate distinct counts from daily HyperLogLog sketches that can be merged over any longer period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
)

from tramlake.functions.columns import label_subtotal
from tramlake.functions.times import utc_date
from tramlake.settings import ALL_ROUTES

# 2**14 HyperLogLog buckets: at most 16 kB per sketch, with a standard error of 0.8%.
_LOG_BUCKETS = 14


def daily_sketches(reports: DataFrame) -> DataFrame:
    """Compute the report count and sketches of non-empty vehicle and trip ids per date and route."""
    return (
        reports.filter(col("recorded_at").isNotNull())
        .groupBy(utc_date("recorded_at").alias("service_date"), "route_id")
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg(nullif("vehicle_id", lit("")), _LOG_BUCKETS).alias(
                "vehicles"
            ),
            hll_sketch_agg(nullif("trip_id", lit("")), _LOG_BUCKETS).alias("trip_ids"),
        )
    )


def monthly_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month and route, with subtotals over all months and over all routes."""
    return (
        sketches.withColumns(
            {"month": date_format("service_date", "yyyy-MM"), "route": col("route_id")}
        )
        .cube("month", "route")
        .agg(
            label_subtotal("month", "all").alias("period"),
            label_subtotal("route", ALL_ROUTES).alias("route_id"),
            F.sum("reports").alias("reports"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias("approx_vehicles"),
            hll_sketch_estimate(hll_union_agg("trip_ids")).alias("approx_trip_ids"),
        )
        .drop("month", "route")
    )
