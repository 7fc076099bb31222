"""Delay anomaly detection and percentiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx, sqrt

from tramlake.functions.columns import label_subtotal
from tramlake.functions.routes import is_known_route
from tramlake.operators.hours import attach_time_key
from tramlake.settings import ALL_ROUTES

BASELINE_DAYS = 7

_PERCENTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}


def delay_anomalies(
    performance: DataFrame,
    baseline_hours: int = 24 * BASELINE_DAYS,
    min_hours: int = 6,
    threshold: int = 3,
) -> DataFrame:
    """Return route-hours whose delay is more than ``threshold`` standard deviations from the route's trailing mean.

    The input has one row per route and hour, so busy routes do not skew the window partitions.
    """
    route_window = Window.partitionBy("route_id").orderBy("time_key")

    def baseline_sum(value: Column) -> Column:
        # Subtract two cumulative sums, because Spark would re-aggregate a sliding frame for every row.
        sum_to_end, sum_before_start = (
            coalesce(
                F.sum(value).over(
                    route_window.rangeBetween(Window.unboundedPreceding, -offset)
                ),
                lit(0),
            )
            for offset in (1, baseline_hours + 1)
        )
        return sum_to_end - sum_before_start

    delay = col("avg_delay_seconds").cast("decimal(10,0)")
    route_delays = performance.filter(is_known_route() & delay.isNotNull())
    with_baseline = attach_time_key(route_delays, "hour_ts").withColumns(
        {
            "n": baseline_sum(lit(1)),
            "total": baseline_sum(delay),
            "squares": baseline_sum(delay * delay),
        }
    )

    # Use exact integer arithmetic so that floating-point error cannot flag a z-score equal to the threshold.
    n, total = col("n"), col("total")
    scaled_var = n * col("squares") - total * total
    scaled_dev = n * delay - total
    outlier = (
        (n >= min_hours)
        & (scaled_var > 0)
        & (scaled_dev * scaled_dev * (n - 1) > scaled_var * n * threshold**2)
    )
    stddev = sqrt(scaled_var.cast("double") / (n * (n - 1)))
    return with_baseline.filter(outlier).select(
        "hour_ts",
        "route_id",
        "avg_delay_seconds",
        n.alias("baseline_hours"),
        (total.cast("double") / n).alias("baseline_mean"),
        stddev.alias("baseline_sd"),
        (scaled_dev.cast("double") / n / stddev).alias("z_score"),
    )


def delay_percentiles(reports: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 delay per route and overall, with a relative rank error of 1/accuracy."""
    estimates = percentile_approx(
        "delay_seconds", list(_PERCENTILES.values()), accuracy
    )
    return (
        reports.filter(col("delay_seconds").isNotNull())
        .withColumnRenamed("route_id", "route")
        .rollup("route")
        .agg(
            label_subtotal("route", ALL_ROUTES).alias("route_id"),
            count("*").alias("reports"),
            *[estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)],
        )
        .drop("route")
    )
