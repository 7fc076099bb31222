"""Hourly, daily, weekly and monthly activity trends."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count_if,
    date_sub,
    explode,
    lag,
    size,
    trunc,
    try_divide,
    when,
)

from tramlake.functions import measures
from tramlake.functions.columns import true_condition_names
from tramlake.functions.times import (
    day_of_week,
    hour_of_day,
    in_date_range,
    is_weekend,
    iso_week_start,
    utc_date,
)
from tramlake.operators.frames import literal_rows
from tramlake.periods import DateRange


def hourly_activity(usage: DataFrame) -> DataFrame:
    """Compute activity and share of total trips per hour of day, across all dates."""
    return (
        usage.groupBy(hour_of_day("hour_ts").alias("hour_of_day"))
        .agg(measures.total_trips(), measures.unique_vehicles())
        .withColumn("share", measures.share_of_total("total_trips"))
    )


def daily_trend(usage: DataFrame) -> DataFrame:
    """Count trips, distinct vehicles and known routes per date."""
    by_date = usage.groupBy(utc_date("hour_ts").alias("service_date"))
    return by_date.agg(
        measures.total_trips(),
        measures.unique_vehicles(),
        measures.active_route_count(),
    )


def weekday_vs_weekend(usage: DataFrame) -> DataFrame:
    """Compute mean activity per hour for weekdays and weekends. Missing hours on a date with usage count as zero."""
    service_date = utc_date("hour_ts")
    hourly_totals = usage.groupBy("hour_ts").agg(
        measures.total_trips(), measures.hourly_vehicle_count()
    )
    day_count = size(
        collect_set(service_date).over(Window.partitionBy(is_weekend(service_date)))
    ).cast("bigint")
    return (
        hourly_totals.withColumn("day_count", day_count)
        .groupBy(
            is_weekend(service_date).alias("is_weekend"),
            hour_of_day("hour_ts").alias("hour_of_day"),
            "day_count",
        )
        .agg(
            F.sum("total_trips").alias("total_trips"),
            (F.sum("total_trips") / col("day_count")).alias("avg_trips"),
            (F.sum("unique_vehicles") / col("day_count")).alias("avg_vehicles"),
        )
    )


def _with_period_change(
    totals: DataFrame, start_col: str, previous_start: Column
) -> DataFrame:
    """Add the period-over-period change in trips. The unpartitioned window processes only one row per period."""
    window = Window.orderBy(start_col)
    previous_trips = when(
        lag(start_col).over(window) == previous_start, lag("total_trips").over(window)
    )
    change = col("total_trips") - previous_trips
    return totals.withColumns(
        {"trips_change": change, "trips_change_pct": change * 100 / previous_trips}
    )


def _avg_daily_trips() -> Column:
    return try_divide("total_trips", "active_days")


def weekly_trend(usage: DataFrame) -> DataFrame:
    """Compute activity per ISO week (starting Monday) and week-over-week change. Weeks are not split at year end."""
    by_week = usage.groupBy(iso_week_start(utc_date("hour_ts")).alias("week_start"))
    totals = by_week.agg(measures.total_trips(), measures.unique_vehicles())
    return _with_period_change(totals, "week_start", date_sub("week_start", 7))


def monthly_comparison(usage: DataFrame) -> DataFrame:
    """Compute activity per calendar month and month-over-month change."""
    totals = (
        usage.groupBy(trunc(utc_date("hour_ts"), "month").alias("month_start"))
        .agg(measures.total_trips(), measures.unique_vehicles(), measures.active_days())
        .withColumn("avg_daily_trips", _avg_daily_trips())
    )
    return _with_period_change(totals, "month_start", add_months("month_start", -1))


def hourly_heatmap(usage: DataFrame) -> DataFrame:
    """Count trips per day of week, pivoted into one column per hour of day."""
    pivot_cols = [
        count_if(col("hour") == hour).alias(f"h{hour:02d}") for hour in range(24)
    ]
    trip_times = usage.select(
        day_of_week(utc_date("hour_ts")).alias("day_of_week"),
        hour_of_day("hour_ts").alias("hour"),
    )
    return trip_times.groupBy("day_of_week").agg(*pivot_cols)


def compare_periods(usage: DataFrame, periods: Mapping[str, DateRange]) -> DataFrame:
    """Compute activity and delay for each named period. Periods may overlap or be empty."""
    matching_periods = true_condition_names(
        {
            name: in_date_range(utc_date("hour_ts"), date_range)
            for name, date_range in periods.items()
        }
    )
    totals = (
        usage.withColumn("period_name", explode(matching_periods))
        .groupBy("period_name")
        .agg(
            measures.total_trips(),
            measures.unique_vehicles(),
            measures.active_days(),
            measures.mean_delay(),
        )
    )
    count_cols = ["total_trips", "unique_vehicles", "active_days"]
    return (
        literal_rows(usage.sparkSession, [{"period_name": name} for name in periods])
        .join(totals, "period_name", "left")
        .fillna(0, count_cols)
        .select(
            "period_name",
            *count_cols,
            _avg_daily_trips().alias("avg_daily_trips"),
            "avg_delay_seconds",
        )
    )
