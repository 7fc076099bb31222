"""Week-ahead forecasting based on each route's daily and weekly seasonality."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
)

from tramlake.functions.routes import is_known_route
from tramlake.functions.times import (
    hour_of_day,
    is_weekend,
    key_hour,
    time_key,
    utc_date,
)
from tramlake.periods import as_utc, midnight

WEEK_HOURS = 168


def fit_weekly_profiles(
    performance_df: DataFrame,
    cutoff: datetime,
    half_life_days: float = 14,
    daily_weight: float = 2,
) -> DataFrame:
    """Estimate ``predicted_trips`` per hour-of-week ``slot`` for each known route with trips before the cutoff hour.

    The estimate is the route's exponentially weighted mean for that hour of the week. Since a few weeks are a
    small sample, it is shrunk towards the mean for that hour across all weekdays (or all weekend days), which is
    weighted as ``daily_weight`` recent weeks. Hours in which only other routes ran count as zero trips; hours in
    which no route ran are treated as outages and excluded.
    """
    hours_from_cutoff = time_key("hour_ts") - time_key(lit(as_utc(cutoff)))
    history_df = performance_df.filter(
        is_known_route() & (hours_from_cutoff < 0)
    ).select(
        "route_id",
        "hour_ts",
        "total_trips",
        pmod(time_key("hour_ts"), WEEK_HOURS).alias("slot"),
        F.pow(2.0, hours_from_cutoff / (24 * half_life_days)).alias("weight"),
    )
    exposure_df = (
        history_df.select("hour_ts", "slot", "weight")
        .distinct()
        .groupBy("slot")
        .agg(F.sum("weight").alias("weeks"))
    )
    trips_df = history_df.groupBy("route_id", "slot").agg(
        F.sum(col("weight") * col("total_trips")).alias("trips")
    )
    route_slots_df = (
        history_df.select("route_id")
        .distinct()
        .withColumn("slot", explode(sequence(lit(0), lit(WEEK_HOURS - 1))))
        .join(trips_df, ["route_id", "slot"], "left")
        .join(exposure_df, "slot", "left")
        .fillna(0)
        .withColumn("hour_ts", key_hour("slot"))
    )

    window = Window.partitionBy(
        "route_id", is_weekend(utc_date("hour_ts")), hour_of_day("hour_ts")
    )
    daily_mean = coalesce(
        try_divide(F.sum("trips").over(window), F.sum("weeks").over(window)), lit(0.0)
    )
    estimate = try_divide(
        col("trips") + daily_weight * daily_mean, col("weeks") + daily_weight
    )
    return route_slots_df.select(
        "route_id", "slot", coalesce(estimate, lit(0.0)).alias("predicted_trips")
    )


def predict_next_week(profiles_df: DataFrame, start: datetime) -> DataFrame:
    """Return each route's ``predicted_trips`` for 168 hours, beginning with the hour that contains ``start``."""
    start_key = time_key(lit(as_utc(start)))
    hour_ts = key_hour(start_key + pmod(col("slot") - start_key, WEEK_HOURS))
    return profiles_df.select(hour_ts.alias("hour_ts"), "route_id", "predicted_trips")


def seasonal_forecast(performance_df: DataFrame, start_date: date) -> DataFrame:
    """Forecast the week beginning on ``start_date`` from the history before that date."""
    return predict_next_week(
        fit_weekly_profiles(performance_df, midnight(start_date)), midnight(start_date)
    )
