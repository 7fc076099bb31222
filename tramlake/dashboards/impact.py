"""Impact of weather on transport activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, mode, try_divide

from tramlake.functions import measures
from tramlake.operators.weather import (
    align_usage_weather,
    hourly_weather,
    weather_condition,
)


def usage_vs_temperature(usage: DataFrame, readings: DataFrame) -> DataFrame:
    """Join hourly vehicle counts to mean temperature, with nulls where either feed has a gap."""
    hourly_counts = usage.groupBy("hour_ts").agg(measures.hourly_vehicle_count())
    return hourly_counts.join(
        hourly_weather(readings).select("hour_ts", "temperature_c"), "hour_ts", "full"
    )


def rain_impact(usage: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute mean hourly activity for hours with and without precipitation."""
    return (
        align_usage_weather(usage, readings, ["hourly"])
        .dropna(subset="precipitation_mm")
        .groupBy((col("precipitation_mm") > 0).alias("is_wet"))
        .agg(
            count("*").alias("hour_count"),
            avg("total_trips").alias("avg_trips"),
            avg("unique_vehicles").alias("avg_vehicles"),
        )
    )


def weather_impact_by_route(usage: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute activity and delay per route and weather condition, using each hour's most frequent condition."""
    hourly_conditions = readings.groupBy("hour_ts").agg(
        mode(weather_condition(), deterministic=True).alias("weather_condition")
    )
    hourly_route_totals = usage.groupBy("hour_ts", "route_id").agg(
        count("*").alias("trips"),
        F.sum("delay_seconds").alias("delay"),
        count("delay_seconds").alias("delays"),
    )
    return (
        hourly_route_totals.join(hourly_conditions, "hour_ts")
        .groupBy("route_id", "weather_condition")
        .agg(
            count("*").alias("active_hours"),
            F.sum("trips").alias("total_trips"),
            avg("trips").alias("avg_hourly_trips"),
            try_divide(F.sum("delay"), F.sum("delays")).alias("avg_delay_seconds"),
        )
    )
