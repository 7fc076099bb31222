"""Named aggregate expressions shared by the usage and weather reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from tramlake.functions.numbers import convert_speed, measure_mean
from tramlake.functions.routes import is_known_route
from tramlake.functions.times import hour_of_day, utc_date
from tramlake.settings import WEATHER_MEASURES


def total_trips() -> Column:
    """Count trips, defined as usage rows (one per vehicle per hour) rather than distinct trip ids."""
    return count("*").alias("total_trips")


def unique_vehicles() -> Column:
    return count_distinct("vehicle_id").alias("unique_vehicles")


def hourly_vehicle_count() -> Column:
    """Count distinct vehicles in a single-hour group, relying on usage having one row per vehicle per hour."""
    return count("vehicle_id").alias("unique_vehicles")


def active_route_count() -> Column:
    """Count distinct routes, excluding the unknown member."""
    return count_distinct(when(is_known_route(), col("route_id"))).alias(
        "active_routes"
    )


def active_days() -> Column:
    return count_distinct(utc_date("hour_ts")).alias("active_days")


def active_hours() -> Column:
    """Count distinct hours of the day, using a 24-bit mask to avoid an extra shuffle."""
    hour_bit = call_function("shiftleft", lit(1), hour_of_day("hour_ts"))
    return bit_count(bit_or(hour_bit)).cast("bigint").alias("active_hours")


def mean_delay() -> Column:
    return avg("delay_seconds").alias("avg_delay_seconds")


def mean_speed() -> Column:
    return convert_speed(measure_mean("speed"), "m/s", "km/h").alias("avg_speed_kmh")


def reading_count() -> Column:
    return count("*").alias("readings")


def weather_means() -> list[Column]:
    """Return the mean of each weather measure, aliased to the measure's name."""
    return [measure_mean(measure).alias(measure) for measure in WEATHER_MEASURES]


def share_of_total(count_col: str) -> Column:
    """Return each row's fraction of the column total. The window is unpartitioned, so use on small results only."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy())
