"""Hourly and daily performance metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from tramlake.functions import measures
from tramlake.functions.numbers import rounded_mean
from tramlake.functions.times import key_hour, utc_date
from tramlake.operators.frames import metrics_to_long
from tramlake.operators.hours import attach_day_key

WEATHER_KPI_NAMES = ("avg_temp_day", "total_precip_day", "wind_speed_avg_day")
ACTIVITY_KPI_NAMES = (
    "total_trips",
    "unique_vehicles",
    "avg_delay_seconds",
    "total_delay_seconds",
)

_KPI_KEYS = ("kpi_date", "route_key", "stop_key")


def _delay_aggregates() -> list[Column]:
    return [
        rounded_mean("delay_seconds").alias("avg_delay_seconds"),
        F.sum("delay_seconds").alias("total_delay_seconds"),
    ]


def route_hourly_performance(
    usage: DataFrame, keys: Sequence[str] = ("hour_ts", "route_id")
) -> DataFrame:
    """Aggregate trips, vehicles and delay by the hour and route columns given in ``keys``."""
    return usage.groupBy(*keys).agg(
        measures.total_trips(), measures.hourly_vehicle_count(), *_delay_aggregates()
    )


def route_daily_performance(fact: DataFrame) -> DataFrame:
    """Aggregate trips, vehicles and delay from the usage fact table by ``service_date`` and ``route_key``."""
    grouped = attach_day_key(fact).groupBy(
        utc_date(key_hour("day_key")).alias("service_date"), "route_key"
    )
    return grouped.agg(
        measures.total_trips(), measures.unique_vehicles(), *_delay_aggregates()
    )


def activity_daily_kpis(fact: DataFrame) -> DataFrame:
    """Compute daily trip, vehicle and delay KPIs per route and per stop, in long format.

    Route rows have a null ``stop_key``, and stop rows have a null ``route_key``.
    """
    daily = (
        fact.withColumn("kpi_date", utc_date(key_hour("time_key")))
        .groupingSets([["kpi_date", "route_key"], ["kpi_date", "stop_key"]], *_KPI_KEYS)
        .agg(measures.total_trips(), measures.unique_vehicles(), *_delay_aggregates())
        .dropna("all", subset=["route_key", "stop_key"])
    )
    return metrics_to_long(daily, _KPI_KEYS, ACTIVITY_KPI_NAMES)


def weather_daily_kpis(readings: DataFrame) -> DataFrame:
    """Compute mean temperature, total precipitation and mean wind speed per date and location, in long format."""

    def exact_mean(measure: str) -> Column:
        return try_divide(F.sum(measure), count(measure))

    aggregates = (
        exact_mean("temperature_c"),
        F.sum("precipitation_mm"),
        exact_mean("wind_speed_ms"),
    )
    daily = readings.groupBy(
        utc_date("hour_ts").alias("kpi_date"), "location_code"
    ).agg(
        *[
            aggregate.cast("decimal(18,4)").alias(name)
            for name, aggregate in zip(WEATHER_KPI_NAMES, aggregates)
        ]
    )
    return metrics_to_long(daily, ["kpi_date", "location_code"], WEATHER_KPI_NAMES)
