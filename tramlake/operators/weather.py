"""Transform weather observations into hourly readings and join them with transport usage."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tramlake.functions import measures
from tramlake.functions.times import DAY_SECONDS, HOUR_SECONDS, hour_start, period_start
from tramlake.operators.frames import flag_malformed
from tramlake.operators.lookups import join_dimension
from tramlake.operators.ranking import first_per_key

GRAIN_SECONDS = {"hourly": HOUR_SECONDS, "daily": DAY_SECONDS}
GRAINS = tuple(GRAIN_SECONDS)


def newest_first() -> list[Column]:
    """Return the sort order that puts the latest observation first: by event time, then by load time."""
    return [desc("recorded_at"), desc("loaded_at"), desc("observation_id")]


def get_latest_hourly_readings(observations: DataFrame) -> DataFrame:
    """Return the latest observation per location and hour, so that reloads are not double-counted."""
    by_hour = observations.withColumn("hour_ts", hour_start("recorded_at"))
    return first_per_key(
        by_hour, ["location_code"], newest_first(), per_hour_of="recorded_at"
    )


def drop_late(observations: DataFrame, max_age: timedelta) -> DataFrame:
    """Keep only observations that were less than ``max_age`` old on arrival."""
    return observations.filter(
        col("recorded_at") > _shift_timestamp("loaded_at", -max_age)
    )


def is_future_reading() -> Column:
    return col("recorded_at") > col("loaded_at")


def is_stale_reading(max_age: timedelta) -> Column:
    return col("loaded_at") > _shift_timestamp("recorded_at", max_age)


def flag_untimely(observations: DataFrame, max_age: timedelta) -> DataFrame:
    """Flag future-dated and late-arriving observations with a ``reason``."""
    return flag_malformed(
        observations, {"future": is_future_reading(), "late": is_stale_reading(max_age)}
    )


def _shift_timestamp(ts: str, offset: timedelta) -> Column:
    # Use epoch arithmetic, since adding an interval would be affected by DST in the session time zone.
    return timestamp_micros(unix_micros(ts) + offset // timedelta(microseconds=1))


def build_weather_type_dimension(weather_types: DataFrame) -> DataFrame:
    """Deduplicate weather types by code to prevent fan-out when they are joined to readings."""
    return first_per_key(weather_types, ["weather_code"], ["weather_key"])


def resolve_weather_type(readings: DataFrame, weather_types: DataFrame) -> DataFrame:
    """Add ``weather_key``, ``description`` and ``severity``; they are null for an unmatched code."""
    return join_dimension(
        readings,
        weather_types,
        "weather_code",
        spread_by=["location_code", "recorded_at"],
    )


def weather_condition() -> Column:
    """Return the chart label for a resolved reading: its description, or 'Unknown' if null."""
    return coalesce("description", lit("Unknown")).alias("weather_condition")


def explode_by_grain(
    hourly_rows: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Explode each row into one row per grain, adding ``grain`` and ``period_start``."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("hour_ts", GRAIN_SECONDS[grain]).alias("period_start"),
        )
        for grain in grains
    ]
    return hourly_rows.select(inline(array(*periods)), "*")


def hourly_weather(readings: DataFrame) -> DataFrame:
    """Compute hourly means of the four weather measures across all locations."""
    return readings.groupBy("hour_ts").agg(*measures.weather_means())


def weather_by_period(readings: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Compute the reading count and mean measures per period across all locations."""
    periods = explode_by_grain(readings, grains).groupBy("grain", "period_start")
    return periods.agg(measures.reading_count(), *measures.weather_means())


def align_usage_weather(
    usage: DataFrame, readings: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Join network activity with mean weather for the periods present in both.

    Both sides are aggregated to one row per period first to prevent join fan-out.
    """
    # Usage is already unique per vehicle and hour, so only coarser grains need a distinct count.
    is_hourly = col("grain") == "hourly"
    vehicle_id = col("vehicle_id")
    vehicle_count = count(when(is_hourly, vehicle_id)) + count_distinct(
        when(~is_hourly, vehicle_id)
    )
    periods = explode_by_grain(usage, grains).groupBy("grain", "period_start")
    transport = periods.agg(
        measures.total_trips(), vehicle_count.alias("unique_vehicles")
    )
    return transport.join(
        weather_by_period(readings, grains), ["grain", "period_start"]
    )
