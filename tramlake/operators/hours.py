"""Rows and keys of the hourly time dimension."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, pmod

from tramlake.functions.times import (
    HOUR_SECONDS,
    calendar_attributes,
    key_hour,
    time_key,
)
from tramlake.periods import as_utc
from tramlake.session import checkpoint


def attach_time_key(df: DataFrame, time_col: str = "recorded_at") -> DataFrame:
    """Add the ``time_key`` of each row's hour."""
    return df.withColumn("time_key", time_key(time_col))


def attach_day_key(df: DataFrame) -> DataFrame:
    """Add ``day_key``, the time key of hour 0 of each row's date, whether or not that hour has data."""
    return df.withColumn("day_key", col("time_key") - pmod("time_key", 24))


def checkpoint_with_hours(df: DataFrame) -> tuple[DataFrame, set[int]]:
    """Checkpoint a batch and collect its distinct time keys in the same pass.

    The set stays small regardless of row count: a year has 8,760 keys.
    """
    observation = Observation()
    batch = checkpoint(df.observe(observation, collect_set("time_key").alias("hours")))
    return batch, set(observation.get["hours"])


def add_calendar_attributes(
    time_keys: DataFrame, holidays: Collection[date] = ()
) -> DataFrame:
    """Add the time dimension's calendar attributes, derived from ``time_key``."""
    return time_keys.withColumns(
        calendar_attributes(key_hour("time_key"), holidays=holidays)
    )


def observed_hours(
    df: DataFrame, time_col: str = "recorded_at", holidays: Collection[date] = ()
) -> DataFrame:
    """Return one dimension row for each distinct hour in ``df``."""
    time_keys = attach_time_key(df.filter(col(time_col).isNotNull()), time_col).select(
        "time_key"
    )
    return add_calendar_attributes(time_keys.distinct(), holidays)


def build_time_spine(
    spark: SparkSession,
    as_of: datetime,
    days_back: int = 7,
    days_forward: int = 2,
    holidays: Collection[date] = (),
) -> DataFrame:
    """Return one dimension row per hour from ``days_back`` before ``as_of`` to ``days_forward`` after, inclusive."""
    as_of_key = int(as_utc(as_of).timestamp() // HOUR_SECONDS)
    time_keys = spark.range(
        as_of_key - 24 * days_back, as_of_key + 24 * days_forward + 1, numPartitions=1
    )
    return add_calendar_attributes(time_keys.toDF("time_key"), holidays)
