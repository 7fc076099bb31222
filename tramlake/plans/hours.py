"""Time dimension maintenance."""

import threading
from collections.abc import Collection
from datetime import date, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tramlake.operators.hours import (
    add_calendar_attributes,
    observed_hours,
    build_time_spine,
)
from tramlake.operators.merge import insert_if_absent
from tramlake.periods import hours_of_date
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse

_TIME_DIMENSION_LOCK = threading.Lock()


class LoadResult(NamedTuple):
    """The number of rows written by a fact load and the time keys covered by its batch."""

    rows: int
    hours: set[int]


def _keys(warehouse: Warehouse, hours: set[int]) -> DataFrame:
    return warehouse.spark.createDataFrame(
        pa.table({"time_key": pa.array(sorted(hours), pa.int64())})
    ).coalesce(1)


def register_hours(warehouse: Warehouse, hours: set[int]) -> None:
    """Insert missing time keys into the time dimension. A lock serializes concurrent loads."""
    with _TIME_DIMENSION_LOCK:
        existing_keys = (
            warehouse.read_hours(tables.DIM_TIME, hours).select("time_key").collect()
        )
        if missing_keys := hours.difference(key for (key,) in existing_keys):
            warehouse.append(
                tables.DIM_TIME, add_calendar_attributes(_keys(warehouse, missing_keys))
            )


def flag_holidays(warehouse: Warehouse, holidays: Collection[date]) -> int:
    """Set ``is_holiday`` for every hour of the given dates, inserting missing hours. Other columns are unchanged."""
    holiday_keys = _keys(
        warehouse, {key for day in holidays for key in hours_of_date(day)}
    )
    with _TIME_DIMENSION_LOCK:
        return warehouse.upsert(
            tables.DIM_TIME,
            add_calendar_attributes(holiday_keys, holidays),
            update_cols=["is_holiday"],
        )


def extend_time_dimension(
    warehouse: Warehouse,
    df: DataFrame,
    as_of: datetime,
    holidays: Collection[date] = (),
) -> int:
    """Insert the hours observed in ``df``, plus those from one week before to two days after ``as_of``."""
    time_spine = build_time_spine(warehouse.spark, as_of, holidays=holidays)
    hours = insert_if_absent(
        observed_hours(df, holidays=holidays), time_spine, tables.DIM_TIME.key
    )
    return warehouse.insert_new(tables.DIM_TIME, hours)
