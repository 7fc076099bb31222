"""Exact counts of active vehicles and routes in one-hour windows that slide every ten minutes.

Spark's sliding ``window`` would duplicate every report six times for each distinct count. Instead, the
ten-minute slots in which a vehicle reported are encoded as one bitmask per hour.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    call_function,
    col,
    count_if,
    inline,
    lit,
    pmod,
    shiftleft,
    struct,
    timestamp_seconds,
)

from tramlake.functions.routes import is_known_route
from tramlake.functions.times import HOUR_SECONDS, periods_since_epoch
from tramlake.operators.hours import attach_time_key
from tramlake.operators.usage import filter_usable_reports

_SLOT_SECONDS = 600
_SLOTS = HOUR_SECONDS // _SLOT_SECONDS


def hourly_sightings(positions: DataFrame) -> DataFrame:
    """Build a bitmask of ``slots`` with a usable report per hour, vehicle and route. Bit 0 is the first slot."""
    slot = pmod(periods_since_epoch("recorded_at", _SLOT_SECONDS), _SLOTS).cast("int")
    grouped = attach_time_key(filter_usable_reports(positions)).groupBy(
        "time_key", "vehicle_id", "route_id"
    )
    return grouped.agg(bit_or(call_function("shiftleft", lit(1), slot)).alias("slots"))


def active_fleet(sightings: DataFrame) -> DataFrame:
    """Count active vehicles and routes per non-empty window, with the ``time_key`` of the window's start hour."""
    # Windows extend into the next hour, so that hour's slots are shifted into the higher bits.
    current_hour = struct("time_key", "slots")
    previous_hour = struct(
        (col("time_key") - 1).alias("time_key"),
        shiftleft("slots", _SLOTS).alias("slots"),
    )
    bitmasks = (
        sightings.unpivot(
            ["time_key", "slots"], ["vehicle_id", "route_id"], "kind", "member"
        )
        .dropna(subset="member")
        .select("kind", "member", inline(array(current_hour, previous_hour)))
        .groupBy("time_key", "kind", "member")
        .agg(bit_or("slots").alias("slots"))
    )
    counts = bitmasks.groupBy("time_key").agg(
        array(*map(_window_counts, range(_SLOTS))).alias("windows")
    )
    return (
        counts.select("time_key", inline("windows")).filter("occupied").drop("occupied")
    )


def _window_counts(first_slot: int) -> Column:
    start = col("time_key") * HOUR_SECONDS + first_slot * _SLOT_SECONDS
    is_active = col("slots").bitwiseAND((1 << _SLOTS) - 1 << first_slot) != 0
    is_vehicle = col("kind") == "vehicle_id"
    return struct(
        timestamp_seconds(start).alias("window_start"),
        timestamp_seconds(start + HOUR_SECONDS).alias("window_end"),
        count_if(is_active & is_vehicle).alias("active_vehicles"),
        count_if(is_active & ~is_vehicle & is_known_route("member")).alias(
            "active_routes"
        ),
        bool_or(is_active).alias("occupied"),
    )
