"""The cleaned transport event layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    timestamp_seconds,
    when,
)

from tramlake.functions.numbers import convert_speed
from tramlake.functions.routes import normalize_route_id
from tramlake.operators.frames import flag_malformed
from tramlake.operators.nearest import StopIndex

# 9999-12-31 23:59:59 UTC. A larger vehicle timestamp cannot be in epoch seconds.
_MAX_EPOCH_SECONDS = 253_402_300_799


def to_transport_events(reports: DataFrame, stop_index: StopIndex) -> DataFrame:
    """Convert each raw report to an event, setting ``reason`` if its time, location, route or stop is missing.

    ``reason`` does not depend on the matched stop, so rejected rows can be listed without running the stop search.
    """
    epoch = col("last_update_time")
    backfill_event_id = concat(lit("position-"), col("position_id").cast("string"))
    events = stop_index.match(reports.drop("raw_data")).withColumns(
        {
            "event_id": coalesce(
                backfill_event_id, concat_ws("-", lit("poll"), "poll_id", "list_index")
            ),
            "route_id": normalize_route_id(),
            "speed_kmh": convert_speed("speed", "m/s", "km/h"),
            "source_timestamp": timestamp_seconds(
                when(epoch.between(1, _MAX_EPOCH_SECONDS), epoch)
            ),
        }
    )
    return flag_malformed(
        events.drop("speed", "last_update_time", "squared_distance"),
        {
            "no_time": col("recorded_at").isNull(),
            "no_location": col("latitude").isNull() | col("longitude").isNull(),
            "no_route": coalesce("route_id", lit("")) == "",
            "no_stop": lit(stop_index.is_empty),
        },
    )
