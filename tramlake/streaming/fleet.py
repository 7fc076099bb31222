"""Streaming jobs that track fleet activity from a landing folder of vehicle positions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, explode
from pyspark.sql.streaming import StreamingQuery

from tramlake.operators.hours import attach_time_key, checkpoint_with_hours
from tramlake.operators.sessions import merge_sessions, build_partial_sessions
from tramlake.operators.sightings import active_fleet, hourly_sightings
from tramlake.operators.usage import (
    drop_existing_vehicles,
    first_per_hour,
    resolve_route,
)
from tramlake.periods import DateRange, date_of_hour
from tramlake.session import checkpoint
from tramlake.sources.landing import read_position_stream
from tramlake.streaming.runner import TEN_MINUTES, TriggerConfig, start_stream
from tramlake.warehouse import tables
from tramlake.warehouse.partitions import partition_name
from tramlake.warehouse.store import Warehouse


def stream_first_per_hour(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = TEN_MINUTES
) -> StreamingQuery:
    """Append one row per vehicle and clock hour: the earliest report in the first batch that contains one.

    No state is kept between batches. A past hour is read from the table only when a report arrives for it.
    """
    table = tables.FIRST_REPORTS

    def process_batch(positions: DataFrame, _batch_id: int) -> None:
        first_reports, hours = checkpoint_with_hours(
            attach_time_key(first_per_hour(positions).select(*table.columns))
        )
        existing_reports = attach_time_key(warehouse.read_hours(table, hours))
        warehouse.append(
            table, drop_existing_vehicles(first_reports, existing_reports), hours
        )

    positions = read_position_stream(warehouse.spark, folder, pace.batch_bytes)
    return start_stream(warehouse, "first_reports", positions, process_batch, pace)


def stream_active_fleet(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = TEN_MINUTES
) -> StreamingQuery:
    """Maintain sliding-window counts of active vehicles and routes, regardless of how late a poll arrives.

    An exact distinct count in streaming state would hold all of a window's vehicles in one row. Instead, each
    batch appends its hourly vehicle sightings and recomputes the windows that overlap its hours.
    """

    def process_batch(positions: DataFrame, _batch_id: int) -> None:
        routes = warehouse.read(tables.DIM_ROUTE)
        sightings, hours = checkpoint_with_hours(
            resolve_route(hourly_sightings(positions), routes)
        )
        # A retried batch appends duplicate sightings, which do not affect distinct counts.
        warehouse.append(tables.SIGHTINGS, sightings, hours)

        window_starts = hours | {hour - 1 for hour in hours}
        window_sightings = warehouse.read_hours(
            tables.SIGHTINGS, window_starts | {hour + 1 for hour in hours}
        )
        warehouse.revise_hours(
            tables.ACTIVE_FLEET, active_fleet(window_sightings), window_starts
        )

    positions = read_position_stream(warehouse.spark, folder, pace.batch_bytes)
    return start_stream(warehouse, "active_fleet", positions, process_batch, pace)


def stream_vehicle_sessions(
    warehouse: Warehouse, folder: str, pace: TriggerConfig = TEN_MINUTES
) -> StreamingQuery:
    """Maintain one row per session, including open sessions. Late reports extend or merge existing sessions.

    The table is partitioned by session end, so an on-time batch reads only the last day or two regardless of
    session length. Only partitions that gain or lose a session are rewritten.
    """
    table = tables.VEHICLE_SESSIONS

    def process_batch(positions: DataFrame, batch_id: int) -> None:
        new_sessions, hours = checkpoint_with_hours(
            attach_time_key(build_partial_sessions(positions), "session_start")
        )
        if not hours:
            return
        existing_sessions = warehouse.read(
            table, DateRange(first=date_of_hour(min(hours) - 1))
        )
        sessions = checkpoint(merge_sessions(existing_sessions, new_sessions, batch_id))
        end_dates = array_append(
            col("former_ends").cast("array<string>"), partition_name(table)
        )
        changed_days_df = (
            sessions.filter(col("last_batch") == batch_id)
            .select(explode(end_dates))
            .distinct()
        )
        changed_days = [day for (day,) in changed_days_df.collect()]
        warehouse.replace_partitions(
            table,
            sessions.filter(partition_name(table).isin(changed_days)),
            changed_days,
        )

    positions = read_position_stream(warehouse.spark, folder, pace.batch_bytes)
    return start_stream(warehouse, "sessions", positions, process_batch, pace)
