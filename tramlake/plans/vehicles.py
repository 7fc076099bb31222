"""Load vehicle reports into staging, the raw and event layers, the usage fact table and hourly route performance."""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tramlake.operators.events import to_transport_events
from tramlake.operators.frames import split_malformed
from tramlake.operators.hours import attach_time_key, checkpoint_with_hours
from tramlake.operators.kpis import route_hourly_performance
from tramlake.operators.merge import surrogate_key
from tramlake.operators.polls import WHOLE_RESPONSE_INDEX, deduplicate_polls
from tramlake.operators.usage import (
    drop_existing_vehicles,
    first_per_hour,
    resolve_route,
)
from tramlake.operators.vehicle_feed import parse_vehicle_polls
from tramlake.plans.batches import consume_once
from tramlake.plans.catalogue import get_stop_index
from tramlake.plans.hours import LoadResult, register_hours
from tramlake.plans.quarantine import quarantine
from tramlake.session import checkpoint, run_concurrently
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import conform_to_schema

log = logging.getLogger(__name__)

# Loads a batch of valid reports downstream, given the batch's hours, and returns the number of rows inserted.
ReportLoader = Callable[[Warehouse, DataFrame, set[int]], int]


def quarantine_reports(
    warehouse: Warehouse, rejected: DataFrame, hours: Collection[int] = ()
) -> int:
    return quarantine(warehouse, "vehicle", rejected, "poll_id", "recorded_at", hours)


def stage_vehicle_polls(warehouse: Warehouse, polls: DataFrame) -> int:
    """Stage valid reports with their raw JSON and quarantine the rest. Restaging a response is idempotent."""
    reports, rejected = split_malformed(checkpoint(parse_vehicle_polls(polls)))
    stage_reports = partial(warehouse.insert_new, tables.VEHICLE_REPORTS, reports)
    return run_concurrently(
        warehouse.spark, stage_reports, partial(quarantine_reports, warehouse, rejected)
    )[0]


def store_reports(
    warehouse: Warehouse, reports: DataFrame, hours: Collection[int] = ()
) -> int:
    """Insert new reports into the raw layer, including their coordinates, bearing and speed."""
    return warehouse.insert_new(tables.VEHICLE_POSITIONS, reports, hours)


def load_transport_events(
    warehouse: Warehouse,
    reports: DataFrame,
    hours: Collection[int] = (),
    as_of: datetime | None = None,
) -> int:
    """Load backfilled or polled reports into the event layer, and quarantine those missing a required value."""
    raw = conform_to_schema(reports, tables.VEHICLE_POSITIONS)
    events, incomplete = split_malformed(
        to_transport_events(raw, get_stop_index(warehouse))
    )
    source = coalesce(col("position_id").cast("string"), "poll_id")
    incomplete = (
        incomplete.drop("stop_id")
        .withColumn("source", source)
        .fillna({"list_index": WHOLE_RESPONSE_INDEX})
    )
    conformed = conform_to_schema(
        events, tables.TRANSPORT_EVENTS, as_of or datetime.now(UTC)
    )
    return run_concurrently(
        warehouse.spark,
        partial(warehouse.insert_new, tables.TRANSPORT_EVENTS, conformed, hours),
        partial(
            quarantine,
            warehouse,
            "position",
            incomplete,
            "source",
            "recorded_at",
            hours,
        ),
    )[0]


def _first_reports_per_hour(
    reports: DataFrame, order: Sequence[str] | None = None
) -> DataFrame:
    pruned = reports.drop(
        "bearing", "speed", "last_update_time", "raw_data", "source_system"
    )
    return attach_time_key(first_per_hour(pruned, order))


def _append_new_usage(warehouse: Warehouse, batch: DataFrame, hours: set[int]) -> int:
    register_hours(warehouse, hours)
    new_reports = drop_existing_vehicles(
        batch, warehouse.read_hours(tables.FACT_USAGE, hours)
    )
    routed = resolve_route(new_reports, warehouse.read(tables.DIM_ROUTE))
    keys = {
        "route_key": surrogate_key("route_id"),
        "stop_key": surrogate_key("stop_id"),
    }
    return warehouse.append(
        tables.FACT_USAGE,
        get_stop_index(warehouse).match(routed).withColumns(keys),
        hours,
    )


def append_usage(
    warehouse: Warehouse, reports: DataFrame, order: Sequence[str] | None = None
) -> LoadResult:
    """Append new vehicle-hours to the fact table with their route and nearest stop. Existing rows are not updated."""
    batch, hours = checkpoint_with_hours(_first_reports_per_hour(reports, order))
    return LoadResult(_append_new_usage(warehouse, batch, hours) if hours else 0, hours)


def refresh_route_hours(warehouse: Warehouse, hours: set[int]) -> None:
    """Recompute route performance from the usage fact table for the given hours only."""
    usage = warehouse.read_hours(tables.FACT_USAGE, hours)
    warehouse.revise_hours(
        tables.ROUTE_HOURS,
        route_hourly_performance(usage, tables.ROUTE_HOURS.key),
        hours,
    )


def load_vehicle_facts(
    warehouse: Warehouse, reports: DataFrame, order: Sequence[str] | None = None
) -> int:
    """Load reports into the usage fact table and refresh hourly route performance.

    Every hour in the batch is recomputed, not only those with new rows, so rerunning the batch
    recovers from a failure between the two writes.
    """
    result = append_usage(warehouse, reports, order)
    refresh_route_hours(warehouse, result.hours)
    log.info("Added %d usage rows in %d hours", result.rows, len(result.hours))
    return result.rows


def backfill_vehicles(warehouse: Warehouse, positions: DataFrame) -> int:
    """Load typed positions into the raw layer and the fact tables, and return the number of usage rows inserted."""
    load_facts, load_raw = (
        partial(loader, warehouse, positions)
        for loader in (load_vehicle_facts, store_reports)
    )
    return run_concurrently(warehouse.spark, load_facts, load_raw)[0]


def consume_staged_batch(
    warehouse: Warehouse, reports: DataFrame, batch_id: str
) -> int:
    """Load a batch into the fact tables unless ``batch_id`` has already been processed."""
    return consume_once(
        warehouse, batch_id, partial(load_vehicle_facts, warehouse, reports)
    )


def load_polled_facts(warehouse: Warehouse, reports: DataFrame, hours: set[int]) -> int:
    """Like :func:`load_vehicle_facts`, for reports that are already materialized and whose hours are known."""
    rows_inserted = _append_new_usage(
        warehouse, _first_reports_per_hour(reports), hours
    )
    refresh_route_hours(warehouse, hours)
    return rows_inserted


def load_vehicle_polls(
    warehouse: Warehouse,
    polls: DataFrame,
    loaders: Sequence[ReportLoader] = (load_polled_facts,),
) -> int:
    """Run the ten-minute job: stage responses, quarantine malformed records and load valid ones into the raw layer.

    The ``loaders`` run concurrently and write the reports downstream, by default to the usage fact table and
    hourly route performance. Returns the number of rows inserted by the first loader.
    """
    responses, hours = checkpoint_with_hours(
        attach_time_key(deduplicate_polls(polls), "received_at")
    )
    if not hours:
        return 0
    # The staged response already contains every record, so keep raw_data only for rejected records.
    rejected_payload = when(col("reason").isNotNull(), col("raw_data"))
    parsed = parse_vehicle_polls(responses, distinct=True).withColumn(
        "raw_data", rejected_payload
    )
    reports, rejected = split_malformed(checkpoint(parsed))
    return run_concurrently(
        warehouse.spark,
        *[
            partial(loader, warehouse, reports, hours)
            for loader in (*loaders, store_reports)
        ],
        partial(warehouse.insert_new, tables.VEHICLE_POLLS, responses, hours),
        partial(quarantine_reports, warehouse, rejected, hours),
    )[0]
