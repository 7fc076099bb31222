"""Jobs that load GTFS archives into the route and stop dimensions. Dimension rows are never deleted.

An upsert scans its input several times, and staging contains the full load history. Each load therefore
deduplicates the staged rows and checkpoints the result before upserting.
"""

import threading
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tramlake.operators.catalogue import (
    build_route_dimension,
    stage_as_json,
    build_stop_dimension,
)
from tramlake.operators.merge import assign_surrogate_keys
from tramlake.operators.nearest import StopIndex
from tramlake.plans.quarantine import quarantine
from tramlake.session import cached, checkpoint, run_concurrently
from tramlake.sources.gtfs import ROUTES_MEMBER, STOPS_MEMBER
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse

STAGING_TABLES = {ROUTES_MEMBER: tables.GTFS_ROUTES, STOPS_MEMBER: tables.GTFS_STOPS}

_INDEXING = threading.Lock()
_STOP_INDEXES: WeakKeyDictionary[Warehouse, tuple[set[str], StopIndex]] = (
    WeakKeyDictionary()
)


def stage_deliveries(warehouse: Warehouse, records: DataFrame) -> int:
    """Stage GTFS records idempotently and quarantine unreadable archives."""
    with cached(stage_as_json(records)) as staged:
        bad_archives = staged.filter(col("error").isNotNull()).select(
            "archive_id",
            "loaded_at",
            lit("bad_archive").alias("reason"),
            col("error").alias("raw_data"),
        )
        quarantine(warehouse, "gtfs", bad_archives, "archive_id", "loaded_at")
        insert_tasks = [
            partial(warehouse.insert_new, table, staged.filter(col("member") == member))
            for member, table in STAGING_TABLES.items()
        ]
        return sum(run_concurrently(warehouse.spark, *insert_tasks))


def load_route_dimension(warehouse: Warehouse, staged: DataFrame) -> int:
    """Upsert routes, updating only the name and type of existing rows."""
    latest_routes = checkpoint(build_route_dimension(staged))
    routes = assign_surrogate_keys(
        latest_routes, "route_id", "route_key", warehouse.read(tables.DIM_ROUTE)
    )
    return warehouse.upsert(
        tables.DIM_ROUTE, routes, update_cols=["route_name", "route_type"]
    )


def load_stop_dimension(warehouse: Warehouse, staged: DataFrame) -> int:
    """Upsert stops, updating the name, coordinates and zone of existing rows."""
    latest_stops = checkpoint(build_stop_dimension(staged))
    stops = assign_surrogate_keys(
        latest_stops, "stop_id", "stop_key", warehouse.read(tables.DIM_STOP)
    )
    return warehouse.upsert(tables.DIM_STOP, stops)


def load_dimensions(
    warehouse: Warehouse, staged_routes: DataFrame, staged_stops: DataFrame
) -> int:
    """Upsert staged rows into both dimensions and return the number of routes and stops upserted."""
    load_routes = partial(load_route_dimension, warehouse, staged_routes)
    load_stops = partial(load_stop_dimension, warehouse, staged_stops)
    return sum(run_concurrently(warehouse.spark, load_routes, load_stops))


def load_gtfs_dimensions(warehouse: Warehouse, records: DataFrame) -> int:
    """Stage GTFS records and update the route and stop dimensions.

    The update reads all of staging, so reloading an old archive cannot overwrite newer data.
    """
    stage_deliveries(warehouse, records)
    return load_dimensions(
        warehouse, warehouse.read(tables.GTFS_ROUTES), warehouse.read(tables.GTFS_STOPS)
    )


def get_stop_index(warehouse: Warehouse) -> StopIndex:
    """Return the cached stop index, rebuilding it only when the stop dimension's files have changed."""
    stops = warehouse.read(tables.DIM_STOP)
    input_files = set(stops.inputFiles())
    with _INDEXING:
        if warehouse not in _STOP_INDEXES or _STOP_INDEXES[warehouse][0] != input_files:
            _STOP_INDEXES[warehouse] = input_files, StopIndex(stops)
        return _STOP_INDEXES[warehouse][1]
