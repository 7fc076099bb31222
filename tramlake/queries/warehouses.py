"""Builders for scratch warehouses preloaded with the tables a query needs."""

from functools import partial

from tramlake.plans import catalogue, vehicles, weather
from tramlake.queries.snapshot import Snapshot
from tramlake.session import run_concurrently
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse


def warehouse_with_routes(snapshot: Snapshot) -> Warehouse:
    warehouse = Warehouse.scratch(snapshot.spark)
    catalogue.load_route_dimension(warehouse, snapshot.table("gtfs_routes_raw"))
    return warehouse


def warehouse_with_catalogue(snapshot: Snapshot) -> Warehouse:
    """Build a warehouse with the route and stop dimensions."""
    warehouse = Warehouse.scratch(snapshot.spark)
    catalogue.load_dimensions(
        warehouse, snapshot.table("gtfs_routes_raw"), snapshot.table("gtfs_stops_raw")
    )
    return warehouse


def warehouse_with_usage(snapshot: Snapshot) -> Warehouse:
    """Build a warehouse with the dimensions, the usage fact table and hourly route performance."""
    warehouse = warehouse_with_catalogue(snapshot)
    vehicles.consume_staged_batch(
        warehouse, snapshot.positions(), batch_id=snapshot.folder
    )
    return warehouse


def warehouse_with_history(snapshot: Snapshot) -> Warehouse:
    """Build a warehouse with routes, and backfill positions and weather observations into the raw and fact tables."""
    warehouse = warehouse_with_routes(snapshot)
    run_concurrently(
        snapshot.spark,
        partial(
            vehicles.backfill_vehicles, warehouse, snapshot.positions().drop("raw_data")
        ),
        partial(weather.load_observations, warehouse, snapshot.observations()),
    )
    return warehouse


def warehouse_with_predictions(snapshot: Snapshot) -> Warehouse:
    warehouse = Warehouse.scratch(snapshot.spark)
    warehouse.append(tables.PREDICTIONS, snapshot.table("route_predictions"))
    return warehouse
