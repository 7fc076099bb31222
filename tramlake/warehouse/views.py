"""Denormalized views that join fact tables to their dimensions, for dashboards and models."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tramlake.operators.frames import union_with_labels
from tramlake.operators.lookups import join_dimension
from tramlake.operators.usage import resolve_route
from tramlake.periods import ALL_DAYS, DateRange
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import Table


def star_view(
    warehouse: Warehouse, fact: Table, date_range: DateRange = ALL_DAYS
) -> DataFrame:
    """Join a fact table to the current attributes of its dimensions, keeping rows with null foreign keys."""
    view = warehouse.read(fact, date_range)
    for key, dimension in fact.foreign_keys.items():
        attributes = [name for name in dimension.columns if name not in view.columns]
        view = join_dimension(
            view,
            warehouse.read(dimension).select(key, *attributes),
            key,
            spread_by=fact.key,
        )
    return view


def usage(warehouse: Warehouse, date_range: DateRange = ALL_DAYS) -> DataFrame:
    """Return one row per vehicle and hour, with time, route and stop attributes."""
    return star_view(warehouse, tables.FACT_USAGE, date_range)


def readings(warehouse: Warehouse, date_range: DateRange = ALL_DAYS) -> DataFrame:
    """Return one row per weather location and hour, with time attributes and the weather condition."""
    return star_view(warehouse, tables.FACT_WEATHER, date_range)


def route_hours(warehouse: Warehouse, date_range: DateRange = ALL_DAYS) -> DataFrame:
    """Return hourly route performance, with time and route attributes."""
    return star_view(warehouse, tables.ROUTE_HOURS, date_range)


def reports(warehouse: Warehouse, date_range: DateRange = ALL_DAYS) -> DataFrame:
    """Return raw vehicle reports, backfilled or polled, with routes resolved against the route dimension."""
    return resolve_route(
        warehouse.read(tables.VEHICLE_POSITIONS, date_range),
        warehouse.read(tables.DIM_ROUTE),
    )


def quarantined_records(warehouse: Warehouse) -> DataFrame:
    """Return all quarantined records, labelled with their source ``feed``."""
    return union_with_labels(
        {feed: warehouse.read(table) for feed, table in tables.QUARANTINES.items()},
        "feed",
    )


class History(Protocol):
    """Interface for forecast inputs: routes, hourly route performance and hourly weather readings."""

    def routes(self) -> DataFrame: ...

    def performance(self, date_range: DateRange) -> DataFrame: ...

    def readings(self, date_range: DateRange) -> DataFrame: ...


@dataclass(frozen=True)
class StoredHistory:
    warehouse: Warehouse

    def routes(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_ROUTE)

    def performance(self, date_range: DateRange) -> DataFrame:
        return route_hours(self.warehouse, date_range)

    def readings(self, date_range: DateRange) -> DataFrame:
        return readings(self.warehouse, date_range)
