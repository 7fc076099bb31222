"""Nightly KPI jobs."""

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tramlake.functions.times import in_date_range, in_time_range
from tramlake.operators.kpis import (
    WEATHER_KPI_NAMES,
    activity_daily_kpis,
    route_daily_performance,
    weather_daily_kpis,
)
from tramlake.operators.sessions import SESSION_GAP
from tramlake.operators.utilization import route_utilization, vehicle_legs
from tramlake.operators.weather import get_latest_hourly_readings
from tramlake.periods import DateRange, as_utc
from tramlake.session import checkpoint
from tramlake.warehouse import tables, views
from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import conform_to_schema

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """The number of rows written by a refresh and the table's resulting row count."""

    rows_written: int
    rows_stored: int


def _yesterday(as_of: datetime) -> DateRange:
    return DateRange.before(as_utc(as_of).date(), 1)


def refresh_weather_kpis(
    warehouse: Warehouse,
    as_of: datetime,
    days_back: int | None = 7,
    observations: DataFrame | None = None,
) -> None:
    """Overwrite the weather KPIs from ``days_back`` days before ``as_of`` onwards, or for all dates if None.

    The lookback window picks up late-arriving readings. Readings come from the weather fact table unless
    ``observations`` is given, and only those loaded by ``as_of`` are included. Route and stop KPIs are unchanged.
    """
    as_of = as_utc(as_of)
    days = DateRange(
        first=None if days_back is None else as_of.date() - timedelta(days_back)
    )
    if observations is None:
        observations = warehouse.read(tables.FACT_WEATHER, days)
    readings = observations.filter(
        (col("loaded_at") <= as_of) & in_time_range("recorded_at", days.start, None)
    )
    table = tables.KPI_DAILY["weather"]
    kpis = conform_to_schema(
        weather_daily_kpis(get_latest_hourly_readings(readings)), table, as_of
    )
    is_network_wide = col("route_key").isNull() & col("stop_key").isNull()
    is_weather = col("metric_name").isin(*WEATHER_KPI_NAMES)
    warehouse.replace(table, kpis, days, where=is_network_wide & is_weather)


def refresh_activity_kpis(
    warehouse: Warehouse, as_of: datetime, days: DateRange | None = None
) -> None:
    """Recompute and overwrite route and stop KPIs from the usage fact table for ``days`` (default: yesterday)."""
    days = days or _yesterday(as_of)
    kpis = activity_daily_kpis(warehouse.read(tables.FACT_USAGE, days))
    table = tables.KPI_DAILY["activity"]
    warehouse.replace(table, conform_to_schema(kpis, table, as_of), days)


def refresh_route_kpis(
    warehouse: Warehouse, as_of: datetime, days: DateRange | None = None
) -> RefreshResult:
    """Upsert daily route KPIs from the usage fact table for ``days`` (default: yesterday)."""
    usage = warehouse.read(tables.FACT_USAGE, days or _yesterday(as_of))
    rows_written = warehouse.upsert(tables.ROUTE_DAYS, route_daily_performance(usage))
    result = RefreshResult(rows_written, warehouse.read(tables.ROUTE_DAYS).count())
    log.info("Wrote %d route-days; %d are stored", *result)
    return result


def catch_up_route_kpis(warehouse: Warehouse, as_of: datetime) -> RefreshResult:
    """Refresh route KPIs for all complete days before ``as_of``."""
    return refresh_route_kpis(warehouse, as_of, DateRange.before(as_utc(as_of).date()))


def refresh_fleet_utilization(
    warehouse: Warehouse, as_of: datetime, days: DateRange | None = None
) -> int:
    """Upsert daily fleet utilization per route from the raw reports for ``days`` (default: yesterday).

    Also reads the start of the following day, because a leg may cross midnight.
    """
    days = days or _yesterday(as_of)
    before_cutoff = in_time_range(
        "recorded_at", None, days.end and days.end + SESSION_GAP
    )
    legs = vehicle_legs(
        views.reports(warehouse, days.widened(after=1)).filter(before_cutoff)
    )
    legs_in_range = checkpoint(legs.filter(in_date_range("service_date", days)))
    return warehouse.upsert(tables.FLEET_UTILIZATION, route_utilization(legs_in_range))
