"""Transform position reports into usage records, with one row per vehicle and hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from tramlake.functions.routes import normalize_route_id
from tramlake.functions.times import hour_start
from tramlake.operators.lookups import join_dimension
from tramlake.operators.merge import filter_new_rows
from tramlake.operators.ranking import first_per_key
from tramlake.settings import AGENCY_PREFIX, UNKNOWN_ROUTE

# A report is identified by its position id, or by its index in a feed response.
REPORT_ID_COLUMNS = ("position_id", "poll_id", "list_index")


def _report_id(df: DataFrame) -> list[str]:
    return [name for name in REPORT_ID_COLUMNS if name in df.columns]


def anonymous_report_id(df: DataFrame) -> Column:
    """Return the report id when ``vehicle_id`` is null, and null otherwise.

    Including it in a vehicle key keeps these reports distinct and avoids partition skew on the null key.
    """
    return when(col("vehicle_id").isNull(), concat_ws("#", *_report_id(df)))


def filter_located(reports: DataFrame) -> DataFrame:
    """Keep reports with non-null latitude and longitude, without validating their ranges."""
    return reports.filter(col("latitude").isNotNull() & col("longitude").isNotNull())


def filter_usable_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with coordinates and a timestamp, adding the start of their hour as ``hour_ts``."""
    usable = filter_located(reports).filter(col("recorded_at").isNotNull())
    return usable.withColumn("hour_ts", hour_start("recorded_at"))


def first_per_hour(reports: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    """Return the first usable report per vehicle and hour. Reports without a vehicle id are all kept.

    Unless ``order`` is given, the earliest report is selected, with ties broken by the lowest report id.
    """
    vehicle_keys = ["vehicle_id", anonymous_report_id(reports)]
    order = order or ["recorded_at", *_report_id(reports)]
    return first_per_key(
        filter_usable_reports(reports), vehicle_keys, order, per_hour_of="recorded_at"
    )


def vehicle_hours(reports: DataFrame) -> DataFrame:
    """Return the same ``hour_ts`` and ``vehicle_id`` values as :func:`first_per_hour`, without sorting."""
    keys = filter_usable_reports(reports).select(
        "hour_ts", "vehicle_id", anonymous_report_id(reports)
    )
    return keys.distinct().select("hour_ts", "vehicle_id")


def resolve_route(
    reports: DataFrame, routes: DataFrame, agency_prefix: str = AGENCY_PREFIX
) -> DataFrame:
    """Map the feed's ``route_id`` to the route catalogue, falling back to the unknown member."""
    normalized = reports.withColumn(
        "route_id", normalize_route_id("route_id", agency_prefix)
    )
    known_routes = routes.select("route_id", lit(True).alias("_listed"))
    joined = join_dimension(
        normalized,
        known_routes,
        "route_id",
        spread_by=_report_id(reports) or ["vehicle_id"],
    )
    resolved = when(col("_listed"), col("route_id")).otherwise(UNKNOWN_ROUTE)
    return joined.withColumn("route_id", resolved).drop("_listed")


def drop_existing_vehicles(batch: DataFrame, fact: DataFrame) -> DataFrame:
    """Drop batch rows whose vehicle and ``time_key`` already exist in the fact table.

    Reports without a vehicle id are matched on their report id, so reloading them is also idempotent.
    """
    stored, incoming = (
        df.withColumn("_anonymous", anonymous_report_id(df)) for df in (fact, batch)
    )
    return filter_new_rows(
        stored, incoming, ["time_key", "vehicle_id", "_anonymous"]
    ).drop("_anonymous")
