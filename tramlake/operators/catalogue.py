"""Build the route and stop dimensions from staged GTFS rows.

A staged row is ``(staged_id, loaded_at, payload)``, plus ``archive_id`` if it came from a zip archive.
Rows with the same ``loaded_at`` and ``archive_id`` belong to one load. Within a load, the row with the
highest ``staged_id`` takes precedence for each key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    desc,
    format_string,
    inline_outer,
    lit,
    max_by,
    struct,
    to_json,
    unix_micros,
    when,
)

from tramlake.functions.numbers import parse_decimal
from tramlake.functions.payloads import parse_raw_fields, is_object
from tramlake.functions.times import utc_date
from tramlake.operators.frames import literal_rows
from tramlake.operators.polls import parse_json_payload
from tramlake.operators.ranking import first_per_key
from tramlake.settings import UNKNOWN_ROUTE

# GTFS location types for a stop or platform, as opposed to a station or an entrance.
_STOP_LOCATION_TYPES = ("", "0")


def stage_as_json(records: DataFrame) -> DataFrame:
    """Convert ingested records to staged rows, serializing ``cells`` as the JSON payload.

    ``staged_id`` is deterministic across reruns and increases with the record's position in the file.
    """
    staged_id = format_string("%d/%s/%019d", "archive_id", "member", "record_no")
    return records.withColumns(
        {"staged_id": staged_id, "payload": to_json("cells")}
    ).drop("cells")


def extract_payload_columns(
    staged: DataFrame, *field_names: str, blank_is_null: bool = False
) -> DataFrame:
    """Add the given payload fields as string columns, dropping rows whose payload is not a JSON object."""
    fields = parse_raw_fields(
        "payload", ", ".join(f"{name} string" for name in field_names)
    )
    parsed = struct(is_object("document").alias("readable"), fields.alias("cells"))
    # The generator prevents downstream filters from re-parsing the payload.
    valid = (
        parse_json_payload(staged)
        .select(*staged.columns, inline_outer(array(parsed)))
        .filter("readable")
    )
    extracted = valid.select(*staged.columns, "cells.*")
    return (
        extracted.replace("", None, subset=list(field_names))
        if blank_is_null
        else extracted
    )


def _load_metadata_columns(staged: DataFrame) -> list[Column]:
    archive_id = col("archive_id") if "archive_id" in staged.columns else lit(0)
    return [col("loaded_at"), archive_id.alias("archive_id"), col("staged_id")]


def project_routes(staged: DataFrame, blank_is_null: bool = False) -> DataFrame:
    """Parse staged routes into typed columns, dropping rows without an id.

    A null long name falls back to the short name, as does an empty one if ``blank_is_null`` is set.
    """
    field_names = (
        "route_id",
        "route_long_name",
        "route_short_name",
        "agency_id",
        "route_type",
    )
    return (
        extract_payload_columns(staged, *field_names, blank_is_null=blank_is_null)
        .filter(col("route_id").isNotNull())
        .select(
            "route_id",
            coalesce("route_long_name", "route_short_name").alias("route_name"),
            "agency_id",
            col("route_type").try_cast("int").cast("string").alias("route_type"),
            *_load_metadata_columns(staged),
        )
    )


def project_stops(staged: DataFrame, blank_is_null: bool = False) -> DataFrame:
    """Parse staged stops into typed columns, dropping stations, entrances and rows without an id."""
    field_names = (
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "zone_id",
        "location_type",
    )
    is_stop = coalesce("location_type", lit("")).isin(*_STOP_LOCATION_TYPES)
    return (
        extract_payload_columns(staged, *field_names, blank_is_null=blank_is_null)
        .filter(col("stop_id").isNotNull() & is_stop)
        .select(
            "stop_id",
            "stop_name",
            parse_decimal("stop_lat", "decimal(9,6)").alias("latitude"),
            parse_decimal("stop_lon", "decimal(9,6)").alias("longitude"),
            "zone_id",
            *_load_metadata_columns(staged),
        )
    )


def build_route_dimension(staged: DataFrame, blank_is_null: bool = False) -> DataFrame:
    """Return one row per route across all loads, plus the unknown member.

    Name and type come from the route's latest load; agency and ``valid_from`` come from its earliest.
    """
    unknown_member = literal_rows(staged.sparkSession, [{"route_id": UNKNOWN_ROUTE}])
    routes = project_routes(staged, blank_is_null).unionByName(
        unknown_member, allowMissingColumns=True
    )
    # Nulls sort first, so a staged route with the same id overrides the unknown member in both orderings.
    latest_load_order = struct("loaded_at", "archive_id", "staged_id")
    earliest_load_order = struct(
        -unix_micros("loaded_at"), bitwise_not("archive_id"), "staged_id"
    )
    return routes.groupBy("route_id").agg(
        max_by("route_name", latest_load_order).alias("route_name"),
        max_by("agency_id", earliest_load_order).alias("agency_id"),
        max_by("route_type", latest_load_order).alias("route_type"),
        utc_date(F.min("loaded_at")).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
    )


def build_stop_dimension(staged: DataFrame, blank_is_null: bool = False) -> DataFrame:
    """Return the latest record for each stop, ignoring records with other location types."""
    load_order = ("loaded_at", "archive_id", "staged_id")
    stops = project_stops(staged, blank_is_null)
    return first_per_key(stops, ["stop_id"], [desc(name) for name in load_order]).drop(
        *load_order
    )


def classify_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``after`` with an ``outcome`` column: 'inserted', 'updated' or 'unchanged'."""
    row_struct = struct(*after.columns)
    outcome = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before").eqNullSafe(row_struct), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(before.select(*keys, row_struct.alias("_before")), keys, "left")
    return joined.select(*after.columns, outcome.alias("outcome"))
