"""Parse vehicle feed responses into typed position reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    posexplode_outer,
    to_json,
    when,
)

from tramlake.functions.numbers import parse_decimal
from tramlake.functions.payloads import has_field, is_object, json_field
from tramlake.operators.frames import flag_malformed
from tramlake.operators.polls import (
    WHOLE_RESPONSE_INDEX,
    deduplicate_polls,
    parse_json_payload,
)

# Report columns mapped to their JSON paths in a feed record.
_TEXT_FIELDS = {"vehicle_id": "vehicleId", "trip_id": "tripId", "route_id": "routeId"}
_NUMBER_FIELDS = {
    "latitude": ("location.lat", "decimal(9,6)"),
    "longitude": ("location.lon", "decimal(9,6)"),
    "bearing": ("bearing", "decimal(5,2)"),
    "speed": ("speed", "decimal(5,2)"),
    "last_update_time": ("lastUpdateTime", "bigint"),
}


def explode_vehicle_feed(responses: DataFrame) -> DataFrame:
    """Explode each response's ``data.list`` into one row per ``record``.

    A response without a list produces no rows. A response that is not a JSON object produces a single
    row with its raw payload in ``unreadable``.
    """
    parsed = parse_json_payload(responses).select(
        "poll_id",
        "received_at",
        "source_system",
        when(~is_object("document"), coalesce("payload", lit(""))).alias("unreadable"),
        json_field("document", "data.list", "array<variant>").alias("records"),
    )
    return (
        parsed.select("*", posexplode_outer("records").alias("list_index", "record"))
        .filter(col("list_index").isNotNull() | col("unreadable").isNotNull())
        .fillna({"list_index": WHOLE_RESPONSE_INDEX})
        .drop("records")
    )


def _field_or_default(path: str, default: str) -> Column:
    """Extract a field as a string, using ``default`` if it is missing. An explicit JSON null stays null."""
    return coalesce(
        json_field("record", path), when(~has_field("record", path), default)
    )


def _parse_as_type(text_col: str, data_type: str) -> Column:
    if data_type == "bigint":
        return parse_decimal(text_col, "decimal(19,0)").try_cast("bigint")
    return parse_decimal(text_col, data_type)


def flatten_vehicles(feed: DataFrame) -> DataFrame:
    """Flatten feed records into typed columns. Malformed records get a ``reason`` and do not affect other rows."""
    text_cols = {
        name: _field_or_default(path, "") for name, path in _TEXT_FIELDS.items()
    }
    raw_numeric_cols = {
        f"{name}_text": _field_or_default(path, "0")
        for name, (path, _) in _NUMBER_FIELDS.items()
    }
    numeric_cols = {
        name: _parse_as_type(f"{name}_text", data_type)
        for name, (_, data_type) in _NUMBER_FIELDS.items()
    }
    cast_failures = [
        col(name).isNull() & col(f"{name}_text").isNotNull() for name in numeric_cols
    ]
    location = json_field("record", "location", "variant")
    flagged = flag_malformed(
        feed.withColumns(text_cols | raw_numeric_cols).withColumns(numeric_cols),
        {
            "bad_json": col("unreadable").isNotNull(),
            "not_object": ~is_object("record"),
            "bad_location": location.isNotNull() & ~is_object(location),
            "bad_number": greatest(*cast_failures),
        },
    )
    return flagged.select(
        "poll_id",
        "list_index",
        *text_cols,
        *numeric_cols,
        col("received_at").alias("recorded_at"),
        "source_system",
        coalesce("unreadable", to_json("record")).alias("raw_data"),
        "reason",
    )


def parse_vehicle_polls(polls: DataFrame, distinct: bool = False) -> DataFrame:
    """Parse responses into reports and flag malformed ones; see :func:`~tramlake.operators.frames.split_malformed`.

    Responses are deduplicated first. Set ``distinct`` if they are already unique to avoid shuffling the payloads.
    """
    return flatten_vehicles(
        explode_vehicle_feed(polls if distinct else deduplicate_polls(polls))
    )
