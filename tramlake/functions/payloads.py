"""JSON payload parsing, mostly into variants, which preserve exact numbers and distinguish missing keys from nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    from_json,
    lit,
    sha2,
    try_parse_json,
    try_variant_get,
    when,
)

from tramlake.functions.columns import ColumnOrName
from tramlake.functions.numbers import parse_number


def _checksum(text: ColumnOrName) -> Column:
    return sha2(text, 256)


def parse_wrapped_json(text: ColumnOrName) -> Column:
    """Parse ``[text, "<checksum of text>"]`` as a variant, for use with :func:`unwrap_json`.

    Spark's parser stops after the first value, so the wrapper forces it to consume the whole input. A payload
    cannot close or extend the wrapper undetected, because it would have to contain its own checksum.
    """
    return try_parse_json(concat(lit("["), text, lit(',"'), _checksum(text), lit('"]')))


def unwrap_json(wrapped: ColumnOrName, text: ColumnOrName) -> Column:
    """Extract the payload variant from its wrapper, or null if ``text`` is not exactly one JSON value."""
    checksum_matches = try_variant_get(wrapped, "$[1]", "string") == _checksum(text)
    return when(checksum_matches, try_variant_get(wrapped, "$[0]", "variant"))


def json_field(document: ColumnOrName, path: str, data_type: str = "string") -> Column:
    """Extract the value at a dotted path, or null if it is missing, JSON null or not castable to ``data_type``."""
    return try_variant_get(document, f"$.{path}", data_type)


def has_field(document: ColumnOrName, path: str) -> Column:
    """Check whether the path exists, even if its value is JSON null."""
    return json_field(document, path, "variant").isNotNull()


def is_object(document: ColumnOrName) -> Column:
    return try_variant_get(document, "$", "struct<>").isNotNull()


def json_element(document: ColumnOrName, path: str, index: ColumnOrName) -> Column:
    """Extract an element of the array at a dotted path as a string, or null if it is missing."""
    return try_variant_get(document, format_string(f"$.{path}[%d]", index), "string")


def parse_raw_fields(text: ColumnOrName, schema: str) -> Column:
    """Parse fields of a valid JSON object into a struct. Unlike a variant, this distinguishes 3.0 from 3."""
    return from_json(text, schema)


def current_or_hourly(
    current: Column, hourly: Column, zero_is_missing: bool = False
) -> Column:
    """Return the current value's text, falling back to the hourly value when it is missing."""
    if zero_is_missing:
        current = when(~parse_number(current).eqNullSafe(0), current)
    return coalesce(current, hourly)
