"""Route ids and transport modes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, when

from tramlake.functions.columns import ColumnOrName, as_column
from tramlake.settings import AGENCY_PREFIX, TRANSPORT_MODES, UNKNOWN_ROUTE


def normalize_route_id(
    route_id: ColumnOrName = "route_id", token: str = AGENCY_PREFIX
) -> Column:
    """Remove every occurrence of the agency token from a feed's route id to match the catalogue format."""
    return replace(route_id, lit(token))


def is_known_route(route_id: ColumnOrName = "route_id") -> Column:
    """Check whether a resolved route is a catalogue route rather than the unknown member."""
    return as_column(route_id) != UNKNOWN_ROUTE


def transport_mode(
    route_type: ColumnOrName = "route_type", labels: Mapping[str, str] = TRANSPORT_MODES
) -> Column:
    """Map a route type to its transport mode, defaulting to 'other'."""
    matches = [
        when(as_column(route_type) == code, label) for code, label in labels.items()
    ]
    return coalesce(*matches, lit("other"))
