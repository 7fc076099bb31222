"""Geospatial expressions, mostly using planar geometry on integer microdegrees for exact distance arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from tramlake.functions.columns import ColumnOrName, as_column
from tramlake.functions.numbers import scale_to_integer
from tramlake.settings import BoundingBox

MICRODEGREES = 1_000_000
EARTH_RADIUS_KM = 6371


def to_microdegrees(degrees: ColumnOrName) -> Column:
    """Convert a coordinate to integer microdegrees (millionths of a degree)."""
    return scale_to_integer(degrees, MICRODEGREES)


def squared_distance(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the squared distance between two points in microdegrees. Fits in a bigint for any decimal(9,6) pair."""
    delta_lat = as_column(lat1) - as_column(lat2)
    delta_lon = as_column(lon1) - as_column(lon2)
    return delta_lat * delta_lat + delta_lon * delta_lon


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine distance in km between two points given in microdegrees, assuming a spherical Earth."""

    def to_radians(microdegrees: Column) -> Column:
        return radians(microdegrees / MICRODEGREES)

    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    sin_half_dlat = sin(to_radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(to_radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(to_radians(lat1)) * cos(to_radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def in_bounding_box(
    box: BoundingBox,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> Column:
    """Check whether a point is in ``box``: false if either coordinate is outside, otherwise null if either is null."""
    in_latitude_range = as_column(latitude).between(box.south, box.north)
    return in_latitude_range & as_column(longitude).between(box.west, box.east)
