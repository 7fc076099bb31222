"""Transit network constants used as operator defaults."""

from typing import NamedTuple


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float


# Route ids have this agency prefix in the live feed, but not in the catalogue.
AGENCY_PREFIX = "BKK_"

# The route dimension's unknown member, for vehicles whose route is not in the catalogue.
UNKNOWN_ROUTE = "UNKNOWN"

# Sentinel route id for report rows aggregated over the whole network.
ALL_ROUTES = "*"

SERVICE_AREA = BoundingBox(south=47.0, north=48.0, west=18.5, east=19.5)

# Radius of a stop's geofence in microdegrees, about 50 metres.
GEOFENCE_RADIUS = 500

# Maps GTFS route types to transport modes.
TRANSPORT_MODES = {"0": "tram", "1": "metro", "3": "bus", "11": "trolleybus"}

# Weather measure columns and their data types.
WEATHER_MEASURES = {
    "temperature_c": "decimal(5,2)",
    "humidity_pct": "decimal(5,2)",
    "wind_speed_ms": "decimal(6,2)",
    "precipitation_mm": "decimal(6,2)",
}
