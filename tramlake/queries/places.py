"""Geospatial queries for stop visits, stop areas and inferred stops."""

from pyspark.sql import DataFrame, SparkSession

from tramlake.operators import geofences
from tramlake.operators.nearest import nearest_stop
from tramlake.operators.usage import first_per_hour
from tramlake.queries.snapshot import Snapshot
from tramlake.session import checkpoint


def geofenced_stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which stops each vehicle visited, and for how long."""
    snapshot = Snapshot(spark, data_dir)
    return geofences.detect_stop_visits(snapshot.positions(), snapshot.stops())


def stop_geofence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stop areas as connected components of stops that lie within each other's geofences."""
    snapshot = Snapshot(spark, data_dir)
    stops = checkpoint(snapshot.stops().select("stop_id", "latitude", "longitude"))
    return geofences.stop_area_activity(
        stops, nearest_stop(first_per_hour(snapshot.positions()), stops)
    )


def infer_stops_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer stops missing from the catalogue by clustering stationary vehicle positions."""
    snapshot = Snapshot(spark, data_dir)
    return geofences.infer_halts(snapshot.positions(), snapshot.stops())
