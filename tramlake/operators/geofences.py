"""Geofence analysis: detect stop visits, cluster stops and infer halts missing from the catalogue."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from tramlake.functions.geo import MICRODEGREES, in_bounding_box, squared_distance
from tramlake.functions.times import HOUR_SECONDS, periods_since_epoch
from tramlake.operators.lookups import salt
from tramlake.operators.nearest import nearest_stop, with_microdegrees
from tramlake.operators.patches import (
    cell_column,
    cell_id,
    cell_row,
    label_connected_components,
    neighbours,
)
from tramlake.operators.ranking import first_per_key
from tramlake.operators.usage import filter_located, filter_usable_reports
from tramlake.session import checkpoint
from tramlake.settings import GEOFENCE_RADIUS, SERVICE_AREA, BoundingBox


def _within_radius(radius: int) -> Column:
    return coalesce(col("squared_distance") <= radius**2, lit(False))


def detect_stop_visits(
    positions: DataFrame,
    stops: DataFrame,
    radius: int = GEOFENCE_RADIUS,
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize positions into one row per continuous visit of a vehicle to its nearest stop's geofence.

    A report elsewhere, or a gap longer than ``max_gap``, ends the visit. To avoid sorting a vehicle's full
    history in one task, visits are detected per time slice, and only those at slice boundaries are then merged.
    """
    identified = filter_usable_reports(positions).filter(col("vehicle_id") != "")
    reports = nearest_stop(
        first_per_key(identified, ["vehicle_id", "recorded_at"], ["position_id"]), stops
    )
    slice_seconds = max(HOUR_SECONDS, math.ceil(max_gap.total_seconds()))
    events = reports.select(
        "vehicle_id",
        periods_since_epoch("recorded_at", slice_seconds).alias("slice"),
        when(_within_radius(radius), col("stop_id")).alias("stop_id"),
        col("recorded_at").alias("arrived_at"),
        col("recorded_at").alias("last_seen_at"),
        lit(1).alias("reports"),
    )

    slice_window = Window.partitionBy("vehicle_id", "slice").orderBy("arrived_at")
    events = events.withColumns(
        {
            "opens_slice": lag("reports").over(slice_window).isNull(),
            "closes_slice": lead("reports").over(slice_window).isNull(),
        }
    )
    segments = _merge_runs(
        events, slice_window, _continues_visit(slice_window, max_gap)
    )

    # Boundary segments share one null-slice partition per vehicle, which gets at most two rows per slice.
    interior_slice = when(~col("opens_slice") & ~col("closes_slice"), col("slice"))
    adjacent = col("opens_slice") & lag("closes_slice").over(slice_window)
    visits = _merge_runs(
        segments.withColumn("slice", interior_slice),
        slice_window,
        adjacent & _continues_visit(slice_window, max_gap),
    )
    return visits.select(
        "vehicle_id", "arrived_at", "stop_id", "last_seen_at", "reports"
    )


def _continues_visit(order: WindowSpec, max_gap: timedelta) -> Column:
    gap_micros = unix_micros("arrived_at") - unix_micros(
        lag("last_seen_at").over(order)
    )
    same_stop = col("stop_id") == lag("stop_id").over(order)
    return same_stop & (gap_micros <= max_gap // timedelta(microseconds=1))


def _merge_runs(
    segments: DataFrame, order: WindowSpec, continues_run: Column
) -> DataFrame:
    return (
        segments.withColumn("starts_run", when(continues_run, 0).otherwise(1))
        .filter(col("stop_id").isNotNull())
        .withColumn(
            "run",
            F.sum("starts_run").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("vehicle_id", "slice", "run", "stop_id")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("reports").alias("reports"),
            F.max("opens_slice").alias("opens_slice"),
            F.max("closes_slice").alias("closes_slice"),
        )
    )


def cluster_stops(stops: DataFrame, radius: int = GEOFENCE_RADIUS) -> DataFrame:
    """Return ``(stop_id, area)`` for each stop with coordinates, using single-linkage clustering within ``radius``.

    Grid cells are sized so that all stops in a cell are within ``radius`` of each other. Only cells then
    need to be connected, which avoids a pairwise join of stops in dense areas.
    """
    cell_side = math.isqrt(radius**2 // 2) + 1
    gridded_stops = with_microdegrees(filter_located(stops)).withColumn(
        "cell", cell_id("lat", "lon", cell_side)
    )
    gridded_stops = checkpoint(gridded_stops.select("stop_id", "lat", "lon", "cell"))
    north_offsets = [(d_row, d_col) for d_row in (1, 2) for d_col in range(-2, 3)]
    east_offsets = [(0, 1), (0, 2)]
    edges = _cell_links(gridded_stops, "lat", "lon", north_offsets, radius).union(
        _cell_links(gridded_stops, "lon", "lat", east_offsets, radius)
    )
    return label_connected_components(gridded_stops, edges).select(
        "stop_id", col("patch").alias("area")
    )


def _cell_links(
    gridded_stops: DataFrame,
    axis: str,
    cross_axis: str,
    offsets: list[tuple[int, int]],
    radius: int,
) -> DataFrame:
    """Return edges from each cell to the cells further along ``axis`` that have a stop within ``radius``.

    Among stops with the same ``cross_axis`` coordinate, only the outermost can be closest to the other cell.
    Cells are therefore compared by their boundary points, at most one per microdegree of the cell's side.
    """
    boundaries = (
        gridded_stops.groupBy("cell", col(cross_axis).alias("across"))
        .agg(F.min(axis).alias("low"), F.max(axis).alias("high"))
        .groupBy("cell")
        .agg(collect_list(struct("across", "low", "high")).alias("rim"))
    )
    has_pair_within_radius = exists(
        "rim",
        lambda src: exists(
            "other_rim",
            lambda dst: squared_distance(src.across, src.high, dst.across, dst.low)
            <= radius**2,
        ),
    )
    return (
        boundaries.withColumn("other", neighbours("cell", offsets))
        .join(boundaries.toDF("other", "other_rim"), "other")
        .filter(has_pair_within_radius)
        .select("cell", "other")
    )


def stop_area_activity(
    stops: DataFrame, usage: DataFrame, radius: int = GEOFENCE_RADIUS
) -> DataFrame:
    """Return each stop that has coordinates with its area's id (the smallest stop id), stop count and trip count."""
    trips = usage.groupBy("stop_id").agg(count("*").alias("trips"))
    members = (
        cluster_stops(stops, radius).join(trips, "stop_id", "left").fillna({"trips": 0})
    )
    members = checkpoint(members.withColumn("salt", salt("stop_id")))

    # One area may contain most stops, so salt the aggregation and the join to avoid skew.
    partial_totals = members.groupBy("area", "salt").agg(
        F.min("stop_id").alias("stop_id"),
        count("*").alias("stops"),
        F.sum("trips").alias("trips"),
    )
    area_window = Window.partitionBy("area")
    totals = partial_totals.select(
        "area",
        "salt",
        F.min("stop_id").over(area_window).alias("area_id"),
        F.sum("stops").over(area_window).alias("area_stops"),
        F.sum("trips").over(area_window).alias("area_trips"),
    )
    return members.join(totals, ["area", "salt"]).select(
        "stop_id", "area_id", "area_stops", "area_trips"
    )


def infer_halts(
    positions: DataFrame,
    stops: DataFrame,
    radius: int = GEOFENCE_RADIUS,
    cell_side: int = 200,
    min_reports: int = 3,
    box: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """Find locations outside all geofences where vehicles are frequently stationary.

    A cell of ``cell_side`` microdegrees is dense if it has at least ``min_reports`` stationary reports.
    Adjacent dense cells form one halt, identified by its smallest cell id.
    """
    stationary = positions.filter((col("speed") == 0) & in_bounding_box(box)).select(
        "latitude", "longitude"
    )
    unmatched = with_microdegrees(
        nearest_stop(stationary, stops).filter(~_within_radius(radius))
    )
    dense = checkpoint(
        unmatched.groupBy(cell_id("lat", "lon", cell_side).alias("cell"))
        .agg(
            count("*").alias("reports"),
            F.sum("lat").alias("lat"),
            F.sum("lon").alias("lon"),
        )
        .filter(col("reports") >= min_reports)
    )
    edges = dense.select(
        "cell", neighbours("cell", [(0, 1), (1, -1), (1, 0), (1, 1)]).alias("other")
    ).join(dense.select(col("cell").alias("other")), "other", "left_semi")

    def mean_degrees(sum_col: str) -> Column:
        return F.sum(sum_col) / F.sum("reports") / MICRODEGREES

    return (
        label_connected_components(dense, edges)
        .groupBy(
            cell_row("patch").alias("lat_cell"), cell_column("patch").alias("lon_cell")
        )
        .agg(
            count("*").alias("cells"),
            F.sum("reports").alias("reports"),
            mean_degrees("lat").alias("latitude"),
            mean_degrees("lon").alias("longitude"),
        )
    )
