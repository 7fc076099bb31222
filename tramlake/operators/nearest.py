"""Exact nearest-stop matching with no distance limit."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from tramlake.functions.geo import to_microdegrees, squared_distance
from tramlake.operators.site_tree import SiteTree
from tramlake.operators.usage import filter_located
from tramlake.session import checkpoint

# A tree over this many sites (distinct stop locations) takes about 50 MB per Python worker.
MAX_BROADCAST_SITES = 1_000_000

# Approximate number of sites and query points per task in the band-partitioned search.
_SITES_PER_BAND = 100_000
_SPOTS_PER_TASK = 250_000

_MATCH = "squared_distance bigint, stop_id string"


def with_microdegrees(df: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon``, the coordinates in integer microdegrees."""
    return df.withColumns(
        {"lat": to_microdegrees("latitude"), "lon": to_microdegrees("longitude")}
    )


class StopIndex:
    """A reusable spatial index for nearest-stop lookups.

    Up to ``max_broadcast_sites`` stop locations are broadcast as a search tree, which avoids shuffling the
    points. A larger catalogue is partitioned into latitude bands. Both strategies give the same result.
    """

    def __init__(
        self, stops: DataFrame, max_broadcast_sites: int = MAX_BROADCAST_SITES
    ):
        sites = (
            with_microdegrees(filter_located(stops))
            .groupBy("lat", "lon")
            .agg(F.min("stop_id").alias("stop_id"))
        )
        self._fetched = sites.limit(max_broadcast_sites + 1).toArrow()
        self.is_empty = self._fetched.num_rows == 0
        self._in_tree = lit(None).cast(f"struct<{_MATCH}>")
        if not self.is_empty:
            self._in_tree = _tree_match(stops.sparkSession, self._fetched)
        self._all_sites = (
            checkpoint(sites) if self._fetched.num_rows > max_broadcast_sites else None
        )

    def match(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``stop_id`` and its planar ``squared_distance`` in microdegrees to every point.

        Ties are broken by the smallest stop id. Both columns are null if the point has no coordinates or the
        index is empty.
        """
        if self._all_sites is None:
            matched = with_microdegrees(points).withColumn("_match", self._in_tree)
        else:
            matched = _match_in_bands(
                with_microdegrees(points), self._all_sites, self._fetched, self._in_tree
            )
        return matched.select(
            *points.columns, "_match.stop_id", "_match.squared_distance"
        )


def nearest_stop(
    points: DataFrame, stops: DataFrame, max_broadcast_sites: int = MAX_BROADCAST_SITES
) -> DataFrame:
    """Match each point to its nearest stop using a single-use :class:`StopIndex`."""
    return StopIndex(stops, max_broadcast_sites).match(points)


def _tree_match(spark: SparkSession, sites: pa.Table) -> Column:
    sites = sites.sort_by("stop_id")
    tree = SiteTree.build(sites["lat"].to_numpy(), sites["lon"].to_numpy())
    broadcast_index = spark.sparkContext.broadcast(
        (vars(tree), sites["stop_id"].combine_chunks())
    )

    @arrow_udf(_MATCH)
    def nearest_site(lat: pa.Array, lon: pa.Array) -> pa.Array:
        tree_arrays, stop_ids = broadcast_index.value
        indices, distances = SiteTree(**tree_arrays).nearest(
            lat.fill_null(0).to_numpy(), lon.fill_null(0).to_numpy()
        )
        return pa.StructArray.from_arrays(
            [pa.array(distances), stop_ids.take(indices)],
            names=["squared_distance", "stop_id"],
            mask=pc.or_(lat.is_null(), lon.is_null()),
        )

    return nearest_site("lat", "lon")


def _match_in_bands(
    points: DataFrame, sites: DataFrame, sampled_sites: pa.Table, sample_match: Column
) -> DataFrame:
    """Partition the sites into latitude bands and search the candidate bands of each distinct query point.

    ``sampled_sites`` is effectively a hash-based sample. It determines the band boundaries, and the nearest
    sampled site bounds each point's search radius. The choice of sample affects performance but never the result.
    The sample size caps the number of boundaries, which bounds the per-band rows that are broadcast.
    """
    get_band = _band_function(
        sampled_sites, bands=math.ceil(sites.count() / _SITES_PER_BAND)
    )
    banded_sites = sites.withColumn("band", get_band("lat", "lon"))
    query_points = (
        points.select("lat", "lon")
        .dropna()
        .distinct()
        .withColumn("_match", sample_match)
    )
    queries = checkpoint(_find_candidate_bands(query_points, banded_sites, get_band))
    nearest = F.min(struct("squared_distance", "stop_id")).alias("_match")
    matches = _search_bands(queries, banded_sites).groupBy("lat", "lon").agg(nearest)
    # Adaptive query execution can split a skewed join key only if the other side is not aggregated in the same stage.
    return points.join(checkpoint(matches), ["lat", "lon"], "left")


def _band_function(sampled_sites: pa.Table, bands: int) -> Callable[..., Column]:
    """Return a UDF that assigns points to latitude bands with roughly equal site counts, numbered south to north.

    Longitude breaks ties, so a single latitude with many sites can also be split.
    """

    def pack_sort_key(lat: pa.Array, lon: pa.Array) -> np.ndarray:
        return (lat.to_numpy() << 31) + lon.to_numpy()

    sort_keys = np.sort(pack_sort_key(sampled_sites["lat"], sampled_sites["lon"]))
    boundaries = np.unique(sort_keys[len(sort_keys) * np.arange(1, bands) // bands])

    @arrow_udf("bigint")
    def get_band(lat: pa.Array, lon: pa.Array) -> pa.Array:
        return pa.array(boundaries.searchsorted(pack_sort_key(lat, lon)))

    return get_band


def _find_candidate_bands(
    points: DataFrame, banded_sites: DataFrame, get_band: Callable[..., Column]
) -> DataFrame:
    """Pair each point with every band whose bounding box is no further away than its nearest sampled site."""
    bounding_boxes = banded_sites.groupBy("band").agg(
        F.min("lat").alias("south"),
        F.max("lat").alias("north"),
        F.min("lon").alias("west"),
        F.max("lon").alias("east"),
    )
    max_squared_distance = col("_match.squared_distance")
    radius = ceil(sqrt(max_squared_distance)) + 1
    band_range = sequence(
        get_band(col("lat") - radius, "lon"), get_band(col("lat") + radius, "lon")
    )
    closest_in_box = greatest("south", least("north", "lat")), greatest(
        "west", least("east", "lon")
    )
    return (
        points.withColumn("band", explode(band_range))
        .join(broadcast(bounding_boxes), "band")
        .filter(squared_distance("lat", "lon", *closest_in_box) <= max_squared_distance)
        .select("band", "lat", "lon")
    )


def _search_bands(queries: DataFrame, banded_sites: DataFrame) -> DataFrame:
    """Find each query point's nearest site within its band. Bands with many queries are replicated to avoid skew."""

    def search_band(points: pa.Table, sites: pa.Table) -> pa.Table:
        sites = sites.sort_by("stop_id")
        tree = SiteTree.build(sites["lat"].to_numpy(), sites["lon"].to_numpy())
        indices, distances = tree.nearest(
            points["lat"].to_numpy(), points["lon"].to_numpy()
        )
        matches = {
            "squared_distance": distances,
            "stop_id": sites["stop_id"].take(indices),
        }
        return pa.table({"lat": points["lat"], "lon": points["lon"], **matches})

    tasks = broadcast(
        queries.groupBy("band").agg(ceil(count("*") / _SPOTS_PER_TASK).alias("tasks"))
    )
    salted = queries.join(tasks, "band").withColumn(
        "task", pmod(xxhash64("lat", "lon"), "tasks")
    )
    replicas = banded_sites.join(tasks, "band").withColumn(
        "task", explode(sequence(lit(0), col("tasks") - 1))
    )
    query_groups, site_groups = (
        df.drop("tasks").groupBy("band", "task") for df in (salted, replicas)
    )
    return query_groups.cogroup(site_groups).applyInArrow(
        search_band, f"lat bigint, lon bigint, {_MATCH}"
    )
