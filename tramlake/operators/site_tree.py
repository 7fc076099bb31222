"""A k-d tree for vectorized nearest-site lookups over an Arrow batch."""

import sys
from dataclasses import dataclass

import numpy as np
from numpy import ndarray
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SITES = 8
_MAX_OPEN_PAIRS = 1 << 18


@dataclass
class SiteTree:
    """Exact nearest-neighbour search on integer coordinates. Ties are broken by the lowest site index.

    This is a complete binary tree: the root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``.
    """

    lat: ndarray
    lon: ndarray
    depth: int
    boxes: ndarray
    middles: ndarray
    leaves: ndarray

    @classmethod
    def build(cls, lat: ndarray, lon: ndarray) -> "SiteTree":
        depth = ((len(lat) - 1) // _LEAF_SITES).bit_length()
        # Pad the leaves with duplicate sites, which does not affect lookup results.
        nodes = np.resize(np.arange(len(lat)), _LEAF_SITES << depth)
        boxes = [np.zeros((4, 1), np.int64)]
        medians = [np.zeros(1, np.int64)]
        for level in range(depth + 1):
            nodes = nodes.reshape(1 << level, -1)
            lats = lat[nodes]
            lons = lon[nodes]
            mid = nodes.shape[1] // 2
            south = lats.min(1)
            north = lats.max(1)
            west = lons.min(1)
            east = lons.max(1)
            split_coords = np.where((north - south >= east - west)[:, None], lats, lons)
            nodes = np.take_along_axis(nodes, split_coords.argpartition(mid), axis=1)
            boxes.append(np.stack([south, north, west, east]))
            medians.append(nodes[:, mid])
        return cls(
            lat, lon, depth, np.hstack(boxes), np.concatenate(medians), np.sort(nodes)
        )

    def nearest(self, lat: ndarray, lon: ndarray) -> tuple[ndarray, ndarray]:
        """Return the index of each point's nearest site and the squared distance to it."""
        seed = np.ones(len(lat), np.int64)
        for _ in range(self.depth):
            seed = 2 * seed + (
                self._to_box(lat, lon, 2 * seed + 1) < self._to_box(lat, lon, 2 * seed)
            )
        site, distance = self._best_in_leaf(lat, lon, seed)

        # The seed leaf gives an upper bound on the distance. Search all other leaves whose bounding box is within it.
        upper_bound = distance.copy()
        stack = [(0, np.arange(len(lat)), np.ones(len(lat), np.int64))]
        while stack:
            level, point, node = stack.pop()
            if len(point) > _MAX_OPEN_PAIRS:
                stack += [
                    (level, *chunk)
                    for chunk in zip(np.array_split(point, 2), np.array_split(node, 2))
                ]
            elif level < self.depth:
                np.minimum.at(
                    upper_bound,
                    point,
                    self._to_site(lat[point], lon[point], self.middles[node]),
                )
                point, node = np.tile(point, 2), np.concatenate(
                    [2 * node, 2 * node + 1]
                )
                should_visit = (
                    self._to_box(lat[point], lon[point], node) <= upper_bound[point]
                ) & (node != seed[point])
                stack.append((level + 1, point[should_visit], node[should_visit]))
            else:
                candidate, candidate_distance = self._best_in_leaf(
                    lat[point], lon[point], node
                )
                site[point[candidate_distance < distance[point]]] = len(self.lat)
                np.minimum.at(distance, point, candidate_distance)
                is_nearest = candidate_distance == distance[point]
                np.minimum.at(site, point[is_nearest], candidate[is_nearest])
        return site, distance

    def _to_site(self, lat: ndarray, lon: ndarray, site: ndarray) -> ndarray:
        return (self.lat[site] - lat) ** 2 + (self.lon[site] - lon) ** 2

    def _to_box(self, lat: ndarray, lon: ndarray, node: ndarray) -> ndarray:
        south, north, west, east = (edge[node] for edge in self.boxes)
        return (np.clip(lat, south, north) - lat) ** 2 + (
            np.clip(lon, west, east) - lon
        ) ** 2

    def _best_in_leaf(
        self, lat: ndarray, lon: ndarray, leaf: ndarray
    ) -> tuple[ndarray, ndarray]:
        sites = self.leaves[leaf - (1 << self.depth)]
        distances = self._to_site(lat[:, None], lon[:, None], sites)
        rows = np.arange(len(leaf))
        nearest_index = distances.argmin(1)
        return sites[rows, nearest_index], distances[rows, nearest_index]
