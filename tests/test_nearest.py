import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import create_points_df
from tests.comparing import rows
from tramlake.operators import nearest, site_tree
from tramlake.operators.nearest import MAX_BROADCAST_SITES, nearest_stop
from tramlake.operators.site_tree import SiteTree

MAX_COORDINATE = 999_999_999

coordinates = st.integers(-4, 4) | st.integers(-MAX_COORDINATE, MAX_COORDINATE)
point_lists = st.lists(st.tuples(coordinates, coordinates), min_size=1, max_size=80)
all_methods = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_SITES, 40, 0], ids=["tree", "bands", "one guide"]
)


@pytest.fixture
def small_bands(monkeypatch):
    monkeypatch.setattr(nearest, "_SITES_PER_BAND", 25)
    monkeypatch.setattr(nearest, "_SPOTS_PER_TASK", 3)


def brute_force_nearest(point, sites):
    """Return ``(squared distance, site ID)`` for the site nearest to ``point``."""
    return min(
        ((point[0] - lat) ** 2 + (point[1] - lon) ** 2, site_id)
        for site_id, (lat, lon) in sites
    )


def assert_tree_is_exact(sites, points):
    indices, distances = SiteTree.build(*np.array(sites).T).nearest(*np.array(points).T)
    assert list(zip(distances, indices)) == [
        brute_force_nearest(point, enumerate(sites)) for point in points
    ]


@given(point_lists, point_lists)
@settings(deadline=None, database=None)
def test_tree_search_matches_brute_force(sites, points):
    assert_tree_is_exact(sites, points)


def test_chunked_tree_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(site_tree, "_MAX_OPEN_PAIRS", 16)
    ring_sites = [
        (round(1000 * np.sin(angle)), round(1000 * np.cos(angle)))
        for angle in range(700)
    ]
    assert_tree_is_exact(
        ring_sites, [(lat, lon) for lat in range(-3, 4) for lon in range(-3, 4)]
    )


@all_methods
def test_nearest_stop_matches_brute_force_for_dense_clusters_ties_and_outliers(
    small_bands, limit
):
    rng = random.Random(3)

    def sample_points(lat, lon, spread, count):
        return [
            (lat + rng.randint(-spread, spread), lon + rng.randint(-spread, spread))
            for _ in range(count)
        ]

    dense_sites = sample_points(47_500_000, 19_000_000, 12, 300)
    sparse_sites = sample_points(47_500_000, 19_000_000, 90_000, 300)
    collinear_sites = [(47_550_000, 19_000_000 + 1000 * i) for i in range(200)]
    sites = {
        f"s{rng.random()}": point
        for point in [
            *dense_sites,
            *sparse_sites,
            *collinear_sites,
            (-MAX_COORDINATE, MAX_COORDINATE),
            (-5, -5),
            (5, 5),
        ]
    }
    points = [
        *sample_points(47_500_000, 19_000_000, 20, 200),
        *sample_points(47_500_000, 19_000_000, 200_000, 200),
    ]
    points += [
        *sample_points(19_000_000, 47_500_000, 90_000, 50),
        (MAX_COORDINATE, -MAX_COORDINATE),
        *[(0, 0)] * 200,
    ]

    points_df = create_points_df("point_id", [*enumerate(points), ("lost", (None, 5))])
    result_df = nearest_stop(
        points_df,
        create_points_df("stop_id", [*sites.items(), ("lost", (0, None))]),
        limit,
    )
    expected = [
        (str(point_id), *brute_force_nearest(point, sites.items()))
        for point_id, point in enumerate(points)
    ]
    assert rows(result_df, "point_id", "squared_distance", "stop_id") == [
        *sorted(expected),
        ("lost", None, None),
    ]


@all_methods
def test_breaks_ties_by_smallest_id_in_code_point_order(limit):
    stops_df = create_points_df("stop_id", {"😀": (0, 1), "～": (1, 0)}.items())
    assert rows(
        nearest_stop(create_points_df("point_id", [("p", (0, 0))]), stops_df, limit),
        "stop_id",
    ) == [("～",)]


@all_methods
def test_points_are_unmatched_when_no_stop_has_complete_coordinates(limit):
    result_df = nearest_stop(
        create_points_df("point_id", [("p", (0, 0))]),
        create_points_df("stop_id", [("s", (None, 1))]),
        limit,
    )
    assert rows(result_df, "point_id", "stop_id", "squared_distance") == [
        ("p", None, None)
    ]
