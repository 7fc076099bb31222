import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.building import at, create_points_df, position, positions
from tests.comparing import rows
from tramlake.operators.geofences import infer_halts, cluster_stops, detect_stop_visits


def compute_areas(points, **options):
    stops_by_area = defaultdict(set)
    for stop_id, area in rows(
        cluster_stops(create_points_df("stop_id", enumerate(points)), **options)
    ):
        stops_by_area[area].add(int(stop_id))
    return sorted(map(sorted, stops_by_area.values()))


def brute_force_areas(points, radius):
    unvisited, areas = dict(enumerate(points)), []
    while unvisited:
        area = [unvisited.popitem()]
        for _, (lat, lon) in area:
            neighbours = [
                n
                for n, (y, x) in unvisited.items()
                if (y - lat) ** 2 + (x - lon) ** 2 <= radius**2
            ]
            area += [(n, unvisited.pop(n)) for n in neighbours]
        areas.append(sorted(n for n, _ in area))
    return sorted(areas)


@pytest.mark.parametrize(("radius", "spread"), [(500, 9000), (5, 90)])
def test_stop_clusters_match_brute_force(radius, spread):
    rng = random.Random(radius)
    points = [
        (rng.randint(-spread, spread), rng.randint(-spread, spread))
        for _ in range(1200)
    ]
    assert compute_areas(points + points[:1] * 400, radius=radius) == brute_force_areas(
        points + points[:1] * 400, radius
    )


def test_connected_stops_cluster_across_tiles_until_gap_exceeds_radius():
    connected_points = [
        (47_000_000 + 300 * i, 19_000_000 - 400 * i) for i in range(6000)
    ]
    isolated_point = (connected_points[-1][0] + 300, connected_points[-1][1] - 401)
    assert compute_areas([*connected_points, isolated_point]) == [
        list(range(6000)),
        [6000],
    ]


def test_visits_span_hour_and_day_boundaries_and_end_on_gap_or_geofence_exit():
    stops_df = create_points_df(
        "stop_id",
        {"depot": (47_500_000, 19_000_000), "gate": (47_600_000, 19_000_000)}.items(),
    )
    track = [(minute, 47.5) for minute in range(0, 181, 30)]
    track += [
        (211, 47.5),
        (235, 47.55),
        (240, 47.5005),
        (250, 47.6),
        (260, 47.5),
        (270, 47.500501),
    ]
    start = at("2025-01-13T22:00")
    reports = [
        position(n, "V1", start + timedelta(minutes=minute), latitude=lat)
        for n, (minute, lat) in enumerate(track)
    ]

    assert rows(
        detect_stop_visits(positions(*reports), stops_df),
        "arrived_at",
        "stop_id",
        "reports",
    ) == [
        (at("2025-01-13T22:00"), "depot", 7),
        (at("2025-01-14T01:31"), "depot", 1),
        (at("2025-01-14T02:00"), "depot", 1),
        (at("2025-01-14T02:10"), "gate", 1),
        (at("2025-01-14T02:20"), "depot", 1),
    ]


def test_diagonally_adjacent_dense_cells_merge_into_one_halt():
    stationary_points = (
        [(47.6, 19.1002)] * 3
        + [(47.6002, 19.1)] * 3
        + [(47.6004, 19.1)] * 2
        + [(47.5, 19.0)] * 9
    )
    reports = [
        position(n, None, None, latitude=lat, longitude=lon, speed=0)
        for n, (lat, lon) in enumerate(stationary_points)
    ]
    halts_df = infer_halts(
        positions(*reports),
        create_points_df("stop_id", [("listed", (47_500_000, 19_000_500))]),
    )
    assert rows(halts_df) == [(238_000, 95_501, 2, 6, 47.6001, 19.1001)]
