"""Tests for fleet utilization edge cases and the number of shuffles and sorts in its query plan."""

import re
from datetime import date

from tests.building import at, position, positions
from tests.comparing import rows
from tramlake.operators.utilization import route_utilization, vehicle_legs
from tramlake.warehouse import tables
from tramlake.warehouse.table import conform_to_schema

DAY = date(2025, 1, 14)


def position_report(position_id, vehicle_id, time, route_id="A", **overrides):
    return position(
        position_id,
        vehicle_id,
        time and f"{DAY}T{time}",
        route_id=route_id,
        **overrides,
    )


def compute_legs(*reports):
    return vehicle_legs(
        conform_to_schema(positions(*reports), tables.VEHICLE_POSITIONS)
    )


def test_reports_are_shuffled_and_sorted_once(capsys):
    compute_legs(
        position_report(1, "V1", "08:00"), position_report(2, "V1", "08:10")
    ).explain("formatted")
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    assert plan_nodes.count("Exchange") == plan_nodes.count("Sort") == 1


def test_legs_are_contiguous_until_gap_or_route_change():
    route_times = [
        ("08:00", "A"),
        ("08:10", "A"),
        ("08:20", "A"),
        ("08:30", "B"),
        ("08:40", "B"),
        ("09:20", "B"),
    ]
    legs_df = compute_legs(
        *[
            position_report(n, "V1", *entry)
            for n, entry in enumerate([*route_times, ("09:30", "B")])
        ]
    )
    continuation_flags = [
        row[1:] for row in rows(legs_df, "start", "continues", "is_continued")
    ]
    assert continuation_flags == [
        (False, True),
        (True, True),
        (True, False),
        (False, False),
        (False, False),
    ]


def test_vehicle_handover_does_not_change_peak_count_or_time():
    vehicle_times = {
        "V1": ["07:40", "07:50", "08:00", "08:10"],
        "V2": ["07:50", "08:20", "08:40"],
        "V3": ["08:10", "08:30"],
    }
    reports = [
        (vehicle_id, time)
        for vehicle_id, times in vehicle_times.items()
        for time in times
    ]
    utilization_df = route_utilization(
        compute_legs(*[position_report(n, *report) for n, report in enumerate(reports)])
    )
    assert rows(utilization_df, "vehicles", "peak_vehicles", "peak_at") == [
        (3, 2, at("2025-01-14T07:50"))
    ]


def test_handles_duplicate_and_incomplete_reports_at_time_slice_boundary():
    valid = [
        position_report(1, "V1", "07:50"),
        position_report(2, "V1", "08:05"),
        position_report(3, "V1", "08:20", None),
    ]
    duplicates = [
        position_report(position_id, "V1", "08:05", "B", latitude=47.9)
        for position_id in (4, None)
    ]
    invalid = [
        position_report(0, "V1", "08:05", "B", latitude=None),
        position_report(5, "V1", None),
    ]
    missing_vehicle_id = [
        position_report(6, vehicle_id, time)
        for vehicle_id in (None, "")
        for time in ("08:00", "08:10")
    ]
    legs_df = compute_legs(
        *valid,
        *valid,
        *duplicates,
        *invalid,
        *missing_vehicle_id,
        position_report(7, "V1", "08:30"),
    )
    assert [row[1:] for row in rows(legs_df, "start", "route_id", "km")] == [
        ("A", 0),
        ("A", 0),
        (None, 0),
    ]
    assert rows(route_utilization(legs_df)) == [
        (DAY, "A", 1, 0.5, 0.0, 1, at("2025-01-14T07:50"))
    ]
    assert rows(route_utilization(compute_legs())) == []
