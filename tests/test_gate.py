"""Tests for the quality gate: duplicate and edge-case responses, and partition reads. All payloads are synthetic."""

from tests.building import poll, polls, vehicle_list_payload
from tests.comparing import rows, values
from tramlake.plans.gate import load_through_gate
from tramlake.warehouse import store, tables, views

VALID_REPORT = {"vehicleId": "V1", "location": {"lat": 47.5, "lon": 19}}


def build_polls(received_at="2025-01-14T08:20"):
    vehicle_poll = poll(
        "v",
        vehicle_list_payload(
            VALID_REPORT,
            VALID_REPORT | {"vehicleId": None},
            VALID_REPORT | {"bearing": 400},
        ),
        received_at,
    )
    valid_weather, invalid_weather = (
        poll(f"w{value}", {"current_weather": {"temperature": value}}, received_at)
        for value in (5, 99)
    )
    return polls(vehicle_poll, vehicle_poll), polls(
        valid_weather, valid_weather, invalid_weather
    )


def admitted(warehouse):
    log_df = warehouse.read(tables.QUALITY_GATE_LOG).filter("rule_name = 'admitted'")
    return rows(log_df, "feed", "passed_count", "failed_count", "fact_rows")


def test_batch_finds_count_and_quarantine_partitions_without_extra_scan(
    warehouse, monkeypatch
):
    scanned_tables = []
    original_read = warehouse._read

    def spy_read(table, partitions):
        scanned_tables.extend(table for _ in partitions)
        return original_read(table, partitions)

    monkeypatch.setattr(warehouse, "_read", spy_read)
    load_through_gate(warehouse, *build_polls())
    assert admitted(warehouse) == [("vehicle", 2, 1, 2), ("weather", 1, 1, 1)]
    assert [
        scanned_tables.count(table) for table in tables.QUALITY_GATE_COUNTS.values()
    ] == [1, 1]

    sized_tables = []
    original_partition_sizes = store.partition_sizes
    monkeypatch.setattr(
        store,
        "partition_sizes",
        lambda table, batch: sized_tables.append(table)
        or original_partition_sizes(table, batch),
    )
    load_through_gate(warehouse, *build_polls())
    assert admitted(warehouse) == [("vehicle", 2, 1, 2), ("weather", 1, 1, 1)]
    assert not {
        tables.QUARANTINES["gated_vehicle"],
        tables.QUARANTINES["gated_weather"],
    }.intersection(sized_tables)


def test_response_redelivered_in_different_hour_is_quarantined_once(warehouse):
    for received_at in ("2025-01-14T08:20", "2025-01-14T11:20"):
        load_through_gate(warehouse, *build_polls(received_at))
    assert values(views.quarantined_records(warehouse), "reason") == [
        "bearing",
        "temperature",
    ]


def test_responses_without_records_are_not_logged(warehouse):
    load_through_gate(
        warehouse,
        polls(poll("none", vehicle_list_payload()), poll("blank", "")),
        polls(poll("cut", "{")),
    )
    load_through_gate(warehouse, polls(), polls())
    assert admitted(warehouse) == []
    assert values(views.quarantined_records(warehouse), "reason") == [
        "bad_json",
        "bad_json",
    ]
