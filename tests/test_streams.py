"""Streaming tests for late data, replayed batches and restarts. All payloads are synthetic."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    at,
    observation,
    observations,
    poll,
    polls,
    position,
    positions,
    staged,
    staged_row,
    vehicle_list_payload,
)
from tests.comparing import rows, values
from tests.failing import fail_once
from tramlake.operators.frames import union_with_labels
from tramlake.operators.weather_feed import parse_weather
from tramlake.plans import catalogue
from tramlake.sources.replay import write_to_landing
from tramlake.streaming import feeds, fleet
from tramlake.streaming.batches import split_by_label
from tramlake.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tramlake.warehouse import tables, views

NOON = at("2025-01-14T12:00")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def deliver(warehouse, folder):
    """Write a batch to the landing folder, then run a stream from its checkpoint until all input is processed."""

    def write_and_process(start_stream, batch_df, file_format="parquet", **options):
        write_to_landing(batch_df, folder, file_format)
        query = start_stream(warehouse, folder, AVAILABLE_NOW, **options)
        query.awaitTermination()
        return query

    return write_and_process


def test_batch_retry_after_completed_writes_is_idempotent(warehouse, deliver):
    first_poll = poll(
        "a",
        vehicle_list_payload({"vehicleId": "V1"}, {"vehicleId": None}, 5),
        "2025-01-14T08:00",
    )
    second_poll = poll(
        "b",
        vehicle_list_payload({"vehicleId": "V1"}, {"vehicleId": "V2"}),
        "2025-01-14T08:10",
    )
    fail_once(warehouse, "revise_hours", tables.ROUTE_HOURS, after_writing=True)
    with pytest.raises(StreamingQueryException, match="Outage"):
        deliver(feeds.stream_vehicles, polls(first_poll), "json")
    deliver(feeds.stream_vehicles, polls(first_poll, second_poll), "json")

    assert rows(
        warehouse.read(tables.ROUTE_HOURS), "total_trips", "unique_vehicles"
    ) == [(3, 2)]
    assert warehouse.read(tables.QUARANTINES["vehicle"]).count() == 1
    assert [
        warehouse.read(table).count()
        for table in (tables.VEHICLE_POLLS, tables.VEHICLE_POSITIONS)
    ] == [2, 4]


def test_stream_with_processing_time_trigger_keeps_running(warehouse, folder):
    def create_weather_poll(poll_id, time, temperature):
        return polls(
            poll(
                poll_id, {"current_weather": {"time": time, "temperature": temperature}}
            )
        )

    write_to_landing(
        create_weather_poll("newer", "2025-01-14T08:15", 2), folder, "json"
    )
    query = feeds.stream_weather(warehouse, folder, TriggerConfig("1 second"))
    try:
        query.processAllAvailable()
        write_to_landing(
            create_weather_poll("older", "2025-01-14T08:00", 1).union(
                create_weather_poll("stale", "2025-01-12T08:20", 3)
            ),
            folder,
            "json",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read(tables.FACT_WEATHER), "observation_id") == ["newer"]
    assert warehouse.read(tables.WEATHER_OBSERVATIONS).count() == 3


def test_weather_stream_accepts_custom_parser(warehouse, deliver):
    response = poll("w", {"current_weather": {"temperature": 0, "windspeed": 36}})
    custom_parser = partial(parse_weather, zero_is_missing=False, wind_unit="km/h")
    deliver(feeds.stream_weather, polls(response), "json", parse=custom_parser)
    assert rows(
        warehouse.read(tables.FACT_WEATHER), "temperature_c", "wind_speed_ms"
    ) == [(0, 10)]


def test_vehicle_and_weather_streams_run_concurrently(warehouse, tmp_path):
    for feed, payload in {"vehicle": vehicle_list_payload({}), "weather": {}}.items():
        write_to_landing(
            polls(poll("sound", payload), poll("cut", "{")),
            str(tmp_path / feed),
            "json",
        )
    queries = [
        feeds.stream_vehicles(warehouse, str(tmp_path / "vehicle"), AVAILABLE_NOW),
        feeds.stream_weather(warehouse, str(tmp_path / "weather"), AVAILABLE_NOW),
    ]
    for query in queries:
        query.awaitTermination()

    assert values(views.quarantined_records(warehouse), "feed") == [
        "position",
        "vehicle",
        "weather",
    ]
    assert (
        values(views.usage(warehouse), "hour_of_day")
        == values(views.readings(warehouse), "hour_of_day")
        == [8]
    )


def test_poll_arriving_weeks_late_updates_hourly_aggregate(warehouse, deliver):
    old_hour = at("2024-12-01T08:00")
    new_hour = at("2025-01-14T08:00")
    on_time = position(1, "V1", "2024-12-01T08:30", delay_seconds=10), position(
        2, "V1", new_hour
    )
    late = position(3, "V1", old_hour, delay_seconds=500), position(
        4, "V2", old_hour, delay_seconds=20
    )
    deliver(feeds.stream_route_hourly, positions(*on_time))
    deliver(feeds.stream_route_hourly, positions(*late))
    hourly_totals = rows(
        views.route_hours(warehouse), "hour_ts", "total_trips", "total_delay_seconds"
    )
    assert hourly_totals == [(old_hour, 2, 30), (new_hour, 1, None)]


def test_late_and_future_readings_are_quarantined(warehouse, deliver):
    def create_observation(observation_id, arrival_time):
        return observation(
            observation_id, "2025-01-14T08:00", f"2025-01-14T{arrival_time}"
        )

    deliver(
        feeds.stream_timely_readings,
        observations(
            create_observation("ahead", "07:59"), create_observation("first", "09:00")
        ),
    )
    deliver(
        feeds.stream_timely_readings,
        observations(
            create_observation("again", "10:00"), create_observation("slow", "10:01")
        ),
    )
    assert values(warehouse.read(tables.TIMELY_READINGS), "observation_id") == ["first"]
    assert rows(views.quarantined_records(warehouse), "source_id", "reason") == [
        ("ahead", "future"),
        ("slow", "late"),
    ]


def test_weather_joins_route_hours_regardless_of_arrival_order(warehouse, tmp_path):
    folders = str(tmp_path / "positions"), str(tmp_path / "observations")
    batches = [
        (
            [position(1, "V1", "2025-01-14T08:00")],
            [observation("a", "2025-01-14T09:00", NOON, temperature_c=1)],
        ),
        ([position(2, "V1", "2025-01-14T09:00")], []),
        ([], [observation("b", "2025-01-14T08:00", NOON, temperature_c=2)]),
    ]
    for position_rows, observation_rows in batches:
        write_to_landing(positions(*position_rows), folders[0], "parquet")
        write_to_landing(observations(*observation_rows), folders[1], "parquet")
        feeds.stream_usage_with_weather(
            warehouse, *folders, AVAILABLE_NOW
        ).awaitTermination()

    joined_rows = rows(
        views.star_view(warehouse, tables.ROUTE_HOUR_WEATHER),
        "hour_of_day",
        "temperature_c",
    )
    assert joined_rows == [(8, 2.0), (9, 1.0)]


def test_combined_batch_is_read_once_and_handles_duplicates_and_nulls(
    warehouse, tmp_path, capsys
):
    folders = str(tmp_path / "positions"), str(tmp_path / "observations")
    report = position(1, "V1", NOON)
    reading = observation("a", NOON, NOON, temperature_c=1)
    null_vehicle_reports = position(2, None, NOON), position(
        3, None, NOON, route_id=None
    )
    invalid_reports = position(4, "V2", None), position(5, "V3", NOON, latitude=None)
    null_location_reading = observation(
        "b", NOON, NOON, location_code=None, temperature_c=4
    )
    empty_readings = observation("c", NOON, NOON, location_code="SOUTH"), observation(
        "d", None, NOON
    )
    write_to_landing(
        positions(report, report, *null_vehicle_reports, *invalid_reports),
        folders[0],
        "parquet",
    )
    write_to_landing(
        observations(reading, reading, null_location_reading, *empty_readings),
        folders[1],
        "parquet",
    )
    query = feeds.stream_usage_with_weather(warehouse, *folders, AVAILABLE_NOW)
    query.awaitTermination()

    assert rows(
        warehouse.read(tables.ROUTE_HOUR_WEATHER), "total_trips", "temperature_c"
    ) == [(3, 2.5)]
    assert [source.numInputRows for source in query.lastProgress.sources] == [6, 5]
    query.explain()
    plan = capsys.readouterr().out
    assert "vehicle_id" in plan and "raw_data" not in plan

    single_source_batches = positions(position(6, "V4", NOON)), observations(
        observation("e", NOON, NOON, temperature_c=2)
    )
    for folder, batch_df, expected in zip(
        folders, single_source_batches, [(4, 2.5), (4, 3.0)]
    ):
        write_to_landing(batch_df, folder, "parquet")
        feeds.stream_usage_with_weather(
            warehouse, *folders, AVAILABLE_NOW
        ).awaitTermination()
        assert rows(
            warehouse.read(tables.ROUTE_HOUR_WEATHER), "total_trips", "temperature_c"
        ) == [expected]


def test_split_by_label_handles_missing_source_and_mixed_partitions(spark, folder):
    write_to_landing(spark.range(3, numPartitions=1), folder, "parquet")
    source_df = spark.read.parquet(folder)
    batch_df = union_with_labels(
        {"b": source_df, "c": source_df.filter("id > 0")}, "source"
    )
    for input_df in (batch_df, batch_df.repartition(2)):
        dfs_by_label = split_by_label(input_df, "source", ["a", "b", "c"])
        assert [values(df, "id") for df in dfs_by_label.values()] == [
            [],
            [0, 1, 2],
            [1, 2],
        ]


def test_late_report_updates_windows_across_midnight(warehouse, deliver):
    on_time = position(1, "V1", "2025-01-13T23:35"), position(
        2, "V3", "2025-01-14T01:05"
    )
    deliver(fleet.stream_active_fleet, positions(*on_time))
    deliver(
        fleet.stream_active_fleet,
        positions(position(3, "V2", "2025-01-14T00:10"), on_time[0]),
    )
    windows = rows(
        warehouse.read(tables.ACTIVE_FLEET), "window_start", "active_vehicles"
    )
    assert windows[0][0] == at("2025-01-13T22:40")
    assert [vehicle_count for _, vehicle_count in windows] == [
        1,
        1,
        1,
        1,
        2,
        2,
        1,
        1,
        1,
        2,
        1,
        1,
        1,
        1,
        1,
    ]


def test_first_per_hour_deduplicates_out_of_order_reports_without_state_store(
    warehouse, deliver
):
    stream = fleet.stream_first_per_hour
    future_report = position(9, "V9", "2026-01-14T08:00")
    fail_once(warehouse, "append", tables.FIRST_REPORTS, after_writing=True)
    with pytest.raises(StreamingQueryException, match="Outage"):
        same_hour_reports = position(1, "V1", "2025-01-14T08:20"), position(
            2, "V1", "2025-01-14T08:10"
        )
        deliver(
            stream,
            positions(*same_hour_reports, position(8, None, NOON), future_report),
        )
    deliver(
        stream,
        positions(position(3, "V1", "2025-01-14T08:00"), position(4, "V1", NOON)),
    )
    query = deliver(
        stream,
        positions(position(5, "V2", "2024-12-01T08:00"), position(6, None, NOON)),
    )
    assert values(warehouse.read(tables.FIRST_REPORTS), "position_id") == [
        2,
        4,
        5,
        6,
        8,
        9,
    ]
    assert not query.lastProgress.stateOperators


def reports(*times):
    return positions(*[position(0, "V1", time) for time in times])


def sessions(warehouse):
    session_rows = rows(
        warehouse.read(tables.VEHICLE_SESSIONS),
        "session_start",
        "session_end",
        "reports",
    )
    return [
        (f"{start:%y-%m-%d %H:%M}", f"{end:%H:%M}", count)
        for start, end, count in session_rows
    ]


@pytest.mark.parametrize("after_writing", [False, True])
def test_report_arriving_weeks_late_merges_sessions_exactly_once(
    warehouse, deliver, after_writing
):
    stream = fleet.stream_vehicle_sessions
    deliver(stream, reports("2024-12-01T23:45", "2024-12-02T00:45", "2026-01-14T08:00"))
    deliver(stream, reports("2025-01-14T20:00", "2025-01-14T20:30:01"))
    fail_once(warehouse, "replace_partitions", tables.VEHICLE_SESSIONS, after_writing)
    with pytest.raises(StreamingQueryException, match="Outage"):
        deliver(stream, reports("2024-12-02T00:15", "2024-12-02T00:15"))
    deliver(stream, reports("2024-12-02T00:20"))

    assert sessions(warehouse) == [
        ("24-12-01 23:45", "00:45", 5),
        ("25-01-14 20:00", "20:00", 1),
        ("25-01-14 20:30", "20:30", 1),
        ("26-01-14 08:00", "08:00", 1),
    ]


def load_stop(warehouse, stop_id, latitude):
    row = staged_row(
        stop_id, "2025-01-01", stop_id=stop_id, stop_lat=str(latitude), stop_lon="19"
    )
    catalogue.load_stop_dimension(warehouse, staged(row))


def located(vehicle_id, **overrides):
    return {
        "vehicleId": vehicle_id,
        "routeId": "BKK_7",
        "location": {"lat": 47.5, "lon": 19},
        **overrides,
    }


def test_backlog_is_processed_in_bounded_batches_with_one_stop_index_per_catalogue(
    warehouse, folder, monkeypatch
):
    index_builds = []
    build_index = catalogue.StopIndex
    monkeypatch.setattr(
        catalogue,
        "StopIndex",
        lambda stops: index_builds.append(stops) or build_index(stops),
    )
    load_stop(warehouse, "far", 47)
    for minute in range(3):
        response = poll(
            f"p{minute}",
            vehicle_list_payload(located("V"), located(f"V{minute}")),
            f"2025-01-14T08:0{minute}",
        )
        write_to_landing(polls(response).coalesce(1), folder, "json")
    query = feeds.stream_vehicles(warehouse, folder, TriggerConfig(None, batch_bytes=1))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [
        1,
        1,
        1,
    ] and len(index_builds) == 1

    load_stop(warehouse, "near", 47.5)
    write_to_landing(
        polls(poll("p3", vehicle_list_payload(located("V3")), "2025-01-14T08:30")),
        folder,
        "json",
    )
    feeds.stream_vehicles(warehouse, folder, AVAILABLE_NOW).awaitTermination()
    assert len(index_builds) == 2
    assert rows(views.usage(warehouse), "vehicle_id", "poll_id", "stop_id") == [
        ("V", "p0", "far"),
        ("V0", "p0", "far"),
        ("V1", "p1", "far"),
        ("V2", "p2", "far"),
        ("V3", "p3", "near"),
    ]
    assert warehouse.read(tables.TRANSPORT_EVENTS).count() == 7


def test_quality_gate_quarantines_invalid_records_and_counts_replayed_batch_once(
    warehouse, tmp_path
):
    def run_quality_gate(poll_id, arrival_time, vehicle_reports, temperatures):
        readings = [
            {"current_weather": {"time": "2025-01-14T08:00", "temperature": value}}
            for value in temperatures
        ]
        folders = str(tmp_path / "vehicles"), str(tmp_path / "weather")
        write_to_landing(
            polls(poll(poll_id, vehicle_list_payload(*vehicle_reports), arrival_time)),
            folders[0],
            "json",
        )
        write_to_landing(
            polls(
                *[
                    poll(f"{poll_id}{n}", reading, arrival_time)
                    for n, reading in enumerate(readings)
                ]
            ),
            folders[1],
            "json",
        )
        feeds.stream_quality_gate(warehouse, *folders, AVAILABLE_NOW).awaitTermination()

    run_quality_gate(
        "a",
        "2025-01-14T08:10",
        [{"vehicleId": "V1", "bearing": 400}, located("V1")],
        [5],
    )
    fail_once(warehouse, "revise_hours", tables.QUALITY_GATE_LOG)
    with pytest.raises(StreamingQueryException, match="Outage"):
        run_quality_gate("b", "2025-01-14T09:10", [located("V1")], [6, 99])
    run_quality_gate("b", "2025-01-14T09:10", [located("V1")], [])

    admitted_df = warehouse.read(tables.QUALITY_GATE_LOG).filter(
        "rule_name = 'admitted'"
    )
    counts = [
        row[2:]
        for row in rows(
            admitted_df, "feed", "time_key", "passed_count", "failed_count", "fact_rows"
        )
    ]
    assert counts == [(1, 1, 1), (1, 0, 1), (1, 0, 0), (1, 1, 1)]
    assert values(warehouse.read(tables.FACT_WEATHER), "temperature_c") == [6]
    assert rows(warehouse.read(tables.FACT_USAGE), "poll_id", "list_index") == [
        ("a", 1),
        ("b", 0),
    ]
    assert values(views.quarantined_records(warehouse), "reason") == [
        "bounding_box,bearing",
        "temperature",
    ]
