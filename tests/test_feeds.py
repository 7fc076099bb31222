"""Tests for reading and parsing feed responses. All payloads, including malformed ones, are synthetic."""

import json
from decimal import Decimal

from tests.building import at, poll, polls, vehicle_list_payload
from tests.comparing import records, rows, values
from tramlake.operators.vehicle_feed import parse_vehicle_polls
from tramlake.operators.weather_feed import (
    get_latest_hourly_forecast,
    get_latest_payloads,
    parse_weather,
)
from tramlake.settings import WEATHER_MEASURES
from tramlake.sources.landing import read_vehicle_feed, read_weather_feed
from tramlake.sources.replay import write_to_landing

FREEZING_PAYLOAD = {
    "current_weather": {
        "time": "2024-01-08T01:15",
        "temperature": 0.0,
        "windspeed": 9.0,
        "weathercode": 0,
    },
    "hourly": {
        "time": ["2024-01-08T00:00", "2024-01-08T01:00"],
        "temperature_2m": [1.5, 0.2],
        "relative_humidity_2m": [80, 85],
        "precipitation": [0.0, 0.5],
    },
}


def test_missing_fields_get_defaults_and_explicit_nulls_are_preserved():
    record_with_nulls = {
        "vehicleId": None,
        "location": {"lat": None, "lon": 19.0000005},
        "speed": None,
    }
    parsed_df = parse_vehicle_polls(
        polls(poll("p", vehicle_list_payload({}, record_with_nulls)))
    )
    assert rows(
        parsed_df,
        "list_index",
        "vehicle_id",
        "latitude",
        "longitude",
        "speed",
        "reason",
    ) == [
        (0, "", 0, 0, 0, None),
        (1, None, None, Decimal("19.000001"), None, None),
    ]


def test_malformed_record_does_not_affect_other_records():
    payload = vehicle_list_payload(
        None, {"location": None}, {"speed": 1000}, {"speed": 999.99}
    )
    parsed_df = parse_vehicle_polls(
        polls(poll("p", payload), poll("cut", '{"data":'), poll("quiet", {}))
    )
    assert rows(parsed_df, "poll_id", "list_index", "reason") == [
        ("cut", -1, "bad_json"),
        ("p", 0, "not_object"),
        ("p", 1, "bad_location"),
        ("p", 2, "bad_number"),
        ("p", 3, None),
    ]


def test_zero_falls_back_to_first_hourly_value_by_default():
    parsed_df = parse_weather(polls(poll("w", FREEZING_PAYLOAD)))
    assert rows(parsed_df, *WEATHER_MEASURES, "weather_code") == [(1.5, 80, 9, 0, "0")]


def test_strict_parsing_keeps_zero_matches_hour_and_converts_wind_speed():
    parsed_df = parse_weather(
        polls(poll("w", FREEZING_PAYLOAD)), False, "matching", "km/h"
    )
    assert rows(parsed_df, "hourly_index", *WEATHER_MEASURES) == [(1, 0, 85, 2.5, 0.5)]


def test_missing_timestamp_falls_back_to_received_at():
    parsed_df = parse_weather(polls(poll("w", {"error": True}, "2025-01-14T08:20")))
    assert rows(parsed_df, "recorded_at", "temperature_c", "reason") == [
        (at("2025-01-14T08:20"), None, None)
    ]


def test_keeps_latest_forecast_even_when_value_is_null():
    older = poll("old", FREEZING_PAYLOAD, "2024-01-07T12:00")
    newer = poll(
        "new",
        {"hourly": {"time": FREEZING_PAYLOAD["hourly"]["time"]}},
        "2024-01-08T00:00",
    )
    assert rows(
        get_latest_hourly_forecast(polls(older, newer, newer)),
        "forecast_ts",
        "temperature_c",
        "versions",
    ) == [
        (at("2024-01-08T00:00"), 1.5, 1),
        (at("2024-01-08T01:00"), None, 2),
    ]


def test_latest_payloads_are_deduplicated_before_ranking():
    newest = poll("b", "x", "2025-01-14T09:00")
    older = poll("a", "y", "2025-01-14T08:00")
    latest_df = get_latest_payloads(
        polls(newest, newest, older, poll("c", "z", "2025-01-14")), at("2025-01-14"), 2
    )
    assert rows(latest_df, "batch_rank", "payload") == [(1, "x"), (2, "y")]


def test_responses_round_trip_through_landing_zone(spark, tmp_path):
    polls_df = polls(
        poll("a", 'line\none "é"\x00', "2025-01-14T08:20:00.123456"), poll("b", "")
    )
    write_to_landing(polls_df, str(tmp_path), "json")
    assert rows(read_weather_feed(spark, str(tmp_path))) == rows(polls_df)


def test_incomplete_and_corrupt_envelopes_are_preserved(spark, tmp_path):
    envelope = {
        "received_at": "2025-01-14T08:10:00",
        "payload": vehicle_list_payload({"vehicleId": "V1"}),
    }
    (tmp_path / "landed.json").write_text(
        json.dumps(envelope) + '\n{"poll_id": "torn", "payl\n'
    )
    polls_df = read_vehicle_feed(spark, str(tmp_path))
    valid, corrupt = sorted(
        records(parse_vehicle_polls(polls_df)), key=lambda report: -report["list_index"]
    )

    assert (valid["vehicle_id"], valid["recorded_at"]) == ("V1", at("2025-01-14T08:10"))
    assert (corrupt["reason"], corrupt["raw_data"]) == (
        "bad_json",
        '{"poll_id": "torn", "payl',
    )
    assert values(read_vehicle_feed(spark, str(tmp_path)), "poll_id") == sorted(
        [valid["poll_id"], corrupt["poll_id"]]
    )
