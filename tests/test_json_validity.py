"""Test that all readers match a strict JSON parser. All payloads, including malformed ones, are synthetic."""

import json

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.building import arrow_table, poll
from tests.comparing import rows
from tramlake.operators.catalogue import extract_payload_columns
from tramlake.operators.vehicle_feed import parse_vehicle_polls
from tramlake.operators.weather_feed import get_latest_hourly_forecast, parse_weather
from tramlake.sources import inputs

JSON_MEMBERS = [
    '"data":{"list":[{"vehicleId":"a"}]}',
    '"data":{"list":[{"vehicleId":"b","vehicleId":"c"},{"vehicleId":"d"}]}',
    '"current_weather":{"weathercode":1.5,"weathercode":3.0}',
    '"current_weather":{"weathercode":61}',
    '"hourly":{"time":["2030-01-01T00:00"],"precipitation":[1],"precipitation":[2]}',
    '"hourly":{"time":["2030-01-01T00:00"],"precipitation":[3],"temperature_2m":7}',
    '"route_id":"X"',
    '"route_id":"Y"',
]
CORRUPTIONS = st.sampled_from(
    [
        "",
        "",
        "",
        "",
        " \n",
        "}",
        "]",
        "}]",
        "}} junk",
        ',"z":1',
        ",1",
        ',"',
        "[",
        "{}",
        "'",
        ",{",
    ]
)
OBJECTS = st.lists(st.sampled_from(JSON_MEMBERS), max_size=6).map(
    lambda members: "{" + ",".join(members) + "}"
)
PAYLOADS = st.tuples(st.just("") | CORRUPTIONS, OBJECTS, CORRUPTIONS).map(
    "".join
) | OBJECTS.map(lambda text: text[:-1])


def parse_strict_object(payload):
    try:
        document = json.loads(payload)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


@settings(deadline=None, max_examples=3, derandomize=True, phases=[Phase.generate])
@given(st.lists(PAYLOADS, min_size=120, max_size=120))
def test_readers_match_strict_json_parser_in_new_session(spark, payloads):
    def create_polls_in_new_session():
        responses = [
            poll(f"{n:03d}", text, location_code=f"{n:03d}")
            for n, text in enumerate(payloads)
        ]
        return spark.newSession().createDataFrame(
            arrow_table(inputs.WEATHER_POLLS, responses)
        )

    documents = {
        f"{n:03d}": parse_strict_object(text) for n, text in enumerate(payloads)
    }
    valid = [(key, doc) for key, doc in documents.items() if doc is not None]
    malformed = [
        (key, "bad_json", None) for key, doc in documents.items() if doc is None
    ]

    expected_reports = [
        (key, None, record["vehicleId"])
        for key, doc in valid
        for record in doc.get("data", {}).get("list", [])
    ]
    reports = rows(
        parse_vehicle_polls(create_polls_in_new_session()).replace("", None),
        "poll_id",
        "reason",
        "vehicle_id",
    )
    assert reports == sorted(expected_reports + malformed)

    expected_codes = [
        (key, doc.get("current_weather", {}).get("weathercode")) for key, doc in valid
    ]
    observations = rows(
        parse_weather(create_polls_in_new_session()),
        "poll_id",
        "reason",
        "weather_code",
    )
    assert observations == sorted(
        [(key, None, code and str(code)) for key, code in expected_codes] + malformed
    )

    expected_precipitation = [
        (key, doc["hourly"]["precipitation"][0])
        for key, doc in valid
        if "hourly" in doc
    ]
    assert (
        rows(
            get_latest_hourly_forecast(create_polls_in_new_session()),
            "location_code",
            "precipitation_mm",
        )
        == expected_precipitation
    )

    expected_routes = [(key, doc.get("route_id")) for key, doc in valid]
    assert (
        rows(
            extract_payload_columns(create_polls_in_new_session(), "route_id"),
            "poll_id",
            "route_id",
        )
        == expected_routes
    )
