"""Small input tables covering edge cases. All data, including the malformed records, is synthetic."""

import random
from datetime import timedelta
from pathlib import Path

from tests.building import (
    at,
    observation,
    poll,
    position,
    staged_row,
    vehicle_list_payload,
    write_inputs,
    build_zip,
)

ROUTE_ID_WITH_QUOTES = ' a,"b"\n'
CATALOGUE_ROUTE_IDS = [
    "7",
    "010A",
    "0100",
    "20",
    "é",
    "😀",
    "～",
    "",
    ROUTE_ID_WITH_QUOTES,
]
FEED_ROUTE_IDS = [f"BKK_{route}" for route in CATALOGUE_ROUTE_IDS] + [
    "BKK_BKK_7",
    "2BKK_0",
    "bkk_7",
    "UNKNOWN",
    None,
]
VEHICLES = ["V1", "v1", "V1 ", "V2", "V3", "", None]

# Periods around week, month, year, daylight saving and query date range boundaries.
BUSY_PERIOD_STARTS = [
    at(start)
    for start in (
        "2024-08-31T21:00",
        "2024-11-03T02:00",
        "2024-12-17T21:00",
        "2024-12-23T03:00",
        "2024-12-24T21:00",
        "2024-12-31T21:00",
        "2025-01-05T21:00",
        "2025-01-07T21:00",
        "2025-01-14T21:00",
    )
]

# Covers co-located stops, stops equidistant from (47.5, 19.0005), a chain of nearby stops and extreme coordinates.
STOP_COORDINATES = {
    "b": ("47.5", "19.0"),
    "a": ("47.5", "19.0"),
    "Z": ("47.5", "19.001"),
    "link1": ("47.5003", "19.0014"),
    "link2": ("47.5008", "19.0014"),
    "apart": ("47.501301", "19.0014"),
    "south": ("-0.0000005", " -0.0002 "),
    "north": ("0.0002", "0.0002"),
    "far": ("999.999999", "999.999999"),
    "comma": ("47,5", "19.0"),
    "huge": ("47.5", "1000"),
}
POSITION_COORDINATES = [
    (47.5, 19.0),
    (47.5, 19.0005),
    (47.5008, 19.0019),
    (47.5008, 19.001901),
    (47.6, 19.1),
    (47.600199, 19.099999),
    (47.6002, 19.1002),
    (48, 19.5),
    (0, 0),
    (-999.999999, -999.999999),
    (None, 25),
    (47.5, None),
]


def _random_timestamp(rng: random.Random):
    offset = timedelta(
        minutes=10 * rng.randrange(36), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return rng.choice(BUSY_PERIOD_STARTS) + offset


def _positions(rng: random.Random) -> list[dict]:
    rows = []
    for position_id in rng.sample(range(-500, 20_000), 3000):
        latitude, longitude = rng.choice(
            POSITION_COORDINATES[:1] * 6 + POSITION_COORDINATES
        )
        rows.append(
            position(
                position_id,
                rng.choice(["busy"] * 4 + VEHICLES),
                _random_timestamp(rng) if rng.random() > 0.02 else None,
                trip_id=rng.choice(["", None, f"T{position_id % 300}"]),
                route_id=rng.choice(["BKK_7"] * 7 + FEED_ROUTE_IDS),
                latitude=latitude,
                longitude=longitude,
                bearing=rng.choice([0, 360, 360.01, -1, None]),
                speed=rng.choice([0, 0, 8.35, 999.99, None]),
                delay_seconds=rng.choices(
                    [None, -3, -2, 2, 3, 400, 2**31 - 1], [20, 30, 30, 30, 30, 9, 1]
                )[0],
                last_update_time=rng.choice(
                    [None, 0, 1, 1736888400, 253402300799, 253402300800, 2**63 - 1]
                ),
            )
        )
    return rows


def _observations(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(900):
        recorded_at = _random_timestamp(rng)
        load_delay = timedelta(
            hours=rng.choice([0, 0, 1, 2, 2, 100]),
            microseconds=rng.choice([0, 0, 1, -1]),
        )
        rows.append(
            observation(
                f"o{i}",
                recorded_at,
                recorded_at + load_delay,
                location_code=rng.choice(["NORTH", "NORTH", "north", ""]),
                temperature_c=rng.choice([None, -50, -50.01, -0.05, 0.1, 999.99]),
                humidity_pct=rng.choice([None, 0, 100, 100.01]),
                wind_speed_ms=rng.choice([None, 0.1]),
                precipitation_mm=rng.choice([None, 0, 0, 0.01, -0.01]),
                weather_code=rng.choice([None, "", "0", "1", "3.0", "61", "80"]),
            )
        )
    return rows + rows[:1] * 400 + rows[:50]


def _vehicle_polls() -> list[dict]:
    records = [
        {
            "vehicleId": "V1",
            "routeId": "BKK_7",
            "location": {"lat": 47.4999995, "lon": -19.0000005},
        },
        {
            "vehicleId": "new",
            "routeId": "BKK_20",
            "speed": 0.025,
            "extra": {"deep": [1, None, "é"]},
        },
        {"vehicleId": "new", "routeId": "BKK_7"},
        {"vehicleId": None, "routeId": None, "lastUpdateTime": 1736888400},
        {"vehicleId": None},
        {"vehicleId": 12, "location": {}, "bearing": 999.994},
        {"vehicleId": "unlocated", "location": {"lat": None}},
        {},
        None,
        "text",
        [{}],
        {"location": None, "speed": "fast"},
        {"location": [47, 19]},
        {"bearing": 999.995},
        {"speed": True},
        {"lastUpdateTime": 2**63},
    ]
    payloads = [
        "",
        "null",
        "[]",
        "<html>",
        '{"data":{"list":[{}',
        "{}{}",
        {},
        {"data": []},
        vehicle_list_payload(),
    ]
    rows = [
        poll(f"p{i}", vehicle_list_payload(*records[i:]), received_at)
        for i, received_at in enumerate(
            ["2025-01-14T22:10", "2025-01-14T22:10", "2025-01-06T23:59:59.5"]
        )
    ]
    return rows * 2 + [
        poll(f"q{i}", payload, f"2025-01-1{i % 4}")
        for i, payload in enumerate(payloads)
    ]


def _weather_polls() -> list[dict]:
    hourly = {
        "time": [
            "2025-01-14T07:00",
            "soon",
            "2025-01-14T09:30+01:00",
            "2025-01-14T10:00",
            "2025-01-14T10:00Z",
        ],
        "temperature_2m": [1.005, 2, -3.005, 4, "warm"],
        "relative_humidity_2m": [80, 81, None, 83, 1000],
        "wind_speed_10m": [3.6, 1, 0.018],
        "precipitation": [],
    }
    current_readings = [
        {
            "time": "2025-01-14T08:15",
            "temperature": 0,
            "windspeed": 0.0,
            "weathercode": 3.0,
        },
        {
            "time": "2025-01-14T02:45:30-05:30",
            "temperature": 0.001,
            "windspeed": None,
            "weathercode": 61,
        },
        {"time": "", "windspeed": 36000},
        {"time": "2025-01-12T08:20Z", "windspeed": 10000, "weathercode": None},
        {"time": "2025-01-12T08:20Z"},
        {"time": "2025-01-12T08:20:01Z"},
        {"time": "2025-02-30T08:00", "temperature": "n/a"},
        {"time": "2025-01-16T08:00", "temperature": "n/a"},
        "broken",
    ]
    payloads = [
        {"current_weather": reading, "hourly": hourly} for reading in current_readings
    ]
    payloads += [
        {},
        {"hourly": {"time": []}},
        {"hourly": {**hourly, "precipitation": 5}},
        "[1]",
        '{"hourly":',
    ]
    rows = [
        poll(f"w{i}", payload, location_code=f"L{i % 5}")
        for i, payload in enumerate(payloads)
    ]
    earlier_polls = [
        poll(f"e{i}", payloads[i], f"2025-01-12T23:{29 + i % 3}") for i in range(9)
    ]
    return rows + rows[:3] + earlier_polls


def _routes() -> list[dict]:
    route_types = ["0", "03", " 11 ", "bus", "1", "2147483648", "3.0", "+3", ""]
    initial_load = [
        staged_row(
            f"r{i}",
            "2024-10-01T23:59",
            route_id=route_id,
            route_short_name=f"S{i}",
            route_type=route_type,
        )
        for i, (route_id, route_type) in enumerate(
            zip(CATALOGUE_ROUTE_IDS, route_types)
        )
    ]
    return initial_load + [
        staged_row(
            "z",
            "2024-10-01T23:59",
            route_id="7",
            agency_id="first",
            route_long_name="Old",
        ),
        staged_row(
            "b",
            "2024-12-01",
            route_id="7",
            agency_id="later",
            route_long_name="",
            route_type=0,
        ),
        staged_row("a", "2024-12-01", route_id="7", route_long_name="Overruled"),
        staged_row(
            "c",
            "2024-12-02",
            route_id="idle",
            route_long_name=None,
            route_short_name="Idle",
        ),
        staged_row("d", "2024-12-02", route_id=None),
        {
            "staged_id": "e",
            "loaded_at": "2024-12-02",
            "payload": '{"route_id": "cut", "route_ty',
        },
        {
            "staged_id": "f",
            "loaded_at": "2024-12-02",
            "payload": '[{"route_id": "listed"}]',
        },
    ]


def _stops() -> list[dict]:
    initial_load = [
        staged_row(
            stop_id,
            "2024-10-01",
            stop_id=stop_id,
            stop_name=' Main, "Old" ',
            stop_lat=lat,
            stop_lon=lon,
        )
        for stop_id, (lat, lon) in STOP_COORDINATES.items()
    ]
    return initial_load + [
        staged_row(
            "1",
            "2024-12-05",
            stop_id="a",
            stop_lat="1",
            stop_lon="1",
            location_type="1",
        ),
        staged_row(
            "2",
            "2024-12-05",
            stop_id="nowhere",
            stop_lat="1",
            stop_lon="1",
            location_type="0",
        ),
        staged_row("3", "2024-12-05", stop_id="nowhere", zone_id="", location_type=""),
        {"staged_id": "4", "loaded_at": "2024-12-05", "payload": ""},
    ]


def _archives() -> list[tuple]:
    routes_csv = '\ufeffroute_type,route_id,route_long_name\r\n3,7,"Two\r\nlines, ""quoted"""\r\n\r\n,fresh,\r\n'
    stops_csv = "stop_id,stop_lat,stop_lon,location_type\nb,47.5,19.0,\nZ,1,1,0\nZ,2,2,0\nZ,3,3,1\n"
    return [
        (
            9,
            "2025-01-09",
            build_zip(
                routes="route_id,agency_id\nfresh,second\nfresh,first\n",
                agency="x\n1\n",
            ),
        ),
        (10, "2025-01-09", build_zip(routes=routes_csv, stops=stops_csv)),
        (-1, "2025-01-10", build_zip(stops=stops_csv)[:-30]),
        (2, "2024-01-01", build_zip(stops="stop_name,stop_id\nEarly,far\n", routes="")),
    ]


def _predictions(rng: random.Random) -> list[tuple]:
    return [
        (
            day,
            route_id,
            hour,
            rng.choice([None, 0, 2, -(2**31)]),
            rng.choice([None, "unknown", "rf_v1"]),
        )
        for day in ("2025-01-01", "2025-01-08", "2025-01-15")
        for route_id in ("7", "20", "", "UNKNOWN", "unlisted")
        for hour in (-1, 0, 1, 2, 24)
    ]


def _export_rows(rng: random.Random) -> list[tuple]:
    raw_values = [
        None,
        "",
        " 7 ",
        "-0.5",
        "1e1",
        "n/a",
        "NaN",
        "inf",
        "1e999",
        "1,234",
        "1d",
        'a"\n,b',
        "3",
        "12",
    ]
    return [(line_no, *rng.choices(raw_values, k=8)) for line_no in range(-5, 200)]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    return write_inputs(
        data_dir,
        vehicle_positions=_positions(rng),
        vehicle_polls=_vehicle_polls(),
        weather_polls=_weather_polls(),
        weather_observations=_observations(rng),
        weather_types=[
            (1, "0", "Clear", 0),
            (2, "1", "Clear", 0),
            (3, "61", "Rain", None),
            (4, "80", None, 3),
        ],
        gtfs_routes_raw=_routes(),
        gtfs_stops_raw=_stops(),
        gtfs_archives=_archives(),
        route_predictions=_predictions(rng),
        demand_export=_export_rows(rng),
    )
