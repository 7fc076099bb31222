from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import negative

from tests.building import at, create_df
from tests.comparing import records, rows
from tramlake.functions import numbers, payloads, times
from tramlake.functions.geo import to_microdegrees, squared_distance
from tramlake.functions.routes import normalize_route_id, transport_mode
from tramlake.periods import DateRange


def assert_maps(column_fn, cases, input_type="string"):
    input_df = create_df(f"given {input_type}", [(value,) for value in cases])
    assert [
        row["result"]
        for row in records(input_df.select(column_fn("given").alias("result")))
    ] == list(cases.values())


def test_iso_timestamps_default_to_utc_without_offset():
    assert_maps(
        times.parse_iso_timestamp,
        {
            "2025-01-14T08:15": at("2025-01-14T08:15"),
            "2025-01-14T08:15Z": at("2025-01-14T08:15"),
            "2025-01-14T08:15:30.25": at("2025-01-14T08:15:30.25"),
            "2025-01-14T00:15+01:00": at("2025-01-13T23:15"),
            "2025-01-14T08:15:00-0530": at("2025-01-14T13:45"),
        },
    )


def test_invalid_timestamps_parse_to_null():
    invalid = [
        "",
        "now",
        "2025",
        "2025-02-30T08:00",
        "2025-01-14T25:00",
        "2025-01-14T08:15 CET",
        None,
    ]
    assert_maps(times.parse_iso_timestamp, dict.fromkeys(invalid))


def test_hour_start_rounds_down_before_and_after_epoch():
    cases = {
        "1969-12-31T23:59:59.5": at("1969-12-31T23:00"),
        "2025-01-14T08:59:59": at("2025-01-14T08:00"),
    }
    assert_maps(times.hour_start, cases, "timestamp")


def test_year_end_dates_can_fall_in_iso_week_one():
    attributes = times.calendar_attributes("ts", holidays=[date(2024, 12, 30)])
    hours_df = create_df(
        "ts timestamp", [("2024-12-29T23:59",), ("2024-12-30T00:30",)]
    ).withColumns(attributes)
    assert rows(
        hours_df,
        "hour_of_day",
        "day_of_week",
        "iso_week",
        "calendar_year",
        "is_weekend",
        "is_holiday",
    ) == [
        (0, 1, 1, 2024, False, True),
        (23, 0, 52, 2024, True, False),
    ]


def test_day_of_week_supports_monday_start():
    assert_maps(
        lambda day: times.day_of_week(day, "monday"),
        {"2024-01-07": 6, "2024-01-08": 0},
        "date",
    )


def test_parse_decimal_rounds_half_up_and_returns_null_on_overflow_or_invalid_input():
    cases = {" 0.025": Decimal("0.03"), "-0.025": Decimal("-0.03"), "1e2": Decimal(100)}
    invalid_cases = dict.fromkeys(["999.995", "NaN", "1,5", "1d", "", "1e-400000000"])
    assert_maps(
        lambda text: numbers.parse_decimal(text, "decimal(5,2)"), cases | invalid_cases
    )


def test_parses_numbers_with_thousands_separators():
    assert_maps(
        numbers.parse_grouped_number,
        {" 1,234 ": 1234, "NaN": None, "1e999": None, "1f": None},
    )


@pytest.mark.parametrize(
    ("mode", "results"), [("half_up", [3, 4, -3]), ("half_even", [2, 4, -2])]
)
def test_rounding_modes(mode, results):
    assert_maps(
        lambda x: numbers.round_to_int(x, mode),
        dict(zip([2.5, 3.5, -2.5], results)),
        "double",
    )


def test_convert_speed_supports_both_directions_and_rejects_unknown_units():
    assert_maps(
        lambda speed: numbers.convert_speed(speed, "m/s", "km/h"),
        {10: 36},
        "decimal(5,2)",
    )
    assert_maps(
        lambda speed: numbers.convert_speed(speed, "km/h", "m/s"),
        {9: 2.5},
        "decimal(5,2)",
    )
    with pytest.raises(ValueError, match="knots"):
        numbers.convert_speed("speed", "knots", "m/s")


def test_mean_of_identical_values_has_no_rounding_error():
    readings_df = create_df("wind decimal(6,2)", [(0.1,)] * 3 + [(None,)])
    assert rows(readings_df.agg(numbers.measure_mean("wind"))) == [(0.1,)]


def parse_strict_json(text):
    return payloads.unwrap_json(payloads.parse_wrapped_json(text), text)


def test_is_object_accepts_only_well_formed_json_objects():
    invalid_cases = dict.fromkeys(
        ["", "null", "[]", '"{}"', '{"a":', '{"a":1}}', "{} {}", "{'a':1}"], False
    )
    assert_maps(
        lambda text: payloads.is_object(parse_strict_json(text)),
        {" {\n} ": True} | invalid_cases,
    )


def test_has_field_distinguishes_null_from_missing():
    cases = {'{"a":null}': True, '{"A":1}': False}
    assert_maps(lambda text: payloads.has_field(parse_strict_json(text), "a"), cases)


def test_normalize_route_id_removes_agency_token_at_any_position():
    assert_maps(
        normalize_route_id,
        {"BKK_BKK_7": "7", "7BKK_0": "70", "bkk_7": "bkk_7", None: None},
    )


def test_transport_modes():
    assert_maps(
        transport_mode, {"0": "tram", "11": "trolleybus", "109": "other", None: "other"}
    )


def test_max_squared_distance_fits_in_bigint():
    max_coord = to_microdegrees("degrees")
    distance = squared_distance(max_coord, max_coord, -max_coord, negative(max_coord))
    assert rows(
        create_df("degrees decimal(9,6)", [(999.999999,)]).select(distance)
    ) == [(2 * 1_999_999_998**2,)]


def test_date_range_ending_at_midnight_excludes_next_day():
    date_range = DateRange.covering(at("2025-01-01T06:00"), at("2025-01-03T00:00"))
    assert date_range == (date(2025, 1, 1), date(2025, 1, 2))
    assert date_range.end == datetime(2025, 1, 3, tzinfo=UTC)


def test_date_range_treats_years_after_9999_as_future():
    assert not DateRange.before(date(2025, 1, 1)).holds("+12025-01-01")
    assert DateRange(first=date(2025, 1, 1)).holds("+12025-01-01")
