"""Parse weather responses into typed observations and forecasts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    inline,
    lit,
    nullif,
    posexplode_outer,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    when,
)

from tramlake.functions.numbers import convert_speed, parse_decimal
from tramlake.functions.payloads import (
    parse_raw_fields,
    current_or_hourly,
    is_object,
    json_element,
    json_field,
)
from tramlake.functions.times import parse_iso_timestamp, time_key
from tramlake.operators.frames import filter_recent, flag_malformed
from tramlake.operators.polls import deduplicate_polls, parse_json_payload
from tramlake.operators.ranking import top_k
from tramlake.settings import WEATHER_MEASURES

# Measures mapped to their JSON field names under "current_weather" and "hourly".
_CURRENT_FIELDS = {"temperature_c": "temperature", "wind_speed_ms": "windspeed"}
_HOURLY_FIELDS = {
    "temperature_c": "temperature_2m",
    "humidity_pct": "relative_humidity_2m",
    "wind_speed_ms": "wind_speed_10m",
    "precipitation_mm": "precipitation",
}


def _current_weather_field(field: str) -> Column:
    return json_field("document", f"current_weather.{field}")


def _hourly_index(hourly_pick: str) -> Column:
    if hourly_pick == "first":
        return lit(0)
    if hourly_pick == "matching":
        times = json_field("document", "hourly.time", "array<string>")
        time_keys = transform(times, lambda text: time_key(parse_iso_timestamp(text)))
        return greatest(
            array_position(time_keys, time_key("recorded_at")) - 1, lit(0)
        ).cast("int")
    raise ValueError(f"hourly_pick is 'first' or 'matching', not {hourly_pick!r}")


def _select_measure_text(measure: str, zero_is_missing: bool) -> Column:
    hourly = json_element(
        "document", f"hourly.{_HOURLY_FIELDS[measure]}", "hourly_index"
    )
    if measure not in _CURRENT_FIELDS:
        return hourly
    return current_or_hourly(
        _current_weather_field(_CURRENT_FIELDS[measure]), hourly, zero_is_missing
    )


def _weather_code() -> Column:
    """Extract the weather code verbatim. Casting a variant would turn 3.0 into '3', which is a different code."""
    code = json_field("document", "current_weather.weathercode", "variant")
    raw_code = parse_raw_fields(
        "payload", "current_weather struct<weathercode: string>"
    ).current_weather.weathercode
    return when(schema_of_variant(code).startswith("DECIMAL"), raw_code).otherwise(
        code.cast("string")
    )


def parse_weather(
    polls: DataFrame,
    zero_is_missing: bool = True,
    hourly_pick: str = "first",
    wind_unit: str = "m/s",
    distinct: bool = False,
) -> DataFrame:
    """Parse each response into one observation. Malformed ones are flagged and keep their payload in ``raw_data``.

    The timestamp is the current-weather time, falling back to the first hourly time, then the arrival time.
    Temperature and wind use the current values, falling back to hourly ones; humidity and precipitation are
    always hourly.

    Args:
        zero_is_missing: whether a current temperature or wind of zero also falls back to the hourly value.
        hourly_pick: read the 'first' hourly element, or the one 'matching' the observation's hour.
        wind_unit: the feed's unit, 'm/s' or 'km/h'. The result is in m/s.
        distinct: whether responses are already unique. Skips deduplication, which shuffles the payloads.
    """
    source_time = coalesce(
        nullif(_current_weather_field("time"), lit("")),
        nullif(json_field("document", "hourly.time[0]"), lit("")),
    )
    recorded_at = when(col("stated_time").isNull(), col("received_at")).otherwise(
        parse_iso_timestamp("stated_time")
    )
    text_cols = {
        f"{name}_text": _select_measure_text(name, zero_is_missing)
        for name in WEATHER_MEASURES
    }
    decimal_cols = {
        name: parse_decimal(f"{name}_text", "decimal(30,22)")
        for name in WEATHER_MEASURES
    }
    decimal_cols["wind_speed_ms"] = convert_speed(
        decimal_cols["wind_speed_ms"], wind_unit, "m/s"
    )
    typed = (
        parse_json_payload(polls if distinct else deduplicate_polls(polls))
        .withColumn("stated_time", source_time)
        .withColumn("recorded_at", recorded_at)
        .withColumn("hourly_index", _hourly_index(hourly_pick))
        .withColumns(text_cols)
        .withColumns(
            {
                name: decimal_cols[name].try_cast(data_type)
                for name, data_type in WEATHER_MEASURES.items()
            }
        )
    )
    cast_failures = [
        col(name).isNull() & col(f"{name}_text").isNotNull()
        for name in WEATHER_MEASURES
    ]
    flagged = flag_malformed(
        typed,
        {
            "bad_json": ~is_object("document"),
            "bad_time": col("recorded_at").isNull(),
            "bad_number": greatest(*cast_failures),
        },
    )
    parsed = struct(
        "recorded_at",
        "hourly_index",
        *WEATHER_MEASURES,
        _weather_code().alias("weather_code"),
        when(col("reason").isNotNull(), col("payload")).alias("raw_data"),
        "reason",
    )
    # The inline generator blocks predicate pushdown on parsed columns. Without it, Spark would duplicate
    # the JSON parsing in every branch of a filter condition.
    return flagged.select(
        "poll_id",
        "location_code",
        "source_system",
        col("received_at").alias("loaded_at"),
        inline(array(parsed)),
    )


def get_latest_payloads(
    polls: DataFrame, as_of: datetime, limit: int = 200, days: int = 2
) -> DataFrame:
    """Return the latest ``limit`` responses from the last ``days`` days, ranked in ``batch_rank``."""
    recent = filter_recent(polls, "received_at", as_of, days)
    # Rank the ids without their payloads, so that only the selected payloads are shuffled.
    poll_keys = recent.select("poll_id", "received_at").distinct()
    latest_keys = top_k(
        poll_keys, [desc("received_at"), "poll_id"], limit, "batch_rank"
    )
    return deduplicate_polls(recent.join(latest_keys, ["poll_id", "received_at"]))


def get_latest_hourly_forecast(polls: DataFrame) -> DataFrame:
    """Return the latest forecast issued before each forecast timestamp per location, with a version count."""
    fields_ddl = ", ".join(
        f"{field}: array<string>" for field in ("time", *_HOURLY_FIELDS.values())
    )
    hourly = json_field("document", "hourly", f"struct<{fields_ddl}>")
    parsed = parse_json_payload(deduplicate_polls(polls)).withColumn("hourly", hourly)
    indexed_timestamps = transform(
        "hourly.time",
        lambda text, index: struct(
            parse_iso_timestamp(text).alias("ts"), index.alias("place")
        ),
    )
    series = parsed.select(
        "poll_id",
        "location_code",
        "received_at",
        sort_array(indexed_timestamps).alias("instants"),
        *[col(f"hourly.{field}").alias(name) for name, field in _HOURLY_FIELDS.items()],
    )
    # Keep only the last entry for a timestamp repeated within a response, so each response is counted once.
    is_duplicate = get("instants", col("rank") + 1).ts.eqNullSafe(col("forecast_ts"))
    entries = (
        series.select("*", posexplode_outer("instants").alias("rank", "instant"))
        .withColumns({"forecast_ts": col("instant.ts"), "place": col("instant.place")})
        .filter((col("forecast_ts") > col("received_at")) & ~is_duplicate)
    )
    measure_cols = [get(name, col("place")).alias(name) for name in WEATHER_MEASURES]
    return (
        entries.withColumn("entry", struct("received_at", "poll_id", *measure_cols))
        # max() on a struct uses sort-based aggregation; the hash prefix keeps the sort cheap.
        .groupBy(F.hash("location_code", "forecast_ts"), "location_code", "forecast_ts")
        .agg(F.max("entry").alias("newest"), count("*").alias("versions"))
        .select(
            "location_code",
            "forecast_ts",
            col("newest.received_at").alias("issued_at"),
            *[
                parse_decimal(f"newest.{name}", data_type).alias(name)
                for name, data_type in WEATHER_MEASURES.items()
            ],
            "versions",
        )
    )
