"""Data quality checks.

Parquet does not enforce constraints, so they are validated here. A rule maps a name to a condition that is
true for rows that violate it. A condition that evaluates to null, e.g. for a null input, is not a violation.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    unix_seconds,
    when,
)

from tramlake.functions import measures
from tramlake.functions.columns import ColumnOrName, true_condition_names, as_column
from tramlake.functions.geo import in_bounding_box
from tramlake.functions.routes import is_known_route
from tramlake.functions.times import ISO_MICROSECONDS, utc_date
from tramlake.operators.weather import is_future_reading, is_stale_reading
from tramlake.session import checkpoint
from tramlake.settings import SERVICE_AREA, BoundingBox

Rules = Mapping[str, Column]

# Inclusive plausible range for each measure. Out-of-range values are flagged but still loaded.
PLAUSIBLE_RANGES = {
    "bearing": (0, 360),
    "temperature_c": (-50, 50),
    "humidity_pct": (0, 100),
    "wind_speed_ms": (0, 50),
}

# Inclusive valid range for each calendar field. Stored rows should never be out of range.
CALENDAR_RANGES = {
    "hour_of_day": (0, 23),
    "day_of_week": (0, 6),
    "iso_week": (1, 53),
    "calendar_month": (1, 12),
}

MAX_READING_AGE = timedelta(hours=2)

_SAMPLE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": ISO_MICROSECONDS,
}


def out_of_range(name: str, value: Column | None = None) -> Column:
    """Return whether the named column, or ``value`` if given, is outside the column's valid range."""
    lower_bound, upper_bound = (PLAUSIBLE_RANGES | CALENDAR_RANGES)[name]
    return ~(col(name) if value is None else value).between(lower_bound, upper_bound)


def not_null_rules(columns: Iterable[str]) -> dict[str, Column]:
    return {f"{name}_not_null": col(name).isNull() for name in columns}


def position_rules(box: BoundingBox = SERVICE_AREA) -> dict[str, Column]:
    """Return rules that flag missing or out-of-area coordinates, invalid bearings and future timestamps."""
    return {
        "located": col("latitude").isNull() | col("longitude").isNull(),
        "bounding_box": ~in_bounding_box(box),
        "bearing": out_of_range("bearing"),
        "not_future": col("last_update_time") > unix_seconds("recorded_at"),
    }


def weather_rules(max_age: timedelta = MAX_READING_AGE) -> dict[str, Column]:
    """Return rules that flag implausible measures and observations that are future-dated or stale on arrival."""
    return {
        "temperature": out_of_range("temperature_c"),
        "humidity": out_of_range("humidity_pct"),
        "wind": out_of_range("wind_speed_ms"),
        "not_future": is_future_reading(),
        "fresh": is_stale_reading(max_age),
    }


def _violates_any_rule(rules: Rules) -> Column:
    return greatest(lit(False), *rules.values())


def flag_violations(df: DataFrame, rules: Rules, columns: Sequence[str]) -> DataFrame:
    """Return the given ``columns`` of rows that violate any rule, plus one boolean flag per rule."""
    flags = [
        coalesce(condition, lit(False)).alias(name) for name, condition in rules.items()
    ]
    return df.filter(_violates_any_rule(rules)).select(*columns, *flags)


def list_violations(
    df: DataFrame, rules: Rules, rule_col: str = "rule_name"
) -> DataFrame:
    """Explode each row into one row per violated rule."""
    return df.filter(_violates_any_rule(rules)).withColumn(
        rule_col, explode(true_condition_names(rules))
    )


def check_vehicle_ranges(
    positions: DataFrame, box: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Return positions that are outside the service area, have an invalid bearing or have a future timestamp."""
    rules = position_rules(box)
    flags = {
        "outside_box": rules["bounding_box"],
        "bad_bearing": rules["bearing"],
        "future_time": rules["not_future"],
    }
    return flag_violations(
        positions, flags, ["position_id", "vehicle_id", "recorded_at"]
    )


def check_weather_readings(
    observations: DataFrame, max_age: timedelta = MAX_READING_AGE
) -> DataFrame:
    """Return observations that have implausible values or were future-dated or stale on arrival."""
    rules = weather_rules(max_age)
    flags = {
        "bad_temperature": rules["temperature"],
        "bad_humidity": rules["humidity"],
        "bad_wind": rules["wind"],
        "future_time": rules["not_future"],
        "too_old": rules["fresh"],
    }
    return flag_violations(
        observations, flags, ["observation_id", "location_code", "recorded_at"]
    ).distinct()


def check_references(
    df: DataFrame, foreign_key: ColumnOrName, dimension: DataFrame, dimension_key: str
) -> DataFrame:
    """Return the non-null foreign key values missing from the dimension, with a row count for each."""
    key_counts = df.groupBy(as_column(foreign_key).alias("missing_value")).agg(
        count("*").alias("row_count")
    )
    known_keys = dimension.select(col(dimension_key).alias("missing_value"))
    return key_counts.dropna(subset="missing_value").join(
        known_keys, "missing_value", "left_anti"
    )


def check_unique(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return a one-row summary of duplicate keys. Rows with a null in any key column are ignored."""
    non_null_keys = (
        df.select(*keys).toDF(*[f"key_{index}" for index in range(len(keys))]).dropna()
    )
    return (
        non_null_keys.groupBy(*non_null_keys.columns)
        .count()
        .agg(
            F.sum("count").alias("checked_rows"),
            count("*").alias("distinct_keys"),
            count_if(col("count") > 1).alias("repeated_keys"),
            F.max("count").alias("max_rows"),
        )
        .fillna(0)
    )


def quality_report(
    df: DataFrame, rules: Rules, sample_order: Sequence[str], sample_size: int = 5
) -> DataFrame:
    """Return pass and fail counts per rule, with the first ``sample_size`` failing rows as a JSON array.

    ``df`` is scanned once, eagerly, and only its failing rows are checkpointed for the report.
    """
    metrics = Observation()
    failed_rows = checkpoint(
        df.observe(metrics, count("*").alias("rows")).filter(_violates_any_rule(rules))
    )
    failure_counts = [
        struct(lit(name).alias("rule_name"), count_if(condition).alias("failed_count"))
        for name, condition in rules.items()
    ]
    counts = failed_rows.agg(
        lit(metrics.get["rows"]).alias("row_count"),
        array(*failure_counts).alias("tallies"),
    )

    # Each task applies the per-rule sample limit locally before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("_rule").orderBy(*sample_order))
    samples = (
        list_violations(failed_rows, rules, "_rule")
        .withColumn("_place", row_number)
        .filter(col("_place") <= sample_size)
        .groupBy(col("_rule").alias("rule_name"))
        .agg(
            to_json(
                sort_array(collect_list(struct(*df.columns))), _SAMPLE_JSON_OPTIONS
            ).alias("sample")
        )
    )
    return (
        counts.select("row_count", inline("tallies"))
        .join(samples, "rule_name", "left")
        .select(
            "rule_name",
            (col("row_count") - col("failed_count")).alias("passed_count"),
            "failed_count",
            coalesce("sample", lit("[]")).alias("sample_rows"),
        )
    )


def load_coverage(positions: DataFrame, usage: DataFrame) -> DataFrame:
    """Reconcile staged positions with loaded usage per date, filling outage days with zeros."""
    staged = (
        positions.filter(col("recorded_at").isNotNull())
        .groupBy(utc_date("recorded_at").alias("service_date"))
        .agg(
            count("*").alias("staged_rows"),
            count_if(position_rules()["located"]).alias("unlocated_rows"),
        )
    )
    # Fill gaps by expanding each date over the missing dates after it. The global window has only one row per date.
    gap_end = date_sub(lead("service_date").over(Window.orderBy("service_date")), 1)
    calendar = (
        staged.withColumn("until", coalesce(gap_end, "service_date"))
        .withColumn("day", explode(sequence("service_date", "until")))
        .select(
            col("day").alias("service_date"),
            *[
                when(col("day") == col("service_date"), col(count_col)).alias(count_col)
                for count_col in ("staged_rows", "unlocated_rows")
            ],
        )
    )
    loaded = usage.groupBy(utc_date("hour_ts").alias("service_date")).agg(
        count("*").alias("usage_rows"),
        count_if(~is_known_route()).alias("unknown_route_rows"),
        measures.active_hours().alias("hours_covered"),
        measures.active_route_count().alias("routes_covered"),
        measures.unique_vehicles().alias("vehicles_covered"),
    )
    duplicate_count = col("staged_rows") - col("unlocated_rows") - col("usage_rows")
    return (
        calendar.join(loaded, "service_date", "left")
        .fillna(0)
        .select(
            *calendar.columns,
            duplicate_count.alias("duplicate_rows"),
            *loaded.columns[1:],
        )
    )
