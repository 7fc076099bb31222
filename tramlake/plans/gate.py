"""Data quality gate for the vehicle and weather feeds, ensuring an invalid record never replaces a valid one.

Logged counts are recomputed from stored validation results and facts, so a replayed batch is not double-counted.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
)

from tramlake.functions.columns import true_condition_names
from tramlake.functions.times import in_hours, time_key
from tramlake.operators import quality
from tramlake.operators.frames import union_all
from tramlake.operators.hours import attach_time_key, checkpoint_with_hours
from tramlake.operators.polls import WHOLE_RESPONSE_INDEX
from tramlake.periods import date_of_hour, hours_of_date
from tramlake.plans import vehicles, weather
from tramlake.plans.quarantine import quarantine
from tramlake.session import run_concurrently
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse

ADMITTED = "admitted"


def load_through_gate(
    warehouse: Warehouse, vehicle_polls: DataFrame, weather_polls: DataFrame
) -> None:
    """Stage and retain all records, load only valid ones into the fact tables, and update the quality gate log."""
    load_tasks = partial(
        _validate_and_load_vehicles, warehouse, vehicle_polls
    ), partial(_validate_and_load_weather, warehouse, weather_polls)
    arrival_hours = set.union(*run_concurrently(warehouse.spark, *load_tasks))
    rule_counts = union_all(map(warehouse.read, tables.QUALITY_GATE_COUNTS.values()))
    grouped = rule_counts.filter(in_hours(arrival_hours, "arrival_key")).groupBy(
        "feed", "arrival_key", "rule_name"
    )
    totals = grouped.agg(
        *[
            F.sum(name).alias(name)
            for name in ("passed_count", "failed_count", "fact_rows")
        ]
    )
    warehouse.revise_hours(
        tables.QUALITY_GATE_LOG,
        totals.withColumnRenamed("arrival_key", "time_key"),
        arrival_hours,
    )


def _validate_and_load_vehicles(warehouse: Warehouse, polls: DataFrame) -> set[int]:
    """Validate and load vehicle polls, and return the arrival hours whose log entries need refreshing."""
    rules = quality.position_rules()
    arrival_hours = set()

    def load_valid_reports(
        warehouse: Warehouse, reports: DataFrame, hours: set[int]
    ) -> int:
        valid = _apply_quality_rules(
            warehouse,
            "vehicle",
            attach_time_key(reports),
            rules,
            "recorded_at",
            hours,
            hours,
        )
        rows_loaded = vehicles.load_polled_facts(warehouse, valid, hours)
        loaded_keys = (
            warehouse.read_hours(tables.FACT_USAGE, hours)
            .select("poll_id", "list_index")
            .dropna()
        )
        _refresh_quality_counts(warehouse, "vehicle", rules, loaded_keys, hours)
        arrival_hours.update(hours)
        return rows_loaded

    vehicles.load_vehicle_polls(warehouse, polls, [load_valid_reports])
    return arrival_hours


def _validate_and_load_weather(warehouse: Warehouse, polls: DataFrame) -> set[int]:
    """Validate and load weather polls, and return the arrival hours whose log entries need refreshing.

    When a newer reading supersedes one that arrived in an earlier hour, that hour is included too.
    """
    rules = quality.weather_rules()
    key_cols = {
        "poll_id": col("observation_id"),
        "list_index": lit(WHOLE_RESPONSE_INDEX),
    }
    ingest_metrics = Observation()
    refresh_metrics = Observation()
    ingested = weather.ingest_weather_polls(warehouse, polls)
    ingested = ingested.observe(
        ingest_metrics, collect_set(time_key("loaded_at")).alias("hours")
    )
    observations, hours = checkpoint_with_hours(attach_time_key(ingested))
    if not hours:
        return set()
    records = observations.withColumns(key_cols)
    valid = _apply_quality_rules(
        warehouse,
        "weather",
        records,
        rules,
        "loaded_at",
        hours,
        set(ingest_metrics.get["hours"]),
    )
    weather.load_observations(warehouse, observations, valid)
    loaded_keys = (
        warehouse.read_hours(tables.FACT_WEATHER, hours)
        .withColumns(key_cols)
        .select(*key_cols)
    )
    _refresh_quality_counts(
        warehouse, "weather", rules, loaded_keys, hours, refresh_metrics
    )
    return set(refresh_metrics.get["hours"])


def _apply_quality_rules(
    warehouse: Warehouse,
    feed: str,
    records: DataFrame,
    rules: quality.Rules,
    arrival_col: str,
    hours: set[int],
    arrival_hours: set[int],
) -> DataFrame:
    """Store validation results, quarantine invalid records with all their failed rules, and return valid records."""
    checked = records.withColumns(
        {"broken": true_condition_names(rules), "arrival_key": time_key(arrival_col)}
    )
    invalid = checked.filter(size("broken") > 0).select(
        *records.columns, array_join("broken", ",").alias("reason")
    )
    invalid = invalid.drop("raw_data", "time_key")
    # Deduplicate over full days so that a response redelivered in another hour is not quarantined twice.
    dedup_hours = {
        key for day in map(date_of_hour, arrival_hours) for key in hours_of_date(day)
    }
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.insert_new, tables.QUALITY_GATE_RESULTS[feed], checked, hours
        ),
        partial(
            quarantine,
            warehouse,
            f"gated_{feed}",
            invalid,
            "poll_id",
            arrival_col,
            dedup_hours,
        ),
    )
    return checked.filter(size("broken") == 0).select(*records.columns)


def _refresh_quality_counts(
    warehouse: Warehouse,
    feed: str,
    rules: quality.Rules,
    loaded_keys: DataFrame,
    hours: set[int],
    refresh_metrics: Observation | None = None,
) -> None:
    """Recompute pass and fail counts for ``hours`` from the stored validation results.

    If given, ``refresh_metrics`` collects the affected arrival hours during the write.
    """

    def build_count_struct(rule_name: str, failed: Column, fact_rows: Column) -> Column:
        counts = count_if(~failed).alias("passed_count"), count_if(failed).alias(
            "failed_count"
        )
        return struct(
            lit(rule_name).alias("rule_name"),
            *counts,
            fact_rows.cast("bigint").alias("fact_rows"),
        )

    count_structs = [
        build_count_struct(name, array_contains("broken", name), lit(None))
        for name in rules
    ]
    count_structs.append(
        build_count_struct(ADMITTED, size("broken") > 0, count("in_fact"))
    )
    validation_results = warehouse.read_hours(tables.QUALITY_GATE_RESULTS[feed], hours)
    rule_counts = (
        validation_results.join(
            loaded_keys.withColumn("in_fact", lit(True)), loaded_keys.columns, "left"
        )
        .groupBy("time_key", "arrival_key")
        .agg(array(*count_structs).alias("tallies"))
        .select(lit(feed).alias("feed"), "time_key", "arrival_key", inline("tallies"))
    )
    if refresh_metrics is not None:
        rule_counts = rule_counts.observe(
            refresh_metrics, collect_set("arrival_key").alias("hours")
        )
    warehouse.revise_hours(tables.QUALITY_GATE_COUNTS[feed], rule_counts, hours)
