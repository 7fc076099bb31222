"""Test that full loads, incremental loads, reruns and retries after a failure produce the same tables."""

from datetime import date

import pytest

from tests.building import (
    at,
    create_df,
    observation,
    observations,
    poll,
    polls,
    position,
    positions,
    vehicle_list_payload,
    write_inputs,
)
from tests.comparing import assert_same_table, rows, run_sql, values
from tests.failing import Outage, fail_once
from tramlake.periods import DateRange
from tramlake.plans import (
    build,
    catalogue,
    hours,
    kpis,
    operate,
    quality,
    summaries,
    vehicles,
    weather,
)
from tramlake.queries import vehicles_sql, weather_sql
from tramlake.queries.snapshot import Snapshot
from tramlake.warehouse import tables, views
from tramlake.warehouse.store import Warehouse

NOW = at("2025-01-14T23:30")


def assert_matches_sql(actual_df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_table(actual_df.select(*expected.column_names), expected)


def test_in_order_incremental_loads_match_full_load(spark, warehouse, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    catalogue.load_dimensions(
        warehouse, snapshot.table("gtfs_routes_raw"), snapshot.table("gtfs_stops_raw")
    )
    for operator in ("<", ">="):
        batch_df = snapshot.positions().filter(
            f"recorded_at {operator} timestamp'2024-12-31 23:20:00Z'"
        )
        vehicles.load_vehicle_facts(warehouse, batch_df)
    assert vehicles.load_vehicle_facts(warehouse, snapshot.positions()) == 0

    assert_matches_sql(
        views.usage(warehouse), vehicles_sql.LOAD_VEHICLE_FACTS, awkward_dir
    )
    assert_matches_sql(
        views.route_hours(warehouse), vehicles_sql.ROUTE_HOURLY_PERFORMANCE, awkward_dir
    )


def test_batch_is_marked_consumed_only_after_all_writes_succeed(warehouse):
    batch_df = positions(
        position(1, "V1", NOW), position(2, None, NOW), position(3, None, NOW)
    )
    fail_once(warehouse, "revise_hours", tables.ROUTE_HOURS)
    with pytest.raises(Outage):
        vehicles.consume_staged_batch(warehouse, batch_df, "evening")
    assert warehouse.read(tables.CONSUMED_BATCHES).isEmpty()

    for _ in range(2):
        assert vehicles.consume_staged_batch(warehouse, batch_df, "evening") == 0
    assert rows(
        warehouse.read(tables.ROUTE_HOURS), "total_trips", "unique_vehicles"
    ) == [(3, 1)]
    assert values(warehouse.read(tables.CONSUMED_BATCHES), "batch_id") == ["evening"]


def test_duplicate_poll_is_staged_loaded_and_quarantined_once(warehouse):
    batch_df = polls(
        poll(
            "p", vehicle_list_payload({"vehicleId": None}, {"vehicleId": None}, "junk")
        )
    )
    assert [vehicles.stage_vehicle_polls(warehouse, batch_df) for _ in range(2)] == [
        2,
        0,
    ]
    assert [vehicles.load_vehicle_polls(warehouse, batch_df) for _ in range(2)] == [
        2,
        0,
    ]
    assert rows(views.quarantined_records(warehouse), "reason", "raw_data") == [
        ("not_object", '"junk"')
    ]


def test_events_missing_required_values_are_quarantined(warehouse):
    batch_df = positions(
        position(1, "V", None),
        position(2, "V", NOW, route_id="BKK_"),
        position(3, "V", NOW),
    )
    assert vehicles.load_transport_events(warehouse, batch_df, as_of=NOW) == 0
    reasons = rows(views.quarantined_records(warehouse), "source_id", "reason")
    assert reasons == [("1", "no_time"), ("2", "no_route"), ("3", "no_stop")]


def test_out_of_order_weather_backfill_matches_full_load(spark, warehouse, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    weather.load_weather_types(warehouse, snapshot.table("weather_types"))
    for predicate in ("unix_seconds(recorded_at) % 3600 >= 1800", "true"):
        weather.backfill_weather(
            warehouse,
            snapshot.table("weather_polls"),
            snapshot.observations().filter(predicate),
        )

    assert_matches_sql(
        views.readings(warehouse), weather_sql.LOAD_WEATHER_FACTS, awkward_dir
    )
    stored_ids = values(warehouse.read(tables.WEATHER_OBSERVATIONS), "observation_id")
    assert len(stored_ids) == len(set(stored_ids))


def test_extending_time_dimension_preserves_existing_attributes(warehouse):
    positions_df = positions(position(1, "V", "2024-12-25T08:10"))
    assert (
        hours.extend_time_dimension(
            warehouse, positions_df, NOW, holidays=[date(2024, 12, 25)]
        )
        == 218
    )
    assert hours.extend_time_dimension(warehouse, positions_df, NOW) == 0
    assert values(warehouse.read(tables.DIM_TIME).filter("is_holiday"), "hour_ts") == [
        at("2024-12-25T08:00")
    ]


def test_weather_refresh_deletes_stale_metrics_and_preserves_route_kpis(warehouse):
    table = tables.KPI_DAILY["weather"]
    route_kpi = {
        "kpi_date": "2025-01-13",
        "route_key": 5,
        "metric_name": "avg_temp_day",
        "metric_value": 9,
    }
    warehouse.append(table, create_df(table.schema, [route_kpi]))
    history_df = observations(
        observation("a", "2025-01-12T08:00", "2025-01-12T08:05", temperature_c=4),
        observation("withdrawn", "2025-01-12T08:00", "2025-01-14T09:00"),
        observation("late", "2025-01-13T08:00", "2025-01-14T09:00", temperature_c=2),
    )
    kpis.refresh_weather_kpis(
        warehouse, at("2025-01-14T02:00"), observations=history_df
    )
    assert values(warehouse.read(table), "metric_value") == [4, 9]
    for _ in range(2):
        kpis.refresh_weather_kpis(
            warehouse, at("2025-01-15T02:00"), observations=history_df
        )
        assert values(warehouse.read(table), "metric_value") == [2, 9]


def test_route_kpis_default_to_yesterday(warehouse):
    delays = {
        "2025-01-12T09:00": 50,
        "2025-01-13T09:00": -2,
        "2025-01-13T10:00": -3,
        "2025-01-14T09:00": 70,
    }
    reports = [
        position(n, "V1", ts, delay_seconds=delay)
        for n, (ts, delay) in enumerate(delays.items())
    ]
    vehicles.append_usage(warehouse, positions(*reports))

    assert kpis.refresh_route_kpis(warehouse, NOW) == (1, 1)
    assert rows(warehouse.read(tables.ROUTE_DAYS).drop("route_key")) == [
        (date(2025, 1, 13), 2, 1, -3, -5)
    ]
    assert kpis.catch_up_route_kpis(warehouse, NOW) == (2, 2)
    assert kpis.refresh_route_kpis(warehouse, NOW) == (1, 2)


def test_refresh_overwrites_existing_rollups(warehouse):
    schema = "hour_ts timestamp, route_id string, vehicle_id string, delay_seconds int"
    for route_id in ("withdrawn", "7"):
        usage_df = create_df(schema, [("2025-01-14T08:00", route_id, "V1", None)])
        summaries.refresh_rollups(warehouse, usage_df, warehouse.read(tables.DIM_ROUTE))
    members = values(warehouse.read(tables.ACTIVITY_ROLLUPS), "member")
    assert members == ["7", "7", "all", "all", "other", "other"]


def test_audit_detects_each_constraint_violation_type(warehouse):
    warehouse.append(
        tables.ROUTE_DAYS,
        create_df("service_date date, route_key bigint", [(None, 5), (None, 5)]),
    )
    warehouse.append(
        tables.PREDICTIONS,
        create_df(tables.PREDICTIONS.schema, [("2025-01-15", "7", 24, 1, None)]),
    )
    quality.audit_tables(warehouse, NOW, [tables.ROUTE_DAYS, tables.PREDICTIONS])
    failed_checks_df = warehouse.read(tables.QUALITY_RESULTS).filter("failed_count > 0")
    assert rows(failed_checks_df, "rule_name", "failed_count") == [
        ("hour_of_day_range", 1),
        ("route_key_known", 2),
        ("service_date_not_null", 2),
        ("unique_key", 2),
    ]


def test_resumed_build_matches_uninterrupted_build(
    spark, warehouse, awkward_dir, tmp_path
):
    fail_once(warehouse, "rewrite", tables.FACT_WEATHER)
    with pytest.raises(Outage):
        build.build_warehouse(warehouse, awkward_dir, NOW)
    build.build_warehouse(warehouse, awkward_dir, NOW)
    reference_warehouse = Warehouse(spark, str(tmp_path / "undisturbed"))
    build.build_warehouse(reference_warehouse, awkward_dir, NOW)

    attempts = rows(warehouse.read(tables.JOB_LOG), "step_no", "attempt", "status")
    assert attempts[3:] == [
        (4, 1, "success"),
        (5, 1, "failed"),
        (5, 2, "success"),
        (6, 1, "success"),
    ]
    for table in (*tables.STAR_SCHEMA, *tables.RAW, tables.QUARANTINES["weather"]):
        assert_same_table(warehouse.read(table), reference_warehouse.read(table))


def test_flag_holidays_is_idempotent_and_preserves_other_columns(warehouse):
    hours.extend_time_dimension(
        warehouse, positions(), NOW, holidays=[date(2025, 1, 9)]
    )
    before = rows(warehouse.read(tables.DIM_TIME).drop("is_holiday"))
    for _ in range(2):
        hours.flag_holidays(warehouse, [date(2025, 1, 10)])
        assert rows(warehouse.read(tables.DIM_TIME).drop("is_holiday")) == before
        holiday_dates = values(
            warehouse.read(tables.DIM_TIME).filter("is_holiday"), "calendar_date"
        )
        assert holiday_dates == [date(2025, 1, 9)] * 24 + [date(2025, 1, 10)] * 24


def test_daily_utilization_includes_legs_ending_after_midnight(warehouse):
    times_by_vehicle = {
        "V1": ["13T23:40", "14T00:10", "14T00:20"],
        "V2": ["13T23:10", "13T23:40", "14T00:10:00.000001"],
    }
    reports = [
        (vehicle, f"2025-01-{time}")
        for vehicle, times in times_by_vehicle.items()
        for time in times
    ]
    vehicles.store_reports(
        warehouse,
        positions(*[position(n, *report) for n, report in enumerate(reports)]),
    )
    kpis.refresh_fleet_utilization(warehouse, NOW, DateRange.single(date(2025, 1, 13)))
    expected_without_overlap = (
        date(2025, 1, 13),
        "UNKNOWN",
        2,
        1.0,
        0.0,
        1,
        at("2025-01-13T23:10"),
    )
    assert rows(warehouse.read(tables.FLEET_UTILIZATION)) == [expected_without_overlap]


def test_later_run_loads_late_arrivals_without_reloading_processed_or_expired_polls(
    spark, warehouse, tmp_path
):
    def run_pipeline(run_day, **arrival_days):
        responses = [
            poll(poll_id, vehicle_list_payload({}), f"2025-01-{day:02d}")
            for poll_id, day in arrival_days.items()
        ]
        operate.operate(
            spark,
            write_inputs(tmp_path, vehicle_polls=responses),
            warehouse.root,
            at(f"2025-01-{run_day}"),
        )

    run_pipeline(13, old=1, aging=6, ahead=14)
    for _ in range(2):
        run_pipeline(14, old=1, aging=6, ahead=14, late=1)

    sizes = rows(
        warehouse.read(tables.TABLE_SIZES),
        "table_name",
        "run_time",
        "rows_expired",
        "rows_readable",
    )
    assert [row[2:] for row in sizes if row[0] == "staged_vehicle_polls"] == [
        (1, 1),
        (2, 1),
    ]
    assert [row[2:] for row in sizes if row[0] == "raw_reports"] == [(0, 2), (0, 4)]
    load_log_df = warehouse.read(tables.JOB_LOG).filter("job_name = 'load_responses'")
    assert rows(load_log_df, "status", "records_processed") == [("success", 2)] * 2
