"""Tests for dashboard chart results and partition pruning against a persisted warehouse."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.building import at
from tests.comparing import assert_same_table, rows, run_sql
from tramlake.dashboards.board import CHARTS, Board
from tramlake.periods import ALL_DAYS, DateRange
from tramlake.plans import build, hours, kpis, outlook, summaries
from tramlake.queries import (
    activity,
    activity_sql,
    forecasting,
    forecasting_sql,
    impact_sql,
    operations,
    operations_sql,
    vehicles_sql,
    weather_sql,
)
from tramlake.queries.snapshot import SNAPSHOT_TIME
from tramlake.sources.inputs import read_input
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in CHARTS
    for module in (
        activity_sql,
        forecasting_sql,
        impact_sql,
        operations_sql,
        weather_sql,
    )
    if hasattr(module, name.upper())
} | {
    "current_weather": weather_sql.CURRENT_CONDITIONS,
    "active_vehicles": f"""SELECT max(hour_ts) AS latest_hour, arg_max(unique_vehicles, hour_ts) AS active_vehicles
        FROM ({impact_sql.USAGE_VS_TEMPERATURE}) WHERE unique_vehicles IS NOT NULL AND hour_ts < '2025-01-15'""",
    "active_routes": f"SELECT active_routes FROM ({activity_sql.DAILY_TREND}) WHERE service_date = '2025-01-14'",
    "weather_correlation": impact_sql.NETWORK_PEARSON,
    "route_kpis": vehicles_sql.REFRESH_ROUTE_KPIS,
    "daily_kpis": vehicles_sql.REFRESH_ACTIVITY_KPIS,
    "fleet_utilization": vehicles_sql.REFRESH_FLEET_UTILIZATION,
}


@pytest.fixture(scope="module")
def board(spark, sample_dir, tmp_path_factory):
    def read_source(table):
        # Exclude weather polls: the reference SQL reads weather only from the typed observations.
        return read_input(spark, sample_dir, table).filter(
            str(table != "weather_polls")
        )

    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("board")))
    build.build_from_source(warehouse, read_source, SNAPSHOT_TIME)
    warehouse.append(tables.PREDICTIONS, read_source("route_predictions"))
    hours.flag_holidays(warehouse, operations.HOLIDAYS)
    summaries.refresh_summaries(warehouse, SNAPSHOT_TIME)
    kpis.refresh_activity_kpis(
        warehouse, SNAPSHOT_TIME, DateRange.before(SNAPSHOT_TIME.date())
    )
    kpis.refresh_fleet_utilization(warehouse, SNAPSHOT_TIME, ALL_DAYS)
    outlook.publish_route_outlook(warehouse, at("2025-01-08"))
    return Board(
        Warehouse(spark, warehouse.root),
        SNAPSHOT_TIME,
        periods=activity.COMPARED_PERIODS,
    )


def assert_chart_matches(chart_df, expected):
    assert expected.num_rows
    assert_same_table(chart_df.select(*expected.column_names), expected)


def get_scanned_partitions(chart_df, table):
    table_dir = table.name.replace(".", "/")
    return sorted(
        {
            Path(path).parent.name.removeprefix("day=")
            for path in chart_df.inputFiles()
            if table_dir in path
        }
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_chart_matches_reference_sql(board, sample_dir, name):
    assert_chart_matches(board.chart(name), run_sql(REFERENCE_SQL[name], sample_dir))


def test_remaining_charts_match_their_queries(spark, board, sample_dir):
    assert CHARTS.keys() - REFERENCE_SQL.keys() == {
        "route_days",
        "approx_distinct_vehicles",
        "route_outlook",
    }
    drill_down = run_sql(activity_sql.ROUTE_DRILL_DOWN, sample_dir)
    assert_chart_matches(
        replace(board, route_id=drill_down["route_id"][0].as_py()).chart("route_days"),
        drill_down,
    )
    forecast_df = forecasting.seasonal_route_forecast(spark, sample_dir).drop(
        "actual_trips"
    )
    assert_chart_matches(board.chart("route_outlook"), forecast_df.toArrow())
    estimates = rows(activity.approx_distinct_vehicles(spark, sample_dir))
    for actual, expected in zip(
        rows(board.chart("approx_distinct_vehicles")), estimates, strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.02
        )


@pytest.mark.parametrize(
    ("name", "first", "last", "shown"),
    [
        ("delay_anomalies", "2025-01-13", "2025-01-14", "hour_ts >= '2025-01-13'"),
        (
            "weekly_trend",
            "2024-12-31",
            "2025-01-07",
            "week_start IN ('2024-12-30', '2025-01-06')",
        ),
        (
            "monthly_comparison",
            "2024-12-10",
            "2024-12-20",
            "month_start = '2024-12-01'",
        ),
        (
            "holiday_service_impact",
            "2025-01-01",
            "2025-01-01",
            "holiday_date = '2025-01-01'",
        ),
        (
            "dashboard_rollups",
            "2024-12-31",
            "2025-01-01",
            "period IN ('2024-12-31', '2025-01-01')",
        ),
    ],
)
def test_date_filter_selects_rows_without_changing_values(
    board, sample_dir, name, first, last, shown
):
    filtered_board = board.over(
        DateRange(date.fromisoformat(first), date.fromisoformat(last))
    )
    assert_chart_matches(
        filtered_board.chart(name),
        run_sql(f"FROM ({REFERENCE_SQL[name]}) WHERE {shown}", sample_dir),
    )


def test_filtered_chart_scans_only_date_range_and_lookback_partitions(board):
    chart_df = board.over(DateRange.single(date(2025, 1, 10))).chart("delay_anomalies")
    assert get_scanned_partitions(chart_df, tables.ROUTE_HOURS) == [
        f"2025-01-{day:02d}" for day in range(3, 11)
    ]


@pytest.mark.parametrize("card", ["active_vehicles", "active_routes"])
def test_card_scans_single_day_partition(board, card):
    assert get_scanned_partitions(board.chart(card), tables.FACT_USAGE) == [
        "2025-01-14"
    ]


def test_vehicle_card_falls_back_to_last_service_hour_during_outage(board):
    card_df = replace(board, as_of=at("2024-11-01T12:00")).chart("active_vehicles")
    assert get_scanned_partitions(card_df, tables.FACT_USAGE) == [
        "2024-10-27"
    ] and rows(card_df)[0][0].date() == date(2024, 10, 27)
    assert rows(replace(board, as_of=at("2020-01-01")).chart("active_vehicles")) == [
        (None, 0)
    ]
