"""Tests for physical plan properties that let queries scale to large and skewed tables."""

import re

import pytest

from tramlake.operators.frames import split_malformed
from tramlake.operators.weather_feed import parse_weather
from tramlake.queries import activity, forecasting, impact, places, vehicles, weather
from tramlake.queries.snapshot import Snapshot
from tramlake.session import with_settings


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""

    def explain(query) -> str:
        with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan):
    """Return the plan's operator names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_usage_deduplicates_before_shuffle_and_prunes_scan(plan_of):
    plan = plan_of(vehicles.route_hourly_performance)
    assert get_plan_operators(plan).index("WindowGroupLimit") < get_plan_operators(
        plan
    ).index("Exchange")
    assert "IsNotNull(latitude)" in plan
    assert "raw_data" not in plan and "trip_id" not in plan


def test_demand_profile_pushes_down_date_filter(plan_of):
    plan = plan_of(forecasting.demand_profile)
    assert "GreaterThanOrEqual(recorded_at" in plan and "LessThan(recorded_at" in plan


def test_nearest_stop_does_not_shuffle_positions(plan_of):
    operators = get_plan_operators(plan_of(vehicles.nearest_stop))
    assert "Exchange" not in operators
    assert operators.count("ArrowEvalPython") == 1


def test_filters_on_parsed_weather_do_not_reparse_json(plan_of):
    def get_valid_weather(spark, data_dir):
        return split_malformed(
            parse_weather(Snapshot(spark, data_dir).table("weather_polls"))
        )[0]

    assert plan_of(get_valid_weather).count("parseJson") == 1
    assert plan_of(weather.latest_hourly_forecast).count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        activity.compare_periods,
        activity.delay_anomalies,
        activity.route_type_distribution,
        activity.top_routes,
        activity.weekday_vs_weekend,
        forecasting.accuracy_by_route_type,
        impact.align_usage_weather,
        impact.weather_impact_by_route,
        places.geofenced_stop_visits,
    ],
    ids=lambda query: query.__name__,
)
def test_scans_positions_once_without_forced_broadcast_or_cartesian_join(
    plan_of, query
):
    plan = plan_of(query)
    assert plan.count("vehicle_positions.parquet") == 1
    assert not [
        name
        for name in get_plan_operators(plan)
        if name.startswith(("Broadcast", "Cartesian"))
    ]
