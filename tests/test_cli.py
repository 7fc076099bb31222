"""End-to-end tests of the warehouse CLI commands."""

import pytest

from tests.building import poll, polls, vehicle_list_payload, build_zip
from tests.comparing import assert_same_table, records, rows, run_sql, values
from tramlake.cli import main
from tramlake.dashboards.board import Board
from tramlake.queries import forecasting, impact_sql, vehicles_sql
from tramlake.queries.snapshot import SNAPSHOT_TIME
from tramlake.sources.replay import write_to_landing
from tramlake.warehouse import tables, views
from tramlake.warehouse.store import Warehouse


def run(warehouse, *args):
    main(
        [*map(str, args), "--warehouse", warehouse.root, "--as-of", "2025-01-14T23:30"],
        warehouse.spark,
    )


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    run(warehouse, "build", awkward_dir)
    return warehouse


def test_chart_filters_by_route_and_date_range(spark, built, awkward_dir, tmp_path):
    date_args = "--from", "2024-12-31", "--to", "2025-01-01"
    run(
        built,
        "chart",
        "daily_trend",
        "--route",
        "20",
        *date_args,
        "--output",
        tmp_path / "chart",
    )
    daily_sql = f"SELECT service_date, total_trips FROM ({vehicles_sql.REFRESH_ROUTE_KPIS}) WHERE route_id = '20'"
    expected = run_sql(
        f"{daily_sql} AND service_date IN ('2024-12-31', '2025-01-01')", awkward_dir
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "chart")), "service_date", "total_trips"
    ) == rows(expected)


def test_route_and_weather_kpi_jobs_write_to_same_table(built):
    run(built, "route-kpis", "--date", "2025-01-08")
    run(built, "weather-kpis")
    kpi_df = built.spark.read.parquet(f"{built.root}/warehouse/kpi_daily")
    metrics = set(values(kpi_df.filter("kpi_date = '2025-01-08'"), "metric_name"))
    assert {"total_trips", "avg_temp_day"} <= metrics


def test_summaries_quality_and_retention_commands(built, capsys):
    run(built, "summaries")
    run(built, "events")
    run(built, "quality")
    run(built, "retention")
    assert built.read(tables.CORRELATIONS).filter("route_id IS NULL").count() == 16
    failed_checks_df = built.read(tables.QUALITY_RESULTS).filter("failed_count > 0")
    assert set(values(failed_checks_df, "table_name")) == {
        "vehicle_positions",
        "weather_observations",
    }
    assert built.path(tables.TRANSPORT_EVENTS, "2024-08-31") in capsys.readouterr().out


def test_forecast_uses_baseline_unless_challenger_has_lower_rmse(built):
    run(built, "forecast")
    assert set(values(built.read(tables.PREDICTIONS), "model_version")) == {
        "profile_v1"
    }
    run(built, "retrain", "--forest", "3,16")
    run(built, "forecast")
    (trial,) = records(built.read(tables.MODEL_VERSIONS))
    assert (trial["max_depth"], trial["max_bins"], trial["compared_with"]) == (
        3,
        16,
        "profile_v1",
    )
    expected_version = (
        "rf_20250114"
        if trial["challenger_rmse"] < trial["champion_rmse"]
        else "profile_v1"
    )
    assert set(values(built.read(tables.PREDICTIONS), "model_version")) == {
        expected_version
    }


def test_stored_outlook_and_delay_risk_match_query_results(
    spark, warehouse, awkward_dir
):
    run(warehouse, "build", awkward_dir)
    main(["outlook", "--warehouse", warehouse.root, "--as-of", "2025-01-08"], spark)
    run(warehouse, "delay-risk", "2025-01-01")
    seasonal_df = forecasting.seasonal_route_forecast(spark, awkward_dir).drop(
        "actual_trips"
    )
    assert_same_table(
        warehouse.read(tables.ROUTE_OUTLOOK).select(*seasonal_df.columns), seasonal_df
    )
    assert_same_table(
        warehouse.read(tables.DELAY_RISK),
        forecasting.delay_risk_scores(spark, awkward_dir),
    )


def test_overview_and_period_comparison_accept_date_ranges(built, capsys):
    run(built, "overview", "2024-12-16..2024-12-29", "2024-12-30..")
    run(built, "chart", "compare_periods", "--period", "2025-01-01..2025-01-07")
    output = capsys.readouterr().out
    assert "weekly_change" in output and "2025-01-01..2025-01-07" in output


def test_loads_catalogue_and_vehicle_poll_into_usage_fact(warehouse, tmp_path):
    (tmp_path / "feed.zip").write_bytes(
        build_zip(routes="route_id\n7\n", stops="stop_id,stop_lat,stop_lon\ns,1,1\n")
    )
    run(warehouse, "catalogue", tmp_path)
    write_to_landing(
        polls(poll("p", vehicle_list_payload({"routeId": "BKK_7", "speed": 10}))),
        str(tmp_path / "polls"),
        "json",
    )
    run(warehouse, "calendar", "--holiday", "2025-01-14")
    run(warehouse, "stream", "vehicles", tmp_path / "polls", "--drain")

    assert rows(views.usage(warehouse), "route_id", "stop_id", "is_holiday") == [
        ("7", "s", True)
    ]
    assert rows(Board(warehouse, SNAPSHOT_TIME).chart("speed_by_route")) == [
        ("7", 8, 1, 36.0)
    ]
    assert rows(
        warehouse.read(tables.TRANSPORT_EVENTS), "poll_id", "stop_id", "speed_kmh"
    ) == [("p", "s", 36.0)]
    run(warehouse, "quality", "--from", "2025-01-14")
    assert values(
        warehouse.read(tables.QUALITY_RESULTS).filter("failed_count > 0"), "rule_name"
    ) == ["bounding_box"]
    run(warehouse, "stage", "vehicles", tmp_path / "polls")
    assert warehouse.read(tables.VEHICLE_REPORTS).count() == 1


def test_streamed_weather_poll_appears_in_current_weather_chart(
    warehouse, awkward_dir, tmp_path
):
    run(warehouse, "weather-types", awkward_dir)
    write_to_landing(
        polls(poll("w", {"current_weather": {"temperature": 4, "weathercode": 61}})),
        str(tmp_path / "polls"),
        "json",
    )
    run(warehouse, "stream", "weather", tmp_path / "polls", "--drain")
    current_weather_df = Board(warehouse, SNAPSHOT_TIME).chart("current_weather")
    assert rows(current_weather_df, "temperature_c", "description") == [(4, "Rain")]


def test_query_runs_without_warehouse(spark, small_dir, tmp_path):
    main(
        ["query", "rain_impact", small_dir, "--output", str(tmp_path / "result")], spark
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(impact_sql.RAIN_IMPACT, small_dir),
    )
