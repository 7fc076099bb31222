"""Evaluate models on holdout data and check for leakage of future data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.building import at, create_df
from tests.comparing import assert_same_table, records, rows, run_sql, values
from tramlake.models import delay_risk
from tramlake.models.evaluation import split_train_test
from tramlake.models.seasonal import seasonal_forecast
from tramlake.periods import midnight
from tramlake.queries import forecasting, forecasting_sql, operations, vehicles_sql
from tramlake.queries.snapshot import Snapshot
from tramlake.sources.exports import read_training_csv
from tramlake.warehouse import tables

ROUTE_HOUR_KEY = ["route_id", "hour_of_day"]
PERFORMANCE_SQL = vehicles_sql.ROUTE_HOURLY_PERFORMANCE


def mean_squared_error(predicted, actual):
    return ((predicted - actual) ** 2).mean()


def perturb_from_date(cutoff, df, time_col, *columns):
    """Overwrite the given columns with a constant for rows on or after ``cutoff``."""
    on_or_after_cutoff = col(time_col) >= midnight(cutoff)
    return df.withColumns(
        {name: when(on_or_after_cutoff, 77).otherwise(col(name)) for name in columns}
    )


def test_split_is_uniform_and_independent_of_partitioning(spark):
    lines_df = spark.range(20_000).toDF("line_no")
    holdout_ids = values(
        split_train_test(lines_df, ["line_no"]).where("is_test"), "line_no"
    )
    assert holdout_ids == values(
        split_train_test(lines_df.repartition(3), ["line_no"]).where("is_test"),
        "line_no",
    )
    for subset in (
        range(10_000),
        range(10_000, 20_000),
        range(0, 20_000, 2),
        range(1, 20_000, 2),
    ):
        assert abs(len(set(subset).intersection(holdout_ids)) - 2500) <= 2 * math.sqrt(
            10_000
        )


def test_export_split_assigns_each_row_once_and_holds_out_a_quarter(spark, sample_dir):
    split = rows(forecasting.split_demand_export(spark, sample_dir))
    assert [(line,) for line, _ in split] == rows(
        run_sql("SELECT line_no FROM demand_export", sample_dir)
    )
    assert abs(sum(is_test for _, is_test in split) - len(split) / 4) <= 2 * math.sqrt(
        len(split)
    )


def test_generated_line_numbers_are_independent_of_file_layout(spark, tmp_path):
    layouts = {"whole": ["3\n1\n2\n1"], "parts": ["1\n2", "1", "3"]}
    for layout, parts in layouts.items():
        (tmp_path / layout).mkdir()
        for index, part in enumerate(parts):
            (tmp_path / layout / f"{index}.csv").write_text(f"total_trips\n{part}\n")
        assert rows(
            read_training_csv(spark, str(tmp_path / layout), ["total_trips"])
        ) == list(enumerate("1123"))


def test_training_csv_accepts_any_column_order_and_rejects_missing_columns(
    spark, tmp_path
):
    (tmp_path / "export.csv").write_text(
        'total_trips,note,is_holiday\n"1,234",,0\n7,x,1\n'
    )
    lines_df = read_training_csv(spark, str(tmp_path), ["is_holiday", "total_trips"])
    assert rows(lines_df) == [(0, "0", "1,234"), (1, "1", "7")]
    with pytest.raises(ValueError, match="Missing columns: humidity_pct"):
        read_training_csv(spark, str(tmp_path), ["is_holiday", "humidity_pct"])


def test_demand_model_exceeds_holdout_r2_threshold(spark, sample_dir):
    scored_pdf = forecasting.train_demand_model(spark, sample_dir).toPandas()
    holdout_pdf = scored_pdf[scored_pdf.is_test]
    train_labels = scored_pdf[~scored_pdf.is_test].total_trips
    r2 = 1 - mean_squared_error(
        holdout_pdf.prediction, holdout_pdf.total_trips
    ) / holdout_pdf.total_trips.var(ddof=0)
    assert r2 > 0.6
    assert scored_pdf.holdout_r2.unique() == pytest.approx([r2])
    assert scored_pdf.prediction.between(train_labels.min(), train_labels.max()).all()


def test_next_day_forecast_rescores_only_rows_with_features(spark, sample_dir):
    result_df = forecasting.forecast_next_day(spark, sample_dir)
    feature_rows = run_sql(forecasting_sql.FORECAST_FEATURES, sample_dir)
    baseline_sql = f"FROM ({forecasting_sql.UPSERT_PROFILE_FORECAST}) WHERE forecast_date = '2025-01-15'"
    expected_unchanged = run_sql(
        f"{baseline_sql} AND model_version IS DISTINCT FROM 'profile_v1'", sample_dir
    )
    assert_same_table(
        result_df.where("NOT rescored").drop("rescored"), expected_unchanged
    )
    assert rows(result_df.where("rescored"), *ROUTE_HOUR_KEY) == rows(
        feature_rows, *ROUTE_HOUR_KEY
    )

    scored_pdf = result_df.toPandas().merge(feature_rows.to_pandas(), on=ROUTE_HOUR_KEY)
    assert set(scored_pdf.model_version) == {"rf_v2"}
    assert (
        scored_pdf.predicted_trips - scored_pdf.unique_vehicles
    ).abs().mean() < scored_pdf.unique_vehicles.mean() / 2


def test_backtest_beats_best_constant_baseline(spark, sample_dir):
    result_df = forecasting.demand_backtest(spark, sample_dir)
    assert_same_table(
        result_df.drop("predicted_trips"),
        run_sql(forecasting_sql.BACKTEST_EXAMPLES, sample_dir),
    )
    scored_pdf = result_df.toPandas()
    assert mean_squared_error(
        scored_pdf.predicted_trips, scored_pdf.actual_trips
    ) < scored_pdf.actual_trips.var(ddof=0)


def test_risk_scores_rank_delayed_hours_above_on_time_hours(spark, sample_dir):
    result_df = forecasting.delay_risk_scores(spark, sample_dir)
    labels_sql = f"""SELECT hour_ts, route_id, avg_delay_seconds > 120 AS high_delay FROM ({PERFORMANCE_SQL})
        WHERE route_id <> 'UNKNOWN' AND high_delay IS NOT NULL AND hour_ts >= '2025-01-01'"""
    assert_same_table(result_df.drop("risk_score"), run_sql(labels_sql, sample_dir))
    scored_pdf = result_df.toPandas()
    delayed_scores = scored_pdf[scored_pdf.high_delay].risk_score
    on_time_scores = scored_pdf[~scored_pdf.high_delay].risk_score
    assert scored_pdf.risk_score.between(0, 1).all()
    assert np.greater.outer(delayed_scores.values, on_time_scores.values).mean() >= 0.7


def test_future_speeds_and_delays_do_not_leak_into_risk_scores(
    spark, awkward_dir, tmp_path
):
    snapshot = Snapshot(spark, awkward_dir)
    cutoff = date(2025, 1, 1)

    def compute_scores(performance_df, reports_df, run_name):
        scored_df = delay_risk.delay_risk_scores(
            performance_df,
            snapshot.readings(),
            reports_df,
            cutoff,
            f"{tmp_path}/{run_name}",
        )
        return scored_df.drop("high_delay")

    performance_df = snapshot.performance()
    reports_df = snapshot.routed_positions()
    perturbed_performance_df = perturb_from_date(
        cutoff, performance_df.dropna(), "hour_ts", "avg_delay_seconds"
    )
    perturbed_reports_df = perturb_from_date(cutoff, reports_df, "recorded_at", "speed")
    assert_same_table(
        compute_scores(performance_df, reports_df, "plain"),
        compute_scores(perturbed_performance_df, perturbed_reports_df, "distorted"),
    )


def test_seasonal_forecast_beats_per_route_constant_baseline(spark, sample_dir):
    result_df = forecasting.seasonal_route_forecast(spark, sample_dir)
    history = run_sql(PERFORMANCE_SQL, sample_dir)
    actuals_sql = """SELECT hour_ts, route_id, coalesce(total_trips, 0) AS actual_trips
        FROM (
            SELECT DISTINCT route_id, unnest(range(DATE '2025-01-08', DATE '2025-01-15', INTERVAL 1 HOUR)) AS hour_ts
            FROM history WHERE route_id <> 'UNKNOWN' AND hour_ts < '2025-01-08'
        ) LEFT JOIN history USING (hour_ts, route_id)"""
    assert_same_table(
        result_df.drop("predicted_trips"),
        run_sql(actuals_sql, sample_dir, history=history),
    )
    assert_beats_constant_baseline(result_df.toPandas(), history.to_pandas())


def test_outlook_is_updated_by_later_run_and_beats_naive_baselines(spark, sample_dir):
    published_df = operations.publish_route_outlook(spark, sample_dir)
    outlook_pdf = pd.DataFrame(records(published_df))
    history_pdf = run_sql(PERFORMANCE_SQL, sample_dir).to_pandas()
    assert (
        not outlook_pdf.duplicated(["route_id", "hour_ts"]).any()
        and outlook_pdf.hour_ts.nunique() == 96 + 168
    )
    assert (
        (outlook_pdf.issued_at == "2025-01-12") == (outlook_pdf.hour_ts >= "2025-01-12")
    ).all()
    assert outlook_pdf.risk_score.between(0, 1).all()

    week_pdf = outlook_pdf[outlook_pdf.hour_ts < "2025-01-15"].merge(
        history_pdf, "left"
    )
    delayed_scores, on_time_scores = (
        week_pdf.query(f"avg_delay_seconds {operator} 120").risk_score.values
        for operator in (">", "<=")
    )
    assert np.greater.outer(delayed_scores, on_time_scores).mean() > 0.7
    initial_routes_pdf = week_pdf[
        week_pdf.route_id.isin(week_pdf[week_pdf.hour_ts == "2025-01-08"].route_id)
    ]
    assert_beats_constant_baseline(
        initial_routes_pdf.assign(actual_trips=week_pdf.total_trips.fillna(0)),
        history_pdf,
    )


def assert_beats_constant_baseline(week_pdf, history_pdf):
    recent_pdf = history_pdf[
        history_pdf.hour_ts.between("2024-12-11", "2025-01-07 23:00")
    ]
    baseline_trips = week_pdf.route_id.map(
        recent_pdf.groupby("route_id").total_trips.sum() / 672
    ).fillna(0)
    assert set(week_pdf.groupby("route_id").size()) == {168}
    assert (week_pdf.predicted_trips >= 0).all()
    baseline_mse = mean_squared_error(baseline_trips, week_pdf.actual_trips)
    assert (
        mean_squared_error(week_pdf.predicted_trips, week_pdf.actual_trips)
        < baseline_mse
    )


def test_seasonal_forecast_ignores_outages_and_future_data():
    monday_trips = {
        "2024-12-23T08:00": 4,
        "2025-01-06T08:00": 4,
        "2025-01-13T08:00": 900,
    }
    performance_df = create_df(
        "hour_ts timestamp, total_trips int, route_id string",
        [(*item, "7") for item in monday_trips.items()],
    )
    predictions = dict(
        rows(
            seasonal_forecast(performance_df, date(2025, 1, 8)),
            "hour_ts",
            "predicted_trips",
        )
    )
    assert predictions[at("2025-01-13T08:00")] == pytest.approx(4)
    assert (
        predictions[at("2025-01-13T09:00")] == predictions[at("2025-01-12T08:00")] == 0
    )


def test_retraining_marks_latest_promoted_version_in_service(spark, awkward_dir):
    versions = records(
        forecasting.retrain_demand_model(spark, awkward_dir).orderBy("trained_at")
    )
    promoted = [version["model_version"] for version in versions if version["promoted"]]
    assert versions[0]["training_rows"] < versions[1]["training_rows"]
    assert [
        version["model_version"] for version in versions if version["in_service"]
    ] == promoted[-1:]
