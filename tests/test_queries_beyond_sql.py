"""Tests for queries that reference SQL only partly covers; the rest is checked by brute force or against bounds."""

import json
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.building import read_archive_records
from tests.comparing import assert_same_table, parse_json_exact, records, rows, run_sql
from tramlake.queries import (
    activity,
    activity_sql,
    catalogue,
    catalogue_sql,
    impact,
    impact_sql,
    quality,
    quality_sql,
    vehicles,
    vehicles_sql,
)
from tramlake.settings import WEATHER_MEASURES


def assert_same_with_json(result, expected, key_columns, json_column):
    assert_same_table(result.drop(json_column), expected.drop_columns(json_column))
    for actual_row, expected_row in zip(
        rows(result, *key_columns, json_column),
        rows(expected, *key_columns, json_column),
    ):
        assert parse_json_exact(actual_row[-1]) == parse_json_exact(expected_row[-1])


def run_sql_on_archives(sql, data_dir):
    return run_sql(
        sql,
        data_dir,
        delivered=read_archive_records(
            pq.read_table(f"{data_dir}/gtfs_archives.parquet")
        ),
    )


def test_staged_reports_preserve_raw_data(spark, data_dir):
    expected = run_sql(vehicles_sql.STAGED_REPORTS, data_dir)
    staged_df = vehicles.stage_vehicle_polls(spark, data_dir)
    assert_same_with_json(staged_df, expected, ["poll_id", "list_index"], "raw_data")


def test_staged_archives_contain_all_records(spark, data_dir):
    expected = run_sql_on_archives(catalogue_sql.DELIVERED_RECORDS, data_dir)
    staged_df = catalogue.stage_gtfs_archives(spark, data_dir)
    assert_same_with_json(
        staged_df, expected, ["archive_id", "member", "record_no"], "payload"
    )


def test_catalogue_refresh_reports_every_change(spark, data_dir):
    expected = run_sql_on_archives(catalogue_sql.CATALOGUE_CHANGES, data_dir)
    assert_same_table(catalogue.refresh_gtfs_dimensions(spark, data_dir), expected)


def test_dimension_keys_are_unique_and_stable_across_updates(spark, data_dir):
    entries = records(catalogue.stable_dimension_keys(spark, data_dir))
    assert len({(entry["dimension"], entry["key_after"]) for entry in entries}) == len(
        entries
    )
    assert {entry["existed_before"] for entry in entries} == {True, False}
    for entry in entries:
        assert entry["key_after"] is not None
        assert entry["key_before"] == (
            entry["key_after"] if entry["existed_before"] else None
        )


def test_quality_report_counts_all_rows_and_samples_failures(spark, data_dir):
    report_df = quality.quality_report(spark, data_dir)
    assert_same_table(
        report_df.drop("sample_rows"), run_sql(quality_sql.QUALITY_COUNTS, data_dir)
    )
    for rule in records(report_df):
        samples = json.loads(rule["sample_rows"])
        assert len(samples) == min(5, rule["failed_count"])
        if rule["rule_name"] == "bearing":
            assert not any(0 <= sample["bearing"] <= 360 for sample in samples)


def test_loaded_star_schema_passes_audit(spark, awkward_dir):
    results = rows(
        quality.audit_warehouse(spark, awkward_dir), "passed_count", "failed_count"
    )
    assert results
    assert all(passed > 0 and failed == 0 for passed, failed in results)


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    approx_rows = rows(activity.approx_distinct_vehicles(spark, data_dir))
    exact_rows = rows(run_sql(activity_sql.EXACT_DISTINCT_VEHICLES, data_dir))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_approx_percentiles_are_observed_delays_within_rank_tolerance(spark, data_dir):
    approx_rows = rows(activity.approx_delay_percentiles(spark, data_dir))
    route_delays = rows(run_sql(activity_sql.SORTED_DELAYS, data_dir))
    for (route_id, report_count, *estimates), (expected_id, delays) in zip(
        approx_rows, route_delays, strict=True
    ):
        assert (route_id, report_count) == (expected_id, len(delays))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays
            assert bisect_left(delays, estimate) / report_count <= quantile + 0.005
            assert bisect_right(delays, estimate) / report_count >= quantile - 0.005


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (impact.weather_correlation, impact_sql.NETWORK_PEARSON),
        (impact.route_weather_correlation, impact_sql.ROUTE_PEARSON),
    ],
    ids=["network", "routes"],
)
def test_correlations(spark, data_dir, query, sql):
    result_df = query(spark, data_dir)
    assert_same_table(result_df.drop("p_value"), run_sql(sql, data_dir))
    for pair_count, r, p_value in rows(result_df, "pairs", "pearson_r", "p_value"):
        assert (p_value is None) == (r is None or pair_count < 3)


def test_regression_matches_least_squares_on_aligned_hours(spark, sample_dir):
    aligned_pdf = run_sql(impact_sql.ALIGN_USAGE_WEATHER, sample_dir).to_pandas()
    hourly_pdf = (
        aligned_pdf[aligned_pdf.grain == "hourly"].dropna().assign(intercept=1.0)
    )
    terms = ["intercept", *WEATHER_MEASURES]
    coefficients, (rss,), *_ = np.linalg.lstsq(
        hourly_pdf[terms], hourly_pdf.total_trips
    )
    r2 = 1 - rss / (hourly_pdf.total_trips.var(ddof=0) * len(hourly_pdf))

    fit = {
        row["term"]: row
        for row in records(impact.usage_weather_regression(spark, sample_dir))
    }
    assert [fit[term]["coefficient"] for term in terms] == pytest.approx(
        coefficients, rel=1e-9
    )
    assert (fit["intercept"]["hour_count"], fit["intercept"]["r2"]) == (
        len(hourly_pdf),
        pytest.approx(r2),
    )
