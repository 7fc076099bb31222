import math
from datetime import timedelta

import numpy as np
import pytest

from tests.building import at, create_df
from tests.comparing import rows, values
from tramlake.functions.statistics import correlation_p_value, pearson
from tramlake.operators.correlation import fit_least_squares
from tramlake.operators.delays import delay_anomalies
from tramlake.operators.sketches import daily_sketches, monthly_estimates


def integrated_p_value(r, pair_count):
    """Compute the two-sided p-value by numerical integration.

    Under independence, the angle asin(r) has a density proportional to cos ** (pair_count - 3).
    """

    def integrate_tail(lower_bound):
        angles = np.linspace(lower_bound, math.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (pair_count - 3), angles)

    return integrate_tail(math.asin(abs(r))) / integrate_tail(0)


def test_p_values_match_numerical_integration():
    cases = [
        (r, pair_count)
        for r in (0.0, 0.02, -0.3, 0.9, 1.0)
        for pair_count in (3, 4, 5, 6, 31, 5000)
    ]
    result_df = create_df("r double, pairs bigint", cases).withColumn(
        "p", correlation_p_value("r", "pairs")
    )
    for r, pair_count, p_value in rows(result_df):
        assert p_value == pytest.approx(integrated_p_value(r, pair_count), abs=1e-7)


def test_p_value_is_null_for_null_correlation_or_fewer_than_three_pairs():
    df = create_df("r double, pairs bigint", [(None, 9), (1.0, 2), (None, 0)])
    assert rows(df.select(correlation_p_value("r", "pairs"))) == [(None,)] * 3


def test_pearson_is_null_for_constant_column():
    df = create_df("x double, y int", [(0.1, y) for y in range(50)])
    assert rows(df.agg(pearson("x", "y").alias("a"), pearson("y", "y").alias("b"))) == [
        (None, pytest.approx(1))
    ]


@pytest.mark.parametrize(
    ("sample", "coefficients", "r2"),
    [
        ([(0, 0, 1), (1, 0, 3), (0, 1, -2), (None, 1, 9)], [2, -3, 1], 1),
        ([(0, 0, 5), (1, 0, 5), (0, 1, 5)], [0, 0, 5], None),
        ([(a / 10, 3 * a / 10 + 0.7, a * a) for a in range(9)], [None] * 3, None),
        ([(a, 0.1, a) for a in range(9)], [None] * 3, None),
        ([], [None] * 3, None),
    ],
    ids=[
        "exact fit",
        "constant label",
        "dependent features",
        "constant feature",
        "no rows",
    ],
)
def test_least_squares(sample, coefficients, r2):
    fit = rows(
        fit_least_squares(
            create_df("a double, b double, y int", sample), ["a", "b"], "y"
        )
    )
    assert [term for term, *_ in fit] == ["a", "b", "intercept"]
    assert [coefficient for _, coefficient, *_ in fit] == pytest.approx(
        coefficients, abs=1e-9
    )
    assert fit[0][-1] == pytest.approx(r2)


def test_anomaly_requires_full_baseline_and_more_than_three_standard_deviations():
    now = at("2025-01-14T08:00")
    baseline = {168: 10, 6: -10, 5: 10, 4: -10, 3: 10, 2: -10, 1: 0}
    delays_by_route = {
        "exactly three": baseline | {0: 30},
        "beyond three": baseline | {169: 9999, 0: -31},
        "constant": dict.fromkeys(baseline, 5) | {0: 500},
        "short": {5: 1, 4: 2, 3: 1, 2: 2, 1: 1, 0: 500},
    }
    performance_df = create_df(
        "route_id string, hour_ts timestamp, avg_delay_seconds int",
        [
            (route_id, now - timedelta(hours=hours_ago), delay)
            for route_id, delays in delays_by_route.items()
            for hours_ago, delay in delays.items()
        ],
    )
    assert rows(delay_anomalies(performance_df)) == [
        (now, "beyond three", -31, 7, 0.0, 10.0, -3.1)
    ]


def test_overlapping_daily_sketches_merge_at_high_cardinality(spark):
    reports_df = spark.range(600_000).selectExpr(
        "timestamp_seconds(id) AS recorded_at",
        "'7' AS route_id",
        "concat('V', id % 200000) AS vehicle_id",
        "'' AS trip_id",
    )
    estimates_df = monthly_estimates(daily_sketches(reports_df))
    assert values(estimates_df, "approx_vehicles") == pytest.approx(
        [200_000] * 4, rel=0.03
    )
    assert values(estimates_df, "approx_trip_ids") == [0] * 4
