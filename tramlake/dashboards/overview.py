"""Headline dashboard metrics from the warehouse, compared across two date ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tramlake.dashboards.board import Board
from tramlake.functions import measures
from tramlake.functions.times import in_date_range
from tramlake.operators.frames import union_with_labels
from tramlake.periods import DateRange


def headline_metrics(board: Board) -> DataFrame:
    """Return ``(chart, member, value)`` rows: trips by mode; route delay, speed, alerts; weekly change; correlations."""
    mode_rollups = board.chart("dashboard_rollups").filter(
        col("rollup_level") == "date_mode"
    )
    weekly_totals = board.chart("weekly_trend").filter(
        in_date_range("week_start", board.days)
    )
    is_hourly_trips = (col("grain") == "hourly") & (col("metric_y") == "total_trips")
    charts = {
        "trips_by_mode": mode_rollups.groupBy("member").sum("total_trips"),
        "total_delay": board.chart("route_kpis")
        .groupBy("route_id")
        .sum("total_delay_seconds"),
        "speed": board.reports()
        .dropna(subset="recorded_at")
        .groupBy("route_id")
        .agg(measures.mean_speed()),
        "delay_alerts": board.chart("delay_anomalies").groupBy("route_id").count(),
        "weekly_change": weekly_totals.select("week_start", "trips_change"),
        "correlation": board.chart("weather_correlation")
        .filter(is_hourly_trips)
        .select("metric_x", "pearson_r"),
    }
    cast_cols = col("member").cast("string"), col("value").cast("double")
    return union_with_labels(
        {
            name: chart.toDF("member", "value").select(*cast_cols)
            for name, chart in charts.items()
        },
        "chart",
    )


def compare_filters(board: Board, earlier: DateRange, later: DateRange) -> DataFrame:
    """Return one row per chart and member with a value in either date range. A metric with no data is null, not 0."""
    date_ranges = {"earlier_value": earlier, "later_value": later}
    metrics = union_with_labels(
        {
            label: headline_metrics(board.over(date_range))
            for label, date_range in date_ranges.items()
        },
        "side",
    )
    pivot_cols = [
        F.max(when(col("side") == label, col("value"))).alias(label)
        for label in date_ranges
    ]
    return metrics.dropna(subset="value").groupBy("chart", "member").agg(*pivot_cols)
