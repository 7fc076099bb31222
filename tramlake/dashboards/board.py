"""Dashboard charts computed from the warehouse, with shared date and route filters."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tramlake.dashboards import fleet, forecasts, holidays, impact, trends, weather
from tramlake.functions.times import in_date_range, utc_date
from tramlake.operators import delays, sketches
from tramlake.operators.frames import union_all
from tramlake.operators.kpis import ACTIVITY_KPI_NAMES
from tramlake.periods import ALL_DAYS, DateRange, as_utc
from tramlake.warehouse import tables, views
from tramlake.warehouse.partitions import get_partitions_for_days
from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import Table


@dataclass(frozen=True)
class Board:
    """Filtered input DataFrames for charts. Reads are pruned to the selected dates and their lookback window.

    The date filter selects which chart rows are shown. It never truncates a baseline, a week or a month.
    """

    warehouse: Warehouse
    as_of: datetime
    days: DateRange = ALL_DAYS
    route_id: str | None = None
    periods: Mapping[str, DateRange] = field(default_factory=dict)

    def chart(self, name: str) -> DataFrame:
        return CHARTS[name](self)

    def over(self, date_range: DateRange) -> "Board":
        return replace(self, days=date_range)

    def today(self) -> date:
        return as_utc(self.as_of).date()

    def routes(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_ROUTE)

    def stops(self) -> DataFrame:
        return self.warehouse.read(tables.DIM_STOP)

    def readings(self) -> DataFrame:
        return views.readings(self.warehouse, self.days)

    def view(self, table: Table) -> DataFrame:
        """Return the filtered table joined to its dimensions. The table must reference a route."""
        return self.of_route(views.star_view(self.warehouse, table, self.days))

    def usage(self) -> DataFrame:
        return self.view(tables.FACT_USAGE)

    def performance(self) -> DataFrame:
        return self.view(tables.ROUTE_HOURS)

    def reports(self) -> DataFrame:
        return self.of_route(views.reports(self.warehouse, self.days))

    def compared(self) -> DataFrame:
        return forecasts.predicted_vs_actual(
            self.view(tables.PREDICTIONS), self.performance()
        )

    def of_route(self, df: DataFrame) -> DataFrame:
        return df if self.route_id is None else fleet.filter_by_route(df, self.route_id)


def _active_vehicles(board: Board) -> DataFrame:
    """Count active vehicles from the latest partition, doubling the lookback until usage up to ``as_of`` is found."""
    end_date = min(board.today(), board.days.last or date.max)
    all_partitions = board.warehouse.partitions(tables.FACT_USAGE)
    partitions = sorted(
        get_partitions_for_days(
            tables.FACT_USAGE,
            all_partitions,
            DateRange(board.days.first or date.min, end_date),
        )
    )
    lookback = 1
    while True:
        usage = board.over(
            DateRange(
                (
                    date.fromisoformat(partitions[-lookback:][0])
                    if partitions
                    else end_date
                ),
                end_date,
            )
        ).usage()
        if (
            lookback >= len(partitions)
            or not usage.filter(col("hour_ts") <= as_utc(board.as_of)).isEmpty()
        ):
            return fleet.active_vehicles(usage, board.as_of)
        lookback *= 2


def _delay_anomalies(board: Board) -> DataFrame:
    performance = board.over(
        board.days.widened(before=delays.BASELINE_DAYS)
    ).performance()
    return delays.delay_anomalies(performance).filter(
        in_date_range(utc_date("hour_ts"), board.days)
    )


def _weekly_trend(board: Board) -> DataFrame:
    weeks = board.days.whole_weeks()
    return trends.weekly_trend(board.over(weeks.widened(before=7)).usage()).filter(
        in_date_range("week_start", weeks)
    )


def _monthly_comparison(board: Board) -> DataFrame:
    months = board.days.whole_months()
    usage = board.over(months.widened(before=1).whole_months()).usage()
    return trends.monthly_comparison(usage).filter(in_date_range("month_start", months))


def _holiday_service_impact(board: Board) -> DataFrame:
    # Whether a day had service depends on all routes, so the route filter is also applied after aggregation.
    network_board = replace(
        board,
        route_id=None,
        days=board.days.widened(before=7 * holidays.BASELINE_WEEKS),
    )
    impacts = holidays.holiday_service_impact(network_board.performance())
    return board.of_route(impacts.filter(in_date_range("holiday_date", board.days)))


def _compare_periods(board: Board) -> DataFrame:
    """Compare the board's periods, defaulting to the last seven completed days and the seven before them."""
    week_ago = board.today() - timedelta(7)
    periods = board.periods or {
        "last_week": DateRange.before(board.today(), 7),
        "week_before": DateRange.before(week_ago, 7),
    }
    return trends.compare_periods(
        board.over(DateRange.spanning(periods.values())).usage(), periods
    )


def _rollups(board: Board) -> DataFrame:
    """Read the activity rollups. A date filter excludes all-date totals; a route filter excludes all-route totals."""
    rollups = board.warehouse.read(tables.ACTIVITY_ROLLUPS, board.days).drop(
        "service_date"
    )
    route_id = when(col("rollup_level").endswith("route"), col("member"))
    return board.of_route(rollups.withColumn("route_id", route_id)).drop("route_id")


def _correlations(board: Board) -> DataFrame:
    """Return the latest run's correlations for the selected route, or else the network. Ignores the date filter."""
    latest_partition = max(
        board.warehouse.partitions(tables.CORRELATIONS),
        default=board.today().isoformat(),
    )
    results = board.warehouse.read(
        tables.CORRELATIONS, DateRange.single(date.fromisoformat(latest_partition))
    )
    latest_run = results.filter(
        col("computed_at") == results.agg(F.max("computed_at")).scalar()
    )
    return latest_run.filter(col("route_id").eqNullSafe(board.route_id)).drop(
        "route_id", "computed_at"
    )


CHARTS: dict[str, Callable[[Board], DataFrame]] = {
    "current_weather": lambda b: weather.current_weather(b.readings(), b.as_of),
    "weather_trends": lambda b: weather.weather_trends(b.readings()),
    "weather_distribution": lambda b: weather.weather_distribution(b.readings()),
    "wind_by_hour": lambda b: weather.wind_by_hour(b.readings()),
    "humidity_vs_temperature": lambda b: weather.humidity_vs_temperature(b.readings()),
    "active_vehicles": _active_vehicles,
    "active_routes": lambda b: fleet.active_routes(
        b.over(DateRange.single(b.today())).usage(), b.today()
    ),
    "vehicles_by_hour": lambda b: fleet.vehicles_by_hour(b.usage()),
    "top_routes": lambda b: fleet.top_routes(b.usage(), b.routes()),
    "busiest_stops": lambda b: fleet.busiest_stops(b.usage(), b.stops()),
    "route_type_distribution": lambda b: fleet.route_type_distribution(
        b.usage(), b.routes()
    ),
    "speed_by_route": lambda b: fleet.speed_by_route(b.reports()),
    "delay_by_route": lambda b: fleet.delay_by_route(b.usage()),
    "delay_anomalies": _delay_anomalies,
    "route_days": lambda b: fleet.route_days(b.usage()),
    "hourly_activity": lambda b: trends.hourly_activity(b.usage()),
    "daily_trend": lambda b: trends.daily_trend(b.usage()),
    "weekday_vs_weekend": lambda b: trends.weekday_vs_weekend(b.usage()),
    "weekly_trend": _weekly_trend,
    "monthly_comparison": _monthly_comparison,
    "compare_periods": _compare_periods,
    "holiday_service_impact": _holiday_service_impact,
    "hourly_heatmap": lambda b: trends.hourly_heatmap(b.usage()),
    "usage_vs_temperature": lambda b: impact.usage_vs_temperature(
        b.usage(), b.readings()
    ),
    "rain_impact": lambda b: impact.rain_impact(b.usage(), b.readings()),
    "weather_impact_by_route": lambda b: impact.weather_impact_by_route(
        b.usage(), b.readings()
    ),
    "predicted_vs_actual": Board.compared,
    "accuracy_by_route_type": lambda b: forecasts.accuracy_by_route_type(
        b.compared(), b.routes()
    ),
    "accuracy_trend": lambda b: forecasts.accuracy_trend(b.compared()),
    "route_forecast_totals": lambda b: forecasts.route_forecast_totals(
        b.view(tables.PREDICTIONS), b.routes()
    ),
    "dashboard_rollups": _rollups,
    "weather_correlation": _correlations,
    "approx_distinct_vehicles": lambda b: sketches.monthly_estimates(
        b.view(tables.ROUTE_SKETCHES)
    ),
    "route_kpis": lambda b: b.view(tables.ROUTE_DAYS).select(
        "service_date", "route_id", *ACTIVITY_KPI_NAMES
    ),
    "daily_kpis": lambda b: union_all(map(b.view, tables.KPI_DAILY.values())).select(
        "kpi_date",
        "location_code",
        "route_id",
        "stop_id",
        "metric_name",
        "metric_value",
    ),
    "fleet_utilization": lambda b: b.view(tables.FLEET_UTILIZATION),
    "route_outlook": lambda b: b.view(tables.ROUTE_OUTLOOK),
}
