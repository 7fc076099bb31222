"""Service on public holidays, compared with a non-holiday baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

# A holiday's baseline is the same weekday in this many preceding weeks.
BASELINE_WEEKS = 4


def holiday_service_impact(
    performance: DataFrame, baseline_weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Compare each route's trips on each holiday that had service with its mean over that holiday's baseline days.

    ``performance`` must be hourly and include the time dimension's ``calendar_date`` and ``is_holiday``. The baseline
    excludes holidays and outages (days with no service on any route). A route that did not run on a
    day when others did counts as zero trips for that day.
    """
    daily_trips = performance.groupBy("calendar_date", "route_id").agg(
        F.sum("total_trips").alias("trips"), bool_or("is_holiday").alias("is_holiday")
    )
    service_dates = daily_trips.groupBy("calendar_date").agg(
        bool_or("is_holiday").alias("is_holiday")
    )
    is_holiday = col("is_holiday")
    is_baseline = ~col("is_holiday")
    week_offsets = when(is_holiday, array(lit(0))).otherwise(
        sequence(lit(1), lit(baseline_weeks))
    )
    candidate_pairs = service_dates.withColumn("ahead", explode(week_offsets)).select(
        date_add("calendar_date", 7 * col("ahead")).alias("holiday_date"),
        "calendar_date",
        "is_holiday",
    )
    comparison_dates = (
        candidate_pairs.groupBy("holiday_date")
        .agg(
            count_if(is_baseline).alias("ordinary_days"),
            collect_list(struct("calendar_date", "is_holiday")).alias("dates"),
        )
        .filter(array_contains("dates.is_holiday", True))
        .select("holiday_date", "ordinary_days", inline("dates"))
    )
    holiday_total, baseline_total = (
        F.sum(when(condition, col("trips")).otherwise(0))
        for condition in (is_holiday, is_baseline)
    )
    return (
        daily_trips.drop("is_holiday")
        .join(comparison_dates, "calendar_date")
        .groupBy("holiday_date", "route_id")
        .agg(
            holiday_total.alias("holiday_trips"),
            F.max("ordinary_days").alias("ordinary_days"),
            try_divide(baseline_total, F.max("ordinary_days")).alias("ordinary_trips"),
        )
        .withColumn("service_ratio", try_divide("holiday_trips", "ordinary_trips"))
    )
