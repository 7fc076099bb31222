"""Weather overview charts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, trunc

from tramlake.functions.measures import reading_count, share_of_total
from tramlake.functions.numbers import measure_mean
from tramlake.functions.times import hour_of_day, iso_week_start, utc_date
from tramlake.operators.ranking import first_per_key
from tramlake.operators.weather import newest_first, weather_condition
from tramlake.periods import as_utc


def current_weather(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest observation for each location at or before ``as_of``."""
    observations_as_of = observations.filter(col("recorded_at") <= as_utc(as_of))
    return first_per_key(observations_as_of, ["location_code"], newest_first())


def weather_trends(
    readings: DataFrame, grains: Sequence[str] = ("daily", "weekly")
) -> DataFrame:
    """Compute mean temperature and humidity per location at 'daily', 'weekly' or 'monthly' grain."""
    reading_date = utc_date("hour_ts")
    period_starts = {
        "daily": reading_date,
        "weekly": iso_week_start(reading_date),
        "monthly": trunc(reading_date, "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), period_starts[grain].alias("period_start"))
        for grain in grains
    ]
    return (
        readings.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "location_code")
        .agg(
            reading_count(),
            measure_mean("temperature_c").alias("avg_temperature_c"),
            measure_mean("humidity_pct").alias("avg_humidity_pct"),
        )
    )


def weather_distribution(readings: DataFrame) -> DataFrame:
    """Compute the count and share of readings per condition. Expects readings enriched with their weather type."""
    counts = readings.groupBy(weather_condition()).agg(reading_count())
    return counts.withColumn("share", share_of_total("readings"))


def wind_by_hour(readings: DataFrame) -> DataFrame:
    """Compute minimum, mean and maximum wind speed per hour of day."""
    return (
        readings.dropna(subset="wind_speed_ms")
        .groupBy(hour_of_day("hour_ts").alias("hour_of_day"))
        .agg(
            reading_count(),
            F.min("wind_speed_ms").alias("min_wind_ms"),
            measure_mean("wind_speed_ms").alias("avg_wind_ms"),
            F.max("wind_speed_ms").alias("max_wind_ms"),
        )
    )


def humidity_vs_temperature(readings: DataFrame) -> DataFrame:
    """Compute hourly mean temperature and humidity for a scatter plot, using readings that have both measures."""
    measure_cols = ["temperature_c", "humidity_pct"]
    by_hour = readings.dropna(subset=measure_cols).groupBy("hour_ts")
    return by_hour.agg(
        reading_count(),
        *[measure_mean(measure).alias(measure) for measure in measure_cols]
    )
