"""UTC calendar arithmetic.

These functions use epoch seconds, so their results do not depend on the session time zone.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    dayofweek,
    expr,
    floor,
    lit,
    month,
    pmod,
    substr,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    weekofyear,
    when,
    year,
)
from pyspark.sql.types import TimestampType

from tramlake.functions.columns import ColumnOrName, as_column
from tramlake.periods import DateRange, as_utc

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Spark's default format would truncate timestamps to milliseconds.
ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_ISO_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
_MINUTE_PREFIX_LENGTH = len("yyyy-MM-ddTHH:mm")


def periods_since_epoch(ts: ColumnOrName, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and ``ts``."""
    return floor(unix_seconds(ts) / seconds)


def period_start(ts: ColumnOrName, seconds: int) -> Column:
    return timestamp_seconds(periods_since_epoch(ts, seconds) * seconds)


def hour_start(ts: ColumnOrName) -> Column:
    return period_start(ts, HOUR_SECONDS)


def time_key(ts: ColumnOrName) -> Column:
    """Return the time dimension key (hours since the epoch), which fact tables can derive without a join."""
    return periods_since_epoch(ts, HOUR_SECONDS)


def key_hour(key: ColumnOrName) -> Column:
    """Convert a time key to the timestamp at the start of its hour."""
    return timestamp_seconds(as_column(key) * HOUR_SECONDS)


def hour_of_day(ts: ColumnOrName) -> Column:
    return pmod(time_key(ts), 24).cast("int")


def utc_date(ts: ColumnOrName) -> Column:
    return date_from_unix_date(periods_since_epoch(ts, DAY_SECONDS).cast("int"))


def day_start(day: ColumnOrName) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY_SECONDS)


def iso_week_start(day: ColumnOrName) -> Column:
    return date_sub(day, weekday(day))


def day_of_week(day: ColumnOrName, week_start: str = "sunday") -> Column:
    """Return the day of the week from 0 to 6, where 0 is ``week_start`` ('sunday' or 'monday')."""
    if week_start == "sunday":
        return dayofweek(day) - 1
    if week_start == "monday":
        return weekday(day)
    raise ValueError(f"A week starts on 'sunday' or 'monday', not {week_start!r}")


def is_weekend(day: ColumnOrName) -> Column:
    return weekday(day) >= 5


def calendar_attributes(
    ts: ColumnOrName, week_start: str = "sunday", holidays: Collection[date] = ()
) -> dict[str, Column]:
    """Return the time dimension columns for the hour containing ``ts``, for use with ``withColumns``."""
    day = utc_date(ts)
    return {
        "hour_ts": hour_start(ts),
        "calendar_date": day,
        "hour_of_day": hour_of_day(ts).cast("smallint"),
        "day_of_week": day_of_week(day, week_start).cast("smallint"),
        "iso_week": weekofyear(day).cast("smallint"),
        "calendar_month": month(day).cast("smallint"),
        "calendar_year": year(day).try_cast("smallint"),
        "is_weekend": is_weekend(day),
        "is_holiday": day.isin(*holidays) if holidays else lit(False),
    }


def in_time_range(
    ts: ColumnOrName, start: datetime | None, end: datetime | None
) -> Column:
    """Build a ``start <= ts < end`` filter that supports Parquet predicate pushdown. ``None`` means unbounded."""
    predicate = lit(True)
    if start is not None:
        predicate &= as_column(ts) >= as_utc(start)
    if end is not None:
        predicate &= as_column(ts) < as_utc(end)
    return predicate


def in_date_range(day: ColumnOrName, date_range: DateRange) -> Column:
    predicate = lit(True)
    if date_range.first is not None:
        predicate &= as_column(day) >= date_range.first
    if date_range.last is not None:
        predicate &= as_column(day) <= date_range.last
    return predicate


def in_hours(hours: Collection[int], key: str = "time_key") -> Column:
    """Check whether a row's time key, given by the SQL expression ``key``, is in ``hours``."""
    if not hours:
        return lit(False)
    span = range(min(hours), max(hours) + 1)
    in_range = expr(key).between(span[0], span[-1])
    # A backfill covers nearly every hour in its range, so a NOT IN list of the gaps is shorter.
    operator, keys = (
        ("IN", hours)
        if 2 * len(hours) < len(span)
        else ("NOT IN", set(span).difference(hours))
    )
    return (
        in_range & expr(f"{key} {operator} ({', '.join(map(str, keys))})")
        if keys
        else in_range
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with optional seconds and offset (default UTC). Return null if invalid."""
    text = as_column(text)
    suffix = substr(text, lit(_MINUTE_PREFIX_LENGTH + 1))
    normalized = concat(
        substring(text, 1, _MINUTE_PREFIX_LENGTH),
        when(suffix.startswith(":"), "").otherwise(":00"),
        suffix,
        when(
            suffix.endswith("Z") | suffix.contains("+") | suffix.contains("-"), ""
        ).otherwise("Z"),
    )
    return when(text.rlike(_ISO_TIME_PATTERN), normalized.try_cast(TimestampType()))
