"""Date and timestamp utilities for job parameters. All values are in UTC."""

import calendar
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple


def as_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to UTC. Naive timestamps are interpreted as UTC, not local time."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def date_of_hour(time_key: int) -> date:
    """Return the date of a time key (hours since the Unix epoch)."""
    return date(1970, 1, 1) + timedelta(time_key // 24)


def hours_of_date(day: date) -> range:
    """Return the 24 time keys (hours since the Unix epoch) of a date."""
    first_key = (day - date(1970, 1, 1)).days * 24
    return range(first_key, first_key + 24)


class DateRange(NamedTuple):
    """An inclusive date range. A bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def single(cls, day: date) -> "DateRange":
        return cls(day, day)

    @classmethod
    def before(cls, day: date, num_days: int | None = None) -> "DateRange":
        """Return the ``num_days`` days before ``day``, or all earlier days if ``num_days`` is None."""
        return cls(
            None if num_days is None else day - timedelta(num_days), day - timedelta(1)
        )

    @classmethod
    def covering(cls, start: datetime, end: datetime) -> "DateRange":
        """Return the dates that overlap the half-open interval ``[start, end)``."""
        return cls(as_utc(start).date(), (as_utc(end) - timedelta.resolution).date())

    @classmethod
    def spanning(cls, ranges: Iterable["DateRange"]) -> "DateRange":
        """Return the smallest range that contains all the given ranges."""
        first_dates, last_dates = zip(*ranges)
        return cls(
            None if None in first_dates else min(first_dates),
            None if None in last_dates else max(last_dates),
        )

    def widened(self, before: int = 0, after: int = 0) -> "DateRange":
        """Return the range extended by the given number of days on each bounded side."""
        return DateRange(
            self.first and self.first - timedelta(before),
            self.last and self.last + timedelta(after),
        )

    def whole_weeks(self) -> "DateRange":
        """Return the range expanded to full Monday-to-Sunday weeks."""
        return self.widened(
            self.first.weekday() if self.first else 0,
            6 - self.last.weekday() if self.last else 0,
        )

    def whole_months(self) -> "DateRange":
        month_end = self.last and self.last.replace(
            day=calendar.monthrange(self.last.year, self.last.month)[1]
        )
        return DateRange(self.first and self.first.replace(day=1), month_end)

    def holds(self, iso_date: str) -> bool:
        """Return whether a Spark-formatted date is in the range. Years outside 0-9999 have a sign prefix."""
        if iso_date[0] in "+-":
            return (self.last if iso_date[0] == "+" else self.first) is None
        return (
            (self.first or date.min).isoformat()
            <= iso_date
            <= (self.last or date.max).isoformat()
        )

    @property
    def start(self) -> datetime | None:
        """The inclusive start timestamp, or None if unbounded."""
        return None if self.first in (None, date.min) else midnight(self.first)

    @property
    def end(self) -> datetime | None:
        """The exclusive end timestamp, or None if unbounded."""
        return (
            None
            if self.last in (None, date.max)
            else midnight(self.last + timedelta(1))
        )


ALL_DAYS = DateRange()
