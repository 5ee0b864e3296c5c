"""Report times, periods and calendar arithmetic.

All timestamps are timezone-naive, so results do not depend on the session time zone.
"""

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)


def timestamp(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain date is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def resolve_report_time(spark: SparkSession, as_of: datetime | None) -> datetime:
    """Return ``as_of`` or the current session time, read once so the whole report uses the same value."""
    return as_of or spark.sql("SELECT localtimestamp()").first()[0]


def resolve_load_time(loaded_at: datetime | None) -> datetime:
    """Return ``loaded_at`` or the current time as naive UTC, the convention for audit columns."""
    return loaded_at or datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Period:
    """A half-open time interval, ``[start, end)``."""

    start: datetime
    end: datetime

    @classmethod
    def trailing(cls, as_of: datetime, duration: timedelta) -> Self:
        """Return the period of length ``duration`` ending at ``as_of``."""
        return cls(as_of - duration, as_of)

    @classmethod
    def calendar_day(cls, as_of: datetime) -> Self:
        """Return the full calendar day containing ``as_of``, including the hours after it."""
        midnight = datetime.combine(as_of, time.min)
        return cls(midnight, midnight + timedelta(days=1))

    @classmethod
    def week_to_date(
        cls, as_of: datetime, first_weekday: int = calendar.SUNDAY
    ) -> Self:
        """Return the period from midnight at the start of the week up to ``as_of``."""
        days_into_week = (as_of.weekday() - first_weekday) % 7
        return cls(
            datetime.combine(as_of, time.min) - timedelta(days=days_into_week), as_of
        )

    def holds(self, column: str) -> Column:
        """Return whether the timestamp column is within the period. Supports predicate pushdown."""
        return (F.col(column) >= timestamp(self.start)) & is_before(column, self.end)


def is_before(column: str, cutoff: date) -> Column:
    """Return whether the timestamp column is earlier than ``cutoff``."""
    return F.col(column) < timestamp(cutoff)


def days_crossed(start: Column, end: Column) -> Column:
    """Count the day boundaries between two timestamps."""
    return F.datediff(end.cast("date"), start.cast("date"))


def hours_crossed(start: Column, end: Column) -> Column:
    """Count the hour boundaries between two timestamps: 10:59 to 11:01 counts as one."""
    return days_crossed(start, end) * 24 + F.hour(end) - F.hour(start)


def day_of(column: str) -> Column:
    """Cast the timestamp to a date."""
    return F.col(column).cast("date")


def week_of(column: str) -> Column:
    """Truncate the timestamp to the first day of its week (Sunday)."""
    return F.date_sub(day_of(column), F.dayofweek(day_of(column)) - 1)


def month_of(column: str) -> Column:
    """Truncate the timestamp to the first day of its month."""
    return F.trunc(day_of(column), "month")


def epoch_micros(column: str) -> Column:
    """Convert the timestamp to integer microseconds since the Unix epoch."""
    seconds = (F.col(column) - timestamp(date(1970, 1, 1))).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")
