"""Date and timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def date_key(date_col: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one for each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def periods_since_epoch(timestamp_col: Column | str, period: timedelta) -> Column:
    """Return the number of periods since 1970-01-01 00:00 UTC, rounded down; negative before the epoch."""
    micros = F.unix_micros(timestamp_col)
    period_micros = F.lit(period // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(periods_since_epoch(timestamp_col, DAY).cast("int"))


def shift_timestamp(timestamp_col: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp_col) + offset // MICROSECOND)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (HOUR // MICROSECOND)


def in_time_range(
    timestamp_col: str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in the half-open interval [`start`, `end`). None leaves that side unbounded."""
    meets_lower_bound = F.lit(True) if start is None else F.col(timestamp_col) >= start
    return (
        meets_lower_bound
        if end is None
        else meets_lower_bound & (F.col(timestamp_col) < end)
    )
