"""Date part and duration helpers for timestamps, always evaluated in UTC."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelake.functions.numbers import integer_divide

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime.combine(day, time.min, timezone.utc)


def to_utc_timestamp_ntz(instant: Column | str) -> Column:
    """Convert `instant` to a `TIMESTAMP_NTZ` holding its UTC date and time."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def date_of(instant: Column | str) -> Column:
    return to_utc_timestamp_ntz(instant).cast("date")


def week_of(instant: Column | str) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(date_of(instant), "week")


def month_of(instant: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_of(instant), "month")


def hour_of(instant: Column | str) -> Column:
    return F.hour(to_utc_timestamp_ntz(instant)).cast("long")


def day_of_week(instant: Column | str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(date_of(instant)).cast("long")


def is_weekend(instant: Column | str) -> Column:
    return day_of_week(instant).isin(1, 7)


def period_index(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing `instant`, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / duration.total_seconds())


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the whole units from `start` to `end`, truncated toward zero (e.g. -90 minutes is -1 hour)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return integer_divide(micros, F.lit(unit // timedelta(microseconds=1)))


def hours_between(start: Column | str, end: Column | str) -> Column:
    return elapsed_units(start, end, HOUR)


def audit_timestamp(as_of: datetime | None = None) -> Column:
    """Return a model's build timestamp: `as_of` if given, otherwise the query start time."""
    return F.current_timestamp() if as_of is None else F.lit(as_of)
