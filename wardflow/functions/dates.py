"""Zone-free date arithmetic on ``timestamp_ntz`` and ``date`` columns.

Differences count calendar boundaries crossed, not elapsed units: from 10:59
to 11:01 is one hour, from 23:00 to 01:00 the next day is one day, and from
2007-12-31 to 2025-01-01 is 18 years.  Everything is computed from calendar
fields, so the session time zone never changes a result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(str(value)))


def py_ts_now() -> str:
    """The driver's current wall-clock time as ``YYYY-MM-DD HH:MM:SS``."""
    return _dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")


def as_of_date(as_of: str) -> Column:
    """The date of ``as_of`` as a ``date`` literal."""
    return F.to_date(ts(as_of))


def py_ts(value: str) -> _dt.datetime:
    """Parse ``YYYY-MM-DD[ HH:MM[:SS[.ffffff]]]`` into a naive datetime."""
    return _dt.datetime.fromisoformat(str(value).replace("T", " "))


def midnight(value: str) -> Column:
    """Midnight starting the day of ``value``, as ``timestamp_ntz``."""
    return ts(py_ts(value).replace(hour=0, minute=0, second=0, microsecond=0))


def midnight_minus(as_of: str, *, days: int = 0, months: int = 0, years: int = 0) -> Column:
    """Midnight of today's date minus calendar days, months or years.

    Month arithmetic clamps to the last day of the month, as ``add_months``.
    """
    d = F.to_date(ts(as_of))
    if years or months:
        d = F.add_months(d, -(12 * years + months))
    if days:
        d = F.date_sub(d, days)
    return d.cast("timestamp_ntz")


def minus(as_of: str, *, days: int = 0, hours: int = 0) -> Column:
    """``as_of`` minus an exact span of days and hours, as ``timestamp_ntz``."""
    return ts(py_ts(as_of) - _dt.timedelta(days=days, hours=hours))


def trunc_hour(c: Column) -> Column:
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def day_diff(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))


def hour_diff(start: Column, end: Column) -> Column:
    """Hour boundaries between two times (both truncated to the hour)."""
    return (day_diff(start, end) * 24 + F.hour(end) - F.hour(start)).cast("bigint")


def minute_diff(start: Column, end: Column) -> Column:
    """Minute boundaries between two times (both truncated to the minute)."""
    return (
        day_diff(start, end) * 1440
        + (F.hour(end) * 60 + F.minute(end))
        - (F.hour(start) * 60 + F.minute(start))
    ).cast("bigint")


def micros(c: Column) -> Column:
    """Microseconds from 1970 to a time, whatever the session's zone."""
    minutes = F.unix_date(F.to_date(c)).cast("bigint") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def year_diff(start: Column, end: Column) -> Column:
    """Year boundaries: ``year(end) - year(start)``."""
    return (F.year(end) - F.year(start)).cast("int")


def age_at(date_of_birth: Column, as_of: str) -> Column:
    """Age as the reports count it: the year of ``as_of`` minus the birth year."""
    return (F.lit(py_ts(as_of).year) - F.year(date_of_birth)).cast("int")


def day_of_week_sunday0(c: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(c) - 1).cast("int")
