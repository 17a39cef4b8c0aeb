"""Date and time column functions.

All of them are independent of the session time zone: epoch seconds become
dates by integer day arithmetic, and text dates are read from their leading
``YYYY-MM-DD`` characters, so time and offset never move a row across days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds that a TIMESTAMP can hold: 0001-01-01 to 9999-12-31 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

DEFAULT_AS_OF = dt.date(2022, 4, 18)


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value: dt.datetime | str | None) -> dt.datetime | None:
    """A datetime from a datetime or ISO text; naive values mean UTC."""
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP; null when out of the representable range."""
    seconds = _col(seconds)
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )


def epoch_to_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds; null when out of range."""
    seconds = _col(seconds)
    days = F.floor(seconds / F.lit(86400)).cast("int")
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.date_from_unix_date(days)
    )


def timestamp_to_utc_date(ts: Column | str) -> Column:
    """UTC date of a TIMESTAMP, whatever the session time zone."""
    return epoch_to_date(F.unix_seconds(_col(ts)))


def days_since(seconds: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Calendar days from the UTC date of epoch seconds to as_of (a date, or
    a date column such as a snapshot date); negative for a later date."""
    end = as_of if isinstance(as_of, Column) else F.lit(as_date(as_of))
    return F.datediff(end, epoch_to_date(seconds))


def leading_date(text: Column | str) -> Column:
    """Date named by the leading ``YYYY-MM-DD`` of a text; null when absent or
    not a real calendar date (``0000-00-00``, ``2021-02-30``)."""
    head = F.regexp_extract(_col(text), r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(head != "", head.try_cast("date"))


def year_month(date: Column) -> Column:
    """``YYYY-MM`` text of a date."""
    return F.date_format(date, "yyyy-MM")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def month_bucket(text: Column | str, calendar: bool = True) -> Column:
    """Month bucket of a timestamp text: the first day of its calendar month,
    or with ``calendar=False`` the month of year 1-12, merging years."""
    d = leading_date(text)
    return month_start(d) if calendar else F.month(d)


def run_stamp(run_ts: dt.datetime | str | None = None) -> Column:
    """The run time as a TIMESTAMP literal, or the current time."""
    ts = as_timestamp(run_ts)
    if ts is None:
        return F.current_timestamp()
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    micros = int(round(ts.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def utc_midnight(day: dt.date | str | None) -> Column:
    """TIMESTAMP of 00:00 UTC on a day, independent of the session zone."""
    d = as_date(day)
    seconds = int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(seconds))


def utc_midnight_seconds(day: dt.date | str | None) -> int:
    d = as_date(day)
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())
