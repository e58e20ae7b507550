"""Date and period expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report presets and how many days each reaches back from the as-of date.
# "Last 30 Days" therefore covers 31 dates, and "3 months" is 90 days.
PRESET_DAYS = {
    "Last 30 Days": 30,
    "Last 3 Months": 90,
    "Last 6 Months": 180,
    "Last Year": 365,
}

DEFAULT_AS_OF = "2024-12-31"

MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
               "November", "December"]


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def report_period(preset: str | None = "Last Year", as_of=DEFAULT_AS_OF,
                  start=None, end=None) -> tuple[dt.date, dt.date]:
    """Inclusive (start, end) of a report period.

    A preset reaches back a fixed number of days from ``as_of``.  A custom
    range (``preset=None`` or ``'Custom'``) needs start <= end <= as_of; its
    start defaults to 30 days back and its end to ``as_of``.
    """
    as_of = to_date(as_of)
    if preset and preset != "Custom":
        if preset not in PRESET_DAYS:
            raise ValueError(f"unknown period preset {preset!r}")
        return as_of - dt.timedelta(days=PRESET_DAYS[preset]), as_of
    start = to_date(start) if start is not None else as_of - dt.timedelta(days=30)
    end = to_date(end) if end is not None else as_of
    if not start <= end <= as_of:
        raise ValueError("a custom period needs start <= end <= as_of")
    return start, end


def month_name(date: Column) -> Column:
    """English full month name, e.g. 'February'."""
    return F.date_format(date, "MMMM")


def period_text(date: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(date, "yyyy-MM")


def month_name_of(month_no: Column) -> Column:
    """English month name of a month number 1-12."""
    return F.get(F.array(*[F.lit(name) for name in MONTH_NAMES]), month_no - 1)


def local_date(ts: Column, zone: Column | str) -> Column:
    """Calendar date of a UTC instant as seen on a wall clock in ``zone``.

    Independent of the session time zone: the instant is first read in the
    session zone and then converted to ``zone``.
    """
    zone = F.lit(zone) if isinstance(zone, str) else zone
    return F.to_date(F.convert_timezone(None, zone, ts.cast("timestamp_ntz")))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return local_date(ts, "UTC")
