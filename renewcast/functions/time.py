"""Date and duration arithmetic on zone-less timestamps.

All differences are taken in microseconds between ``TIMESTAMP_NTZ`` values, so
no session time zone can shift them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# One day and one average Gregorian month (365.2425 / 12 days), in microseconds.
DAY_US = 86_400_000_000
AVG_MONTH_US = 2_629_746_000_000
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts(value: str | _dt.date | _dt.datetime) -> Column:
    """A zone-less timestamp literal. A bare date means its midnight."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def micros_between(a: Column | str, b: Column | str) -> Column:
    """``b - a`` in microseconds; null if either side is null."""
    return F.timestamp_diff("MICROSECOND", _col(a), _col(b))


def floor_days(a: Column | str, b: Column | str) -> Column:
    """Whole 24-hour days from ``a`` to ``b``, floored: +2 h is 0, -2 h is -1."""
    return F.floor(micros_between(a, b) / F.lit(DAY_US)).cast("bigint")


def floor_avg_months(a: Column | str, b: Column | str) -> Column:
    """Whole average months of 2,629,746 s from ``a`` to ``b``, floored."""
    return F.floor(micros_between(a, b) / F.lit(AVG_MONTH_US)).cast("bigint")


def hours_between(a: Column | str, b: Column | str) -> Column:
    """``b - a`` in fractional hours."""
    return (micros_between(a, b) / F.lit(float(HOUR_US))).cast("double")


def off_by_more_than(expected: Column | str, actual: Column | str, minutes: int) -> Column:
    """True when the two times differ by more than ``minutes`` either way.

    Exactly ``minutes`` apart is not late; null when either time is missing.
    """
    return F.abs(micros_between(actual, expected)) > F.lit(minutes * MINUTE_US)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a ``DATE``."""
    return F.trunc(F.to_date(_col(c)), "month")


def date_label(c: Column | str) -> Column:
    """A date as year-month-day without zero padding, such as ``2021-6-5``."""
    return F.date_format(_col(c), "y-M-d")
