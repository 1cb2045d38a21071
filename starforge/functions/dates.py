"""Epoch-second conversions and calendar keys that never depend on the session time zone.

Every function returns a Column built from built-in expressions, so it stays inside
whole-stage code generation. Integer arithmetic is used throughout: no value passes through a
double, and out-of-range inputs give NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.model import CALENDAR_DAYS, CALENDAR_START

SECONDS_PER_DAY = 86400
# Epoch seconds of 0001-01-01T00:00:00 and 9999-12-31T23:59:59 (UTC): the range a timestamp
# or a date can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
# Values from 0 up to this bound are plausible epoch seconds; larger ones are almost always
# milliseconds.
MAX_PLAUSIBLE_SECONDS = 99_999_999_999

_EPOCH_DATE = _dt.date(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(seconds: Column | str) -> Column:
    """Floor of seconds / 86400 as a bigint: the UTC day number counted from 1970-01-01."""
    s = _col(seconds).cast("long")
    truncated = F.call_function("div", s, F.lit(SECONDS_PER_DAY))
    borrow = F.when((s < 0) & (F.pmod(s, F.lit(SECONDS_PER_DAY)) != 0), F.lit(1)).otherwise(F.lit(0))
    return truncated - borrow


def in_timestamp_range(seconds: Column | str) -> Column:
    """True when the epoch seconds fall within years 1 to 9999."""
    s = _col(seconds)
    return s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def plausible_seconds(seconds: Column | str) -> Column:
    """True for values from 0 to 99,999,999,999: epoch seconds rather than milliseconds."""
    s = _col(seconds)
    return s.between(0, MAX_PLAUSIBLE_SECONDS)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """1970-01-01 00:00:00 plus the given seconds, as a zone-less timestamp; NULL out of range."""
    s = _col(seconds).cast("long")
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_add("SECOND", F.when(in_timestamp_range(s), s), epoch)


def epoch_to_date(seconds: Column | str) -> Column:
    """The UTC date of the epoch seconds; NULL when NULL or outside years 1 to 9999."""
    s = _col(seconds).cast("long")
    return F.date_from_unix_date(F.when(in_timestamp_range(s), epoch_day(s)).cast("int"))


def days_since_epoch(day: str | _dt.date) -> int:
    """Day number of a calendar date counted from 1970-01-01."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return (day - _EPOCH_DATE).days


def date_key(
    seconds: Column | str, start: str = CALENDAR_START, days: int = CALENDAR_DAYS
) -> Column:
    """Calendar key of the UTC day of the epoch seconds: ``start`` is key 1.

    NULL when the input is NULL or its day lies outside the ``days`` calendar days. The key is
    the day offset plus one, which is how the calendar table numbers its rows, so resolving a
    time to its calendar key needs no join.
    """
    s = _col(seconds).cast("long")
    key = epoch_day(s) - F.lit(days_since_epoch(start) - 1)
    return F.when(in_timestamp_range(s) & key.between(1, days), key)


def key_to_date(key: Column | str, start: str = CALENDAR_START) -> Column:
    """The calendar date of a calendar key (inverse of :func:`date_key`)."""
    k = _col(key)
    return F.date_from_unix_date((k + F.lit(days_since_epoch(start) - 1)).cast("int"))


def day_of_week(d: Column | str) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(d))


def week_of_year(d: Column | str) -> Column:
    """ISO 8601 week number (paired with the calendar year, so 2010-01-03 is week 53 of 2010)."""
    return F.weekofyear(_col(d))
