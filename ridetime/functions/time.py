"""Instants, intervals and wall clocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetime.config import LOCAL_TZ


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """ISO-8601 text to a timestamp; an offset is honoured, text without one is
    read on the session clock (UTC in every job). Text that is unparseable or
    lacks a full date gives null: a bare time would mean another day tomorrow."""
    return F.when(_col(text).rlike(r"^\s*\d{4,}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(_col(text)))


def shift_minutes(ts, minutes: int) -> Column:
    """``ts`` moved by a whole number of minutes (negative moves back)."""
    return _col(ts) + F.make_dt_interval(mins=F.lit(minutes))


def gap_seconds(start, end) -> Column:
    """Difference of whole epoch seconds, ``end - start``."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def ride_minutes(start, end) -> Column:
    """Whole-second gap divided by 60, rounded half up to one decimal.

    Computed in decimal so that the rounding is exact, then returned as double.
    """
    secs = gap_seconds(start, end).cast("decimal(20,0)")
    return F.round(secs / F.lit(60), 1).cast("double")


def local_time(ts, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time of instant ``ts`` in zone ``tz``, as timestamp_ntz.

    ``convert_timezone`` reads the instant on the session clock and converts
    it, so the result does not depend on the session time zone.
    """
    return F.convert_timezone(None, F.lit(tz), _col(ts))


def day_type(local) -> Column:
    """'weekend' on Saturday and Sunday of a wall-clock time, else 'weekday'."""
    return F.when(F.dayofweek(_col(local)).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
