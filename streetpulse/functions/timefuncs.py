"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def floor_div(a: Column, b: int) -> Column:
    """Integer floor division, also right for negative values."""
    return (a - F.pmod(a, F.lit(b))).cast("long") / F.lit(b)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, fractions dropped (floored)."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS))) / F.lit(MICROS)).cast("long")


def floor_time(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of `seconds` since the epoch, UTC."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def snap_to_minute(ts: Column) -> Column:
    """Drop fractions of a second, then round half up to the minute."""
    s = epoch_seconds(ts) + F.lit(30)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(60)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    s = epoch_seconds(ts)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(86400))) / F.lit(86400)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def add_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + (seconds * F.lit(MICROS)).cast("long"))
