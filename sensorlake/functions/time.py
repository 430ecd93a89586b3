"""Time buckets computed on epoch microseconds.

Buckets such as the UTC day are plain integer arithmetic on
``unix_micros``, so they are independent of ``spark.sql.session.timeZone``
and stay inside generated code. Local-calendar buckets go through
``from_utc_timestamp`` / ``to_utc_timestamp`` with an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_utc(c: Column | str, unit_micros: int) -> Column:
    """Latest multiple of ``unit_micros`` since the epoch at or before the instant."""
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def utc_day(c: Column | str) -> Column:
    """Midnight UTC starting the day of the instant, typed as a timestamp."""
    return floor_utc(c, MICROS_PER_DAY)


def utc_week(c: Column | str) -> Column:
    """Midnight UTC of the Monday on or before the instant; the epoch was a Thursday."""
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us + F.lit(3 * MICROS_PER_DAY), F.lit(7 * MICROS_PER_DAY)))


def utc_hour(c: Column | str) -> Column:
    """The instant truncated to the whole UTC hour."""
    return floor_utc(c, MICROS_PER_HOUR)


def utc_hour_of_day(c: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    us = F.unix_micros(_col(c))
    return (F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def local_day(c: Column | str, zone: str) -> Column:
    """The instant of local midnight in ``zone`` starting the local day of the instant.

    Days can last 23 or 25 hours across daylight-saving changes.
    """
    wall = F.from_utc_timestamp(_col(c), zone)
    return F.to_utc_timestamp(utc_day(wall), zone)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (diff / F.lit(MICROS_PER_SECOND)).cast("long")
