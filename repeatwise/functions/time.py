"""Time helpers over zone-less (timestamp_ntz) columns.

All arithmetic goes through microseconds since the epoch, computed with
``timestamp_diff`` so that the session time zone never changes a result.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A timestamp_ntz literal from a datetime or ISO text."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


_UTC_NAMES = {"UTC", "GMT", "Z", "UCT", "Zulu", "Etc/UTC", "Etc/GMT", "Etc/UCT", "Etc/Zulu", "Etc/Universal", "Universal"}
_OFFSET = re.compile(r"(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?")


def _fixed_session_offset_micros() -> int | None:
    """The session time zone's offset when it never changes (UTC or a fixed offset), else None."""
    spark = SparkSession.getActiveSession()
    tz = spark.conf.get("spark.sql.session.timeZone", None) if spark is not None else None
    if tz is None:
        return None
    if tz in _UTC_NAMES:
        return 0
    m = _OFFSET.fullmatch(tz)
    if not m:
        return None
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3) or 0) * 60) * MICROS_PER_SECOND


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp_ntz column.

    Under a session zone with a fixed offset (such as UTC) this is a cast and
    ``unix_micros``. Under a zone with daylight-saving changes the value is
    built from the calendar date and the time of day, which are read from a
    zone-less value without any zone, so the result never shifts.
    """
    c = _col(c)
    offset = _fixed_session_offset_micros()
    if offset is not None:
        return F.unix_micros(c.cast("timestamp")) + F.lit(offset)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), c)
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(c).cast("bigint") * F.lit(3600 * MICROS_PER_SECOND)
        + F.minute(c).cast("bigint") * F.lit(60 * MICROS_PER_SECOND)
        + (seconds * F.lit(MICROS_PER_SECOND)).cast("bigint")
    )


def from_epoch_micros(c) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", _col(c), epoch())


def plus_seconds(c, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(int(seconds)), _col(c))


def plus_days(c, days: int) -> Column:
    return F.timestamp_add("DAY", F.lit(int(days)), _col(c))


def floor_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (29 days 23 hours is 29)."""
    diff = epoch_micros(end) - epoch_micros(start)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")


def fractional_days_between(start, end) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_DAY))


def chunk_of(c, width_micros: int) -> Column:
    """Index of the fixed-width time chunk a timestamp falls in."""
    return F.floor(epoch_micros(c) / F.lit(width_micros)).cast("bigint")


def iso_text(c) -> Column:
    """ISO-8601 text without zone: 'YYYY-MM-DDTHH:MM:SS', plus '.ffffff' when there is a fraction."""
    c = _col(c)
    frac = F.pmod(epoch_micros(c), F.lit(MICROS_PER_SECOND))
    return F.concat(
        # Text of a zone-less time keeps hours that the session's zone skips.
        F.replace(F.split_part(c.cast("string"), F.lit("."), F.lit(1)), F.lit(" "), F.lit("T")),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )


def parse_width(width) -> int:
    """Microseconds in a width given as timedelta, seconds, or text like '1 day' / '6 hours'."""
    if isinstance(width, timedelta):
        return int(width.total_seconds() * MICROS_PER_SECOND)
    if isinstance(width, (int, float)):
        return int(width * MICROS_PER_SECOND)
    amount, unit = str(width).split()
    unit = unit.rstrip("s")
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(float(amount) * seconds * MICROS_PER_SECOND)
