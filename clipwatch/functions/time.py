"""Wall-clock time arithmetic on ``TIMESTAMP_NTZ`` columns.

Clip and shift times are local wall-clock readings.  They are kept as ``TIMESTAMP_NTZ`` and all
bucket arithmetic runs on whole seconds since 1970-01-01 00:00:00 *wall clock*, so no result ever
depends on the session time zone or on daylight-saving transitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, 0, 0, 0)

# A trailing UTC offset such as "-05:00", "+01:00" or "Z" on an ISO timestamp text.
UTC_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal that no session time zone can shift.

    A Python ``datetime`` literal becomes a zone-aware ``TIMESTAMP`` first, and casting that to
    ``TIMESTAMP_NTZ`` would go through the session zone; text casts straight to wall clock.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(text).cast("timestamp_ntz")


def epoch_ntz() -> Column:
    return ntz_literal(EPOCH)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from the wall-clock epoch, sub-second part dropped (null stays null).

    ``unix_timestamp`` on a ``TIMESTAMP_NTZ`` reads the value as wall clock and never consults the
    session time zone; it is a single cheap expression, which matters because the optimizer may
    copy it into pushed-down filters.
    """
    return F.unix_timestamp(_col(ts).cast("timestamp_ntz"))


def from_epoch_seconds(secs: str | Column) -> Column:
    """Inverse of :func:`epoch_seconds`: a ``TIMESTAMP_NTZ`` that many seconds after the epoch."""
    return F.timestamp_add("SECOND", _col(secs), epoch_ntz())


def seconds_up(ts: str | Column) -> Column:
    """Like :func:`epoch_seconds`, but a part of a second counts as a whole one."""
    whole = epoch_seconds(ts)
    return F.when(from_epoch_seconds(whole) < _col(ts), whole + 1).otherwise(whole)


def floor_seconds(secs: str | Column, width: int, origin: int = 0) -> Column:
    """Start of the ``width``-second bucket (anchored at ``origin``) holding ``secs``."""
    s = _col(secs)
    return s - F.pmod(s - F.lit(origin), F.lit(width))


def ceil_seconds(secs: str | Column, width: int, origin: int = 0) -> Column:
    """End of the bucket holding ``secs``; a value on a boundary stays where it is."""
    s = _col(secs)
    floored = floor_seconds(s, width, origin)
    return F.when(s == floored, s).otherwise(floored + F.lit(width))


def parse_offset_timestamp(text: str | Column) -> Column:
    """Parse ISO text carrying a UTC offset as wall-clock time, deleting (never applying) the offset.

    The cast passes over every offset that it knows; only text that it rejects is searched for one.
    """
    trimmed = F.trim(_col(text))
    stripped = F.regexp_replace(trimmed, UTC_OFFSET_PATTERN, "")
    return F.coalesce(trimmed.try_cast("timestamp_ntz"), stripped.try_cast("timestamp_ntz"))


def combine_date_time(date: str | Column, time_text: str | Column) -> Column:
    """Timestamp from a date and a time cell whose last eight characters are ``HH:MM:SS``.

    Timekeeping systems export times of day on a dummy date (``1899-12-31 06:30:00``); only the
    trailing clock reading is meaningful.  Null when either part is null or unparsable.
    """
    clock = F.substring(F.trim(_col(time_text)), -8, 8)
    return F.concat(_col(date).cast("string"), F.lit(" "), clock).try_cast("timestamp_ntz")


def parse_us_date(text: str | Column) -> Column:
    """Parse month/day/year text, with or without zero padding; anything else gives null."""
    return F.try_to_date(F.trim(_col(text)), "M/d/yyyy")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (sub-seconds of both dropped first)."""
    return epoch_seconds(later) - epoch_seconds(earlier)
