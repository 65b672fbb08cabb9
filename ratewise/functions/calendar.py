"""Calendar helpers on epoch-second columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Largest epoch second that is still in year 9999 (9999-12-31T23:59:59 UTC).
MAX_EPOCH_SECOND = 253402300799


def _days(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def year_month(ts: Column | str, tz: str = "UTC") -> Column:
    """``year * 100 + month`` of epoch seconds read in ``tz``.

    Seconds past the end of year 9999 (millisecond values, for instance) give null.
    The UTC path is pure arithmetic; another zone shifts by its offset first.
    Neither depends on the session time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        local_seconds = ts
    else:
        local_seconds = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(ts), tz))
    day = _days(local_seconds)
    return F.when(ts <= F.lit(MAX_EPOCH_SECOND),
                  (F.year(day) * 100 + F.month(day)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _days(F.unix_seconds(ts))
