"""UTC calendar helpers that do not depend on the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; these work on epoch
microseconds instead, so a day or an hour is always the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_US = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_US["day"])).cast("int"))


def utc_trunc(ts: Column | str, unit: str) -> Column:
    """A timestamp truncated to the start of its UTC ``minute``, ``hour`` or ``day``."""
    step = _US[unit]
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)) * F.lit(step))
