"""HHMM clock integers (0830 = 08:30) and time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def hhmm_to_minutes(hhmm) -> Column:
    """Minutes since midnight of an HHMM integer: (HHMM div 100) * 60 + HHMM mod 100."""
    h = _c(hhmm)
    return (h.cast("int") / 100).cast("int") * 60 + h % 100


def hhmm_text(hhmm) -> Column:
    """'HH:MM' text of an HHMM integer (null read as 0000)."""
    h = F.coalesce(_c(hhmm), F.lit(0))
    return F.concat(
        F.lpad((h / 100).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((h % 100).cast("string"), 2, "0"),
    )


def at_clock(day, hour: int, minute: int = 0) -> Column:
    """Timestamp of the given UTC clock time on a date column."""
    return F.to_timestamp(_c(day)) + F.make_dt_interval(F.lit(0), F.lit(hour), F.lit(minute), F.lit(0))


def plus_seconds(ts, seconds) -> Column:
    """Timestamp plus a (fractional) number of seconds, microsecond precision."""
    return F.timestamp_micros(F.unix_micros(_c(ts)) + (_c(seconds).cast("double") * 1_000_000).cast("long"))


def utc(moment: dt.datetime) -> dt.datetime:
    """``moment`` with its time zone, UTC if it has none, so that it means the same wherever the program runs."""
    return moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment.astimezone(dt.timezone.utc)
