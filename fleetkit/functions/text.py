"""Text normalisation helpers shared by ingest and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def trimmed(col) -> Column:
    """Text without outer white space (blanks, tabs and line breaks)."""
    return F.trim(_c(col), F.lit(" \t\n\r\v\f"))


def norm_code(col) -> Column:
    """Enum-like codes: outer white space removed, upper case."""
    return F.upper(trimmed(col))


def norm_key(col) -> Column:
    """Grouping keys typed by hand: trimmed, inner white space runs collapsed, upper case."""
    return F.upper(F.regexp_replace(trimmed(col), r"\s+", " "))


def plain_number(col) -> Column:
    """A number as plain decimal text without exponent or trailing zeros (12.5, 7)."""
    s = _c(col).try_cast("decimal(38,18)").cast("string")
    return F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")


def priority_label(col) -> Column:
    """1 → URGENT, 2 → HIGH, anything else (null included) → NORMAL."""
    c = _c(col)
    return F.when(c == 1, "URGENT").when(c == 2, "HIGH").otherwise("NORMAL")
