"""Number parsing and rounding that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A cast alone would also take suffixes such as "72F" and hexadecimal numbers.
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; missing is always NULL, never NaN or 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_number(c: Column | str) -> Column:
    """Text read as a finite decimal number, else NULL ('M', 'T', blank, 'NaN', '72F', '0x1p3')."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    v = F.when(t.rlike(DECIMAL), t.try_cast("double"))
    return F.when(F.abs(v) < float("inf"), v)


def parse_whole_number(c: Column | str) -> Column:
    """Text read as a whole number ('7', ' 24 ', '+3'); '24.5' or blank give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, digits)
