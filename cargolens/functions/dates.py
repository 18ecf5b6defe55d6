"""Date parsing and calendar features as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.functions.missing import strip

# Month/day/two-digit year, zero padding optional.
MDY = "M/d/yy"
# Ways of writing a date that are told apart when none is given; zero padding is optional in all.
NOTATIONS = {"m/d/y": "M/d/yy", "d/m/y": "d/M/yy", "y-m-d": "yyyy-M-d"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fix_two_digit_century(d: Column) -> Column:
    """Two-digit years 69-99 mean 19xx and 00-68 mean 20xx.

    Spark reads every two-digit year as 20xx, so years 2069-2099 move back a century.
    """
    return F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)


def parse_date(c, fmt: str = MDY) -> Column:
    """Parse trimmed text with ``fmt``; text that does not parse, or an impossible day, is null."""
    d = F.try_to_date(strip(_col(c)), fmt)
    if "yy" in fmt and "yyyy" not in fmt:
        d = fix_two_digit_century(d)
    return d


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))


def repaired_pair(start: Column, end: Column) -> tuple[Column, Column, Column]:
    """Swap a pair entered the wrong way round (end before start); pairs with a null stay."""
    swap = start.isNotNull() & end.isNotNull() & (end < start)
    return (F.when(swap, end).otherwise(start), F.when(swap, start).otherwise(end),
            F.coalesce(swap, F.lit(False)))


def duration_days(start: Column, end: Column) -> Column:
    """Signed whole days from start to end; null when either is null."""
    return F.datediff(end, start)


def duration_days_inclusive(days: Column) -> Column:
    """days + 1, at least 1; null stays null."""
    d = days + F.lit(1)
    return F.when(d <= 1, F.lit(1)).otherwise(d)


def calendar_parts(d: Column, sentinels: bool = True) -> tuple[Column, Column, Column]:
    """Month, year and weekday (Monday 0 .. Sunday 6); 0, 0, -1 for a null date if sentinels."""
    month, year, weekday = F.month(d), F.year(d), F.weekday(d)
    if sentinels:
        return (F.coalesce(month, F.lit(0)), F.coalesce(year, F.lit(0)),
                F.coalesce(weekday, F.lit(-1)))
    return month, year, weekday


def cyclical(x: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*x/period``."""
    angle = x.cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)
