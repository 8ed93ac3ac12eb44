"""Date parsing and date-derived columns.

Two-digit years follow the common 00-68 -> 20yy, 69-99 -> 19yy pivot.
All parsing uses ``try_to_date`` so invalid text gives NULL under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIVOT_YEAR = 68  # two-digit years up to this value are 20yy, later ones 19yy


def full_year(yy: Column, pivot: int = PIVOT_YEAR) -> Column:
    """Expand a two-digit year column (int) to four digits."""
    return F.when(yy <= pivot, yy + 2000).otherwise(yy + 1900)


def _ymd_to_date(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_mdy_short(text: Column, pivot: int = PIVOT_YEAR) -> Column:
    """Parse ``M/d/yy`` text; anything else is NULL."""
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{2})\z"
    matched = text.rlike(pattern)
    month = F.regexp_extract(text, pattern, 1).cast("int")
    day = F.regexp_extract(text, pattern, 2).cast("int")
    year = full_year(F.regexp_extract(text, pattern, 3).cast("int"), pivot)
    return F.when(matched, _ymd_to_date(year, month, day))


def parse_iso(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; anything else is NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def parse_visit_date(text: Column, pivot: int = PIVOT_YEAR) -> Column:
    """Accept ``M/d/yy`` or ``yyyy-MM-dd`` (surrounding blanks ignored)."""
    t = F.trim(text)
    return F.coalesce(parse_mdy_short(t, pivot), parse_iso(t))


def parse_ddmmyy(text: Column, pivot: int = PIVOT_YEAR) -> Column:
    """Parse six-digit ``ddMMyy`` text such as ``030624``; else NULL."""
    matched = text.rlike(r"^\d{6}\z")
    day = F.substring(text, 1, 2).cast("int")
    month = F.substring(text, 3, 2).cast("int")
    year = full_year(F.substring(text, 5, 2).cast("int"), pivot)
    return F.when(matched, _ymd_to_date(year, month, day))


def not_after(date: Column, limit: str) -> Column:
    """Move dates later than ``limit`` back one century (birth dates whose
    two-digit year was read into the future)."""
    return F.when(date > F.lit(limit).cast("date"), F.add_months(date, -1200)).otherwise(date)


def date_key(date: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def period_start(date: Column, level: str) -> Column:
    """First day of the day, month, quarter or year containing ``date``."""
    if level == "day":
        return date
    unit = {"month": "month", "quarter": "quarter", "year": "year"}[level]
    return F.trunc(date, unit)
