"""Text cleaning column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values that stand for "unknown" in the raw visit log.
DATE_SENTINELS = ("0000-00-00", "9999-99-99")
TEXT_SENTINELS = ("N/A",)


def blank_to_null(c: Column) -> Column:
    """NULL for empty or all-blank text; other text kept exactly."""
    return F.when(F.trim(c) != "", c)


def sentinel_to_null(c: Column, sentinels: Iterable[str] = DATE_SENTINELS + TEXT_SENTINELS) -> Column:
    """NULL for blank text or any of ``sentinels`` (compared after trimming)."""
    vals = list(sentinels)
    return F.when((F.trim(c) != "") & ~F.trim(c).isin(vals), c)


def text_to_bool(c: Column, true_token: str) -> Column:
    """True when trimmed lower-case text equals ``true_token``, else false;
    NULL stays NULL."""
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.lower(F.trim(c)) == true_token)


def clamp_min(c: Column, minimum: int = 0) -> Column:
    """Raise values below ``minimum`` to it; NULL stays NULL."""
    return F.when(c < minimum, F.lit(minimum).cast("int")).otherwise(c)


def to_int(c: Column) -> Column:
    """Integer from text, NULL when it does not parse."""
    return F.trim(c).try_cast("int")


def to_decimal(c: Column, precision: int = 19, scale: int = 4) -> Column:
    """Decimal from text, NULL when it does not parse."""
    return F.trim(c).try_cast(f"decimal({precision},{scale})")


def hh_mm_ss(c: Column) -> Column:
    """``H:mm`` text to ``HH:mm:00``; other text is NULL."""
    t = F.trim(c)
    pattern = r"^(\d{1,2}):(\d{2})\z"
    hour = F.regexp_extract(t, pattern, 1).cast("int")
    minute = F.regexp_extract(t, pattern, 2).cast("int")
    ok = t.rlike(pattern) & (hour < 24) & (minute < 60)
    return F.when(ok, F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"),
                               F.lpad(minute.cast("string"), 2, "0"), F.lit(":00")))


def split_part(c: Column, sep_regex: str, index: int) -> Column:
    """The ``index``-th (0-based) part of ``c`` split on a regex; NULL when
    out of range."""
    return F.get(F.split(c, sep_regex), index)


def starts_with_ci(c: Column, prefix: str) -> Column:
    """Case-insensitive prefix test; other characters must match exactly."""
    return F.lower(F.substring(c, 1, len(prefix))) == prefix.lower()
