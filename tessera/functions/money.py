"""Money arithmetic and formatting.

Rounding is half up on decimals (Spark's ``round``). Averages and ratios are
computed as decimal quotients so that the rounding is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money(c: Column, precision: int = 19, scale: int = 4) -> Column:
    return c.cast(f"decimal({precision},{scale})")


def decimal_avg(total: Column, count: Column, places: int, precision: int = 38) -> Column:
    """``total / count`` rounded half up to ``places``; NULL when count is 0."""
    # decimal(24,4) / decimal(18,0) keeps 18 places in the quotient, so the
    # half-up rounding below is not preceded by a coarser one.
    q = F.try_divide(total.cast("decimal(24,4)"), count.cast("decimal(18,0)"))
    return F.round(q, places).cast(f"decimal({precision},{places})")


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half up; NULL when whole is 0."""
    q = F.try_divide((part * 100).cast("decimal(20,0)"), whole.cast("decimal(18,0)"))
    return F.round(q, places).cast(f"decimal(10,{places})")


def format_dollars(amount: Column) -> Column:
    """``-$1,234.50`` style text: sign first, then ``$``, thousands separators
    and always two decimals. Rounds half up before formatting."""
    r = F.round(amount.cast("decimal(38,2)"), 2)
    body = F.format_number(F.abs(r), 2)
    return F.when(r.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(r < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), body))
