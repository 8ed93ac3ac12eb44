"""Join days with the periods they fall into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_force(days: DataFrame, periods: DataFrame, keys: Sequence[str], day: str, start: str, end: str, bucket_days: int = 64) -> DataFrame:
    """Each row of ``days`` with every row of ``periods`` that has equal ``keys`` and holds its ``day``.

    ``start`` and ``end`` belong to a period; null leaves it open on that side, and a period that ends before it
    starts holds no day. Both sides meet in buckets of ``bucket_days``, so a day is compared only with periods
    of about its time. A period is entered once for each of its buckets between the first and the last day there is.
    """
    first, last = days.agg(F.min(day), F.max(day)).first()

    def bucket(c: Column) -> Column:
        return F.floor(F.unix_date(c) / bucket_days)

    begin = F.greatest(F.coalesce(start, F.lit(first)), F.lit(first).cast("date"))
    finish = F.least(F.coalesce(end, F.lit(last)), F.lit(last).cast("date"))
    entered = (periods.withColumns({"__from": begin, "__to": finish}).where("__from <= __to")
               .withColumn("__bucket", F.explode(F.sequence(bucket(F.col("__from")), bucket(F.col("__to"))))))
    return (days.withColumn("__bucket", bucket(F.col(day))).join(entered, [*keys, "__bucket"])
            .where(F.col(day).between(F.col("__from"), F.col("__to"))).drop("__bucket", "__from", "__to"))
