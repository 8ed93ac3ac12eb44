"""Get-or-create of dimension members for batches of requests.

A request carries a natural key. It resolves to the lowest id of an existing
member with an equal key (NULL equal to NULL); keys that no member has become
new members with ids continuing after the current maximum, numbered in order
of their earliest request, and attributes taken from that request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import consecutive_ids


def get_or_create(members: DataFrame, requests: DataFrame, keys: Sequence[str], id_col: str,
                  order_col: str, attrs: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Resolve ``requests`` against ``members``.

    Returns ``(resolved, new_members)``: ``resolved`` is ``requests`` with
    ``id_col`` added; ``new_members`` has ``keys``, ``attrs`` and ``id_col``
    for the keys that were not yet known. Requests whose keys should not be
    resolved (for example a NULL name) must be filtered out by the caller.
    """
    lookup = members.groupBy(*keys).agg(F.min(id_col).alias(id_col))
    renamed = lookup.select(*[F.col(k).alias(f"__m_{k}") for k in keys], F.col(id_col).alias("__m_id"))
    cond = None
    for k in keys:
        c = requests[k].eqNullSafe(renamed[f"__m_{k}"])
        cond = c if cond is None else cond & c
    known = requests.join(renamed, cond, "left")
    unseen = (known.filter(F.col("__m_id").isNull())
              .groupBy(*keys)
              .agg(F.min(F.struct(F.col(order_col).alias("__first"), *[F.col(a) for a in attrs])).alias("__r"))
              .select(*keys, F.col("__r.__first").alias("__first"), *[F.col(f"__r.{a}").alias(a) for a in attrs]))
    start = members.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    new_members = consecutive_ids(unseen, [F.col("__first")], id_col, start=start).drop("__first")

    all_ids = lookup.unionByName(new_members.select(*keys, id_col))
    all_renamed = all_ids.select(*[F.col(k).alias(f"__m_{k}") for k in keys], F.col(id_col).alias("__m_id"))
    cond = None
    for k in keys:
        c = requests[k].eqNullSafe(all_renamed[f"__m_{k}"])
        cond = c if cond is None else cond & c
    resolved = (requests.join(all_renamed, cond, "left")
                .withColumnRenamed("__m_id", id_col)
                .drop(*[f"__m_{k}" for k in keys]))
    return resolved, new_members
