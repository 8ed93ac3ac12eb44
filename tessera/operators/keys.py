"""Surrogate keys and key lookups.

``consecutive_ids`` numbers rows 1..n (plus an offset) in a total order
without pulling all rows into one task: rows are range-partitioned by the order,
stored once with their partition, numbered inside each partition and shifted
by the row counts of the partitions before it. The result depends only on the
order, never on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_dir


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def consecutive_ids(df: DataFrame, order_by: Sequence[Column | str], id_col: str,
                    start: int | Column = 0) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order_by``
    (ascending, NULLs first; pass ``c.isNull()`` before ``c`` for NULLs last).

    The order must be total (no two rows share all order values) for the ids
    to be deterministic. ``start`` may be an int or a one-value Column such
    as a scalar subquery. The rows are written to the session's shared folder.
    """
    keys = [f"__k{i}" for i in range(len(order_by))]
    path = run_dir(df.sparkSession, "ids")
    parts = df.withColumns({k: _as_col(c) for k, c in zip(keys, order_by)}).repartitionByRange(*keys)
    parts.withColumn("__part", F.spark_partition_id()).write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    # One row per partition; the running total is over these alone.
    sizes = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    place = F.row_number().over(Window.partitionBy("__part").orderBy(*keys))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (stored.withColumn("__rn", place).join(offsets, "__part")
            .withColumn(id_col, (start_col + F.col("__offset") + F.col("__rn")).cast("bigint"))
            .drop("__part", "__rn", "__offset", *keys))


def first_match_ids(dim: DataFrame, dim_keys: Sequence[str], id_col: str) -> DataFrame:
    """For each natural key in ``dim``, the lowest id: the lookup table that
    never fans out a join."""
    return dim.groupBy(*dim_keys).agg(F.min(id_col).alias(id_col))


def lookup_first_match(facts: DataFrame, dim: DataFrame, fact_keys: Sequence[str],
                       dim_keys: Sequence[str], id_col: str, out_col: str,
                       default: int | None = None) -> DataFrame:
    """Attach to each fact row the lowest ``id_col`` of ``dim`` whose keys
    equal the fact's keys; ``default`` when nothing matches.

    A NULL key cannot match, yet hashing would send every such row to one
    shuffle partition (NULL is often the most common key of all). Those rows
    carry a salt taken from a hash of the row, so they spread over all
    partitions; matching rows carry salt 0 on both sides.
    """
    lookup = first_match_ids(dim, dim_keys, id_col).withColumnRenamed(id_col, out_col)
    lookup = lookup.select(*[F.col(dk).alias(f"__lk_{fk}") for fk, dk in zip(fact_keys, dim_keys)],
                           F.col(out_col), F.lit(0).cast("bigint").alias("__lk_salt"))
    any_null = F.lit(False)
    for fk in fact_keys:
        any_null = any_null | F.col(fk).isNull()
    salted = facts.withColumn(
        "__salt", F.when(any_null, F.xxhash64(*[F.col(c) for c in facts.columns])).otherwise(F.lit(0).cast("bigint")))
    cond = [F.col(fk) == F.col(f"__lk_{fk}") for fk in fact_keys] + [F.col("__salt") == F.col("__lk_salt")]
    out = salted.join(lookup, cond, "left").drop(*[f"__lk_{fk}" for fk in fact_keys], "__lk_salt", "__salt")
    if default is not None:
        out = out.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(default).cast("bigint")))
    return out
