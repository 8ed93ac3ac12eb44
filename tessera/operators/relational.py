"""Grouping, ranking and tie handling operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import write_and_read

#: Repeated keys that every task can hold at once.
MOST_REPEATED = 4_000_000
#: Rows for each task where nearly every row has a key of its own.
SPREAD_ROWS = 500_000


def spread(df: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """The rows of ``df`` dealt out by ``keys``, about SPREAD_ROWS to a task, for an aggregate over keys that seldom repeat.

    Such keys are small when compressed, so that partitions sized by bytes get very many of them, and a task's
    memory would grow with the table. ``rows`` is a known bound of the number of rows, else they are counted.
    """
    parts = -(-(df.count() if rows is None else rows) // SPREAD_ROWS)
    return df.repartition(parts, *keys) if parts > 1 else df


def extreme_with_ties(df: DataFrame, measure: str, largest: bool = True) -> DataFrame:
    """All rows whose ``measure`` equals its maximum (or minimum).

    The extreme is a scalar subquery, evaluated once and inlined, so the
    rows are filtered in place without a join or a shuffle.
    """
    agg = F.max(measure) if largest else F.min(measure)
    extreme = df.select(agg.alias("__x")).scalar()
    return df.filter(F.col(measure) == extreme)


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order_by``; the order must include a unique
    tie-break so the result is deterministic."""
    return df.orderBy(*order_by).limit(k)


def nth_row(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """The row at 1-based rank ``n`` in ``order_by``, or no row."""
    return df.orderBy(*order_by).offset(n - 1).limit(1)


def ranked(df: DataFrame, k: int, order_by: Sequence[Column], position_col: str = "position") -> DataFrame:
    """The first ``k`` rows with their 1-based position. ``k`` bounds the rows
    the numbering window sees."""
    from pyspark.sql import Window
    top = top_k(df, k, order_by)
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``keys`` no other row has, and all others. NULLs compare equal.

    Only the keys are shuffled. Those that repeat are written once and sent to every task; if there are
    more than MOST_REPEATED of them, all rows are returned among the others.
    """
    repeated = write_and_read(duplicate_values(spread(df.select(*keys), keys), keys).select(*[F.col(k).alias(f"__r_{k}") for k in keys]),
                              run_dir(df.sparkSession, "repeated"))
    if repeated.count() > MOST_REPEATED:
        return df.where(F.lit(False)), df
    same = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return df.join(F.broadcast(repeated), same, "left_anti"), df.join(F.broadcast(repeated), same, "left_semi")


def drop_replays(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Remove replayed rows, which arrive as identical copies. ``distinct``
    is a hash aggregate that combines map-side, so even a row replayed a
    great many times collapses within each task before any shuffle, where a
    window over the key would send every copy to one task.

    For wide rows that are seldom replayed, name their ``keys``: rows that share
    them with no other row have no copy, and stay where they are."""
    if not keys:
        return df.distinct()
    once, repeated = split_repeated(df, keys)
    return once.unionByName(repeated.distinct())


def duplicate_values(df: DataFrame, keys: Sequence[str], count_col: str = "occurrences") -> DataFrame:
    """Key values that occur in more than one row, with their frequency.
    NULLs compare equal, as grouping does."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def distinct_count_per_group(df: DataFrame, group: Sequence[str], value: Column | str,
                             out_col: str) -> DataFrame:
    """Exact distinct count per group in two aggregation steps: first
    (group, value) pairs, then a count per group. Each step combines
    map-side, so one huge group never lands whole in one task."""
    v = F.col(value) if isinstance(value, str) else value
    pairs = df.groupBy(*group, v.alias("__v")).agg(F.lit(1).alias("__one"))
    return pairs.groupBy(*group).agg(F.count(F.lit(1)).alias(out_col))


def lowest_row_attrs(df: DataFrame, key: Sequence[str], order_col: str, attrs: Sequence[str]) -> DataFrame:
    """For each ``key``, the ``attrs`` of its row with the lowest
    ``order_col`` (an aggregate over a struct, so no sort per group)."""
    picked = df.groupBy(*key).agg(F.min(F.struct(F.col(order_col), *[F.col(a) for a in attrs])).alias("__m"))
    return picked.select(*key, *[F.col(f"__m.{a}").alias(a) for a in attrs])
