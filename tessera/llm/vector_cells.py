"""Pair up blocks of query and candidate vectors, so that a task holds one block of each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors of a candidate block and of a query block, on average.
CANDIDATES, QUERIES = 8192, 4096


def cells(vectors: DataFrame, usable: Column, asks: Column) -> DataFrame:
    """Rows (cell, side, vec_id, vector), sorted by cell: side 0 are candidates, side 1 queries.

    ``vectors`` has vec_id and embedding; rows that are not ``usable``, null or hold a
    null or non-finite component are left out, and vectors only meet others of their
    length. Every query meets every candidate in exactly one cell. Queries are repeated
    for each candidate block and the other way round, never paired row by row. Repeated
    rows share their cells and follow each other there.
    """
    vector = F.col("embedding").cast("array<double>")
    whole = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & whole).where(usable).withColumn("asks", asks)
    counts = vectors.agg(F.count("*"), F.count_if("asks")).first()
    wide, high = (max(1, -(-n // size)) for n, size in zip(counts, (CANDIDATES, QUERIES)))
    spread = F.xxhash64("vec_id", "vector")
    sides = [vectors.withColumn("x", F.pmod(spread, F.lit(wide))).withColumn("y", F.explode(F.sequence(F.lit(0), F.lit(high - 1)))),
             vectors.where("asks").withColumn("y", F.pmod(spread, F.lit(high))).withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(wide - 1))))]
    rows = [d.select(F.xxhash64(F.size("vector"), F.col("x").cast("long"), F.col("y").cast("long")).alias("cell"),
                     F.lit(side).alias("side"), "vec_id", "vector") for side, d in enumerate(sides)]
    return rows[0].union(rows[1]).repartition("cell").sortWithinPartitions("cell", "side", "vec_id", "vector")


def block(table: pa.Table, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of one side of a cell, with repeated rows once."""
    mine = table.filter(pa.compute.equal(table.column("side"), side)).combine_chunks()
    ids = mine.column("vec_id").to_numpy()
    if not len(ids):
        return ids, np.zeros((0, 1))
    x = mine.column("vector").chunk(0).flatten().to_numpy().reshape(len(ids), -1)
    again = np.flatnonzero(ids[1:] == ids[:-1]) + 1
    again = again[(x[again] == x[again - 1]).all(1)]
    return (np.delete(ids, again), np.delete(x, again, 0)) if len(again) else (ids, x)


def best(found: DataFrame, k: int, descending: bool) -> DataFrame:
    """The k best rows of each query, of (query_id, vec_id, score), ranked from 1; ties go to the smaller vec_id."""
    from tessera.llm.arrow_text import sorted_groups
    import heapq

    def merge(batches):
        sign = -1 if descending else 1
        for table in sorted_groups(batches, "query_id"):
            rows = zip((sign * table.column("score").to_numpy()).tolist(), table.column("vec_id").to_pylist())
            top = heapq.nsmallest(k, rows)
            score, ids = zip(*top)
            yield pa.record_batch([pa.array([table.column("query_id")[0].as_py()] * len(top), pa.int64()),
                                   pa.array(range(1, len(top) + 1), pa.int32()), pa.array(ids, pa.int64()),
                                   pa.array([sign * x for x in score], table.schema.field("score").type)],
                                  ["query_id", "rank", "vec_id", "score"])
    score = dict(found.dtypes)["score"]
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        merge, f"query_id long, rank int, vec_id long, score {score}")
