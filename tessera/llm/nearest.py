"""Nearest neighbours by block matrix products of 8-bit vectors.

A tile of integer products gives all distances between two blocks of vectors, each
within a known bound of the true one. Only pairs that may still be among the
nearest by that bound are computed again from the original vectors, so the
result is exact although nearly all work is done on small integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import sorted_groups
from tessera.llm.vector_cells import best, block, cells

#: Rounding errors of the bounds themselves, as a share of the vectors' lengths.
SLACK = 1e-5


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and how far each is from its original."""
    scale = np.maximum(np.abs(x).max(1), 1e-300) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(x - small * scale[:, None], axis=1)


def nearest_in_cells(k: int):
    """A task that gives each query's k nearest candidates of each cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "cell"):
            (ids, x), (query_ids, q) = block(table, 0), block(table, 1)
            if not len(ids) or not len(query_ids):
                continue
            small, scale, error = quantise(x)
            size = np.linalg.norm(small * scale[:, None], axis=1)
            exact_type = np.float32 if x.shape[1] * 127 ** 2 < 2 ** 24 else np.float64  # holds sums of products exactly
            small = small.astype(exact_type)
            out = []
            for at in range(0, len(q), 256):
                part, part_ids = q[at:at + 256], query_ids[at:at + 256]
                own, own_scale, own_error = quantise(part)
                own_size = np.linalg.norm(own * own_scale[:, None], axis=1)
                products = (own.astype(exact_type) @ small.T).astype(np.float64) * own_scale[:, None] * scale
                distance = np.sqrt(np.maximum(0, own_size[:, None] ** 2 + size ** 2 - 2 * products))
                bound = own_error[:, None] + error + SLACK * (own_size[:, None] + size)
                same = part_ids[:, None] == ids
                most = np.where(same, np.inf, distance + bound)
                worst = np.partition(most, k - 1, axis=1)[:, k - 1:k] if k <= len(ids) else np.inf
                rows, columns = np.nonzero((distance - bound <= worst) & ~same)
                exact = np.sqrt(((part[rows] - x[columns]) ** 2).sum(1))
                order = np.lexsort((ids[columns], exact, rows))
                rows, columns, exact = rows[order], columns[order], exact[order]
                first = np.searchsorted(rows, np.arange(len(part)))
                near = np.arange(len(rows)) - first[rows] < k
                out.append((part_ids[rows[near]], ids[columns[near]], exact[near]))
            yield pa.record_batch([np.concatenate(c) for c in zip(*out)], ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The k nearest vectors by Euclidean distance for each vector whose id is divisible by ``every``.

    ``vectors`` has vec_id (long) and embedding (array of float or double). Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id, and a query gets all
    candidates if there are fewer than k. Vectors that are null, all zeros or hold null or
    non-finite components take no part. Rows with the query's own id are not its candidates.
    Repeated rows count once; rows that share an id but not the vector are different rows. An
    empty table gives no rows.
    """
    usable = F.exists("vector", lambda x: x != 0)
    pairs = cells(vectors, usable, F.col("vec_id") % every == 0)
    return best(pairs.mapInArrow(nearest_in_cells(k), "query_id long, vec_id long, score double"), k, descending=False)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
