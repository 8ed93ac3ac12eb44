"""Exact top-k search for the largest inner products, with two cover trees.

Queries and candidates of a block are both put in a cover tree: every node holds
points within its radius around one of them. Its children are centred on points
far from each other, until they halve that radius or there are enough of them, and
each point goes to the nearest. A pair of nodes is dropped when no product between them can reach the worst k-th
score of the queries in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import sorted_groups
from tessera.llm.vector_cells import best, block, cells

#: Points up to which a node is split only where they form clusters, its most children, and the most levels of a tree.
LEAF, FAN, LEVELS = 256, 16, 64


@dataclass
class Node:
    centre: np.ndarray
    length: float
    radius: float
    points: np.ndarray
    children: list["Node"] = field(default_factory=list)


def cover_tree(x: np.ndarray, points: np.ndarray, levels: int = LEVELS) -> Node:
    """A tree over rows ``points`` of x, the first of which is its centre."""
    rows = x[points]
    apart = ((rows - rows[0]) ** 2).sum(1)
    node = Node(rows[0], float(np.linalg.norm(rows[0])), float(np.sqrt(apart.max())), points)
    if len(points) < 8 or not node.radius or not levels:
        return node
    group = np.zeros(len(points), int)
    centres = [0]
    while len(centres) < FAN and apart.max() > (node.radius / 2) ** 2:
        centres.append(int(apart.argmax()))
        to_new = ((rows - rows[centres[-1]]) ** 2).sum(1)
        nearer = to_new < apart
        group[nearer], apart[nearer] = len(centres) - 1, to_new[nearer]
    clustered = apart.max() <= (node.radius / 2) ** 2 and len(centres) <= len(points) // 4
    if len(points) <= LEAF and not clustered:
        return node
    for k, centre in enumerate(centres):
        others = np.flatnonzero(group == k)
        node.children.append(cover_tree(x, points[np.append(centre, others[others != centre])], levels - 1))
    return node


class Search:
    """The k best candidates of each query so far, smaller rows first among equal scores."""

    def __init__(self, q: np.ndarray, x: np.ndarray, own: np.ndarray, k: int):
        self.q, self.x, self.own, self.k = q, x, own, k
        self.score = np.full((len(q), k), -np.inf)
        self.row = np.full((len(q), k), len(x))
        #: Products computed, to tell how much was pruned.
        self.products = 0

    def bound(self, a: Node, b: Node) -> float:
        """No product of points of a and b is larger."""
        return float(a.centre @ b.centre) + a.radius * b.length + b.radius * a.length + a.radius * b.radius

    def pair(self, a: Node, b: Node) -> None:
        if self.bound(a, b) * (1 + 1e-12) + 1e-6 < self.score[a.points, -1].min():
            return
        if a.children and (a.radius >= b.radius or not b.children):
            for child in a.children:
                self.pair(child, b)
        elif b.children:
            for child in sorted(b.children, key=lambda c: -self.bound(a, c)):
                self.pair(a, child)
        else:
            self.compare(a.points, np.sort(b.points))

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        for at in range(0, len(queries), 256):
            mine = queries[at:at + 256]
            scores = self.q[mine] @ self.x[rows].T
            self.products += scores.size
            scores[self.own[rows] == self.own[len(self.x) + mine][:, None]] = -np.inf
            better = scores.max(1) >= self.score[mine, -1]
            mine, scores = mine[better], scores[better]
            if not len(mine):
                continue
            score = np.concatenate([self.score[mine], scores], 1)
            row = np.concatenate([self.row[mine], np.broadcast_to(rows, scores.shape)], 1)
            least = -np.partition(-score, self.k - 1, axis=1)[:, self.k - 1]
            for i, q in enumerate(mine):
                some = np.flatnonzero(score[i] >= least[i])
                top = some[np.lexsort((row[i, some], -score[i, some]))[:self.k]]
                self.score[q], self.row[q] = score[i, top], row[i, top]


def largest_in_cells(k: int):
    """A task that gives each query's k largest products of each cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "cell"):
            (ids, x), (query_ids, q) = block(table, 0), block(table, 1)
            if not len(ids) or not len(query_ids):
                continue
            search = Search(q, x, np.concatenate([ids, query_ids]), k)
            search.pair(cover_tree(q, np.arange(len(q))), cover_tree(x, np.arange(len(x))))
            query, place = np.nonzero(search.score > -np.inf)
            yield pa.record_batch([query_ids[query], ids[search.row[query, place]], search.score[query, place].astype(np.int64)],
                                  ["query_id", "vec_id", "score"])
    return run


def largest_products(vectors: DataFrame, every: int = 50, k: int = 5, steps: int = 256) -> DataFrame:
    """The k largest inner products for each vector whose id is divisible by ``every``.

    Each component x counts as floor(``steps`` * x), so scores are whole numbers (exact below 2**53).
    ``vectors`` has vec_id (long) and embedding. Returns query_id, rank (from 1), vec_id and score; ties
    go to the smaller vec_id. Vectors that are null, empty or hold null or non-finite components take no
    part. Rows with the query's own id are not its candidates. Repeated rows count once; rows that share
    an id but not the vector are different rows. An empty table gives no rows.
    """
    pairs = cells(vectors, F.lit(True), F.col("vec_id") % every == 0)
    pairs = pairs.withColumn("vector", F.transform("vector", lambda x: F.floor(x * steps).cast("double")))
    return best(pairs.mapInArrow(largest_in_cells(k), "query_id long, vec_id long, score long"), k, descending=True)


def largest_embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding."""
    return largest_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
