"""Vector searches against brute force, with ties, copies and odd rows."""

import numpy as np

from tessera.llm.cover_tree import Search, cover_tree, largest_products
from tessera.llm.nearest import nearest_neighbours


def test_searches_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=(300, 8)), np.repeat(rng.normal(size=(1, 8)), 100, 0), rng.normal(0, 0.01, (200, 8))]).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1050, [None] * 8), (1100, [float("nan")] * 8), (1200, []), (1300, [1.0, 2.0])]
    again = rows[:120] * 2 + rows[500:]  # repeated rows count once
    table = spark.createDataFrame(rows + odd + again, "vec_id long, embedding array<double>")
    for found, every, k, score in (
            (nearest_neighbours(table), 100, 10, lambda q: np.sqrt(((x - q) ** 2).sum(1))),
            (largest_products(table), 50, 5, lambda q: -(np.floor(256 * x) @ np.floor(256 * q)))):
        want = []
        for q in range(0, len(x), every):
            values = score(x[q])
            order = [i for i in np.lexsort((np.arange(len(x)), values)) if i != q][:k]
            want += [(q, r + 1, int(i)) for r, i in enumerate(order)]
        assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()) == want


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(none).count() == largest_products(none).count() == 0


def test_trees_prune_clustered_vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 100, (40, 16))
    x = np.floor(centres[rng.integers(0, 40, 6000)] + rng.normal(0, 3, (6000, 16)))
    q = x[::10]
    search = Search(q, x, np.concatenate([np.arange(6000), np.arange(0, 6000, 10)]), 5)
    search.pair(cover_tree(q, np.arange(len(q))), cover_tree(x, np.arange(len(x))))
    products = q @ x.T
    products[np.arange(600), np.arange(0, 6000, 10)] = -np.inf
    assert (search.score == -np.sort(-products, 1)[:, :5]).all()
    assert search.products < products.size / 4


def test_every_point_lies_in_one_leaf():
    x = np.concatenate([np.zeros((600, 3)), np.random.default_rng(3).normal(size=(3000, 3))])

    def leaves(node):
        assert (np.linalg.norm(x[node.points] - node.centre, axis=1) <= node.radius + 1e-9).all()
        return [p for c in node.children for p in leaves(c)] if node.children else node.points.tolist()
    tree = cover_tree(x, np.arange(len(x)))
    assert tree.children and sorted(leaves(tree)) == list(range(len(x)))
