"""Near-duplicates and repeated passages against brute force, on small invented texts."""

import random
import re

import numpy as np
import pytest

from tessera.llm.jaccard_join import ASIDE, Bitmaps, centre_blocks, keep_one_each, member_blocks, near_duplicates, signature
from tessera.llm.repeated_passages import remove_repeats, without_repeats


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(400)]
    base = [[rng.choice(words) for _ in range(n)] for n in (3, 5, 6, 9, 20, 60, 150, 400)]
    out = [None, "", " \n\t", "one", "one", "a b c d", "A B c d"]
    for text in base:
        for _ in range(12):
            copy = list(text)
            for _ in range(rng.randrange(0, 2 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    out.append("ab " * 300)
    out.append(" ".join(base[6][:60]) + " other " + " ".join(base[7][100:160]))
    return list(enumerate(out))


def test_classes_equal_those_of_all_pairs(spark, texts):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = {i: {j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])} for i in sets}
    want = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        want[i] = (len(sets[i]), min(seen), len(linked[i]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, node string")
    assert {r[0]: tuple(r)[1:] for r in near_duplicates(docs).collect()} == want
    assert {r[0]: tuple(r)[1:] for r in near_duplicates(docs, most=4).collect()} == want
    assert {r["doc_id"] for r in keep_one_each(docs).collect()} == {v[1] for v in want.values()}


def test_no_task_holds_all_sets_around_a_centre(spark):
    ties = spark.range(20_000).selectExpr("id AS node", "IF(id < 15000, 0, id) AS centre")
    around = member_blocks(ties, ties.selectExpr("node", "X'00' AS signature"), 1000)
    assert 900 < around.groupBy("cell").count().agg({"count": "max"}).first()[0] < 1200
    found = around.where("centre = 0 AND node % 5 = 0").select("node", "centre")
    cells = centre_blocks(around, found, 1000)
    assert cells.groupBy("cell", "leads").count().agg({"count": "max"}).first()[0] < 1200
    met = cells.where("leads").select("cell", "node").join(cells.where("NOT leads").select("cell", "node").withColumnRenamed("node", "other"), "cell")
    assert met.distinct().count() == met.count() == 3000 * 15_000


def test_removed_bytes_equal_those_of_all_strings(spark, texts):
    data = {i: (t or "").encode() for i, t in texts}
    places = {}
    for t in data.values():
        for k in range(len(t) - 199):
            places[t[k:k + 200]] = places.get(t[k:k + 200], 0) + 1
    want = {}
    for i, t in data.items():
        gone = {p for k in range(len(t) - 199) if places[t[k:k + 200]] > 1 for p in range(k, k + 200)}
        want[i] = (len(t), len(gone), len([p for p in gone if p - 1 not in gone]), bytes(b for p, b in enumerate(t) if p not in gone))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, start string")
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(docs).collect()}
    assert got == want
    assert sum(v[1] for v in want.values()) > 1000
    cut = {r["doc_id"]: r["text"] for r in without_repeats(docs).collect()}
    assert cut == {i: v[3].decode("utf-8", "ignore") for i, v in want.items()}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(none).count() == remove_repeats(none).count() == 0


@pytest.mark.parametrize("size", [12, 40, 300, 3000])
def test_linked_sets_stay_around_one_centre(size):
    """A set at the very limit of standing aside, and one linked to it at the very threshold, on the far side of the centre."""
    rng = np.random.default_rng(size)
    for _ in range(300):
        hashes = rng.integers(0, 2**64, 3 * size, np.uint64)
        centre, swapped = hashes[:size], int(size * ASIDE / 2)
        aside = np.concatenate([centre[swapped:], hashes[size:size + swapped]])
        other = size // 7  # of sets of one size, 1/7 changed elements give a similarity of 3/4
        linked = np.concatenate([aside[:size - swapped - other], aside[size - swapped:], hashes[2 * size:2 * size + other]])
        assert 100 * len(np.intersect1d(aside, linked)) >= 75 * len(np.union1d(aside, linked))
        marks = Bitmaps([signature(np.sort(x)) for x in (aside, linked, rng.integers(0, 2**64, size, np.uint64))], 75)
        near, close = marks.around(signature(np.sort(centre)))
        assert near.tolist() == [0, 1] and 0 in close


def test_sets_of_different_widths_are_compared():
    rng = np.random.default_rng(1)
    for size in (120, 128, 129, 500, 513, 40_000):
        large = rng.integers(0, 2**64, size, np.uint64)
        small = large[:-(-3 * size // 4)]
        for a, b in ((large, small), (small, large)):
            assert Bitmaps([signature(np.sort(a))], 75).around(signature(np.sort(b)))[0].tolist() == [0]
