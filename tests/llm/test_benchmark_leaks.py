"""Benchmark passages in documents against a plain search. All texts are invented for the tests."""

import random
import re

import pytest

from tessera.llm import benchmark_leaks
from tessera.llm.benchmark_leaks import find_leaks

ITEMS = "item_id long, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def searched(docs, items, width=10):
    """Every window at every place of every text."""
    out = []
    for doc, text in docs:
        mine, hit, found = words(text), set(), set()
        for item, passage in items:
            theirs = words(passage)
            for k in range(max(1, len(theirs) - width + 1)) if theirs else ():
                window = theirs[k:k + width]
                for at in range(len(mine) - len(window) + 1):
                    if mine[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item if item is not None else ""))
        out.append((doc, len(mine), sorted(hit), sorted(found)))
    return sorted(out, key=str)


def result(df):
    return sorted(((r["doc_id"], r["n_words"], [k for s in r["spans"] for k in range(s["start"], s["end"])], r["items"]) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    vocabulary = [*"abcdefgh", "É", "é", "ΑΣ", "7", "ß"]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(k, text(n)) for k, n in enumerate([1, 2, 3, 9, 10, 11, 30, 30, 80])] + [(20, None), (21, " .,"), (None, text(12)), (6, text(14)), (10, text(25))]
    items += [items[7], (30, items[7][1])]
    docs = [(1, None), (2, ""), (3, "?!"), (4, text(2000)), (4, text(9))]
    for k in range(60):
        passage = rng.choice(items)[1] or "x"
        cut = passage.split()[rng.randrange(3):]
        docs.append((10 + k, f"{text(rng.randrange(20))}, {'. '.join(cut).upper() if k % 3 else passage} {text(rng.randrange(20))}"))
    return docs + docs[5:9], items


@pytest.mark.parametrize("rows", [200_000, 7])
def test_leaks_are_those_of_a_plain_search(spark, tables, monkeypatch, rows):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_ROWS", rows)
    docs, items = tables
    frame = spark.createDataFrame([(a, b, "x", 1) for a, b in docs], "doc_id long, text string, content string, items int")
    got = result(find_leaks(frame, spark.createDataFrame(items, ITEMS)))
    assert got == searched(docs, items)
    assert sum(len(r[2]) > 0 for r in got) > 30


def test_long_items_alone_and_no_items(spark, tables):
    docs, items = tables
    longer = [x for x in items if len(words(x[1])) >= 10]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert result(find_leaks(frame, spark.createDataFrame(longer, ITEMS))) == searched(docs, longer)
    assert result(find_leaks(frame, spark.createDataFrame([], ITEMS))) == searched(docs, [])
    assert find_leaks(frame.limit(0), spark.createDataFrame(items, ITEMS)).count() == 0
