"""The trie of conversations against a plain one. All turns are invented for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tessera.llm import prefix_trie as module
from tessera.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node int, path string"


def plain(rows, more=()):
    """All nodes, from the sequences of turns of all conversations."""
    talks = {c: [] for c in more}
    for c, turn, role, text in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    members = defaultdict(list)
    for c, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        leaves = [x for x in below if not any(y[:-1] == x for y in members if y)]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        ends = ",".join(str(c) for c in convs if talks[c] == node)
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len([x for x in below if len(x) == len(node) + 1]),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("together", [10_000, 3])
def test_nodes_are_those_of_a_plain_trie(spark, monkeypatch, together):
    monkeypatch.setattr(module, "IDS_TOGETHER", together)
    rng = random.Random(4)
    rows = []
    for c in [*range(-3, 60), 10**12]:
        length = rng.choice([1, 2, 3, 5, 17, 40])
        rows += [(c, t if t else None, rng.choice(["user", None]) if t > 2 else "user", rng.choice(["a b", " ", None, "c\td  e"]) if t % 5 == 2 else f"x {t}") for t in range(length)]
    rows += rows[:5] + [(None, 1, "user", "x"), (70, 2, "user", "x 0"), (70, 2, "user", "x 0")]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    also = [200, 201, 5]
    got = sorted(map(tuple, prefix_trie(frame, spark.createDataFrame([(c,) for c in also] + [(None,)], "conv_id long")).collect()), key=str)
    assert got == plain(rows, also)
    assert prefix_trie(frame).where("depth = 0").first()["n_convs"] == 65


def test_few_turns_and_none(spark):
    frame = spark.createDataFrame([(1, 1, "user", "hi there", 1, "x"), (2, 1, "user", "hi there", 1, "x")], TURNS)
    assert sorted(map(tuple, prefix_trie(frame).collect()), key=str) == plain([(1, 1, "user", "hi there"), (2, 1, "user", "hi there")])
    assert prefix_trie(frame.limit(0)).count() == 0
