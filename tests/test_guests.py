"""Guests from loyalty cards against a comparison of all pairs. All names and numbers are made up for the test."""

import random
import re

import pytest

from tessera.operators.linkage import connected, sharing_letters, similar_spellings
from tessera.plans.guests import unify, unify_guests


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(cards, most):
    rows = []
    for card, name, phone, email in cards:
        name = re.sub(r"[ \t\r\n]+", " ", (name or "").lower().strip(" \t\r\n"))
        rows.append((card, name, re.sub("[^0-9]", "", phone or ""), (email or "").lower().strip(" \t\r\n")))
    guest = {r[0]: r[0] for r in rows}

    def root(x):
        while guest[x] != x:
            x = guest[x]
        return x

    blocks = {}
    for r in rows:
        for k in (2, 3):
            if r[k] and r[1]:
                blocks.setdefault((k, r[k]), []).append(r)
    for block in blocks.values():
        for i, a in enumerate(block):
            for b in block[:i]:
                if abs(len(a[1]) - len(b[1])) <= most and root(a[0]) != root(b[0]) and edits(a[1], b[1]) <= most:
                    x, y = sorted((root(a[0]), root(b[0])))
                    guest[y] = x
    ids = [root(r[0]) for r in rows]
    return sorted((r[0], g, ids.count(g)) for r, g in zip(rows, ids))


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_guests_are_those_of_all_pairs(spark, tmp_path, most):
    rng = random.Random(most)
    names = ["Ann Lee", "Bo", "X", "", "José Álvarez", "Maximiliana Featherstone-Haugh", "an lee", "\U0001f600 Ray"]
    cards = []
    for k in range(250):
        name = list(rng.choice(names))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at:at + rng.randrange(2)] = rng.choice(["", "a", "é", " ", "z"])
        phone = rng.choice([None, "", "555-0100", "(555) 0100", "555 0101", f"5{k % 40}"])
        cards.append((k, rng.choice(["".join(name), "".join(name).upper() + " \n"]), phone, rng.choice([None, " ", "a@x.org", f"B{k % 50}@x.org"])))
    frame = spark.createDataFrame(cards, "card_id long, guest_name string, phone string, email string")
    assert sorted(map(tuple, unify(frame, str(tmp_path), most).collect())) == plain(cards, most)


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_large_blocks_give_all_similar_names(spark, most):
    rng = random.Random(most)
    names = sorted({"".join(rng.choice("ab") for _ in range(n)) for n in (0, 1, 2, 5, 6, 7, 8, 17, 18, 19, 20, 21, 43) for _ in range(12)} | {"ab" * 21 + x for x in ("", "a", "b", "aa", "abab")})
    frame = spark.createDataFrame([(block, n) for block in (1, 2) for n in names] + [(3, "alone")], "block long, name string")
    found = sorted(map(tuple, similar_spellings(frame, most).collect()))
    want = [(block, a, b) for block in (1, 2) for a in names for b in names if (len(a), a) > (len(b), b) and abs(len(a) - len(b)) <= most and edits(a, b) <= most]
    assert found == sorted(want)


def test_guests_with_a_common_surname_are_not_all_compared(spark):
    names = [f"{a}{b}{c}{d} smith" for a in "kqvx" for b in "aeiou" for c in "kqvx" for d in "aeiou"]
    frame = spark.createDataFrame([(1, n) for n in names], "block long, name string")
    compared = sharing_letters(frame, 1).distinct().where("name <> other").count()
    assert compared == sum(a != b and edits(a, b) == 1 for a in names for b in names)


def test_whole_table(spark, odd):
    cards = [(r["card_id"], r["guest_name"], r["phone"], r["email"]) for r in spark.read.parquet(f"{odd}/guest_cards.parquet").collect()]
    assert sorted(map(tuple, unify_guests(spark, odd).collect())) == plain(cards, 2)


def test_long_chains_are_connected_in_few_rounds(spark, tmp_path):
    ids = list(range(500))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(900, 901), (902, 902)], "a long, b long")
    assert {r["node"]: r["root"] for r in connected(links, str(tmp_path)).collect()} == dict.fromkeys(ids, 0) | {900: 900, 901: 900, 902: 902}
    assert len(list(tmp_path.glob("roots-*"))) < 12
