"""Phrases against a plain count of all of them. All texts are invented for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import collocations
from tessera.llm.collocations import find_collocations, sort_suffixes


def counted(docs, least, best):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + m])) for m in range(1, 6) for i in range(len(words) - m + 1))
    found = {k: a for k, a in f.items() if a >= least and len(k[1]) > 1}
    rows = {}
    for (lang, words), a in found.items():
        cuts = [(1000 * a * n[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        inside = any(b >= a and len(w) > len(words) and any(w[i:i + len(words)] == words for i in range(len(w))) for (o, w), b in found.items() if o == lang)
        if not inside:
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, x in rows.items() for i, (s, a, p, l, r) in enumerate(sorted(x)[:best]))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    vocabulary = ["a", "fr", "en", "und", "B", "the", "é", "É", " x", "(q)", "zz", "Σ", "\U0001f600", *[f"w{k}" for k in range(60)]]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    fixed = ["the red fox runs home today", "New York", "a b a b a b a"]
    out = [("en", None), (None, ""), ("en", " .,\n"), ("", "one two")]
    for k in range(400):
        words = rng.choices(vocabulary, weights, k=rng.randrange(1, 60))
        words.insert(rng.randrange(len(words)), rng.choice(fixed))
        out.append((rng.choice(["en", "en", "en", "fr", None]), "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n"]) for w in words)))
    return out + out[10:40]


@pytest.mark.parametrize("together, least, best", [(2_000_000, 12, 2000), (150, 8, 30)])
def test_collocations_are_those_of_a_plain_count(spark, docs, monkeypatch, together, least, best):
    monkeypatch.setattr(collocations, "SORTED_TOGETHER", together)
    frame = spark.createDataFrame([(a, b, "x", 1) for a, b in docs], "lang string, text string, phrase string, n int")
    got = sorted(map(tuple, find_collocations(frame, least, best).collect()))
    assert got == counted(docs, least, best)
    assert len(got) > 60


def test_scores_are_exact_beyond_64_bits(spark):
    quotient = "(CAST(1000 * a AS decimal(19, 0)) * CAST(n AS decimal(18, 0))) div (CAST(l AS decimal(19, 0)) * CAST(r AS decimal(18, 0)))"
    a, n, l, r = 9_007_199_254_740_993, 912_345_678_901_234_567, 9_107_199_254_740_993, 9_407_199_254_740_997
    assert spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").selectExpr(quotient).first()[0] == 1000 * a * n // (l * r)


def test_no_documents(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_sorted_suffixes_are_counted():
    rng = np.random.default_rng(3)
    words = rng.integers(1, 4, (3000, 5))
    words[np.arange(3000) % 7 == 0, 3:] = 0
    n = rng.integers(1, 5, 3000)
    want = Counter()
    for row, k in zip(words.tolist(), n.tolist()):
        for d in range(1, 6):
            if row[d - 1]:
                want[tuple(row[:d])] += k
    got = {tuple(words[p, :d].tolist()): t for p, d, t in zip(*(x.tolist() for x in sort_suffixes(words, n, 60)))}
    assert got == {k: v for k, v in want.items() if v >= 60}
