"""Drop low-quality documents with a scorer that needs no labelled data.

Simple heuristics vote on every document, each for good or bad or not at all.
Expectation-maximisation over how often each combination of votes occurs
estimates how far each heuristic can be trusted, and from that how likely each
combination is a good document. These weak labels then train a linear scorer on
hashed letter triples, which judges all documents, also those without votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import SubstringHashes, flat_text, mix, steps, word_spans
from tessera.session import run_dir

ABSTAIN, GOOD, BAD = 0, 1, 2
#: For each heuristic: its measure up to which a text is good, and from which it is bad.
HEURISTICS = {
    "repeated words": (0.03, 0.20),  # share of words equal to the one before
    "symbols": (0.03, 0.08),  # share of bytes that are neither letters, digits, white space nor common punctuation
    "words with symbols": (0.06, 0.25),  # share of words that hold such a byte
    "few letters": (0.08, 0.12),  # share of bytes other than letters, digits and white space
    "capitals": (0.15, 0.50),  # share of A-Z among a-z and A-Z
    "no sentences": (0.0, 0.50),  # 1 less sentence ends for each 60 words, 0 at least
    "few different words": (0.60, 0.80),  # share of words seen before in a window: good by the worst window, bad by the mean of all
}
#: Buckets of hashed features, and the size of the training sample for each class.
BUCKETS = 4096
SAMPLE = 1000
MIN_WORDS = 8
#: Words of a window in which repeated words count; a shorter text is one window.
WINDOW = 200

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLAIN = _SPACE.copy()
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LETTER = _PLAIN.copy()
_PLAIN[[*b".,;:'\"?-()"]] = True


def repeated_shares(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and largest share of words seen before in the same window, over all windows of each text.

    ``words`` are the hashed words of all texts, which ``bounds`` parts. A window starts at every word
    that has enough words after it.
    """
    count = np.diff(bounds)
    if not len(words):
        return np.zeros(len(count)), np.zeros(len(count))
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(words))
    keys = mix(words + text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    before = bounds[text] - 1  # the place of the same word before, or just before the text
    before[order[1:][same]] = order[:-1][same]
    # A word is new to the windows that start after the same word before it.
    first = np.maximum(before + 1, place - WINDOW + 1)
    last = np.minimum(place, np.maximum(bounds[text], bounds[text + 1] - WINDOW))
    some = first <= last
    new = np.cumsum(np.bincount(first[some], minlength=len(words) + 1) - np.bincount(last[some] + 1, minlength=len(words) + 1))[:-1]
    share = 1 - new / np.minimum(WINDOW, count)[text]
    windows = np.maximum(1, count - WINDOW + 1)
    share[place - bounds[text] >= windows[text]] = 0
    filled = count > 0
    mean, worst = np.zeros(len(count)), np.zeros(len(count))
    mean[filled] = np.add.reduceat(share, bounds[:-1][filled]) / windows[filled]
    worst[filled] = np.maximum.reduceat(share, bounds[:-1][filled])
    return mean, worst


def measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The heuristics' measures of each text (a row each), and its number of words.

    The last heuristic has two measures: the mean of all windows, then the worst one.
    """
    starts, ends = word_spans(data, offsets, ~_SPACE)
    words = SubstringHashes(data, lower=True).of(starts, ends)
    bounds = np.searchsorted(starts, offsets)
    count = np.diff(bounds)

    def per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags))
        return total[cuts[1:]] - total[cuts[:-1]]

    again = np.append(False, words[1:] == words[:-1])[:len(words)]
    upper = per_text((data >= 65) & (data <= 90), offsets)
    lower = per_text((data >= 97) & (data <= 122), offsets)
    stops = per_text(np.isin(data[ends - 1], list(b".!?")), bounds)
    symbols = np.append(0, np.cumsum(~_PLAIN[data]))
    size = np.maximum(1, np.diff(offsets))
    return np.stack([per_text(again, bounds) / np.maximum(1, count), per_text(~_PLAIN[data], offsets) / size,
                     per_text(symbols[ends] > symbols[starts], bounds) / np.maximum(1, count), per_text(~_LETTER[data], offsets) / size,
                     upper / np.maximum(1, upper + lower), np.maximum(0, 1 - stops * 60 / np.maximum(1, count)), *repeated_shares(words, bounds)], 1), count


def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The votes on each text, as digits of one number."""
    low, high = np.array(list(HEURISTICS.values())).T
    for batch in batches:
        data, offsets = flat_text(batch.column("text"))
        for a, b in steps(offsets):
            found, words = measures(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            worst = np.delete(found, -2, 1)
            votes = np.where(worst <= low, GOOD, np.where(found[:, :-1] >= high, BAD, ABSTAIN))
            votes[words < MIN_WORDS] = ABSTAIN
            yield pa.record_batch([batch.column("doc_id").slice(a, b - a), pa.array(votes @ 3 ** np.arange(len(low)))], ["doc_id", "votes"])


def good_chance(counts: dict[int, int], turns: int = 100) -> dict[int, float]:
    """How likely each combination of votes is a good document, by expectation-maximisation.

    ``counts`` says how many documents have each combination. Votes are taken as
    independent given the class; each heuristic has its own rates of votes in either class.
    """
    codes = np.array(sorted(counts))
    weight = np.array([counts[c] for c in codes], float)
    votes = codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    chance = np.clip(0.9 - 0.6 * ((votes == BAD).sum(1) > 0) - 0.25 * ((votes == BAD).sum(1) > 1), 0.05, 0.9)
    for _ in range(turns):
        log = []
        for part in (weight * chance, weight * (1 - chance)):
            rates = np.stack([((votes == v) * part[:, None]).sum(0) + 0.5 for v in (ABSTAIN, GOOD, BAD)])
            rates /= rates.sum(0)
            log.append(np.log(part.sum() + 1) + np.log(rates[votes, np.arange(votes.shape[1])]).sum(1))
        chance = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return dict(zip(codes.tolist(), chance.tolist()))


def triples(data: np.ndarray) -> np.ndarray:
    """A bucket for each three bytes in a row; white space counts as one letter."""
    data = np.where(_SPACE[data], 32, data).astype(np.uint32)
    return ((data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D) >> np.uint32(20)).astype(np.int64)


def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the scorer sees of each text: the shares of its triples, then the heuristics' measures.

    A text has few of all triples, so only numbers other than 0 are given, after their places.
    """
    for batch in batches:
        data, offsets = flat_text(batch.column("text"))
        found = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            shares = np.bincount(triples(data[a:b]), minlength=BUCKETS) / max(1, b - a - 2) if b - a > 2 else np.zeros(BUCKETS)
            whole = np.append(shares, measures(data[a:b], np.array([0, b - a]))[0][0]).astype(np.float32)
            places = np.flatnonzero(whole).astype(np.uint16)
            found.append(places.tobytes() + whole[places].tobytes())
        yield pa.record_batch([batch.column("good"), pa.array(found, pa.binary())], ["good", "features"])


def feature_rows(found: list[bytes]) -> np.ndarray:
    """The numbers that ``features`` gives of each text, a row each."""
    x = np.zeros((len(found), BUCKETS + len(HEURISTICS) + 1), np.float32)
    for row, numbers in zip(x, found):
        count = len(numbers) // 6
        row[np.frombuffer(numbers, np.uint16, count)] = np.frombuffer(numbers, np.float32, count, 2 * count)
    return x


def train(x: np.ndarray, good: np.ndarray, turns: int = 300) -> np.ndarray:
    """Weights of a logistic regression, the last one constant, for features as they are.

    All triples together and all measures together weigh alike at the start. ``x`` is overwritten.
    """
    kinds = [BUCKETS, x.shape[1] - BUCKETS]
    parts = np.repeat(kinds, kinds)
    scale = (x.std(0) + 1e-3 * x[:, :BUCKETS].std(0).max() + 1e-9) * np.sqrt(parts, dtype=np.float32)
    middle = x.mean(0)
    x -= middle
    x /= scale
    weights, constant = np.zeros(x.shape[1], np.float32), 0.0
    for _ in range(turns):
        error = (good - 1 / (1 + np.exp(-np.clip(x @ weights + constant, -30, 30)))).astype(np.float32)
        weights += 4 * (error @ x / len(x) - 1e-4 * weights)
        constant += 4 * error.mean()
    weights = weights / scale
    return np.append(weights, constant - middle @ weights)


def judge(weights: np.ndarray):
    """A task that scores whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            scores = []
            for a, b in steps(offsets):
                part, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                total = np.zeros(len(part) + 1)
                if len(part) > 2:
                    np.cumsum(weights[triples(part)], out=total[1:-2])
                size = np.maximum(0, np.diff(bounds) - 2)
                sums = total[np.minimum(bounds[:-1] + size, len(part))] - total[bounds[:-1]]
                logit = np.where(size > 0, sums, 0) / np.maximum(1, size) + measures(part, bounds)[0] @ weights[BUCKETS:-1] + weights[-1]
                scores.append(np.where(np.diff(bounds) > 0, 1 / (1 + np.exp(-np.clip(logit, -30, 30))), 0.0))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "quality"])
    return run


def quality_scores(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id and quality (0 to 1; 0 for null and empty texts) of every document.

    ``docs`` has ``doc_id`` (long) and ``text``. Votes are counted over all documents; the scorer
    is fitted on at most ``sample`` documents of each class, those with the smallest hash of
    their id. Where no combination of votes is likely bad, or none good, every text gets 1.
    """
    folder = run_dir(docs.sparkSession, "quality")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs.mapInArrow(vote, "doc_id long, votes long").write.parquet(f"{folder}/votes")
    votes = docs.sparkSession.read.parquet(f"{folder}/votes").where("votes > 0")
    counts = {r["votes"]: r["count"] for r in votes.groupBy("votes").count().collect()}  # at most 3 ** len(HEURISTICS)
    chance = good_chance(counts) if counts else {}
    chosen = [votes.where(F.col("votes").isin(codes)).orderBy(F.xxhash64("doc_id")).limit(sample).select("doc_id", F.lit(good).alias("good"))
              for good, codes in ((1.0, [c for c, p in chance.items() if p > 0.9]), (0.0, [c for c, p in chance.items() if p < 0.1])) if codes]
    if len(chosen) < 2:
        return docs.select("doc_id", F.when(F.length("text") > 0, 1.0).otherwise(0.0).alias("quality"))
    fit = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").mapInArrow(features, "good double, features binary").collect()
    x, good = feature_rows([r["features"] for r in fit]), np.array([r["good"] for r in fit])
    del fit  # the rows are no longer needed while the scorer is trained
    return docs.mapInArrow(judge(train(x, good)), "doc_id long, quality double")


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose quality is ``least`` or more, with all their columns (``doc_id`` is unique)."""
    good = quality_scores(docs).where(F.col("quality") >= least).select(F.col("doc_id").alias("good_id"))
    return docs.join(good, docs["doc_id"] == good["good_id"], "left_semi")


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that pass, with their quality; junk is left out."""
    return quality_scores(spark.read.parquet(f"{sf_dir}/documents.parquet")).where("quality >= 0.5")
