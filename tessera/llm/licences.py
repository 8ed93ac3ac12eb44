"""Recognise licences by their rarest words.

An index keeps the place of every word of a few licence phrases. How many documents
hold each of these words is counted over the whole corpus. A text is then searched for the
rarest word of each phrase alone. Where it stands, the phrase's other words must stand
at the same distances as in the index; the words around the phrase give a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import SubstringHashes, flat_text, steps, word_spans


@dataclass(frozen=True)
class Template:
    """``key`` must stand in a text word by word; ``before`` and ``after`` usually surround it."""

    label: str
    key: str
    before: str = ""
    after: str = ""


BASE_TEMPLATES = (
    Template("mit", "under the mit license", "licensed"),
    Template("apache-2", "apache license version 2", "licensed under the", "0"),
    Template("cc-by-nc", "cc by nc", "licensed under", "4 0"),
)
TEMPLATES = BASE_TEMPLATES + (
    Template("mit", "permission is hereby granted free of charge to any person", "", "obtaining a copy"),
    Template("gpl-2", "gnu general public license version 2", "licensed under the"),
    Template("gpl-3", "gnu general public license version 3", "licensed under the"),
    Template("lgpl", "gnu lesser general public license", "licensed under the", "version"),
    Template("mpl-2", "mozilla public license version 2", "subject to the terms of the", "0"),
    Template("bsd", "redistribution and use in source and binary forms", "", "with or without modification"),
    Template("cc-by", "creative commons attribution", "licensed under a", "international license"),
    Template("cc-by-sa", "cc by sa", "licensed under", "4 0"),
)

_WORD = np.ones(256, bool)
_WORD[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False
_WORD[65:91] = True  # A-Z count as a-z


def word_hashes(words: list[str]) -> np.ndarray:
    text = " ".join(words).encode()
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
    return SubstringHashes(np.frombuffer(text, np.uint8)).of(np.append(0, ends[:-1] + 1), ends)


class Index:
    """The words of all templates, and each template as numbers of words."""

    def __init__(self, templates: tuple[Template, ...]):
        texts = [[*t.before.split(), *t.key.split(), *t.after.split()] for t in templates]
        self.words = sorted({w for t in texts for w in t})
        hashes = word_hashes(self.words)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.postings = [np.array([self.words.index(w) for w in t]) for t in texts]
        self.keys = [(len(t.before.split()), len(t.before.split()) + len(t.key.split())) for t in templates]

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of some texts, or -1; and where each text's words begin."""
        starts, ends = word_spans(data, offsets, _WORD)
        found = SubstringHashes(data, lower=True).of(starts, ends)
        place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return np.where(self.hashes[place] == found, self.order[place], -1), np.searchsorted(starts, offsets)


def count_words(index: Index):
    """A task that counts the texts with each indexed word; a row for each word at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(index.words)
        total = np.zeros(size, np.int64)
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            for a, b in steps(offsets):
                words, bounds = index.look_up(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                hit = np.flatnonzero(words >= 0)
                text = np.searchsorted(bounds, hit, "right") - 1
                total += np.bincount(np.unique(text * size + words[hit]) % size, minlength=size)
        yield pa.record_batch([np.arange(size), total], ["word", "texts"])
    return run


def match(index: Index, labels: list[str], base: int, texts: np.ndarray):
    """A task that finds the licences of whole texts; ``texts`` says how many texts have each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            for a, b in steps(offsets):
                words, bounds = index.look_up(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                rows = b - a
                places, first, last = np.zeros(rows, np.int64), np.full(rows, len(words)), np.full(rows, -1)
                score = np.zeros(rows)
                found: list[list[set[str]]] = [[set(), set()] for _ in range(rows)]
                padded = np.append(words, -2)
                for number, (posting, (begin, end)) in enumerate(zip(index.postings, index.keys)):
                    rarest = begin + int(np.argmin(texts[posting[begin:end]]))
                    at = np.flatnonzero(words == posting[rarest])
                    text = np.searchsorted(bounds, at, "right") - 1
                    start = at - rarest  # of the whole template, by the relative position of its rarest word
                    spots = start[:, None] + np.arange(len(posting))
                    inside = (spots >= bounds[text][:, None]) & (spots < bounds[text + 1][:, None])
                    same = inside & (padded[np.where(inside, spots, len(words))] == posting)
                    whole = same[:, begin:end].all(1)
                    text, start, share = text[whole], start[whole] + begin, same[whole].mean(1)
                    np.maximum.at(score, text, share)
                    if number < base:
                        np.add.at(places, text, 1)
                        np.minimum.at(first, text, start - bounds[text])
                        np.maximum.at(last, text, start - bounds[text])
                    for t in np.unique(text).tolist():
                        found[t][1].add(labels[number])
                        if number < base:
                            found[t][0].add(labels[number])
                none = places == 0
                yield pa.record_batch(
                    [batch.column("doc_id").slice(a, rows), pa.array(np.diff(bounds)), pa.array(places), pa.array(first, mask=none),
                     pa.array(last, mask=none), *(pa.array([",".join(sorted(x[k])) for x in found], pa.string()) for k in (0, 1)), pa.array(score)],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
    return run


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, base: int = len(BASE_TEMPLATES)) -> DataFrame:
    """The licences that each text names.

    ``docs`` has doc_id (long) and text; other columns are ignored. Returns for each row doc_id, n_words,
    labels (sorted, comma-joined), score (the best share of a template's words in place, 0 without a
    label), and for the first ``base`` templates alone base_labels, n_base (places), first_word and last_word (their
    smallest and largest start, counted in words from 0, or null). Null texts count as empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    index = Index(templates)
    counts = docs.mapInArrow(count_words(index), "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts")).collect()
    texts = np.zeros(len(index.words), np.int64)
    for row in counts:
        texts[row["word"]] = row["texts"]
    return docs.mapInArrow(match(index, [t.label for t in templates], base, texts),
                           "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names."""
    return find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
