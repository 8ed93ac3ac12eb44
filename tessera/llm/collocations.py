"""Mine phrases whose words stand together more often than by chance.

A phrase is frequent only if its words and its pairs of words are. So words are counted first,
then pairs of frequent words, and what follows each place of the corpus is kept only as
far as its pairs are frequent. These suffixes are dealt out by their leading words, a large
group over several tasks. Each task sorts pointers to its suffixes word by word
with a three-way quicksort: the suffixes equal to the pivot so far are the occurrences of a phrase,
and parts that are too small for any frequent phrase are left alone.

Words are 64-bit hashes that differ by language, until the frequent phrases get their text back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrow_text import SubstringHashes, flat_text, mix, steps, word_spans
from tessera.session import run_dir
from tessera.sources.tables import write_and_read

MAX_WORDS = 5
#: Frequent words and pairs are sent to all tasks as flags in a table of this many bits (16 MB); where two share a flag,
#: some infrequent ones are counted in vain.
FLAG_BITS = 27
#: Suffixes that a task sorts.
SORTED_TOGETHER = 500_000
#: Phrases of one language that are ranked apart before the best of them are ranked together.
RANKED_APART = 64

_COLUMNS = [f"w{k}" for k in range(MAX_WORDS)]
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD = ~_ENDS_PIECE
_WORD[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def hashed_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: their bytes, starts and ends of words, the words' keys, and whether each follows the one before in a piece."""
    data, offsets = flat_text(batch.column("text"))
    names = batch.column("lang").dictionary_encode()
    name_bytes, name_ends = flat_text(names.dictionary)
    # Mixed once more, or the word "de" in Spanish would have the key of "es" in German.
    languages = mix(SubstringHashes(name_bytes).of(name_ends[:-1], name_ends[1:]))[names.indices.to_numpy()] if len(batch) else np.zeros(0, np.uint64)
    for first, end in steps(offsets):
        part, bounds = data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        starts, ends = word_spans(part, bounds, _WORD)
        if not len(starts):
            continue
        text = np.searchsorted(bounds, starts, "right") - 1
        keys = mix(SubstringHashes(part, lower=True).of(starts, ends) + languages[first:end][text]).view(np.int64)
        pieces = np.append(0, np.cumsum(_ENDS_PIECE[part]))[starts] + text
        yield part, starts, ends, keys, np.append(False, pieces[1:] == pieces[:-1])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, key, word, n) for each distinct word of a few texts."""
    for batch in batches:
        for language in batch.column("lang").unique().to_pylist():
            mine = batch.filter(pc.equal(batch.column("lang"), language))
            for data, starts, ends, keys, _ in hashed_words(mine):
                distinct, where, n = np.unique(keys, return_index=True, return_counts=True)
                sizes = (ends - starts)[where]
                offsets = np.append(0, np.cumsum(sizes))
                letters = _LOWER[data[np.arange(offsets[-1]) + np.repeat(starts[where] - offsets[:-1], sizes)]]
                words = pa.LargeStringArray.from_buffers(len(where), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
                yield pa.record_batch([pa.array([language] * len(where), pa.string()), pa.array(distinct), words, pa.array(n)], ["lang", "key", "word", "n"])


def flags(frequent: DataFrame) -> np.ndarray:
    """A table of bits, as bytes, with one set for each ``key``; its size is fixed by FLAG_BITS."""
    place = F.col("key").bitwiseAND((1 << FLAG_BITS) - 1) + 1  # buckets of 32768 bits begin at 1
    rows = frequent.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    table = np.zeros(1 << FLAG_BITS >> 3, np.uint8)
    for r in rows:
        table[(r["bucket"] - 1) * 4096:r["bucket"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return table


def flagged(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & ((1 << FLAG_BITS) - 1)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first.view(np.uint64)) + second.view(np.uint64)).view(np.int64)


def count_pairs(words):
    """A task that counts pairs of flagged words (w0, w1) that stand together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, keys, follows in hashed_words(batch):
                known = flagged(words.value, keys)
                at = np.flatnonzero(follows[1:] & known[1:] & known[:-1])
                _, where, n = np.unique(pair_keys(keys[at], keys[at + 1]), return_index=True, return_counts=True)
                at = at[where]
                yield pa.record_batch([pa.array(keys[at]), pa.array(keys[at + 1]), pa.array(n)], ["w0", "w1", "n"])
    return run


def suffixes(pairs):
    """A task that writes what begins at each place, as far as its pairs are flagged: three to MAX_WORDS words, then zeros."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, keys, follows in hashed_words(batch):
                linked = np.zeros(len(keys) + MAX_WORDS, bool)
                linked[:len(keys) - 1] = follows[1:] & flagged(pairs.value, pair_keys(keys[:-1], keys[1:]))
                at = np.flatnonzero(linked[:-1] & linked[1:])
                keys = np.append(keys, np.zeros(MAX_WORDS, np.int64))
                rows, inside, together = [keys[at], keys[at + 1]], linked[at], np.zeros(len(at), np.uint64)
                for k in range(2, MAX_WORDS):
                    inside = inside & linked[at + k - 1]
                    rows.append(np.where(inside, keys[at + k], 0))
                for row in rows:
                    together = mix(together + row.view(np.uint64))
                _, where, n = np.unique(together, return_index=True, return_counts=True)
                yield pa.record_batch([*(pa.array(row[where]) for row in rows), pa.array(n)], [*_COLUMNS, "n"])
    return run


def sort_suffixes(words: np.ndarray, n: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every beginning of suffixes (rows of ``words``, ended by 0) that occurs ``least`` times: a suffix that has it, its length, its count.

    A multikey quicksort of pointers to the suffixes. All open parts are split at once: into suffixes whose next word is
    below, equal to or above that of the part's middle one. An equal part goes on with the word after.
    """
    pointers, size, depth = np.arange(len(words)), np.array([len(words)]), np.array([0])
    found = []
    while len(pointers):
        part = np.repeat(np.arange(len(size)), size)
        word = words[pointers, depth[part]]
        middle = np.cumsum(size) - size + size // 2
        pivot = word[middle]
        side = (word > pivot[part]).astype(np.int64) - (word < pivot[part]) + 1
        group = part * 3 + side
        total = np.bincount(group, n[pointers], len(size) * 3).astype(np.int64)
        equal = np.flatnonzero((total[1::3] >= least) & (pivot != 0))
        found.append((pointers[middle[equal]], depth[equal] + 1, total[1::3][equal]))
        open_ = total >= least
        open_[1::3] &= (pivot != 0) & (depth + 1 < words.shape[1])
        counts = np.bincount(group, minlength=len(size) * 3) * open_
        begin, sorted_ = np.cumsum(counts) - counts, np.empty(counts.sum(), np.int64)
        for k in range(3):
            rows = np.flatnonzero((side == k) & open_[group])
            before = np.cumsum(counts[k::3]) - counts[k::3]
            sorted_[begin[group[rows]] + np.arange(len(rows)) - before[part[rows]]] = pointers[rows]
        deeper = np.repeat(depth, 3)
        deeper[1::3] += 1
        pointers, size, depth = sorted_, counts[open_], deeper[open_]
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ())))


def count_phrases(least: int):
    """A task that counts the phrases of three words or more in its range of suffixes.

    A phrase may go on in the ranges beside it, so those of the first and the last suffix are counted whatever their number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        words, n = np.stack([table.column(c).to_numpy() for c in _COLUMNS], 1), table.column("n").to_numpy()
        del table, batches
        place, length, total = sort_suffixes(words, n, least)
        rows = words[place] * (np.arange(MAX_WORDS) < length[:, None])
        rows, total = rows[length > 2], total[length > 2]
        ends = {}
        for last in (np.min, np.max):
            mine = np.ones(len(words), bool)
            edge = np.zeros(MAX_WORDS, np.int64)
            for k in range(MAX_WORDS):
                edge[k] = last(words[mine, k])
                mine &= words[:, k] == edge[k]
            for k in range(3, MAX_WORDS + 1):
                if edge[k - 1]:
                    ends[tuple(edge[:k]) + (0,) * (MAX_WORDS - k)] = int(n[(words[:, :k] == edge[:k]).all(1)].sum())
        if ends:
            edges = np.array(list(ends), np.int64)
            inner = ~(rows[:, None] == edges).all(2).any(1)
            rows, total = np.concatenate([rows[inner], edges]), np.append(total[inner], list(ends.values()))
        yield pa.record_batch([*(pa.array(np.ascontiguousarray(rows[:, k])) for k in range(MAX_WORDS)), pa.array(total.astype(np.int64))], [*_COLUMNS, "n"])
    return run


def frequent_phrases(docs: DataFrame, least: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, f) for each phrase of up to MAX_WORDS words that occurs ``least`` times; and (lang, n), all words."""
    spark = docs.sparkSession
    columns = ", ".join(f"{c} long" for c in _COLUMNS)
    words = docs.mapInArrow(count_words, "lang string, key long, word string, n long").groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))
    words = write_and_read(words, f"{folder}/words")
    known = words.where(F.col("n") >= least)
    table = spark.sparkContext.broadcast(flags(known))
    pairs = docs.mapInArrow(count_pairs(table), "w0 long, w1 long, n long").groupBy("w0", "w1").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    pairs = write_and_read(pairs, f"{folder}/pairs")
    keyed = pairs.mapInArrow(lambda batches: (pa.record_batch([pa.array(pair_keys(b.column("w0").to_numpy(), b.column("w1").to_numpy()))], ["key"]) for b in batches), "key long")
    table = spark.sparkContext.broadcast(flags(keyed))
    tails = write_and_read(docs.mapInArrow(suffixes(table), f"{columns}, n long"), f"{folder}/suffixes")
    tasks = tails.count() // SORTED_TOGETHER + 1
    longer = (tails.repartitionByRange(tasks, *_COLUMNS).mapInArrow(count_phrases(least), f"{columns}, n long")
              .groupBy(*_COLUMNS).agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    keys = pairs.select(F.array("w0", "w1").alias("keys"), "n").union(longer.select(F.array_remove(F.array(*_COLUMNS), 0), "n"))
    spelled = (keys.select("keys", "n", F.posexplode("keys").alias("place", "key")).join(known.select("key", "lang", "word"), "key")
               .groupBy("keys", "n", "lang").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words")))
    phrases = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), F.size("words").alias("size"), F.col("n").alias("f"))
    phrases = phrases.union(known.select("lang", "word", F.lit(1), "n"))
    return write_and_read(phrases, f"{folder}/phrases"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def find_collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to five words of each language in ``docs`` (lang, text).

    Words are separated by blanks and tabs, and A-Z are taken as a-z; a phrase stays within a piece of text without line breaks and ``.,;:!?``.
    A phrase must occur ``least`` times. It is scored by its weakest cut in two: how many thousandths as often as by chance, given the counts
    l and r of the parts, rounded down; an equally weak later cut doesn't count. Phrases are left out that always occur inside the same longer one.

    Returns lang, rank (from 1, by score, count, then phrase), phrase, a (its count), l, r, n (all words of the language) and score. A null lang is
    ``und``, a null text is empty; repeated rows count each; an empty table gives an empty result; other columns are ignored. Texts of any length are read whole.
    """
    folder = run_dir(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(docs, least, folder)
    known = phrases.select("lang", "phrase", "f")
    candidates = phrases.where("size > 1")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = candidates.select("lang", "phrase", "size", F.col("f").alias("a"), cut.alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]).join(totals, "lang")
    # Whole numbers of up to 38 digits; div gives their quotient without a fraction.
    score = F.expr("(CAST(1000 * a AS decimal(19, 0)) * CAST(n AS decimal(18, 0))) div (CAST(l AS decimal(19, 0)) * CAST(r AS decimal(18, 0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    part = F.explode(F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' '))))"))
    inner = candidates.where("size > 2").select("lang", "size", "f", F.split("phrase", " ").alias("words")).select("lang", part.alias("phrase"), "f")
    scored = weakest.join(inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer")), ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART)).alias("share"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    top = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= best)
    return top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return find_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
