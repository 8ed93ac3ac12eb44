"""Pack tokenised documents into training sequences of a fixed length.

The packing is planned over lengths rather than documents: how many pieces there
are of each length is a small table, however large the corpus, and best-fit
decreasing runs on its counts. Pieces then take their planned slots by their rank
among those of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.word_cache import WordEncoder
from tessera.session import run_dir

SEQUENCE_TOKENS = 4096
#: Follows every document.
END_ID = 1
PLAIN_WORDS = ("a", "The", "SENTENCE", "theQuickBrownFoxJumpsOverTheLazyDog", "àçÉîñÖßÿ")
#: Pieces of one length that are ranked together.
RANKED_TOGETHER = 50_000


def letter_forms(tokenizer) -> dict[int, str]:
    """What the tokenizer's normaliser and pre-tokenizer make of each letter below U+0100."""
    letters = [chr(k) for k in range(256) if chr(k).isalpha()]
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return {}
    return {ord(c): "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))) for c in letters}


def token_pieces(tokenizer_json: str, limit: int, end_id: int, with_ids: bool):
    """A task that tokenises texts and cuts those of more than ``limit`` tokens."""
    def split_plain(column: pa.Array) -> pa.Array:
        column = pc.replace_substring_regex(column, r"(\pL)([!-&(-/:-@\[-^{-~]+\s)", r"\1 \2")  # the same word with and without a stop
        return pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        merge = tokenizer.model.tokenize
        # Words of Latin letters alone are normalised letter by letter, if this tokenizer takes them so.
        letters = letter_forms(tokenizer)
        simple = all(tokenizer.encode(w, add_special_tokens=False).ids == [t.id for t in merge(w.translate(letters))] for w in PLAIN_WORDS)

        def encode(words: list[str]) -> list[list[int]]:
            plain = [simple and w.isalpha() and (w.isascii() or max(w) < "\u0100") for w in words]
            others = iter(tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
            return [[t.id for t in merge(w.translate(letters))] if p else next(others).ids for w, p in zip(words, plain)]

        # Tokens like <|endoftext|> are found before all else, so they are words of their own wherever they stand.
        special = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())

        def split(column: pa.Array) -> pa.Array:
            lists, at, parts = split_plain(column), 0, []
            for row in np.flatnonzero(pc.match_substring_regex(column, special).to_numpy(zero_copy_only=False)) if special else ():
                words = []
                for k, part in enumerate(re.split(f"({special})", column[int(row)].as_py())):
                    words += [part] if k % 2 else split_plain(pa.array([part], column.type))[0].as_py()
                parts += [lists.slice(at, row - at), pa.array([words], lists.type)]
                at = row + 1
            return pa.concat_arrays([*parts, lists.slice(at)]) if parts else lists

        encoder = WordEncoder(split, encode)
        for batch in batches:
            docs = batch.column("doc_id").to_pylist()
            at = 0
            for ids, bounds, _ in encoder(batch.column("text")):
                rows = []
                for k in range(len(bounds) - 1):
                    mine = np.append(ids[bounds[k]:bounds[k + 1]], end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(mine), limit)):
                        part = mine[start:start + limit]
                        rows.append((docs[at + k], piece, start, len(part), zlib.crc32(part), part if with_ids else None))
                at += len(bounds) - 1
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), _PIECE_TYPES)], _PIECE_NAMES)
    return run


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]


def plan(counts: dict[int, int], limit: int) -> np.ndarray:
    """Best-fit decreasing over counts of lengths.

    Returns rows (length, rank, sequence, offset, each): from ``rank`` on, pieces of
    this length fill consecutive sequences from ``offset``, ``each`` of them in one.
    A piece goes to the fullest sequence with room for it, or to a new one.
    """
    slots, room, free, sequences = [], {}, [], 0

    def put(left: int, sequence: int, number: int) -> None:
        if left and number:
            if left not in room:
                insort(free, left)
            room.setdefault(left, []).append((sequence, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(free, length)
            if k < len(free):
                space = free[k]
                sequence, number = room[space].pop()
                if not room[space]:
                    del room[space], free[k]
            else:
                space, sequence = limit, sequences
                number = -(-left // (limit // length))
                sequences += number
            each = space // length
            full = min(left // each, number)
            slots.append((length, rank, sequence, limit - space, each))
            put(space - each * length, sequence, full)
            placed = full * each
            if full < number and (rest := left - placed):
                put(space - rest * length, sequence + full, 1)
                placed, full = left, full + 1
            put(space, sequence + full, number - full)
            rank, left = rank + placed, left - placed
    return np.array(slots, np.int64).reshape(-1, 5)


def take_slots(slots: np.ndarray):
    """A task that gives ranked pieces their sequence and offset."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((slots[:, 1], slots[:, 0]))
        length, rank, sequence, offset, each = slots[order].T
        keys = (length << 44) | rank
        for batch in batches:
            mine, place = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = np.searchsorted(keys, (mine << 44) | place, "right") - 1
            step = place - rank[slot]
            batch = batch.append_column("sequence_id", pa.array(sequence[slot] + step // each[slot]))
            yield batch.append_column("offset", pa.array(offset[slot] + step % each[slot] * mine)).drop_columns(["rank"])
    return run


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` (doc_id, piece, length up to ``limit``; more columns are kept).

    Sequences are filled from offset 0 without gaps. An empty table gives an empty one.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``limit`` rows
    salts = -(-max(counts.values(), default=1) // RANKED_TOGETHER)
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = pieces.groupBy("length", "salt").count().select(
        "length", "salt", (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("rank", rank).join(before, ["length", "salt"])
    ranked = ranked.select(*(c for c in pieces.columns if c != "salt"), (F.col("rank") + F.col("before")).alias("rank"))
    names = [f for f in ranked.schema if f.name != "rank"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in names] + ["sequence_id long", "offset long"])
    return ranked.mapInArrow(take_slots(plan(counts, limit)), schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id: long, text) and pack them into sequences of at most ``limit`` tokens.

    Every document ends with ``end_id``; only documents of more than ``limit`` tokens are
    cut. The tokenizer (a file of the tokenizers library, read here, not by the tasks) must
    drop white space, and split there and between letters and punctuation. Returns for each piece doc_id,
    piece, start, length, ids_crc32, ids (null unless asked for), sequence_id and offset.
    Null and empty texts are a piece that holds the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    folder = run_dir(docs.sparkSession, "packing")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs.mapInArrow(token_pieces(tokenizer, limit, end_id, with_ids),
                    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<long>") \
        .write.parquet(f"{folder}/pieces")
    return pack(docs.sparkSession.read.parquet(f"{folder}/pieces"), limit)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), file).drop("ids")
