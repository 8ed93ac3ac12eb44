"""Encode and decode with a SentencePiece model through the tokenizers library.

The model file is parsed, and normaliser, white-space marker, scores and byte fallback are
rebuilt as a tokenizers pipeline. Texts are encoded word by word, each distinct word once,
and every distinct word is also given to the SentencePiece library, so that a
difference between the two would show in the result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import steps
from tessera.llm.word_cache import WordEncoder

#: Token ids that are decoded at once.
DECODED_IDS = 1 << 18

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, UNUSED, BYTE = 1, 2, 3, 5, 6
UNIGRAM, BPE = 1, 2


def rebuild(model: bytes):
    """A tokenizers.Tokenizer that encodes words which begin with their space, as the SentencePiece model does."""
    from sentencepiece import sentencepiece_model_pb2
    from tokenizers import Tokenizer, decoders, models, normalizers

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    pieces = [(p.piece, p.score) for p in proto.pieces]
    unknown = next(k for k, p in enumerate(proto.pieces) if p.type == UNKNOWN)
    has_bytes = any(p.type == BYTE for p in proto.pieces)
    if proto.trainer_spec.model_type == UNIGRAM:
        tokenizer = Tokenizer(models.Unigram(pieces, unknown, has_bytes))
    elif proto.trainer_spec.model_type == BPE:
        usable = {p.piece: k for k, p in enumerate(proto.pieces) if p.type not in (UNKNOWN, CONTROL, UNUSED, BYTE)}
        merges = [(-pieces[k][1], usable[w[:i]], usable[w[i:]], w[:i], w[i:]) for w, k in usable.items()
                  for i in range(1, len(w)) if w[:i] in usable and w[i:] in usable]
        tokenizer = Tokenizer(models.BPE({w: k for k, (w, _) in enumerate(pieces)}, [m[3:] for m in sorted(merges)],
                                         unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=has_bytes))
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = [normalizers.Precompiled(proto.normalizer_spec.precompiled_charsmap)] if proto.normalizer_spec.precompiled_charsmap else []
    if proto.normalizer_spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace("  ", " "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


def split_before_spaces(column: pa.Array) -> pa.Array:
    """Lists of words, each with the spaces before it; a text gets one space in front."""
    mark = next(m for m in map(chr, range(0xFDD0, 0xFDF0)) if not pc.any(pc.match_substring(column, m)).as_py())  # noncharacters
    spaced = pc.if_else(pc.equal(pc.binary_length(column), 0), column, pc.binary_join_element_wise(" ", column, ""))
    return pc.split_pattern(pc.replace_substring_regex(spaced, "([^ ]) ", "\\1" + mark + " "), mark)


def encode_task(model: bytes, threads: int, with_ids: bool):
    """A task that encodes whole texts and checks each distinct word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        from sentencepiece import SentencePieceProcessor

        tokenizer, other = rebuild(model), SentencePieceProcessor(model_proto=model)
        front = other.encode("a")  # words come after another one, as within a text

        def encode(words: list[str]) -> list[list[int]]:
            """The ids of each word, then whether the other library agrees and whether decoding gives the word back."""
            ids = [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            same = [x[len(front):] for x in other.encode(["a" + w for w in words], num_threads=threads)]
            back = tokenizer.decode_batch(ids, skip_special_tokens=False)
            return [[*i, (i == s) + 2 * (b == w)] for w, i, s, b in zip(words, ids, same, back)]

        encoder = WordEncoder(split_before_spaces, encode, flags=True)
        for batch in batches:
            at = 0
            for ids, bounds, verdicts in encoder(batch.column("text")):
                rows = len(bounds) - 1
                cuts = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                yield pa.record_batch(
                    [batch.column("doc_id").slice(at, rows), pa.array(np.diff(bounds)),
                     pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in cuts], pa.int64()),
                     pa.array(verdicts & 1 == 1), pa.array(verdicts & 2 == 2),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int64())) if with_ids else pa.nulls(rows, pa.list_(pa.int64())),
                     batch.column("text").slice(at, rows)],
                    ["doc_id", "n_tokens", "ids_crc32", "same_as_sentencepiece", "decodes_back", "ids", "text"])
                at += rows
    return run


def encode_texts(docs: DataFrame, model_file: str, threads: int = 1, with_ids: bool = True) -> DataFrame:
    """Token ids of each text under a SentencePiece model whose pieces hold spaces only at their start.

    ``docs`` has doc_id (long) and text; other columns are ignored. The model file is read here, not by the
    tasks; ``threads`` are used by each task. Returns doc_id, n_tokens, ids_crc32 (little-endian unsigned 32-bit
    ids), same_as_sentencepiece, decodes_back (both looked at word by word), ids and text. Null and empty texts have no tokens.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(encode_task(model, threads, with_ids), "doc_id long, n_tokens long, ids_crc32 long, "
                           "same_as_sentencepiece boolean, decodes_back boolean, ids array<long>, text string")


def piece_bytes(tokenizer) -> pa.Array:
    """What each token stands for in a text."""
    ids = range(tokenizer.get_vocab_size())
    texts = tokenizer.decode_batch([[k] for k in ids], skip_special_tokens=False)
    single = [re.fullmatch("<0x([0-9A-F]{2})>", tokenizer.id_to_token(k)) for k in ids]
    return pa.array([bytes.fromhex(b[1]) if b else t.encode() for b, t in zip(single, texts)], pa.large_binary())


def joined_pieces(pieces: pa.Array, column: pa.Array) -> pa.Array:
    """The text of each list of ids in ``column``; raises ArrowInvalid if single bytes don't make up letters."""
    found = pieces.take(column.flatten())
    bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False))]).astype(np.int64)
    data = found.buffers()[2] or pa.py_buffer(b"")
    return pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends[bounds]), data]).cast(pa.large_string())


def id_steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with at most DECODED_IDS ids, or one row."""
    lengths = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False)
    for first, end in steps(np.append(0, np.cumsum(lengths, dtype=np.int64)), DECODED_IDS):
        yield batch.slice(first, end - first)


def decode_texts(encoded: DataFrame, model_file: str, column: str = "text") -> DataFrame:
    """The rows of ``encoded`` with the text of their ``ids`` in ``column``, in place of one of that name; null ids give an empty text."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = rebuild(model)
        pieces = piece_bytes(tokenizer)
        for batch in (part for whole in batches for part in id_steps(whole)):
            try:
                texts = joined_pieces(pieces, batch.column("ids"))
            except pa.ArrowInvalid:
                texts = pa.array(tokenizer.decode_batch([x or [] for x in batch.column("ids").to_pylist()], skip_special_tokens=False), pa.large_string())
            yield pa.record_batch([*batch.columns, pc.utf8_slice_codeunits(texts, 1).cast(pa.string())], [*batch.schema.names, column])
    rows = encoded.drop(column)
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(column, T.StringType())]))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens with their number and digest, whether SentencePiece gives the same, and whether the whole text comes back from them."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    threads = int(spark.conf.get("spark.task.cpus", "1"))
    decoded = decode_texts(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), file, threads), file, "decoded")
    return decoded.select("doc_id", "n_tokens", "ids_crc32", "same_as_sentencepiece",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_back"), "ids")
