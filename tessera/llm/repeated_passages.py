"""Remove passages that occur more than once, byte by byte, across a whole corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else, in another text or in the same one. The corpus is far too large
for one suffix array, so equal strings are first brought together:

1. Every string of ``length`` bytes has an anchor, the place of its smallest
   16-byte hash. Neighbouring strings mostly share it, so one row stands for a
   run of about a hundred starts. Equal strings get equal keys.
2. Runs with equal bytes repeat as a whole. Only different runs under one key
   need a closer look, once for each different content.
3. Their bytes go into blocks of a few MB. Each block gets a run-compressed
   Burrows-Wheeler transform. Match lengths are sampled at the ends of its runs
   alone and streamed along the text from there.
4. A key with more content than a block holds (a passage in very many different
   surroundings) is settled by counting its strings one by one, which Spark
   spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrow_text import SubstringHashes, flat_text, mix, sorted_groups, steps
from tessera.session import run_dir

ANCHOR_BYTES = 16
#: Content of one index block; a key of more is settled string by string.
BLOCK_BYTES = 4 << 20
#: Bytes that follow each content in a block and spell its number in octal digits, 0xF8 to 0xFF; no UTF-8 text has these.
MARK_BYTES = 7


def anchors(hashes: SubstringHashes, size: int, length: int) -> np.ndarray:
    """For each start, the place of the smallest anchor hash within ``length`` bytes; the first of equal ones."""
    values = mix(hashes.raw(slice(0, size - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, size + 1)))
    values = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    width, span = length - ANCHOR_BYTES + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    if span < width:
        values = np.minimum(values[:len(values) - (width - span)], values[width - span:])
    return (values & np.uint64(0xFFFFFFFF)).astype(np.int64)


def runs(length: int):
    """A task that gives the runs of starts of each text, with key and content hash."""
    half = (length - ANCHOR_BYTES) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            data, offsets = flat_text(batch.column("text"))
            for a, b in steps(offsets):
                part, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                starts = bounds[1:] - bounds[:-1] - length + 1  # of each text
                long = np.flatnonzero(starts > 0)
                if not len(long):
                    continue
                hashes = SubstringHashes(part)
                anchor = anchors(hashes, len(part), length)
                valid = np.zeros(len(anchor) + 1, np.int8)
                valid[bounds[:-1][long]] += 1
                valid[bounds[:-1][long] + starts[long]] -= 1
                valid = np.cumsum(valid[:-1]).astype(bool)
                place = np.arange(len(anchor))
                late = anchor - place >= half
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (late[1:] != late[:-1]) | ~valid[:-1]
                new[bounds[:-1][long]] = True
                first = np.flatnonzero(new & valid)
                last = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True))
                core = np.where(late[first], anchor[first] - half, anchor[first])
                key = hashes.of(core, core + half + ANCHOR_BYTES) + late[first].astype(np.uint64)
                content = mix(hashes.of(first, last + length) + (anchor[first] - first).astype(np.uint64))
                text = np.searchsorted(bounds, first, "right") - 1
                yield pa.record_batch([key.view(np.int64), content.view(np.int64), ids[a:b][text],
                                       (first - bounds[text]).astype(np.int32), (last - first + 1).astype(np.int16)],
                                      ["key", "content", "doc_id", "start", "starts"])
    return run


def cut_contents(length: int):
    """A task that cuts the bytes of open runs out of their texts, or hashes their strings one by one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            lists = batch.column("open")
            owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
            fields = {f.name: x for f, x in zip(lists.type.value_type, lists.flatten().flatten())}
            start, count, key, single = (fields[n].to_numpy(zero_copy_only=False) for n in ("start", "starts", "key", "single"))
            place = offsets[owner] + start
            whole = np.flatnonzero(~single)
            if len(whole):
                pieces = [data[p:p + c + length - 1].tobytes() for p, c in zip(place[whole].tolist(), count[whole].tolist())]
                yield pa.record_batch([key[whole], ids[owner[whole]], start[whole], pa.array(pieces, pa.binary())],
                                      ["key", "doc_id", "start", "bytes"])
            for text in np.unique(owner[single]):
                mine = np.flatnonzero((owner == text) & single)
                hashes = SubstringHashes(data[offsets[text]:offsets[text + 1]])
                starts = np.concatenate([np.arange(s, s + c) for s, c in zip(start[mine].tolist(), count[mine].tolist())])
                yield pa.record_batch([hashes.of(starts, starts + length).view(np.int64), np.full(len(starts), ids[text]),
                                       starts.astype(np.int32), pa.nulls(len(starts), pa.binary())], ["key", "doc_id", "start", "bytes"])
    return run


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes or more."""
    size = len(data)
    rank = np.zeros(size + 8, np.uint64)
    rank[:size] = data
    for shift in (1, 2, 4):
        rank[:-shift] = (rank[:-shift] << np.uint64(8 * shift)) | rank[shift:]
    rank, seen = rank[:size], 8
    while True:
        order = np.argsort(rank)
        values = rank[order]
        dense = np.empty(size, np.uint64)
        dense[order] = np.cumsum(np.append(1, values[1:] != values[:-1]))
        if seen >= depth or dense[order[-1]] == size:
            return order
        rank = dense << np.uint64(32)
        rank[:-seen] |= dense[seen:]
        seen *= 2


def common_prefix(hashes: SubstringHashes, a: np.ndarray, b: np.ndarray, size: int, most: int) -> np.ndarray:
    """Length of the common prefix of suffixes a and b, up to ``most``."""
    known = np.zeros(len(a), np.int64)
    step = 1 << (most.bit_length() - 1)
    while step:
        tried = known + step
        fits = np.maximum(a, b) + tried <= size
        x, y, t = a[fits], b[fits], tried[fits]
        equal = hashes.raw(x, x + t) == hashes.raw(y, y + t)
        known[np.flatnonzero(fits)[equal]] = t[equal]
        step >>= 1
    return known


def match_lengths(data: np.ndarray, depth: int) -> np.ndarray:
    """For each place, the longest match of its suffix with any other suffix (exact below ``depth``).

    Only where the transform's letter changes is a suffix compared with its
    neighbour in the suffix order. Within a run of one letter, the match is that of the
    place before less one byte, so streaming the samples along the text gives all lengths.
    """
    order = suffix_order(data, depth)
    letters = data[order - 1]
    ends = np.flatnonzero((letters[1:] != letters[:-1]) | (order[1:] == 0) | (order[:-1] == 0))
    lower, upper = order[ends], order[ends + 1]
    sample = common_prefix(SubstringHashes(data), lower, upper, len(data), depth)
    longest = np.zeros(len(data), np.int64)
    for places, edge in ((upper, order[0]), (lower, order[-1])):
        reach = np.full(len(data), -1, np.int64)
        reach[places] = places + sample
        reach[edge] = edge
        last = np.maximum.accumulate(np.where(reach >= 0, np.arange(len(data)), 0))
        longest = np.maximum(longest, reach[last] - np.arange(len(data)))
    return longest


def repeats_in_blocks(length: int):
    """A task that indexes blocks of whole keys and gives the spans of starts that repeat within them."""
    def solve(tables: list[pa.Table]) -> pa.RecordBatch | None:
        table = pa.concat_tables(tables).combine_chunks()
        data, offsets = flat_text(table.column("bytes").chunk(0))
        sizes = offsets[1:] - offsets[:-1]
        number = np.arange(len(sizes))
        begin = offsets[:-1] + MARK_BYTES * number
        block = np.empty(len(data) + MARK_BYTES * len(sizes), np.uint8)
        block[np.repeat(MARK_BYTES * number, sizes) + np.arange(len(data))] = data
        for k in range(MARK_BYTES):
            block[begin + sizes + k] = 0xF8 | ((number >> (3 * k)) & 7)
        repeated = match_lengths(block, 2 * length + 8) >= length
        owner = np.searchsorted(begin, np.flatnonzero(repeated), "right") - 1
        place = np.flatnonzero(repeated) - begin[owner]
        fits = place + length <= sizes[owner]
        owner, place = owner[fits], place[fits]
        if not len(owner):
            return None
        new = np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1))
        first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))
        start = table.column("start").to_numpy()[owner[first]] + place[first]
        return pa.record_batch([table.column("doc_id").to_numpy()[owner[first]], start.astype(np.int32),
                                (start + place[last] - place[first] + length).astype(np.int32)], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in sorted_groups(batches, "key"):
            held.append(table)
            size += table.nbytes
            if size >= BLOCK_BYTES:
                found = solve(held)
                held, size = [], 0
                if found:
                    yield found
        if held and (found := solve(held)):
            yield found
    return run


def left_over(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int, int]]:
    """What the spans leave of each text, the number of bytes removed and of places where they were."""
    data, offsets = flat_text(batch.column("text"))
    for k, mine in enumerate(batch.column("spans").to_pylist()):
        text = data[offsets[k]:offsets[k + 1]]
        if not mine:
            yield text.tobytes(), 0, 0
            continue
        cover = np.zeros(len(text) + 1, np.int32)
        np.add.at(cover, [s["start"] for s in mine], 1)
        np.add.at(cover, [s["end"] for s in mine], -1)
        gone = np.cumsum(cover[:-1]) > 0
        yield text[~gone].tobytes(), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of the texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat_text(batch.column("text"))
        kept, removed, parts = zip(*left_over(batch))
        yield pa.record_batch([batch.column("doc_id"), pa.array(offsets[1:] - offsets[:-1]), pa.array(removed, pa.int64()),
                               pa.array(parts, pa.int64()), pa.array(kept, pa.binary())],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of ``text`` and leave all other columns; characters that were cut through go too."""
    for batch in batches:
        texts = pa.array([kept.decode("utf-8", "ignore") for kept, _, _ in left_over(batch)], batch.column("text").type)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts).drop_columns(["spans"])


def repeated_spans(docs: DataFrame, folder: str, length: int) -> DataFrame:
    """Byte spans (doc_id, start, end) that together cover every repeated string; they may overlap."""
    spark = docs.sparkSession
    key = Window.partitionBy("key")
    turn = key.orderBy("content", "doc_id", "start")
    found = docs.mapInArrow(runs(length), "key long, content long, doc_id long, start int, starts short")
    found = found.select("*", F.lag("content").over(turn).alias("before"), F.lead("content").over(turn).alias("after"),
                         F.min("content").over(key).alias("low"), F.max("content").over(key).alias("high"),
                         F.sum(F.col("starts") + length).over(key).alias("size"))
    found = found.select(
        "key", "doc_id", "start", "starts", (F.col("size") > BLOCK_BYTES).alias("single"),
        (F.col("before").eqNullSafe(F.col("content")) | F.col("after").eqNullSafe(F.col("content"))).alias("whole"),
        ((F.col("low") < F.col("high")) & ~F.col("before").eqNullSafe(F.col("content"))).alias("open"))
    found.where("whole or open").write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")

    listed = found.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("start", "starts", "key", "single")).alias("open"))
    docs.join(listed, "doc_id").mapInArrow(cut_contents(length), "key long, doc_id long, start int, bytes binary") \
        .write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    blocks = contents.where("bytes is not null").repartition("key").sortWithinPartitions("key")
    singles = contents.where("bytes is null").select("key", "doc_id", "start")
    often = singles.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return (found.where("whole").selectExpr("doc_id", "start", f"int(start + starts + {length - 1}) AS end")
            .union(blocks.mapInArrow(repeats_in_blocks(length), "doc_id long, start int, end int"))
            .union(singles.join(often, "key").selectExpr("doc_id", "start", f"int(start + {length}) AS end")))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte of ``text`` that a repeated string of ``length`` bytes covers.

    ``docs`` has a unique ``doc_id`` (long) and ``text``; other columns are ignored. All
    occurrences go, the first included, and are judged on the input. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes;
    a cut may fall inside a character). Null texts count as empty; texts below ``length`` stay.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return with_spans(docs, length).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def with_spans(docs: DataFrame, length: int) -> DataFrame:
    spans = repeated_spans(docs.select("doc_id", "text"), run_dir(docs.sparkSession, "repeats"), length)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(spans, "doc_id", "left")


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and all other columns as they are."""
    row = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    packed = docs.select(F.col("doc_id").cast("long"), "text", row)
    done = with_spans(packed, length).mapInArrow(cut_text, packed.schema)
    return done.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without repeated 200-byte strings, as sizes and a digest."""
    done = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
