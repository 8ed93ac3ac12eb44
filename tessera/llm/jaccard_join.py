"""Near-duplicate texts: an exact n-gram Jaccard self-join that is aware of set sizes.

A text's set holds its distinct 5-word shingles. Two texts link when the Jaccard
similarity of their sets reaches the threshold. The join looks for links in
steps, each of which keeps every linked pair together:

1. Shingles get one global order, rarest first, by a fixed-size count sketch of
   all texts. Linked sets then share a shingle among their rarest ones.
2. Small ("light") sets are listed under fixed-size subsets (two shingles) of
   their rarest shingles, which few others share; large ("heavy") sets under
   single shingles. The boundary is the size up to which subsets cost less.
3. Each list is scanned once, as a stream. Its members are tied to the member
   with the fewest rarer shingles, never to each other, so a list of n sets
   gives n rows.
4. The sets around one such centre are compared by short bitmaps. A set close
   to an earlier one stands aside; all others become centres themselves. Bitmaps
   differ in no more places than their sets do, and their distance obeys the
   triangle inequality, so linked sets always stay in one neighbourhood. Many
   sets around one centre are dealt into blocks: each finds centres of its own,
   which then meet the sets of all blocks.
5. Within a neighbourhood, whole sets are intersected by block matrix products.

Copies of one set are a single node throughout, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import (SubstringHashes, flat_text, mix, sorted_groups, steps, word_spans)
from tessera.llm.components import components
from tessera.session import run_dir

SHINGLE_WORDS = 5
#: Counters of the sketch that orders shingles; its size doesn't grow with the data.
SKETCH_BITS = 20
SKETCH_SLICES = 16
#: Smallest and largest bitmap of a set, as powers of two; between them it has four to eight bits a shingle.
LEAST_BITS, MOST_BITS = 9, 17
#: A set stands aside for a centre if it differs from it by no more than this part of the centre's size.
ASIDE = 0.2
#: What it costs to compare two members of a list, in rows of the index.
COMPARE_COST = 16
#: Shingles and sets of one block, about; more are compared block by block.
BLOCK_SHINGLES = 1_500_000
BLOCK_SETS = 4096

_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    data, offsets = flat_text(column)
    for first, end in steps(offsets):
        part, bounds = data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        starts, stops = word_spans(part, bounds, _WORD)
        words = SubstringHashes(part, lower=True).of(starts, stops)
        texts = np.searchsorted(starts, bounds)
        full = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = np.zeros(full, np.uint64)
        for k, factor in enumerate(_FACTORS):
            shingles += words[k:k + full] * factor
        shingles = mix(shingles)
        for a, b in zip(texts[:-1].tolist(), texts[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a:b - SHINGLE_WORDS + 1])
            elif a < b:
                yield mix((words[a:b] * _FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]


def node_of(shingles: np.ndarray) -> int:
    """One id for equal sets."""
    return int(mix(mix(shingles ^ np.uint64(0x5bd1e995)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def signature(shingles: np.ndarray) -> bytes:
    """The set's size (8 bytes) and a bitmap in which every shingle flips one bit."""
    bits = 1 << min(MOST_BITS, max(LEAST_BITS, (4 * len(shingles) - 1).bit_length()))
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return len(shingles).to_bytes(8, "little") + np.packbits(odd.astype(bool), bitorder="little").tobytes()


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text with its set's node, size, smallest shingle and signature; last the task's counts."""
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    for batch in batches:
        rows: dict[str, list] = {"node": [], "size": [], "least": [], "signature": []}
        waiting, held = [], 0
        for shingles in shingle_sets(batch.column("text")):
            some = len(shingles) > 0
            rows["node"].append(node_of(shingles) if some else None)
            rows["size"].append(len(shingles))
            rows["least"].append(int(shingles[:1].view(np.int64)[0]) if some else None)
            rows["signature"].append(signature(shingles) if some else None)
            waiting.append(shingles)
            held += len(shingles)
            if held > 1 << SKETCH_BITS:
                counts += np.bincount(np.concatenate(waiting) >> np.uint64(64 - SKETCH_BITS), minlength=len(counts))
                waiting, held = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting) >> np.uint64(64 - SKETCH_BITS), minlength=len(counts))
        yield pa.record_batch([batch.column("doc_id"), pa.array(rows["node"], pa.int64()), pa.array(rows["size"], pa.int64()),
                               pa.array(rows["least"], pa.int64()), pa.array(rows["signature"], pa.binary()),
                               pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())], _DESCRIBED)
    if counts.any():
        parts = [x.astype(np.int32).tobytes() for x in np.split(counts, SKETCH_SLICES)]
        none = pa.nulls(SKETCH_SLICES, pa.int64())
        yield pa.record_batch([none, none, none, none, pa.nulls(SKETCH_SLICES, pa.binary()),
                               pa.array(range(SKETCH_SLICES), pa.int32()), pa.array(parts, pa.binary())], _DESCRIBED)


_DESCRIBED = ["doc_id", "node", "size", "least", "signature", "slice", "counts"]


def total_counts(described: DataFrame) -> np.ndarray:
    """The sketch of all texts. It is summed in two levels, so no task gets a row from each other task."""
    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(len(group["counts"].iloc[0]) // group["width"].iloc[0], np.int64)
        for x, width in zip(group["counts"], group["width"]):
            total += np.frombuffer(x, np.int32 if width == 4 else np.int64)
        return pd.DataFrame({"slice": [group["slice"].iloc[0]], "counts": [total.tobytes()], "width": [8]})

    schema = "slice int, counts binary, width int"
    parts = described.where("slice is not null").select("slice", "counts", F.lit(4).alias("width"))
    parts = parts.groupBy("slice", F.pmod(F.xxhash64("counts"), F.lit(32))).applyInPandas(add, schema)
    slices = {r["slice"]: np.frombuffer(r["counts"], np.int64) for r in parts.groupBy("slice").applyInPandas(add, schema).collect()}
    if not slices:
        return np.zeros(1 << SKETCH_BITS, np.int32)
    return np.minimum(np.concatenate([slices[k] for k in range(SKETCH_SLICES)]), 2**31 - 1).astype(np.int32)


def needed(size: int, percent: int) -> int:
    """Shingles that a set shares with any partner at least."""
    return -(-size * percent // 100)


def light_limit(shared: float, percent: int) -> int:
    """The largest size whose two-shingle subsets cost no more than its single shingles.

    A single shingle costs a row, and a comparison where other sets share it,
    which happens to the part ``shared`` of all shingles.
    """
    size = 3
    while math.comb(size - needed(size, percent) + 2, 2) <= (size - needed(size, percent) + 1) * (1 + COMPARE_COST * shared):
        size += 1
    return size - 1


def index_rows(counts: np.ndarray, light: int, percent: int):
    """A task that lists each set under its keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, sizes, nodes, lengths = [], [], [], [], []

            def add(found: np.ndarray, place: np.ndarray) -> None:
                keys.append(found)
                places.append(place)
                sizes.append(size)
                nodes.append(node)
                lengths.append(len(found))

            for shingles in shingle_sets(batch.column("text")):
                size = len(shingles)
                if size < 3:  # its only partners are equal sets
                    continue
                node = node_of(shingles)
                order = (counts[shingles >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64) << np.uint64(32)) | (shingles >> np.uint64(32))
                most = size - needed(size, percent) + 2
                rarest = np.argpartition(order, most - 1)[:most] if most < size else np.arange(size)
                rarest = shingles[rarest[np.argsort(order[rarest])]]
                if size <= light:
                    a, b = np.triu_indices(len(rarest), 1)
                    add(mix(rarest[a] + mix(rarest[b])), a + b)
                if size >= light * percent // 100:
                    add(rarest[:most - 1], np.arange(most - 1))
            if keys:
                yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)),
                                       pa.array(np.repeat((np.log(sizes) / math.log(100 / percent) + 1e-9).astype(np.int16), lengths)),
                                       pa.array(np.concatenate(places).astype(np.int32)),
                                       pa.array(np.repeat(np.array(nodes, np.int64), lengths))], ["key", "band", "place", "node"])
    return run


def tie_to_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lists sorted by key, band of sizes and place: each member with the first of its band and of the band below.

    Linked sets lie in one band or in neighbouring ones, so they share a centre.
    """
    key, band, centre, below = None, None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, bands, nodes = (batch.column(c).to_numpy() for c in ("key", "band", "node"))
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (bands[1:] != bands[:-1])
        new[0] = key != keys[0] or band != bands[0]
        first = np.flatnonzero(new)
        group = np.cumsum(new)  # 0: goes on from the last batch
        centres = np.concatenate([[centre or 0], nodes[first]])
        group_keys = np.concatenate([[keys[0] if key is None else key], keys[first]])
        group_bands = np.concatenate([[-9 if band is None else band], bands[first]]).astype(np.int64)
        under = np.zeros(len(centres), np.int64)
        has = np.zeros(len(centres), bool)
        under[0], has[0] = below or 0, below is not None
        has[1:] = (group_keys[1:] == group_keys[:-1]) & (group_bands[1:] == group_bands[:-1] + 1)
        under[1:] = centres[:-1]
        own, lower = nodes != centres[group], has[group]
        out = np.concatenate([nodes[own], nodes[lower]]), np.concatenate([centres[group][own], under[group][lower]])
        key, band, centre = keys[-1], bands[-1], int(centres[-1])
        below = int(under[-1]) if has[-1] else None
        if len(out[0]):
            pairs = pd.DataFrame({"node": out[0], "centre": out[1]}).drop_duplicates()
            yield pa.RecordBatch.from_pandas(pairs, preserve_index=False)


class Bitmaps:
    """The signatures of many sets, to find those that may lie near a centre.

    Two linked sets differ in at most (1 - t) / t shingles for each one of either, with t the
    threshold. If one of them stands aside for a centre, the other is hence at most that much
    farther from it, in bitmaps of any one width. Wider bitmaps are folded to the width compared.
    """

    def __init__(self, signatures: list[bytes], percent: int):
        self.signatures = signatures
        self.size = np.array([int.from_bytes(x[:8], "little") for x in signatures], np.int64)
        self.width = np.array([len(x) - 8 for x in signatures], np.int64)
        self.gap = (100 - percent) / percent
        #: Sizes of sets in question are at most this factor from the centre's, and widths at most ``spread``.
        self.ratio = 100 / ((1 - ASIDE) * percent) + 1e-9
        self.spread = 1 << math.ceil(math.log2(self.ratio))
        self.folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def at(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose bitmaps can be compared at ``width`` bytes, in order, and these bitmaps."""
        if width not in self.folded:
            rows, maps = [np.zeros(0, np.int64)], [np.zeros((0, width), np.uint8)]
            for wide in np.unique(self.width[(self.width >= width) & (self.width <= width * self.spread ** 2)]).tolist():
                rows.append(np.flatnonzero(self.width == wide))
                part = np.frombuffer(b"".join(self.signatures[i][8:] for i in rows[-1]), np.uint8).reshape(-1, wide)
                while part.shape[1] > width:
                    part = part[:, :part.shape[1] // 2] ^ part[:, part.shape[1] // 2:]
                maps.append(part)
            order = np.argsort(np.concatenate(rows))
            self.folded[width] = np.concatenate(rows)[order], np.concatenate(maps)[order].view(np.uint64 if width % 8 == 0 else np.uint8)
        return self.folded[width]

    def around(self, centre: bytes, first: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Rows from ``first`` on that belong to the centre's neighbourhood, and those of them that stand aside for it."""
        size, width = int.from_bytes(centre[:8], "little"), (len(centre) - 8) // self.spread
        own = np.frombuffer(centre, np.uint8, offset=8)
        while len(own) > width:
            own = own[:len(own) // 2] ^ own[len(own) // 2:]
        rows, maps = self.at(width)
        start = np.searchsorted(rows, first)
        rows = rows[start:]
        apart = np.bitwise_count(maps[start:] ^ own.view(maps.dtype)).sum(1, dtype=np.int64)
        sizes = self.size[rows]
        near = (apart <= ASIDE * size + self.gap * sizes + 1e-6) & (sizes <= size * self.ratio) & (size <= sizes * self.ratio)
        aside = near & (apart <= ASIDE * size) & (sizes >= (1 - ASIDE) * size) & (size >= (1 - ASIDE) * sizes)
        return rows[near], rows[aside]


def tie(nodes: np.ndarray, root: np.ndarray, one: int, near: np.ndarray) -> list[tuple[int, int]]:
    """Ties that bring ``near`` together with ``one``, a single one for all that share a root."""
    others = np.unique(root[near])
    others = others[others != root[one]]
    ties = [(nodes[root[one]], nodes[other]) for other in others]
    if ties:
        root[np.isin(root, others)] = root[one]
    return ties


def neighbourhoods(percent: int):
    """A task that gives ties (a, b) within each cell, at most one or two for each member.

    Where the cell is only one block of its centre's members, those that didn't stand aside follow, as ``a`` with ``centre``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "cell"):
            nodes, marks = table.column("node").to_numpy(), Bitmaps(table.column("signature").to_pylist(), percent)
            root = np.arange(len(nodes))
            aside = np.zeros(len(nodes), bool)
            ties = []
            for k in range(len(nodes) - 1):
                if not aside[k]:
                    near, close = marks.around(marks.signatures[k], k + 1)
                    ties += tie(nodes, root, k, near)
                    aside[close] = True
            if ties:
                a, b = np.array(ties, np.int64).T
                yield pa.record_batch([a, b, pa.nulls(len(a), pa.int64())], ["a", "b", "centre"])
            part = ~aside & (table.column("blocks").to_numpy() > 1)
            if part.any():
                yield pa.record_batch([nodes[part], nodes[part], table.column("centre").to_numpy()[part]], ["a", "b", "centre"])
    return run


def meet_centres(percent: int):
    """A task that gives ties between the centres (``leads``) and the other sets of each cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "cell"):
            nodes, signatures = table.column("node").to_numpy(), table.column("signature").to_pylist()
            leads = table.column("leads").to_numpy(zero_copy_only=False).astype(bool)
            root = np.arange(len(nodes))
            members = np.flatnonzero(~leads)
            others, ties = Bitmaps([signatures[i] for i in members], percent), []
            for k in np.flatnonzero(leads):
                ties += tie(nodes, root, k, members[others.around(signatures[k])[0]])
            if ties:
                a, b = np.array(ties, np.int64).T
                yield pa.record_batch([a, b], ["a", "b"])
    return run


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written and read again, so that Spark knows their size and broadcasts them only if they are small."""
    path = f"{run_dir(rows.sparkSession, 'blocks')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def member_blocks(ties: DataFrame, signatures: DataFrame, most: int) -> DataFrame:
    """``ties`` (node, centre) with their signature, in cells of about ``most`` members of one centre."""
    blocks = stored(ties.groupBy("centre").agg(F.ceil(F.count("*") / most).cast("int").alias("blocks")).where("blocks > 1"))
    around = ties.join(signatures, "node").join(blocks, "centre", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    around = around.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    return around.withColumn("cell", F.xxhash64("centre", "block"))


def centre_blocks(around: DataFrame, found: DataFrame, most: int) -> DataFrame:
    """Cells in which about ``most`` of the centres ``found`` (node, centre) meet one block of ``around``; together all meet all."""
    parts = stored(found.groupBy("centre").agg(F.ceil(F.count("*") / most).cast("int").alias("parts")))
    around = around.where("blocks > 1").join(parts, "centre")
    leads = around.join(found, ["node", "centre"], "left_semi").withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int"))
    leads = leads.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = around.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.xxhash64("centre", "block", "part").alias("cell")
    return leads.select(cell, "node", "signature", F.lit(True).alias("leads")).union(members.select(cell, "node", "signature", F.lit(False)))


def close_ties(ties: DataFrame, signatures: DataFrame, folder: str, percent: int = 75, most: int = BLOCK_SETS) -> DataFrame:
    """Ties (a, b) that keep linked sets together, for sets (node) around each centre.

    No task holds more than about ``most`` sets and as many centres at once.
    """
    around = member_blocks(ties, signatures, most)
    around.repartition("cell").sortWithinPartitions("cell", "node") \
        .mapInArrow(neighbourhoods(percent), "a long, b long, centre long").write.parquet(f"{folder}/near")
    near = ties.sparkSession.read.parquet(f"{folder}/near")
    found = near.where("centre is not null").select(F.col("a").alias("node"), "centre")
    near = near.where("centre is null").select("a", "b")
    if found.isEmpty():
        return near
    cells = centre_blocks(around, found, most).repartition("cell").sortWithinPartitions("cell", "node")
    return near.union(cells.mapInArrow(meet_centres(percent), "a long, b long"))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all sets of two blocks, by matrix products over slices of their common shingles."""
    shingles, place = np.unique(np.concatenate(left + right), return_inverse=True)
    uses = np.bincount(place, minlength=len(shingles)) > 1
    column = np.cumsum(uses) - 1
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    keep = uses[place]
    column, owner = column[place[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(left), len(right)), np.float32)
    width = max(64, (16 << 20) // (4 * (len(left) + len(right))))
    for start in range(0, int(uses.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        hits = np.zeros((len(left) + len(right), width), np.float32)
        hits[owner[a:b], column[a:b] - start] = 1
        out += hits[:len(left)] @ hits[len(left):].T
    return out


def exact_links(percent: int):
    """A task that finds the links of each cell: two blocks of a neighbourhood, or one with itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "cell"):
            nodes, copies, side = (table.column(c).to_numpy() for c in ("node", "copies", "side"))
            sets = [x for chunk in table.column("text").chunks for x in shingle_sets(chunk)]
            left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
            shared = overlaps([sets[i] for i in left], [sets[i] for i in right])
            size = np.array([len(x) for x in sets], np.float64)
            partners = np.zeros(len(nodes), np.int64)
            root = np.arange(len(nodes))
            for start in range(0, len(left), 256):
                rows, both = left[start:start + 256], shared[start:start + 256].astype(np.float64)
                link = 100 * both >= percent * (size[rows][:, None] + size[right][None] - both)
                link &= nodes[rows][:, None] != nodes[right][None]
                partners[rows] += link @ copies[right]
                if side.max() < 2:
                    partners[right] += link.T @ copies[rows]
                for i, row in zip(rows.tolist(), link):
                    if row.any():
                        met = np.unique(root[np.append(right[row], i)])
                        root[np.isin(root, met)] = met[0]
            linked = partners > 0
            if linked.any():
                yield pa.record_batch([nodes[linked], nodes[root[linked]], partners[linked]], ["a", "b", "partners"])
    return run


def near_duplicates(docs: DataFrame, percent: int = 75, most: int = BLOCK_SETS) -> DataFrame:
    """Link texts whose 5-word shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has a unique ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are separated by ASCII white space, A-Z count as a-z. Returns one row for
    each document: doc_id, n_shingles, component_id (the smallest doc_id reachable
    by links) and n_links (documents linked to it). Null texts and texts without
    words have no shingles and no links; fewer than five words are one shingle.
    A task compares about ``most`` sets at once with as many others.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs.mapInArrow(describe, "doc_id long, node long, size long, least long, signature binary, slice int, counts binary") \
        .write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    texts = described.where("slice is null")
    counts = total_counts(described)
    seen = texts.agg(F.approx_count_distinct("least"), F.approx_count_distinct("node")).first()
    light = light_limit(max(0.0, 1 - seen[0] / max(1, seen[1])), percent)

    index = docs.mapInArrow(index_rows(counts, light, percent), "key long, band short, place int, node long")
    index = index.repartition("key").sortWithinPartitions("key", "band", "place", "node")
    index.mapInArrow(tie_to_centres, "node long, centre long").distinct().write.parquet(f"{folder}/ties")
    ties = spark.read.parquet(f"{folder}/ties")
    ties = ties.union(ties.selectExpr("centre", "centre")).distinct()

    sets = texts.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature"), F.count("*").alias("copies"), F.max("size").alias("size"))
    groups = components(close_ties(ties, sets.select("node", "signature"), folder, percent, most), f"{folder}/neighbourhoods")

    members = groups.join(sets.drop("signature"), "node").withColumnRenamed("root", "hood")
    blocks = members.groupBy("hood").agg(F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / most)).cast("int").alias("blocks"))
    members = members.join(blocks, "hood").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # A block meets itself (side 2) and, as left (0) or right (1) side, every other one.
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "cell", F.xxhash64("hood", F.least("block", "other"), F.greatest("block", "other"))).withColumn(
        "side", F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1))
    cells = (docs.join(members.select("doc_id", "node", "copies", "cell", "side"), "doc_id")
             .select("cell", "side", "node", "copies", "text").repartition("cell").sortWithinPartitions("cell", "node"))
    cells.mapInArrow(exact_links(percent), "a long, b long, partners long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    classes = components(links, f"{folder}/classes")

    known = (sets.join(classes, "node", "left")
             .join(links.groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners")), "node", "left"))
    smallest = known.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    known = known.join(smallest, "root", "left").select(
        "node", F.coalesce("smallest", "doc_id").alias("component_id"),
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return texts.join(known, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, that of the smallest doc_id, with all columns."""
    first = near_duplicates(docs).where("component_id = doc_id").select(F.col("doc_id").alias("first_id"))
    return docs.join(first, docs["doc_id"] == first["first_id"], "left_semi")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: doc_id, n_shingles, component_id, n_links."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
