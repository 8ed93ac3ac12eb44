"""Share the common beginnings of conversations.

Conversations that begin with the same turns share the nodes of a trie, so a model has to
read those turns only once. Sums over whole subtrees are taken band by band: inside a band of
a fixed number of depths each node adds to its ancestors there, all bands at once; then
the finished sums of each band's top nodes pass on to the band above. With bands as high as
the root of the greatest depth, neither the steps nor the rows of a node exceed it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import write_and_read

#: Ids that are joined into one piece of text before they are hashed in order.
IDS_TOGETHER = 10_000
NO_ENDS = hashlib.sha256().hexdigest()


def with_nodes(turns: DataFrame, height: int) -> DataFrame:
    """Add to each turn its node, the node above, and its path: the nodes of its band from the top down to itself.

    A node stands for all turns up to a depth. It is a 128-bit hash: each turn is hashed
    together with its depth, and the hashes are combined.
    """
    upto = Window.partitionBy("conv_id").orderBy("depth")
    turns = turns.select("conv_id", "depth", "words", *[F.when(F.col("depth") == 0, 0).otherwise(
        F.xxhash64(F.lit(seed), "depth", "role", "text")).alias(f"h{seed}") for seed in (1, 2)])
    turns = turns.withColumn("node", F.struct(*[F.bit_xor(f"h{seed}").over(upto).alias(f"h{seed}") for seed in (1, 2)])).drop("h1", "h2")
    band = F.collect_list("node").over(upto.rowsBetween(1 - height, 0))
    return turns.select("*", F.lag("node").over(upto).alias("parent"), F.lead("depth").over(upto).isNull().alias("last"),
                        band.alias("recent")).withColumn("path", F.slice("recent", -(F.col("depth") % height + 1), F.col("depth") % height + 1)).drop("recent")


def hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the joined ids of each node; its pieces come one after the other."""
    node, state = None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int64()), pa.array([state.hexdigest()])], ["h1", "h2", "ends_sha256"])

    for batch in batches:
        for h1, h2, ids in zip(*(batch.column(c).to_pylist() for c in ("h1", "h2", "ids"))):
            if (h1, h2) == node:
                state.update(b",")
            else:
                if node:
                    yield done()
                node, state = (h1, h2), hashlib.sha256()
            state.update(ids.encode())
    if node:
        yield done()


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of the ids of the conversations that end at each node.

    A digest must read its ids in one go, however many there are; so they come to it joined in pieces, sorted, and pass through.
    """
    block = F.col("conv_id") - F.pmod("conv_id", F.lit(IDS_TOGETHER))
    pieces = ends.groupBy("node", block.alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    pieces = pieces.select("node.h1", "node.h2", "block", "ids").repartition("h1", "h2").sortWithinPartitions("h1", "h2", "block")
    return pieces.mapInArrow(hash_in_order, "h1 long, h2 long, ends_sha256 string").select(F.struct("h1", "h2").alias("node"), "ends_sha256")


def sum_subtrees(nodes: DataFrame, folder: str, height: int, bands: int) -> DataFrame:
    """(node, leaf, saved): the sums of ``leaf`` and ``saved`` over each node and all below it."""
    sums = [F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")]

    def up_the_band(rows: DataFrame) -> DataFrame:
        return rows.select("band", F.explode("path").alias("node"), "leaf", "saved").groupBy("band", "node").agg(*sums)

    own = write_and_read(up_the_band(nodes), f"{folder}/sums", ["band"])
    total = own.drop("band")
    for band in range(bands - 1, 0, -1):
        here = own.where(F.col("band") == band).drop("band")
        if band < bands - 1:
            here = here.union(passed)
        tops = nodes.where((F.col("band") == band) & (F.col("depth") == band * height)).select("node", "parent")
        finished = here.join(tops, "node").groupBy(F.col("parent").alias("node")).agg(*sums)
        above = nodes.where(F.col("band") == band - 1).select("band", "node", "path")
        passed = write_and_read(up_the_band(finished.join(above, "node")).drop("band"), f"{folder}/passed-{band - 1}")
        total = total.union(passed)
    return total.groupBy("node").agg(*sums)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row for each node.

    ``turns`` has conv_id, turn, role and text; turns follow each other by turn (null first), then role and text, so
    repeated rows are turns of their own. Null roles and texts count as empty, rows without
    conv_id are left out, other columns are ignored. ``conversations`` (conv_id) may name some without turns.

    A node of depth d stands for its members: the conversations that begin with the same d turns; the root has all.
    Returns conv_id (the smallest member), depth, parent_conv_id (that of the node above; null for the root), n_convs
    (members), n_children, n_leaves (childless nodes among itself and all below), saved_tokens (words that need not be read again, for itself
    and all below) and ends_sha256 (of the ids of members with just d turns, sorted, joined by commas). No conversations
    give no nodes. The turns of one conversation are numbered in one task, which spills to disk if they are many.
    """
    folder = run_dir(turns.sparkSession, "prefix_trie")
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select(F.col("conv_id").cast("long")))
    deepest = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    height = math.isqrt(deepest) + 1
    depth = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    words = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")).cast("long")
    roots = known.where("conv_id IS NOT NULL").distinct().select("conv_id", F.lit(0).alias("depth"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(0).cast("long").alias("words"))
    placed = with_nodes(turns.select("conv_id", depth.alias("depth"), "role", "text", words.alias("words")).union(roots), height)
    placed = write_and_read(placed, f"{folder}/turns")
    members = placed.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
                                        F.any_value("parent").alias("parent"), F.any_value("path").alias("path"))
    members = write_and_read(members, f"{folder}/members")
    children = members.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = members.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = members.join(children, "node", "left").join(above, "parent", "left").na.fill(0, ["n_children"])
    nodes = nodes.select("node", "parent", "path", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.floor(F.col("depth") / height).cast("int").alias("band"),
                 (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    nodes = write_and_read(nodes, f"{folder}/nodes", ["band"])
    totals = sum_subtrees(nodes, folder, height, deepest // height + 1).select("node", F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    ends = digests_of_ends(placed.where("last").select("node", "conv_id"))
    return nodes.join(totals, "node").join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
