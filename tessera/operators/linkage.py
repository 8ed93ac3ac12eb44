"""Find spellings that differ in a few letters, and what is connected through them."""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import write_and_read

#: Names of one block that are compared one by one.
FEW = 64
#: Ways to leave letters out of a name that are listed; names with more of them are long.
MOST_WAYS = 1000


def similar_spellings(names: DataFrame, max_edits: int) -> DataFrame:
    """(block, name, other): different names of one ``block`` that are at most ``max_edits`` insertions, deletions and replacements apart.

    ``names`` has distinct (block, name). The names of a small block are all compared. In a large one, names are compared letter by
    letter only if they become equal by leaving out up to ``max_edits`` letters of each, or, if they are long, if they share a part.
    """
    sizes = names.groupBy("block").agg(F.count("*").alias("names")).where("names > 1")
    shared = names.join(sizes, "block")
    few, many = (shared.where(c).drop("names") for c in (F.col("names") <= FEW, F.col("names") > FEW))
    size, short = F.length("name"), max(n for n in range(MOST_WAYS) if comb(n, max_edits) <= MOST_WAYS)
    pairs = (few.join(few.withColumnRenamed("name", "other"), "block")
             .union(sharing_letters(many.where(size <= short + max_edits), max_edits))
             .union(sharing_parts(many.where(size > short), max_edits)))
    ordered = (size > F.length("other")) | ((size == F.length("other")) & (F.col("name") > F.col("other")))
    return pairs.where(ordered & (F.levenshtein("name", "other", max_edits) >= 0)).distinct()


def sharing_letters(names: DataFrame, max_edits: int) -> DataFrame:
    """(block, name, other): names of one block that become equal by leaving out up to ``max_edits`` letters of each, some of them repeatedly.

    Names that are ``max_edits`` apart always do: each edit is undone by leaving out one letter in one or both of them.
    """
    def shorter(texts: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(texts, lambda t: F.when(F.length(t) > 0, F.transform(
            F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))).otherwise(F.array(t)))))

    left = [F.array("name")]
    for _ in range(max_edits):
        left.append(shorter(left[-1]))
    keyed = names.select("block", "name", F.explode(F.array_distinct(F.transform(F.flatten(F.array(*left)), lambda t: F.xxhash64(t)))).alias("left"))
    return keyed.join(keyed.withColumnRenamed("name", "other"), ["block", "left"]).select("block", "name", "other")


def sharing_parts(names: DataFrame, max_edits: int) -> DataFrame:
    """(block, name, other): names of one block that share one of ``max_edits`` + 1 parts, into which the shorter one is cut, near the same place.

    So few edits leave one part of the shorter name as it is.
    """
    parts = max_edits + 1
    size = F.length("name")

    def begin(length: str, k: str) -> str:
        return f"int(floor({length} * {k} / {parts}))"

    cut = F.expr(f"transform(sequence(0, {max_edits}), k -> struct(k AS k, substring(name, {begin('length(name)', 'k')} + 1, {begin('length(name)', '(k + 1)')} - {begin('length(name)', 'k')}) AS part))")
    shorter = names.select("block", F.col("name").alias("other"), size.alias("size"), F.explode(cut).alias("p")).select("block", "other", "size", "p.*")
    # For each length of a shorter name and each of its parts: what stands near there in the longer one.
    near = F.expr(f"""flatten(transform(sequence(greatest(0, length(name) - {max_edits}), length(name)), n -> flatten(transform(sequence(0, {max_edits}), k ->
        transform(sequence(-{max_edits}, {max_edits}), d -> struct(n AS size, k AS k, {begin('n', 'k')} + d AS at, {begin('n', '(k + 1)')} - {begin('n', 'k')} AS length))))))""")
    longer = names.select("block", "name", F.explode(near).alias("p")).where((F.col("p.at") >= 0) & (F.col("p.at") + F.col("p.length") <= size))
    longer = longer.select("block", "name", "p.size", "p.k", F.substring("name", F.col("p.at") + 1, F.col("p.length")).alias("part")).distinct()
    pairs = longer.join(shorter, ["block", "size", "k", "part"])
    return pairs.select("block", "name", "other")


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long); root is the smallest node that it is connected with.

    In each round every node joins the smallest of itself and its neighbours, and goes on to where that one goes. What is left is a
    smaller graph of the nodes that were joined, with the same smallest nodes. Rounds are written to ``folder``, in shared storage.
    """
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    roots = write_and_read(roots, f"{folder}/roots-0")
    left = write_and_read(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), f"{folder}/links-0")
    turn = 0
    while not left.isEmpty():
        turn += 1
        step = left.union(left.select("b", "a")).groupBy("a").agg(F.least("a", F.min("b")).alias("up"))
        step = write_and_read(step.join(step.select(F.col("a").alias("up"), F.col("up").alias("top")), "up").select(F.col("a").alias("root"), "top"), f"{folder}/steps-{turn}")
        roots = write_and_read(roots.join(step, "root", "left").select("node", F.coalesce("top", "root").alias("root")), f"{folder}/roots-{turn}")
        ends = left.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b")
        left = write_and_read(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a <> b").distinct(), f"{folder}/links-{turn}")
    return roots
