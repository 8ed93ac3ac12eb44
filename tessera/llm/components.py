"""Connected components of a graph of any size, by contracting it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long); root is the smallest node that it reaches.

    Each turn links every node's larger neighbours to its smallest one, then every
    node and its smaller neighbours likewise. The number of turns grows with the
    logarithm of the longest path. Turns are written under ``folder``, a shared
    folder, which cuts the lineage. Self-links, repeated links and null ends do no harm.
    """
    spark = edges.sparkSession
    edges = edges.select("a", "b").where("a <> b")
    before = None
    for turn in range(64):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").selectExpr("b AS a", "least AS b").distinct()
        down = large.where("a <> b")
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = (down.join(least, "a").selectExpr("b AS a", "least AS b")
                 .union(least.select("a", "least")).where("a <> b").distinct())
        small.write.parquet(f"{folder}/turn-{turn}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/turn-{turn}")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                          F.count_distinct("a")).first()
        if after == before or after[0] == after[2] and not edges.join(
                edges.select(F.col("a").alias("b")), "b", "left_semi").take(1):
            break
        before = after
    roots = edges.selectExpr("a AS node", "b AS root")
    return roots.union(edges.selectExpr("b AS node", "b AS root").distinct())
