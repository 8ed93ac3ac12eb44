"""Replayed rows, and rows whose parent is missing."""

from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.plans.lessons import author_modules_frame, build_catalog
from tessera.plans.quality import orphans


def optimized(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_only_rows_with_repeated_keys_are_compared(spark, monkeypatch):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (3, "c"), (None, "d"), (None, "d"), (None, None)]
    frame = spark.createDataFrame(rows, "id long, text string")
    once, repeated = relational.split_repeated(frame, ["id"])
    assert [tuple(r) for r in once.collect()] == [(3, "c")] and repeated.count() == 8
    assert "Aggregate" not in optimized(once)
    for most in (relational.MOST_REPEATED, 0):
        monkeypatch.setattr(relational, "MOST_REPEATED", most)
        found = [tuple(r) for r in relational.drop_replays(frame, ["id"]).collect()]
        assert len(found) == 6 and set(found) == set(rows)


def test_only_values_without_a_parent_are_counted(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,)], "x long")
    found = orphans(child, "x", spark.createDataFrame([(2,), (2,), (None,)], "y long"), "y", "r")
    assert sorted(map(tuple, found.collect())) == [("r", 1, 2), ("r", 3, 1)]
    assert optimized(found).count("Aggregate") == 1


def test_references_of_the_catalog_need_no_aggregate(spark):
    module = spark.createDataFrame([("s", 1, "b"), ("s", 2, "a"), (None, 3, "a"), ("s", 4, None)], "subject string, number long, title string")
    author = spark.createDataFrame([(1,), (2,)], "aid long")
    taught = spark.createDataFrame([(1, "s", 1), (1, "s", 1), (1, "s", 2), (1, None, 3), (2, "s", 4), (3, "s", 1), (1, "t", 1)], "aid long, subject string, number long")
    before = taught.select("subject", "number", F.col("subject").alias("prereq_subject"), F.col("number").alias("prereq_number"))
    built = build_catalog({"module": module, "author": author, "author_module_mapping": taught, "module_prerequisite": before})
    assert built["module_prerequisite"].count() == 6 and built["author_module_mapping"].count() == 4
    assert "Aggregate" not in optimized(built["module_prerequisite"])
    lists = author_modules_frame(author, module, taught)
    assert sorted(map(tuple, lists.collect())) == [(1, "a; b", 3), (2, "", 1)]
    assert optimized(lists).count("Aggregate") == 1


def test_keys_that_seldom_repeat_are_dealt_out_by_number(spark, monkeypatch):
    monkeypatch.setattr(relational, "SPREAD_ROWS", 100)
    frame = spark.range(1500).select((F.col("id") % 1400).alias("id"))
    held = relational.spread(frame, ["id"]).groupBy("id").count().groupBy(F.spark_partition_id()).count().collect()
    assert len(held) == 15 and max(r["count"] for r in held) < 200
    assert relational.split_repeated(frame, ["id"])[1].count() == 200
    assert relational.spread(frame, ["id"], rows=100) is frame
