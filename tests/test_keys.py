import random

from pyspark.sql import functions as F

from tessera.operators.keys import consecutive_ids, lookup_first_match
from tessera.operators.members import get_or_create


def test_consecutive_ids_do_not_depend_on_partitioning(spark):
    # half of the rows share one value, some have none
    rows = [(i, "k10" if i % 2 else f"k{random.Random(i).randint(0, 40):02d}" if i % 5 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, grp string")
    expected = {r[0]: n + 1 for n, r in enumerate(sorted(rows, key=lambda r: (r[1] or "", r[0])))}
    for parts in (1, 7, 200):
        got = consecutive_ids(df.repartition(parts), ["grp", "id"], "rid", start=100)
        ids = {r["id"]: r["rid"] for r in got.collect()}
        assert ids == {k: v + 100 for k, v in expected.items()}


def test_lookup_with_null_keys_uses_default(spark):
    facts = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "zz")], "v long, name string")
    dim = spark.createDataFrame([(5, "a"), (3, "a"), (7, "b")], "cid long, name string")
    out = lookup_first_match(facts, dim, ["name"], ["name"], "cid", "cid", default=1)
    assert {r["v"]: r["cid"] for r in out.collect()} == {1: 3, 2: 1, 3: 7, 4: 1}


def test_get_or_create_adds_each_unseen_member_once(spark):
    members = spark.createDataFrame([(1, "Unknown", None), (2, "Ann", None)], "id long, name string, phone string")
    # two requests name the same new customer; one request matches Ann with a NULL phone
    requests = spark.createDataFrame([(10, "Bob", "555"), (11, "Ann", None), (12, "Bob", "555")],
                                     "visit_id long, name string, phone string")
    resolved, new = get_or_create(members, requests, ["name", "phone"], "id", "visit_id")
    assert [tuple(r) for r in new.select("name", "phone", "id").collect()] == [("Bob", "555", 3)]
    assert {r["visit_id"]: r["id"] for r in resolved.collect()} == {10: 3, 11: 2, 12: 3}
