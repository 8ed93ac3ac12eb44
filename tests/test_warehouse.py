import os

from pyspark.sql import functions as F

from tessera.plans import warehouse as w


def test_facts_and_rejects_partition_the_extract(spark, data_root):
    for folder in ["sf0.001", "odd"]:
        s = w.star(spark, os.path.join(data_root, folder))
        ext = s.sales_extract.count()
        facts, rejects = s.sales_facts, s.sales_rejects
        assert facts.count() + rejects.count() == ext
        key = ["source_system", "source_transaction_id"]
        assert facts.select(*key).intersect(rejects.select(*key)).count() == 0
        total = facts.agg(F.sum("amount")).first()[0]
        per_level = s.time_agg_facts.groupBy("time_level").agg(F.sum("total_revenue").alias("t")).collect()
        assert {r["time_level"] for r in per_level} == set(w.LEVELS)
        assert all(r["t"] == total for r in per_level)


def test_same_customer_id_in_both_systems_gives_two_rows(spark):
    film = spark.createDataFrame([(7, "A", "B", "a@x", 1, None)],
                                 "customer_id long, first_name string, last_name string, email string, "
                                 "active int, create_date timestamp_ntz")
    music = spark.createDataFrame([(7, "C", "D", "c@x")],
                                  "customer_id long, first_name string, last_name string, email string")
    rows = w.dim_customer_frame(film, music).orderBy("customer_key").collect()
    assert [(r["customer_key"], r["source_system"]) for r in rows] == [(1, "FILM"), (2, "MUSIC")]


def test_calendar_has_every_day(spark):
    cal = w.dim_time_frame(spark)
    assert cal.count() == 9497
    assert cal.filter("time_key = 20240229").first()["day_of_week"] == "Thursday"
