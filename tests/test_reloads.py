"""Loads and stores that run again into one place, and figures at their limits."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import lessons, shop, visits
from tessera.plans.documents import DocumentStore
from tessera.plans.warehouse import warehouse_load_job
from tessera.sources.tables import read_table


def test_visit_load_runs_again_and_keeps_old_tables_when_a_check_fails(spark, sf001, tmp_path, monkeypatch):
    raw = read_table(spark, sf001, "visit_log").where("visit_id % 20 = 0")
    for _ in range(2):
        rows = visits.visit_log_load_job(spark, raw, str(tmp_path)).count()
    assert spark.table("visits_visit").count() == rows
    bills = visits.billing_of
    monkeypatch.setattr(visits, "billing_of", lambda v: bills(v).withColumn(
        "food_bill", F.col("food_bill") + F.when(F.col("billing_id") == 20, 0.02).otherwise(0).cast("decimal(10,2)")))
    with pytest.raises(RuntimeError, match="food"):
        visits.visit_log_load_job(spark, raw.where("visit_id <= 2000"), str(tmp_path))
    assert spark.table("visits_visit").count() == rows


def test_warehouse_tables_hold_their_rows_after_a_second_load(spark, data_root, tmp_path):
    for _ in range(2):
        counts = warehouse_load_job(spark, f"{data_root}/sf0.001", str(tmp_path))
    for row in counts.collect():
        assert spark.table(f"star_{row['table_name']}").count() == row["row_count"] > 0


def test_reopened_document_store_can_be_reset(spark, tmp_path):
    paths = {DocumentStore(spark, str(tmp_path)).reset().path for _ in range(2)}
    assert len(paths) == 2


def test_modules_without_subject_keep_their_prerequisites(spark):
    modules = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), ("x", 1, "c")], "subject string, number long, title string")
    needs = spark.createDataFrame([(None, 2, None, 1), ("x", 1, None, 2), ("x", 9, None, 2)],
                                  "subject string, number long, prereq_subject string, prereq_number long")
    assert lessons._semi(needs, ["subject", "number"], modules, ["subject", "number"]).count() == 2
    assert [r["prereq_title"] for r in lessons.module_prerequisites_frame(modules, needs, "x").collect()] == ["b"]


def test_average_price_is_rounded_once(spark, tmp_path):
    # 20,000 products: the mean is 0.00499..., which rounds to 0.00
    spark.range(20_000).selectExpr("id AS product_id", "'s' AS supplier_name", "CAST(IF(id < 9999, 0.01, 0) AS decimal(10,2)) AS price") \
        .write.parquet(str(tmp_path / "shop_products.parquet"))
    assert shop.supplier_average_price(spark, str(tmp_path)).first()["avg_price"] == Decimal("0.00")
