"""Reports on what the loads and streams left behind."""

from pyspark.sql import functions as F

from tessera.plans import documents, visits, warehouse


def test_rejects_and_stored_visits_make_up_the_log(spark, odd):
    rejects = visits.visit_rejects(spark, odd)
    ids = spark.read.parquet(f"{odd}/visit_log.parquet").select("visit_id").distinct()
    assert rejects.count() + visits.visit_facts(spark, odd).count() == ids.count()
    assert {r[0] for r in rejects.select("reason").distinct().collect()} <= {
        "missing_date", "missing_restaurant", "missing_meal_type", "missing_payment"}


def test_sales_of_each_source_add_up(spark, odd):
    rows = warehouse.sales_load_by_source(spark, odd).collect()
    assert {r["source_system"] for r in rows} == {"FILM", "MUSIC"}
    assert all(r["extract_rows"] == r["fact_rows"] + r["reject_rows"] > 0 for r in rows)


def test_intake_outcomes_cover_every_file(spark, odd):
    rows = documents.intake_audit_summary(spark, odd).collect()
    assert sum(r["successes"] + r["failures"] for r in rows) == spark.read.parquet(f"{odd}/intake_files.parquet").count()
    assert all((r["successes"] > 0) == (r["outcome"] == "stored") for r in rows)


def test_visits_are_added_up_before_customers_are_joined(spark):
    resolved = spark.createDataFrame([(1, 1, 5), (1, 2, 7), (1, 2, 1), (2, 2, 2), (1, 3, 9), (1, 4, 1)], "restaurant_id long, customer_id long, bill int").select(
        "restaurant_id", "customer_id", *[F.col("bill").cast("decimal(19,4)").alias(c) for c in ("food_bill", "alcohol_bill")])
    tables = {"resolved": resolved, "restaurant": spark.createDataFrame([(1, "a"), (2, "b")], "restaurant_id long, restaurant_name string"),
              "customer": spark.createDataFrame([(1, False), (2, True), (3, False), (4, True)], "customer_id long, loyalty_member boolean")}
    found = visits.revenue_by_restaurant_frame(tables)
    assert sorted((r["restaurant"], r["visits"], r["customers"], r["loyalty_customers"], int(r["revenue"])) for r in found.collect()) == [("a", 3, 2, 2, 18), ("b", 1, 1, 1, 4)]
    every = visits.revenue_by_restaurant_frame(tables, loyalty_only=False)
    assert sorted((r["restaurant"], r["visits"], r["customers"], r["loyalty_customers"]) for r in every.collect()) == [("a", 5, 4, 2), ("b", 1, 1, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.index("Join")  # an aggregate stands below the joins
