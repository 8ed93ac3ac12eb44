"""The customer dimension with history: every version of a film customer, its period of validity and its sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import drop_replays
from tessera.session import run_dir
from tessera.sources.tables import read_table, write_and_read

STATE = ["email", "country", "active"]


def versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """customer_id, valid_from, valid_to (null: still valid), email, country, active and ``is_first``.

    A customer starts as ``customers`` has it, from create_date on. Changes take effect at changed_at in whatever order
    they arrive; of several at one moment the highest change_id counts. A change that changes nothing starts no version.
    """
    known = changes.join(customers.select("customer_id"), "customer_id", "left_semi")
    state = F.struct("email", "country", (F.col("active") == 1).alias("active"))
    events = customers.select("customer_id", F.col("create_date").alias("valid_from"), F.lit(None).cast("long").alias("change_id"), state.alias("state")).union(
        drop_replays(known.select("customer_id", F.col("changed_at").alias("valid_from"), "change_id", state.alias("state"))))
    last = events.groupBy("customer_id", "valid_from").agg(F.max_by("state", F.coalesce("change_id", F.lit(-2**63))).alias("state"))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    before = F.lag("state").over(in_time)
    new = last.withColumn("is_first", before.isNull()).withColumn("same", before.eqNullSafe(F.col("state"))).where("NOT same")
    return new.select("customer_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "state.*", "is_first")


def sales_of_versions(dimension: DataFrame, payments: DataFrame) -> DataFrame:
    """Each version with the number and sum of the payments made while it was valid; payments before the first version go to it."""
    paid = drop_replays(payments.select("payment_id", "customer_id", "payment_date", "amount"))
    valid = (F.col("is_first") | (F.col("payment_date") >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (F.col("payment_date") < F.col("valid_to")))
    sums = paid.join(dimension.select("customer_id", "valid_from", "valid_to", "is_first"), "customer_id").where(valid).groupBy(
        "customer_id", "valid_from").agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    return dimension.join(sums, ["customer_id", "valid_from"], "left").select(
        "customer_id", "valid_from", "valid_to", *STATE, F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def customer_history_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write ``customer_versions`` and ``rejected_changes`` (of unknown customers) under ``output``; returns the versions with their sales."""
    customers, changes = read_table(spark, source, "film_customers"), read_table(spark, source, "film_customer_changes")
    drop_replays(changes.join(customers.select("customer_id"), "customer_id", "left_anti")).write.parquet(f"{output}/rejected_changes")
    dimension = write_and_read(versions(customers, changes), f"{output}/customer_versions")
    return sales_of_versions(dimension, read_table(spark, source, "film_payments"))


def customer_history(spark: SparkSession, source: str) -> DataFrame:
    """All versions of all film customers, with the payments that fall into each."""
    return customer_history_job(spark, source, run_dir(spark, "customer-history"))


CUSTOMER_HISTORY_SQL = """
WITH events AS (
  SELECT customer_id, create_date AS since, -1 AS change_id, email, country, active = 1 AS active FROM film_customers
  UNION ALL
  SELECT DISTINCT customer_id, changed_at, change_id, email, country, active = 1 FROM film_customer_changes
  WHERE customer_id IN (SELECT customer_id FROM film_customers)
), states AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY customer_id, since ORDER BY change_id DESC) = 1
), starts AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY since)
  QUALIFY row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w
       OR country IS DISTINCT FROM lag(country) OVER w OR active IS DISTINCT FROM lag(active) OVER w
), versions AS (
  SELECT *, lead(since) OVER w AS until, row_number() OVER w AS version FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY since)
), paid AS (SELECT DISTINCT payment_id, customer_id, payment_date, amount FROM film_payments)
SELECT v.customer_id, v.since AS valid_from, v.until AS valid_to, v.email, v.country, v.active,
       count(p.payment_id) AS payments, coalesce(sum(p.amount), 0)::DECIMAL(20, 2) AS revenue
FROM versions v LEFT JOIN paid p ON p.customer_id = v.customer_id AND (v.version = 1 OR p.payment_date >= v.since) AND (v.until IS NULL OR p.payment_date < v.until)
GROUP BY ALL
"""
