"""Questions on the sales facts that one stored table answers many times: customers that return between
any two months, and lookups by date, customer or product.

Query functions take ``(spark, source)`` with ``source`` a folder of Parquet tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import warehouse
from tessera.session import run_dir
from tessera.sources.tables import write_and_read

# ---------------------------------------------------------------- returning customers

#: Sketches keep up to 2**14 customers exactly; above, counts are off by about one percent.
SKETCH_BITS = 14


def customer_sketches(facts: DataFrame) -> DataFrame:
    """A summary of each system's customers by month, from which those of any months together are told without the facts."""
    month = F.trunc(F.to_date("transaction_date"), "month").alias("month")
    return facts.groupBy("source_system", month).agg(F.theta_sketch_agg("customer_key", SKETCH_BITS).alias("sketch"))


def returning(sketches: DataFrame) -> DataFrame:
    """For each two months of a system: the customers of the first, and how many of them bought again in the later one."""
    first = sketches.select("source_system", F.col("month").alias("first_month"), F.col("sketch").alias("a"))
    later = sketches.select("source_system", F.col("month").alias("later_month"), F.col("sketch").alias("b"))
    return first.join(later, "source_system").where("first_month < later_month").select(
        "source_system", "first_month", "later_month", F.theta_sketch_estimate("a").cast("long").alias("customers"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("long").alias("returning"))


def returning_customers(spark: SparkSession, source: str) -> DataFrame:
    """How many customers of one month bought again in another, for all pairs of months and each sales system."""
    return returning(write_and_read(customer_sketches(warehouse.dw(spark, source).fact_rows), f"{run_dir(spark, 'returning_customers')}/sketches"))


# ---------------------------------------------------------------- lookups by date, customer or product

LOOKUP_BITS = 10
FACTS_PER_FILE = 1_000_000


def interleaved(columns: dict[str, tuple[int, int]]) -> Column:
    """The place of a row on a curve that fills the space of all ``columns`` (name: least and greatest value).

    Each value is taken as one of 2**LOOKUP_BITS steps, and the bits of the steps take turns. Rows that stand close on the curve are close in every column.
    """
    bits = []
    for k, (name, (least, most)) in enumerate(columns.items()):
        step = F.floor((F.col(name) - least) * (1 << LOOKUP_BITS) / (most - least + 1)).cast("long")
        bits += [F.shiftleft(F.shiftright(step, b).bitwiseAND(1), b * len(columns) + k) for b in range(LOOKUP_BITS)]
    return reduce(Column.bitwiseOR, bits)


def store_for_lookup(facts: DataFrame, path: str, facts_per_file: int = FACTS_PER_FILE) -> DataFrame:
    """Write ``facts`` so that a filter on the day, on the customer or on the product alone skips most files, by their least and greatest values."""
    facts = facts.withColumn("day", F.unix_date(F.to_date("transaction_date")))
    columns = ["day", "customer_key", "product_key"]
    r = facts.agg(F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]).first()
    if not r["n"]:
        return write_and_read(facts, path)
    place = interleaved({c: (r[f"min_{c}"], r[f"max_{c}"]) for c in columns})
    return write_and_read(facts.withColumn("place", place).repartitionByRange(r["n"] // facts_per_file + 1, "place").sortWithinPartitions("place").drop("place"), path)


def look_up(stored: DataFrame, from_date: str, to_date: str, customer_key: int, product_key: int) -> DataFrame:
    """The facts between two days, those of a customer and those of a product, each under the name of its filter."""
    first, last = (F.unix_date(F.lit(d).cast("date")) for d in (from_date, to_date))
    days = (F.col("day") >= first) & (F.col("day") <= last)
    parts = [("date", days), ("customer", F.col("customer_key") == customer_key), ("product", F.col("product_key") == product_key)]
    return reduce(DataFrame.union, [stored.where(met).select(F.lit(name).alias("filter"), *[c for c in stored.columns if c != "day"]) for name, met in parts])


def sales_lookup(spark: SparkSession, source: str, from_date: str = "2024-03-01", to_date: str = "2024-03-07",
                 customer_key: int | None = None, product_key: int | None = None) -> DataFrame:
    """Sales of a week, of a customer and of a product from one stored copy of the facts. Customer and product are those of the first fact, unless given."""
    stored = store_for_lookup(warehouse.dw(spark, source).sales_facts, f"{run_dir(spark, 'sales_lookup')}/sales_facts")
    if customer_key is None or product_key is None:
        first = stored.where("sales_fact_id = 1").first()
        customer_key, product_key = customer_key or first["customer_key"], product_key or first["product_key"]
    return look_up(stored, from_date, to_date, customer_key, product_key)
