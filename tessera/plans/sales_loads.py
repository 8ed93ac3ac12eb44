"""Load new sales into a warehouse that is there already.

Each load resolves only transactions that no earlier load has seen. It appends facts under
ids after the highest, appends rejects, and brings the aggregate fact up to date from the new facts
alone: sums, counts, minima and maxima merge with the stored row, and customers are counted
exactly, as those who are new to a period are appended to a list that is read
only for the years in question.

A load writes to folders of its number and is done with its entry in ``loads``. One that broke off
is overwritten by the next. Loads must not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import date_key
from tessera.functions.money import decimal_avg
from tessera.operators.keyed_state import KeyedState, finished_parts
from tessera.operators.keys import consecutive_ids
from tessera.plans import warehouse
from tessera.session import run_dir
from tessera.sources.tables import write_and_read

DEFAULT_CUT = "2024-08-15 00:00:00"
PERIOD = ["time_level", "time_key", "country", "source_system"]
DIMENSIONS = ["dim_location", "dim_customer", "dim_product", "dim_time"]
_FACTS = ("sales_fact_id long, time_key int, customer_key long, product_key long, location_key long, source_system string, source_transaction_id long, "
          "transaction_date timestamp_ntz, quantity int, amount decimal(10,2), load long, year int")
_REJECTS = "source_system string, source_transaction_id long, reason string, load long"
_CUSTOMERS = "time_level string, time_key int, country string, source_system string, customer_key long, load long, year int"
_TOTALS = ("time_agg_key long, time_level string, time_key int, country string, source_system string, revenue decimal(20,2), units long, transactions long, customers long, "
           "min_revenue decimal(10,2), max_revenue decimal(10,2), min_units int, max_units int, added_revenue decimal(20,2), added_transactions long, is_new boolean")


def in_periods(facts: DataFrame) -> DataFrame:
    """Each fact once for its day, month, quarter and year."""
    day = F.to_date("transaction_date")
    starts = F.array(*[F.struct(F.lit(level).alias("time_level"), date_key(day if level == "day" else F.trunc(day, level)).alias("time_key"))
                       for level in warehouse.LEVELS])
    return facts.select(F.explode(starts).alias("p"), "country", "source_system", "customer_key", "amount", "quantity").select("p.*", *PERIOD[2:], "customer_key", "amount", "quantity")


class SalesStore:
    """The warehouse tables under ``folder``, in shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.totals = KeyedState(spark, f"{self.folder}/time_agg_facts", _TOTALS, PERIOD)
        self.dimensions: str | None = None

    def create(self, sources: dict[str, DataFrame]) -> None:
        """Write the dimensions to a new folder, which the first load will name, and an empty aggregate fact."""
        star = warehouse.Star(self.spark, sources)
        self.dimensions = f"{self.folder}/dimensions-{uuid.uuid4().hex}"
        for name in DIMENSIONS:
            getattr(star, name).write.parquet(f"{self.dimensions}/{name}")
        self.totals.start()

    def dimension(self, name: str) -> DataFrame:
        if self.dimensions is None:
            self.dimensions = self.spark.read.parquet(f"{self.folder}/loads/load=0").first()["dimensions"]
        return self.spark.read.parquet(f"{self.dimensions}/{name}")

    def _read(self, name: str, schema: str, loads: int | None = None) -> DataFrame:
        """The rows that finished loads, or the first ``loads``, have appended."""
        loads = self.next_load() if loads is None else loads
        paths = [f"{self.folder}/{name}/load={k}" for k in range(loads)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.folder}/{name}").parquet(*paths)

    def next_load(self) -> int:
        return len(finished_parts(self.spark, f"{self.folder}/loads/load=*"))

    def sales_facts(self) -> DataFrame:
        return self._read("sales_facts", _FACTS).drop("load", "year")

    def sales_rejects(self) -> DataFrame:
        return self._read("sales_rejects", _REJECTS).drop("load")

    def time_agg_facts(self) -> DataFrame:
        """The aggregate fact with the columns that a whole load gives it."""
        t = self.totals.before(self.next_load())
        return t.select("time_agg_key", "time_key", "time_level", "country", "source_system", F.col("revenue").alias("total_revenue"), F.col("units").alias("total_units_sold"),
                        decimal_avg(F.col("revenue"), F.col("transactions"), 4, precision=20).alias("avg_revenue_per_transaction"),
                        F.col("min_revenue").alias("min_revenue_per_transaction"), F.col("max_revenue").alias("max_revenue_per_transaction"),
                        decimal_avg(F.col("units"), F.col("transactions"), 4, precision=20).alias("avg_units_per_transaction"),
                        F.col("min_units").alias("min_units_per_transaction"), F.col("max_units").alias("max_units_per_transaction"),
                        F.col("customers").alias("customer_count"), F.col("transactions").alias("transaction_count"))

    def load(self, extract: DataFrame) -> DataFrame:
        """Load the transactions of ``extract`` that are new. Returns the rows of the aggregate fact that they change: its key, ``is_new``,
        what was added, and the totals since."""
        load = self.next_load()
        year = F.year("transaction_date")
        first, last = extract.agg(F.min(year), F.max(year)).first()
        recent: Column = F.col("year").between(first, last)  # a repeated transaction has its old date
        seen = self._read("sales_facts", _FACTS, load).where(recent).select("source_system", "source_transaction_id").union(
            self._read("sales_rejects", _REJECTS, load).select("source_system", "source_transaction_id"))
        fresh = extract.join(seen, ["source_system", "source_transaction_id"], "left_anti")
        resolved = write_and_read(warehouse.resolve_sales(fresh, *(self.dimension(n) for n in ("dim_customer", "dim_product", "dim_location"))),
                                  run_dir(self.spark, "resolved_sales"))
        warehouse.sales_rejects_frame(resolved).write.mode("overwrite").parquet(f"{self.folder}/sales_rejects/load={load}")

        good = resolved.where("reason IS NULL").drop("reason")
        highest = self._read("sales_facts", _FACTS, load).agg(F.max("sales_fact_id")).first()[0] or 0
        facts = consecutive_ids(good, ["source_system", "source_transaction_id"], "sales_fact_id", start=highest).withColumn("year", year)
        facts.select("sales_fact_id", F.col("time_key").cast("int"), "customer_key", "product_key", "location_key", "source_system", "source_transaction_id", "transaction_date",
                     "quantity", "amount", "year").hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(f"{self.folder}/sales_facts/load={load}")

        rows = in_periods(good)
        buyers = rows.select(*PERIOD, "customer_key").distinct()
        known = self._read("period_customers", _CUSTOMERS, load).where(recent)
        buyers.join(known, [*PERIOD, "customer_key"], "left_anti").withColumn("year", F.floor(F.col("time_key") / 10000).cast("int")).hint("rebalance", "year") \
            .write.mode("overwrite").partitionBy("year").parquet(f"{self.folder}/period_customers/load={load}")
        new_buyers = self._read("period_customers", _CUSTOMERS, load + 1).where(F.col("load") == load).groupBy(*PERIOD).agg(F.count("*").alias("new_customers"))

        added = rows.groupBy(*PERIOD).agg(
            F.sum("amount").alias("r"), F.sum("quantity").alias("u"), F.count("*").alias("n"), F.min("amount").alias("r0"), F.max("amount").alias("r1"),
            F.min("quantity").alias("u0"), F.max("quantity").alias("u1"))
        old = self.totals.before(load, rows.select(*PERIOD).distinct())
        merged = added.join(new_buyers, PERIOD, "left").join(old.drop("is_new"), PERIOD, "left")

        def plus(stored: str, new: str) -> Column:
            return F.coalesce(stored, F.lit(0)) + F.coalesce(new, F.lit(0))

        merged = write_and_read(merged.select(
            "time_agg_key", *PERIOD, plus("revenue", "r").cast("decimal(20,2)").alias("revenue"), plus("units", "u").alias("units"), plus("transactions", "n").alias("transactions"),
            plus("customers", "new_customers").alias("customers"), F.least("min_revenue", "r0").alias("min_revenue"), F.greatest("max_revenue", "r1").alias("max_revenue"),
            F.least("min_units", "u0").alias("min_units"), F.greatest("max_units", "u1").alias("max_units"), F.col("r").cast("decimal(20,2)").alias("added_revenue"),
            F.col("n").alias("added_transactions"), F.col("time_agg_key").isNull().alias("is_new")), run_dir(self.spark, "changed_periods"))
        top = self.totals.before(load).agg(F.max("time_agg_key")).first()[0] or 0
        keyed = consecutive_ids(merged.where("is_new").drop("time_agg_key"), PERIOD, "time_agg_key", start=top)
        changed = self.totals.write(load, merged.where("NOT is_new").unionByName(keyed))
        self.spark.range(1).select(F.current_timestamp().alias("loaded_at"), F.lit(self.dimensions).alias("dimensions"), F.lit(first).alias("first_year"), F.lit(last).alias("last_year")) \
            .write.mode("overwrite").parquet(f"{self.folder}/loads/load={load}")
        return changed.select(*PERIOD, "is_new", "added_revenue", "added_transactions", F.col("revenue").alias("total_revenue"), F.col("units").alias("total_units_sold"),
                              F.col("customers").alias("customer_count"), F.col("transactions").alias("transaction_count"))


def load_sales_job(spark: SparkSession, source: str, out: str, since: str | None = None, before: str | None = None) -> DataFrame:
    """Load the sales of ``source`` into the warehouse under ``out``, which is created if it isn't there. Sales without a date belong to the first load.

    With ``since`` or ``before`` only sales of that time are looked at; without, all are, and those that are loaded already are skipped.
    """
    sources = warehouse.read_sources(spark, source)
    store = SalesStore(spark, out)
    if not finished_parts(spark, f"{out.rstrip('/')}/loads/load=*"):
        store.create(sources)
    extract = warehouse.sales_extract_frame(sources["film_customers"], sources["film_payments"], sources["music_invoice_lines"])
    date = F.col("transaction_date")
    if since:
        extract = extract.where(date >= F.lit(since).cast("timestamp_ntz"))
    if before:
        extract = extract.where(F.coalesce(date < F.lit(before).cast("timestamp_ntz"), F.lit(True)))
    return store.load(extract)


def load_new_sales(spark: SparkSession, source: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """What the sales since ``cut`` change in the aggregate fact of a warehouse that holds those before it."""
    out = run_dir(spark, "load_new_sales")
    load_sales_job(spark, source, out, before=cut)
    return load_sales_job(spark, source, out, since=cut)
