"""Keep daily visits, guests and revenue of each restaurant current while the visit log arrives.

A replayed line may come long after its first copy, so the stream remembers every visit_id: in the
state store, where a batch touches only its own ids, and on disk (RocksDB), as they never expire. What
passes is new. Each micro-batch adds it to the totals of the days concerned and writes
all it has under its number, so a batch that runs again after a stop gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keyed_state import KeyedState
from tessera.plans.visits import MONEY, RAW_SCHEMA, clean_visits, reject_reason, rejected_visits
from tessera.session import run_dir

DAY = ["restaurant", "visit_date"]
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class DailyRevenue:
    """The tables of one job under ``out``: ``totals`` by restaurant and day, ``rejected`` visits by batch, and the stream's ``checkpoint``."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out.rstrip("/")
        self.state = KeyedState(spark, f"{self.out}/totals", "restaurant string, visit_date date, visits long, guests long, revenue decimal(29,4)", DAY)

    def process(self, lines: DataFrame, batch: int) -> None:
        """Add the ``lines`` of a batch; they hold no visit of an earlier one."""
        clean = clean_visits(lines).persist()
        rejected_visits(clean).write.mode("overwrite").parquet(f"{self.out}/rejected/batch={batch}")
        zero = F.lit(0).cast(MONEY)
        money = F.coalesce("food_bill", zero) + F.coalesce("alcohol_bill", zero)
        added = clean.where(reject_reason(clean).isNull()).groupBy(*DAY).agg(
            F.count("*").alias("visits"), F.sum(F.coalesce("party_size", F.lit(1))).alias("guests"), F.sum(money).alias("revenue"))
        stored = self.state.before(batch, added.select(*DAY))
        both = added.unionByName(stored).groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in ("visits", "guests", "revenue")])
        self.state.write(batch, both.withColumn("revenue", F.col("revenue").cast("decimal(29,4)")))
        clean.unpersist()

    def totals(self) -> DataFrame:
        return self.state.latest()

    def rejected(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/rejected").drop("batch")


def visit_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The visit log as a stream of the Parquet files named ``visit_log*`` in ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", "visit_log*.parquet").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_daily_revenue_stream(lines: DataFrame, job: DailyRevenue, available_now: bool = True):
    """Feed ``lines`` through ``job`` from where its checkpoint stands; stop when all that is there has passed, unless ``available_now`` is false."""
    job.state.start()
    conf, before = job.spark.conf, job.spark.conf.get(_PROVIDER)
    conf.set(_PROVIDER, _ROCKSDB)  # a query keeps the settings that it was started with
    try:
        writer = lines.dropDuplicates(["visit_id"]).writeStream.foreachBatch(job.process).option("checkpointLocation", f"{job.out}/checkpoint")
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        conf.set(_PROVIDER, before)
    if available_now:
        query.awaitTermination()
    return query


def daily_revenue_stream(spark: SparkSession, source: str) -> DataFrame:
    """Visits, guests and revenue by restaurant and day after the whole log has passed as a stream."""
    job = DailyRevenue(spark, run_dir(spark, "daily_revenue"))
    run_daily_revenue_stream(visit_stream(spark, source), job)
    return job.totals()
