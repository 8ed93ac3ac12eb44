"""Process each arriving intake document exactly once across runs.

Rows arrive as a stream (``readStream`` with an explicit schema). A run is
the set of documents whose ``modified_at`` falls in one hour; runs are taken
in time order. Within a micro-batch every valid document competes for its
target by (run hour, file name, path); a target stored by an earlier batch is
never replaced, so later contenders are ``duplicate_target``. Paths already
decided in an earlier batch are skipped.

Outcomes by path and taken targets are each a ``KeyedState``, so a batch reads a
bounded number of files, and never a stored document. What to do with a document
is decided on its path, name and size; its content goes straight to the store.

Every write is named by the batch id (documents, outcomes, audit) and a
replayed batch overwrites its own output, so restarts neither lose nor
double-store a document. The stream's checkpoint keeps the progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.keyed_state import KeyedState
from tessera.plans.documents import STORE_SCHEMA, audit_frame, choose_targets, with_content, with_fields
from tessera.session import run_dir
from tessera.sources.tables import write_and_read

INTAKE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])
_STORED_SCHEMA = T.StructType(STORE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


class IntakeState:
    """Folders of one intake job under ``out``: ``store`` (partitioned by
    batch, first day and extension), ``outcomes``, ``targets``, ``rejects``, ``audit`` and
    ``checkpoint``."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")
        self.decided = KeyedState(spark, f"{self.out}/outcomes", "path string, outcome string, target string", ["path"])
        self.taken = KeyedState(spark, f"{self.out}/targets", "target string, path string", ["target"])
        self.decided.start()
        self.taken.start()
        # An empty part, written once, makes the store readable from the start.
        none = spark.createDataFrame([], STORE_SCHEMA).drop("first_day", "ext")
        none.write.mode("ignore").parquet(f"{self.out}/store/batch_id=-1/first_day=none/ext=none")

    def decide(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Outcome, target and fields of each document of the batch that no earlier one has decided on."""
        found = batch.groupBy(*[f for f in INTAKE_SCHEMA.names if f != "content"]).agg(F.count("*").alias("copies"))
        rows = found.join(self.decided.before(batch_id, found.select("path")), "path", "left_anti")
        fields = with_fields(rows).withColumn("run_hour", F.date_trunc("hour", "modified_at"))
        decided = choose_targets(fields, ["run_hour", "file_name", "path"])
        taken = self.taken.before(batch_id, decided.select("target")).select("target", F.lit(True).alias("__taken"))
        outcome = F.when((F.col("outcome") == "stored") & F.col("__taken"), "duplicate_target").otherwise(F.col("outcome"))
        return decided.join(taken, "target", "left").withColumn("outcome", outcome).drop("__taken")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        suffix = f"batch_id={batch_id}"
        decided = write_and_read(self.decide(batch, batch_id), run_dir(self.spark, "intake_decisions"))
        once = with_content(decided.filter(F.col("copies") == 1), batch)
        repeated = with_content(decided.filter(F.col("copies") > 1), batch).dropDuplicates(["path"])
        (once.unionByName(repeated).hint("rebalance", "first_day", "ext")
         .write.mode("overwrite").partitionBy("first_day", "ext").parquet(f"{self.out}/store/{suffix}"))
        stored = self.spark.read.schema(STORE_SCHEMA).option("basePath", f"{self.out}/store/{suffix}").parquet(
            f"{self.out}/store/{suffix}")
        audit_frame(decided, decided, stored).write.mode("overwrite").parquet(f"{self.out}/audit/{suffix}")
        (decided.filter(F.col("outcome") != "stored")
         .select("path", "file_name", F.col("outcome").alias("reason"), "target")
         .write.mode("overwrite").parquet(f"{self.out}/rejects/{suffix}"))
        self.taken.write(batch_id, decided.filter(F.col("outcome") == "stored"))
        self.decided.write(batch_id, decided)

    def outcomes(self) -> DataFrame:
        return self.decided.latest()

    def stored(self) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMA).option("basePath", f"{self.out}/store").parquet(f"{self.out}/store")

    def audit(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/audit")


def run_intake_stream(spark: SparkSession, stream: DataFrame, state: IntakeState,
                      available_now: bool = True, timeout_s: float | None = None):
    """Feed a stream of intake rows (``INTAKE_SCHEMA``) through ``state``."""
    writer = (stream.writeStream.foreachBatch(state.process)
              .option("checkpointLocation", f"{state.out}/checkpoint"))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination(timeout_s)
        return q
    return writer.start()


def intake_table_stream(spark: SparkSession, folder: str, glob: str = "intake_files*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream intake rows stored as Parquet files in ``folder``."""
    reader = (spark.readStream.schema(INTAKE_SCHEMA).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def intake_stream(spark: SparkSession, source: str) -> DataFrame:
    """Run the intake stream over ``source``'s intake table once and return
    the outcome of every path."""
    from tessera.session import run_dir
    state = IntakeState(spark, run_dir(spark, "intake_stream"))
    run_intake_stream(spark, intake_table_stream(spark, source), state)
    return state.outcomes()
