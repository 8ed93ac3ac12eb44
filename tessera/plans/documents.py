"""Document intake: validate file names, file valid documents by first day
and extension, reject the rest with a reason, and audit what was stored.

A valid name reads ``customer.ddmmyy.ddmmyy.ext``: four non-empty parts,
extension exactly ``xml``, ``csv`` or ``json``, two real days (years 00-68
are 20yy, 69-99 19yy), the first not after the last. A document is filed at
``first_day/ext/customer``, keeping the first day as raw text. When several
valid documents want the same target, the smallest file name (then path)
is stored and the others are rejected as ``duplicate_target``.

The store is a Parquet dataset partitioned by ``first_day`` and ``ext``,
written as numbered generations under its root: a reset starts a new, empty
generation, so no input or earlier output is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import parse_ddmmyy
from tessera.session import run_dir
from tessera.sources.tables import read_table

EXTENSIONS = ("xml", "csv", "json")
STORE_SCHEMA = T.StructType([
    T.StructField("customer", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("first_day", T.StringType()),
    T.StructField("ext", T.StringType()),
])


def _parts(name: Column) -> Column:
    return F.split(name, r"\.", -1)


def name_status(file_name: Column, size: Column) -> Column:
    """'valid' or the first failing check of a file name."""
    parts = _parts(file_name)
    four = (F.size(parts) == 4) & F.forall(parts, lambda p: p != "")
    first = parse_ddmmyy(F.get(parts, 1))
    last = parse_ddmmyy(F.get(parts, 2))
    return (F.when(size == 0, "empty")
            .when(file_name.startswith("_") | file_name.startswith("."), "hidden")
            .when(~four, "wrong_parts")
            .when(~F.get(parts, 3).isin(*EXTENSIONS), "bad_extension")
            .when(first.isNull() | last.isNull(), "bad_date")
            .when(first > last, "first_after_last")
            .otherwise("valid"))


def with_fields(intake: DataFrame) -> DataFrame:
    """Add status, and for valid names customer, first_day, ext and target."""
    parts = _parts(F.col("file_name"))
    x = intake.withColumn("status", name_status(F.col("file_name"), F.col("size")))
    valid = F.col("status") == "valid"
    x = (x.withColumn("customer", F.when(valid, F.get(parts, 0)))
         .withColumn("first_day", F.when(valid, F.get(parts, 1)))
         .withColumn("ext", F.when(valid, F.get(parts, 3))))
    return x.withColumn("target", F.when(valid, F.concat_ws("/", "first_day", "ext", "customer")))


def choose_targets(fields: DataFrame, order: list[str]) -> DataFrame:
    """Outcome per row: the status for invalid names; for valid ones
    'stored' for the first contender of each target in ``order`` and
    'duplicate_target' for the rest (an aggregate, not a sort per target)."""
    valid = fields.filter(F.col("status") == "valid")
    winners = (valid.groupBy("target").agg(F.min(F.struct(*[F.col(c) for c in order])).alias("__w"))
               .select(F.col("__w.path").alias("__winner_path")))
    marked = fields.join(winners, fields["path"] == winners["__winner_path"], "left")
    outcome = (F.when(F.col("status") != "valid", F.col("status"))
               .when(F.col("__winner_path").isNotNull(), "stored")
               .otherwise("duplicate_target"))
    return marked.withColumn("outcome", outcome).drop("__winner_path")


def with_content(decided: DataFrame, intake: DataFrame) -> DataFrame:
    """The documents to store, with the content that ``intake`` has for them. Decisions need paths, names and sizes alone, so content
    takes part in this join and nothing else; it is small on the other side, which Spark then sends to where the content is."""
    stored = decided.filter(F.col("outcome") == "stored").select("path", *[c for c in STORE_SCHEMA.names if c not in ("path", "content")])
    return intake.select("path", "content").join(stored, "path").select(*STORE_SCHEMA.names)


class DocumentStore:
    """A partitioned document store under ``root`` made of generations."""

    def __init__(self, spark: SparkSession, root: str, generation: int = 0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.generation = generation

    @property
    def path(self) -> str:
        return f"{self.root}/generation={self.generation}"

    def reset(self) -> "DocumentStore":
        """Start a new, empty generation after the latest one in storage; earlier ones are left untouched."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/generation=*")
        found = pattern.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern) or []
        latest = max([self.generation, *(int(x.getPath().getName().partition("=")[2]) for x in found)])
        nxt = DocumentStore(self.spark, self.root, latest + 1)
        self.spark.createDataFrame([], STORE_SCHEMA).write.mode("errorifexists").partitionBy(
            "first_day", "ext").parquet(nxt.path)
        return nxt

    def append(self, docs: DataFrame, subfolder: str | None = None) -> None:
        target = self.path if subfolder is None else f"{self.path}/{subfolder}"
        mode = "append" if subfolder is None else "overwrite"
        # One writer per folder instead of one file per folder in every task;
        # adaptive execution still splits a day that holds many documents.
        (docs.select(*[f.name for f in STORE_SCHEMA.fields]).hint("rebalance", "first_day", "ext")
         .write.mode(mode).partitionBy("first_day", "ext").parquet(target))

    def read(self) -> DataFrame:
        """Stored documents; partition values stay text (``030624``)."""
        return (self.spark.read.schema(STORE_SCHEMA).option("recursiveFileLookup", "false")
                .option("basePath", self.path).parquet(self.path))


def store_documents_frame(intake: DataFrame, store: DocumentStore, rejects_path: str) -> DataFrame:
    """Store every valid document once per target and write the rejects;
    return path, outcome and target of each intake row."""
    decided = choose_targets(with_fields(intake.drop("content")), ["file_name", "path"])
    store.append(with_content(decided, intake))
    (decided.filter(F.col("outcome") != "stored")
     .select("path", "file_name", F.col("outcome").alias("reason"), "target")
     .write.mode("errorifexists").parquet(rejects_path))
    return decided.select("path", "outcome", "target")


def audit_frame(outcomes: DataFrame, intake: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored size against source size for every row stored."""
    sizes = stored.select(F.concat_ws("/", "first_day", "ext", "customer").alias("target"),
                          F.length("content").cast("bigint").alias("stored_size"))
    rows = (outcomes.filter(F.col("outcome") == "stored")
            .join(intake.select("path", F.col("size").cast("bigint").alias("source_size")), "path"))
    return (rows.join(sizes, "target", "left")
            .select("path", "target", "source_size", "stored_size",
                    F.coalesce(F.col("source_size") == F.col("stored_size"), F.lit(False)).alias("ok")))


# ---------------------------------------------------------------- queries

def validate_documents(spark: SparkSession, source: str) -> DataFrame:
    intake = read_table(spark, source, "intake_files")
    return intake.select("path", "file_name", name_status(F.col("file_name"), F.col("size")).alias("status"))


def document_fields(spark: SparkSession, source: str) -> DataFrame:
    intake = read_table(spark, source, "intake_files")
    return with_fields(intake).select("path", "customer", "first_day", "ext", "target")


def _stored_run(spark: SparkSession, source: str):
    intake = read_table(spark, source, "intake_files")
    out = run_dir(spark, "documents")
    store = DocumentStore(spark, f"{out}/store").reset()
    outcomes = store_documents_frame(intake, store, f"{out}/rejects")
    outcomes = outcomes.write.parquet(f"{out}/outcomes") or spark.read.parquet(f"{out}/outcomes")
    return intake, store, outcomes


def store_documents(spark: SparkSession, source: str) -> DataFrame:
    return _stored_run(spark, source)[2]


def document_audit(spark: SparkSession, source: str) -> DataFrame:
    intake, store, outcomes = _stored_run(spark, source)
    return audit_frame(outcomes, intake, store.read())


def intake_audit_summary(spark: SparkSession, source: str) -> DataFrame:
    """Documents of each outcome that are in the store with their source's
    size (successes), and all others (failures)."""
    intake, store, outcomes = _stored_run(spark, source)
    good = audit_frame(outcomes, intake, store.read()).filter("ok").select("path", F.lit(1).alias("good"))
    return outcomes.join(good, "path", "left").groupBy("outcome").agg(
        F.count("good").alias("successes"), F.count_if(F.col("good").isNull()).alias("failures"))
