"""Find secrets in every version of every text, scanning each content once.

A ledger in shared storage remembers by content hash which contents have been
scanned under which version of which rule, and what was found. A scan takes up only
pairs that the ledger lacks: new contents, and all contents for a new or changed
rule. Findings are then joined back to every path and version with that content.
All of it is built-in DataFrame functions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_dir


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost matches, not overlapping each other, are findings of one kind.

    Matches whose ``group`` has fewer than ``least`` characters are dropped after matching.
    Raise ``version`` with any change, so that known contents are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: What may stand between the lines of a key: white space, quotes and the like, also line breaks written as \\n.
_GAP = r"(?:\\[nrt]|[^A-Za-z0-9=]){0,80}+"
#: The rest of a private key after its first line: all up to its last line. Where that is missing, all lines of 32 or
#: more base64 characters, with the headers of an encrypted key before and one shorter line after them.
#: Possessive throughout, so long keys neither backtrack nor fill the stack.
_KEY_BODY = (r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}+END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
             rf"|(?:(?:\\[nrt]|\s)*+(?:Proc-Type|DEK-Info|Version|Comment|Charset): ?[^\r\n\\]{{0,200}}+)*+(?:{_GAP}[A-Za-z0-9+/=]{{32,}}+)++"
             rf"(?:{_GAP}[A-Za-z0-9+/]++(?:=++|(?=[\x20\t]*+(?:[\r\n\"'\\]|\z))))?+)?+")

#: In the order that breaks ties between findings with one start.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----" + _KEY_BODY, version=3),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def matches(text: Column, rule: Rule) -> Column:
    """An array of (gap, size, value_size) for each match: characters before it since the last one, and its own."""
    return F.when(text.rlike(rule.pattern), F.transform(
        F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), 1, F.regexp_count(text, F.lit(rule.pattern))).alias("gap"),
                     F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("found"),
                     F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value")),
        lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["found"]).alias("size"), F.length(m["value"]).alias("value_size"))))


class SecretLedger:
    """Scanned contents and their findings, under ``folder`` in shared storage; one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.scanned_path, self.found_path = spark, f"{folder}/scanned", f"{folder}/findings"
        # An empty part makes both tables readable from the start.
        spark.range(0).selectExpr("'' AS blob", "array('') AS rules").write.mode("append").parquet(self.scanned_path)
        spark.range(0).selectExpr("'' AS blob", "'' AS rule", "'' AS kind", "0L AS start", "0L AS end", "'' AS scan") \
            .write.mode("append").parquet(self.found_path)

    def scanned(self) -> DataFrame:
        """blob, rules: the names of the rules that it has been scanned under."""
        known = self.spark.read.schema("blob string, rules array<string>").parquet(self.scanned_path)
        return known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done"))

    def findings(self) -> DataFrame:
        """blob, rule, kind, start, end (code points, end exclusive)."""
        found = self.spark.read.schema("blob string, rule string, kind string, start long, end long, scan string").parquet(self.found_path)
        return found.drop("scan").distinct()  # a scan that broke off before it was noted may have left some

    def update(self, versions: DataFrame, rules: tuple[Rule, ...] = RULES) -> None:
        """Scan what is new in ``versions`` (blob, text)."""
        names = F.array(*[F.lit(r.name) for r in rules])
        todo = versions.select("blob").distinct().join(self.scanned(), "blob", "left").select(
            "blob", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))).alias("todo")).where(F.size("todo") > 0)
        scan = uuid.uuid4().hex
        texts = versions.groupBy("blob").agg(F.any_value("text").alias("text")).join(todo, "blob")
        found = texts.select("blob", F.explode(F.filter(F.array(*[
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
                     F.when(F.array_contains("todo", r.name), matches(F.col("text"), r)).alias("matches")) for r in rules]),
            lambda x: x["matches"].isNotNull())).alias("x"))
        found = found.select("blob", "x.rule", "x.kind", "x.least", F.posexplode("x.matches").alias("turn", "m"))
        end = F.sum(F.col("m.gap") + F.col("m.size")).over(Window.partitionBy("blob", "rule").orderBy("turn"))
        found = found.withColumn("end", end).where("m.value_size >= least")
        found.select("blob", "rule", "kind", (F.col("end") - F.col("m.size")).alias("start"), "end", F.lit(scan).alias("scan")) \
            .write.mode("append").parquet(self.found_path)
        todo.select("blob", F.col("todo").alias("rules")).write.mode("append").parquet(self.scanned_path)


def find_secrets(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with ``secrets``, an array of (start, order, end, kind) in that order, for each row.
    A column ``secrets`` that is there already is replaced.

    ``versions`` has ``text`` and any columns that name a path and version; equal texts and repeated rows
    are scanned once. Null texts count as empty and have no findings. ``folder`` holds the ledger; a later
    call with the same one scans only what is new.
    """
    taken = {c.lower() for c in versions.columns}
    blob = next(c for c in ("blob", *(f"blob_{k}" for k in range(len(taken) + 1))) if c not in taken)
    ledger = SecretLedger(versions.sparkSession, folder)
    content = F.sha2(F.coalesce("text", F.lit("")), 256)
    ledger.update(versions.select(content.alias("blob"), F.coalesce("text", F.lit("")).alias("text")), rules)
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    current = ledger.findings().where(F.col("rule").isin([r.name for r in rules]))
    found = current.groupBy(F.col("blob").alias(blob)).agg(F.array_sort(F.collect_list(F.struct(
        "start", F.array_position(kinds, F.col("kind")).alias("order"), "end", "kind"))).alias(f"{blob}_found"))
    empty = F.array().cast("array<struct<start:long,order:long,end:long,kind:string>>")
    return versions.withColumn(blob, content).join(found, blob, "left") \
        .withColumn("secrets", F.coalesce(f"{blob}_found", empty)).drop(blob, f"{blob}_found")


def mask_secrets(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in angle brackets; overlapping ones become one."""
    row = F.struct(F.lit(0).alias("row"), *[F.col(c).alias(f"row_{k}") for k, c in enumerate(docs.columns) if c != "text"]).alias("row")
    found = find_secrets(docs.select("text", row), folder)
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("secrets", state, lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        F.when(x["start"] >= s["at"], F.concat(s["parts"], F.array(
            F.substring(F.col("text"), (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), F.concat(F.lit("<"), x["kind"], F.lit(">")))))
        .otherwise(s["parts"]).alias("parts")),
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).select(
        *["text" if c == "text" else F.col("row")[f"row_{k}"].alias(c) for k, c in enumerate(docs.columns)])


def spans_text(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, run_dir(spark, "secrets")).drop("text")
    base = F.filter("secrets", lambda x: x["order"] <= len(BASE_RULES))
    counts = [count_of(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))
