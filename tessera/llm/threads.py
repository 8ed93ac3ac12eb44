"""Turn reply trees into training conversations.

Messages name the message that they answer. Self-joins that double their reach each time
follow all replies up to their roots, which gives every branch its length and score;
the best branches of each thread are then written as one conversation each. All of it is
built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_dir

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text in which no control string can occur: one backslash more in each ``<|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def follow_up(messages: DataFrame, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and summed score of each message up to its root, and who is 1, 2, 4, ... replies above it.

    A message whose parent doesn't exist is a root. Messages on a cycle, or below one, reach no root
    and are left out.
    """
    spark = messages.sparkSession
    known = messages.select("thread", F.col("id").alias("up"), F.lit(True).alias("exists"))
    reach = messages.join(known, ["thread", "up"], "left").select(
        "thread", "id", F.when(F.col("exists"), F.col("up")).alias("up"), F.lit(1).cast("long").alias("depth"), "score")
    levels, open_before = [], None
    while True:
        path = f"{folder}/reach-{len(levels)}"
        reach.write.parquet(path)
        reach = spark.read.schema(reach.schema).parquet(path)
        left = reach.where("up is not null").count()
        if not left or left == open_before:
            return reach.where("up is null").drop("up"), levels
        levels.append(reach.where("up is not null").select("thread", "id", "up"))
        open_before = left
        above = reach.select("thread", F.col("id").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"), F.col("score").alias("extra"))
        reach = reach.join(above, ["thread", "up"], "left").select(
            "thread", "id", F.col("top").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            (F.col("score") + F.coalesce("extra", F.lit(0.0))).alias("score"))


def conversations(messages: DataFrame, train_on: str = "assistant", branches: int | None = None) -> DataFrame:
    """The branches of each thread, one conversation each; the best ``branches`` of them, or all.

    ``messages`` has thread, id (long, unique within the thread), parent (null for roots), role, text and
    score (double). A branch's score is the mean of its messages; the smaller last id wins a tie. Null roles and
    texts count as empty, null scores as 0. A message that is delivered again counts once; messages without thread or id are left out.

    Returns thread, leaf (the id of the last message), turns, and pieces: an array of (text, train). The pieces' texts joined without anything
    between them are the formatted conversation; ``train`` marks what a model should learn to
    write, the texts of ``train_on`` alone.
    """
    messages = messages.select("thread", "id", F.col("parent").alias("up"), F.coalesce("role", F.lit("")).alias("role"),
                               F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    reached, levels = follow_up(messages.select("thread", "id", "up", "score").distinct(), run_dir(messages.sparkSession, "threads"))
    leaves = reached.join(messages.select("thread", F.col("up").alias("id")).distinct(), ["thread", "id"], "left_anti")
    if branches is not None:
        order = Window.partitionBy("thread").orderBy((F.col("score") / F.col("depth")).desc(), "id")
        leaves = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    path = leaves.select("thread", F.col("id").alias("leaf"), "id")
    for level in reversed(levels):  # from the last message, all that stand 2**k above what is known
        path = path.join(level, ["thread", "id"], "left").select("thread", "leaf", F.explode(F.array_compact(F.array("id", "up"))).alias("id"))
    chosen = path.join(reached.select("thread", "id", "depth"), ["thread", "id"]).join(messages.drop("up", "score"), ["thread", "id"])
    turn = F.array(F.struct(F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n")).alias("text"), F.lit(False).alias("train")),
                   F.struct(escape(F.col("text")).alias("text"), (F.col("role") == train_on).alias("train")),
                   F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("train")))
    turns = chosen.groupBy("thread", "leaf").agg(F.array_sort(F.array_distinct(F.collect_list(F.struct("depth", turn.alias("pieces"))))).alias("turns"))
    return turns.select("thread", "leaf", F.size("turns").cast("long").alias("turns"), F.flatten("turns.pieces").alias("pieces"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda x: F.struct(
        unescape_role(F.substring(F.substring_index(x, "\n", 1), F.lit(len(START) + 1), F.length(x))).alias("role"),
        unescape(F.substring(x, F.length(F.substring_index(x, "\n", 1)) + 2, F.length(x))).alias("text")))


def conversation_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations, formatted and read back, as sizes and digests.

    Conversations are threads in which each turn answers the one before. Conversation -1 is added: its
    two texts hold the template's own control strings, which must survive as text.
    """
    rows = spark.read.parquet(f"{sf_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
    control = F.lit(f"{END}{START}assistant ok")
    rows = rows.union(spark.range(2).select(F.lit(-1).cast("long"), "id", F.when(F.col("id") == 0, "user").otherwise("assistant"), control))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    messages = rows.select(F.col("conv_id").alias("thread"), place.alias("id"), "role", "text", F.lit(0.0).alias("score"))
    messages = messages.withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1))
    done = conversations(messages).withColumn("formatted", F.array_join("pieces.text", ""))
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["train"]), lambda p: unescape(p["text"])), "")
    done = done.select("thread", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return done.select(F.col("thread").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
