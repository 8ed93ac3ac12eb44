"""Find passages of benchmark items inside training documents.

An item's text is taken as overlapping windows of consecutive words. A document that holds a
window holds all of its shingles. One pass over the corpus notes where any of them stand.
Each window is then looked for by the shingle that the corpus holds least often: there it must
fit between the document's first and last word, and all its other shingles must stand
at their places. All of it is built-in DataFrame functions; texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
#: Shingles that are sent to all tasks at once (some 50 MB); more are looked up in blocks of this size.
BLOCK_ROWS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII."""
    return F.array_remove(F.split(text, _BETWEEN), "")


def lower_words(text: Column) -> Column:
    """The same with A-Z, and nothing else, in lower case."""
    return words_of(F.translate(text, _UPPER, _LOWER))


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """(item, window, words): every run of ``width`` words of an item, or all its words if there are fewer."""
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), lower_words(F.col("text")).alias("all"))
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - width + 1, F.lit(1))))
    windows = words.where("size(all) > 0").select("item", "all", start.alias("start")).select("item", F.slice("all", F.col("start"), F.lit(width)).alias("words"))
    return windows.select("item", F.sha2(F.array_join("words", " "), 256).alias("window"), "words").distinct()


def note_places(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """(content, length, place, shingle): where texts (content, words) hold one of ``shingles`` (shingle, size, words), a stored table."""
    counts = {r["size"]: r["count"] for r in shingles.groupBy("size").count().collect()}  # at most SHINGLE_WORDS rows
    places = texts.select("content", F.col("words").alias("all"), F.posexplode("words").alias("place", "word"))
    hashes = [F.xxhash64("word", *[F.get("all", F.col("place") + k) for k in range(1, size)]) for size in sorted(counts)]
    places = places.withColumn("shingle", hashes[0] if len(hashes) == 1 else F.explode(F.array_distinct(F.array(*hashes))))
    blocks = -(-sum(counts.values()) // BLOCK_ROWS)
    found = [places.join(F.broadcast(shingles.where(F.pmod(F.hash("shingle"), F.lit(blocks)) == block)), "shingle") for block in range(blocks)]
    return reduce(DataFrame.union, found).where(F.slice("all", F.col("place") + 1, F.col("size")) == F.col("words")).select(
        "content", F.size("all").alias("length"), "place", "shingle").distinct()


def find_windows(docs: DataFrame, windows: DataFrame, folder: str) -> DataFrame:
    """(content, start, end, window): each place where a text of ``docs`` (content, text) holds one of ``windows`` (window, words)."""
    spark = docs.sparkSession
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    windows = windows.dropDuplicates(["window"]).select("window", F.size("words").alias("width"), F.explode(
        F.transform(F.sequence(F.lit(0), F.size("words") - size), lambda k: F.struct(k.alias("offset"), F.slice("words", k + 1, size).alias("gram")))).alias("s"))
    grams = F.when(F.size("s.gram") == 1, F.xxhash64(F.get("s.gram", F.lit(0))))
    for n in range(2, SHINGLE_WORDS + 1):
        grams = grams.when(F.size("s.gram") == n, F.xxhash64(*[F.get("s.gram", F.lit(k)) for k in range(n)]))
    windows.select("window", "width", "s.*", grams.alias("shingle")).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    if windows.isEmpty():
        return spark.createDataFrame([], "content string, start int, end int, window string")
    windows.select("shingle", F.size("gram").alias("size"), F.col("gram").alias("words")).distinct().write.parquet(f"{folder}/shingles")
    texts = docs.select("content", lower_words(F.col("text")).alias("words"))
    note_places(texts, spark.read.parquet(f"{folder}/shingles")).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")

    # A window with a shingle that no document holds can't occur.
    count = places.groupBy("shingle").agg(F.count("*").alias("places"))
    rarest = (windows.join(count, "shingle", "left").groupBy("window", "width")
              .agg(F.min(F.struct("places", "offset", "shingle")).alias("rarest"), F.count_if(F.col("places").isNull()).alias("missing"),
                   F.collect_list(F.struct("offset", "shingle")).alias("grams"))
              .where("missing = 0").select("rarest.shingle", "rarest.offset", "window", "width", "grams"))
    start = F.col("place") - F.col("offset")
    candidates = places.join(rarest, "shingle").where((start >= 0) & (start + F.col("width") <= F.col("length"))).select(
        "content", start.alias("start"), (start + F.col("width")).alias("end"), "window", F.size("grams").alias("needed"), F.explode("grams").alias("g"))
    there = candidates.select("*", (F.col("start") + F.col("g.offset")).alias("place"), "g.shingle").join(places, ["content", "place", "shingle"])
    return there.groupBy("content", "start", "end", "window", "needed").count().where("count = needed").select("content", "start", "end", "window")


def joined(spans: Column) -> Column:
    """Sorted spans (start, end), with those that touch or overlap made one."""
    span = "struct<start:int,end:int>"
    first = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.array().cast(f"array<{span}>").alias("done"))

    def last(s: Column) -> Column:
        return F.concat(s["done"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    runs = F.aggregate(spans, first, lambda s, x: F.when(x["start"] <= s["end"], F.struct(
        s["start"].alias("start"), F.greatest(s["end"], x["end"]).alias("end"), s["done"].alias("done")))
        .otherwise(F.struct(x["start"].alias("start"), x["end"].alias("end"), last(s).alias("done"))), last)
    return F.filter(runs, lambda x: x["end"] > x["start"])


def find_leaks(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """What each document holds of ``items`` (item_id, text).

    Returns, for each row of ``docs`` (doc_id, text): doc_id, n_words, spans (an array of (start, end), runs of
    leaked words, end exclusive) and items (ids as strings, sorted). ``width`` consecutive words of
    an item count as leaked, or a whole item that has fewer. Null and empty texts have no words; items without words
    are never found, a null item_id counts as ''. Repeated rows each get their result, repeated items count once.
    A text of any length is searched whole, as one row. Other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "benchmark_leaks")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.sha2("text", 256))
    windows = item_windows(items, width)
    find_windows(docs, windows, folder).write.parquet(f"{folder}/found")
    found = docs.sparkSession.read.parquet(f"{folder}/found")
    spans = found.groupBy("content").agg(joined(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("spans"))
    names = (found.select("content", "window").distinct().join(windows.select("item", "window"), "window")
             .groupBy("content").agg(F.array_sort(F.collect_set("item")).alias("items")))
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"), "content")
    return counted.join(spans.join(names, "content"), "content", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of the benchmark each document holds: hit words, items, and a digest of the items' ids."""
    found = find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
