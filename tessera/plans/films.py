"""Film catalog queries, the clustered title layout, and actor credits.

``film_catalog`` has one row per film and category. A title lookup reads
the catalog; ``clustered_lookup`` first rewrites the catalog range-
partitioned and sorted by title, so Parquet row-group statistics let an
equality filter on the title skip most of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import starts_with_ci
from tessera.session import run_dir
from tessera.sources.tables import read_table

LOOKUP_COLUMNS = ["film_id", "title", "length", "rental_rate", "release_year"]


def films_per_rating_frame(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("rating").agg(F.count_distinct("film_id").alias("films"))


def first_title(catalog: DataFrame) -> Column:
    """Title of the smallest film_id, as a scalar subquery."""
    return catalog.select(F.min_by("title", "film_id")).scalar()


def film_by_title_frame(catalog: DataFrame, title: str | Column) -> DataFrame:
    t = title if isinstance(title, Column) else F.lit(title)
    return catalog.filter(F.col("title") == t).select(*LOOKUP_COLUMNS).distinct()


def cluster_by_title(catalog: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write the catalog range-partitioned and sorted by title; return the
    laid-out copy read back."""
    n = partitions or int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (catalog.repartitionByRange(n, "title").sortWithinPartitions("title", "film_id")
     .write.mode("errorifexists").parquet(path))
    return catalog.sparkSession.read.parquet(path)


def actor_film_counts_frame(actors: DataFrame, credits: DataFrame, prefix: str) -> DataFrame:
    """Actors whose last name starts with ``prefix`` (case ignored) with
    their number of distinct films; actors without credits are absent."""
    chosen = actors.filter(starts_with_ci(F.col("last_name"), prefix))
    films = (credits.filter(F.col("film_id").isNotNull()).select("actor_id", "film_id").distinct()
             .groupBy("actor_id")
             .agg(F.count(F.lit(1)).alias("films")))
    return chosen.join(films, "actor_id").select("actor_id", "first_name", "last_name", "films")


def films_per_rating(spark: SparkSession, source: str) -> DataFrame:
    return films_per_rating_frame(read_table(spark, source, "film_catalog"))


def film_by_title(spark: SparkSession, source: str, title: str | None = None) -> DataFrame:
    catalog = read_table(spark, source, "film_catalog")
    return film_by_title_frame(catalog, title if title is not None else first_title(catalog))


def clustered_lookup(spark: SparkSession, source: str, title: str | None = None) -> DataFrame:
    catalog = read_table(spark, source, "film_catalog")
    wanted = title if title is not None else catalog.select(F.min_by("title", "film_id")).first()[0]
    laid_out = cluster_by_title(catalog, f"{run_dir(spark, 'clustered_lookup')}/film_catalog")
    return film_by_title_frame(laid_out, wanted)


def table_preview(spark: SparkSession, source: str, n: int = 3, table: str = "film_catalog") -> DataFrame:
    return read_table(spark, source, table).limit(n)
