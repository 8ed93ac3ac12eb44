"""Parquet tables: read by name from a folder, write, and register in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a DataFrame as Parquet. Paths are fresh per run, so the default
    refuses to overwrite anything that already exists."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` at ``path`` and return it read back, which cuts the
    lineage for the steps that follow."""
    write_table(df, path, partition_by)
    reader = df.sparkSession.read.schema(df.schema) if partition_by else df.sparkSession.read
    out = reader.parquet(path)
    return out.select(*df.columns)
