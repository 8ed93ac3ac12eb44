"""Relational sources and sinks over JDBC.

Reads split the table into ``num_partitions`` ranges of a numeric column so
that executors read in parallel; writes go out from every partition in
batches of ``batch_size`` rows. Columns left out of a write take the
table's defaults.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """A whole table, or a query result when ``table_or_query`` starts with
    SELECT. With a partition column and bounds the read is split into
    ranges of that column."""
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: Mapping[str, str] | None = None) -> None:
    """Append the rows of ``df`` to an existing table in batches."""
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
