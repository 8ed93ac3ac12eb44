"""Folders of files as rows: path, file name, size, modification time, bytes.

Spark's ``binaryFile`` source skips empty files and names starting with
``_`` or ``.``; such files never reach the intake checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _conform(df: DataFrame) -> DataFrame:
    return df.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content")


def read_files(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """All files under ``folder`` as intake rows. The name is taken from the
    path, which is not URL-encoded."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _conform(reader.load(folder))


def stream_files(spark: SparkSession, folder: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in ``folder`` as a stream of intake rows."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", True))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _conform(reader.load(folder))
