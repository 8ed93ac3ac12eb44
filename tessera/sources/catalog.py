"""Table lifecycle in the session catalog.

Tables are external Parquet tables: dropping one removes only its catalog
entry, never the files, and a replacement points the name at a new folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession


def drop_tables(spark: SparkSession, names: Sequence[str]) -> None:
    """Drop catalog entries in the given order (children before parents)."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def create_tables(spark: SparkSession, locations: Mapping[str, str]) -> None:
    """Register each Parquet folder under its table name."""
    for name, path in locations.items():
        spark.catalog.createTable(name, path=path, source="parquet")
        if any(c.isPartition for c in spark.catalog.listColumns(name)):
            spark.catalog.recoverPartitions(name)


def replace_tables(spark: SparkSession, locations: Mapping[str, str],
                   drop_order: Sequence[str] | None = None) -> None:
    """Drop (children first) and re-create a set of tables."""
    drop_tables(spark, drop_order or list(reversed(list(locations))))
    create_tables(spark, locations)


def list_tables(spark: SparkSession, prefix: str = "") -> list[str]:
    return sorted(t.name for t in spark.catalog.listTables() if t.name.startswith(prefix))
