"""Key and reference checks over the raw source tables, and consecutive ids.

Parquet tables cannot enforce primary or foreign keys, so these jobs report
violations instead: duplicate keys (NULLs compare equal, exact replays
count) and child values that no parent row has (NULL references are not
orphans).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import consecutive_ids
from tessera.operators.relational import drop_replays, duplicate_values
from tessera.sources.tables import read_table

# Declared keys of the raw tables.
DECLARED_KEYS = {
    "visit_log": ["visit_id"],
    "film_catalog": ["film_id", "category"],
    "film_payments": ["payment_id"],
    "music_invoice_lines": ["invoice_line_id"],
    "shop_order_lines": ["order_detail_id"],
    "line_changes": ["change_id"],
    "intake_files": ["path"],
}

# Declared references: (child table, column, parent table, parent column).
DECLARED_REFERENCES = [
    ("film_payments", "customer_id", "film_customers", "customer_id"),
    ("film_payments", "film_id", "film_catalog", "film_id"),
    ("music_invoice_lines", "customer_id", "music_customers", "customer_id"),
    ("music_invoice_lines", "track_id", "music_tracks", "track_id"),
    ("shop_order_lines", "order_id", "shop_orders", "order_id"),
    ("shop_order_lines", "product_id", "shop_products", "product_id"),
    ("line_changes", "order_id", "shop_orders", "order_id"),
    ("line_changes", "product_id", "shop_products", "product_id"),
]

NULL_TEXT = "\\N"  # how a NULL key part is written in key_value


def duplicate_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, written as text joined by '|'."""
    dup = duplicate_values(df.select(*keys), keys)
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit(NULL_TEXT)) for k in keys])
    return dup.select(F.lit(table_name).alias("table_name"), text.alias("key_value"),
                      F.col("occurrences").cast("bigint"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, relation: str) -> DataFrame:
    """Non-NULL child values with no parent row, and how many child rows
    carry each. Only child rows without a parent are counted, so that no
    task holds the values that have one."""
    values = child.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    lost = values.join(parent.select(F.col(parent_column).alias("value")), "value", "left_anti")
    return lost.groupBy("value").agg(F.count(F.lit(1)).alias("child_rows")).select(
        F.lit(relation).alias("relation"), F.col("value").cast("bigint"), F.col("child_rows").cast("bigint"))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    out = None
    for table, keys in DECLARED_KEYS.items():
        part = duplicate_keys(read_table(spark, source, table), table, keys)
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    out = None
    for child, col, parent, pcol in DECLARED_REFERENCES:
        part = orphans(read_table(spark, source, child), col, read_table(spark, source, parent), pcol,
                       f"{child}.{col}")
        out = part if out is None else out.unionByName(part)
    return out


def payment_row_ids(payments: DataFrame, start: int = 0) -> DataFrame:
    """Consecutive ids for distinct payments in (payment_date NULLs last,
    payment_id) order, continuing after ``start``."""
    once = drop_replays(payments.select("payment_id", "payment_date"))
    keyed = consecutive_ids(once, [F.col("payment_date").isNull(), F.col("payment_date"), F.col("payment_id")],
                            "row_id", start=start)
    return keyed.select("payment_id", "row_id")


def surrogate_keys(spark: SparkSession, source: str, start: int = 0) -> DataFrame:
    return payment_row_ids(read_table(spark, source, "film_payments"), start)
