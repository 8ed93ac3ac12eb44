"""Order database reports.

Tables: ``shop_products`` (one row per product with its supplier),
``shop_orders`` (one row per order with customer, employee and shipper) and
``shop_order_lines``. A line's revenue is quantity x its product's price.

Each public query function takes ``(spark, source)``, where ``source`` is a
folder of Parquet tables, and returns a DataFrame. The DataFrame-level
building blocks are reusable on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import decimal_avg
from tessera.functions.text import starts_with_ci
from tessera.operators.keys import consecutive_ids
from tessera.operators.relational import extreme_with_ties, lowest_row_attrs
from tessera.sources.tables import read_table

ROSTER_SIZE = 10


def _tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source, n) for n in names]


# ---------------------------------------------------------------- building blocks

def suppliers(products: DataFrame) -> DataFrame:
    """One row per supplier_id with name, contact, phone and country taken
    from its lowest product_id row."""
    return lowest_row_attrs(products.filter(F.col("supplier_id").isNotNull()), ["supplier_id"],
                            "product_id",
                            ["supplier_name", "contact_name", "supplier_phone", "supplier_country"])


def line_revenue(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order and product exist, with their order's attributes and
    revenue = quantity x price."""
    o = orders.select("order_id", "customer_id", "customer_country", "employee_id")
    p = products.select("product_id", "price")
    return (lines.select("order_detail_id", "order_id", "product_id", "quantity")
            .join(o, "order_id").join(p, "product_id")
            .withColumn("revenue", (F.col("quantity") * F.col("price")).cast("decimal(38,2)")))


def employee_names(orders: DataFrame) -> DataFrame:
    return lowest_row_attrs(orders, ["employee_id"], "order_id",
                            ["employee_first_name", "employee_last_name"])


def employee_sales_frame(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    rev = line_revenue(lines, orders, products)
    per_emp = rev.groupBy("employee_id").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"))
    return (per_emp.join(employee_names(orders), "employee_id")
            .select(F.col("employee_id").cast("int"), "employee_first_name", "employee_last_name",
                    "revenue", "orders"))


def latest_order_row(orders: DataFrame) -> DataFrame:
    """The most recent order; ties on the date go to the smallest id."""
    return orders.orderBy(F.col("order_date").desc_nulls_last(), F.col("order_id").asc()).limit(1)


def country_spend(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    rev = line_revenue(lines, orders, products).filter(F.col("customer_country").isNotNull())
    return rev.groupBy("customer_country").agg(F.sum("revenue").alias("spend"))


def supplier_counts(products: DataFrame) -> DataFrame:
    """Distinct suppliers per supplier country (country from the supplier's
    lowest product_id row; NULL is its own group)."""
    return suppliers(products).groupBy("supplier_country").agg(
        F.count(F.lit(1)).alias("suppliers"))


# ---------------------------------------------------------------- queries

def supplier_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Each supplier's name, contact person and phone (reports sort by contact)."""
    (products,) = _tables(spark, source, "shop_products")
    return suppliers(products).select("supplier_id", "supplier_name", "contact_name", "supplier_phone")


def suppliers_per_country(spark: SparkSession, source: str) -> DataFrame:
    """Number of suppliers per supplier country."""
    (products,) = _tables(spark, source, "shop_products")
    return supplier_counts(products).select("supplier_country", "suppliers")


def orders_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Order count for every customer with at least one order."""
    (orders,) = _tables(spark, source, "shop_orders")
    counts = orders.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    names = lowest_row_attrs(orders, ["customer_id"], "order_id", ["customer_name"])
    return counts.join(names, "customer_id").select("customer_id", "customer_name", "orders")


def latest_order(spark: SparkSession, source: str) -> DataFrame:
    """Id of the most recent order."""
    (orders,) = _tables(spark, source, "shop_orders")
    return latest_order_row(orders).select("order_id")


def orders_per_shipper(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders per shipper name."""
    (orders,) = _tables(spark, source, "shop_orders")
    return orders.groupBy("shipper_name").agg(F.count_distinct("order_id").alias("orders"))


def roster(spark: SparkSession, roster_size: int = ROSTER_SIZE) -> DataFrame:
    """Employee ids 1..roster_size."""
    return spark.range(1, roster_size + 1).select(F.col("id").cast("int").alias("employee_id"))


def idle_employees(spark: SparkSession, source: str, roster_size: int = ROSTER_SIZE) -> DataFrame:
    """Number of roster employees who took no order."""
    (orders,) = _tables(spark, source, "shop_orders")
    idle = roster(spark, roster_size).join(
        orders.select(F.col("employee_id").cast("int").alias("employee_id")).distinct(), "employee_id", "left_anti")
    return idle.agg(F.count(F.lit(1)).alias("idle_employees"))


def products_with_prefix(spark: SparkSession, source: str, prefix: str = "ta") -> DataFrame:
    """Number of products whose name starts with ``prefix``, case ignored."""
    (products,) = _tables(spark, source, "shop_products")
    return (products.filter(starts_with_ci(F.col("product_name"), prefix))
            .agg(F.count_distinct("product_id").alias("products")))


def countries_with_orders(spark: SparkSession, source: str) -> DataFrame:
    """Number of distinct customer countries among orders."""
    (orders,) = _tables(spark, source, "shop_orders")
    return orders.agg(F.count_distinct("customer_country").alias("countries"))


def employee_sales(spark: SparkSession, source: str) -> DataFrame:
    """Revenue and distinct orders per employee; orders without lines do not count."""
    orders, lines, products = _tables(spark, source, "shop_orders", "shop_order_lines", "shop_products")
    return employee_sales_frame(orders, lines, products)


def smallest_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Suppliers tied for the fewest products."""
    (products,) = _tables(spark, source, "shop_products")
    counts = (products.filter(F.col("supplier_id").isNotNull()).groupBy("supplier_id")
              .agg(F.count_distinct("product_id").alias("products")))
    tied = extreme_with_ties(counts, "products", largest=False)
    names = suppliers(products).select("supplier_id", "supplier_name")
    return tied.join(names, "supplier_id").select("supplier_id", "supplier_name", "products")


def widest_reach_products(spark: SparkSession, source: str) -> DataFrame:
    """Products tied for the most distinct customers."""
    orders, lines, products = _tables(spark, source, "shop_orders", "shop_order_lines", "shop_products")
    pairs = lines.select("order_id", "product_id").join(orders.select("order_id", "customer_id"), "order_id")
    reach = pairs.groupBy("product_id").agg(F.count_distinct("customer_id").alias("customers"))
    tied = extreme_with_ties(reach, "customers")
    return (tied.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("product_id", "product_name", "customers"))


def best_selling_products(spark: SparkSession, source: str) -> DataFrame:
    """Products tied for the most units sold."""
    lines, products = _tables(spark, source, "shop_order_lines", "shop_products")
    units = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    tied = extreme_with_ties(units, "units")
    return (tied.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("product_id", "product_name", "units"))


def spend_in_countries(spark: SparkSession, source: str,
                       countries: Sequence[str] = ("Germany", "France")) -> DataFrame:
    """Total spend by customers in a list of countries."""
    orders, lines, products = _tables(spark, source, "shop_orders", "shop_order_lines", "shop_products")
    o = orders.filter(F.col("customer_country").isin(list(countries)))
    rev = line_revenue(lines, o, products)
    return rev.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("spend"))


def country_spend_gap(spark: SparkSession, source: str) -> DataFrame:
    """Highest minus lowest total spend among customer countries."""
    orders, lines, products = _tables(spark, source, "shop_orders", "shop_order_lines", "shop_products")
    spend = country_spend(orders, lines, products)
    return spend.agg((F.max("spend") - F.min("spend")).cast("decimal(38,2)").alias("spend_gap"))


def largest_customer_country(spark: SparkSession, source: str) -> DataFrame:
    """The customer country with the most distinct customers."""
    (orders,) = _tables(spark, source, "shop_orders")
    home = lowest_row_attrs(orders, ["customer_id"], "order_id", ["customer_country"])
    counts = (home.filter(F.col("customer_country").isNotNull()).groupBy("customer_country")
              .agg(F.count(F.lit(1)).alias("customers")))
    return counts.orderBy(F.col("customers").desc(), F.col("customer_country").asc()).limit(1)


def top_employee(spark: SparkSession, source: str) -> DataFrame:
    """Employee with the highest revenue."""
    orders, lines, products = _tables(spark, source, "shop_orders", "shop_order_lines", "shop_products")
    sales = employee_sales_frame(orders, lines, products)
    return (sales.orderBy(F.col("revenue").desc(), F.col("employee_id").asc()).limit(1)
            .select("employee_id", "employee_first_name", "employee_last_name", "revenue"))


def customers_without_orders(spark: SparkSession, source: str, since: str = "2000-01-01") -> DataFrame:
    """Customers (``customer`` table) who placed no order (``orders`` table)
    on or after ``since``."""
    customer, orders = _tables(spark, source, "customer", "orders")
    recent = orders.filter(F.col("o_orderdate") >= F.lit(since).cast("timestamp_ntz")).select(
        F.col("o_custkey").alias("c_custkey")).distinct()
    return customer.join(recent, "c_custkey", "left_anti").select("c_custkey", "c_name")


def supplier_average_price(spark: SparkSession, source: str) -> DataFrame:
    """Mean product price per supplier name (namesakes merge)."""
    (products,) = _tables(spark, source, "shop_products")
    return products.groupBy("supplier_name").agg(
        decimal_avg(F.sum("price"), F.count("price"), 2, 14).alias("avg_price"))


def latest_order_customer(spark: SparkSession, source: str) -> DataFrame:
    """Name of the customer of the most recent order."""
    (orders,) = _tables(spark, source, "shop_orders")
    return latest_order_row(orders).select("customer_name")


def product_supplier_count(spark: SparkSession, source: str) -> DataFrame:
    """Number of distinct suppliers among products."""
    (products,) = _tables(spark, source, "shop_products")
    return products.agg(F.count_distinct("supplier_id").alias("suppliers"))


def supplier_directory(spark: SparkSession, source: str) -> DataFrame:
    """Supplier name, contact and country (reports sort by name)."""
    (products,) = _tables(spark, source, "shop_products")
    return suppliers(products).select("supplier_id", "supplier_name", "contact_name", "supplier_country")


def products_per_supplier(spark: SparkSession, source: str) -> DataFrame:
    """Distinct products per supplier name."""
    (products,) = _tables(spark, source, "shop_products")
    return products.groupBy("supplier_name").agg(F.count_distinct("product_id").alias("products"))


def countries_over_threshold(spark: SparkSession, source: str, threshold: int = 10) -> DataFrame:
    """Supplier countries with more than ``threshold`` suppliers."""
    (products,) = _tables(spark, source, "shop_products")
    return (supplier_counts(products)
            .filter(F.col("supplier_country").isNotNull() & (F.col("suppliers") > threshold))
            .select("supplier_country", "suppliers"))


def countries_by_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """All supplier countries with their supplier count and rank."""
    (products,) = _tables(spark, source, "shop_products")
    counts = supplier_counts(products).filter(F.col("supplier_country").isNotNull())
    numbered = consecutive_ids(counts, [-F.col("suppliers"), F.col("supplier_country")], "position")
    return numbered.select(F.col("position").cast("int"), "supplier_country", "suppliers")



def bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Products that share an order, and how much more often they do than by chance (lift)."""
    held = read_table(spark, source, "shop_order_lines").select("order_id", "product_id").where(
        "order_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    orders = held.agg(F.count_distinct("order_id")).first()[0]
    pairs = (held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    each = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    return (pairs.join(each.toDF("product_a", "orders_a"), "product_a").join(each.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
