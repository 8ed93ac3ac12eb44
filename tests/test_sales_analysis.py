import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.plans import sales_analysis as sa
from tessera.plans import warehouse


def test_returning_customers_of_small_months_are_exact(spark, odd):
    months = {}
    for r in warehouse.dw(spark, odd).fact_rows.select("source_system", "customer_key", "transaction_date").collect():
        months.setdefault((r[0], r[2].date().replace(day=1)), set()).add(r[1])
    want = {(s, a, b): (len(x), len(x & y)) for (s, a), x in months.items() for (t, b), y in months.items() if s == t and a < b}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in sa.returning_customers(spark, odd).collect()} == want


def test_returning_customers_of_large_months_are_close(spark):
    facts = spark.range(300_000).selectExpr("'A' AS source_system", "id % 200000 AS customer_key", "IF(id < 200000, DATE'2024-01-09', DATE'2024-03-31') AS transaction_date")
    row = sa.returning(sa.customer_sketches(facts)).first()
    assert abs(row["customers"] - 200_000) < 0.05 * 200_000 and abs(row["returning"] - 100_000) < 0.05 * 200_000


def test_lookup_returns_the_facts_that_each_filter_selects(spark, odd):
    facts = warehouse.dw(spark, odd).sales_facts
    first = facts.where("sales_fact_id = 1").first()
    met = {"date": F.to_date("transaction_date").between("2024-03-01", "2024-03-07"), "customer": F.col("customer_key") == first["customer_key"],
           "product": F.col("product_key") == first["product_key"]}
    want = sorted((name, *r) for name, c in met.items() for r in facts.where(c).collect())
    assert sorted(map(tuple, sa.sales_lookup(spark, odd).collect())) == want and {r[0] for r in want} == set(met)


def test_each_filter_skips_most_files(spark, tmp_path):
    facts = spark.range(64_000).selectExpr("date_add(DATE'2020-01-01', int(rand(1) * 1000)) AS transaction_date", "int(rand(2) * 5000) AS customer_key", "int(rand(3) * 900) AS product_key")
    sa.store_for_lookup(facts, str(tmp_path / "facts"), facts_per_file=250)
    files = [pq.ParquetFile(f) for f in glob.glob(f"{tmp_path}/facts/*.parquet")]
    for column, value in (("day", 18_600), ("customer_key", 2600), ("product_key", 70)):
        k = files[0].schema_arrow.get_field_index(column)
        limits = [f.metadata.row_group(0).column(k).statistics for f in files]
        assert 0 < sum(s.min <= value <= s.max for s in limits) < 0.45 * len(files), column
