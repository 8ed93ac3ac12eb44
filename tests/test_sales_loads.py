"""Sales loaded in parts against one whole load."""

from pyspark.sql import functions as F

from tessera.plans import warehouse
from tessera.plans.sales_loads import DEFAULT_CUT, PERIOD, SalesStore, load_new_sales, load_sales_job


def rows(df, *leave_out):
    df = df.select(*sorted(c for c in df.columns if c not in leave_out))
    return sorted(map(tuple, df.collect()), key=str)


def test_loads_in_parts_equal_one_whole_load(spark, odd, tmp_path):
    whole = warehouse.materialised_star(spark, odd)
    out = str(tmp_path / "star")
    load_sales_job(spark, odd, out, before="2021-06-01")
    store = SalesStore(spark, out)
    first = rows(store.sales_facts())
    load_sales_job(spark, odd, out, since="2021-06-01", before="2024-01-01")
    load_sales_job(spark, odd, out, since="2023-06-01")  # half a year comes again
    facts = store.sales_facts()
    assert set(first) < set(rows(facts))
    assert rows(facts, "sales_fact_id") == rows(whole.sales_facts, "sales_fact_id")
    assert facts.agg(F.max("sales_fact_id"), F.count_distinct("sales_fact_id")).first() == (facts.count(),) * 2
    assert rows(store.sales_rejects()) == rows(whole.sales_rejects)
    totals = rows(store.time_agg_facts())
    assert rows(store.time_agg_facts(), "time_agg_key") == rows(whole.time_agg_facts, "time_agg_key")
    assert len({r["time_agg_key"] for r in store.time_agg_facts().collect()}) == len(totals)

    again = load_sales_job(spark, odd, out)
    assert again.count() == 0 and rows(store.time_agg_facts()) == totals and rows(store.sales_facts()) == rows(facts)


def test_changed_periods_hold_what_was_added(spark, odd):
    changed = load_new_sales(spark, odd)
    whole = warehouse.materialised_star(spark, odd)
    batch = whole.fact_rows.where(F.col("transaction_date") >= F.lit(DEFAULT_CUT).cast("timestamp_ntz"))
    added = warehouse.time_agg_facts_frame(batch, whole.dim_location).select(*PERIOD, F.col("total_revenue").alias("added_revenue"), F.col("transaction_count").alias("added_transactions"))
    total = whole.time_agg_facts.select(*PERIOD, "total_revenue", "total_units_sold", "customer_count", "transaction_count")
    assert rows(changed, "is_new") == rows(added.join(total, PERIOD))
    assert all(r["is_new"] == (r["added_transactions"] == r["transaction_count"]) for r in changed.collect())
