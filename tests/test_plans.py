"""Plan checks: no Python in the hot path, filters reach the scan."""

import os

from tessera.plans import films, shop, visits, warehouse


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_no_python_udfs(spark, sf001, capsys):
    for df in [shop.employee_sales(spark, sf001), visits.clean_visits_query(spark, sf001),
               warehouse.star(spark, sf001).sales_extract]:
        plan = _plan(df, capsys)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_title_lookup_is_pushed_to_the_scan(spark, sf001, capsys):
    df = films.film_by_title_frame(spark.read.parquet(os.path.join(sf001, "film_catalog.parquet")), "X")
    plan = _plan(df, capsys)
    assert "PushedFilters: [IsNotNull(title), EqualTo(title,X)]" in plan
    assert "ReadSchema: struct<film_id:bigint,title:string,rental_rate:decimal(4,2),release_year:int,length:int>" \
        in plan or "ReadSchema: struct<film_id:bigint,title:string" in plan
