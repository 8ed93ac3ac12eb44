import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions.dates import parse_ddmmyy, parse_visit_date
from tessera.functions.money import decimal_avg, format_dollars, percent
from tessera.functions.text import clamp_min, hh_mm_ss, sentinel_to_null, text_to_bool


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_two_digit_years_follow_the_pivot(spark):
    assert _one(spark, parse_visit_date, "1/2/00") == dt.date(2000, 1, 2)
    assert _one(spark, parse_visit_date, "1/2/68") == dt.date(2068, 1, 2)
    assert _one(spark, parse_visit_date, "1/2/69") == dt.date(1969, 1, 2)


def test_dates_accept_both_forms_and_reject_the_rest(spark):
    assert _one(spark, parse_visit_date, "2024-02-29") == dt.date(2024, 2, 29)
    assert _one(spark, parse_visit_date, "2/29/24") == dt.date(2024, 2, 29)
    for bad in ["2/30/23", "13/1/20", "30/16/24", "2023-02-30", "0000-00-00", "yesterday", "1/2/2020", "1/2/20\n", "2020-01-02\n"]:
        assert _one(spark, parse_visit_date, bad) is None, bad


def test_ddmmyy(spark):
    assert _one(spark, parse_ddmmyy, "030624") == dt.date(2024, 6, 3)
    for bad in ["000000", "0306", "320124", "03062a", "0306245", "030624\n"]:
        assert _one(spark, parse_ddmmyy, bad) is None, bad


def test_sentinels_and_blanks_become_null(spark):
    for s in ["0000-00-00", "9999-99-99", "N/A", "", "   "]:
        assert _one(spark, sentinel_to_null, s) is None
    assert _one(spark, sentinel_to_null, "Smith ") == "Smith "


def test_flags_clamp_and_time(spark):
    assert _one(spark, lambda c: text_to_bool(c, "yes"), "YES") is True
    assert _one(spark, lambda c: text_to_bool(c, "yes"), "no") is False
    assert _one(spark, lambda c: text_to_bool(c, "yes"), None) is None
    assert _one(spark, clamp_min, -3, "v int") == 0
    assert _one(spark, clamp_min, None, "v int") is None
    assert _one(spark, hh_mm_ss, "9:05") == "09:05:00"
    assert _one(spark, hh_mm_ss, "25:00") is None


def test_money_rounds_half_up_and_formats(spark):
    df = spark.createDataFrame([(Decimal("1234567.805"), 146, 109)], "a decimal(20,3), s long, n long")
    row = df.select(format_dollars(F.col("a")).alias("t"), decimal_avg(F.col("s"), F.col("n"), 4).alias("m"),
                    percent(F.lit(1), F.lit(8)).alias("p")).first()
    assert row["t"] == "$1,234,567.81"
    assert row["m"] == Decimal("1.3394")
    assert row["p"] == Decimal("12.5")
    neg = spark.createDataFrame([(Decimal("-5.5"),)], "a decimal(10,2)").select(format_dollars(F.col("a"))).first()[0]
    assert neg == "-$5.50"
