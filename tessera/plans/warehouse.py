"""Sales warehouse: merge the film rental and music store systems into a star.

Dimensions: location, customer, product and a daily calendar. The sales
fact holds film payments and music invoice lines with all four keys
resolved; rows whose keys do not resolve go to the rejects table with the
first lookup that failed. ``time_agg_facts`` pre-aggregates the facts per
day, month, quarter and year, country and source system.

Surrogate keys are consecutive in (source system, source id) order, so a
rerun with the same ``as_of`` writes identical tables. A customer id used
by both systems yields two dimension rows.
"""

from __future__ import annotations

import uuid
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import date_key
from tessera.functions.money import decimal_avg, format_dollars
from tessera.operators.keys import consecutive_ids, lookup_first_match
from tessera.operators.relational import duplicate_values, lowest_row_attrs, drop_replays
from tessera.session import run_dir
from tessera.sources.tables import read_table, write_and_read

AS_OF = "2025-01-01 00:00:00"
CALENDAR = ("2000-01-01", "2025-12-31")
FILM, MUSIC = "FILM", "MUSIC"
LEVELS = ["day", "month", "quarter", "year"]
SOURCE_TABLES = ["film_customers", "film_catalog", "film_payments", "music_customers", "music_tracks",
                 "music_invoice_lines"]


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


# ---------------------------------------------------------------- dimensions

def dim_location_frame(film_customers: DataFrame, music_customers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Film addresses (attributes from the lowest customer_id per address)
    plus music customers that have an address."""
    film = lowest_row_attrs(film_customers, ["address_id"], "customer_id",
                            ["address", "city", "postal_code", "country"]).select(
        F.col("address_id").alias("source_id"), F.lit(FILM).alias("source_system"), "address", "city",
        _null("string").alias("state_province"), "postal_code", "country")
    music = music_customers.filter(F.col("address").isNotNull()).select(
        F.col("customer_id").alias("source_id"), F.lit(MUSIC).alias("source_system"), "address", "city",
        F.col("state").alias("state_province"), "postal_code", "country")
    keyed = consecutive_ids(film.unionByName(music), ["source_system", "source_id"], "location_key")
    return keyed.select("location_key", "source_id", "source_system", "address", "city", "state_province",
                        "postal_code", "country", _null("string").alias("region"),
                        _ts(as_of).alias("last_update"))


def dim_customer_frame(film_customers: DataFrame, music_customers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    film = film_customers.select(
        F.col("customer_id").alias("source_customer_id"), F.lit(FILM).alias("source_system"),
        "first_name", "last_name", "email", (F.col("active") == 1).alias("active"),
        F.col("create_date").cast("timestamp_ntz").alias("create_date"))
    music = music_customers.select(
        F.col("customer_id").alias("source_customer_id"), F.lit(MUSIC).alias("source_system"),
        "first_name", "last_name", "email", F.lit(True).alias("active"), _ts(as_of).alias("create_date"))
    keyed = consecutive_ids(film.unionByName(music), ["source_system", "source_customer_id"], "customer_key")
    return keyed.select("customer_key", "source_customer_id", "source_system", "first_name", "last_name",
                        "email", "active", "create_date", _ts(as_of).alias("last_update"))


def dim_product_frame(film_catalog: DataFrame, music_tracks: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per film and category, and per track."""
    films = drop_replays(film_catalog).select(
        F.col("film_id").alias("source_product_id"), F.lit(FILM).alias("source_system"),
        F.lit(FILM).alias("product_type"), "title", F.col("category").alias("category_genre"),
        _null("string").alias("artist_actor"), F.col("release_year").cast("smallint").alias("release_year"),
        "language", _null("string").alias("media_type"),
        F.col("rental_rate").cast("decimal(10,2)").alias("unit_price"),
        F.col("length").cast("bigint").alias("duration"))
    tracks = music_tracks.select(
        F.col("track_id").alias("source_product_id"), F.lit(MUSIC).alias("source_system"),
        F.lit("TRACK").alias("product_type"), F.col("name").alias("title"),
        F.col("genre").alias("category_genre"), F.col("artist_name").alias("artist_actor"),
        _null("smallint").alias("release_year"), _null("string").alias("language"), "media_type",
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        F.col("milliseconds").cast("bigint").alias("duration"))
    keyed = consecutive_ids(films.unionByName(tracks),
                            ["source_system", "source_product_id", "category_genre"], "product_key")
    return keyed.select("product_key", "source_product_id", "source_system", "product_type", "title",
                        "category_genre", "artist_actor", "release_year", "language", "media_type",
                        "unit_price", "duration", _ts(as_of).alias("last_update"))


def dim_time_frame(spark: SparkSession, start: str = CALENDAR[0], end: str = CALENDAR[1]) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in
    parallel from a range."""
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(0, days).select(d.alias("full_date")).select(
        date_key(F.col("full_date")).alias("time_key"), "full_date",
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        F.dayofmonth("full_date").alias("day_num_in_month"),
        F.dayofyear("full_date").alias("day_num_in_year"),
        F.month("full_date").alias("month_num"),
        F.date_format("full_date", "MMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        F.dayofweek("full_date").isin(1, 7).alias("weekend_flag"),
        F.lit(False).alias("holiday_flag"))


# ---------------------------------------------------------------- facts

def sales_extract_frame(film_customers: DataFrame, film_payments: DataFrame,
                        music_invoice_lines: DataFrame, extend_price: bool = False) -> DataFrame:
    """Film payments (quantity 1, the customer's country) and music invoice
    lines (billing country) in one shape. Music amounts are the unit price
    unless ``extend_price`` multiplies them by the quantity."""
    pay = drop_replays(film_payments)
    countries = film_customers.select("customer_id", F.col("country").alias("__country"))
    film = pay.join(countries, "customer_id", "left").select(
        F.lit(FILM).alias("source_system"), F.col("payment_id").alias("source_transaction_id"),
        "customer_id", F.col("film_id").alias("product_id"),
        F.col("payment_date").cast("timestamp_ntz").alias("transaction_date"),
        F.lit(1).alias("quantity"), F.col("amount").cast("decimal(10,2)").alias("amount"),
        F.col("__country").alias("country"))
    lines = drop_replays(music_invoice_lines)
    amount = F.col("unit_price") * F.col("quantity") if extend_price else F.col("unit_price")
    music = lines.select(
        F.lit(MUSIC).alias("source_system"), F.col("invoice_line_id").alias("source_transaction_id"),
        "customer_id", F.col("track_id").alias("product_id"),
        F.col("invoice_date").cast("timestamp_ntz").alias("transaction_date"),
        F.col("quantity").cast("int").alias("quantity"), amount.cast("decimal(10,2)").alias("amount"),
        F.col("billing_country").alias("country"))
    return film.unionByName(music)


def resolve_sales(extract: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                  dim_location: DataFrame, calendar: tuple[str, str] = CALENDAR) -> DataFrame:
    """Extract rows with time, customer, product and location keys and the
    first lookup that failed (NULL when all resolve)."""
    day = F.to_date("transaction_date")
    in_calendar = (day >= F.lit(calendar[0]).cast("date")) & (day <= F.lit(calendar[1]).cast("date"))
    x = extract.withColumn("time_key", F.when(in_calendar, date_key(day)))
    x = lookup_first_match(x, dim_customer, ["customer_id", "source_system"],
                           ["source_customer_id", "source_system"], "customer_key", "customer_key")
    x = lookup_first_match(x, dim_product, ["product_id", "source_system"],
                           ["source_product_id", "source_system"], "product_key", "product_key")
    x = lookup_first_match(x, dim_location, ["source_system", "country"], ["source_system", "country"],
                           "location_key", "location_key")
    reason = (F.when(F.col("time_key").isNull(), "time")
              .when(F.col("customer_key").isNull(), "customer")
              .when(F.col("product_key").isNull(), "product")
              .when(F.col("location_key").isNull(), "location"))
    return x.withColumn("reason", reason)


def sales_facts_frame(resolved: DataFrame) -> DataFrame:
    ok = resolved.filter(F.col("reason").isNull())
    keyed = consecutive_ids(ok, ["source_system", "source_transaction_id"], "sales_fact_id")
    return keyed.select("sales_fact_id", F.col("time_key").cast("int"), "customer_key", "product_key",
                        "location_key", "source_system", "source_transaction_id", "transaction_date",
                        "quantity", "amount")


def sales_rejects_frame(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("reason").isNotNull()).select("source_system", "source_transaction_id", "reason")


def with_country(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    return facts.join(dim_location.select("location_key", "country"), "location_key")


def time_agg_facts_frame(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per level, period, country and source: revenue and unit totals,
    per-transaction average, minimum and maximum, distinct customers and
    transactions. One pass: each fact row is expanded to its four periods
    and all levels aggregate in one shuffle, combining map-side."""
    f = facts if "country" in facts.columns else with_country(facts, dim_location)
    day = F.to_date("transaction_date")
    periods = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(level).alias("time_level"),
                                 (day if level == "day" else F.trunc(day, level)).alias("start"))
                        for i, level in enumerate(LEVELS)])
    x = f.select("country", "source_system", "customer_key", "amount", "quantity",
                 F.explode(periods).alias("p"))
    g = x.groupBy(F.col("p.ord").alias("ord"), F.col("p.time_level").alias("time_level"),
                  F.col("p.start").alias("start"), "country", "source_system").agg(
        F.sum("amount").alias("__rev"), F.sum("quantity").alias("__units"), F.count(F.lit(1)).alias("__n"),
        F.min("amount").alias("min_revenue_per_transaction"), F.max("amount").alias("max_revenue_per_transaction"),
        F.min("quantity").alias("min_units_per_transaction"), F.max("quantity").alias("max_units_per_transaction"),
        F.count_distinct("customer_key").alias("customer_count"))
    g = g.withColumn("time_key", date_key(F.col("start")))
    keyed = consecutive_ids(g, ["ord", "time_key", "country", "source_system"], "time_agg_key")
    return keyed.select(
        "time_agg_key", "time_key", "time_level", "country", "source_system",
        F.col("__rev").cast("decimal(20,2)").alias("total_revenue"),
        F.col("__units").cast("bigint").alias("total_units_sold"),
        decimal_avg(F.col("__rev"), F.col("__n"), 4, precision=20).alias("avg_revenue_per_transaction"),
        F.col("min_revenue_per_transaction").cast("decimal(10,2)"),
        F.col("max_revenue_per_transaction").cast("decimal(10,2)"),
        decimal_avg(F.col("__units"), F.col("__n"), 4, precision=20).alias("avg_units_per_transaction"),
        F.col("min_units_per_transaction").cast("int"), F.col("max_units_per_transaction").cast("int"),
        F.col("customer_count").cast("bigint"), F.col("__n").cast("bigint").alias("transaction_count"))


def sales_wide_frame(facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                     dim_location: DataFrame) -> DataFrame:
    """Each fact with its dimension attributes (calendar fields follow from
    the transaction date, which the time key encodes)."""
    day = F.to_date("transaction_date")
    return (facts
            .join(dim_customer.select("customer_key", "first_name", "last_name"), "customer_key")
            .join(dim_product.select("product_key", "product_type", "title", "category_genre", "artist_actor"),
                  "product_key")
            .join(dim_location.select("location_key", "country", "city"), "location_key")
            .select("sales_fact_id", "source_system", "source_transaction_id", day.alias("full_date"),
                    F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month_num"),
                    "first_name", "last_name", "product_type", "title", "category_genre", "artist_actor",
                    "country", "city", "quantity", "amount"))


# ---------------------------------------------------------------- star assembly

class Star:
    """The warehouse tables for one set of source tables, built lazily."""

    def __init__(self, spark: SparkSession, sources: dict[str, DataFrame], as_of: str = AS_OF,
                 calendar: tuple[str, str] = CALENDAR, extend_price: bool = False):
        self.spark = spark
        self.src = sources
        self.as_of = as_of
        self.calendar = calendar
        self.extend_price = extend_price
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def dim_location(self) -> DataFrame:
        return self._get("dim_location", lambda: dim_location_frame(
            self.src["film_customers"], self.src["music_customers"], self.as_of))

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: dim_customer_frame(
            self.src["film_customers"], self.src["music_customers"], self.as_of))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dim_product_frame(
            self.src["film_catalog"], self.src["music_tracks"], self.as_of))

    @property
    def dim_time(self) -> DataFrame:
        return self._get("dim_time", lambda: dim_time_frame(self.spark, *self.calendar))

    @property
    def sales_extract(self) -> DataFrame:
        return self._get("sales_extract", lambda: sales_extract_frame(
            self.src["film_customers"], self.src["film_payments"], self.src["music_invoice_lines"],
            self.extend_price))

    @property
    def resolved(self) -> DataFrame:
        return self._get("resolved", lambda: resolve_sales(
            self.sales_extract, self.dim_customer, self.dim_product, self.dim_location, self.calendar))

    @property
    def sales_facts(self) -> DataFrame:
        return self._get("sales_facts", lambda: sales_facts_frame(self.resolved))

    @property
    def sales_rejects(self) -> DataFrame:
        return self._get("sales_rejects", lambda: sales_rejects_frame(self.resolved))

    @property
    def fact_rows(self) -> DataFrame:
        """Resolved fact rows without fact ids. Their country is the one the
        location key was looked up by, i.e. the location's country."""
        return self._get("fact_rows", lambda: self.resolved.filter(F.col("reason").isNull()).select(
            "time_key", "customer_key", "product_key", "location_key", "source_system", "source_transaction_id",
            "transaction_date", "quantity", "amount", "country"))

    @property
    def time_agg_facts(self) -> DataFrame:
        return self._get("time_agg_facts", lambda: time_agg_facts_frame(self.fact_rows, self.dim_location))

    @property
    def facts_with_country(self) -> DataFrame:
        return self._get("facts_with_country", lambda: self.fact_rows.withColumn("year", F.year("transaction_date")))


def read_sources(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source, name) for name in SOURCE_TABLES}


def star(spark: SparkSession, source: str, **kwargs) -> Star:
    return Star(spark, read_sources(spark, source), **kwargs)


def materialised_star(spark: SparkSession, source: str, out: str | None = None, **kwargs) -> Star:
    """A star whose dimensions and resolved extract are written once, so the
    reports that follow read compact tables instead of re-deriving them."""
    s = star(spark, source, **kwargs)
    out = out or run_dir(spark, "warehouse")
    for name in ["dim_location", "dim_customer", "dim_product"]:
        s._cache[name] = write_and_read(getattr(s, name), f"{out}/{name}")
    s._cache["resolved"] = write_and_read(s.resolved, f"{out}/resolved")
    return s


# ---------------------------------------------------------------- reports over the star

def year_range_frame(facts: DataFrame) -> DataFrame:
    y = F.year("transaction_date")
    return facts.agg(F.min(y).cast("int").alias("first_year"), F.max(y).cast("int").alias("last_year")).withColumn(
        "previous_year", (F.col("last_year") - 1).cast("int"))


def _last_year(facts: DataFrame) -> Column:
    return facts.select(F.max(F.year("transaction_date"))).scalar()


def country_revenue_in(fwc: DataFrame, year: Column) -> DataFrame:
    return (fwc.filter(F.col("year") == year).groupBy("country")
            .agg(F.sum("amount").cast("decimal(20,2)").alias("revenue")))


def top_countries(fwc: DataFrame, k: int = 5) -> DataFrame:
    last = _last_year(fwc)
    prev = last - 1
    zero = F.lit(0).cast("decimal(10,2)")
    per = fwc.groupBy("country").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_revenue"),
        F.sum(F.when(F.col("year") == prev, F.col("amount")).otherwise(zero)).cast("decimal(20,2)")
        .alias("previous_year_revenue"),
        F.sum(F.when(F.col("year") == last, F.col("amount")).otherwise(zero)).cast("decimal(20,2)")
        .alias("last_year_revenue"))
    return consecutive_ids(per.orderBy(F.col("total_revenue").desc(), F.col("country").asc()).limit(k),
                           [-F.col("total_revenue"), F.col("country")], "position")


def dw(spark: SparkSession, source: str) -> Star:
    return materialised_star(spark, source)


def dim_location(spark: SparkSession, source: str) -> DataFrame:
    return star(spark, source).dim_location


def dim_customer(spark: SparkSession, source: str) -> DataFrame:
    return star(spark, source).dim_customer


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    return star(spark, source).dim_product


def dim_time(spark: SparkSession, source: str) -> DataFrame:
    return star(spark, source).dim_time


def sales_extract(spark: SparkSession, source: str) -> DataFrame:
    return star(spark, source).sales_extract


def write_facts(facts: DataFrame, path: str) -> DataFrame:
    """Write facts partitioned by the year of the transaction and return
    them read back (without the partition column)."""
    with_year = facts.withColumn("year", F.year("transaction_date"))
    return write_and_read(with_year, path, partition_by=["year"]).drop("year")


def sales_facts(spark: SparkSession, source: str) -> DataFrame:
    s = dw(spark, source)
    return write_facts(s.sales_facts, f"{run_dir(spark, 'sales_facts')}/sales_facts")


def sales_rejects(spark: SparkSession, source: str) -> DataFrame:
    return dw(spark, source).sales_rejects


def sales_load_by_source(spark: SparkSession, source: str) -> DataFrame:
    """Rows extracted, stored as facts and rejected, for each source system."""
    counts = dw(spark, source).resolved.groupBy("source_system").agg(
        F.count("*").alias("extract_rows"), F.count_if(F.col("reason").isNull()).alias("fact_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("reject_rows"))
    systems = spark.range(1).select(F.explode(F.array(F.lit("FILM"), F.lit("MUSIC"))).alias("source_system"))
    return systems.join(counts, "source_system", "left").na.fill(0)


def time_agg_facts(spark: SparkSession, source: str) -> DataFrame:
    return dw(spark, source).time_agg_facts


def sales_wide(spark: SparkSession, source: str) -> DataFrame:
    s = dw(spark, source)
    return sales_wide_frame(s.sales_facts, s.dim_customer, s.dim_product, s.dim_location)


def country_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Countries of each source and of the location dimension, as written."""
    s = star(spark, source)
    dw_c = s.dim_location.select("country").distinct()
    film = s.src["film_customers"].select("country").filter(F.col("country").isNotNull()).distinct()
    music = (s.src["music_invoice_lines"].select(F.col("billing_country").alias("country"))
             .filter(F.col("country").isNotNull()).distinct())
    scopes = (film.withColumn("scope", F.lit("film_source"))
              .unionByName(music.withColumn("scope", F.lit("music_source")))
              .unionByName(dw_c.withColumn("scope", F.lit("dw_location"))))
    marks = dw_c.withColumn("in_dw", F.lit(True))
    return (scopes.join(marks, "country", "left")
            .select("scope", "country", F.coalesce("in_dw", F.lit(False)).alias("in_dw")))


def duplicate_source_keys(spark: SparkSession, source: str) -> DataFrame:
    s = star(spark, source)
    parts = [
        ("dim_product", s.dim_product, "source_product_id"),
        ("dim_customer", s.dim_customer, "source_customer_id"),
        ("dim_location", s.dim_location, "source_id"),
    ]
    out = None
    for name, df, id_col in parts:
        d = duplicate_values(df.select(F.col(id_col).alias("source_id"), "source_system"),
                             ["source_id", "source_system"]).withColumn("dimension", F.lit(name))
        out = d if out is None else out.unionByName(d)
    return out.select("dimension", "source_id", "source_system", "occurrences")


def sales_year_range(spark: SparkSession, source: str) -> DataFrame:
    return year_range_frame(dw(spark, source).fact_rows)


def latest_year_revenue(spark: SparkSession, source: str) -> DataFrame:
    f = dw(spark, source).facts_with_country
    last = _last_year(f)
    return (f.filter(F.col("year") == last)
            .agg(F.sum("amount").cast("decimal(20,2)").alias("revenue"))
            .select(last.cast("int").alias("year"), "revenue"))


def _ranked_previous_year(spark: SparkSession, source: str, rank: int) -> DataFrame:
    fwc = dw(spark, source).facts_with_country
    prev = _last_year(fwc) - 1
    per = country_revenue_in(fwc, prev)
    return (per.orderBy(F.col("revenue").desc(), F.col("country").asc()).offset(rank - 1).limit(1)
            .select("country", prev.cast("int").alias("year"), "revenue"))


def top_country(spark: SparkSession, source: str) -> DataFrame:
    return _ranked_previous_year(spark, source, 1)


def second_country(spark: SparkSession, source: str) -> DataFrame:
    return _ranked_previous_year(spark, source, 2)


def country_revenue_by_year(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    top = top_countries(dw(spark, source).facts_with_country, k)
    return top.select(F.col("position").cast("int"), "country", "total_revenue", "previous_year_revenue",
                      "last_year_revenue")


def country_revenue_by_quarter(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    fwc = dw(spark, source).facts_with_country
    top = top_countries(fwc, k).select("country")
    zero = F.lit(0).cast("decimal(10,2)")
    q = F.quarter("transaction_date")
    per = fwc.join(top, "country").groupBy("country").agg(
        *[F.sum(F.when(q == i, F.col("amount")).otherwise(zero)).cast("decimal(20,2)").alias(f"q{i}")
          for i in range(1, 5)],
        decimal_avg(F.sum("amount"), F.count(F.lit(1)), 2, precision=20).alias("avg_per_transaction"))
    return per


def country_sales_dollars(spark: SparkSession, source: str) -> DataFrame:
    fwc = dw(spark, source).facts_with_country
    per = fwc.groupBy("country").agg(F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    return per.withColumn("revenue_text", format_dollars(F.col("revenue")))


def warehouse_load_job(spark: SparkSession, source: str, out: str, as_of: str = AS_OF,
                       calendar: tuple[str, str] = CALENDAR) -> DataFrame:
    """Whole load: build and write every star table (facts partitioned by
    year), register them, and return the row count of each table."""
    from tessera.sources.catalog import replace_tables
    out = f"{out}/load-{uuid.uuid4().hex}"
    s = star(spark, source, as_of=as_of, calendar=calendar)
    written: dict[str, DataFrame] = {}
    for name in ["dim_location", "dim_customer", "dim_product", "dim_time"]:
        written[name] = write_and_read(getattr(s, name), f"{out}/{name}")
        s._cache[name] = written[name]
    s._cache["resolved"] = write_and_read(s.resolved, f"{out}/_resolved")
    written["sales_facts"] = write_facts(s.sales_facts, f"{out}/sales_facts")
    s._cache["sales_facts"] = written["sales_facts"]
    written["sales_rejects"] = write_and_read(s.sales_rejects, f"{out}/sales_rejects")
    written["time_agg_facts"] = write_and_read(s.time_agg_facts, f"{out}/time_agg_facts")
    order = ["time_agg_facts", "sales_rejects", "sales_facts", "dim_time", "dim_product", "dim_customer",
             "dim_location"]
    replace_tables(spark, {f"star_{n}": f"{out}/{n}" for n in written}, drop_order=[f"star_{n}" for n in order])
    by_source = (s.resolved.groupBy("source_system")
                 .agg(F.count(F.lit(1)).alias("extract"),
                      F.count(F.when(F.col("reason").isNull(), 1)).alias("facts"),
                      F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejects")))
    by_source.write.mode("errorifexists").parquet(f"{out}/load_report_by_source")
    counts = None
    for name, df in written.items():
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def warehouse_load(spark: SparkSession, source: str) -> DataFrame:
    return warehouse_load_job(spark, source, run_dir(spark, "warehouse_load"))
