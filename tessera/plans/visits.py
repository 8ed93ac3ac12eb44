"""Restaurant visit log: clean, normalise into eight tables, reconcile, report.

The raw log has one text line per visit (25 columns). ``clean_visits`` types
it; ``all_tables`` derives the lookup tables (restaurant, meal type, payment
method), the customer and server tables (each with an "Unknown" member as
id 1), the visits, their bills and their alcohol bills. Ids of derived tables
are consecutive in order of the first visit that carries the value, so a
rerun over the same input gives the same ids.

Query functions take ``(spark, source)`` with ``source`` a folder holding
``visit_log.parquet``.
"""

from __future__ import annotations

import uuid
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import not_after, parse_visit_date
from tessera.functions.money import decimal_avg
from tessera.functions.text import (clamp_min, hh_mm_ss, sentinel_to_null, text_to_bool,
                                    to_decimal, to_int)
from tessera.operators.keys import consecutive_ids, first_match_ids, lookup_first_match
from tessera.operators.members import get_or_create
from tessera.operators.relational import distinct_count_per_group, drop_replays, split_repeated, spread
from tessera.session import run_dir
from tessera.sources.tables import read_table, write_and_read

MONEY = "decimal(19,4)"
BIRTH_NOT_AFTER = "2025-01-01"
DEFAULT_CUT = "2024-07-01"
UNKNOWN = 1  # id of the "Unknown" customer and server
SENT_MEMBERS = 2_000_000  # customers or servers that every task can hold at once

RAW_COLUMNS = [
    "visit_id", "restaurant", "server_emp_id", "server_name", "start_date_hired", "end_date_hired",
    "hourly_rate", "server_birth_date", "server_tin", "visit_date", "visit_time", "meal_type",
    "party_size", "genders", "wait_time", "customer_name", "customer_phone", "customer_email",
    "loyalty_member", "food_bill", "tip_amount", "discount_applied", "payment_method",
    "ordered_alcohol", "alcohol_bill",
]

# The raw log read as text: only the visit id is typed.
RAW_SCHEMA = T.StructType(
    [T.StructField("visit_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[1:]])

SERVER_TUPLE = ["server_emp_id", "server_name", "server_birth_date", "server_tin",
                "start_date_hired", "end_date_hired", "hourly_rate"]
CUSTOMER_TUPLE = ["customer_name", "customer_phone", "customer_email", "loyalty_member"]
LOOKUPS = {  # lookup name -> (table, id column, value column)
    "restaurant": ("restaurant", "restaurant_id", "restaurant_name"),
    "meal_type": ("meal_type", "meal_type_id", "meal_type"),
    "payment_method": ("payment_method", "payment_method_id", "payment_method"),
}
TABLES = ["restaurant", "meal_type", "payment_method", "customer", "server", "visit", "billing",
          "alcohol_billing"]


# ---------------------------------------------------------------- reading and cleaning

def read_visit_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the visit CSV (header, quoted fields) with the all-text schema."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .schema(RAW_SCHEMA).csv(path))


def clean_visits(raw: DataFrame, birth_not_after: str = BIRTH_NOT_AFTER) -> DataFrame:
    """Type the raw log: one row per visit_id; sentinels and blanks become
    NULL; dates in ``M/d/yy`` or ISO form; money as decimal(19,4); negative
    waits become 0; the two flags become booleans. No defaults are filled."""
    once = drop_replays(raw, ["visit_id"])

    def txt(c: str) -> Column:
        return sentinel_to_null(F.col(c))

    party = to_int(txt("party_size"))
    return once.select(
        F.col("visit_id").cast("bigint"),
        txt("restaurant").alias("restaurant"),
        txt("server_emp_id").alias("server_emp_id"),
        txt("server_name").alias("server_name"),
        parse_visit_date(txt("start_date_hired")).alias("start_date_hired"),
        parse_visit_date(txt("end_date_hired")).alias("end_date_hired"),
        to_decimal(txt("hourly_rate")).alias("hourly_rate"),
        not_after(parse_visit_date(txt("server_birth_date")), birth_not_after).alias("server_birth_date"),
        txt("server_tin").alias("server_tin"),
        parse_visit_date(txt("visit_date")).alias("visit_date"),
        hh_mm_ss(txt("visit_time")).alias("visit_time"),
        txt("meal_type").alias("meal_type"),
        F.when(party != 99, party).alias("party_size"),
        txt("genders").alias("genders"),
        clamp_min(to_int(txt("wait_time"))).alias("wait_time"),
        txt("customer_name").alias("customer_name"),
        txt("customer_phone").alias("customer_phone"),
        txt("customer_email").alias("customer_email"),
        text_to_bool(txt("loyalty_member"), "true").alias("loyalty_member"),
        to_decimal(txt("food_bill")).alias("food_bill"),
        to_decimal(txt("tip_amount")).alias("tip_amount"),
        to_decimal(txt("discount_applied")).alias("discount_applied"),
        txt("payment_method").alias("payment_method"),
        text_to_bool(txt("ordered_alcohol"), "yes").alias("ordered_alcohol"),
        to_decimal(txt("alcohol_bill")).alias("alcohol_bill"),
    )


# ---------------------------------------------------------------- dimensions

def lookup_table(clean: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` numbered 1, 2, ... in order of
    the smallest visit_id carrying each value."""
    _, id_col, value_col = LOOKUPS[column]
    firsts = (clean.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.min("visit_id").alias("__first")))
    numbered = consecutive_ids(firsts, [F.col("__first")], id_col)
    return numbered.select(id_col, F.col(column).alias(value_col))


def visit_lookups_frames(clean: DataFrame) -> dict[str, DataFrame]:
    return {name: lookup_table(clean, name) for name in LOOKUPS}


def lookups_long(lookups: dict[str, DataFrame]) -> DataFrame:
    """The three lookups stacked as (lookup, id, value)."""
    out = None
    for name, (_, id_col, value_col) in LOOKUPS.items():
        part = lookups[name].select(F.lit(name).alias("lookup"), F.col(id_col).alias("id"),
                                    F.col(value_col).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def unknown_customer(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(UNKNOWN, "Unknown", None, None, False)],
        "customer_id bigint, customer_name string, customer_phone string, customer_email string, "
        "loyalty_member boolean")


def unknown_server(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(UNKNOWN, "0", "Unknown", None, None, None, None, None)],
        "server_id bigint, server_emp_id string, server_name string, server_birth_date date, "
        "server_tin string, start_date_hired date, end_date_hired date, hourly_rate decimal(19,4)")


def customers_table(clean: DataFrame) -> DataFrame:
    """Unknown as id 1, then each distinct named customer tuple (NULLs equal)
    in order of its first visit."""
    tuples = (clean.filter(F.col("customer_name").isNotNull()).groupBy(*CUSTOMER_TUPLE)
              .agg(F.min("visit_id").alias("__first")))
    numbered = consecutive_ids(tuples, [F.col("__first")], "customer_id", start=UNKNOWN)
    return unknown_customer(clean.sparkSession).unionByName(numbered.drop("__first"))


def servers_table(clean: DataFrame) -> DataFrame:
    """Unknown (employee '0') as id 1, then each distinct seven-column server
    tuple with an employee id, in order of its first visit."""
    tuples = (clean.filter(F.col("server_emp_id").isNotNull()).groupBy(*SERVER_TUPLE)
              .agg(F.min("visit_id").alias("__first")))
    numbered = consecutive_ids(tuples, [F.col("__first")], "server_id", start=UNKNOWN)
    return unknown_server(clean.sparkSession).unionByName(numbered.drop("__first"))


def server_employment_table(servers: DataFrame) -> DataFrame:
    """Draft layout: hire dates and hourly rate of each known server."""
    return servers.filter(F.col("server_id") != UNKNOWN).select(
        "server_id", "start_date_hired", "end_date_hired", "hourly_rate")


# ---------------------------------------------------------------- visits and bills

def reject_reason(clean: DataFrame) -> Column:
    return (F.when(F.col("visit_date").isNull(), "missing_date")
            .when(F.col("restaurant").isNull(), "missing_restaurant")
            .when(F.col("meal_type").isNull(), "missing_meal_type")
            .when(F.col("payment_method").isNull(), "missing_payment"))


def with_defaults(clean: DataFrame) -> DataFrame:
    """The cleaned visits that can be stored, with what stands for unknown sizes, waits, amounts and flags."""
    zero = F.lit(0).cast(MONEY)
    return clean.filter(reject_reason(clean).isNull()).withColumns({
        "party_size": F.coalesce("party_size", F.lit(1)), "wait_time": F.coalesce("wait_time", F.lit(0)),
        "ordered_alcohol": F.coalesce("ordered_alcohol", F.lit(False)),
        **{c: F.coalesce(c, zero) for c in ("food_bill", "tip_amount", "discount_applied", "alcohol_bill")}})


def resolve_visits(clean: DataFrame, lookups: dict[str, DataFrame], customers: DataFrame,
                   servers: DataFrame) -> DataFrame:
    """Stored visits with every id resolved and defaults filled; one row per
    cleaned row that has a date, restaurant, meal type and payment method."""
    stored = with_defaults(clean)
    for name, (_, id_col, value_col) in LOOKUPS.items():
        stored = stored.join(lookups[name].withColumnRenamed(value_col, name), name)
    for members, key, id_col in ((customers, "customer_name", "customer_id"), (servers, "server_emp_id", "server_id")):
        # Stored first, so that they can be counted: the wide visits are only shuffled for more than SENT_MEMBERS.
        ids = write_and_read(first_match_ids(members, [key], id_col), run_dir(clean.sparkSession, "member_ids"))
        ids = F.broadcast(ids) if ids.count() <= SENT_MEMBERS else ids
        stored = lookup_first_match(stored, ids, [key], [key], id_col, id_col, default=UNKNOWN)
    return stored.select(
        "visit_id", "customer_id", "restaurant_id", "visit_date", "visit_time", "meal_type_id",
        "party_size", "genders", "wait_time", "server_id", "food_bill", "tip_amount", "discount_applied",
        "ordered_alcohol", "payment_method_id", "alcohol_bill")


def rejected_visits(clean: DataFrame) -> DataFrame:
    """Cleaned rows that cannot be stored, with the first missing field and
    their values as they are."""
    return (clean.withColumn("reason", reject_reason(clean)).filter(F.col("reason").isNotNull())
            .select("visit_id", "reason", *[c for c in clean.columns if c != "visit_id"]))


def facts_of(resolved: DataFrame) -> DataFrame:
    return resolved.select("visit_id", "customer_id", "restaurant_id", "visit_date", "visit_time",
                           "meal_type_id", "party_size", "genders", "wait_time", "server_id")


def billing_of(resolved: DataFrame) -> DataFrame:
    return resolved.select(F.col("visit_id").alias("billing_id"), "visit_id", "food_bill",
                           "tip_amount", "discount_applied", "ordered_alcohol", "payment_method_id")


def alcohol_billing_of(resolved: DataFrame) -> DataFrame:
    return resolved.select(F.col("visit_id").alias("billing_id"), "alcohol_bill")


# ---------------------------------------------------------------- checks

TOTAL = "decimal(29,4)"


def _named(df: DataFrame, name: str, value: Column, col: str, kind: str = "bigint") -> DataFrame:
    return df.agg(value.cast(kind).alias(col)).select(F.lit(name).alias("__name"), col)


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_counts_frame(clean: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct restaurants, customers, servers and visits: log vs tables,
    placeholders excluded on both sides. All counts run as one job."""
    known_c = tables["customer"].filter(F.col("customer_id") != UNKNOWN)
    known_s = tables["server"].filter(F.col("server_id") != UNKNOWN)
    ids = spread(clean.select("visit_id"), ["visit_id"]).distinct()
    expected = _stack([
        _named(clean, "restaurants", F.count_distinct("restaurant"), "expected"),
        _named(clean, "customers", F.count_distinct("customer_name"), "expected"),
        _named(clean, "servers", F.count_distinct("server_emp_id"), "expected"),
        _named(ids, "visits", F.count("visit_id"), "expected")])
    actual = _stack([
        _named(tables["restaurant"], "restaurants", F.count_distinct("restaurant_name"), "actual"),
        _named(known_c, "customers", F.count_distinct("customer_name"), "actual"),
        _named(known_s, "servers", F.count_distinct("server_emp_id"), "actual"),
        _named(tables["visit"], "visits", F.count(F.lit(1)), "actual"),
        _named(tables["rejected"], "visits", F.count(F.lit(1)), "actual"),
    ]).groupBy("__name").agg(F.sum("actual").cast("bigint").alias("actual"))
    return (expected.join(actual, "__name")
            .select(F.col("__name").alias("check"), "expected", "actual",
                    (F.col("expected") == F.col("actual")).alias("ok")))


def reconcile_sums_frame(clean: DataFrame, tables: dict[str, DataFrame], tolerance: str = "0.01") -> DataFrame:
    """Food, alcohol and tip totals: stored log rows vs loaded bills."""
    def total(c: str) -> Column:
        return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0).cast(MONEY))), F.lit(0)).cast("decimal(29,4)")

    stored = clean.filter(reject_reason(clean).isNull())
    expected = _stack([_named(stored, "food", total("food_bill"), "expected", TOTAL),
                       _named(stored, "alcohol", total("alcohol_bill"), "expected", TOTAL),
                       _named(stored, "tip", total("tip_amount"), "expected", TOTAL)])
    actual = _stack([_named(tables["billing"], "food", total("food_bill"), "actual", TOTAL),
                     _named(tables["alcohol_billing"], "alcohol", total("alcohol_bill"), "actual", TOTAL),
                     _named(tables["billing"], "tip", total("tip_amount"), "actual", TOTAL)])
    return (expected.join(actual, "__name")
            .select(F.col("__name").alias("check"), F.col("expected").cast("decimal(29,4)"),
                    F.col("actual").cast("decimal(29,4)"),
                    (F.abs(F.col("expected") - F.col("actual")) <= F.lit(tolerance).cast("decimal(29,4)"))
                    .alias("ok")))


def table_counts_frame(clean: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each loaded table against the count implied by the log."""
    stored = clean.filter(reject_reason(clean).isNull())
    named_customers = clean.filter(F.col("customer_name").isNotNull()).select(*CUSTOMER_TUPLE).distinct()
    staffed = clean.filter(F.col("server_emp_id").isNotNull()).select(*SERVER_TUPLE).distinct()
    n_stored = F.count(F.lit(1))
    expected = _stack([
        _named(clean, "restaurant", F.count_distinct("restaurant"), "expected"),
        _named(clean, "meal_type", F.count_distinct("meal_type"), "expected"),
        _named(clean, "payment_method", F.count_distinct("payment_method"), "expected"),
        _named(named_customers, "customer", F.count(F.lit(1)) + 1, "expected"),
        _named(staffed, "server", F.count(F.lit(1)) + 1, "expected"),
        *[_named(stored, name, n_stored, "expected") for name in ("visit", "billing", "alcohol_billing")]])
    actual = _stack([_named(tables[name], name, F.count(F.lit(1)), "actual") for name in TABLES])
    return (expected.join(actual, "__name")
            .select(F.col("__name").alias("table_name"), "expected", "actual",
                    (F.col("expected") == F.col("actual")).alias("ok")))


def check_rows_frame(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per (visit_id, rule) violated by the cleaned log."""
    raw_wait = drop_replays(raw.select("visit_id", F.col("wait_time").alias("__raw_wait")))
    c = clean.join(raw_wait, "visit_id", "left")
    wait_num = to_int(F.col("__raw_wait"))
    rules = [
        ("visit_date_null", F.col("visit_date").isNull(), F.lit(None).cast("string")),
        ("restaurant_null", F.col("restaurant").isNull(), F.lit(None).cast("string")),
        ("meal_type_null", F.col("meal_type").isNull(), F.lit(None).cast("string")),
        ("payment_method_null", F.col("payment_method").isNull(), F.lit(None).cast("string")),
        ("wait_negative", wait_num < 0, F.col("__raw_wait")),
        ("party_size_unknown", F.col("party_size").isNull(), F.lit(None).cast("string")),
        ("customer_name_length", F.length("customer_name") > 255, F.col("customer_name")),
        ("customer_phone_length", F.length("customer_phone") > 20, F.col("customer_phone")),
        ("server_tin_length", F.length("server_tin") > 20, F.col("server_tin")),
        ("genders_length", F.length("genders") > 99, F.col("genders")),
        ("genders_mismatch", F.col("party_size").isNotNull() & F.col("genders").isNotNull()
         & (F.length("genders") != F.col("party_size")), F.col("genders")),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.struct(F.lit(name).alias("rule"), val.alias("value")))
                                for name, cond, val in rules]), lambda x: x.isNotNull())
    return (c.select("visit_id", F.explode(failed).alias("f"))
            .select("visit_id", F.col("f.rule").alias("rule"), F.col("f.value").alias("value")))


def _dependency(df: DataFrame, name: str, determinant: str, dependents: list[str]) -> DataFrame:
    keyed = df.filter(F.col(determinant).isNotNull())
    variants = distinct_count_per_group(keyed, [determinant], F.struct(*dependents), "variants")
    return variants.filter(F.col("variants") > 1).select(
        F.lit(name).alias("dependency"), F.col(determinant).cast("string").alias("determinant"),
        F.col("variants").cast("bigint"))


def check_dependencies_frame(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Determinant values that occur with more than one dependent tuple."""
    return (_dependency(clean, "server", "server_emp_id", SERVER_TUPLE[1:])
            .unionByName(_dependency(clean, "customer", "customer_name", CUSTOMER_TUPLE[1:]))
            .unionByName(_dependency(split_repeated(raw, ["visit_id"])[1], "visit", "visit_id", RAW_COLUMNS[1:])))


# ---------------------------------------------------------------- reports

def _visits_with_bills(tables: dict[str, DataFrame]) -> DataFrame:
    """Visits with their bill amounts: the stored wide visit table when there
    is one (the three tables are its projections), else a join on visit_id."""
    if "resolved" in tables:
        return tables["resolved"]
    return (tables["visit"].join(tables["billing"].drop("visit_id").withColumnRenamed("billing_id", "visit_id"),
                                 "visit_id")
            .join(tables["alcohol_billing"].withColumnRenamed("billing_id", "visit_id"), "visit_id", "left")
            .withColumn("alcohol_bill", F.coalesce("alcohol_bill", F.lit(0).cast(MONEY))))


def revenue_by_restaurant_frame(tables: dict[str, DataFrame], loyalty_only: bool = True) -> DataFrame:
    v = _visits_with_bills(tables)
    if loyalty_only:
        v = v.filter(F.col("customer_id") != UNKNOWN)  # all visits without a name share that id
    # Added up for each customer of a restaurant first, so that the joins shuffle these sums and not the visits.
    v = (v.groupBy("restaurant_id", "customer_id")
         .agg(F.count(F.lit(1)).alias("visits"), F.sum(F.col("food_bill") + F.col("alcohol_bill")).alias("revenue"))
         .join(tables["customer"].select("customer_id", "loyalty_member"), "customer_id"))
    if loyalty_only:
        v = v.filter("loyalty_member")
    v = v.join(tables["restaurant"], "restaurant_id")
    return v.groupBy("restaurant_name").agg(
        F.sum("visits").alias("visits"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when(F.col("loyalty_member"), F.col("customer_id"))).alias("loyalty_customers"),
        F.round(F.sum("revenue"), 2).cast("decimal(38,2)").alias("revenue"),
    ).withColumnRenamed("restaurant_name", "restaurant")


def revenue_by_year_frame(tables: dict[str, DataFrame]) -> DataFrame:
    v = _visits_with_bills(tables)
    g = v.groupBy(F.year("visit_date").alias("year")).agg(
        F.sum(F.col("food_bill") + F.col("alcohol_bill")).alias("__rev"),
        F.count(F.lit(1)).alias("__bills"),
        F.sum("party_size").alias("__party"))
    return g.select(
        F.col("year").cast("int"),
        F.round("__rev", 2).cast("decimal(38,2)").alias("revenue"),
        decimal_avg(F.col("__rev"), F.col("__bills"), 2).alias("revenue_per_bill"),
        decimal_avg(F.col("__party"), F.col("__bills"), 2, precision=10).alias("avg_party_size"))


def latest_visit_frame(clean: DataFrame) -> DataFrame:
    """The stored visit with the highest id. Its names are those that the stored tables give it: a server
    goes by the name of the first visit with the same employee id."""
    latest = with_defaults(clean).orderBy(F.col("visit_id").desc()).limit(1)
    servers = (clean.join(latest.select("server_emp_id"), "server_emp_id", "left_semi")
               .groupBy("server_emp_id").agg(F.min_by("server_name", "visit_id").alias("__name")))
    return latest.join(servers, "server_emp_id", "left").select(
        "visit_id", "restaurant", F.coalesce("customer_name", F.lit("Unknown")).alias("customer_name"),
        F.when(F.col("server_emp_id").isNull(), "Unknown").otherwise(F.col("__name")).alias("server_name"),
        "visit_date", "meal_type", "party_size", "payment_method", "food_bill", "tip_amount", "discount_applied", "alcohol_bill")


# ---------------------------------------------------------------- appends of new visits

def _date_before(cut: str) -> Column:
    return F.col("visit_date") < F.lit(cut).cast("date")


def _date_from(cut: str) -> Column:
    return F.col("visit_date") >= F.lit(cut).cast("date")


def _new_visit_ids(requests: DataFrame, base_visits: DataFrame) -> DataFrame:
    start = base_visits.select(F.coalesce(F.max("visit_id"), F.lit(0)).cast("bigint")).scalar()
    return consecutive_ids(requests, [F.col("visit_id")], "new_visit_id", start=start)


def get_or_create_customers(clean: DataFrame, cut: str = DEFAULT_CUT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Base customers from visits before ``cut``; named requests from
    visits on or after it. Returns (base, new members, resolved requests)."""
    base = customers_table(clean.filter(_date_before(cut)))
    requests = clean.filter(_date_from(cut) & F.col("customer_name").isNotNull())
    keys = ["customer_name", "customer_phone", "customer_email"]
    resolved, new = get_or_create(base, requests, keys, "customer_id", "visit_id", ["loyalty_member"])
    return base, new, resolved


def store_visit_rows(resolved_requests: DataFrame, base_visits: DataFrame) -> DataFrame:
    """Visits, bills and alcohol rows of requests with known member ids:
    new ids continue after the base maximum in request order; time and
    genders are not recorded; an alcohol row only when the amount is above 0."""
    numbered = _new_visit_ids(resolved_requests, base_visits)
    return numbered.withColumn("alcohol_row", F.col("alcohol_bill") > 0)


def appended_tables(stored: DataFrame) -> dict[str, DataFrame]:
    v = stored.withColumn("visit_time", F.lit(None).cast("string")).withColumn("genders", F.lit(None).cast("string"))
    v = v.drop("visit_id").withColumnRenamed("new_visit_id", "visit_id")
    return {
        "visit": facts_of(v),
        "billing": billing_of(v),
        "alcohol_billing": alcohol_billing_of(v.filter(F.col("alcohol_row"))),
    }


def append_to_store(tables_dir: str, new_rows: dict[str, DataFrame]) -> None:
    for name, df in new_rows.items():
        df.write.mode("append").parquet(f"{tables_dir}/{name}")


def write_tables(tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write each table under ``out`` and return them read back."""
    return {name: write_and_read(df, f"{out}/{name}") for name, df in tables.items()}


# ---------------------------------------------------------------- jobs

def load_clean(spark: SparkSession, source: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw and cleaned log; the cleaned log is written to ``out`` (or a
    fresh run folder) so every later step reads it once from storage."""
    raw = read_table(spark, source, "visit_log")
    out = out or run_dir(spark, "visits")
    clean = write_and_read(clean_visits(raw), f"{out}/clean")
    return raw, clean


def load_visits(spark: SparkSession, raw: DataFrame, out: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Whole load: clean, normalise, write the eight tables and the rejects to
    a new folder under ``out``, reconcile (failing on any mismatch, which leaves
    the tables of the last load in place) and register them. Returns the
    cleaned log and the tables."""
    from tessera.sources.catalog import replace_tables
    out = f"{out}/load-{uuid.uuid4().hex}"
    clean = write_and_read(clean_visits(raw), f"{out}/clean")
    tables = all_tables(clean, out)
    checks = reconcile_counts_frame(clean, tables).select("check", "ok").unionByName(
        reconcile_sums_frame(clean, tables).select("check", "ok"))
    failed = checks.filter(~F.col("ok")).select("check").collect()
    if failed:
        raise RuntimeError(f"visit load does not reconcile: {[r['check'] for r in failed]}")
    replace_tables(spark, {f"visits_{n}": f"{out}/{n}" for n in TABLES},
                   drop_order=[f"visits_{n}" for n in reversed(TABLES)])
    return clean, tables


def visit_log_load_job(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Load the log as ``load_visits`` does and return the stored visits with
    their food and alcohol bills."""
    _, tables = load_visits(spark, raw, out)
    return _visits_with_bills(tables).select("visit_id", "restaurant_id", "customer_id", "server_id", "visit_date",
                                             "party_size", "wait_time", "food_bill", "alcohol_bill")


def stored_tables(clean: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the dimensions, the rejects and one wide table of resolved
    visits with their bills; the visit, billing and alcohol billing tables are
    projections of that wide table, so reading them back needs no join."""
    lookups = visit_lookups_frames(clean)
    dims = {**{LOOKUPS[k][0]: v for k, v in lookups.items()},
            "customer": customers_table(clean), "server": servers_table(clean)}
    written = write_tables(dims, out)
    resolved = write_and_read(
        resolve_visits(clean, {k: written[LOOKUPS[k][0]] for k in LOOKUPS}, written["customer"],
                       written["server"]), f"{out}/resolved")
    written.update({"resolved": resolved, "visit": facts_of(resolved), "billing": billing_of(resolved),
                    "alcohol_billing": alcohol_billing_of(resolved),
                    "rejected": write_and_read(rejected_visits(clean), f"{out}/rejected")})
    return written


def all_tables(clean: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the eight tables and the rejects, each to a folder of its own under ``out``. The ids of a
    visit are looked up once, for all three tables that its columns go to."""
    tables = stored_tables(clean, out)
    for name in ("visit", "billing", "alcohol_billing"):
        tables[name] = write_and_read(tables[name], f"{out}/{name}")
    return tables


def _normalised(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Clean and normalise once, writing the tables; queries then read the
    stored tables as a load would leave them."""
    out = run_dir(spark, "visits")
    raw, clean = load_clean(spark, source, out)
    return raw, clean, stored_tables(clean, out)


def visit_log_load(spark: SparkSession, source: str) -> DataFrame:
    """Run the whole visit load from ``source`` into a fresh run folder."""
    return visit_log_load_job(spark, read_table(spark, source, "visit_log"), run_dir(spark, "visit_log_load"))


def clean_visits_query(spark: SparkSession, source: str) -> DataFrame:
    """The typed, de-duplicated visit log."""
    return clean_visits(read_table(spark, source, "visit_log"))


def visit_lookups(spark: SparkSession, source: str) -> DataFrame:
    """Write the restaurant, meal type and payment method tables and return
    them stacked."""
    out = run_dir(spark, "visit_lookups")
    _, clean = load_clean(spark, source, out)
    written = write_tables(visit_lookups_frames(clean), out)
    return lookups_long(written)


def visit_customers(spark: SparkSession, source: str) -> DataFrame:
    _, clean = load_clean(spark, source)
    return customers_table(clean)


def visit_servers(spark: SparkSession, source: str) -> DataFrame:
    _, clean = load_clean(spark, source)
    return servers_table(clean)


def server_employment(spark: SparkSession, source: str) -> DataFrame:
    _, clean = load_clean(spark, source)
    return server_employment_table(servers_table(clean))


def visit_facts(spark: SparkSession, source: str) -> DataFrame:
    return _normalised(spark, source)[2]["visit"]


def visit_billing(spark: SparkSession, source: str) -> DataFrame:
    return _normalised(spark, source)[2]["billing"]


def visit_alcohol_billing(spark: SparkSession, source: str) -> DataFrame:
    return _normalised(spark, source)[2]["alcohol_billing"]


def reconcile_counts(spark: SparkSession, source: str) -> DataFrame:
    _, clean, tables = _normalised(spark, source)
    return reconcile_counts_frame(clean, tables)


def reconcile_sums(spark: SparkSession, source: str) -> DataFrame:
    _, clean, tables = _normalised(spark, source)
    return reconcile_sums_frame(clean, tables)


def table_counts(spark: SparkSession, source: str) -> DataFrame:
    raw = read_table(spark, source, "visit_log")
    return table_counts_frame(*load_visits(spark, raw, run_dir(spark, "table_counts")))


def visit_rejects(spark: SparkSession, source: str) -> DataFrame:
    """The reject table of the visit load, to check and repair visits from."""
    out = run_dir(spark, "visit_rejects")
    _, clean = load_clean(spark, source, out)
    return write_and_read(rejected_visits(clean), f"{out}/rejected")


def check_rows(spark: SparkSession, source: str) -> DataFrame:
    raw = read_table(spark, source, "visit_log")
    return check_rows_frame(raw, clean_visits(raw))


def check_dependencies(spark: SparkSession, source: str) -> DataFrame:
    raw = read_table(spark, source, "visit_log")
    return check_dependencies_frame(raw, clean_visits(raw))


def revenue_by_restaurant(spark: SparkSession, source: str) -> DataFrame:
    return revenue_by_restaurant_frame(_normalised(spark, source)[2])


def revenue_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Revenue by year needs no ids, so it is taken from the cleaned log."""
    return revenue_by_year_frame({"resolved": with_defaults(clean_visits(read_table(spark, source, "visit_log")))})


def revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    return revenue_by_year(spark, source).select("year", "revenue")


def latest_visit_detail(spark: SparkSession, source: str) -> DataFrame:
    return latest_visit_frame(clean_visits(read_table(spark, source, "visit_log")))


def get_or_create_query(spark: SparkSession, source: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Final customer table after resolving post-``cut`` requests."""
    _, clean = load_clean(spark, source)
    base, new, _ = get_or_create_customers(clean, cut)
    return (base.withColumn("is_new", F.lit(False))
            .unionByName(new.select("customer_id", "customer_name", "customer_phone", "customer_email",
                                    "loyalty_member").withColumn("is_new", F.lit(True))))


def store_visits(spark: SparkSession, source: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Append post-``cut`` visits (ids resolved by the full load) to a store
    loaded with the visits before ``cut``."""
    raw, clean = load_clean(spark, source)
    out = run_dir(spark, "store_visits")
    base = all_tables(clean.filter(_date_before(cut)), f"{out}/tables")
    full = resolve_visits(clean, visit_lookups_frames(clean), customers_table(clean), servers_table(clean))
    requests = full.filter(_date_from(cut))
    stored = write_and_read(store_visit_rows(requests, base["visit"]), f"{out}/requests")
    append_to_store(f"{out}/tables", appended_tables(stored))
    return stored.select(F.col("visit_id").alias("source_visit_id"), "new_visit_id", "alcohol_row",
                         F.when(F.col("alcohol_row"), F.col("alcohol_bill")).alias("alcohol_bill"))


def store_new_visits(spark: SparkSession, source: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Store post-``cut`` visits given by names: get or create their
    restaurant, meal type, payment method, customer and server, then append
    visits, bills and alcohol bills."""
    raw, clean = load_clean(spark, source)
    out = run_dir(spark, "store_new_visits")
    base = all_tables(clean.filter(_date_before(cut)), f"{out}/tables")
    requests = clean.filter(_date_from(cut) & reject_reason(clean).isNull())

    # Each step is materialised before the next so the plans stay flat.
    new_rows: dict[str, DataFrame] = {}
    for name, (table, id_col, value_col) in LOOKUPS.items():
        members = base[table].withColumnRenamed(value_col, name)
        requests, new = get_or_create(members, requests, [name], id_col, "visit_id")
        new_rows[table] = write_and_read(new.select(id_col, F.col(name).alias(value_col)), f"{out}/new_{table}")
        requests = write_and_read(requests, f"{out}/step_{table}")

    named = requests.filter(F.col("customer_name").isNotNull())
    keys = ["customer_name", "customer_phone", "customer_email"]
    named, new_c = get_or_create(base["customer"], named, keys, "customer_id", "visit_id", ["loyalty_member"])
    requests = named.unionByName(
        requests.filter(F.col("customer_name").isNull()).withColumn("customer_id", F.lit(UNKNOWN).cast("bigint")))
    new_rows["customer"] = write_and_read(new_c.select("customer_id", *CUSTOMER_TUPLE), f"{out}/new_customer")
    requests = write_and_read(requests, f"{out}/step_customer")

    staffed = requests.filter(F.col("server_emp_id").isNotNull())
    staffed, new_s = get_or_create(base["server"], staffed, ["server_emp_id"], "server_id", "visit_id",
                                   SERVER_TUPLE[1:])
    requests = staffed.unionByName(
        requests.filter(F.col("server_emp_id").isNull()).withColumn("server_id", F.lit(UNKNOWN).cast("bigint")))
    new_rows["server"] = write_and_read(new_s.select("server_id", *SERVER_TUPLE), f"{out}/new_server")

    zero = F.lit(0).cast(MONEY)
    filled = requests.select(
        "visit_id", "customer_id", "restaurant_id", "visit_date", "meal_type_id",
        F.coalesce("party_size", F.lit(1)).alias("party_size"),
        F.coalesce("wait_time", F.lit(0)).alias("wait_time"), "server_id",
        F.coalesce("food_bill", zero).alias("food_bill"), F.coalesce("tip_amount", zero).alias("tip_amount"),
        F.coalesce("discount_applied", zero).alias("discount_applied"),
        F.coalesce("ordered_alcohol", F.lit(False)).alias("ordered_alcohol"), "payment_method_id",
        F.coalesce("alcohol_bill", zero).alias("alcohol_bill"))
    stored = write_and_read(store_visit_rows(filled, base["visit"]), f"{out}/requests")
    append_to_store(f"{out}/tables", {**new_rows, **appended_tables(stored)})
    return stored.select(F.col("visit_id").alias("source_visit_id"), "new_visit_id", "restaurant_id",
                         "customer_id", "server_id")

