"""Lesson catalog: experience levels, authors, modules keyed on (subject,
number), module prerequisites and author assignments.

``build_catalog`` enforces the references at load time (a prerequisite or
assignment whose module or author does not exist is not loaded);
``check_catalog`` then counts rows, duplicate keys and orphans per table.
Queries read one hop of the prerequisite edges only: nothing is transitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import duplicate_values, spread
from tessera.sources.catalog import replace_tables
from tessera.sources.tables import write_and_read

TABLES = ["experience_level", "author", "module", "module_prerequisite", "author_module_mapping"]
KEYS = {
    "experience_level": ["exp_id"],
    "author": ["aid"],
    "module": ["subject", "number"],
    "module_prerequisite": ["subject", "number", "prereq_subject", "prereq_number"],
    "author_module_mapping": ["aid", "subject", "number"],
}
# (child table, child columns, parent table, parent columns)
REFERENCES = [
    ("author", ["exp_id"], "experience_level", ["exp_id"]),
    ("module_prerequisite", ["subject", "number"], "module", ["subject", "number"]),
    ("module_prerequisite", ["prereq_subject", "prereq_number"], "module", ["subject", "number"]),
    ("author_module_mapping", ["aid"], "author", ["aid"]),
    ("author_module_mapping", ["subject", "number"], "module", ["subject", "number"]),
]


#: A module without a subject still has its own number, so NULL subjects equal each other.
NULLABLE = ("subject", "prereq_subject")


def _semi(child: DataFrame, cols: list[str], parent: DataFrame, pcols: list[str]) -> DataFrame:
    p = parent.select(*[F.col(c).alias(f"__p{i}") for i, c in enumerate(pcols)])
    cond = [child[c].eqNullSafe(p[f"__p{i}"]) if c in NULLABLE else child[c] == p[f"__p{i}"] for i, c in enumerate(cols)]
    return child.join(p, cond, "left_semi")


def build_catalog(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Keep only prerequisites and assignments whose references exist."""
    t = dict(tables)
    pre = _semi(t["module_prerequisite"], ["subject", "number"], t["module"], ["subject", "number"])
    t["module_prerequisite"] = _semi(pre, ["prereq_subject", "prereq_number"], t["module"], ["subject", "number"])
    amm = _semi(spread(t["author_module_mapping"], KEYS["author_module_mapping"]).distinct(), ["aid"], t["author"], ["aid"])
    t["author_module_mapping"] = _semi(amm, ["subject", "number"], t["module"], ["subject", "number"])
    return t


def check_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows whose key occurs more than once, and rows
    whose reference has no parent."""
    out = None
    for name in TABLES:
        df = tables[name]
        keys = KEYS[name]
        dup_rows = (duplicate_values(spread(df.select(*keys), keys), keys, "n")
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar())
        orphan_rows = F.lit(0).cast("bigint")
        for child, cols, parent, pcols in REFERENCES:
            if child != name:
                continue
            present = df
            for c in (c for c in cols if c not in NULLABLE):
                present = present.filter(F.col(c).isNotNull())
            p = tables[parent].select(*[F.col(c).alias(f"__p{i}") for i, c in enumerate(pcols)])
            cond = [present[c].eqNullSafe(p[f"__p{i}"]) for i, c in enumerate(cols)]
            orphan_rows = orphan_rows + present.join(p, cond, "left_anti").agg(F.count(F.lit(1))).scalar()
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", dup_rows.alias("key_duplicates"),
            orphan_rows.cast("bigint").alias("orphans"))
        out = row if out is None else out.unionByName(row)
    return out


def load_catalog(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Drop (children first) and create the five tables, write them, and
    return the key and reference checks of what was written."""
    # Stored first, as its rows are counted before they are compared.
    assigned = write_and_read(tables["author_module_mapping"], f"{out}/assigned")
    built = build_catalog({**tables, "author_module_mapping": assigned})
    written = {n: write_and_read(built[n], f"{out}/{n}") for n in TABLES}
    replace_tables(spark, {f"lessons_{n}": f"{out}/{n}" for n in TABLES},
                   drop_order=[f"lessons_{n}" for n in reversed(TABLES)])
    return check_catalog(written)


def authors_by_level_frame(levels: DataFrame, authors: DataFrame, level: str) -> DataFrame:
    chosen = levels.filter(F.col("level") == level).select("exp_id")
    return authors.join(chosen, "exp_id", "left_semi").select("aid", "name", "per_diem_rate")


def module_prerequisites_frame(modules: DataFrame, prerequisites: DataFrame, subject: str) -> DataFrame:
    m = modules.filter(F.col("subject") == subject)
    titles = modules.select(F.col("subject").alias("prereq_subject"), F.col("number").alias("prereq_number"),
                            F.col("title").alias("prereq_title"))
    of = prerequisites.select(F.col("subject").alias("__s"), F.col("number").alias("__n"),
                              F.col("prereq_subject").alias("__ps"), F.col("prereq_number").alias("__pn"))
    return (m.join(of, m["subject"].eqNullSafe(of["__s"]) & (m["number"] == of["__n"]))
            .join(titles, F.col("__ps").eqNullSafe(F.col("prereq_subject")) & (F.col("__pn") == F.col("prereq_number")))
            .select(m["subject"], m["number"], m["title"], "prereq_subject", "prereq_number", "prereq_title"))


def most_expensive_author_frame(authors: DataFrame) -> DataFrame:
    return (authors.orderBy(F.col("per_diem_rate").desc_nulls_last(), F.col("aid").asc()).limit(1)
            .select("aid", "name", "per_diem_rate"))


def author_modules_frame(authors: DataFrame, modules: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each author's distinct module titles, sorted and joined with '; '.
    Titles and modules come from one set per author, which needs a single aggregate."""
    m = modules.select(F.col("subject").alias("__s"), F.col("number").alias("__n"), "title")
    known = mapping.join(authors.select("aid"), "aid", "left_semi")
    taught = known.join(m, known["subject"].eqNullSafe(m["__s"]) & (known["number"] == m["__n"]))
    sets = spread(taught, ["aid"], mapping.count()).groupBy("aid").agg(F.collect_set(F.struct("subject", "number", "title")).alias("taught"))
    return sets.select("aid", F.array_join(F.array_sort(F.array_distinct("taught.title")), "; ").alias("modules"),
                       F.size(F.array_distinct(F.transform("taught", lambda t: F.struct(t["subject"], t["number"])))).cast("bigint").alias("module_count"))
