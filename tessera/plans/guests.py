"""Give guests one id across the loyalty cards they have filled in, whatever the spelling of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.linkage import connected, similar_spellings
from tessera.session import run_dir
from tessera.sources.tables import read_table, write_and_read


def filled(c: Column) -> Column:
    return F.when(c != "", c)


def comparable(cards: DataFrame) -> DataFrame:
    """card_id with the name, phone and email as they are compared; null where there is nothing to compare."""
    def trimmed(c: str) -> Column:
        return F.regexp_replace(F.lower(c), r"^[ \t\r\n]+|[ \t\r\n]+\z", "")

    return cards.select("card_id", filled(F.regexp_replace(trimmed("guest_name"), r"[ \t\r\n]+", " ")).alias("name"),
                        filled(F.regexp_replace("phone", "[^0-9]", "")).alias("phone"), filled(trimmed("email")).alias("email"))


def unify(cards: DataFrame, folder: str, max_edits: int = 2) -> DataFrame:
    """Each card with its guest's id, the smallest card_id of the guest, and the guest's number of cards.

    Two cards match if their names are at most ``max_edits`` apart and their phones or their emails are equal; cards connected by matches are one guest.
    Cards with the same name and contact are linked to the first of them, and only different names of a contact are compared.
    """
    known = comparable(cards)
    contacts = known.where("name IS NOT NULL").select("card_id", "name", F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("value")), F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")))).alias("block")).where("block.value IS NOT NULL")
    contacts = write_and_read(contacts, f"{folder}/contacts")
    first = write_and_read(contacts.groupBy("block", "name").agg(F.min("card_id").alias("first")), f"{folder}/first")
    same = contacts.join(first, ["block", "name"]).where("card_id <> first").select(F.col("card_id").alias("a"), F.col("first").alias("b"))
    alike = (similar_spellings(first.select("block", "name"), max_edits).join(first, ["block", "name"]).withColumnRenamed("first", "a")
             .join(first.select("block", F.col("name").alias("other"), F.col("first").alias("b")), ["block", "other"]).select("a", "b"))
    roots = connected(same.union(alike), folder)
    guests = known.join(roots.withColumnRenamed("node", "card_id"), "card_id", "left").select("card_id", F.coalesce("root", "card_id").alias("guest_id"))
    return guests.join(guests.groupBy("guest_id").agg(F.count("*").alias("cards")), "guest_id").select("card_id", "guest_id", "cards")


def unify_guests(spark: SparkSession, source: str, max_edits: int = 2) -> DataFrame:
    """Which loyalty cards belong to one guest."""
    return unify(read_table(spark, source, "guest_cards"), run_dir(spark, "guests"), max_edits)
