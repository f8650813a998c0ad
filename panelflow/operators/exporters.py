"""Who exports: one entry per exporter, also for rows that only give a name.

Customs rows are counted once per id and spelling. Names are compared, voted on and assigned among
these spellings, which are far fewer than rows, so a dominant exporter is one row like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.cleaning import to_number


def own_tax_id() -> Column:
    """The tax id of a row without spaces and a trailing '.0', NULL if nothing is left."""
    cleaned = F.regexp_replace(F.trim("tax_id"), r"\.0$", "")
    return F.when(F.trim(cleaned) != "", cleaned)


def name_key(party: Column | str) -> Column:
    """A name without its case, spaces and punctuation; accents tell names apart."""
    return F.nullif(F.regexp_replace(F.upper(party), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def exporter_registry(customs: DataFrame) -> DataFrame:
    """One row per exporter of the customs table, with its most used name, spellings, rows and FOB.

    A row without a tax id belongs to the id that most rows of its name carry, the smallest one on a
    tie. Rows that no id can be found for share one entry without id.
    """
    spelled = customs.groupBy(own_tax_id().alias("own_id"), "party").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(to_number("fob_usd")).alias("fob_usd")
    )
    spelled = spelled.withColumn("name_key", name_key("party"))
    votes = spelled.where("own_id IS NOT NULL AND name_key IS NOT NULL").groupBy("name_key", "own_id").agg(F.sum("rows").alias("rows"))
    elected = votes.groupBy("name_key").agg(F.min(F.struct(-F.col("rows"), "own_id"))["own_id"].alias("named_id"))
    placed = spelled.join(elected, "name_key", "left").withColumn("exporter_id", F.coalesce("own_id", "named_id"))

    names = placed.groupBy("exporter_id", "party").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("own_id").isNull() & F.col("named_id").isNotNull(), F.col("rows"))).alias("recovered"),
        F.sum("fob_usd").alias("fob_usd"),
    )
    first = F.min(F.when(F.col("party").isNotNull(), F.struct(-F.col("rows"), "party")))["party"]
    return names.groupBy("exporter_id").agg(
        first.alias("name"),
        F.count("party").alias("spellings"),
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum("recovered"), F.lit(0)).cast("bigint").alias("recovered_rows"),
        F.coalesce(F.sum("fob_usd"), F.lit(0.0)).alias("fob_usd"),
    )
