"""Turns raw documents into a training mix, one stage after the other.

Toxic documents go, one document of each group of near copies stays, passages that stand earlier in
the corpus are cut, documents with benchmark items go, and the rest is interleaved by source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import jobs
from panelflow.llm.decontamination import without_leaks
from panelflow.llm.repeated_passages import without_repeats
from panelflow.llm.similarity_join import without_copies
from panelflow.llm.toxicity import without_toxic
from panelflow.sources.sinks import output_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the toxicity model does not reject; without labels it rejects none.

    Empty and NULL texts hold no toxic passage and stay, repeated rows are judged alike.
    """
    return without_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group that shares four fifths of its shingles.

    Rows without an id are kept. Of rows that repeat both id and text one is kept; different texts
    with one id are different documents.
    """
    return without_copies(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that stand earlier in the corpus out of the texts; no document goes.

    Different texts with one id count as documents after all others, each with a place of its own.
    """
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents in which no benchmark item stands; empty and NULL texts hold none.

    Items without text, and those of a few words, which stand in many clean texts, are not looked for.
    """
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the mix, with their place in it; rows without a source are one source."""
    return jobs.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{output_root(spark)}/_staging/corpus-{uuid.uuid4().hex}"
    for number, (_, apply) in enumerate(STAGES):
        apply(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
