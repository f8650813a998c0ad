"""Corpus jobs: each reads the document tables of a folder and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import (
    backoff_scores,
    decontamination,
    language_id,
    mixing,
    page_text,
    quality_outliers,
    repeated_passages,
    similarity_join,
    toxicity,
)
from panelflow.llm import token_counts as tokens
from panelflow.llm.training_rows import bounded_sample, held_out

#: Labelled documents that the toxicity model learns from, at most (about).
TOXICITY_SAMPLE = 30_000
#: Documents that the language model learns from, at most (about), all languages together.
LANGUAGE_SAMPLE = 4_000
#: Characters in one block of a source.
MIX_BLOCK = 1_000_000


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents interleaved by source; a source weighs as the square root of its volume."""
    size = F.length("text")
    volumes = mixing.source_volumes(docs, size)
    parts, rest = mixing.tempered_parts(volumes)
    return mixing.mix_sources(docs, parts, MIX_BLOCK, size, rest, volumes)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix of the sources by tempered weights."""
    return mixed_documents(_read(spark, data_dir, "documents")).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the byte-level vocabulary of 50,257 entries."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.count_tokens(_read(spark, data_dir, "documents"), vocabulary)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Learns from a bounded sample of the labelled documents that are not held out."""
    labels = _read(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    sample = bounded_sample(labels.where(~held_out() & F.col("label").isNotNull()), "doc_id", TOXICITY_SAMPLE)
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit(docs.join(F.broadcast(sample), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with its toxic passages."""
    scored = toxicity.score_toxicity(_read(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "passages")


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_outliers.quality_verdicts(_read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = _read(spark, data_dir, "documents")
    known = docs.select("doc_id", "text", "lang").where(~held_out() & F.col("lang").isNotNull())
    languages = max(1, known.select("lang").distinct().count())
    sample = bounded_sample(known, "doc_id", max(20, LANGUAGE_SAMPLE // languages), by="lang")
    found = language_id.identify(docs, language_id.fit(sample))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "family")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, exactly or with small edits."""
    return decontamination.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similarity_join.similar_groups(_read(spark, data_dir, "documents"), words=3, percent=90)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus."""
    left = repeated_passages.remove_repeats(_read(spark, data_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def corpus_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the other documents predict each one, word by word."""
    return backoff_scores.backoff_scores(_read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(_read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
