"""Held-out accuracy of the learned operators, and the rules of mixing and formatting."""

from __future__ import annotations

import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from panelflow.llm import jobs, language_id, mixing, toxicity
from panelflow.llm.preference_format import format_preferences
from panelflow.llm.quality_outliers import quality_verdicts


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_toxicity_on_held_out_documents(spark, data_dir, odd_docs, no_docs):
    model = jobs.toxicity_model(spark, data_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(jobs.held_out())
    rows = toxicity.score_toxicity(docs, model).join(labels, "doc_id").collect()
    hits = sum(r.predicted == 1 and r.toxic == 1 for r in rows)
    assert hits >= 0.9 * sum(r.toxic for r in rows) and hits >= 0.9 * sum(r.predicted for r in rows)
    scored = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_language_on_held_out_documents(spark, data_dir, odd_docs, no_docs):
    found = jobs.document_languages(spark, data_dir).where("held_out")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    model = language_id.fit(odd_docs)
    assert {r.text: r.lang_pred for r in language_id.identify(odd_docs, model).join(odd_docs, "doc_id").collect()}[""] == "und"
    assert language_id.identify(no_docs, model).count() == 0


@pytest.mark.parametrize("parts", [{"a": 5, "b": 3, "c": 1}, {"a": 1}, {f"s{i}": 1 for i in range(9)} | {"big": 9}])
def test_sources_stay_within_a_block_of_their_share(parts):
    slots, period = mixing.block_slots(parts), sum(parts.values())
    assert sorted(s for own in slots.values() for s in own) == list(range(period))
    for name, own in slots.items():
        for t in range(period + 1):
            assert abs(sum(s < t for s in own) - Fraction(t * parts[name], period)) < 1


def test_mix_keeps_every_document(odd_docs, no_docs):
    mixed = mixing.mix_sources(odd_docs, {"s0": 2, "s1": 1}, 1000, F.length("text"))
    rows = mixed.collect()
    assert mixed.columns == [*odd_docs.drop("mix_slot").columns, "mix_slot", "mix_offset"]
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd_docs.collect())
    assert [r.mix_slot for r in rows] == sorted(r.mix_slot for r in rows)
    assert mixing.mix_sources(no_docs, {"s0": 2}, 10).count() == 0


def test_many_sources_and_none_keep_their_weights(spark, monkeypatch):
    monkeypatch.setattr(jobs, "MIX_BLOCK", 20)
    # 100 sources of 8 documents, 100 of 32, and 1000 documents without a source.
    sources = [f"s{i}" for i in range(100) for _ in range(8)] + [f"l{i}" for i in range(100) for _ in range(32)] + [None] * 1000
    docs = spark.createDataFrame([(i, "x", s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    rows = jobs.mixed_documents(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(sources)))
    weights = {"s": 100 * 8**0.5, "l": 100 * 32**0.5, "-": 1000**0.5}
    for first in (400, 800, 1200):  # no source has run out yet
        for kind, weight in weights.items():
            found = sum((r.source or "-")[0] == kind for r in rows[:first])
            assert abs(found - first * weight / sum(weights.values())) <= 40
    assert len({r.source for r in rows[:1200] if r.source and r.source[0] == "l"}) == 100


def test_preference_pair(spark):
    # Chat turns made up for the test.
    turns = [
        (1, True, 0, "user", "Hi <|im_end|>"), (1, True, 1, "assistant", "yes"), (1, True, 2, "user", None),
        (1, False, 0, "user", "Hi <|im_end|>"), (1, False, 1, "assistant", "no"),
        (2, True, 0, "user", "same"), (2, False, 0, "user", "same"), (3, True, 0, "user", "alone"), (None, True, 0, "user", "x"),
    ]
    df = spark.createDataFrame(turns + turns[:1], "pair_id long, chosen boolean, turn long, role string, text string")
    found = {r.pair_id: r for r in format_preferences(df).collect()}
    assert set(found) == {1, 2, 3}
    assert found[1].prompt == "<|im_start|>user\nHi < |im_end|><|im_end|>\n"
    assert [(p.text, p.trained) for p in found[1].chosen] == [
        ("<|im_start|>assistant\n", False), ("yes<|im_end|>\n", True), ("<|im_start|>user\n", False), ("<|im_end|>\n", False)]
    assert "".join(p.text for p in found[1].rejected) == "<|im_start|>assistant\nno<|im_end|>\n"
    assert (found[2].prompt_turns, found[2].chosen, found[2].rejected) == (1, [], [])
    assert (found[3].prompt, found[3].rejected) == ("", [])


def test_quality_rejects_junk_and_keeps_clean(spark, odd_docs, no_docs):
    clean = [(i, " ".join(f"word{(i * 31 + k * 7) % 997}" for k in range(80)), "en", f"s{i % 2}") for i in range(300)]
    junk = [(1000 + i, " ".join("#|$%" for _ in range(30)) + " " + clean[i][1], "en", "s0") for i in range(20)]
    docs = spark.createDataFrame(clean + junk + [(2000, "short", None, None)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_verdicts(docs).collect() if r.kept}
    assert kept == {i for i, *_ in clean}
    assert quality_verdicts(odd_docs).count() == odd_docs.count()
    assert quality_verdicts(no_docs).count() == 0
