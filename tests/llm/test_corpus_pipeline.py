"""Stages of the corpus pipeline on tables with clashing ids."""

from __future__ import annotations

import random

import corpus_pipeline


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(2)
    one, two, three, four = (" ".join(str(rng.randrange(10**6)) for _ in range(n)) for n in (100, 100, 30, 300))
    rows = [(1, one), (5, one + " more"), (5, two), (7, three), (7, four + one[:200]), (7, three), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [rows[0], *rows[2:5], rows[6]]))
    cut = corpus_pipeline.cut_repeated_passages(spark, left, "").collect()
    expected = [(1, one), (5, two), (7, three), (7, four), (None, None)]
    assert sorted(str((r.doc_id, r.text)) for r in cut) == sorted(map(str, expected))
