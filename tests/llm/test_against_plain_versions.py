"""Operators against plain versions of their rules on random input, and results for missing input."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelflow.llm import decontamination, jobs, language_id, toxicity
from panelflow.llm.decontamination import find_leaks, without_leaks
from panelflow.llm.preference_format import format_preferences
from panelflow.llm.repeated_passages import remove_repeats, without_repeats


# Source mix


@pytest.mark.parametrize("sizes", [{f"s{i}": 60 for i in range(100)}, {"big": 3000, "mid": 900, None: 200} | {f"s{i}": 50 for i in range(60)}])
def test_every_source_stays_close_to_its_weight(spark, monkeypatch, sizes):
    monkeypatch.setattr(jobs, "MIX_BLOCK", 10)
    rows = [(i, "x", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mixed = jobs.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(len(rows)))
    whole, placed = sum(n**0.5 for n in sizes.values()), Counter()
    first_out = int(0.95 * min(sizes.values()) ** 0.5 * whole)
    for t, row in enumerate(mixed[:first_out], 1):
        placed[row.source] += 1
        if t % 10 == 0:  # within a block, and some hundredths for weights in whole parts
            assert all(abs(placed[s] - t * n**0.5 / whole) <= 12 for s, n in sizes.items())


# Toxicity


def plain_segments(scores: list[int], start: int = 0) -> list[tuple[int, int, float]]:
    """The best run first (the shortest, then the first of equals), then those on either side of it."""
    runs = [(-sum(scores[a:b]), b - a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not runs or min(runs)[0] >= 0:
        return []
    total, _, a, b = min(runs)
    return [*plain_segments(scores[:a], start), (start + a, start + b, float(-total)), *plain_segments(scores[b:], start + b)]


def test_segments_equal_repeated_search_for_the_best():
    rng = random.Random(1)
    for _ in range(500):
        scores = [rng.choice([-7, -5, -3, -2, 1, 2.5, 4, 6.25]) + rng.randrange(64) / 1024 for _ in range(rng.randrange(14))]
        assert toxicity.maximal_segments(np.array(scores)) == plain_segments(scores)


@pytest.mark.parametrize("labels", [[], [None, None], [0], [1, 1]])
def test_model_without_both_labels_rejects_nothing(spark, odd_docs, labels):
    rows = spark.createDataFrame([("some harmless words", label) for label in labels], "text string, label int")
    model = toxicity.fit(rows)
    assert toxicity.without_toxic(odd_docs, model).count() == odd_docs.count()
    assert {r.predicted for r in toxicity.score_toxicity(odd_docs, model).collect()} == {0}


# Preference pairs


def test_pairs_equal_a_plain_rendering(spark):
    """Chat turns made up at random; one pair has 300 turns."""
    rng = random.Random(6)
    turns, expected = [], {}
    for pair in range(40):
        length = 300 if pair == 0 else rng.randrange(1, 7)
        common = [(rng.choice(["user", "assistant", None]), rng.choice(["a", "b<|x", "", None])) for _ in range(length)]
        sides = {side: common + [(rng.choice(["user", "assistant"]), str(rng.random())) for _ in range(rng.randrange(3))] for side in (True, False)}
        turns += [(pair, side, i, *turn) for side, said in sides.items() for i, turn in enumerate(said)]
        text = lambda role, said: [(f"<|im_start|>{role or ''}\n", False), ((said or "").replace("<|", "< |") + "<|im_end|>\n", role == "assistant")]
        n = next((i for i, (x, y) in enumerate(zip(*sides.values())) if x != y), min(map(len, sides.values())))
        pieces = {side: [piece for turn in said[n:] for piece in text(*turn)] for side, said in sides.items()}
        expected[pair] = ("".join(p for turn in common[:n] for p, _ in text(*turn)), pieces[True], pieces[False])
    rng.shuffle(turns)
    schema = "pair_id long, chosen boolean, turn long, role string, text string"
    found = format_preferences(spark.createDataFrame(turns, schema)).collect()
    assert len(found) == len(expected)
    assert {r.pair_id: (r.prompt, [tuple(p) for p in r.chosen], [tuple(p) for p in r.rejected]) for r in found} == expected
    assert format_preferences(spark.createDataFrame([], schema)).count() == 0


# Languages


def test_model_without_texts_knows_no_language(spark, odd_docs, no_docs):
    model = language_id.fit(no_docs)
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd_docs, model).collect()} == {("und", 0.0)}


# Benchmark leaks


def edits(item: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def test_leaks_up_to_the_edit_limit_are_found(spark):
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(rng.randrange(8, 60))] for _ in range(150)] + [[word() for _ in range(4000)]]
    docs = []
    for item in items:
        copy = item.copy()
        for _ in range(rng.randrange(int(decontamination.EDIT_SHARE * len(item)) + 2)):
            place = rng.randrange(len(copy))
            copy[place : place + rng.randrange(2)] = [word()] * rng.randrange(2)
        docs.append([word() for _ in range(20)] + copy + [word() for _ in range(20)])
    expected = {
        i for i, (item, doc) in enumerate(zip(items[:-1], docs)) if edits(item, doc) <= int(decontamination.EDIT_SHARE * len(item))
    }
    table = lambda rows, key: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{key} long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()}
    own = {i for i, j in found if i == j}
    assert own - {150} <= expected and len(own & expected) >= 0.95 * len(expected) and all(i == j for i, j in found)


def test_items_of_a_few_words_are_no_leak(spark):
    docs = spark.createDataFrame([(1, "yes this is a text of its own"), (2, "no")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, "this is a text")], "item_id long, text string")
    assert without_leaks(docs, items).count() == 2


# Clashing ids and column names


def test_texts_that_share_an_id_are_cut_on_their_own(spark):
    rng = random.Random(3)
    one, two, new = (" ".join(str(rng.randrange(10**6)) for _ in range(60)) for _ in range(3))
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (None, one)], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in remove_repeats(docs).collect())
    assert kept == sorted([(0, one), (1, one), (2, ""), (2, two)])


def test_stages_keep_columns_of_any_name(spark, odd_docs):
    names = ["_row", "row", "_id", "place", "removed", "_removed", "_mix_size", "label", "number"]
    docs = odd_docs.select("doc_id", "text", "source", "n_chars", *[F.lit(name).alias(name) for name in names])
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix_by_source):
        found = stage(spark, docs, "")
        assert found.columns[: len(docs.columns)] == docs.columns
        assert {tuple(r) for r in found.select(*names).collect()} == {tuple(names)}
    assert without_repeats(docs).count() == docs.count()
