"""The search over a tree finds what a comparison of all rows finds."""

import math

import numpy as np
import pytest

from panelflow.llm import hard_negatives as search

SCHEMA = "id long, label int, vector array<double>, leaf string"


def plain_search(rows, positives=5, negatives=5):
    """Every anchor against every row. Ids are unique here."""
    usable = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])]
    size = max(len(r[2]) for r in usable)
    ids, labels = [r[0] for r in usable], [r[1] for r in usable]
    whole = [[math.floor(256 * x) for x in r[2]] + [0] * (size - len(r[2])) for r in usable]
    found = []
    for a in (i for i in range(len(ids)) if ids[i] % 10 == 0):
        scores = [sum(x * y for x, y in zip(whole[a], other)) for other in whole]
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:negatives], 1)]
    return sorted(found)


def clustered(count, clusters, seed=0, spread=0.05):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, 8))
    vectors = centres[rng.integers(clusters, size=count)] + spread * rng.normal(size=(count, 8))
    return vectors / np.linalg.norm(vectors, axis=1)[:, None], rng.integers(3, size=count)


@pytest.mark.parametrize("part_rows, part_anchors", [(16_384, 65_536), (20, 7)])
def test_equals_a_plain_search(spark, monkeypatch, part_rows, part_anchors):
    """Small parts cut every leaf; odd rows, ties and lone labels are among the rows."""
    monkeypatch.setattr(search, "PART_ROWS", part_rows)
    monkeypatch.setattr(search, "PART_ANCHORS", part_anchors)
    vectors, labels = clustered(400, 12)
    rows = [(i, int(label), [float(x) for x in v], None) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(400 + i, i % 3, rows[50][2], "copy") for i in range(60)]
    rows += [(1000, 7, rows[1][2], None), (1010, 8, rows[1][2], None), (1001, 8, rows[1][2], None)]
    rows += [(2000, None, rows[0][2], None), (2010, 1, None, None), (2020, 1, [1.0, None], None), (2030, 1, [float("nan")], None)]
    rows += [(None, 1, rows[0][2], None), (2040, 1, [math.inf], None), (2050, 1, [1.0, 2.0], None), (2060, 1, [], None), (2070, 2, [-300.5] * 3, None)]
    found = search.hard_negatives(spark.createDataFrame(rows, SCHEMA), "id % 10 = 0")
    assert sorted(tuple(row) for row in found.collect()) == plain_search(rows)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert search.hard_negatives(empty, "id % 10 = 0").count() == 0
    one = spark.createDataFrame([(0, 1, [1.0], None), (1, 1, [0.5], None)], SCHEMA)
    assert search.hard_negatives(one, "id = 0").count() == 0
    assert search.hard_negatives(one, "id = 9").count() == 0


def test_tree_passes_over_far_leaves_but_never_over_a_partner(spark):
    vectors, labels = clustered(3000, 40, spread=0.02)
    rows = [(i, int(label), [float(x) for x in v], None) for i, (v, label) in enumerate(zip(vectors, labels))]
    numbers, kind = search._whole_numbers(spark.createDataFrame(rows, SCHEMA), 256)
    nodes = search._plant(numbers, kind)
    whole = np.floor(vectors * 256).astype(np.int64)
    leaf, _ = search._descend(nodes, whole)
    anchors = whole[::30]
    scores = anchors @ whole.T
    low, high = np.full((len(anchors), 1), 62_000.0), np.full((len(anchors), 1), 66_000.0)
    reached = np.zeros((len(anchors), leaf.max() + 1), bool)
    for there, who in search._reachable(nodes, anchors, low, high):
        reached[who, there] = True
    anchor, row = np.nonzero((scores >= low) & (scores <= high))
    assert len(anchor) and reached[anchor, leaf[row]].all()
    assert reached.mean() < 0.5
