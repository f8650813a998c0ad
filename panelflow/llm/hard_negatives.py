"""Hard negatives by a tree of split points with distance ranges.

Each inner node of the tree has several split points, and a vector goes down to the nearest one.
A split point also knows how near and how far every subtree beside it lies. A search for partners
within a window of scores is a ring around its anchor. A subtree whose range, seen from any split
point of its node, can't meet that ring is passed over; the leaves that remain are compared exactly.

Split points come from a bounded sample, everything else covers all rows: each goes to a leaf, the
ranges are measured on all of them, and large leaves are cut into parts of bounded size. On vectors
without any clusters no subtree can be passed over, and the search compares anchors and rows part
by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.staging import stage

#: Rows that the tree's split points are chosen from, at most (about).
SAMPLE = 20_000
#: Split points of one node.
FAN = 12
#: Rows that are compared at once, at most (about); leaves are made to hold no more on average.
PART_ROWS = 16_384
#: Anchors that meet one part in one task, at most (about).
PART_ANCHORS = 65_536


def _matrix(values: pd.Series, kind: np.dtype) -> np.ndarray:
    """Vectors of whole numbers, stored as bytes; shorter ones end in zeros."""
    size = max((len(value) for value in values), default=0)
    return np.frombuffer(b"".join(value.ljust(size, b"\0") for value in values), kind).reshape(len(values), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, of equal length after padding."""
    size = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in (a, b))
    highest = float(np.abs(a.astype(np.float64)).max(initial=0)) * float(np.abs(b.astype(np.float64)).max(initial=0)) * size
    if highest < 2**53:  # doubles hold every sum exactly, and multiply much faster
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


@dataclass
class SplitNode:
    """Split points of one inner node, and what lies below each of them."""

    points: np.ndarray
    #: Index of the node below each point; negative for leaf number -1 - x.
    below: list[int]
    #: [i, j]: least and largest distance from point i to the rows below point j.
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None
    #: Least and largest squared length of the rows below each point.
    shortest: np.ndarray | None = None
    longest: np.ndarray | None = None


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    rows, points = rows.astype(np.float64), points.astype(np.float64)
    squares = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _fit(sample: np.ndarray, depth: int) -> list[SplitNode]:
    """A tree of the given depth. Split points are taken far from each other, one after the other."""
    nodes: list[SplitNode] = []
    leaves = 0

    def grow(rows: np.ndarray, depth: int) -> int:
        nonlocal leaves
        rows_apart = np.unique(rows, axis=0)
        if depth == 0 or len(rows_apart) < 2:
            leaves += 1
            return -leaves
        chosen = [0]
        gap = _distances(rows_apart, rows_apart[:1])[:, 0]
        while len(chosen) < FAN and gap.max() > 0:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, _distances(rows_apart, rows_apart[chosen[-1:]])[:, 0])
        node = SplitNode(rows_apart[chosen], [])
        nodes.append(node)
        place = len(nodes) - 1
        side = _distances(rows, node.points).argmin(1)
        for j in range(len(chosen)):
            node.below.append(grow(rows[side == j], depth - 1))
        return place

    grow(sample, depth)
    return nodes


def _descend(nodes: list[SplitNode], rows: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The leaf of each row, and the ranges these rows span at every node they pass."""
    leaf, ranges = np.zeros(len(rows), np.int64), []
    todo = [(0, np.arange(len(rows)))] if nodes else []
    while todo:
        place, members = todo.pop()
        distances = _distances(rows[members], nodes[place].points)
        side = distances.argmin(1)
        lengths = (rows[members].astype(np.float64) ** 2).sum(1)
        for j in np.unique(side):
            there = side == j
            for i, (low, high) in enumerate(zip(distances[there].min(0), distances[there].max(0))):
                ranges.append((place, i, int(j), low, high, lengths[there].min(), lengths[there].max()))
            below = nodes[place].below[j]
            if below < 0:
                leaf[members[there]] = -1 - below
            else:
                todo.append((below, members[there]))
    return leaf, ranges


def _reachable(nodes: list[SplitNode], anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the anchors that may have a partner there with a score in one of their windows.

    ``low`` and ``high`` hold the windows of each anchor, one in each column; an empty one has its
    ends crossed.
    """
    if not nodes:
        yield 0, np.arange(len(anchors))
        return
    lengths = (anchors.astype(np.float64) ** 2).sum(1)[:, None]
    todo = [(0, np.arange(len(anchors)))]
    while todo:
        place, members = todo.pop()
        node = nodes[place]
        away = _distances(anchors[members], node.points)[:, :, None]
        for j, below in enumerate(node.below):
            if not np.isfinite(node.shortest[j]):
                continue  # no row went there
            # |a - x|^2 = |a|^2 + |x|^2 - 2 ax turns the window of scores into a ring.
            inner = lengths[members] + node.shortest[j] - 2 * high[members]
            outer = lengths[members] + node.longest[j] - 2 * low[members]
            open_ = (low[members] <= high[members]) & (outer >= 0)
            inner, outer = np.sqrt(np.maximum(inner, 0))[:, None], np.sqrt(np.maximum(outer, 0))[:, None]
            slack = 1e-6 * (1 + away + node.farthest[:, j][None, :, None])
            near = np.maximum(away - outer, inner - away) - slack <= node.farthest[:, j][None, :, None]
            far = away + outer + slack >= node.nearest[:, j][None, :, None]
            there = members[((near & far).all(1) & open_).any(1)]
            if len(there):
                if below < 0:
                    yield -1 - below, there
                else:
                    todo.append((below, there))


def _whole_numbers(vectors: DataFrame, scale: int) -> tuple[DataFrame, np.dtype]:
    """Rows that can take part, each component as the floor of its multiple, and how these are stored."""
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable).where(finite).select(F.col("id").cast("long"), F.col("label").cast("long"), "vector")
    highest = rows.agg(F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))))).first()[0] or 0.0
    kind = next(np.dtype(k) for k in ("int16", "int32", "int64") if k == "int64" or highest * scale < np.iinfo(k).max)

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            flat = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(kind)
            ends = np.cumsum(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(int)
            packed = [flat[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())], ["id", "label", "v"])

    return rows.mapInArrow(scaled, "id long, label long, v binary"), kind


def _plant(rows: DataFrame, kind: np.dtype) -> list[SplitNode]:
    """Fits a tree to a sample of the rows and measures its ranges on all of them."""
    count = rows.count()
    depth = 1
    while FAN**depth * PART_ROWS < count and FAN ** (depth + 1) < SAMPLE:
        depth += 1
    chance = F.pmod(F.xxhash64(F.lit("split points"), "id"), F.lit(1 << 20))
    sample = rows.where(chance * count < SAMPLE * (1 << 20)).select("v")
    nodes = _fit(_matrix(sample.limit(2 * SAMPLE).toPandas()["v"], kind), depth)  # the limit holds where ids repeat

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame(_descend(nodes, _matrix(frame["v"], kind))[1], columns=["node", "i", "j", "near", "far", "short", "long"])

    spans = rows.select("v").mapInPandas(measure, "node long, i long, j long, near double, far double, short double, long double")
    for node in nodes:
        size = len(node.points)
        node.nearest, node.farthest = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        node.shortest, node.longest = np.full(size, np.inf), np.full(size, -np.inf)
    spans = spans.groupBy("node", "i", "j").agg(F.min("near"), F.max("far"), F.min("short"), F.max("long"))
    for place, i, j, near, far, short, long in spans.collect():  # one for each pair of points of a node
        node = nodes[place]
        node.nearest[i, j], node.farthest[i, j] = near, far
        node.shortest[j], node.longest[j] = short, long
    return nodes


def _first_in_part(anchors: pd.DataFrame, rows: pd.DataFrame, kind: np.dtype, same: bool, most: int) -> Iterator[pd.DataFrame]:
    """The first partners of each anchor in each of its windows, among the rows of one part."""
    rows = rows.sort_values("id", kind="stable")
    ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"], kind)
    for start in range(0, len(anchors), 256):
        some = anchors.iloc[start : start + 256]
        low, high = np.stack(some["low"].to_list()), np.stack(some["high"].to_list())
        scores = _products(_matrix(some["v"], kind), vectors)
        fits = (some["label"].to_numpy()[:, None] == labels) == same
        fits &= some["id"].to_numpy()[:, None] != ids
        fits &= (scores >= low.min(1)[:, None]) & (scores <= high.max(1)[:, None])
        anchor, row = np.nonzero(fits)
        score = scores[anchor, row]
        order = np.lexsort((row, -score, anchor))
        anchor, row, score = anchor[order], row[order], score[order]
        for window in range(low.shape[1]):
            inside = np.flatnonzero((score >= low[anchor, window]) & (score <= high[anchor, window]))
            owner = anchor[inside]
            inside = inside[np.arange(len(inside)) - np.searchsorted(owner, owner) < most]
            yield pd.DataFrame({"anchor": some["id"].to_numpy()[anchor[inside]], "window": window, "id": ids[row[inside]], "score": score[inside]})


class _Search:
    """Rows in the leaves of a tree, ready for several searches."""

    def __init__(self, rows: DataFrame, kind: np.dtype):
        self.kind, self.nodes = kind, (nodes := _plant(rows, kind))

        def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield frame.assign(leaf=_descend(nodes, _matrix(frame["v"], kind))[0])

        placed = rows.mapInPandas(place, "id long, label long, v binary, leaf long")
        placed = stage(placed.withColumn("spread", F.monotonically_increasing_id()), "vectors-by-leaf")
        #: (leaf, parts): no more rows than the tree has leaves.
        self.sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
        self.rows = placed.join(F.broadcast(self.sizes), "leaf").withColumn("part", F.pmod("spread", "parts"))

    def first(self, anchors: DataFrame, same: bool, most: int, at_home: bool = False) -> DataFrame:
        """(anchor, window, id, score) of the ``most`` first partners in each window of each anchor.

        ``at_home`` looks at one part of the anchor's own leaf only.
        """
        nodes, kind = self.nodes, self.kind

        def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                low, high = (np.stack(frame[end].to_list()).astype(np.float64) for end in ("low", "high"))
                for leaf, there in _reachable(nodes, _matrix(frame["v"], kind), low, high):
                    yield frame.iloc[there].assign(leaf=leaf)

        asked = anchors.select("id", "label", "v", "leaf", "low", "high")
        if not at_home:
            asked = asked.mapInPandas(route, asked.schema)
        asked = asked.join(F.broadcast(self.sizes), "leaf")
        asked = asked.withColumn("part", F.lit(0) if at_home else F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        shares = -(-anchors.count() // PART_ANCHORS) or 1
        asked = asked.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)))
        rows = self.rows.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

        def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            found = list(_first_in_part(left, right, kind, same, most)) if len(left) and len(right) else []
            return pd.concat(found) if found else pd.DataFrame({"anchor": [], "window": [], "id": [], "score": []}, dtype="int64")

        key = [F.col(name).cast("long") for name in ("leaf", "part", "share")]
        pairs = asked.groupBy(*key).cogroup(rows.select("id", "label", "v", "leaf", "part", "share").groupBy(*key))
        found = pairs.applyInPandas(compare, "anchor long, window long, id long, score long")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _share_of(score: Column, percent: int) -> Column:
    """The least whole number of at least so many hundredths of a score."""
    return F.ceil(score.cast("decimal(20,0)") * percent / 100).cast("long")


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """For anchors and their nearest rows of the same label, the nearest rows of other labels.

    ``vectors`` has ``id``, ``label`` (whole numbers) and ``vector``; ``anchors`` is a condition on
    them. Scores are inner products of the floors of ``scale`` times each component, and have to fit
    64 bits. An anchor's positives are its ``positives`` first other rows of its label. Each gets the
    ``negatives`` first rows of other labels that score no higher than it and at least ``percent``
    hundredths of it. Ties go by id.

    Rows with NULL anywhere or a component that isn't finite take no part; shorter vectors end in
    zeros. A row never partners its own id; of rows that share an anchor's id one is the anchor.
    """
    numbers, kind = _whole_numbers(vectors, scale)
    numbers = stage(numbers, "vectors")
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if numbers.isEmpty():
        return vectors.sparkSession.createDataFrame([], names)
    search = _Search(numbers, kind)
    chosen = search.rows.where(anchors).groupBy("id").agg(F.min(F.struct("label", "v", "leaf")).alias("row")).select("id", "row.*")
    ends = [F.array(F.lit(end).cast("long")).alias(name) for end, name in ((-(2**62), "low"), (2**62, "high"))]
    chosen = stage(chosen.select("*", *ends), "anchors")

    # What an anchor finds close by is the least that rows elsewhere must reach.
    home = search.first(chosen, same=True, most=positives, at_home=True).where(F.col("rank") == positives)
    least = F.array(F.coalesce("score", F.col("low")[0])).alias("low")
    bounded = chosen.join(home.select(F.col("anchor").alias("id"), "score"), "id", "left")
    bounded = stage(bounded.select("id", "label", "v", "leaf", least, "high"), "anchors")
    near = stage(search.first(bounded, same=True, most=positives).drop("window"), "positives")

    ranked = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near"))
    places = F.sequence(F.lit(0), F.lit(positives - 1))
    # An anchor with fewer positives has windows without room in place of the others.
    low = F.transform(places, lambda i: F.coalesce(_share_of(F.get("near.score", i), percent), F.lit(1)))
    high = F.transform(places, lambda i: F.coalesce(F.get("near.score", i), F.lit(0)))
    asked = chosen.drop("low", "high").join(ranked, "id").select("id", "label", "v", "leaf", low.alias("low"), high.alias("high"))
    far = search.first(stage(asked, "anchors"), same=False, most=negatives)
    far = far.select("anchor", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = near.join(far, ["anchor", "place"]).withColumnRenamed("anchor", "anchor_id")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
