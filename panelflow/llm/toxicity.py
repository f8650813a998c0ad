"""Toxic passages by maximum-scoring segments.

Every word carries the log-odds of standing in a toxic text, smoothed by nested Dirichlet priors:
a word leans on its first six bytes, those on the first five, and so on, so that inflected or
unseen forms of a known insult count too. A linear scan finds all maximal segments with a positive
sum. Random text also has such segments; how high they reach follows an extreme-value law whose
two parameters are fitted on clean texts, and a text's score is what remains beyond that law.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import lgamma

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.text_arrays import RangeHash, text_bytes, word_spans

#: Bytes of a word's beginning at each level of the prior; the last level is the whole word.
LEVELS = (4, 5, 6, 1 << 20)
BUCKETS = 1 << 18
EULER = 0.5772156649
#: Added to the variance of clean texts' best segments, which a small sample may not show at all.
LEAST_SPREAD = 0.1


#: Log-odds of every text for a model that has nothing to tell them apart by.
NO_EVIDENCE = -5.0


@dataclass(frozen=True)
class ToxicityModel:
    """``log_odds``: by level and bucket; a segment's normalised score is scale * sum - log(size * words)."""

    toxic: np.ndarray
    total: np.ndarray
    base: float
    prior: float
    drift: float
    scale: float = 1.0
    log_size: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, slots: np.ndarray) -> np.ndarray:
        share = np.full(slots.shape[1], self.base)
        for level in slots:
            share = (self.toxic[level] + self.prior * share) / (self.total[level] + self.prior)
        return np.log(share / (1 - share)) - np.log(self.base / (1 - self.base)) - self.drift

    def chance(self, segments: list[tuple[int, int, float]], words: int) -> float:
        """Chance that a text with these segments is toxic."""
        found = evidence(np.array([s for *_, s in segments]), words, self.scale, self.log_size)
        return float(1 / (1 + np.exp(-np.clip(self.slope * found + self.offset, -30, 30))))


def _slots(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Table slot of each word at each level."""
    ranges = RangeHash(data, fold_case=True)
    return np.stack([
        (ranges.of(starts, np.minimum(ends, starts + width)) % np.uint64(BUCKETS)).astype(np.int64) + i * BUCKETS
        for i, width in enumerate(LEVELS)
    ])


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last + 1, sum) of a sequence, in linear time.

    Runs of words that only lower the sum are stepped over at once.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum at the end
    for i in np.flatnonzero(scores > 0).tolist():
        first, end, low, high = i, i + 1, sums[i], sums[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
        found.append((first, end, low, high))
    return [(a, b, float(high - low)) for a, b, low, high in found]


def evidence(sums: np.ndarray, words: int, scale: float, log_size: float) -> float:
    """Surprise (minus log p-value) of a text's segments, taking as many of the best as tell most."""
    excess = np.sort(scale * sums - log_size - np.log(max(words, 1)))[::-1]
    best, total = 0.0 if not len(excess) else float(excess[0]), 0.0
    for r, x in enumerate(excess.tolist(), 1):
        total += x
        if x <= 0 or total <= 0:
            break
        best = max(best, total - (r - 1) * np.log(max(total, 1.0)) + lgamma(r + 1) + lgamma(r))
    return best


def _scan(model: ToxicityModel, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]], np.ndarray]]:
    """For each text: its number of words, its segments and the byte spans of its words."""
    for first, last, data, offsets in text_bytes(column):
        starts, ends, owner = word_spans(data, offsets)
        scores = np.zeros(0)
        if len(starts):
            slots = _slots(data, starts, ends)
            scores = model.word_scores(slots)
            again = np.ones(len(starts), dtype=bool)  # a word repeated in its text adds nothing
            again[np.unique(owner * (len(LEVELS) * BUCKETS) + slots[-1], return_index=True)[1]] = False
            scores[again] = np.minimum(scores[again], 0.0)
        bounds = np.searchsorted(owner, np.arange(last - first + 1))
        for i in range(last - first):
            a, b = bounds[i], bounds[i + 1]
            spans = np.stack([starts[a:b], ends[a:b]], axis=1) - offsets[i]
            yield int(b - a), maximal_segments(scores[a:b]), spans


def fit(labelled: DataFrame, prior: float = 4.0, drift: float = 2.2) -> ToxicityModel:
    """Learns from rows (text, label 0 or 1); rows with a NULL label are left out. Without texts of
    both labels the model scores every text alike, near 0.

    Word counts are summed in the tasks into tables of fixed size. The calibration brings one
    number list per row to the driver, so ``labelled`` must be a sample of bounded size.
    """
    labelled = labelled.where(F.col("label").isNotNull()).select("text", F.col("label").cast("int").alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(LEVELS) * BUCKETS), dtype=np.int64)
        rows = np.zeros(2, dtype=np.int64)
        for batch in batches:
            labels = batch.column("label").to_numpy()
            rows += np.bincount(labels, minlength=2)
            for first, last, data, offsets in text_bytes(batch.column("text")):
                starts, ends, owner = word_spans(data, offsets)
                if not len(starts):
                    continue
                for slots in _slots(data, starts, ends):
                    seen = np.unique(owner * (len(LEVELS) * BUCKETS) + slots)  # once for each text
                    toxic = labels[first + seen // (len(LEVELS) * BUCKETS)]
                    for label in (0, 1):
                        totals[label] += np.bincount(
                            seen[toxic == label] % (len(LEVELS) * BUCKETS), minlength=totals.shape[1]
                        )
        slots = np.flatnonzero(totals.sum(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(slots, -1)), *(pa.array(np.append(totals[k][slots], rows[k])) for k in (0, 1))],
            names=["slot", "clean", "toxic"],
        )

    counts = (
        labelled.mapInArrow(count, "slot long, clean long, toxic long")
        .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    )
    slot, clean, toxic = (counts.column(c).to_numpy() for c in ("slot", "clean", "toxic"))
    tables = np.zeros((2, len(LEVELS) * BUCKETS), dtype=np.float32)
    tables[0][slot[slot >= 0]], tables[1][slot[slot >= 0]] = toxic[slot >= 0], (clean + toxic)[slot >= 0]
    n_toxic, n = float(toxic[slot < 0].sum()), float((clean + toxic)[slot < 0].sum())
    model = ToxicityModel(tables[0], tables[1], (n_toxic + 1) / (n + 2), prior, drift)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, [s for *_, s in segments]) for n, segments, _ in _scan(shared.value, batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([s for _, s in found], pa.list_(pa.float64()))],
                names=["label", "words", "sums"],
            )

    sample = labelled.mapInArrow(sums, "label int, words long, sums array<double>").toArrow().to_pandas()
    return _calibrate(model, sample)


def _calibrate(model: ToxicityModel, sample: pd.DataFrame) -> ToxicityModel:
    """Fits the extreme-value law on clean texts, then the chance of a label of 1 given the evidence.

    Labels of one kind alone, or none, tell nothing apart; such a model calls no text toxic.
    """
    sample = sample[sample["words"] > 0]
    clean = sample[sample["label"] == 0]
    if clean.empty or len(clean) == len(sample):
        return replace(model, slope=0.0, offset=NO_EVIDENCE)
    top, size = clean["sums"].map(lambda s: max(s, default=0.0)).to_numpy(), np.log(clean["words"].to_numpy())
    spread, joint = top.var() + LEAST_SPREAD, np.mean((top - top.mean()) * (size - size.mean()))
    root = joint**2 - spread * (size.var() - np.pi**2 / 6)
    scale = max((joint + np.sqrt(max(root, 0.0))) / spread, 1e-3)
    log_size = float(np.mean(scale * top - size) - EULER)
    x = np.array([evidence(np.asarray(s), n, scale, log_size) for s, n in zip(sample["sums"], sample["words"])])
    y = sample["label"].to_numpy(dtype=float)
    design, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):  # Newton steps of a ridge logistic regression with two parameters
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 1e-2 * weights
        weights -= np.linalg.solve((design.T * (p * (1 - p) + 1e-9)) @ design + 1e-2 * np.eye(2), gradient)
    return replace(model, scale=float(scale), log_size=log_size, slope=float(weights[0]), offset=float(weights[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Scores every whole text: doc_id, score, predicted and its significant passages.

    ``score`` is the chance (0 to 1) that the text is toxic, ``predicted`` is 1 from ``threshold``
    on, and ``passages`` lists (start, end, surprise), in bytes, of each segment that fewer than
    one in a hundred clean texts of that length would hold. One row for each input row; empty and
    NULL texts have no passages and the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            scores, passages = [], []
            for n, segments, spans in _scan(m, batch.column("text")):
                scores.append(m.chance(segments, n))
                own = [(a, b, m.scale * s - m.log_size - np.log(n)) for a, b, s in segments]
                passages.append([
                    {"start": int(spans[a][0]), "end": int(spans[b - 1][1]), "surprise": float(x)}
                    for a, b, x in own if x > np.log(100)
                ])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("surprise", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                names=["doc_id", "score", "passages"],
            )

    schema = f"doc_id {id_type}, score double, passages array<struct<start:long,end:long,surprise:double>>"
    scored = docs.select("doc_id", "text").mapInArrow(run, schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            scores = [m.chance(segments, n) for n, segments, _ in _scan(m, batch.column("text"))]
            yield batch.filter(pa.array([score < threshold for score in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
