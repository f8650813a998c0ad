"""Language of texts in two steps: first the family, then the language within it.

Both steps decide between classes by one linear support vector machine for each pair of classes,
over the frequencies of byte triples. Related languages are thus told apart by what separates just
these, not by what separates them from all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.text_arrays import text_bytes

#: Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
UNKNOWN = "und"
SLOTS = 4096


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def _table() -> np.ndarray:
    """Byte values with case folded and everything but letters joined into one sign."""
    table = np.arange(256, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    letters = np.zeros(256, dtype=bool)
    letters[ord("A") : ord("Z") + 1] = letters[ord("a") : ord("z") + 1] = letters[128:] = True
    table[~letters] = 32
    return table


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Unit vectors of triple frequencies (square roots), as one matrix for each run of texts."""
    table = _table()
    for first, last, data, offsets in text_bytes(column):
        codes, rows = table[data], last - first
        triples = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        for a in range(0, rows, 128):
            b = min(a + 128, rows)
            lengths = np.maximum(np.diff(offsets[a : b + 1]) - 2, 0)
            owner = np.repeat(np.arange(b - a), lengths)
            at = np.arange(len(owner)) + np.repeat(offsets[a:b] - np.cumsum(lengths) + lengths, lengths)
            counts = np.bincount(owner * SLOTS + triples[at], minlength=(b - a) * SLOTS).reshape(b - a, SLOTS)
            x = np.sqrt(counts, dtype=np.float32)
            yield x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Machines:
    """Linear machines between each two of ``classes``: weights by pair, the last one the offset."""

    classes: list[str]
    weights: np.ndarray

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each row by votes, then margins; and the chance it has against its closest rival."""
        votes = np.zeros((len(x), len(self.classes)))
        worst = np.full((len(x), len(self.classes)), np.inf)
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        for k, (i, j) in enumerate(combinations(range(len(self.classes)), 2)):
            votes[:, i] += (margins[:, k] >= 0) + 1e-3 * np.tanh(margins[:, k])
            votes[:, j] += (margins[:, k] < 0) - 1e-3 * np.tanh(margins[:, k])
            worst[:, i] = np.minimum(worst[:, i], margins[:, k])
            worst[:, j] = np.minimum(worst[:, j], -margins[:, k])
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * np.clip(worst[np.arange(len(x)), best], -9, 9)))


def _machine(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Squared-hinge support vector machine by accelerated gradient steps; classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for t in range(steps):
        slack = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - (ridge * ahead - 2 * x.T @ (weight * y * slack)) / np.float32(4 + ridge)
        ahead, w = new + np.float32(t / (t + 3)) * (new - w), new
    return w


def _machines(x: np.ndarray, labels: np.ndarray) -> Machines:
    classes = sorted(set(labels.tolist()))
    weights = [
        _machine(x[rows], np.where(labels[rows] == a, 1, -1).astype(np.float32))
        for a, b in combinations(classes, 2)
        for rows in [np.flatnonzero((labels == a) | (labels == b))]
    ]
    return Machines(classes, np.array(weights, dtype=np.float32).reshape(-1, x.shape[1] + 1))


@dataclass(frozen=True)
class LanguageModel:
    families: Machines
    languages: dict[str, Machines]


def fit(rows: DataFrame) -> LanguageModel:
    """Learns from rows (text, lang). They come to the driver as vectors: pass a bounded sample.

    Without a text that has a letter and a language, the model knows no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [row.tobytes() for x in features(batch.column("text")) for row in x]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(vectors, pa.binary())], names=["lang", "x"])

    known = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    sample = known.mapInArrow(run, "lang string, x binary").toArrow().to_pydict()
    if not sample["lang"]:
        return LanguageModel(Machines([], np.zeros((0, SLOTS + 1), np.float32)), {})
    x = np.frombuffer(b"".join(sample["x"]), dtype=np.float32).reshape(-1, SLOTS)
    order = np.lexsort([x[:, 0], x.sum(axis=1), np.array(sample["lang"])])  # whatever order rows came in
    x, labels = x[order], np.array(sample["lang"], dtype=object)[order]
    groups = np.array([family(lang) for lang in labels], dtype=object)
    return LanguageModel(
        _machines(x, groups), {g: _machines(x[groups == g], labels[groups == g]) for g in sorted(set(groups))}
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, family and score (0 to 1).

    The score is the chance against the closest rival family times that against the closest rival
    language. A NULL text or one without a letter is ``und`` with score 0, and so is every text if the
    model knows no language. One row for each input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            langs, families, scores = [], [], []
            for x in features(batch.column("text")):
                group, sure = m.families.choose(x)
                lang, score = np.empty(len(x), dtype=object), np.zeros(len(x))
                for k in np.unique(group):
                    rows = np.flatnonzero(group == k)
                    within = m.languages[m.families.classes[k]]
                    best, chance = within.choose(x[rows])
                    lang[rows], score[rows] = np.array(within.classes, dtype=object)[best], sure[rows] * chance
                langs += lang.tolist()
                families += [m.families.classes[k] for k in group]
                scores += score.tolist()
            known = batch.column("known").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([v if k else UNKNOWN for k, v in zip(known, langs)], pa.string()),
                    pa.array([v if k else None for k, v in zip(known, families)], pa.string()),
                    pa.array([float(v) if k else 0.0 for k, v in zip(known, scores)], pa.float64()),
                ],
                names=["doc_id", "lang_pred", "family", "score"],
            )

    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(None).cast("string").alias("family"), F.lit(0.0).alias("score"))
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("known")
    schema = f"doc_id {id_type}, lang_pred string, family string, score double"
    return docs.select("doc_id", "text", known).mapInArrow(run, schema)
