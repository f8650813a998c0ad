"""How well the rest of the corpus predicts each text, by stupid backoff.

The score of a word is the relative frequency of the longest run of words ending in it that other
documents hold, times a fixed penalty for each word by which the run had to be shortened. Documents
are dealt into chunks whose distinct n-grams, with counts, go to tables partitioned by hash; each
table answers every chunk with the counts elsewhere, and the chunk sums the scores of its texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.text_arrays import RangeHash, mix, text_bytes, word_spans

#: Factor for each step back to a shorter history.
PENALTY = 0.4
#: Bytes of text whose n-grams one task counts at a time.
CHUNK_BYTES = 10 << 20
#: Bytes of an n-gram's hash within its table; the table's number tells the rest.
KEY_BYTES = 5


def _grams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Text of every word, and the hashes of the n-grams of length 1 to ``order`` that end in it (0: none)."""
    owners, words, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for first, last, data, offsets in text_bytes(texts):
        starts, ends, owner = word_spans(data, offsets)
        if len(starts):
            words.append(RangeHash(data, fold_case=True).of(starts, ends))
            owners.append(owner + first)
    owner, word = np.concatenate(owners), np.concatenate(words)
    grams = [mix(word) | np.uint64(1)]
    for n in range(1, order):
        longer = np.zeros_like(word)
        inside = owner[n:] == owner[:-n]
        history = grams[-1][n - 1 : -1]  # the run before ends one word earlier
        longer[n:][inside] = mix(history * np.uint64(0x9E3779B97F4A7C15) + word[n:] + np.uint64(n))[inside] | np.uint64(1)
        grams.append(longer)
    return owner, grams


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values in order, equal ones in sequence, and where a new value begins.

    Value and place are sorted as one number, which is much faster than sorting places by value;
    the lowest bits of a value give way to its place.
    """
    bits = np.uint64(max(1, len(values).bit_length()))
    both = np.sort((values >> bits << bits) | np.arange(len(values), dtype=np.uint64))
    value = both >> bits
    new = np.append(True, value[1:] != value[:-1]) if len(both) else np.zeros(0, bool)
    return (both & np.uint64((1 << int(bits)) - 1)).astype(np.int64), np.flatnonzero(new)


def _pack(counts: np.ndarray) -> bytes:
    """Mostly small counts, a byte each; larger ones follow."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes()


def _unpack(data: bytes, count: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, count).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, np.int64, offset=count)
    return counts


def _tables(found: np.ndarray, tables: int) -> np.ndarray:
    """Bounds of the tables, which are ranges of hashes, among sorted hashes."""
    table = ((found >> np.uint64(32)) * np.uint64(tables) >> np.uint64(32)).astype(np.int64)
    return np.searchsorted(table, np.arange(tables + 1))


def backoff_scores(docs: DataFrame, order: int = 3) -> DataFrame:
    """Scores every whole text: doc_id, n_words, log_score (sum of natural logs) and mean_log_score.

    Counts cover all other documents: a text's own n-grams do not speak for it, but those of an
    equal text do. Words are runs of anything but ASCII white space, with A-Z in lower case. A word
    that no other document holds counts as seen once. Texts without words score 0, with a NULL mean.
    One row for each input row; rows that repeat an id are different documents.
    """
    docs = docs.select("doc_id", "text")
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tables = chunks = max(-(-size // CHUNK_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = docs.select(F.pmod(F.xxhash64(F.lit("chunk"), "doc_id"), F.lit(chunks)).alias("chunk"), "doc_id", "text")

    def count(texts: pa.Table) -> pa.Table:
        rows, chunk = [], texts.column("chunk")[0].as_py()
        owner, grams = _grams(texts.column("text"), order)
        for n, own in enumerate(grams):
            place, new = _groups(own)
            found, counts = own[place[new]], np.diff(np.append(new, len(own)))
            bounds = _tables(found, tables)
            keys = np.ascontiguousarray(found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
            rows += [
                (int(t), chunk, n, keys[bounds[t] : bounds[t + 1]].tobytes(), _pack(counts[bounds[t] : bounds[t + 1]]))
                for t in np.flatnonzero(np.diff(bounds))
            ]
        # The number of words, for all chunks to know, as an n-gram that no run of words has.
        rows.append((0, chunk, order, bytes([2] + [0] * (KEY_BYTES - 1)), _pack(np.array([len(owner)]))))
        names = ("table", "chunk", "n", "grams", "counts")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.table({name: pa.array(column, kind) for name, kind, column in zip(names, kinds, zip(*rows))})

    def total(rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(g, np.uint8).reshape(-1, KEY_BYTES) for g in rows.column("grams").to_pylist()]
        counts = np.concatenate([_unpack(c, len(k)) for c, k in zip(rows.column("counts").to_pylist(), keys)])
        wide = np.zeros((len(counts), 8), dtype=np.uint8)
        wide[:, 8 - KEY_BYTES :] = np.concatenate(keys)
        place, new = _groups(wide.view("<u8").ravel())
        sums = np.add.reduceat(counts[place], new)
        elsewhere = np.empty_like(counts)
        elsewhere[place] = np.repeat(sums, np.diff(np.append(new, len(place)))) - counts[place]
        cuts = np.cumsum([0, *map(len, keys)])
        return rows.select(["chunk", "table", "n"]).append_column(
            "elsewhere", pa.array([_pack(elsewhere[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
        )

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        owner, grams = _grams(texts.column("text"), order)
        answer = {(r["n"], r["table"]): r["elsewhere"] for r in answers.select(["n", "table", "elsewhere"]).to_pylist()}
        others = []
        for n, own in enumerate(grams):
            place, new = _groups(own)
            bounds = _tables(own[place[new]], tables)
            sizes = np.diff(bounds)
            elsewhere = np.concatenate([np.zeros(0, np.int64), *(_unpack(answer[n, int(t)], sizes[t]) for t in np.flatnonzero(sizes))])
            lengths = np.diff(np.append(new, len(own)))
            # Equal n-grams of one text stand in sequence; the others of the chunk count as well.
            text = owner[place]
            fresh = np.append(True, text[1:] != text[:-1]) if len(text) else np.zeros(0, bool)
            fresh[new] = True
            runs = np.flatnonzero(fresh)
            same = np.repeat(np.diff(np.append(runs, len(own))), np.diff(np.append(runs, len(own))))
            count = np.empty(len(own), dtype=np.int64)
            count[place] = np.repeat(elsewhere + lengths, lengths) - same
            others.append(np.where(own > 0, count, 0))
        words = np.bincount(owner, minlength=len(texts))
        size = int(_unpack(answer[order, 0], 1)[0]) + len(owner) - words[owner]
        logs = np.log(np.maximum(others[0], 1) / np.maximum(size, 1)) + (order - 1) * np.log(PENALTY)
        for k in range(1, order):
            history = np.append(0, others[k - 1][:-1])
            known = others[k] > 0
            logs[known] = np.log(others[k][known] / np.maximum(history[known], 1)) + (order - 1 - k) * np.log(PENALTY)
        return pa.table({
            "doc_id": texts.column("doc_id"), "n_words": words.astype(np.int64),
            "log_score": np.bincount(owner, weights=logs, minlength=len(texts)).astype(np.float64),
        })

    kinds = "table long, chunk long, n long, grams binary, counts binary", "chunk long, table long, n long, elsewhere binary"
    answers = dealt.groupBy("chunk").applyInArrow(count, kinds[0]).groupBy("table").applyInArrow(total, kinds[1])
    scored = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"doc_id {id_type}, n_words long, log_score double"
    )
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
