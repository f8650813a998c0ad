"""Finds passages of benchmark items in documents, small edits included.

Edit distance is hard to index, so item-sized windows of words are embedded by random walks: each
walk copies the word under its pointer and steps on or stays by a random bit of that word. Two
close word sequences soon walk in step again after an edit, and most places of their walks agree.
Sampled places of repeated walks are hash keys; an item and a window that share a key are compared
by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.text_arrays import SPACES, RangeHash, mix, text_bytes, word_spans

#: Edits allowed, as a share of the item's words.
EDIT_SHARE = 0.2
#: Random walks, keys from each, and places sampled for a key: an item at the edit limit is still
#: found with a chance of about 0.99, one with few edits practically always.
WALKS, KEYS, PLACES = 8, 8, 2
#: Items searched in one pass over the documents, and bytes of their texts, at most (about).
ITEMS_PER_PASS, BYTES_PER_PASS = 50_000, 32 << 20
#: Shorter items, such as a single word, stand in texts that never saw the benchmark.
LEAST_WORDS = 5
#: Steps of walks kept at once.
WALK_ROOM = 1 << 22
_FILTER_BITS = 22


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run of texts: word hashes, starts, ends (in the text) and word range by text.

    Case and ASCII punctuation do not count.
    """
    signs = np.zeros(256, dtype=bool)
    signs[[i for i in range(33, 127) if not chr(i).isalnum()]] = True
    for first, last, data, offsets in text_bytes(column):
        data = np.where(signs[data], np.uint8(SPACES[0]), data)
        starts, ends, owner = word_spans(data, offsets)
        hashes = RangeHash(data, fold_case=True).of(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        shift = offsets[owner] if len(starts) else starts
        yield hashes, starts - shift, ends - shift, np.searchsorted(owner, np.arange(last - first + 1))


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = mix(total + words[i : i + count])
    return total


def _keys(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash keys (window, key) of the windows of ``words`` at ``starts`` with ``sizes`` words.

    Windows of like length are walked together, so that a long one takes no room for the others.
    """
    keys = np.zeros((len(starts), WALKS * KEYS), dtype=np.uint64)
    order, first = np.argsort(sizes, kind="stable")[::-1], 0
    while first < len(order):
        last = first + max(1, WALK_ROOM // max(1, 2 * int(sizes[order[first]])))
        some = order[first:last]
        keys[some] = _walk(words, starts[some], sizes[some])
        first = last
    return keys


def _walk(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(starts), WALKS * KEYS), dtype=np.uint64)
    if not len(starts):
        return keys
    chance = np.random.default_rng(7)
    steps, padded = 2 * int(sizes.max()), np.append(words, np.uint64(0))
    beyond = mix(starts.astype(np.uint64) + np.uint64(1))  # the end of a window equals no other
    for walk in range(WALKS):
        places = (chance.random((KEYS, PLACES))[None] * (2 * sizes)[:, None, None]).astype(np.int64)
        at, seen = np.zeros(len(starts), dtype=np.int64), np.zeros((len(starts), steps), dtype=np.uint64)
        for step in range(steps):
            word = np.where(at < sizes, padded[np.minimum(starts + at, len(words))], beyond)
            seen[:, step] = word
            salt = np.uint64(((walk << 32) + step + 1) * 0x9E3779B97F4A7C15 & ((1 << 64) - 1))
            at += ((((word ^ salt) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(63)) & np.uint64(1)).astype(np.int64)
        for k in range(KEYS):
            key = sizes.astype(np.uint64) * np.uint64(WALKS * KEYS) + np.uint64(walk * KEYS + k)
            for p in range(PLACES):
                key = mix(key + seen[np.arange(len(starts)), places[:, k, p]])
            keys[:, walk * KEYS + k] = key
    return keys


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edits that turn ``item`` into some stretch of ``text``, and where the stretch ends."""
    along = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for differs in item[:, None] != text[None, :]:
        new = row + 1
        np.minimum(new[1:], row[:-1] + differs, out=new[1:])
        row = np.minimum.accumulate(new - along) + along
    end = int(row.argmin())
    return int(row[end]), end


def _lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in values, position in the sorted table) of equal entries."""
    low, high = np.searchsorted(table, values, "left"), np.searchsorted(table, values, "right")
    count = high - low
    source = np.repeat(np.arange(len(values)), count)
    return source, np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)


@dataclass(frozen=True)
class Items:
    """Benchmark items prepared for the search."""

    ids: list
    words: list[np.ndarray]
    grams: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by size: hash, item, place
    keys: np.ndarray
    key_items: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Items:
        words = [h[a:b] for h, _, _, at in _words(texts) for a, b in zip(at[:-1], at[1:])]
        kept = [i for i, w in enumerate(words) if len(w) >= LEAST_WORDS]
        ids, words = [ids[i] for i in kept], [words[i] for i in kept]
        grams: dict[int, list] = {}
        for i, w in enumerate(words):
            edits = int(EDIT_SHARE * len(w))
            size = max(1, min(3, (len(w) - edits) // (edits + 1)))  # some run this long has no edit
            own = _grams(w, size)
            grams.setdefault(size, []).append((own, np.full(len(own), i), np.arange(len(own))))
        table = {}
        for size, parts in grams.items():
            hashes, item, place = (np.concatenate(p) for p in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            table[size] = hashes[order], item[order], place[order]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        keys = _keys(np.concatenate([*words, np.zeros(0, np.uint64)]), np.cumsum(sizes) - sizes, sizes).ravel()
        order = np.argsort(keys, kind="stable")
        return cls(ids, words, table, keys[order], order // (WALKS * KEYS))

    def search(self, column: pa.Array) -> Iterator[list[tuple[int, int, int, int]]]:
        """For each text: (item, edits, start, end) of the items found, the span in bytes."""
        filters = {}
        for size, (hashes, _, _) in self.grams.items():
            filters[size] = np.zeros(1 << _FILTER_BITS, dtype=bool)
            filters[size][hashes >> np.uint64(64 - _FILTER_BITS)] = True
        sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        for words, starts, ends, bounds in _words(column):
            windows = [np.zeros((0, 3), dtype=np.int64)]  # text, first word, size
            for size, (hashes, item, place) in self.grams.items():
                grams = _grams(words, size)
                hits = np.flatnonzero(filters[size][grams >> np.uint64(64 - _FILTER_BITS)])
                source, entry = _lookup(hashes, grams[hits])
                at = hits[source]
                text = np.searchsorted(bounds, at, side="right") - 1
                first = np.maximum(at - place[entry], bounds[text])
                windows.append(np.stack([text, first, sizes[item[entry]]], axis=1))
            candidates = np.unique(np.concatenate(windows), axis=0)
            text, first, length = candidates.T
            found: list[dict[int, tuple[int, int, int]]] = [{} for _ in range(len(bounds) - 1)]
            if len(candidates):
                keys = _keys(words, first, length)
                source, entry = _lookup(self.keys, keys.ravel())
                pairs = np.unique(np.stack([source // (WALKS * KEYS), self.key_items[entry]], axis=1), axis=0)
                for window, i in pairs.tolist():
                    t, item = int(text[window]), self.words[i]
                    if len(item) != length[window] or found[t].get(i, (1,))[0] == 0:
                        continue
                    limit = int(EDIT_SHARE * len(item))
                    a = max(int(first[window]) - limit, int(bounds[t]))
                    b = min(int(first[window]) + len(item) + limit, int(bounds[t + 1]))
                    if np.isin(item, words[a:b]).sum() < len(item) - limit:
                        continue
                    edits, end = best_match(item, words[a:b])
                    if edits <= limit and edits < found[t].get(i, (len(item),))[0]:
                        _, back = best_match(item[::-1], words[a : a + end][::-1])
                        found[t][i] = edits, int(starts[a + end - back]), int(ends[a + end - 1])
            yield from ([(i, *hit) for i, hit in sorted(own.items())] for own in found)


def _passes(benchmark: DataFrame) -> Iterator[Items]:
    """The items in groups of bounded size."""
    benchmark = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    count, size = benchmark.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    passes = max(1, -(-count // ITEMS_PER_PASS), -(-(size or 0) // BYTES_PER_PASS))
    for k in range(passes):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").toArrow()
        yield Items.of(rows.column("item_id").to_pylist(), rows.column("text").combine_chunks())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, edits, item_words, start, end) for each item found in a document.

    An item is found where a stretch of the text equals it up to edits of a fifth of its words; the
    best stretch is given, in bytes. Case and ASCII punctuation do not count. Items of fewer
    than ``LEAST_WORDS`` words and NULL or empty texts match nothing; repeated documents and items are each reported.
    """
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    results = []
    for items in _passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(row, *hit) for row, own in enumerate(shared.value.search(batch.column("text"))) for hit in own]
                row, item, edits, start, end = zip(*hits) if hits else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row, pa.int64())),
                        pa.array([shared.value.ids[i] for i in item], type=None if item else pa.int64()),
                        pa.array(edits, pa.int64()),
                        pa.array([len(shared.value.words[i]) for i in item], pa.int64()),
                        pa.array(start, pa.int64()), pa.array(end, pa.int64()),
                    ],
                    names=["doc_id", "item_id", "edits", "item_words", "start", "end"],
                )

        schema = f"doc_id {id_type}, item_id {item_type}, edits long, item_words long, start long, end long"
        results.append(docs.select("doc_id", "text").mapInArrow(run, schema))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark item is found."""
    for items in _passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not own for own in shared.value.search(batch.column("text"))], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
