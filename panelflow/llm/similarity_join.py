"""Exact Jaccard join of documents by their word shingles.

Two sets at or above the threshold differ in few shingles. Cut into one part more than that, they
agree in a whole part, whose hash brings them together. Shingles that very many texts contain stay out
of the parts: sets differ no more without them, and a common line then connects no strangers. What such
agreement connects among sets of about one size is one neighbourhood, in which a signature tree finds
the similar pairs: each node holds the joined bitmap and the size range of the sets below it, and two
nodes are left out as soon as no sets below them can share enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.components import connected_components
from panelflow.llm.records import bucket_count, pack, unpack
from panelflow.llm.staging import join_few, stage, unused_name
from panelflow.llm.text_arrays import RangeHash, mix, shingle_hashes, text_bytes, word_spans

#: Bytes of text of one neighbourhood that one task compares; larger ones are compared in blocks.
BLOCK_BYTES = 24 << 20
#: Common shingles are counted in one of so many texts, and are common if that many different sets there have them.
COUNTED, COMMON = 16, 8
#: Most common shingles that every task gets; the choice of shingles changes the work, not the result.
_MOST_COMMON = 1 << 19
_PAIR = np.dtype([("part", np.uint64), ("set", np.uint64)])
#: The same between tasks: six bytes of a part's hash, beside those that choose its bucket.
_SENT = np.dtype([("low", "u4"), ("high", "u2"), ("set", "u8")])
_SEEN = np.dtype([("shingle", "u8"), ("set", "u4")])
_NONE = np.zeros(0, np.uint64)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text: of ``words`` words, or of all if there are fewer."""
    for first, last, data, offsets in text_bytes(column):
        starts, ends, owner = word_spans(data, offsets)
        hashes = RangeHash(data, fold_case=True).of(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        shingles, of = shingle_hashes(hashes, owner, words)
        at = np.searchsorted(of, np.arange(last - first + 1))
        word_at = np.searchsorted(owner, np.arange(last - first + 1))
        for i in range(last - first):
            a, b = word_at[i], word_at[i + 1]
            if 0 < b - a < words:
                places = np.arange(b - a, dtype=np.uint64) + np.uint64(1000 * (b - a))
                yield mix(np.array([mix(hashes[a:b] + mix(places)).sum(dtype=np.uint64)]))
            else:
                own = np.sort(shingles[at[i] : at[i + 1]])
                yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def set_key(own: np.ndarray) -> np.uint64:
    """Hash of a whole set; equal sets, and practically only these, have the same."""
    return mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))]))[0]


@lru_cache(maxsize=8)
def size_levels(percent: int, largest: int) -> tuple[np.ndarray, list[int], list[int]]:
    """First size of each level, and for pairs whose smaller set is of the level the parts and how many can differ.

    The larger set of a pair at the threshold is of the same or the next level. More parts agree than
    a set usually leaves empty, so that empty parts, which strangers have in common, need no hash.
    """
    starts, parts, differing = [1], [], []
    while starts[-1] <= largest:
        start = starts[-1]
        starts.append(max(start + 1, (start - 1) * 100 // percent + 1))
        small = starts[-1] - 1
        differ = (100 - percent) * (small + small * 100 // percent) // (100 + percent)
        count = differ + 1
        for _ in range(20):
            empty = count * math.exp(-start / count)
            count = min(differ + 1 + math.ceil(empty + 3 * math.sqrt(empty)), 3 * differ // 2 + 4)
        parts.append(count if differ else 0)
        differing.append(differ)
    return np.array(starts), parts, differing


def set_level(size: int, percent: int) -> int:
    """The level of a set of this size."""
    return int(np.searchsorted(size_levels(percent, 1 << max(10, size.bit_length()))[0], size, side="right")) - 1


def without_common(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The set without the shingles in ``common``, which is sorted."""
    return own[common[np.minimum(np.searchsorted(common, own), len(common) - 1)] != own] if len(common) else own


def part_hashes(own: np.ndarray, percent: int, common: np.ndarray = _NONE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a set's parts with their level, for pairs in which it is the smaller and those in which it is the larger.

    The level is that of the whole set, the parts are those of the set without common shingles.
    """
    _, parts, differing = size_levels(percent, 1 << max(10, len(own).bit_length()))
    level, found, levels = set_level(len(own), percent), [], []
    own = without_common(own, common)
    mixed = mix(own)
    for k in range(max(level - 1, 0), level + 1):
        if not parts[k]:
            continue  # pairs of this size are equal sets
        part = ((own >> np.uint64(32)) * np.uint64(parts[k])) >> np.uint64(32)
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
        salt = np.uint64(k << 32)
        if len(cuts):
            found.append(mix(np.add.reduceat(mixed, cuts) + mix(part[cuts] + salt)))
        # Should all parts in which a pair agrees be empty, the first of them is among these.
        if (beyond := differing[k] + 1 - len(cuts)) > 0:
            empty = np.setdiff1d(np.arange(parts[k], dtype=np.uint64), part[cuts])[:beyond]
            found.append(mix(mix(empty + salt)))
        levels.append(np.full(sum(map(len, found)) - sum(map(len, levels)), k, dtype=np.uint64))
    return (np.concatenate(found), np.concatenate(levels)) if found else (np.zeros(0, np.uint64),) * 2


def common_shingles(docs: DataFrame, words: int, buckets: int) -> np.ndarray:
    """Sorted hashes of the shingles that most different sets contain, counted in a part of the texts."""
    some = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(COUNTED)) == 0)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own for own in shingle_sets(batch.column("text"), words) if len(own)]
            seen = np.zeros(sum(map(len, sets)), dtype=_SEEN)
            if len(seen):
                seen["shingle"] = np.concatenate(sets)
                seen["set"] = np.repeat([set_key(own) & np.uint64(0xFFFFFFFF) for own in sets], [len(own) for own in sets])
            rows = list(pack(seen["shingle"], seen, buckets))
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.binary())],
                names=["bucket", "records"],
            )

    def count(table: pa.Table) -> pa.Table:
        shingles, sets = np.unique(np.unique(unpack(table.column("records").to_pylist(), _SEEN))["shingle"], return_counts=True)
        often = sets >= COMMON
        return pa.table({"shingle": shingles[often].view(np.int64), "sets": sets[often].astype(np.int64)})

    packed = some.mapInArrow(emit, "bucket long, records binary")
    counted = packed.groupBy("bucket").applyInArrow(count, "shingle long, sets long")
    found = counted.orderBy(F.desc("sets"), "shingle").limit(_MOST_COMMON).select("shingle").toArrow()
    return np.sort(found.column("shingle").to_numpy().astype(np.int64).view(np.uint64))


def _neighbours(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) between sets that agree in a part: each set with the smallest such set.

    A set goes by its key xor the level of the part, so that each level has neighbourhoods of its own.
    """
    buckets = bucket_count(docs)
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words, buckets))

    def star(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs in order with the smallest set of each part."""
        pairs = np.unique(pairs)
        first = np.append(True, pairs["part"][1:] != pairs["part"][:-1]) if len(pairs) else np.zeros(0, bool)
        return pairs, np.maximum.accumulate(np.where(first, np.arange(len(pairs)), 0))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = [], []
            for own in shingle_sets(batch.column("text"), words):
                if len(own):
                    parts, levels = part_hashes(own, percent, common.value)
                    hashes.append(parts)
                    keys.append(set_key(own) ^ levels)
            pairs = np.zeros(sum(map(len, keys)), dtype=_PAIR)
            if len(pairs):
                pairs["part"], pairs["set"] = np.concatenate(hashes), np.concatenate(keys)
            # A part common in the batch leaves it once; its other sets are linked right here.
            pairs, hub = star(pairs)
            own = hub == np.arange(len(pairs))
            by_set = np.flatnonzero(own)[np.argsort(pairs["set"][own], kind="stable")]  # compresses better
            sent = np.zeros(len(by_set), dtype=_SENT)
            sent["low"], sent["high"] = pairs["part"][by_set] & np.uint64(0xFFFFFFFF), pairs["part"][by_set] >> np.uint64(48)
            sent["set"] = pairs["set"][by_set]
            rows = list(pack(pairs["part"][by_set] >> np.uint64(15), sent, buckets))  # by bits that are not sent
            local = np.unique(np.stack([pairs["set"][~own], pairs["set"][hub[~own]]], axis=1), axis=0)
            rows += [(-1 - int(local[0, 0] % np.uint64(buckets)), local.tobytes())] if len(local) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.binary())],
                names=["bucket", "records"],
            )

    def link(table: pa.Table) -> pa.Table:
        values = table.column("records").to_pylist()
        if table.column("bucket")[0].as_py() < 0:
            edges = np.frombuffer(b"".join(values), dtype=np.uint64).reshape(-1, 2)
        else:
            sent = unpack(values, _SENT)
            pairs = np.zeros(len(sent), dtype=_PAIR)
            pairs["part"] = sent["low"] | (sent["high"].astype(np.uint64) << np.uint64(32))
            pairs["set"] = sent["set"]
            pairs, hub = star(pairs)
            rest = hub != np.arange(len(pairs))
            edges = np.stack([pairs["set"][rest], pairs["set"][hub[rest]]], axis=1)
        edges = np.unique(edges, axis=0).view(np.int64)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    packed = docs.select("text").mapInArrow(emit, "bucket long, records binary")
    return packed.groupBy("bucket").applyInArrow(link, "a long, b long").where("a <> b").distinct()


class _Node:
    __slots__ = ("first", "last", "bits", "small", "large", "hidden", "left", "right")


class SignatureTree:
    """Similar pairs among some sets, as a forest: a pair already connected is not looked at again."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][0]))
        self.order, self.sets = order, [sets[i] for i in order]
        width = 1 << min(max(9, int(max(map(len, sets))).bit_length() + 1), 15)
        self.leaves = []
        for own in self.sets:
            marks = np.zeros(width, dtype=np.uint8)
            marks[(own & np.uint64(width - 1)).astype(np.int64)] = 1
            self.leaves.append(int.from_bytes(np.packbits(marks).tobytes(), "big"))
        self.parent = list(range(len(sets)))
        self.links: list[tuple[int, int]] = []

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def _build(self, first: int, last: int) -> _Node:
        node = _Node()
        node.first, node.last, node.left, node.right = first, last, None, None
        if last - first == 1:
            node.bits, node.small = self.leaves[first], len(self.sets[first])
            node.large, node.hidden = node.small, node.small - node.bits.bit_count()
        else:
            node.left, node.right = self._build(first, (first + last) // 2), self._build((first + last) // 2, last)
            node.bits = node.left.bits | node.right.bits
            node.small, node.large = node.left.small, node.right.large
            node.hidden = max(node.left.hidden, node.right.hidden)
        return node

    def _possible(self, x: _Node, y: _Node) -> bool:
        """Whether sets below the nodes can reach the threshold, by size and by most possible overlap."""
        least = max(x.small, y.small)
        if 100 * min(x.large, y.large) < self.percent * least:
            return False
        needed = self.percent * (x.small + y.small)
        return (100 + self.percent) * ((x.bits & y.bits).bit_count() + min(x.hidden, y.hidden)) >= needed

    def _joined(self, node: _Node) -> bool:
        root = self._root(node.first)
        return all(self._root(i) == root for i in range(node.first + 1, node.last))

    def _similar(self, i: int, j: int) -> bool:
        a, b = sorted((self.sets[i], self.sets[j]), key=len)
        shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
        return 100 * shared >= self.percent * (len(a) + len(b) - shared)

    def connect(self) -> list[tuple[int, int]]:
        """Links (positions in the given sets) that connect all that similarity connects."""
        self._within(self._build(0, len(self.sets)))
        return [(self.order[i], self.order[j]) for i, j in self.links]

    def _within(self, node: _Node) -> None:
        if node.left is not None:
            self._within(node.left)
            self._within(node.right)
            self._between(node.left, node.right, self._joined(node.left), self._joined(node.right))

    def _between(self, x: _Node, y: _Node, x_joined: bool, y_joined: bool) -> None:
        if (x_joined and y_joined and self._root(x.first) == self._root(y.first)) or not self._possible(x, y):
            return
        if x.left is None and y.left is None:
            if self._similar(x.first, y.first):
                self.parent[self._root(y.first)] = self._root(x.first)
                self.links.append((x.first, y.first))
        elif y.left is None or (x.left is not None and x.last - x.first >= y.last - y.first):
            self._between(x.left, y, x_joined or self._joined(x.left), y_joined)
            self._between(x.right, y, x_joined or self._joined(x.right), y_joined)
        else:
            self._between(x, y.left, x_joined, y_joined or self._joined(y.left))
            self._between(x, y.right, x_joined, y_joined or self._joined(y.right))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents connected by a Jaccard similarity of at least ``percent`` per cent.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Returns doc_id,
    n_shingles and component_id (the smallest doc_id of the group), one row for each input row.
    Texts with fewer words than a shingle are one shingle; texts without words have none and stay
    alone, each under its own id. Rows that repeat an id keep their own sets. Rows without an id are
    in no group and link none. No group is cut, and equal sets are compared as one.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(own), int(set_key(own).view(np.int64)) if len(own) else None) for own in shingle_sets(batch.column("text"), words)]
            sizes, keys = [n for n, _ in sets], [k for _, k in sets]
            levels = [set_level(n, percent) if n else None for n in sizes]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(levels, pa.int64()), batch.column("bytes")],
                names=["doc_id", "n_shingles", "set", "level", "bytes"],
            )

    sized = docs.withColumn("bytes", F.octet_length("text").cast("long"))
    schema = f"doc_id {id_type}, n_shingles long, set long, level long, bytes long"
    described = stage(sized.mapInArrow(describe, schema), "shingle-sets")
    edges = stage(_neighbours(docs, words, percent), "shared-parts")
    hoods = connected_components(edges).withColumnRenamed("root", "hood")
    one_each = described.groupBy("set", "level").agg(F.min("doc_id").alias("doc_id"), F.max("bytes").alias("bytes"))
    own_level, below = (F.col("set").bitwiseXOR(F.col("level") - k) for k in (0, 1))
    chosen = hoods.join(one_each.withColumn("node", F.explode(F.array(own_level, below))), "node")
    blocks = chosen.groupBy("hood").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("blocks"))
    chosen = stage(chosen.join(blocks, "hood").select("doc_id", "hood", "set", "blocks"), "neighbours")
    links = stage(_links(join_few(docs, chosen, "doc_id", "inner"), words, percent), "similar-pairs")
    groups = connected_components(links).withColumnRenamed("node", "set")
    joined = described.join(groups, "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = joined.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Similar pairs (a, b) of sets within each neighbourhood, enough to connect all."""

    def compare(table: pa.Table) -> pa.Table:
        sets: dict[int, np.ndarray] = {}
        wanted = set(table.column("set").to_pylist())
        for own in shingle_sets(table.column("text"), words):
            if len(own) and (key := int(set_key(own).view(np.int64))) in wanted:  # else another text of a repeated id
                sets[key] = own
        keys = list(sets)
        links = SignatureTree(list(sets.values()), percent).connect() if len(keys) > 1 else []
        return pa.table({"a": pa.array([keys[i] for i, _ in links], pa.int64()), "b": pa.array([keys[j] for _, j in links], pa.int64())})

    # Any two blocks of a large neighbourhood meet in one task; the usual one has a single block.
    own = F.pmod(F.xxhash64(F.lit("block"), "set"), F.col("blocks"))
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("blocks") - 1, F.lit(0))),
        lambda other: F.struct(F.least("own", other).alias("x"), F.greatest("own", other).alias("y")),
    )
    pairs = texts.withColumn("own", own).select("hood", "set", "text", F.inline(others))
    return pairs.groupBy("hood", "x", "y").applyInArrow(compare, "a long, b long")


def without_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document, the one with the smallest id, of each group that ``similar_groups`` finds.

    All columns are kept. Rows without an id stay. Of rows that repeat both id and text one stays;
    different texts with one id are different documents.
    """
    row = unused_name(docs, "row")
    own = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    docs = docs.withColumn(row, F.when(F.col("doc_id").isNotNull(), own))
    groups = stage(similar_groups(docs.select(F.col(row).alias("doc_id"), "text"), words, percent), "groups")
    groups = groups.withColumnRenamed("doc_id", row)
    copies = stage(groups.where(F.col(row) != F.col("component_id")).select(row).distinct(), "copies")
    firsts = groups.where(F.col(row) == F.col("component_id"))
    repeated = stage(firsts.groupBy(row).count().where("count > 1").select(row), "repeated-rows")
    kept = join_few(docs, copies, row, "left_anti")
    once = join_few(kept, repeated, row, "left_anti")
    return once.unionByName(join_few(kept, repeated, row, "left_semi").dropDuplicates([row])).drop(row)
