"""Removes passages that stand earlier in the corpus, to the byte.

Every window of ``LENGTH`` bytes has an anchor: the stretch in it with the least hash, so equal
windows have equal anchors at the same place. Runs of windows with one anchor are units, and all
units with equal anchors meet in one task. Units with equal texts need no comparison: all but the
first are repeats. Where texts around an anchor differ, their windows are sorted by hashes of their
blocks, from the last block to the first, without changing the order of equals. Then equal windows
lie side by side; such an interval is a repeated string.

Around a line that very many documents share, one task could not hold all texts. There each task
keeps the earliest place of every window, and these are dealt out by a hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.records import bucket_count, pack, unpack
from panelflow.llm.staging import join_few, stage, unused_name
from panelflow.llm.text_arrays import RangeHash, text_bytes

#: Bytes of the shortest passage that counts, of the blocks it is sorted by, and of an anchor.
LENGTH, BLOCK, ANCHOR = 100, 25, 37
#: Windows cut at once; a place among them and their anchors fits the low bits of a hash.
_WINDOWS, _PLACE_BITS = 1 << 22, 23
#: Units that a task gathers before it looks for repeats among them.
_UNITS = 300_000
#: Differing texts around an anchor from which their windows are dealt out one by one.
MANY = 256
#: Windows that a task gathers before it looks for repeats among them, and their buckets for each one of texts.
_PLACES, _FINER = 1_000_000, 8
_UNIT = np.dtype([("anchor", "u4"), ("text", "u8"), ("doc", "i8"), ("start", "u4"), ("windows", "u1")])
_SPAN = np.dtype([("doc", "i8"), ("start", "u4"), ("windows", "u1"), ("anchor", "u4"), ("many", "?")])
_WINDOW = np.dtype([("text", "u8"), ("doc", "i8"), ("start", "u4")])
_TEXT = np.dtype([("doc", "i8"), ("start", "u4"), ("windows", "u1"), ("bytes", "u1", LENGTH + LENGTH - ANCHOR)])


def cut_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, windows, anchor hash and text hash of the units of texts laid end to end."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    ranges, reach = RangeHash(data), LENGTH - ANCHOR + 1
    grams, found, last = ranges.windows(ANCHOR), [], len(data) - LENGTH + 1
    for low in range(0, last, _WINDOWS):
        best = grams[low : min(low + _WINDOWS, last) + reach - 1] >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)
        best |= np.arange(len(best), dtype=np.uint64)
        step = 1
        while step < reach:  # reach is a power of two
            best = np.minimum(best[:-step], best[step:])
            step *= 2
        place = (best & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        new = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        found.append((new + low, place[new] + low))
    starts, anchors = (np.concatenate(part) for part in zip(*found))
    # A window may not run into the next text: begin anew at each text, end before its last bytes.
    heads = offsets[:-1][(np.diff(offsets) >= LENGTH) & (offsets[:-1] < last)]
    held = np.searchsorted(starts, heads, side="right") - 1
    new = starts[held] != heads
    starts, anchors = np.append(starts, heads[new]), np.append(anchors, anchors[held[new]])
    order = np.argsort(starts, kind="stable")
    starts, anchors = starts[order], anchors[order]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    stops = np.minimum(np.append(starts[1:], last), offsets[owner + 1] - LENGTH + 1)
    kept = stops > starts
    starts, stops, owner = starts[kept], stops[kept], owner[kept]
    texts = ranges.of(starts, stops + LENGTH - 1)
    return owner, starts - offsets[owner], stops - starts, grams[anchors[kept]], texts


def sort_windows(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows (starts of whole windows in ``data``) by the hashes of their blocks, and where
    among them a new interval of equal windows begins."""
    blocks = RangeHash(data).windows(BLOCK)
    order = np.arange(len(rows))
    for step in range(LENGTH - BLOCK, -1, -BLOCK):
        order = order[np.argsort(blocks[rows[order] + step], kind="stable")]
    new = np.ones(len(rows), dtype=bool)
    if len(rows):
        new[1:] = False
        for step in range(0, LENGTH, BLOCK):
            symbols = blocks[rows[order] + step]
            new[1:] |= symbols[1:] != symbols[:-1]
    return order, new


def _by_document(spans: np.ndarray, name: str) -> pa.Table:
    """One row for each document of the spans."""
    spans = spans[np.argsort(spans["doc"], kind="stable")]
    cuts = np.flatnonzero(np.append(True, spans["doc"][1:] != spans["doc"][:-1])) if len(spans) else np.zeros(0, np.int64)
    values = [spans[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(spans)))]
    return pa.table({"doc_id": spans["doc"][cuts], name: pa.array(values, pa.binary())})


def _first_of(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units ordered by anchor, text and place, and which are the first with their text."""
    units = units[np.lexsort((units["start"], units["doc"], units["text"], units["anchor"]))]
    first = np.ones(len(units), dtype=bool)
    first[1:] = (units["text"][1:] != units["text"][:-1]) | (units["anchor"][1:] != units["anchor"][:-1])
    # A repeated row of the same document is at the same place, not later.
    group = np.maximum.accumulate(np.where(first, np.arange(len(units)), 0))
    same = (units["doc"] == units["doc"][group]) & (units["start"] == units["start"][group])
    return units[first | ~same], first[first | ~same]


def _spans(units: np.ndarray, many: np.ndarray | bool = False) -> np.ndarray:
    spans = np.zeros(len(units), dtype=_SPAN)
    for name in ("doc", "start", "windows", "anchor"):
        spans[name] = units[name]
    spans["many"] = many
    return spans


def _by_anchor(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each unit among those with its anchor, and their number; units are ordered by anchor."""
    cuts = np.flatnonzero(np.append(True, units["anchor"][1:] != units["anchor"][:-1])) if len(units) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(cuts, len(units)))
    return np.arange(len(units)) - np.repeat(cuts, sizes), np.repeat(sizes, sizes)


def _places(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the spans: its span, and its place in it."""
    count = spans["windows"].astype(np.int64)
    owner = np.repeat(np.arange(len(spans)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def _settle(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of the windows with each text, and spans of those that stand later."""
    windows = windows[np.lexsort((windows["start"], windows["doc"], windows["text"]))]
    text, doc, start = windows["text"], windows["doc"], windows["start"].astype(np.int64)
    first = np.append(True, text[1:] != text[:-1]) if len(text) else np.zeros(0, bool)
    group = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    later = (doc != doc[group]) | (start != start[group])
    doc, start = doc[later], start[later]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    # Neighbouring windows form one span, as long as its count fits.
    run = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)) if len(doc) else np.zeros(0, bool)
    since = np.arange(len(run)) - np.maximum.accumulate(np.where(run, np.arange(len(run)), 0))
    heads = np.flatnonzero(since % 200 == 0)
    spans = np.zeros(len(heads), dtype=_SPAN)
    spans["doc"], spans["start"] = doc[heads], start[heads]
    spans["windows"] = np.diff(np.append(heads, len(run)))
    return windows[first], spans


def _packed(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([b for b, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.binary())],
        names=["bucket", "records"],
    )


def _compare_units(docs: DataFrame, buckets: int) -> DataFrame:
    """By document: units that are repeats, and units whose surroundings must be compared."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(zero_copy_only=False), []
            for first, last, data, offsets in text_bytes(batch.column("text")):
                owner, start, windows, anchor, text = cut_units(data, offsets)
                units = np.zeros(len(owner), dtype=_UNIT)
                units["doc"], units["start"], units["windows"] = ids[first + owner], start, windows
                units["anchor"], units["text"] = anchor & np.uint64(0xFFFFFFFF), text
                found.append(units)
                if last < len(ids) and sum(map(len, found)) < _UNITS:
                    continue
                # What repeats among these is settled here; only first units leave the task.
                units, first = _first_of(np.concatenate(found))
                found = []
                later, units = units[~first], units[first]
                # So many differing texts tell the anchor's task enough; the others need not go there.
                more = _by_anchor(units)[0] >= MANY
                spread, units = units[more], units[~more]
                rows = list(pack(units["anchor"].astype(np.uint64) << np.uint64(17), units, buckets))
                if len(later):
                    rows.append((-1 - int(later["doc"][0] % buckets), _spans(later).tobytes()))
                if len(spread):
                    rows.append((-1 - buckets - int(spread["doc"][0] % buckets), _spans(spread, True).tobytes()))
                yield _packed(rows)

    def judge(table: pa.Table) -> pa.Table:
        values = table.column("records").to_pylist()
        bucket = table.column("bucket")[0].as_py()
        if bucket < 0:
            removed, wanted = unpack(values, _SPAN), np.zeros(0, _SPAN)
            if bucket < -buckets:
                removed, wanted = wanted, removed
        else:
            units, first = _first_of(unpack(values, _UNIT))
            removed, units = _spans(units[~first]), units[first]
            texts = _by_anchor(units)[1]
            wanted = _spans(units, texts >= MANY)[texts > 1]
        both = _by_document(removed, "removed"), _by_document(wanted, "wanted")
        return pa.concat_tables(both, promote_options="default").select(["doc_id", "removed", "wanted"])

    packed = docs.mapInArrow(emit, "bucket long, records binary")
    return packed.groupBy("bucket").applyInArrow(judge, "doc_id long, removed binary, wanted binary")


def _joined(column: str) -> Column:
    """All binary values of a group end to end."""
    return F.collect_list(column).alias(column)


def _compare_texts(docs: DataFrame, wanted: DataFrame, buckets: int) -> DataFrame:
    """By document: windows of the wanted units that stand earlier in another unit."""

    def settled(found: list[np.ndarray]) -> pa.RecordBatch:
        windows, later = _settle(np.concatenate(found))
        rows = [(buckets + b, v) for b, v in pack(windows["text"], windows, buckets * _FINER)]
        if len(later):
            rows.append((-1 - int(later["doc"][0] % buckets), later.tobytes()))
        return _packed(rows)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for text, lists in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                if not lists or not text.is_valid:
                    continue
                spans = unpack(lists, _SPAN)
                data = np.concatenate([np.frombuffer(text.as_buffer(), np.uint8), np.zeros(2 * LENGTH, np.uint8)])
                spread, spans = spans[spans["many"]], spans[~spans["many"]]
                if len(spread):
                    owner, place = _places(spread)
                    windows = np.zeros(len(owner), dtype=_WINDOW)
                    windows["doc"], windows["start"] = spread["doc"][owner], spread["start"][owner] + place
                    windows["text"] = RangeHash(data).windows(LENGTH)[windows["start"]]
                    found.append(windows)
                    held += len(windows)
                    if held >= _PLACES:
                        yield settled(found)
                        found, held = [], 0
                if len(spans):
                    texts = np.zeros(len(spans), dtype=_TEXT)
                    for name in ("doc", "start", "windows"):
                        texts[name] = spans[name]
                    texts["bytes"] = data[spans["start"][:, None].astype(np.int64) + np.arange(_TEXT["bytes"].shape[0])]
                    yield _packed(list(pack(spans["anchor"].astype(np.uint64) << np.uint64(17), texts, buckets)))
        if found:
            yield settled(found)

    def judge(table: pa.Table) -> pa.Table:
        bucket, values = table.column("bucket")[0].as_py(), table.column("records").to_pylist()
        if bucket < 0:
            return _by_document(unpack(values, _SPAN), "removed")
        if bucket >= buckets:
            return _by_document(_settle(unpack(values, _WINDOW))[1], "removed")
        texts = unpack(values, _TEXT)
        text, place = _places(texts)
        order, new = sort_windows(np.ascontiguousarray(texts["bytes"]).ravel(), text * _TEXT["bytes"].shape[0] + place)
        interval = np.cumsum(new) - 1
        repeated = np.bincount(interval)[interval] > 1
        order = order[repeated]
        windows = np.zeros(len(order), dtype=_WINDOW)
        windows["text"], windows["doc"] = interval[repeated], texts["doc"][text[order]]
        windows["start"] = texts["start"][text[order]] + place[order]
        return _by_document(_settle(windows)[1], "removed")

    packed = docs.join(wanted, "doc_id", "left").select("text", "wanted").mapInArrow(emit, "bucket long, records binary")
    return packed.groupBy("bucket").applyInArrow(judge, "doc_id long, removed binary")


def _in_order(docs: DataFrame, place: str) -> DataFrame:
    """Adds each document's place in the corpus: its id, or a place of its own behind all others if
    different texts share the id."""
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("text"))
    shared = texts.groupBy("doc_id").agg(F.min("text").alias("least"), F.max("text").alias("most"))
    shared = stage(shared.where("least != most").select("doc_id", F.lit(True).alias(place)), "shared-ids")
    last = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    return join_few(docs, shared, "doc_id", "left").withColumn(place, F.when(F.col(place), last).otherwise(F.col("doc_id")))


def _removals(docs: DataFrame) -> DataFrame:
    """By document: the units and windows that are repeats."""
    buckets = bucket_count(docs)
    units = stage(_compare_units(docs.where(F.col("doc_id").isNotNull()), buckets), "repeated-units")
    wanted = units.where(F.col("wanted").isNotNull()).groupBy("doc_id").agg(_joined("wanted"))
    windows = _compare_texts(docs, wanted, buckets)
    removed = units.where(F.col("removed").isNotNull()).select("doc_id", "removed").unionByName(windows)
    return removed.groupBy("doc_id").agg(_joined("removed")).select("doc_id", "removed")


def _cut(text: pa.Scalar, lists: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
    """Bytes left of a text, and starts and ends of what was removed."""
    data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
    if not lists:
        return data, np.zeros((0, 2), np.int64)
    own = unpack(lists, _SPAN)
    depth = np.zeros(len(data) + 2 * LENGTH + 256, dtype=np.int32)
    np.add.at(depth, own["start"].astype(np.int64), 1)
    np.add.at(depth, own["start"].astype(np.int64) + own["windows"] + LENGTH - 1, -1)
    covered = np.cumsum(depth)[: len(data)] > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])).astype(np.int8)))
    return data[~covered], edges.reshape(-1, 2)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Drops every byte that a string of ``LENGTH`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller doc_id (a long), or in the same one further ahead.
    Strings are judged on the input, not on what is left, and never cross documents. Returns doc_id,
    n_bytes, ``kept`` (the remaining bytes, binary) and ``spans`` (start and end of each removed
    run). One row for each input row. NULL counts as an empty text; texts shorter than ``LENGTH``
    stay whole. Rows that repeat both id and text stand at the same place: neither is earlier than
    the other, and what is cut from one is cut from all. Different texts that share an id come after
    all other documents, each with a place of its own. Rows with a NULL id are neither searched nor
    changed.
    """
    docs = _in_order(docs.select("doc_id", "text"), "place")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            kept, spans = [], []
            for text, lists in zip(batch.column("text"), batch.column("removed").to_pylist()):
                data, edges = _cut(text, lists)
                kept.append(data.tobytes())
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
            sizes = [len(k) + sum(s["end"] - s["start"] for s in own) for k, own in zip(kept, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, kind)],
                names=["doc_id", "n_bytes", "kept", "spans"],
            )

    schema = "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>"
    removed = _removals(docs.select(F.col("place").alias("doc_id"), "text")).withColumnRenamed("doc_id", "place")
    return docs.join(removed, "place", "left").mapInArrow(cut, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with the repeats cut out of the texts as ``remove_repeats`` does.

    A character of which a cut leaves only some bytes is dropped.
    """
    names, place, removed = docs.columns, unused_name(docs, "place"), unused_name(docs, "removed")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _cut(text, lists)[0].tobytes().decode("utf-8", "ignore") if lists else text.as_py()
                for text, lists in zip(batch.column("text"), batch.column(removed).to_pylist())
            ]
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    placed = _in_order(docs, place)
    cuts = _removals(placed.select(F.col(place).alias("doc_id"), "text"))
    joined = placed.join(cuts.select(F.col("doc_id").alias(place), F.col("removed").alias(removed)), place, "left")
    return joined.mapInArrow(cut, docs.schema)
