"""Interleaving of sources in proportion to target weights.

Each source's documents are cut into blocks of equal volume. A block is released, and must be
placed, within the window of slots that its source's weight gives it; in each slot the released
block with the earliest deadline is placed. After any number of slots each source is less than one
block away from its share. When a source runs out, the others share its slots by their weights.

Light sources are pooled with others of like volume, so that the schedule stays small however many
there are. A pool weighs as much as its sources together and takes slots as a source does. Within
it the documents of its sources are due by the same rule, each when its source's weight has paid for
those before it, and fill the pool's slots in that order.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.staging import stage

#: Ranges of hash values in which the documents of a source are numbered side by side.
RANGES = 4096
#: Slots of a period (about), and the share of all weights from which a source has slots of its own.
PERIOD, OWN_SHARE = 400, 0.02
#: A source weighs as this power of its volume, unless its weight is given.
TEMPER = 0.5


def block_slots(parts: Mapping[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks within one period of as many slots as there are parts.

    Block j of a source with p of q parts is released at floor(j * q / p) and due by
    ceil((j + 1) * q / p).
    """
    period = sum(parts.values())
    slots: dict[str, list[int]] = {name: [] for name in parts}
    waiting = sorted((0, name) for name in parts)  # by release
    ready: list[tuple[int, str]] = []  # by deadline
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, name = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(slots[name]) + 1) * period // parts[name]), name))
        _, name = heapq.heappop(ready)
        slots[name].append(slot)
        if len(slots[name]) < parts[name]:
            heapq.heappush(waiting, (len(slots[name]) * period // parts[name], name))
    return slots


def plan_phases(parts: Mapping[str, int], blocks: Mapping[str, int]) -> list[dict]:
    """Rows that place every block: within a phase the same sources take part, period after period.

    Each row is one block of a source's period: its remainder, and where the phase begins and ends.
    """
    left, done = {name: n for name, n in blocks.items() if n > 0}, dict.fromkeys(blocks, 0)
    rows, start = [], 0
    while left:
        own = {name: parts[name] for name in left}
        slots, period = block_slots(own), sum(own.values())
        length = min((n - 1) // own[g] * period + slots[g][(n - 1) % own[g]] + 1 for g, n in left.items())
        for name in list(left):
            placed = length // period * own[name] + sum(s < length % period for s in slots[name])
            if placed:
                rows += [
                    {"name": name, "from": done[name], "to": done[name] + placed, "parts": own[name],
                     "period": period, "start": start, "remainder": r, "slot": slot}
                    for r, slot in enumerate(slots[name][:placed])
                ]
            done[name] += placed
            left[name] -= placed
            if not left[name]:
                del left[name]
        start += length
    return rows


def _volume(size: Column | None) -> Column:
    return F.greatest(F.coalesce(size if size is not None else F.lit(1), F.lit(0)), F.lit(1)).cast("long")


def source_volumes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Volume of every source; rows without a source are one, too."""
    return stage(docs.groupBy("source").agg(F.sum(_volume(size)).alias("volume")), "source-volumes")


def tempered_parts(volumes: DataFrame) -> tuple[dict[str | None, int], int]:
    """Whole-numbered weights of the heavier sources, and that of all others together."""
    weights = volumes.select("source", F.pow("volume", F.lit(TEMPER)).alias("weight"))
    whole = weights.agg(F.sum("weight")).first()[0] or 1.0
    own = {r["source"]: r["weight"] / whole for r in weights.where(F.col("weight") >= OWN_SHARE * whole).collect()}
    return {name: round(PERIOD * x) for name, x in own.items()}, max(1, round(PERIOD * (1 - sum(own.values()))))


def _pools(others: DataFrame, parts: int) -> list[dict]:
    """Pools of sources of like volume, which run out at about the same time, and their share of the parts.

    Each has its largest source's volume as ``top``; it holds the sources above the last pool's.
    """
    tiers = others.groupBy(F.floor(F.log2("volume") / 2).alias("tier")).agg(
        F.sum("volume").alias("volume"), F.max("volume").alias("top"), F.sum(F.pow("volume", F.lit(TEMPER))).alias("weight")
    ).orderBy("tier").collect()
    whole, pools = sum(t["weight"] for t in tiers), []
    for tier in tiers:
        if not pools or parts * pools[-1]["weight"] >= 2 * whole:  # lighter ones go with the next
            pools.append({"volume": 0, "weight": 0.0})
        pools[-1] = {"volume": pools[-1]["volume"] + tier["volume"], "weight": pools[-1]["weight"] + tier["weight"], "top": tier["top"]}
    return [pool | {"parts": max(1, round(parts * pool["weight"] / whole))} for pool in pools]


def _courses(others: DataFrame) -> DataFrame:
    """How much of each pool is placed by each of ``RANGES`` moments: (pool, moment, done, more).

    A source is used up evenly until its ``end``, all sources side by side. ``more`` is what the time
    up to the next moment adds.
    """
    ended = F.ceil(F.col("end") * RANGES)
    steps = others.groupBy("pool", ended.alias("moment")).agg(F.sum("volume").alias("volume"), F.sum(F.col("volume") / F.col("end")).alias("rate"))
    idle = steps.select("pool").distinct().withColumn("moment", F.explode(F.sequence(F.lit(0), F.lit(RANGES))))
    steps = idle.join(steps, ["pool", "moment"], "left").fillna(0, ["volume", "rate"])
    by = Window.partitionBy("pool").orderBy("moment")
    ahead = F.coalesce(F.sum("rate").over(by.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    done = F.sum("volume").over(by.rowsBetween(Window.unboundedPreceding, 0)) + F.col("moment") / RANGES * ahead
    steps = steps.select("pool", "moment", done.alias("done"))
    return steps.withColumn("more", F.lead("done").over(by) - F.col("done"))


def mix_sources(
    docs: DataFrame, parts: Mapping[str | None, int], block: int, size: Column | None = None, rest: int = 1,
    volumes: DataFrame | None = None,
) -> DataFrame:
    """Orders all documents so that every stretch holds the sources by weight.

    ``parts`` gives whole-numbered weights by source (None: rows without one); the other sources
    share ``rest`` parts by their tempered volumes. ``size`` is a document's volume (1 unless given),
    ``block`` the volume of a block, and ``volumes`` the result of ``source_volumes`` if it is at
    hand. Returns every input row with all its columns plus ``mix_slot`` (place of its block in the
    mix) and ``mix_offset`` (its place within its source or pool), sorted by both; columns of these
    names are replaced. Within a source the order is that of a hash of id and text, so repeated
    rows and ties get neighbouring places. A document larger than a block takes the slots that it
    fills. An empty table gives an empty result.
    """
    docs = docs.drop("mix_slot", "mix_offset")
    volumes = source_volumes(docs, size) if volumes is None else volumes
    label = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # of a source; NULL has one, too
    finer = max(1, PERIOD // (sum(parts.values()) + rest))
    weights = {"" if name is None else f"={name}": n * finer for name, n in parts.items()}
    named = label.isin(*weights) if weights else F.lit(False)
    amounts = {r[0]: r[1] for r in volumes.where(named).select(label, "volume").collect()}
    others = volumes.where(~named).select(label.alias("label"), "volume")
    pool, top = F.lit(None).cast("string"), F.lit(None).cast("long")
    for number, own in reversed(list(enumerate(_pools(others, rest * finer)))):
        weights[f"~{number}"], amounts[f"~{number}"] = own["parts"], own["volume"]
        inside = F.col("volume") <= own["top"]
        pool, top = F.when(inside, F.lit(f"~{number}")).otherwise(pool), F.when(inside, F.lit(own["top"])).otherwise(top)
    others = others.select("label", "volume", pool.alias("pool"), F.pow(F.col("volume") / top, F.lit(1 - TEMPER)).alias("end"))

    # Each source is cut into ranges of hash values of about a block, and its rows are numbered range
    # by range. Sources with slots of their own have no partner in the join with the light ones;
    # their rows are dealt out evenly there.
    place = F.xxhash64(F.lit("mix"), "doc_id", "text")
    alone = F.when(named, F.concat(F.lit("~"), place.cast("string"))).otherwise(label)
    rows = docs.select(F.struct("*").alias("row"), label.alias("label"), _volume(size).alias("size"), place.alias("place"), alone.alias("alone"))
    rows = rows.join(others.withColumnRenamed("label", "alone"), "alone", "left")
    ranges = F.least(F.coalesce(F.ceil(F.col("volume") / block), F.lit(RANGES)), F.lit(RANGES))
    fine = F.shiftrightunsigned("place", 64 - RANGES.bit_length() + 1)
    rows = rows.withColumn("range", F.floor(fine * ranges / RANGES))
    before = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("label", "range").agg(F.sum("size").alias("before"))
    sums = sums.withColumn("before", F.coalesce(F.sum("before").over(before), F.lit(0)))
    own = Window.partitionBy("label", "range").orderBy("place", "row.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    offset = F.col("before") + F.sum("size").over(own) - F.col("size")
    rows = rows.join(sums, ["label", "range"]).withColumn("offset", offset)

    # A document of a light source is due when the source's weight has paid for those before it, and
    # for a part of it that differs by source, so that sources of equal volume take turns.
    paid = F.col("offset") + F.col("size") * F.pmod(F.xxhash64("label"), F.lit(1024)) / 1024
    due = paid / F.col("volume") * F.col("end") * RANGES
    rows = rows.withColumn("due", due).withColumn("moment", F.floor("due"))
    rows = rows.join(F.broadcast(_courses(others)), ["pool", "moment"], "left")  # bounded by pools and moments
    within = F.floor(F.col("done") + (F.col("due") - F.col("moment")) * F.col("more"))
    rows = rows.select("row", F.coalesce("pool", "label").alias("group"), F.coalesce(within, "offset").alias("mix_offset"))
    rows = rows.withColumn("number", F.floor(F.col("mix_offset") / block))
    blocks = {name: -(-volume // block) for name, volume in amounts.items()}
    kind = "array<struct<name:string,from:long,to:long,parts:long,period:long,start:long,remainder:long,slot:long>>"
    plan = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan_phases(weights, blocks))), kind)))
    turn = F.col("number") - F.col("from")
    placed = rows.join(
        F.broadcast(plan),  # bounded by the groups and their parts
        (F.col("group") == F.col("name")) & (F.col("number") >= F.col("from"))
        & (F.col("number") < F.col("to")) & (turn % F.col("parts") == F.col("remainder")),
    )
    slot = F.col("start") + F.floor(turn / F.col("parts")) * F.col("period") + F.col("slot")
    return placed.select("row.*", slot.alias("mix_slot"), "mix_offset").orderBy("mix_slot", "mix_offset")
