"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows of a group are numbered in order, and the digits of that number (base 16) say where a row
stands in the tree. Blocks of 4,096 rows are nested into one row each, digit by digit, every
grouping wrapping the structs of the one before with their common digest. One exchange serves all
groupings of a block, and its proofs come out by exploding it again. Only the digests of the blocks,
one for thousands of rows, go on to the next round, and their own proofs come back to the blocks the
same way. No step holds more than a block, however many rows a group has.

A node's digest is the SHA-256 of its children's digests as hexadecimal text. Groups form a tree of
their own in the same manner, in the order of their names, NULL first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.staging import stage

FAN = 16
#: Digits that one nested row holds.
DIGITS = 3
BLOCK = FAN**DIGITS


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as its length in UTF-8 bytes, a colon and its text; NULL as ``-``."""
    texts = [field.cast("string") for field in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof as one text, from the row up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each node's ``rank`` in its group, from 0, and the group's ``size``.

    Rows are sorted across tasks by value ranges, so a group of any size spreads over many tasks; a
    row's number is its place in its task plus the rows of its group in the tasks before.
    """
    spread = nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    placed = stage(spread.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("run", F.struct("group", F.shiftright("at", 33).alias("task")))
    runs = placed.groupBy("run").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("run.group")
    before = F.sum("rows").over(group.orderBy("run.task")) - F.col("rows")
    runs = runs.select("run", (before - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("size"))
    joined = placed.join(runs, "run").withColumn("rank", F.col("at") + F.col("shift"))
    return joined.select("group", "rank", "size", "digest", "row")


def _nested(nodes: DataFrame) -> DataFrame:
    """One row for each block: its nodes as nested lists, with the block's digest."""
    digits = [F.shiftright("rank", 4 * k).bitwiseAND(FAN - 1).cast("int").alias(f"digit{k}") for k in range(DIGITS)]
    node = F.struct("digest", F.col("row").alias("inner")).alias("node")
    level = nodes.select("group", "size", F.shiftright("rank", 4 * DIGITS).alias("block"), *digits, node)
    level = level.repartition("group", "block")
    for k in range(DIGITS):
        above = [f"digit{j}" for j in range(k + 1, DIGITS)]
        children = F.sort_array(F.collect_list(F.struct(F.col(f"digit{k}").alias("digit"), F.col("node.digest").alias("digest"), "node.inner")))
        level = level.groupBy("group", "size", "block", *above).agg(F.transform(children, lambda c: c.dropFields("digit")).alias("inner"))
        joint = F.sha2(F.array_join(F.col("inner.digest"), ""), 256)
        digest = F.when(F.col("size") > FAN**k, joint).otherwise(F.col("inner")[0]["digest"])
        level = level.select("group", "size", "block", *above, F.struct(digest.alias("digest"), "inner").alias("node"))
    return level.select("group", "size", "block", "node.*")


def _step(digests: Column, place: Column) -> Column:
    """The siblings of the node at a place (from 0) of its run."""
    left, right = F.slice(digests, 1, place), F.slice(digests, place + 2, FAN)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _proved(blocks: DataFrame) -> DataFrame:
    """Takes blocks apart again; each node gets its siblings on every level, then those of its block."""
    level = blocks.withColumn("path", F.col("above"))
    for k in reversed(range(DIGITS)):
        placed = F.transform("inner", lambda node, i: F.struct(node.alias("node"), _step(F.col("inner.digest"), i).alias("step")))
        level = level.withColumn("one", F.explode(placed))
        path = F.when(F.col("size") > FAN**k, F.concat(F.array("one.step"), "path")).otherwise(F.col("path"))
        level = level.select("size", "subroot", "root", path.alias("path"), F.col("one.node.digest").alias("digest"), F.col("one.node.inner").alias("inner"))
    return level.select("digest", F.col("inner").alias("row"), "subroot", "path", "root")


def _rooted(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Digest, row, group's digest, proof and root of every numbered node; ``crown`` proves the groups."""
    blocks = stage(_nested(nodes), "manifest-blocks")
    key = F.struct("group", "block")
    tops = blocks.select("group", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest", key.alias("row"))
    single = blocks.where(F.col("size") > BLOCK).isEmpty()
    above = crown(tops) if single else _rooted(tops, crown)
    above = above.select(F.col("row").alias("key"), "subroot", F.col("path").alias("above"), "root")
    return _proved(blocks.withColumn("key", key).join(above, "key"))


def _single_root(tops: DataFrame) -> DataFrame:
    none = F.array().cast("array<struct<left:string,right:string>>")
    return tops.select("digest", "row", F.col("digest").alias("subroot"), none.alias("path"), F.col("digest").alias("root"))


def _group_tree(tops: DataFrame) -> DataFrame:
    """Joins the digests of all groups to one root."""
    named = tops.select(F.lit(0).alias("group"), "digest", F.struct("row", F.col("group").alias("name")).alias("row"))
    proved = _rooted(_numbered(named, ["row.name"]), _single_root)
    return proved.select("digest", "row.row", F.col("digest").alias("subroot"), "path", "root")


def prove_rows(docs: DataFrame, digest: Column, group: str, order: str, carry: Sequence[Column] = ()) -> DataFrame:
    """Digest and proof of every row, with the digests of its group and of the whole table.

    Returns ``order``, ``leaf``, ``subroot``, ``root``, ``path`` (a list of steps, from the row up,
    each with the digests to the ``left`` and ``right`` joined) and the named columns of ``carry``.
    Rows with one ``order`` value stand by their digests. NULL in any column is a value like others,
    repeated rows have a place each, and an empty table gives an empty result.
    """
    spare = F.monotonically_increasing_id().alias("spare")  # parts equal rows when they are many
    row = F.struct(F.col(f"`{order}`").alias("key"), F.struct(F.lit(True), *carry).alias("carry"), spare)
    leaves = stage(docs.select(F.col(f"`{group}`").alias("group"), digest.alias("digest"), row.alias("row")), "manifest-leaves")
    proved = _rooted(_numbered(leaves, ["row.key", "digest", "row.spare"]), _group_tree)
    carried = proved.schema["row"].dataType["carry"].dataType.names[1:]
    return proved.select(
        F.col("row.key").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "path",
        *[F.col(f"row.carry.`{name}`") for name in carried],
    )
