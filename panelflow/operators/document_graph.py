"""Transitive follow-on documents of each order line, by breadth-first search over joins.

A document line that is the target of one edge can be the source of another (a delivery line
invoiced later). Each round joins the newest frontier to the edges, keeps only document lines not
yet reached from the same root (an anti-join, which also stops cycles), and checkpoints the new
level so lineage stays one level deep. Rounds stop when a level is empty; their number is the
longest chain, not the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.sources.sinks import ensure_checkpoint_dir

ROOT = ["root_id", "root_line"]
NODE = ["node_id", "node_line"]


def _edges(flow: DataFrame) -> DataFrame:
    return flow.select(
        F.col("order_id").alias("src_id"),
        F.col("line_no").alias("src_line"),
        F.col("target_id").alias("node_id"),
        F.col("target_line").alias("node_line"),
        F.col("target_type").alias("doc_type"),
    ).distinct()


def _first_reach(rows: DataFrame, hops: int) -> DataFrame:
    """One row per root and document line, with the least type among the edges reaching it."""
    return rows.groupBy(*ROOT, *NODE).agg(F.min("doc_type").alias("doc_type")).withColumn(
        "hops", F.lit(hops)
    )


def document_chain_closure(flow: DataFrame) -> DataFrame:
    """Every document reachable from each root order line, with the fewest hops and the type
    of an edge reaching it at that distance (the least letter if several).

    Roots are source lines that are never a target. Chains may have any length: every round
    keeps only documents not reached before, so the search ends, cycles or not.
    """
    spark = flow.sparkSession
    ensure_checkpoint_dir(spark)
    edges = _edges(flow).checkpoint()
    targets = edges.select(F.col("node_id").alias("src_id"), F.col("node_line").alias("src_line"))
    roots = edges.select("src_id", "src_line").distinct().join(
        targets, ["src_id", "src_line"], "left_anti"
    )
    first = roots.join(edges, ["src_id", "src_line"]).select(
        F.col("src_id").alias("root_id"), F.col("src_line").alias("root_line"), *NODE, "doc_type"
    )
    frontier = _first_reach(first, 1).checkpoint()
    levels = [frontier]
    hops = 1
    while True:
        hops += 1
        step = frontier.select(*ROOT, F.col("node_id").alias("src_id"), F.col("node_line").alias("src_line"))
        reached = step.join(edges, ["src_id", "src_line"]).select(*ROOT, *NODE, "doc_type")
        visited = levels[0].select(*ROOT, *NODE)
        for level in levels[1:]:
            visited = visited.unionByName(level.select(*ROOT, *NODE))
        new = _first_reach(reached.join(visited, ROOT + NODE, "left_anti"), hops).checkpoint()
        if new.isEmpty():
            break
        levels.append(new)
        frontier = new
    reached_all = levels[0]
    for level in levels[1:]:
        reached_all = reached_all.unionByName(level)
    best = reached_all.groupBy(*ROOT, F.col("node_id").alias("document_id")).agg(
        F.min(F.struct("hops", "doc_type")).alias("b")
    )
    return best.select(
        F.col("root_id").alias("order_id"),
        F.col("root_line").alias("line_no"),
        "document_id",
        F.col("b.doc_type").alias("document_type"),
        F.col("b.hops").cast("int").alias("hops"),
    )
