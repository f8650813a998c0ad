"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); nodes of a component share one root.

    Each round every node joins its smallest neighbour, if that is smaller, and the graph shrinks to
    the groups so made, until no edge is left. Nodes should be numbered at random (hashes), then a
    few rounds suffice whatever the shape. Self-loops and repeated edges are welcome.
    """
    labels = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stage(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "component-step")
        if labels is None:
            labels = step.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = labels.join(step, labels["root"] == step["a"], "left")
            labels = stage(moved.select("node", F.coalesce("to", "root").alias("root")), "component-labels")
        ends = edges.join(step, "a").select(F.col("to").alias("x"), "b")
        ends = ends.join(step.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
        edges = stage(ends.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "component-edges")
        if edges.isEmpty():
            return labels
