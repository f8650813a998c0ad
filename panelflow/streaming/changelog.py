"""An idempotent, key-merged table written by Structured Streaming micro-batches.

Each micro-batch writes its rows into its own ``batch_id`` partition of ``<table>/changes`` with
dynamic partition overwrite. A batch that is replayed after a stop (it ran but its offsets were
not yet committed to the query checkpoint) rewrites exactly its own partition, so the table never
holds a partial or doubled batch. Readers merge the partitions by key with a deterministic rule,
which makes the result independent of how the input was split into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def changes_path(table: str) -> str:
    return f"{table.rstrip('/')}/changes"


def write_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Writes one micro-batch as the ``batch_id`` partition, replacing any earlier attempt."""
    (
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(changes_path(table))
    )


def batch_writer(table: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that optionally reduces each batch, then writes it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(prepare(batch) if prepare else batch, batch_id, table)

    return write


def snapshots_path(table: str) -> str:
    return f"{table.rstrip('/')}/snapshots"


def _latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """The last batch covered by a complete snapshot of the table, if any."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(snapshots_path(table))
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    covered = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            covered.append(int(name.split("=", 1)[1]))
    return max(covered) if covered else None


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the table to merge: the latest complete snapshot (tagged with the last batch it
    covers) and every batch written after it; older batches are pruned by their partition."""
    changes = spark.read.parquet(changes_path(table))
    upto = _latest_snapshot(spark, table)
    if upto is None:
        return changes
    snapshot = spark.read.parquet(f"{snapshots_path(table)}/upto={upto}").withColumn(
        BATCH, F.lit(upto).cast("bigint")
    )
    return snapshot.unionByName(changes.where(F.col(BATCH) > upto))


def compact(spark: SparkSession, table: str, merge) -> int:
    """Writes the merged state of everything committed so far as a new snapshot and returns
    the last batch it covers. Readers switch to it once it is complete; a rerun rewrites the
    same snapshot, so compaction can be repeated or interrupted safely."""
    rows = read_changes(spark, table)
    upto = rows.agg(F.max(BATCH)).first()[0]
    if upto == _latest_snapshot(spark, table):
        return upto  # nothing committed since the last snapshot
    merged = merge(rows.where(F.col(BATCH) <= upto))
    merged.drop(BATCH).write.mode("overwrite").parquet(f"{snapshots_path(table)}/upto={upto}")
    return upto


def greatest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (then by the remaining columns), as an
    aggregation with a map-side partial phase rather than a sort of each key's rows."""
    rest = [c for c in df.columns if c not in key and c not in order]
    ranked = list(order) + rest
    best: Column = F.max(F.struct(*ranked)).alias("best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col("best")[c].alias(c) for c in ranked])


def latest_batch_rows(spark: SparkSession, table: str, key: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch (for batches that carry a key's full value)."""
    merged = greatest_per_key(read_changes(spark, table), key, [BATCH])
    return merged.drop(BATCH)
