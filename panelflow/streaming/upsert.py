"""A table with one stored row per key, updated by Structured Streaming micro-batches.

Rows lie in buckets of their key, and a batch rewrites only the buckets it touches. The merged rows
are first written whole to a folder of their own beside the table, then over the old buckets. A job
that stops between the two leaves that folder complete, and the next batch (the replayed one)
merges it in, so no stored row is lost. The merge rule must give the same result when a row comes twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
#: Buckets of a table. More make small batches cheaper and whole reads slower.
BUCKETS = 64


def _files(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def _unfinished(spark: SparkSession, pending: str) -> list[str]:
    """Complete merges whose way into the table was cut short."""
    fs, root = _files(spark, pending)
    path = spark._jvm.org.apache.hadoop.fs.Path
    if not fs.exists(root):
        return []
    folders = [status.getPath() for status in fs.listStatus(root)]
    return [str(f) for f in folders if fs.exists(path(f, "_SUCCESS")) and not fs.exists(path(f, "_MERGED"))]


def upsert(batch: DataFrame, table: str, key: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merges the rows of ``batch`` into the table; ``merge`` reduces rows to one per key."""
    spark, pending = batch.sparkSession, f"{table.rstrip('/')}_pending"
    columns = batch.columns
    earlier = _unfinished(spark, pending)
    rows = batch
    for folder in earlier:
        rows = rows.unionByName(spark.read.schema(batch.schema).parquet(folder))
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    touched = [r[0] for r in rows.select(bucket).distinct().collect()]  # no more than BUCKETS
    if not touched:
        return
    fs, stored = _files(spark, table)
    if fs.exists(stored):
        rows = rows.unionByName(read(spark, table, batch.schema, touched))
    own = f"{pending}/{uuid.uuid4().hex}"
    merge(rows).select(*columns).write.parquet(own)
    merged = spark.read.schema(batch.schema).parquet(own).withColumn(BUCKET, bucket)
    merged.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(table)
    for folder in earlier:
        _, path = _files(spark, f"{folder}/_MERGED")
        fs.createNewFile(path)
    fs.delete(_files(spark, own)[1], True)  # written above


def read(spark: SparkSession, table: str, schema, buckets: list[int] | None = None) -> DataFrame:
    """The stored rows, one per key."""
    rows = spark.read.parquet(table)
    if buckets is not None:
        rows = rows.where(F.col(BUCKET).isin(buckets))
    return rows.select(*schema.fieldNames())
