"""Incremental jobs over the replica's tables read as streams.

* Current state of order lines: the latest version of each (order, line) row.
* Document edges per order line: counts of distinct deliveries, invoices and other documents and
  the first and last edge time, robust to repeated and late edges.
* Documents per hour of creation and type, late edges included.

Every job runs a Structured Streaming query with a checkpoint (offsets and state), so a restart
resumes after the last committed micro-batch. Order lines are upserted by key
(``panelflow.streaming.upsert``); the other two write through ``panelflow.streaming.changelog``.
Either way a replayed batch changes nothing. Late rows are never dropped: none of the jobs sets a
watermark, and the merged results equal the same rule applied to the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelflow.config import SalesRules
from panelflow.sources.tables import SCHEMAS, table_path
from panelflow.streaming import changelog, upsert

ORDER_LINE = ["order_id", "line_no"]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reads one input table as a file stream with its declared schema.

    A table stored as a folder of Parquet files (``<name>.parquet`` or ``<name>``) is streamed
    file by file; a table stored as one file is picked out of ``data_dir`` with a glob filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return reader.parquet(f"{data_dir.rstrip('/')}/{name}")
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _run(query: DataFrame, writer, checkpoint: str, output_mode: str, available_now: bool) -> StreamingQuery:
    stream = query.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    stream = stream.foreachBatch(writer)
    stream = stream.trigger(availableNow=True) if available_now else stream
    return stream.start()


# Current state of order lines


def latest_rows(batch: DataFrame, key: Sequence[str] = ORDER_LINE) -> DataFrame:
    """Per key, the row with the latest ``changed_at``; ties go to the row greatest by the
    other columns in column order."""
    columns = batch.columns
    merged = changelog.greatest_per_key(batch, key, ["changed_at"])
    return merged.select(*columns)


def start_current_state(
    source: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upserts each micro-batch of order-line rows into the current-state table, which holds one row
    per order line."""

    def writer(batch: DataFrame, batch_id: int) -> None:
        upsert.upsert(batch, table, "order_id", latest_rows)

    return _run(source, writer, checkpoint, "append", available_now)


# Document edges per order line


def line_document_sets(source: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Streaming aggregation per order line: the sets of delivery, invoice and other document
    ids and the first and last edge time. Sets make repeated edges count once."""
    kind = F.col("target_type")
    return source.groupBy(*ORDER_LINE).agg(
        F.collect_set(F.when(kind == rules.delivery_edge, F.col("target_id"))).alias("d"),
        F.collect_set(F.when(kind == rules.invoice_edge, F.col("target_id"))).alias("i"),
        F.collect_set(
            F.when(~kind.isin(rules.delivery_edge, rules.invoice_edge), F.col("target_id"))
        ).alias("o"),
        F.min("created_at").alias("first_document_at"),
        F.max("created_at").alias("last_document_at"),
    ).select(
        *ORDER_LINE,
        F.size("d").cast("bigint").alias("deliveries"),
        F.size("i").cast("bigint").alias("invoices"),
        F.size("o").cast("bigint").alias("other_documents"),
        "first_document_at",
        "last_document_at",
    )


def start_line_documents(
    source: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the per-line sets in the query's state store and writes the lines each batch
    changed; the checkpoint holds the state, so a restart does not count an edge twice."""
    writer = changelog.batch_writer(table)
    return _run(line_document_sets(source), writer, checkpoint, "update", available_now)


def read_line_documents(spark: SparkSession, table: str) -> DataFrame:
    return changelog.latest_batch_rows(spark, table, ORDER_LINE)


# Documents per hour and type


def hour_start(c: str) -> Column:
    """The hour a zone-less event time falls in, built from its own fields so that the session
    time zone (and its daylight-saving changes) cannot move it."""
    t = F.col(c)
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), zero, zero)


def hourly_document_edges(source: DataFrame) -> DataFrame:
    """Distinct edges per hour of creation, type and document, as a streaming aggregation
    behind a streaming de-duplication of repeated edges."""
    hour = hour_start("created_at").alias("hour_start")
    edges = source.select(hour, "target_type", "target_id", *ORDER_LINE, "target_line")
    distinct = edges.dropDuplicates(
        ["hour_start", "target_type", "target_id", *ORDER_LINE, "target_line"]
    )
    return distinct.groupBy("hour_start", "target_type", "target_id").agg(
        F.count(F.lit(1)).alias("edges")
    )


def start_hourly_documents(
    source: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = changelog.batch_writer(table)
    return _run(hourly_document_edges(source), writer, checkpoint, "update", available_now)


def read_hourly_documents(spark: SparkSession, table: str) -> DataFrame:
    """Edges and distinct documents per hour and type from the latest per-document counts."""
    per_document = changelog.latest_batch_rows(spark, table, ["hour_start", "target_type", "target_id"])
    return per_document.groupBy("hour_start", "target_type").agg(
        F.sum("edges").cast("bigint").alias("edges"),
        F.count(F.lit(1)).alias("documents"),
    )


# Compaction: fold every committed batch into a snapshot so reads stay proportional to the
# state, not to the number of batches ever written.


def compact_line_documents(spark: SparkSession, table: str) -> int:
    return changelog.compact(
        spark, table, lambda rows: changelog.greatest_per_key(rows, ORDER_LINE, [changelog.BATCH])
    )


def compact_hourly_documents(spark: SparkSession, table: str) -> int:
    key = ["hour_start", "target_type", "target_id"]
    return changelog.compact(
        spark, table, lambda rows: changelog.greatest_per_key(rows, key, [changelog.BATCH])
    )
