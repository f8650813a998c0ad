"""Published tables, dated history and the incremental jobs: reruns, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from panelflow.operators import customs as cus
from panelflow.sources.sinks import write_partition
from panelflow.sources.tables import read_table
from panelflow.streaming import jobs as streams
from panelflow.streaming import upsert
from tests.frames import rows_of


def test_history_rewrites_only_its_date_also_without_rows(spark, scratch_dir):
    path = f"{scratch_dir}/history"
    schema = "as_of date, order_id string, line_no string, fulfilment string"

    def rerun(month: int, *states: str) -> set:
        day = dt.date(2026, month, 1)
        rows = spark.createDataFrame([(day, "1", "10", state) for state in states], schema)
        write_partition(rows, path, "as_of", day.isoformat())
        return {(r["as_of"], r["fulfilment"]) for r in spark.read.parquet(path).collect()}

    march = (dt.date(2026, 3, 1), "Pendiente")
    assert rerun(3, "Pendiente") == {march}
    assert rerun(4, "Pendiente") == {march, (dt.date(2026, 4, 1), "Pendiente")}
    assert rerun(4, "Cumplido") == {march, (dt.date(2026, 4, 1), "Cumplido")}
    assert rerun(4) == {march}


def test_quarantine_splits_every_row_once(spark, sf0001):
    customs = read_table(spark, sf0001, "customs_line")
    bad, good = cus.split_quarantine(customs)
    assert bad.count() + good.count() == customs.count()
    assert bad.where(F.col("reasons") == "").count() == 0
    assert good.columns == customs.columns


def _write_parts(spark, df, folder, parts):
    """Writes ``df`` as ``parts`` Parquet files in ``folder``, one file per part."""
    split = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        split.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_current_state_survives_restarts_and_replays(spark, sf0001, scratch_dir):
    items = read_table(spark, sf0001, "order_item")
    # Later versions of some rows, made up for the test: a new quantity and a later change time.
    updates = items.limit(40).withColumns(
        {
            "quantity": (F.col("quantity") + 1).cast("decimal(18,3)"),
            "changed_at": F.col("changed_at") + F.expr("INTERVAL 1 DAY"),
        }
    )
    source_dir = f"{scratch_dir}/source"
    _write_parts(spark, items, source_dir, 3)
    table, checkpoint = f"{scratch_dir}/state", f"{scratch_dir}/checkpoint"

    def run():
        stream = spark.readStream.schema(items.schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
        streams.start_current_state(stream, table, checkpoint).awaitTermination()

    run()
    _write_parts(spark, updates, source_dir, 2)
    run()
    run()
    # The stored table itself has one row per order line, and a replayed batch changes nothing.
    want = rows_of([tuple(r) for r in streams.latest_rows(items.unionByName(updates)).collect()])
    for _ in range(2):
        assert rows_of([tuple(r) for r in spark.read.parquet(table).select(*items.columns).collect()]) == want
        upsert.upsert(items.limit(5), table, "order_id", streams.latest_rows)


def test_upsert_recovers_rows_of_a_stopped_batch(spark, sf0001, scratch_dir):
    items = read_table(spark, sf0001, "order_item")
    table = f"{scratch_dir}/state"
    upsert.upsert(items, table, "order_id", streams.latest_rows)
    first = items.select(F.pmod(F.xxhash64("order_id"), F.lit(upsert.BUCKETS)).alias("b")).first()["b"]
    # The job stops after its merge was written, while a bucket of the table is being replaced.
    lost = items.where(F.pmod(F.xxhash64("order_id"), F.lit(upsert.BUCKETS)) == first)
    streams.latest_rows(lost).write.parquet(f"{table}_pending/stopped")
    lost.limit(0).write.mode("overwrite").parquet(f"{table}/bucket={first}")
    assert spark.read.parquet(table).count() < items.count()
    for _ in range(2):
        upsert.upsert(items.limit(1), table, "order_id", streams.latest_rows)
        stored = upsert.read(spark, table, items.schema)
        assert rows_of([tuple(r) for r in stored.collect()]) == rows_of([tuple(r) for r in streams.latest_rows(items).collect()])


def test_document_streams_equal_the_batch_rule(spark, sf0001, scratch_dir):
    flow = read_table(spark, sf0001, "doc_flow")
    source_dir = f"{scratch_dir}/flow"
    _write_parts(spark, flow, source_dir, 3)
    stream = spark.readStream.schema(flow.schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
    streams.start_line_documents(stream, f"{scratch_dir}/lines", f"{scratch_dir}/ck1").awaitTermination()
    stream = spark.readStream.schema(flow.schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
    streams.start_hourly_documents(stream, f"{scratch_dir}/hours", f"{scratch_dir}/ck2").awaitTermination()

    kind = F.col("target_type")
    want_lines = flow.groupBy("order_id", "line_no").agg(
        F.count_distinct(F.when(kind == "J", F.col("target_id"))).alias("deliveries"),
        F.count_distinct(F.when(kind == "M", F.col("target_id"))).alias("invoices"),
        F.count_distinct(F.when(~kind.isin("J", "M"), F.col("target_id"))).alias("other_documents"),
        F.min("created_at").alias("first_document_at"),
        F.max("created_at").alias("last_document_at"),
    )
    got_lines = streams.read_line_documents(spark, f"{scratch_dir}/lines").select(*want_lines.columns)
    assert rows_of([tuple(r) for r in got_lines.collect()]) == rows_of([tuple(r) for r in want_lines.collect()])

    # The wall-clock hour of the zone-less event time, computed independently of the job.
    hour = F.to_timestamp_ntz(F.date_format("created_at", "yyyy-MM-dd HH:00:00"))
    want_hours = flow.groupBy(hour.alias("hour_start"), "target_type").agg(
        F.count_distinct("order_id", "line_no", "target_id", "target_line").alias("edges"),
        F.count_distinct("target_id").alias("documents"),
    )
    got_hours = streams.read_hourly_documents(spark, f"{scratch_dir}/hours").select(*want_hours.columns)
    assert rows_of([tuple(r) for r in got_hours.collect()]) == rows_of([tuple(r) for r in want_hours.collect()])


def test_hour_start_ignores_the_session_time_zone(spark):
    rows = [(dt.datetime(2026, 4, 5, 0, 30),), (dt.datetime(2026, 9, 6, 23, 59, 59),)]
    df = spark.createDataFrame(rows, "created_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Santiago"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([r[0] for r in df.select(streams.hour_start("created_at")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == [dt.datetime(2026, 4, 5, 0), dt.datetime(2026, 9, 6, 23)]


def test_document_stream_compaction_keeps_results(spark, sf0001, scratch_dir):
    flow = read_table(spark, sf0001, "doc_flow")
    source_dir = f"{scratch_dir}/flow"
    _write_parts(spark, flow, source_dir, 2)
    for start, compact, read, name in (
        (streams.start_line_documents, streams.compact_line_documents, streams.read_line_documents, "lines"),
        (streams.start_hourly_documents, streams.compact_hourly_documents, streams.read_hourly_documents, "hours"),
    ):
        stream = spark.readStream.schema(flow.schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
        start(stream, f"{scratch_dir}/{name}", f"{scratch_dir}/ck_{name}").awaitTermination()
        before = rows_of([tuple(r) for r in read(spark, f"{scratch_dir}/{name}").collect()])
        compact(spark, f"{scratch_dir}/{name}")
        after = rows_of([tuple(r) for r in read(spark, f"{scratch_dir}/{name}").collect()])
        assert before == after
