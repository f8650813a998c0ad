"""The export and customs reports agree with the results they are made of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelflow import jobs
from panelflow.operators import customs as cus
from panelflow.sources.tables import read_table
from tests.frames import diff, same_rows, spark_rows


def test_export_report_repeats_the_line_and_order_results(spark, sf001):
    report = jobs.export_tracking_report(spark, sf001)
    window = jobs.export_lines_in_window(spark, sf001)
    assert report.count() == window.count()
    got = report.select("order_key", "line_key", "restored_m3", "origin", "stage", "planning", "deviation_days")
    volumes = jobs.blocked_line_volume(spark, sf001).select("restored_m3", "origin")
    assert spark_rows(got.select("restored_m3", "origin")) == spark_rows(volumes)
    stages = jobs.export_line_stage(spark, sf001).select("order_key", "line_key", "stage")
    assert spark_rows(got.select("order_key", "line_key", "stage")) == spark_rows(stages)
    planning = jobs.planning_compliance(spark, sf001).select("planning", "deviation_days")
    assert spark_rows(got.select("planning", "deviation_days")) == spark_rows(planning)
    orders = jobs.export_order_stage(spark, sf001).select(
        "order_key",
        F.col("stage").alias("order_stage"),
        F.col("shipments").alias("order_shipments"),
        F.col("shipped_share").alias("order_shipped_share"),
    )
    expected = report.select("order_key").join(orders, "order_key", "left")
    actual = report.select("order_key", "order_stage", "order_shipments", "order_shipped_share")
    a, b = spark_rows(actual), spark_rows(expected)
    assert same_rows(a, b), diff(a, b)


def test_run_notes_state_date_count_and_periods(spark, sf001):
    notes = {r["note_no"]: r["note"] for r in jobs.customs_run_notes(spark, sf001).collect()}
    detail = cus.customs_detail(read_table(spark, sf001, "customs_line"))
    stats = detail.agg(
        F.count(F.lit(1)).alias("n"),
        F.date_format(F.min("period"), "yyyy-MM").alias("lo"),
        F.date_format(F.max("period"), "yyyy-MM").alias("hi"),
    ).first()
    assert dt.date(2026, 6, 15).isoformat() in notes[1]
    assert str(stats["n"]) in notes[2] and stats["lo"] in notes[2] and stats["hi"] in notes[2]
    assert sorted(notes) == list(range(1, len(notes) + 1)) and len(notes) > 2


def test_customs_report_tables_are_derived_from_one_detail(spark, sf001):
    detail = jobs.customs_report(spark, sf001)
    assert detail.count() == jobs.customs_detail(spark, sf001).count()
    counts = {r["name"]: r["rows_written"] for r in jobs.report_publish(spark, sf001).collect()}
    assert counts["by_year"] == jobs.customs_summary_year(spark, sf001).count()
    assert counts["validation"] == jobs.customs_volume_validation(spark, sf001).count()
