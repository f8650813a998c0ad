"""Runs for a chosen date and company, from Python and the command line, and files for spreadsheets."""

from __future__ import annotations

import datetime as dt

import pytest

from panelflow import __main__ as command_line
from panelflow.plans.sales import SalesPlan
from panelflow.sources.sinks import read_csv, write_csv
from panelflow.sources.tables import Tables


def test_csv_keeps_every_text(spark, scratch_dir):
    texts = ["plain", "", None, " spaces ", 'quo"te', '"', "a,b", "line\nbreak", "return\r\nboth", "\r", "\\", '\\"', "ñandú é", "#", "'", "null", ";\t"]
    rows = [(i, text, float(i) / 3 if i % 2 else None) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "n int, text string, value double")
    for _ in range(2):  # the second run replaces the first
        write_csv(df, scratch_dir)
    assert sorted(tuple(r) for r in read_csv(spark, scratch_dir, df.schema).collect()) == rows


def test_report_lines_are_not_exchanged_by_order_again(spark, sf0001, scratch_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = SalesPlan(Tables(spark, sf0001), dt.date(2026, 6, 15), stage_dir=scratch_dir).report()
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(material_id" in plan
    assert "hashpartitioning(order_id" not in plan


def test_command_line_passes_dates_and_companies(spark, sf0001, scratch_dir):
    assert {"daily_reports", "fulfilment_changes"} <= set(command_line.available_jobs())
    for day in ("2026-06-01", "2026-06-08"):
        assert command_line.main(["fulfilment_changes", sf0001, f"{scratch_dir}/{day}", "--report-date", day]) == 0
        dates = {r.report_date for r in spark.read.parquet(f"{scratch_dir}/{day}").select("report_date").distinct().collect()}
        assert dates <= {dt.date.fromisoformat(day)}
    with pytest.raises(SystemExit):
        command_line.main(["order_deadlines", sf0001, f"{scratch_dir}/x", "--company", "VETALCO"])
