"""Column functions on small hand-built rows, including malformed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelflow.functions import (
    is_bad_number,
    pad_key,
    parse_date_text,
    parse_year_month,
    repair_date,
    strip_key,
    to_number,
)


def one_column(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def values(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_parse_date_text(spark):
    raw = ["2026-03-19", "20260319", "2026-03-19 10:00:00", "2026-02-30", "00000000", "2026",
           "N/A", "", None, " 2026-03-19"]
    got = values(one_column(spark, raw), parse_date_text("v"))
    d = dt.date(2026, 3, 19)
    assert got == [d, d, d, None, None, None, None, None, None, None]


def test_year_month_accepts_only_valid_months(spark):
    got = values(one_column(spark, ["202401", "202413", "2024", "20240", None, "2021"]), parse_year_month("v"))
    assert got == [dt.date(2024, 1, 1), None, None, None, None, None]


def test_to_number_rejects_anything_but_plain_decimals(spark):
    raw = ["12.5", " 7 ", "-3", "1.234,5", "nan", "N/A", "-", "", None, "1e5", ".5"]
    assert values(one_column(spark, raw), to_number("v")) == [
        12.5, 7.0, -3.0, None, None, None, None, None, None, None, 0.5]
    assert values(one_column(spark, raw), is_bad_number("v")) == [
        False, False, False, True, True, True, True, True, False, True, False]


def test_keys(spark):
    df = one_column(spark, ["10000010", "0010000010", "30", "123456789012", " 00042 ", "000"])
    assert values(df, pad_key("v", 10)) == [
        "0010000010", "0010000010", "0000000030", "123456789012", "000 00042 ", "0000000000"]
    assert values(df, strip_key("v")) == ["10000010", "10000010", "30", "123456789012", "42", ""]


def test_repair_date(spark):
    raw = [dt.date(1, 1, 1), dt.date(9999, 12, 31), dt.date(2027, 2, 28), dt.date(2026, 5, 1), None]
    df = spark.createDataFrame([(v,) for v in raw], "v date")
    got = values(df, repair_date("v", [dt.date(1, 1, 1), dt.date(9999, 12, 31)], 2027))
    assert got == [None, None, dt.date(2026, 2, 28), dt.date(2026, 5, 1), None]


def test_functions_stay_in_the_jvm(spark):
    df = one_column(spark, ["2026-01-01"]).select(parse_date_text("v"), to_number("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None


def test_cluster_settings_scale_partitions_with_input():
    from panelflow.session import cluster_settings

    small = cluster_settings(10 * 1024**3, executors=10, cores_per_executor=4)
    large = cluster_settings(100 * 1024**4, executors=1000, cores_per_executor=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 120
    assert int(large["spark.sql.shuffle.partitions"]) == 40_960
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_command_line_lists_every_job(capsys):
    from panelflow.__main__ import available_jobs, main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.strip().splitlines()
    assert len(listed) == len(available_jobs()) >= 80
    assert main(["no_such_job", "/in", "/out"]) == 2
