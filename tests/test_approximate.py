"""Approximate views stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelflow import jobs
from panelflow.operators import customs as cus
from panelflow.sources.tables import read_table


def _rank_ok(values: list[float], returned: float, q: float) -> bool:
    """Whether ``returned`` is a value of the group whose rank is within 1% of the exact rank."""
    ordered = sorted(values)
    n = len(ordered)
    exact = max(1, math.ceil(q * n))
    slack = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(ordered) if v == returned]
    return any(abs(r - exact) <= slack + 1e-9 for r in ranks)


def test_price_quartiles_are_within_one_percent_of_rank(spark, sf001):
    customs = cus.coerce_measures(read_table(spark, sf001, "customs_line")).withColumn(
        "year", F.year(cus.parse_year_month("month"))
    )
    prices = customs.where(
        (F.col("net_kg") > 0) & F.col("fob_usd").isNotNull() & F.col("year").isNotNull()
        & F.col("destination").isNotNull()
    ).groupBy("destination", "year").agg(F.collect_list(F.col("fob_usd") / F.col("net_kg")).alias("p"))
    exact = {(r["destination"], r["year"]): r["p"] for r in prices.collect()}
    got = jobs.customs_price_quantiles(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["destination"], r["year"])]
        assert r["rows"] == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, r[col], q), (r["destination"], r["year"], col)


def test_dispatch_quantiles_are_within_one_percent_of_rank(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ("order_header", "order_item", "doc_flow", "delivery")}
    from panelflow.operators import documents

    shipped = documents.delivery_rollup(t["doc_flow"], t["delivery"]).where("last_goods_issue IS NOT NULL")
    days = (
        t["order_item"].join(shipped, ["order_id", "line_no"])
        .join(t["order_header"].select("order_id", "created"), "order_id")
        .groupBy("plant", F.trunc("created", "month").alias("month"))
        .agg(F.collect_list(F.datediff("last_goods_issue", "created")).alias("d"))
    )
    exact = {(r["plant"], r["month"]): r["d"] for r in days.collect()}
    got = jobs.dispatch_lead_time_quantiles(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["plant"], r["month"])]
        assert r["lines"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p90"], 0.9)


def test_distinct_customers_within_five_percent_and_exact_when_few(spark, sf001):
    header = read_table(spark, sf001, "order_header")
    items = read_table(spark, sf001, "order_item")
    ship_to = header.select(
        "order_id",
        F.trunc("created", "month").alias("month"),
        F.explode(F.filter("partners", lambda p: (p["line_no"] == "000000") & (p["role"] == "WE"))).alias("p"),
    )
    exact = (
        items.join(ship_to, "order_id")
        .groupBy("material_id", "month")
        .agg(F.count_distinct("p.customer_id").alias("exact"))
    )
    got = jobs.approx_customers_by_material_month(spark, sf001).join(exact, ["material_id", "month"], "full")
    rows = got.collect()
    assert all(r["customers"] is not None and r["exact"] is not None for r in rows)
    for r in rows:
        if r["exact"] < 20:
            assert r["customers"] == r["exact"]
        else:
            assert abs(r["customers"] - r["exact"]) <= 0.05 * r["exact"]


def test_top_exporters_rank_ten_at_most_with_ties_to_smaller_id(spark, sf001):
    top = jobs.customs_top_exporters(spark, sf001)
    w = Window.partitionBy("destination", "year").orderBy("rank")
    checked = top.withColumn("prev_fob", F.lag("fob_usd").over(w)).withColumn(
        "prev_id", F.lag("tax_id").over(w)
    )
    bad = checked.where(
        (F.col("rank") > 10)
        | (F.col("prev_fob") < F.col("fob_usd"))
        | ((F.col("prev_fob") == F.col("fob_usd")) & (F.col("prev_id") > F.col("tax_id")))
    )
    assert bad.count() == 0
