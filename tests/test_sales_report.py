"""The staged sales report agrees with the rule sets computed one by one."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelflow import jobs
from tests.frames import diff, same_rows, spark_rows

CORE = [
    "order_id", "line_no", "ship_to", "material_id", "quantity", "valid_until", "preferred",
    "zone", "shipment_status", "on_time", "fulfilment", "closure", "band", "line_m3", "coverage",
    "positioning", "repack_flag", "invoiced",
]
LINE = ["order_id", "line_no"]


def test_core_table_joins_the_line_level_results(spark, sf001):
    items = spark.read.parquet(f"{sf001}/order_item.parquet").select(*LINE, "material_id", "quantity")
    pieces = (
        jobs.scoped_order_lines(spark, sf001).select(*LINE)
        .join(items, LINE)
        .join(jobs.order_deadlines(spark, sf001).select("order_id", "valid_until", "preferred"), "order_id")
        .join(jobs.line_shipment_status(spark, sf001).select(*LINE, "shipment_status"), LINE)
        .join(jobs.on_time_status(spark, sf001), LINE)
        .join(jobs.line_fulfilment(spark, sf001), LINE)
        .join(jobs.closure_category(spark, sf001), LINE)
        .join(jobs.ageing_band(spark, sf001).select(*LINE, "band"), LINE)
        .join(jobs.line_measures(spark, sf001).select(*LINE, "line_m3"), LINE)
        .join(jobs.stock_coverage(spark, sf001).select(*LINE, "coverage"), LINE)
        .join(jobs.line_repack(spark, sf001).select(*LINE, "repack_flag"), LINE)
        .join(jobs.invoice_rollup(spark, sf001).select(*LINE, "invoiced"), LINE, "left")
        .withColumn("invoiced", F.coalesce("invoiced", F.lit("N")))
    )
    positioning = jobs.stock_positioning(spark, sf001).select(*LINE, "ship_to", "positioning")
    routing = jobs.ship_to_routing(spark, sf001).select(
        F.col("order_id").alias("r_order"), F.col("ship_to").alias("r_ship_to"), "zone"
    )
    with_zone = positioning.join(
        routing,
        (positioning["order_id"] == routing["r_order"])
        & positioning["ship_to"].eqNullSafe(routing["r_ship_to"]),
    ).drop("r_order", "r_ship_to")
    expected = pieces.join(with_zone, LINE).select(*CORE)
    got = jobs.sales_fulfilment_core(spark, sf001).select(*CORE)
    a, b = spark_rows(got), spark_rows(expected)
    assert same_rows(a, b), diff(a, b)


def test_report_has_one_row_per_line_and_ship_to(spark, sf001):
    report = jobs.sales_fulfilment_report(spark, sf001)
    routing = jobs.ship_to_routing(spark, sf001)
    lines = jobs.scoped_order_lines(spark, sf001)
    assert report.count() == lines.join(routing, "order_id").count()
    assert report.groupBy("order_id", "line_no", "ship_to").count().where("count > 1").count() == 0
