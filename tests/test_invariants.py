"""Invariants that hold whatever the data: line counts, sums of parts, pack arithmetic, and
results that do not depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelflow import jobs
from tests.frames import spark_rows


def test_line_level_results_keep_one_row_per_line(spark, sf001):
    lines = jobs.scoped_order_lines(spark, sf001).count()
    for name in ("line_measures", "line_terms", "line_status_codes", "line_shipment_status",
                 "on_time_status", "line_fulfilment", "closure_category", "ageing_band",
                 "open_demand_segments", "stock_coverage", "line_repack"):
        assert getattr(jobs, name)(spark, sf001).count() == lines, name


def test_demand_segments_add_up_to_open_volume(spark, sf001):
    seg = jobs.open_demand_segments(spark, sf001)
    total = sum(F.col(f"seg{i}_m3") for i in range(1, 7))
    bad = seg.where(F.abs(total - F.col("open_m3")) > 1e-9)
    assert bad.count() == 0
    assert seg.where(~F.col("is_open") & (F.col("open_m3") != 0)).count() == 0


def test_full_packs_and_loose_pieces_rebuild_the_quantity(spark, sf001):
    repack = jobs.line_repack(spark, sf001).where("repack_num = 1")
    items = spark.read.parquet(f"{sf001}/order_item.parquet").select("order_id", "line_no", "material_id", "quantity")
    packs = jobs.pack_size_by_material(spark, sf001)
    joined = repack.join(items, ["order_id", "line_no"]).join(packs, "material_id")
    rebuilt = F.col("full_packs") * F.col("pack_size") + F.col("loose_pieces")
    assert joined.count() > 0
    assert joined.where(rebuilt != F.col("quantity")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    names = ("line_fulfilment", "suggest_pack_size", "export_order_stage", "customs_summary_year")
    try:
        first = {n: spark_rows(getattr(jobs, n)(spark, sf001)) for n in names}
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = {n: spark_rows(getattr(jobs, n)(spark, sf001)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == second
