"""Rules at their edges, with rows and expected values written by hand."""

from __future__ import annotations

import os
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from panelflow import jobs
from panelflow.functions.cleaning import parse_date_text
from panelflow.operators.customs import company_market_share
from panelflow.operators.document_graph import document_chain_closure
from panelflow.operators.inventory import demand_by_centre, demand_by_material, open_demand


def test_line_without_a_material_has_no_open_volume(spark):
    lines = spark.createDataFrame(
        [("1", "m", "N", date(2026, 7, 1), date(2026, 6, 20), None, 4.0, None),
         ("2", "m", "N", date(2026, 7, 1), date(2026, 6, 20), None, 2.0, 0.5)],
        "order_id string, material_id string, centre string, valid_until date, preferred date,"
        " last_goods_issue date, base_quantity double, unit_m3 double",
    )
    found = open_demand(lines, date(2026, 6, 15))
    assert sorted(r.open_m3 for r in found.collect()) == [0.0, 1.0]
    assert [(r.open_orders, r.open_m3) for r in demand_by_material(found).collect()] == [(2, 1.0)]
    assert [r.open_m3 for r in demand_by_centre(found.where("order_id = '1'")).collect()] == [0.0]


@pytest.mark.parametrize(("text", "expected"), [
    ("2026-03-19", date(2026, 3, 19)), ("2026-03-19 08:15", date(2026, 3, 19)),
    ("2026-03-19T08:15:00.250Z", date(2026, 3, 19)), ("20260319", date(2026, 3, 19)),
    ("2026-03-19 N/A", None), ("2026-03-19 ", None), ("2026-02-30", None), ("", None), (None, None),
])
def test_only_a_time_may_follow_a_date(spark, text, expected):
    assert spark.createDataFrame([(text,)], "d string").select(parse_date_text("d")).first()[0] == expected


def test_chain_longer_than_sixty_four_documents(spark):
    flow = spark.range(70).select(
        F.concat(F.lit("d"), F.col("id")).alias("order_id"), F.lit("1").alias("line_no"),
        F.concat(F.lit("d"), F.col("id") + 1).alias("target_id"), F.lit("1").alias("target_line"), F.lit("J").alias("target_type"),
    )
    found = {r.document_id: r.hops for r in document_chain_closure(flow).collect()}
    assert found == {f"d{i}": i for i in range(1, 71)}


def test_rows_without_a_tax_id_are_no_exporter(spark):
    rows = [("76512348", 10.0), ("11111111", 5.0), (None, 90.0)]
    customs = spark.createDataFrame(
        [("202601", "PERU", tax_id, "x", "x", "x", "1", "1", "1", str(fob)) for tax_id, fob in rows],
        "month string, destination string, tax_id string, party string, brand string, variety string,"
        " quantity string, net_kg string, volume_m3 string, fob_usd string",
    )
    share = company_market_share(customs).first()
    assert (share.exporters, share.fob_rank, share.market_fob_usd) == (2, 1, 105.0)


def test_replaced_file_is_read_again(spark, scratch_dir):
    root = os.environ["TEST_DATA_DIR"]
    for folder in ("sf0.001", "sf0.01"):
        shutil.copyfile(f"{root}/{folder}/order_item.parquet", f"{scratch_dir}/order_item.parquet")
        rows = jobs.order_line_current_state(spark, scratch_dir).count()
        source = spark.read.parquet(f"{root}/{folder}/order_item.parquet")
        assert rows == source.select("order_id", "line_no").distinct().count()
