"""Operators on small hand-built tables: tie rules, repeated rows, sentinels, cycles and skew."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelflow.operators import documents as docs
from panelflow.operators import document_graph, materials, packing
from panelflow.sources.tables import SCHEMAS, MissingColumnError, conform

D = dt.date


def table(spark, name, rows):
    """A DataFrame with the declared schema of ``name``; unspecified columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def test_conform_fails_on_a_missing_column(spark):
    df = spark.createDataFrame([("1",)], "order_id string")
    try:
        conform(df, "order_header")
    except MissingColumnError as err:
        assert "partners" in str(err)
    else:
        raise AssertionError("a missing column must fail")


def test_modal_classification_ties_and_blank_levels(spark):
    rows = [
        # Two tuples with two rows each: the smaller tuple wins, NULL first.
        {"material_id": "000123 ", "level_2": "MDF", "level_3": "B"},
        {"material_id": "123", "level_2": "MDF", "level_3": "B"},
        {"material_id": "0123", "level_2": "MDF", "level_3": "  "},
        {"material_id": "123", "level_2": " MDF", "level_3": None},
        # Case is kept: 'Mdf' is another tuple.
        {"material_id": "9", "level_2": "Mdf"},
        {"material_id": "9", "level_2": "MDF"},
        {"material_id": "9", "level_2": "MDF"},
    ]
    out = {r["material_key"]: r for r in materials.modal_classification(table(spark, "material_class", rows)).collect()}
    assert (out["123"]["level_2"], out["123"]["level_3"], out["123"]["rows_for_tuple"]) == ("MDF", None, 2)
    assert (out["9"]["level_2"], out["9"]["rows_for_tuple"]) == ("MDF", 2)


def test_delivery_rollup_counts_repeated_edges_once(spark):
    flow = table(spark, "doc_flow", [
        {"order_id": "1", "line_no": "10", "target_id": "D1", "target_line": "1", "target_type": "J"},
        {"order_id": "1", "line_no": "10", "target_id": "D1", "target_line": "1", "target_type": "J"},
        {"order_id": "1", "line_no": "10", "target_id": "D2", "target_line": "1", "target_type": "J"},
        {"order_id": "1", "line_no": "10", "target_id": "D9", "target_line": "1", "target_type": "J"},
        {"order_id": "1", "line_no": "20", "target_id": "D2", "target_line": "7", "target_type": "J"},
    ])
    q = Decimal
    delivery = table(spark, "delivery", [
        {"delivery_id": "D1", "created": D(2026, 1, 5), "goods_issue": D(2026, 1, 9),
         "items": [("1", q("4.000")), ("2", q("1.000"))], "transports": []},
        {"delivery_id": "D2", "created": D(2026, 1, 2), "goods_issue": D(1, 1, 1),
         "items": [("1", q("3.000"))], "transports": []},
    ])
    out = {r["line_no"]: r for r in docs.delivery_rollup(flow, delivery).collect()}
    assert out["10"]["first_delivery_created"] == D(2026, 1, 2)
    assert out["10"]["last_goods_issue"] == D(2026, 1, 9)
    assert out["10"]["delivered_qty"] == q("7.000")
    assert out["20"]["delivered_qty"] is None and out["20"]["last_goods_issue"] is None


def test_first_schedule_prefers_lowest_number_then_earliest_date(spark):
    items = table(spark, "order_item", [
        {"order_id": "1", "line_no": "10", "schedule": [("0002", D(2026, 1, 1)), ("0001", None), ("0001", D(2026, 3, 1))]},
        {"order_id": "1", "line_no": "20", "schedule": []},
    ])
    out = docs.first_schedule_date(items).collect()
    assert [(r["line_no"], r["first_scheduled"]) for r in out] == [("10", D(2026, 3, 1))]


def test_document_closure_follows_chains_and_stops_at_cycles(spark):
    edges = [
        ("O1", "10", "D1", "1", "J"),
        ("O1", "10", "D1", "2", "M"),
        ("D1", "1", "I1", "1", "M"),
        ("I1", "1", "X1", "1", "O"),
        ("X1", "1", "I1", "1", "O"),  # a cycle back to the invoice
        ("O1", "10", "I1", "1", "N"),  # a shortcut: the invoice is one hop away too
    ]
    flow = table(spark, "doc_flow", [
        {"order_id": a, "line_no": b, "target_id": c, "target_line": d, "target_type": t,
         "created_at": dt.datetime(2026, 1, 1)} for a, b, c, d, t in edges + edges[:1]
    ])
    out = {(r["order_id"], r["document_id"]): (r["document_type"], r["hops"])
           for r in document_graph.document_chain_closure(flow).collect()}
    assert out == {("O1", "D1"): ("J", 1), ("O1", "I1"): ("N", 1), ("O1", "X1"): ("O", 2)}


def _suggest_by_brute_force(quantities, pack, coverage=0.8):
    best = None
    for k in range(1, int(pack) + 1):
        share = sum(1 for q in quantities if q % k == 0) / len(quantities)
        if share >= coverage:
            best = (k, round(share, 4))
    return best


@settings(max_examples=15, deadline=None)
@given(
    quantities=st.lists(st.integers(min_value=1, max_value=400), min_size=1, max_size=30),
    pack=st.integers(min_value=1, max_value=60),
)
def test_pack_suggestion_matches_brute_force(spark, quantities, pack):
    rows = [("M", Decimal(q), Decimal(pack)) for q in quantities]
    lines = spark.createDataFrame(rows, "material_id string, quantity decimal(18,3), pack_size decimal(18,3)")
    hist = packing.quantity_histogram(lines.withColumn("in_scope", F.lit(True)))
    got = packing.suggest_pack_size(hist).collect()
    want = _suggest_by_brute_force(quantities, pack)
    assert [(r["suggested_pack"], r["suggested_share"]) for r in got] == ([want] if want else [])


def test_pack_suggestion_skips_fractional_quantities(spark):
    rows = [("M", Decimal("2.500"), Decimal("10"))] * 5
    lines = spark.createDataFrame(rows, "material_id string, quantity decimal(18,3), pack_size decimal(18,3)")
    hist = packing.quantity_histogram(lines.withColumn("in_scope", F.lit(True)))
    assert packing.suggest_pack_size(hist).count() == 0


def test_hot_material_is_combined_before_the_exchange(spark):
    # One material holds most of the lines; the histogram keeps one row per distinct quantity.
    rows = [("HOT", Decimal(20 * (i % 3 + 1)), Decimal(20)) for i in range(3000)]
    rows += [("COLD", Decimal(7), Decimal(20))]
    lines = spark.createDataFrame(rows, "material_id string, quantity decimal(18,3), pack_size decimal(18,3)")
    hist = packing.quantity_histogram(lines.withColumn("in_scope", F.lit(True)))
    assert hist.count() == 4
    plan = hist._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_tables_may_be_folders_without_suffix(spark, sf0001, scratch_dir):
    from panelflow.sources.tables import read_table

    read_table(spark, sf0001, "stock").write.parquet(f"{scratch_dir}/stock")
    assert read_table(spark, scratch_dir, "stock").count() == read_table(spark, sf0001, "stock").count()
