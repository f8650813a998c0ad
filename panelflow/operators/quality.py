"""Data-quality audits run before the reports: orphan keys and join coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.config import ExportRules, SalesRules, StockReportRules
from panelflow.functions.cleaning import pad_key, strip_key
from panelflow.operators.inventory import stock_units
from panelflow.operators.materials import modal_classification


def _orphans(name: str, rows: DataFrame, keys: DataFrame, on) -> DataFrame:
    """One row: the check's name and the rows of ``rows`` with no match in ``keys``."""
    missing = rows.join(keys, on, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphans")).select(
        F.lit(name).alias("check"), "orphans"
    )


def replica_key_integrity(
    header: DataFrame,
    items: DataFrame,
    flow: DataFrame,
    delivery: DataFrame,
    billing: DataFrame,
    export_line: DataFrame,
    material: DataFrame,
    sales: SalesRules = SalesRules(),
    exports: ExportRules = ExportRules(),
) -> DataFrame:
    """Orphan rows per referential check across the replica tables; repeats count."""
    delivery_edges = flow.where(F.col("target_type") == sales.delivery_edge)
    billing_edges = flow.where(F.col("target_type").isin(sales.invoice_edge, "O"))
    exports_keyed = export_line.select(
        pad_key("order_id", exports.order_key_width).alias("order_id"),
        pad_key("line_no", exports.line_key_width).alias("line_no"),
    )
    checks = [
        _orphans("item_without_header", items.select("order_id"), header.select("order_id"), "order_id"),
        _orphans(
            "item_without_material",
            items.select("material_id"),
            material.select("material_id"),
            "material_id",
        ),
        _orphans(
            "delivery_edge_without_delivery",
            delivery_edges.select("target_id"),
            delivery.select(F.col("delivery_id").alias("target_id")),
            "target_id",
        ),
        _orphans(
            "billing_edge_without_billing",
            billing_edges.select("target_id"),
            billing.select(F.col("billing_id").alias("target_id")),
            "target_id",
        ),
        _orphans(
            "export_without_item", exports_keyed, items.select("order_id", "line_no"), ["order_id", "line_no"]
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def stock_classification_coverage(
    material: DataFrame,
    material_class: DataFrame,
    stock: DataFrame,
    rules: StockReportRules = StockReportRules(),
) -> DataFrame:
    """For one material type: materials, classified, with logistics stock, both, and keys
    with leading zeros."""
    universe = material.where(F.col("material_type") == rules.material_type).select(
        "material_id", strip_key("material_id").alias("material_key")
    )
    classified = modal_classification(material_class).select(
        "material_key", F.lit(True).alias("classified")
    )
    units = stock_units(stock.join(universe.select("material_id"), "material_id", "left_semi"), rules.stock)
    with_stock = units.select(
        "material_id",
        ((F.col("tcds_units") + F.col("tcdc_units") + F.col("tcd4_units")) > 0).alias("has_stock"),
    )
    flags = universe.join(classified, "material_key", "left").join(with_stock, "material_id", "left")
    is_classified = F.coalesce(F.col("classified"), F.lit(False))
    has_stock = F.coalesce(F.col("has_stock"), F.lit(False))
    return flags.agg(
        F.count(F.lit(1)).alias("materials"),
        F.count_if(is_classified).alias("classified"),
        F.count_if(has_stock).alias("with_stock"),
        F.count_if(is_classified & has_stock).alias("with_stock_classified"),
        F.count_if(F.col("material_id").startswith("0")).alias("leading_zero_keys"),
    )
