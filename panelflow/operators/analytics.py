"""Approximate distribution views over all orders: distinct customers and dispatch lead times.

Both are grouped aggregations whose buffers are mergeable sketches (HyperLogLog for distinct
counts, a quantile summary for percentiles), so each task summarises its rows before the
exchange and no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.config import SalesRules


def approx_customers_by_material_month(
    header: DataFrame, items: DataFrame, rules: SalesRules = SalesRules(), lg_config_k: int = 14
) -> DataFrame:
    """Lines and approximate distinct ship-to customers per material and creation month, over
    all orders; lines of orders without a header ship-to are skipped.

    The count is a HyperLogLog sketch with 2^``lg_config_k`` buckets (relative standard error
    about 1.04 / 2^(k/2), 0.8% at k = 14). Small groups keep the exact list of hashed values
    inside the sketch, so counts of a few dozen customers come out exact.
    """
    ship_to = F.transform(
        F.filter(
            "partners",
            lambda p: (p["line_no"] == rules.header_line) & (p["role"] == rules.ship_to_role),
        ),
        lambda p: p["customer_id"],
    )
    orders = header.select(
        "order_id", F.trunc("created", "month").alias("month"), ship_to.alias("ship_to_ids")
    ).where(F.size("ship_to_ids") > 0)
    lines = items.select("order_id", "material_id").join(orders, "order_id")
    per_customer = lines.select(
        "material_id", "month", F.posexplode("ship_to_ids").alias("pos", "customer_id")
    )
    return per_customer.groupBy("material_id", "month").agg(
        F.count_if(F.col("pos") == 0).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("customers"),
    )


def dispatch_lead_time_quantiles(
    header: DataFrame, items: DataFrame, deliveries: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of days from order creation to goods issue, per
    plant and creation month, over all shipped order lines."""
    shipped = deliveries.where(F.col("last_goods_issue").isNotNull()).select(
        "order_id", "line_no", "last_goods_issue"
    )
    lines = (
        items.select("order_id", "line_no", "plant")
        .join(shipped, ["order_id", "line_no"])
        .join(header.select("order_id", "created"), "order_id")
    )
    days = F.datediff(F.col("last_goods_issue"), F.col("created"))
    agg = lines.groupBy("plant", F.trunc("created", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(days, [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "plant",
        "month",
        "lines",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )
