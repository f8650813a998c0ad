"""Stock by location bucket, open demand, coverage and positioning.

Stock is reduced to one row per material in a single conditional aggregation (one shuffle,
combined map-side), and demand to one row per material or material and centre, before either is
joined back to order lines. Every line sees the whole stock of its material; nothing is allocated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.config import SalesRules, StockRules
from panelflow.functions.cleaning import safe_ratio

BUCKETS = ("transfer", "operations", "tcds", "tcdc", "tcd4")
UNIT_COLUMNS = tuple(f"{b}_units" for b in BUCKETS)
M3_COLUMNS = tuple(f"{b}_m3" for b in BUCKETS)


def bucket_conditions(rules: StockRules = StockRules()) -> dict[str, Column]:
    """Which stock rows count in each location bucket; other rows count nowhere."""
    plant, loc = F.col("plant"), F.col("location")
    transfer_plant = plant.isin(list(rules.transfer_plants))
    sellable = loc.isNotNull() & ~loc.isin(list(rules.damage_locations))
    return {
        "transfer": transfer_plant & loc.startswith(rules.transfer_prefix),
        "operations": transfer_plant & loc.startswith(rules.operations_prefix),
        "tcds": (plant == rules.tcds_plant) & sellable,
        "tcdc": ((plant == rules.tcdc_plant) & sellable)
        | ((plant == rules.tcdc_extra_plant) & loc.isin(list(rules.tcdc_extra_locations))),
        "tcd4": (plant == rules.tcd4_plant) & sellable,
    }


def stock_units(stock: DataFrame, rules: StockRules = StockRules()) -> DataFrame:
    """Units per material in each bucket, 0 where no row counts."""
    zero = F.lit(0).cast("decimal(28,3)")
    aggs = [
        F.coalesce(F.sum(F.when(cond, F.col("quantity"))), zero).alias(f"{name}_units")
        for name, cond in bucket_conditions(rules).items()
    ]
    return stock.groupBy("material_id").agg(*aggs)


def stock_buckets(stock: DataFrame, dimensions: DataFrame, rules: StockRules = StockRules()) -> DataFrame:
    """Units and m3 per material in five location buckets and the logistics total.

    ``dimensions`` supplies ``unit_m3`` per material; a material missing from it counts 0 m3.
    """
    units = stock_units(stock, rules)
    joined = units.join(dimensions.select("material_id", "unit_m3"), "material_id", "left")
    um3 = F.coalesce(F.col("unit_m3"), F.lit(0.0))
    m3 = [F.round(F.col(f"{b}_units").cast("double") * um3, 3).alias(f"{b}_m3") for b in BUCKETS]
    out = joined.select("material_id", *UNIT_COLUMNS, *m3)
    return out.withColumn(
        "logistics_m3", F.round(F.col("tcds_m3") + F.col("tcdc_m3") + F.col("tcd4_m3"), 3)
    )


def open_demand(lines: DataFrame, as_of, rules: SalesRules = SalesRules()) -> DataFrame:
    """Open volume and units of each line, spread over six urgency segments.

    ``lines`` carries ``valid_until``, ``preferred``, ``last_goods_issue``, ``base_quantity``
    and ``unit_m3``. A line is open while it is valid and unshipped, rejected or not.
    A line whose material is unknown has no volume.
    """
    as_of = F.lit(as_of).cast("date")
    is_open = (F.col("valid_until") >= as_of) & F.col("last_goods_issue").isNull()
    open_units = F.when(is_open, F.col("base_quantity")).otherwise(F.lit(0.0))
    open_m3 = F.when(is_open, F.col("base_quantity") * F.coalesce("unit_m3", F.lit(0.0))).otherwise(F.lit(0.0))
    days = F.datediff(F.col("preferred"), as_of)
    segment = F.lit(len(rules.day_cuts) + 1)
    for i, cut in reversed(list(enumerate(rules.day_cuts, start=1))):
        segment = F.when(days <= cut, F.lit(i)).otherwise(segment)
    out = lines.withColumns(
        {
            "is_open": F.coalesce(is_open, F.lit(False)),
            "open_units": open_units,
            "open_m3": open_m3,
            "segment": segment,
        }
    )
    segs = {
        f"seg{i}_m3": F.when(F.col("segment") == i, F.col("open_m3")).otherwise(F.lit(0.0))
        for i in range(1, len(rules.day_cuts) + 2)
    }
    return out.withColumns(segs).drop("segment")


def demand_by_material(open_lines: DataFrame) -> DataFrame:
    """Distinct open orders, open m3 (rounded after summing) and open units per material."""
    o = open_lines.where("is_open")
    return o.groupBy("material_id").agg(
        F.count_distinct("order_id").alias("open_orders"),
        F.round(F.sum("open_m3"), 3).alias("open_m3"),
        F.sum("open_units").alias("open_units"),
    )


def demand_by_centre(open_lines: DataFrame) -> DataFrame:
    """Open m3 per material and the centre that serves the line; NULL centres left out."""
    o = open_lines.where(F.col("is_open") & F.col("centre").isNotNull())
    return o.groupBy("material_id", "centre").agg(F.round(F.sum("open_m3"), 3).alias("open_m3"))


def coverage_col() -> Column:
    """Whether the network stock of a material covers the line volume."""
    stock = F.col("logistics_m3")
    return (
        F.when(stock <= 0, "Sin stock")
        .when(stock < F.col("line_m3"), "Stock parcial")
        .otherwise("Stock disponible")
    )


def local_stock_col(rules: SalesRules = SalesRules()) -> Column:
    """Stock at the centre that serves the line: the m3 of the buckets that centre ships from."""
    out = None
    for centre, buckets in rules.centre_buckets:
        total = F.col(f"{buckets[0]}_m3")
        for bucket in buckets[1:]:
            total = total + F.col(f"{bucket}_m3")
        cond = F.col("centre") == centre
        out = F.when(cond, total) if out is None else out.when(cond, total)
    return out


def positioning_col(threshold: float = 0.5) -> Column:
    """Separates stock at the wrong centre from stock missing in the whole network."""
    local_demand = F.col("local_demand_m3")
    material_demand = F.col("material_demand_m3")
    local_ratio = safe_ratio(F.col("local_stock_m3"), local_demand)
    network_ratio = safe_ratio(F.col("logistics_m3"), material_demand)
    return (
        F.when(F.coalesce(local_demand, F.lit(0.0)) == 0, "Posicionado")
        .when(
            (local_ratio < threshold)
            & (F.coalesce(material_demand, F.lit(0.0)) > 0)
            & (network_ratio >= threshold),
            "Pendiente posicionar",
        )
        .when(local_ratio < threshold, "Sin stock total")
        .otherwise("Posicionado")
    )


def stock_vs_demand(buckets: DataFrame, demand: DataFrame) -> DataFrame:
    """Network stock against open demand per material, with a cover ratio."""
    joined = buckets.select("material_id", "logistics_m3").join(
        demand.select("material_id", "open_m3", "open_orders"), "material_id", "full"
    )
    stock = F.coalesce(F.col("logistics_m3"), F.lit(0.0))
    open_m3 = F.coalesce(F.col("open_m3"), F.lit(0.0))
    return joined.select(
        "material_id",
        stock.alias("logistics_m3"),
        open_m3.alias("open_m3"),
        F.coalesce(F.col("open_orders"), F.lit(0).cast("bigint")).alias("open_orders"),
        F.round(safe_ratio(stock, open_m3), 4).alias("cover_ratio"),
    )


def open_demand_by_zone_week(open_lines: DataFrame, routing: DataFrame) -> DataFrame:
    """Open m3 and gross kg per logistics zone and week of the preferred date, with the trucks
    of the zone's class that the volume and the weight would fill.

    ``open_lines`` carries ``is_open``, ``open_m3``, ``base_quantity``, ``unit_gross_kg`` and
    ``preferred``; ``routing`` one row per order and ship-to with the zone and truck capacity.
    A line counts once per ship-to row of its order, as everywhere else in the sales report.
    """
    lines = open_lines.where("is_open").select(
        "order_id",
        "open_m3",
        F.coalesce(F.col("base_quantity") * F.col("unit_gross_kg"), F.lit(0.0)).alias("open_kg"),
        F.date_trunc("week", F.col("preferred")).cast("date").alias("week"),
    )
    routed = lines.join(routing.select("order_id", "zone", "max_m3", "max_kg"), "order_id")
    agg = routed.groupBy("zone", "week").agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.count_distinct("order_id").alias("open_orders"),
        F.round(F.sum("open_m3"), 3).alias("open_m3"),
        F.round(F.sum("open_kg"), 3).alias("open_kg"),
        F.max("max_m3").alias("max_m3"),
        F.max("max_kg").alias("max_kg"),
    )
    trucks = F.greatest(
        F.ceil(F.col("open_m3") / F.col("max_m3")), F.ceil(F.col("open_kg") / F.col("max_kg"))
    )
    return agg.withColumn("trucks_needed", trucks.cast("bigint"))
