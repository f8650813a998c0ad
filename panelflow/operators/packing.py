"""Pack-size analysis: lines that break a pack, order repack rates and pack-size suggestions.

The per-material analysis first reduces the in-scope lines to a quantity histogram (one row per
material and distinct quantity, combined map-side), so a material with millions of lines costs
one row per distinct quantity. Candidate pack sizes are the divisors of each distinct quantity,
enumerated up to its square root, so the work per histogram row is O(sqrt(quantity)) and no
candidate is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.config import RepackRules
from panelflow.functions.cleaning import norm_code


def in_scope_col(rules: RepackRules = RepackRules()) -> Column:
    """Whether a line belongs to the repack universe; any NULL but the channel excludes it."""
    cond = (
        norm_code("level_2").isin(list(rules.families))
        & norm_code("level_3").isin(list(rules.subfamilies))
        & (F.col("sales_unit") == rules.sales_unit)
        & (F.col("pack_size") > 0)
        & (F.col("quantity") > 0)
        & ~F.coalesce(F.col("channel"), F.lit("")).isin(list(rules.excluded_channels))
    )
    return F.coalesce(cond, F.lit(False))


def repack_columns(rules: RepackRules = RepackRules()) -> dict[str, Column]:
    """Repack flags, quantity type, full packs and loose pieces of a line with ``pack_size``."""
    pack = F.col("pack_size")
    qty = F.col("quantity")
    remainder = F.when(pack != 0, F.try_mod(qty, pack)).cast("decimal(18,3)")
    scope = F.col("in_scope")
    needs = scope & (F.col("remainder") != 0)
    return {
        "in_scope": in_scope_col(rules),
        "remainder": remainder,
        "needs_repack": F.coalesce(needs, F.lit(False)),
        "repack_flag": F.when(scope, F.when(needs, "S").otherwise("N")),
        "repack_num": F.when(needs, 1).otherwise(0).cast("int"),
        "quantity_type": F.when(scope, F.when(F.col("remainder") == 0, "Múltiplo exacto")
                                .when(qty < pack, "Menor a 1 paquete")
                                .otherwise("Paquetes + sueltas")),
        "full_packs": F.when(needs, F.floor(qty / pack)).cast("bigint"),
        "loose_pieces": F.when(needs, F.col("remainder")),
    }


def with_repack(lines: DataFrame, rules: RepackRules = RepackRules()) -> DataFrame:
    """Adds the repack columns; they depend on each other, so they are added in steps."""
    cols = repack_columns(rules)
    out = lines.withColumns({"in_scope": cols["in_scope"], "remainder": cols["remainder"]})
    out = out.withColumn("needs_repack", cols["needs_repack"])
    rest = {k: v for k, v in cols.items() if k not in ("in_scope", "remainder", "needs_repack")}
    return out.withColumns(rest)


def order_repack_rate(lines: DataFrame, rules: RepackRules = RepackRules()) -> DataFrame:
    """Share of all of an order's lines that need repacking, with band and rank."""
    agg = lines.groupBy("order_id").agg(*order_repack_aggregates())
    rated = agg.withColumn("rate", F.col("repack_lines") / F.col("all_lines"))
    return rated.withColumns(repack_band_cols(rules)).select(
        "order_id",
        "repack_lines",
        "all_lines",
        F.round("rate", 4).alias("repack_rate"),
        "band",
        "band_rank",
    )


def order_repack_aggregates(over: Callable[[Column], Column] = lambda c: c) -> list[Column]:
    return [
        over(F.count_if("needs_repack")).alias("repack_lines"),
        over(F.count(F.lit(1))).alias("all_lines"),
    ]


def quantity_histogram(lines: DataFrame) -> DataFrame:
    """In-scope lines counted per material and exact quantity, with the material's pack."""
    return lines.where("in_scope").groupBy("material_id", "quantity").agg(
        F.count(F.lit(1)).alias("n"), F.max("pack_size").alias("pack_size")
    )


def material_histogram(lines: DataFrame, materials: DataFrame, rules: RepackRules = RepackRules()) -> DataFrame:
    """``quantity_histogram`` of lines that haven't met their material yet.

    Lines are counted by everything that decides about them before the join, so a material with a
    tenth of all lines joins as a few rows, one for each quantity, unit and channel.
    """
    counted = lines.groupBy("material_id", "quantity", "sales_unit", "channel").agg(F.count(F.lit(1)).alias("lines"))
    joined = counted.join(materials.select("material_id", "level_2", "level_3", "pack_size"), "material_id")
    return joined.where(in_scope_col(rules)).groupBy("material_id", "quantity").agg(
        F.sum("lines").alias("n"), F.max("pack_size").alias("pack_size")
    )


def pack_profile(histogram: DataFrame) -> DataFrame:
    """Lines evaluated per material and the share that are multiples of the current pack."""
    multiple = F.when(F.try_mod(F.col("quantity"), F.col("pack_size")) == 0, F.col("n")).otherwise(0)
    agg = histogram.groupBy("material_id").agg(
        F.max("pack_size").alias("pack_size"),
        F.sum("n").alias("lines_evaluated"),
        F.sum(multiple).alias("n_multiple"),
    )
    return agg.select(
        "material_id",
        "pack_size",
        "lines_evaluated",
        F.round(F.col("n_multiple") / F.col("lines_evaluated"), 4).alias("multiple_share"),
    )


def most_frequent_quantity(histogram: DataFrame) -> DataFrame:
    """The most often ordered quantity per material (ties to the larger) and its share."""
    agg = histogram.groupBy("material_id").agg(
        F.max(F.struct("n", "quantity")).alias("top"), F.sum("n").alias("lines_evaluated")
    )
    return agg.select(
        "material_id",
        F.col("top.quantity").alias("top_quantity"),
        F.round(F.col("top.n") / F.col("lines_evaluated"), 4).alias("top_share"),
    )


def material_pack_profile(histogram: DataFrame) -> DataFrame:
    """Lines evaluated, share of multiples of the pack, and the most frequent quantity with its
    share, per material, in one aggregation over the histogram."""
    multiple = F.when(F.try_mod(F.col("quantity"), F.col("pack_size")) == 0, F.col("n")).otherwise(0)
    agg = histogram.groupBy("material_id").agg(
        F.sum("n").alias("lines_evaluated"),
        F.sum(multiple).alias("n_multiple"),
        F.max(F.struct("n", "quantity")).alias("top"),
    )
    return agg.select(
        "material_id",
        "lines_evaluated",
        F.round(F.col("n_multiple") / F.col("lines_evaluated"), 4).alias("multiple_share"),
        F.col("top.quantity").alias("top_quantity"),
        F.round(F.col("top.n") / F.col("lines_evaluated"), 4).alias("top_share"),
    )


def _divisors_up_to(q: Column, limit: Column) -> Column:
    """Divisors of the whole number ``q`` that do not exceed ``limit``."""
    root = F.floor(F.sqrt(q.cast("double"))).cast("bigint")
    small = F.filter(F.sequence(F.lit(1).cast("bigint"), root), lambda d: q % d == 0)
    pairs = F.flatten(F.transform(small, lambda d: F.array(d, (q / d).cast("bigint"))))
    return F.filter(F.array_distinct(pairs), lambda k: k <= limit)


def suggest_pack_size(histogram: DataFrame, rules: RepackRules = RepackRules()) -> DataFrame:
    """Largest whole pack size k in 1..floor(pack) dividing the quantities of at least the
    configured share of a material's lines; materials where no k qualifies are absent."""
    q = F.col("quantity")
    whole = (q == F.floor(q)) & (q >= 1) & (F.col("pack_size") >= 1)
    qi = F.floor(q).cast("bigint")
    limit = F.floor(F.col("pack_size")).cast("bigint")
    totals = histogram.groupBy("material_id").agg(F.sum("n").alias("lines_evaluated"))
    candidates = histogram.where(whole).select(
        "material_id", "n", F.explode(_divisors_up_to(qi, limit)).alias("k")
    )
    per_k = candidates.groupBy("material_id", "k").agg(F.sum("n").alias("n_k"))
    shares = per_k.join(totals, "material_id").withColumn(
        "share", F.col("n_k") / F.col("lines_evaluated")
    )
    best = shares.where(F.col("share") >= rules.coverage).groupBy("material_id").agg(
        F.max(F.struct("k", "share")).alias("b")
    )
    return best.select(
        "material_id",
        F.col("b.k").cast("int").alias("suggested_pack"),
        F.round(F.col("b.share"), 4).alias("suggested_share"),
    )


def repack_savings(histogram: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Per material with a suggested pack: in-scope lines and loose pieces that break the
    current pack against those that would break the suggested one.

    Works on the quantity histogram joined to one suggestion row per material, so the cost is
    one row per material and distinct quantity.
    """
    joined = histogram.join(suggestions.select("material_id", "suggested_pack"), "material_id")
    q, pack = F.col("quantity"), F.col("pack_size")
    suggested = F.col("suggested_pack").cast("decimal(18,3)")
    now = F.try_mod(q, pack)
    then = F.try_mod(q, suggested)
    agg = joined.groupBy("material_id").agg(
        F.max("pack_size").alias("pack_size"),
        F.max("suggested_pack").alias("suggested_pack"),
        F.sum("n").alias("lines_evaluated"),
        F.sum(F.when(now != 0, F.col("n")).otherwise(0)).alias("lines_breaking_now"),
        F.sum(F.when(then != 0, F.col("n")).otherwise(0)).alias("lines_breaking_suggested"),
        F.sum(now * F.col("n")).cast("decimal(28,3)").alias("loose_pieces_now"),
        F.sum(then * F.col("n")).cast("decimal(28,3)").alias("loose_pieces_suggested"),
    )
    return agg.withColumn(
        "lines_saved", F.col("lines_breaking_now") - F.col("lines_breaking_suggested")
    )


def repack_band_cols(rules: RepackRules = RepackRules()) -> dict[str, Column]:
    """Band and rank of an order's unrounded repack rate (column ``rate``), inclusive bounds."""
    rate = F.col("rate")
    band = rank = None
    for i, (upper, label) in enumerate(rules.rate_bands, start=1):
        if upper is None:
            band, rank = band.otherwise(label), rank.otherwise(i)
        elif band is None:
            band, rank = F.when(rate <= upper, label), F.when(rate <= upper, i)
        else:
            band, rank = band.when(rate <= upper, label), rank.when(rate <= upper, i)
    return {"band": band, "band_rank": rank.cast("int")}
