"""Estimates of missing reported customs volume from net weight.

Rows that report both net weight and volume teach a density (kg per m3) at three levels of
detail: product family and board thickness read from the description, family alone, and the
whole table. A density learned from few rows is drawn towards that of the next coarser level, less
so with every further row, and a missing volume is estimated as net weight / density. Densities are medians from mergeable quantile
sketches, so a dominant family is summarised map-side and outliers in the declarations (a
misplaced decimal point) barely move them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.cleaning import parse_year_month
from panelflow.functions.measures import thickness_mm
from panelflow.operators.customs import coerce_measures

LEVELS = ("family_thickness", "family", "all")


def prepare_rows(customs: DataFrame) -> DataFrame:
    """Customs rows with numeric measures and the thickness read from the description."""
    return coerce_measures(customs).withColumns(
        {
            "thickness_mm": thickness_mm("description"),
            "year": F.year(parse_year_month("month")),
        }
    )


def learn_densities(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median kg per m3 and supporting rows at each level, from rows reporting both."""
    known = rows.where((F.col("net_kg") > 0) & (F.col("volume_m3") > 0)).withColumn(
        "density", F.col("net_kg") / F.col("volume_m3")
    )
    median = F.percentile_approx("density", 0.5, accuracy).alias("density_kg_m3")
    support = F.count(F.lit(1)).alias("support")
    by_thickness = known.where(F.col("family").isNotNull() & F.col("thickness_mm").isNotNull())
    levels = [
        by_thickness.groupBy("family", "thickness_mm").agg(median, support)
        .withColumn("level", F.lit("family_thickness")),
        known.where(F.col("family").isNotNull()).groupBy("family").agg(median, support)
        .withColumn("thickness_mm", F.lit(None).cast("double"))
        .withColumn("level", F.lit("family")),
        known.agg(median, support)
        .withColumn("family", F.lit(None).cast("string"))
        .withColumn("thickness_mm", F.lit(None).cast("double"))
        .withColumn("level", F.lit("all")),
    ]
    out = levels[0].select("level", "family", "thickness_mm", "density_kg_m3", "support")
    for other in levels[1:]:
        out = out.unionByName(other.select("level", "family", "thickness_mm", "density_kg_m3", "support"))
    return out


def estimate_volume(targets: DataFrame, densities: DataFrame, coarser_rows: float = 1.0) -> DataFrame:
    """Adds ``estimated_m3``, the density used and its most detailed level to each target row.

    The density table has one row per family and thickness, per family, and one overall, so
    each lookup is an equi-join on its own keys. The density of the next coarser level counts as
    much as ``coarser_rows`` rows of a group's own.
    """

    def level(name: str, keys: list[str], suffix: str) -> DataFrame:
        return densities.where(F.col("level") == name).select(
            *keys, F.col("density_kg_m3").alias(f"d_{suffix}"), F.col("support").alias(f"n_{suffix}")
        )

    def blend(suffix: str, coarser: Column) -> Column:
        own, rows = F.col(f"d_{suffix}"), F.col(f"n_{suffix}")
        return F.coalesce((own * rows + coarser * coarser_rows) / (rows + coarser_rows), own, coarser)

    overall = densities.where(F.col("level") == "all").select("density_kg_m3").scalar()
    joined = (
        targets.join(level("family_thickness", ["family", "thickness_mm"], "ft"), ["family", "thickness_mm"], "left")
        .join(level("family", ["family"], "f"), ["family"], "left")
        .withColumn("d_all", overall)
    )
    density = blend("ft", blend("f", F.col("d_all")))
    method = (
        F.when(F.col("net_kg").isNull() | (F.col("net_kg") <= 0), "SIN_PESO")
        .when(F.col("d_ft").isNotNull(), "DENSIDAD_FAMILIA_ESPESOR")
        .when(F.col("d_f").isNotNull(), "DENSIDAD_FAMILIA")
        .when(F.col("d_all").isNotNull(), "DENSIDAD_GLOBAL")
        .otherwise("SIN_DENSIDAD")
    )
    estimated = F.when(F.col("net_kg") > 0, F.col("net_kg") / density)
    return joined.withColumns(
        {"density_kg_m3": density, "estimated_m3": F.round(estimated, 3), "method": method}
    ).drop("d_ft", "n_ft", "d_f", "n_f", "d_all")


def customs_volume_imputation(customs: DataFrame) -> DataFrame:
    """Estimated volume of every customs row whose reported volume is missing or unreadable."""
    rows = prepare_rows(customs)
    densities = learn_densities(rows)
    missing = rows.where(F.col("volume_m3").isNull())
    return estimate_volume(missing, densities).select(
        "declaration_id",
        "month",
        "year",
        "tax_id",
        "destination",
        "family",
        "description",
        "net_kg",
        "thickness_mm",
        "density_kg_m3",
        "estimated_m3",
        "method",
    )
