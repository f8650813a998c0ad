"""Promises of stock to open order lines, first come first served.

Only the lines of the day on which a material runs out compete with each other; on all other days
either every line is served or none. Needs are therefore summed per material and day first, the
running total over the days says what is left for each, and lines are put in order within their
day only. A material that holds a tenth of all lines is split over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.cleaning import blank_to_null

UNITS = "decimal(28,3)"


def competing_lines(open_lines: DataFrame) -> DataFrame:
    """Open lines that still need stock: not rejected, and of a quantity above 0."""
    needed = F.round("open_units", 3).cast(UNITS)
    lines = open_lines.where(F.col("is_open") & blank_to_null("rejection_code").isNull())
    return lines.select(
        "order_id", "line_no", "material_id", "preferred", "created", needed.alias("needed_units")
    ).where("needed_units > 0")


def allocate_stock(lines: DataFrame, units: DataFrame) -> DataFrame:
    """What each line gets of its material's logistics stock, no unit twice.

    ``lines`` has the columns of ``competing_lines``, ``units`` one row per material with its
    buckets. The earliest preferred date comes first, then creation date, order and line.
    """
    day = ["material_id", "preferred", "created"]
    zero = F.lit(0).cast(UNITS)
    stock = units.select("material_id", (F.col("tcds_units") + F.col("tcdc_units") + F.col("tcd4_units")).alias("stock"))
    earlier = Window.partitionBy("material_id").orderBy("preferred", "created").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy(*day).agg(F.sum("needed_units").alias("day_units"))
    days = days.withColumn("taken", F.coalesce(F.sum("day_units").over(earlier), zero))
    days = days.join(stock, "material_id", "left").select(*day, (F.col("stock") - F.col("taken")).alias("left_units"))

    before = Window.partitionBy(*day).orderBy("order_id", "line_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.join(days, day, "left").withColumn("ahead", F.coalesce(F.sum("needed_units").over(before), zero))
    left = F.greatest(F.coalesce(F.col("left_units"), zero) - F.col("ahead"), zero)
    allocated = F.least("needed_units", left).cast(UNITS)
    coverage = (
        F.when(F.col("allocated_units") == 0, "Sin stock")
        .when(F.col("allocated_units") < F.col("needed_units"), "Stock parcial")
        .otherwise("Stock disponible")
    )
    return placed.withColumn("allocated_units", allocated).select(
        "order_id", "line_no", "material_id", "needed_units", "allocated_units", coverage.alias("coverage")
    )
