"""Which rows models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from every model: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows (of each value of ``by``), chosen by a hash of ``key``; all if there are fewer.

    No row is moved: the share to keep follows from the counts alone.
    """
    counts = rows.groupBy(*([by] if by else [])).agg(F.count(F.lit(1)).alias("_rows"))
    chance = F.pmod(F.xxhash64(F.lit("training"), F.col(key)), F.lit(1 << 20)) / float(1 << 20)
    joined = rows.join(F.broadcast(counts), by) if by else rows.crossJoin(F.broadcast(counts))
    return joined.where(chance * F.col("_rows") < most).drop("_rows")
