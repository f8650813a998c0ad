"""National customs export lines: one company's detail and summaries, and market views.

The customs table is the largest input and holds every exporter. The company's rows are selected
by a pushed-down predicate and coerced in the same narrow stage; every summary is one grouped
aggregation with a map-side partial phase, so a dominant exporter or destination is combined
before the shuffle. Market-wide views (density, price quartiles, top exporters) aggregate first
and rank only the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.config import CompanyProfile, CustomsRules
from panelflow.functions.cleaning import (
    YEAR_MONTH,
    blank_to_null,
    is_bad_number,
    parse_year_month,
    round_sum,
    safe_ratio,
    to_number,
)
from panelflow.functions.measures import geometric_m3, is_linear_feet, thickness_mm, width_in

MEASURES = ("quantity", "net_kg", "volume_m3", "fob_usd")
DETAIL_COLUMNS = [
    "period",
    "year",
    "month",
    "tax_id",
    "tax_id_raw",
    "attribution",
    "party",
    "brand",
    "destination",
    "family",
    "subfamily",
    "tariff_code",
    "description",
    "quantity",
    "unit",
    "net_kg",
    "volume_m3",
    "fob_usd",
    "fob_per_m3",
    "fob_per_kg",
    "transport_mode",
    "customs_office",
    "declaration_id",
    "geometric_m3",
]


def detail_order() -> list[Column]:
    """Order of the detail table: period, then destination, NULLs last."""
    return [F.col("period").asc_nulls_last(), F.col("destination").asc_nulls_last()]


def in_detail_order(customs: DataFrame) -> DataFrame:
    """Customs rows in the order of the detail table, sorted before it adds derived columns to them."""
    return customs.orderBy(parse_year_month("month").asc_nulls_last(), F.col("destination").asc_nulls_last())


def clean_tax_id(c: Column | str = "tax_id") -> Column:
    """The tax id without one trailing '.0' left by a numeric export."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"\.0$", "")


def match_rules(company: CompanyProfile) -> dict[str, Column]:
    """Each way a customs row can match the company, NULL-safe."""

    def contains(c: str, text: str) -> Column:
        return F.coalesce(F.upper(F.col(c)).contains(text), F.lit(False))

    by_tax = F.lit(False)
    for tid in company.tax_ids:
        by_tax = by_tax | F.coalesce(F.col("tax_id").startswith(tid), F.lit(False))
    return {
        "by_tax_id": by_tax,
        "by_name": contains("party", company.name),
        "by_brand": contains("brand", company.brand) | contains("variety", company.brand),
    }


def matches_company(company: CompanyProfile) -> Column:
    m = match_rules(company)
    return m["by_tax_id"] | m["by_name"] | m["by_brand"]


def coerce_measures(df: DataFrame) -> DataFrame:
    """Numbers as text become doubles; anything but a plain decimal number becomes NULL."""
    return df.withColumns({c: to_number(c) for c in MEASURES})


def attribution_col(company: CompanyProfile) -> Column:
    """Why a matched row belongs to the company: its own id, no id, or another id."""
    tid = F.trim(F.col("tax_id"))
    suffix = f", nombre/marca {company.name}"
    return (
        F.when(tid.isin(list(company.tax_ids)), F.concat(F.lit("RUT "), tid))
        .when(blank_to_null(tid).isNull(), F.lit(f"sin RUT, nombre/marca {company.name}"))
        .otherwise(F.concat(F.lit("otro RUT "), tid, F.lit(suffix)))
    )


def with_geometric_volume(df: DataFrame, rules: CustomsRules = CustomsRules()) -> DataFrame:
    """Adds thickness, width, the linear-feet flag and the bounding-box m3 of each row.

    ``quantity`` must already be numeric.
    """
    out = df.withColumns(
        {
            "thickness_mm": thickness_mm("description"),
            "width_in": width_in("description"),
            "is_linear_feet": is_linear_feet("unit", rules),
        }
    )
    return out.withColumn(
        "geometric_m3",
        geometric_m3(
            F.col("quantity"), F.col("thickness_mm"), F.col("width_in"), F.col("is_linear_feet"), rules
        ),
    )


def customs_detail(
    customs: DataFrame, company: CompanyProfile = CompanyProfile(), rules: CustomsRules = CustomsRules()
) -> DataFrame:
    """The company's customs rows with coerced measures, cleaned tax id, attribution, period,
    unit prices and geometric volume; repeated rows stay repeated."""
    matched = customs.where(matches_company(company))
    out = coerce_measures(matched).withColumns(
        {"tax_id_raw": F.col("tax_id"), "tax_id": clean_tax_id("tax_id")}
    )
    out = out.withColumns(
        {
            "attribution": attribution_col(company),
            "period": parse_year_month("month"),
            "fob_per_m3": safe_ratio(F.col("fob_usd"), F.col("volume_m3")),
            "fob_per_kg": safe_ratio(F.col("fob_usd"), F.col("net_kg")),
        }
    ).withColumn("year", F.year("period"))
    return with_geometric_volume(out, rules).select(*DETAIL_COLUMNS)


def _sum0(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0.0))


def trade_summary(detail: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows, m3, tonnes, FOB and unit prices per group; groups with a NULL key are dropped.

    Sums ignore NULLs and are 0 when all are NULL; prices divide unrounded sums and FOB per m3
    only counts rows that report a volume.
    """
    keyed = detail.where(F.lit(True) if not by else _all_not_null(by))
    agg = keyed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        _sum0("volume_m3").alias("m3_sum"),
        _sum0("net_kg").alias("kg_sum"),
        _sum0("fob_usd").alias("fob_sum"),
        _sum0(F.when(F.col("volume_m3").isNotNull(), F.col("fob_usd"))).alias("fob_with_m3"),
    )
    return agg.select(
        *by,
        "rows",
        round_sum("m3_sum", 1).alias("m3"),
        round_sum(F.col("kg_sum") / 1000.0, 1).alias("tonnes"),
        round_sum("fob_sum", 0).alias("fob_usd"),
        F.round(safe_ratio(F.col("fob_with_m3"), F.col("m3_sum")), 1).alias("fob_per_m3"),
        F.round(safe_ratio(F.col("fob_sum"), F.col("kg_sum")), 3).alias("fob_per_kg"),
    )


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


SUMMARY_GRAINS = {
    "by_destination_year": ("destination", "year"),
    "by_destination_family_year": ("destination", "family", "year"),
    "by_month_destination": ("month", "destination"),
    "by_year": ("year",),
}


def volume_validation(detail: DataFrame) -> DataFrame:
    """Per year, geometric against reported m3 and the implied density, to 2 decimals."""
    rows = detail.where(F.col("geometric_m3").isNotNull() & F.col("year").isNotNull())
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        _sum0("volume_m3").alias("reported"),
        F.sum("geometric_m3").alias("geometric"),
        _sum0("net_kg").alias("kg"),
    )
    return agg.select(
        "year",
        "rows",
        round_sum("reported", 2).alias("reported_m3"),
        round_sum("geometric", 2).alias("geometric_m3"),
        round_sum(F.col("kg") / 1000.0, 2).alias("tonnes"),
        F.round(safe_ratio(F.col("geometric"), F.col("reported")), 2).alias("geo_vs_reported"),
        F.round(safe_ratio(F.col("kg"), F.col("geometric")), 2).alias("density_kg_m3"),
    )


def run_notes(detail: DataFrame, run_date: date, company: CompanyProfile = CompanyProfile()) -> DataFrame:
    """Provenance of a run: its date, the matched rows and period range, then method notes."""
    stats = detail.agg(
        F.count(F.lit(1)).alias("n"),
        F.date_format(F.min("period"), "yyyy-MM").alias("first"),
        F.date_format(F.max("period"), "yyyy-MM").alias("last"),
    )
    fixed = [
        F.struct(F.lit(1).alias("note_no"), F.lit(f"Run date {run_date.isoformat()}").alias("note")),
        F.struct(
            F.lit(2).alias("note_no"),
            F.concat(
                F.col("n").cast("string"),
                F.lit(" rows matched, periods "),
                F.coalesce(F.col("first"), F.lit("none")),
                F.lit(" to "),
                F.coalesce(F.col("last"), F.lit("none")),
            ).alias("note"),
        ),
    ]
    configured = [
        F.struct(F.lit(i).alias("note_no"), F.lit(text).alias("note"))
        for i, text in enumerate(company.method_notes, start=3)
    ]
    return stats.select(F.inline(F.array(*fixed, *configured))).select(
        F.col("note_no").cast("int").alias("note_no"), "note"
    )


def implied_density(customs: DataFrame) -> DataFrame:
    """Market-wide kg per reported m3 by product family and year."""
    rows = coerce_measures(customs).withColumn("year", F.year(parse_year_month("month")))
    valid = rows.where(
        F.col("net_kg").isNotNull()
        & (F.col("volume_m3") > 0)
        & F.col("year").isNotNull()
        & F.col("family").isNotNull()
    )
    agg = valid.groupBy("family", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("net_kg").alias("kg"),
        F.sum("volume_m3").alias("m3"),
    )
    return agg.withColumn("density_kg_m3", F.round(F.col("kg") / F.col("m3"), 2))


def price_quantiles(customs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of FOB per kg across all exporters by destination and year.

    ``percentile_approx`` keeps a mergeable sketch per group, so a dominant destination is
    summarised map-side; the rank error is at most rows / ``accuracy``.
    """
    rows = coerce_measures(customs).withColumn("year", F.year(parse_year_month("month")))
    priced = rows.where(
        (F.col("net_kg") > 0)
        & F.col("fob_usd").isNotNull()
        & F.col("year").isNotNull()
        & F.col("destination").isNotNull()
    ).withColumn("price", F.col("fob_usd") / F.col("net_kg"))
    agg = priced.groupBy("destination", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        "destination",
        "year",
        "rows",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def top_exporters(customs: DataFrame, top: int = 10) -> DataFrame:
    """The exporters with the largest FOB per destination and year; ties to the smaller id.

    Exporters are first summed per destination, year and tax id; the ranking window then sees
    one row per exporter, and its top-k limit is applied map-side before the exchange.
    """
    rows = coerce_measures(customs).withColumns(
        {"tax_id": clean_tax_id("tax_id"), "year": F.year(parse_year_month("month"))}
    )
    valid = rows.where(
        blank_to_null("tax_id").isNotNull()
        & F.col("year").isNotNull()
        & F.col("destination").isNotNull()
    )
    per_exporter = valid.groupBy("destination", "year", "tax_id").agg(
        F.sum("fob_usd").alias("fob_usd"), F.sum("net_kg").alias("net_kg")
    )
    w = Window.partitionBy("destination", "year").orderBy(
        F.col("fob_usd").desc_nulls_last(), F.col("tax_id").asc()
    )
    ranked = per_exporter.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "destination", "year", F.col("rank").cast("int").alias("rank"), "tax_id", "fob_usd", "net_kg"
    )


def match_audit(customs: DataFrame, company: CompanyProfile = CompanyProfile()) -> DataFrame:
    """Matched rows per attribution, split by the rule that matched them."""
    rules = match_rules(company)
    matched = customs.where(matches_company(company)).withColumns(rules)
    labelled = matched.withColumn("tax_id", clean_tax_id("tax_id")).withColumn(
        "attribution", attribution_col(company)
    )
    return labelled.groupBy("attribution").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("by_tax_id").alias("by_tax_id"),
        F.count_if("by_name").alias("by_name"),
        F.count_if("by_brand").alias("by_brand"),
    )


def quarantine_reasons(customs: DataFrame) -> Column:
    """Comma-joined names of the unreadable columns of a row, '' when the row is good."""
    month = F.col("month")
    bad_month = month.isNotNull() & ~F.coalesce(month.rlike(YEAR_MONTH), F.lit(False))
    flags = [F.when(bad_month, F.lit("month"))]
    flags += [F.when(is_bad_number(c), F.lit(c)) for c in MEASURES]
    return F.concat_ws(",", *flags)


def split_quarantine(customs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with an unreadable measure or month, with their reasons, and the good rows as
    they are."""
    tagged = customs.withColumn("reasons", quarantine_reasons(customs))
    bad = tagged.where(F.col("reasons") != "").select(
        "declaration_id", "month", "tax_id", *MEASURES, "reasons"
    )
    good = tagged.where(F.col("reasons") == "").drop("reasons")
    return bad, good


def company_market_share(customs: DataFrame, company: CompanyProfile = CompanyProfile()) -> DataFrame:
    """The company's share of FOB value and reported m3 per destination and year, against all
    exporters in the customs table, with its rank by FOB among the exporters there.

    One pass aggregates every exporter per destination, year and tax id; the company's rows are
    recognised by the same rules as its detail and counted under its own figures.
    """
    rows = coerce_measures(customs).withColumns(
        {
            "year": F.year(parse_year_month("month")),
            "is_company": matches_company(company),
            "tax_id": clean_tax_id("tax_id"),
        }
    ).where(F.col("year").isNotNull() & F.col("destination").isNotNull())
    exporter = F.when(F.col("is_company"), F.lit("__company__")).otherwise(F.col("tax_id"))
    per_exporter = rows.groupBy("destination", "year", exporter.alias("exporter")).agg(
        F.coalesce(F.sum("fob_usd"), F.lit(0.0)).alias("fob_usd"),
        F.coalesce(F.sum("volume_m3"), F.lit(0.0)).alias("m3"),
    )
    # Rows without a tax id belong to the market but are no exporter of their own.
    w = Window.partitionBy("destination", "year")
    named = Window.partitionBy("destination", "year", F.col("exporter").isNull())
    ranked = per_exporter.withColumns(
        {
            "market_fob": F.sum("fob_usd").over(w),
            "market_m3": F.sum("m3").over(w),
            "exporters": F.count("exporter").over(w),
            "fob_rank": F.rank().over(named.orderBy(F.col("fob_usd").desc())),
        }
    )
    own = ranked.where(F.col("exporter") == "__company__")
    return own.select(
        "destination",
        "year",
        round_sum("fob_usd", 0).alias("company_fob_usd"),
        round_sum("market_fob", 0).alias("market_fob_usd"),
        F.round(safe_ratio(F.col("fob_usd"), F.col("market_fob")), 4).alias("fob_share"),
        round_sum("m3", 1).alias("company_m3"),
        F.round(safe_ratio(F.col("m3"), F.col("market_m3")), 4).alias("m3_share"),
        F.col("fob_rank").cast("int").alias("fob_rank"),
        F.col("exporters").cast("bigint").alias("exporters"),
    )
