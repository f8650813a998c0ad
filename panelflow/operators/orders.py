"""Domestic sales orders: scope, deadlines, partners, routing, texts, terms and line measures.

Header-level results (deadlines, key account, partners) are computed as columns of the header
row itself with higher-order functions over its partner list, before the header meets its lines,
so they add no join. Fixed code tables are literal maps evaluated inside the projection.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.config import UNCONFIGURED_ZONE, SalesRules
from panelflow.functions.cleaning import lookup, repair_date


def _d(value) -> Column:
    return F.lit(value).cast("date") if isinstance(value, (date, str)) else value


def scope_orders(header: DataFrame, as_of, rules: SalesRules = SalesRules()) -> DataFrame:
    """Orders of one type and sales organisation created from ``start`` up to the day before
    ``as_of``, without those whose guarantee date equals the creation date."""
    created = F.col("created")
    return header.where(
        (F.col("order_type") == rules.order_type)
        & (F.col("sales_org") == rules.sales_org)
        & (created >= _d(rules.start))
        & (created < _d(as_of))
        & (F.col("guarantee_date").isNull() | (F.col("guarantee_date") != created))
    )


def _partner_ids(role: str, rules: SalesRules) -> Column:
    entries = F.filter(
        "partners", lambda p: (p["line_no"] == rules.header_line) & (p["role"] == role)
    )
    return F.transform(entries, lambda p: p["customer_id"])


def with_deadlines(header: DataFrame, as_of, rules: SalesRules = SalesRules()) -> DataFrame:
    """Adds the key-account flag, repaired guarantee, validity, preferred date and day counts."""
    as_of = _d(as_of)
    key_accounts = [F.lit(a) for a in rules.key_accounts]
    is_key = F.coalesce(
        F.exists(_partner_ids(rules.bill_to_role, rules), lambda c: c.isin(key_accounts)),
        F.lit(False),
    )
    repaired = repair_date("guarantee_date", rules.sentinel_dates, rules.typo_year)
    default_valid = F.date_add("created", rules.default_validity_days)
    span = F.datediff(F.col("guarantee_repaired"), F.col("created"))
    valid = F.when(
        F.col("is_key_account") & span.between(0, rules.max_guarantee_days),
        F.col("guarantee_repaired"),
    ).otherwise(default_valid)
    return (
        header.withColumns({"is_key_account": is_key, "guarantee_repaired": repaired})
        .withColumns(
            {
                "valid_until": valid,
                "preferred": F.coalesce(F.col("requested_date"), default_valid),
            }
        )
        .withColumns(day_counts(as_of))
    )


def day_counts(as_of) -> dict[str, Column]:
    """Days left until an order's validity ends and days since its preferred date."""
    as_of = _d(as_of)
    return {
        "days_left": F.datediff(F.col("valid_until"), as_of),
        "days_late": F.datediff(as_of, F.col("preferred")),
    }


def with_partners(header: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Adds the header's ship-to and bill-to customer ids as arrays."""
    return header.withColumns(
        {
            "ship_to_ids": _partner_ids(rules.ship_to_role, rules),
            "bill_to_ids": _partner_ids(rules.bill_to_role, rules),
        }
    )


def order_deadlines(header: DataFrame, as_of, rules: SalesRules = SalesRules()) -> DataFrame:
    """Per in-scope order: repaired guarantee, key account, validity, preferred, days left/late."""
    return with_deadlines(scope_orders(header, as_of, rules), as_of, rules).select(
        "order_id",
        "is_key_account",
        "guarantee_repaired",
        "valid_until",
        "preferred",
        "days_left",
        "days_late",
    )


def net_value_clp(rules: SalesRules = SalesRules()) -> Column:
    """Net value restored from the zero-decimal currency's storage at 1/100."""
    return F.round(F.col("net_value") * F.lit(rules.currency_factor), 2).cast("decimal(18,2)")


def scoped_lines(
    header: DataFrame, items: DataFrame, as_of, rules: SalesRules = SalesRules(),
    header_columns: tuple[str, ...] = ("credit_status", "channel", "created"),
) -> DataFrame:
    """Lines of in-scope orders with the chosen header columns (inner match on the order)."""
    scoped = scope_orders(header, as_of, rules).select("order_id", *header_columns)
    return items.join(scoped, "order_id")


def scoped_order_lines(
    header: DataFrame, items: DataFrame, as_of, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Domestic in-scope order lines with header credit status and restored net value."""
    return scoped_lines(header, items, as_of, rules).select(
        "order_id",
        "line_no",
        "material_id",
        "quantity",
        "sales_unit",
        net_value_clp(rules).alias("net_value_clp"),
        "rejection_code",
        "plant",
        "credit_status",
        "channel",
        "created",
    )


def zone_columns(region: Column, rules: SalesRules = SalesRules()) -> dict[str, Column]:
    """Logistics zone, supplying centre and truck of a ship-to region; regions match exactly
    and any other region, or none, is unconfigured with no centre or truck."""
    zone_of = [(r, z.name) for z in rules.zones for r in z.regions]
    zone = F.coalesce(lookup(region, zone_of), F.lit(UNCONFIGURED_ZONE))

    def attr(name: str, cast: str) -> Column:
        return lookup(zone, [(z.name, getattr(z, name)) for z in rules.zones]).cast(cast)

    return {
        "zone": zone,
        "centre": attr("centre", "string"),
        "truck_class": attr("truck_class", "string"),
        "max_m3": attr("max_m3", "int"),
        "max_kg": attr("max_kg", "int"),
    }


def ship_to_routing(
    header: DataFrame, customers: DataFrame, rules: SalesRules = SalesRules()
) -> DataFrame:
    """One row per order and header ship-to entry (one NULL row when there is none), with the
    customer's name and region and the zone, centre and truck that serve it."""
    exploded = with_partners(header, rules).select(
        "order_id", F.explode_outer("ship_to_ids").alias("ship_to")
    )
    cust = customers.select(
        F.col("customer_id").alias("ship_to"),
        F.col("name").alias("ship_to_name"),
        F.col("search_term").alias("ship_to_search_term"),
        F.col("search_term_2").alias("ship_to_search_term_2"),
        "region",
    )
    routed = exploded.join(cust, "ship_to", "left")
    return routed.withColumns(zone_columns(F.col("region"), rules)).select(
        "order_id",
        "ship_to",
        "ship_to_name",
        "region",
        "zone",
        "centre",
        "truck_class",
        "max_m3",
        "max_kg",
        "ship_to_search_term",
        "ship_to_search_term_2",
    )


def code_descriptions(
    header: DataFrame, code_text: DataFrame, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Sales group, channel, division and delivery block with their texts in one language.

    A code without a text in that language has a NULL text.
    """
    out = header
    for domain in ("sales_group", "channel", "division", "delivery_block"):
        texts = code_text.where(
            (F.col("domain") == domain) & (F.col("language") == rules.language)
        ).select(F.col("code").alias(domain), F.col("text").alias(f"{domain}_text"))
        out = out.join(texts, domain, "left")
    return out


def line_terms(lines: DataFrame) -> DataFrame:
    """Header PO, line PO with fallback to the header terms PO, and header Incoterm."""
    return lines.select(
        "order_id",
        "line_no",
        F.col("customer_po").alias("header_po"),
        F.coalesce(F.col("line_po"), F.col("terms_po")).alias("line_po"),
        "incoterm",
    )


def status_columns(rules: SalesRules = SalesRules()) -> dict[str, Column]:
    """Closure flag of the rejection code and text of the credit status; unknown codes pass."""
    code = F.col("rejection_code")
    reasons = [(c, t) for c, t, _ in rules.rejection_reasons]
    return {
        "is_closure": F.when(code.isNotNull(), code.isin(list(rules.closure_codes))),
        "rejection_text": F.coalesce(lookup(code, reasons), code),
        "credit_text": F.coalesce(lookup("credit_status", rules.credit_texts), F.col("credit_status")),
    }


def unit_factor(rules: SalesRules = SalesRules()) -> Column:
    """Sales unit to base unit: numerator / denominator of the matching unit entry, the
    greatest if several; 1 without an entry or with a zero denominator."""
    entries = F.filter("units", lambda u: u["unit"] == F.col("sales_unit"))
    ratios = F.transform(
        entries,
        lambda u: F.when(
            u["denominator"] != 0,
            u["numerator"].cast("double") / u["denominator"].cast("double"),
        ),
    )
    return F.coalesce(F.array_max(ratios), F.lit(1.0))


def base_quantity_col(rules: SalesRules = SalesRules()) -> Column:
    """Ordered quantity in base units of a line joined to its material's ``units``."""
    return F.col("quantity").cast("double") * unit_factor(rules)


def measure_columns(rules: SalesRules = SalesRules()) -> dict[str, Column]:
    """Base quantity, line m3 and weights of a line joined to its material's units and
    dimensions (``units``, ``unit_m3``, ``unit_gross_kg``, ``unit_net_kg``)."""
    base = base_quantity_col(rules)
    return {
        "base_quantity": base,
        "line_m3": F.round(base * F.coalesce(F.col("unit_m3"), F.lit(0.0)), 3),
        "gross_kg": F.round(base * F.col("unit_gross_kg"), 3),
        "net_kg": F.round(base * F.col("unit_net_kg"), 3),
    }
