"""Follow-on documents of order lines: deliveries, invoices, credit notes, returns, transports.

``doc_flow`` holds edges from a source document line to a follow-on document line and repeats
some rows. Rollups whose aggregates are idempotent (min, max, sets) read the edges as they are;
only the delivered quantity, a sum, collapses repeated edges, by edge key right after the join.
The three billing rollups are one join and one aggregation, instead of three scans of the edge
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.config import ExportRules, SalesRules
from panelflow.functions.cleaning import parse_date_text

LINE_KEY = ["order_id", "line_no"]
EDGE_KEY = ["order_id", "line_no", "target_id", "target_line"]
NO_GOODS_ISSUE = "0001-01-01"


def _sorted_list(c: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(c)), ", ")


def delivery_edges(flow: DataFrame, delivery: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Each delivery edge once, with the delivery's creation date (``created``), its real goods
    issue (``real_issue``) and the quantity of the items the edge points at (``edge_qty``).

    Dates come by delivery and quantities by delivery and line, so an edge never carries the item
    list of its delivery. Repeated edges are collapsed after the joins, whose partitioning the
    per-edge grouping reuses.
    """
    edges = flow.where(F.col("target_type") == rules.delivery_edge).select(*EDGE_KEY)
    real_issue = F.when(F.col("goods_issue") != F.lit(NO_GOODS_ISSUE).cast("date"), F.col("goods_issue"))
    heads = delivery.select(F.col("delivery_id").alias("target_id"), "created", real_issue.alias("real_issue"))
    items = delivery.select(F.col("delivery_id").alias("target_id"), F.inline("items"))
    items = items.groupBy("target_id", F.col("line_no").alias("target_line")).agg(F.sum("quantity").alias("edge_qty"))
    joined = edges.join(heads, "target_id").join(items, ["target_id", "target_line"], "left")
    # Every value below depends only on the edge key, so max() picks the one value of a copy.
    return joined.groupBy(*EDGE_KEY).agg(*[F.max(c).alias(c) for c in ("created", "real_issue", "edge_qty")])


def delivery_rollup(flow: DataFrame, delivery: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Per order line over its delivery edges: first delivery created, last real goods issue
    and total delivered quantity of the delivery items the edges point at."""
    return delivery_edges(flow, delivery, rules).groupBy(*LINE_KEY).agg(
        F.min("created").alias("first_delivery_created"),
        F.max("real_issue").alias("last_goods_issue"),
        F.sum("edge_qty").cast("decimal(18,3)").alias("delivered_qty"),
    )


def invoice_edges(flow: DataFrame, billing: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Invoice edges of order lines with the type and date of the billing document."""
    edges = flow.where(F.col("target_type") == rules.invoice_edge).select(*LINE_KEY, "target_id")
    return edges.join(billing.select(F.col("billing_id").alias("target_id"), "billing_type", "billed"), "target_id")


def first_goods_issue(flow: DataFrame, delivery: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Per order line, the earliest real goods issue of its deliveries."""
    edges = flow.where(F.col("target_type") == rules.delivery_edge).select(*LINE_KEY, "target_id")
    issued = delivery.where(F.col("goods_issue") != F.lit(NO_GOODS_ISSUE).cast("date"))
    joined = edges.join(issued.select(F.col("delivery_id").alias("target_id"), "goods_issue"), "target_id")
    return joined.groupBy(*LINE_KEY).agg(F.min("goods_issue").alias("first_goods_issue"))


def billing_rollups(flow: DataFrame, billing: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Invoices, credit notes and returns per order line, in one aggregation.

    Invoices are reached through invoice edges; credit notes and returns through any edge, by
    billing type. ``has_invoice_edge``, ``has_credit_edge`` and ``has_return_edge`` say which
    of the three rollups has a row for the line.
    """
    bills = billing.select(F.col("billing_id").alias("target_id"), "billing_type", "billed")
    joined = flow.select("order_id", "line_no", "target_id", "target_type").join(bills, "target_id")
    inv = F.col("target_type") == rules.invoice_edge
    cn = F.col("billing_type").isin(list(rules.credit_note_types))
    ret = F.col("billing_type").isin(list(rules.return_types))
    out = joined.groupBy(*LINE_KEY).agg(
        _sorted_list(F.when(inv, F.col("target_id"))).alias("invoice_ids"),
        _sorted_list(F.when(inv, F.col("billing_type"))).alias("invoice_types"),
        F.max(F.when(inv, F.col("billed"))).alias("last_invoiced"),
        F.bool_or(inv).alias("has_invoice_edge"),
        _sorted_list(F.when(cn, F.col("target_id"))).alias("credit_note_ids"),
        F.max(F.when(cn, F.col("billed"))).alias("last_credit_note"),
        F.bool_or(cn).alias("has_credit_edge"),
        _sorted_list(F.when(ret, F.col("target_id"))).alias("return_ids"),
        F.max(F.when(ret, F.col("billed"))).alias("last_return"),
        F.bool_or(ret).alias("has_return_edge"),
    )
    return out.where(
        F.col("has_invoice_edge") | F.col("has_credit_edge") | F.col("has_return_edge")
    ).withColumns(
        {
            "invoiced": _flag("last_invoiced"),
            "has_credit_note": _flag("last_credit_note"),
            "has_return": _flag("last_return"),
        }
    )


def _flag(date_col: str) -> Column:
    return F.when(F.col(date_col).isNotNull(), "S").otherwise("N")


def invoice_rollup(flow: DataFrame, billing: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Invoices of each order line; only invoice edges meet the billing documents."""
    return invoice_edges(flow, billing, rules).groupBy(*LINE_KEY).agg(
        _sorted_list(F.col("target_id")).alias("invoice_ids"),
        _sorted_list(F.col("billing_type")).alias("invoice_types"),
        F.max("billed").alias("last_invoiced"),
    ).withColumn("invoiced", _flag("last_invoiced"))


def _rollup_of_types(flow: DataFrame, billing: DataFrame, types: tuple[str, ...], ids: str, last: str, flag: str) -> DataFrame:
    """Billing documents of some types per order line, whatever edge leads there; other documents
    are filtered out before the join."""
    bills = billing.where(F.col("billing_type").isin(list(types))).select(F.col("billing_id").alias("target_id"), "billed")
    found = flow.select(*LINE_KEY, "target_id").join(bills, "target_id").groupBy(*LINE_KEY)
    return found.agg(_sorted_list(F.col("target_id")).alias(ids), F.max("billed").alias(last)).withColumn(flag, _flag(last))


def credit_note_rollup(flow: DataFrame, billing: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    return _rollup_of_types(flow, billing, rules.credit_note_types, "credit_note_ids", "last_credit_note", "has_credit_note")


def return_rollup(flow: DataFrame, billing: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    return _rollup_of_types(flow, billing, rules.return_types, "return_ids", "last_return", "has_return")


def shipped_not_billed(
    items: DataFrame,
    flow: DataFrame,
    delivery: DataFrame,
    billing: DataFrame,
    cancellations: DataFrame,
    as_of,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Order lines that left the warehouse by ``as_of`` and have no standing invoice.

    Only finished deliveries count, later goods issues are plans. An invoice that any cancellation
    names is void; credit notes, returns and cancellations are no invoices. Deliveries are filtered
    and invoices marked before either meets the edges, and repeated edges change nothing.
    """
    day = F.lit(as_of).cast("date")
    left = delivery.where((F.trim("movement_status") == "C") & (F.col("goods_issue") <= day))
    left = left.where(F.col("goods_issue") != F.lit(NO_GOODS_ISSUE).cast("date"))
    shipped = delivery_rollup(flow, left, rules)

    no_invoice = [*rules.credit_note_types, *rules.return_types, *rules.cancellation_types]
    cancelled = cancellations.select(F.col("cancelled_id").alias("billing_id"), F.lit(True).alias("void"))
    invoices = billing.where(F.col("billed").isNotNull() & ~F.col("billing_type").isin(no_invoice))
    invoices = invoices.join(cancelled.dropna().distinct(), "billing_id", "left")
    edges = flow.where(F.col("target_type") == rules.invoice_edge).select(*LINE_KEY, F.col("target_id").alias("billing_id"))
    billed = edges.join(invoices.select("billing_id", "void"), "billing_id").groupBy(*LINE_KEY).agg(
        F.bool_or(F.col("void").isNull()).alias("stands"),
        F.count_distinct(F.when(F.col("void"), F.col("billing_id"))).alias("void_invoices"),
    )
    lines = items.select(*LINE_KEY, "net_value").join(shipped, LINE_KEY).join(billed, LINE_KEY, "left")
    return lines.where(~F.coalesce("stands", F.lit(False))).select(
        *LINE_KEY,
        F.col("last_goods_issue").alias("shipped_on"),
        F.col("delivered_qty").alias("shipped_qty"),
        F.coalesce("void_invoices", F.lit(0)).cast("bigint").alias("void_invoices"),
        F.datediff(day, "last_goods_issue").alias("days_open"),
        "net_value",
    )


FLAG_COLUMNS = ("invoiced", "has_credit_note", "has_return")


def flag_columns() -> dict[str, Column]:
    """The three S/N flags, from the latest date of their documents."""
    dates = ("last_invoiced", "last_credit_note", "last_return")
    return {name: _flag(last) for name, last in zip(FLAG_COLUMNS, dates)}


SUMMARY_COLUMNS = [
    "order_id",
    "line_no",
    "first_delivery_created",
    "last_goods_issue",
    "delivered_qty",
    "invoice_ids",
    "invoice_types",
    "last_invoiced",
    "invoiced",
    "credit_note_ids",
    "last_credit_note",
    "has_credit_note",
    "return_ids",
    "last_return",
    "has_return",
]


def line_document_summary(
    flow: DataFrame, delivery: DataFrame, billing: DataFrame, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Deliveries, invoices, credit notes and returns of each order line in one row.

    Columns of a rollup without a row for the line are NULL, except the three S/N flags,
    which are 'N'.
    """
    bills = billing_rollups(flow, billing, rules)
    nulled = {
        "invoice_ids": "has_invoice_edge",
        "invoice_types": "has_invoice_edge",
        "last_invoiced": "has_invoice_edge",
        "invoiced": "has_invoice_edge",
        "credit_note_ids": "has_credit_edge",
        "last_credit_note": "has_credit_edge",
        "has_credit_note": "has_credit_edge",
        "return_ids": "has_return_edge",
        "last_return": "has_return_edge",
        "has_return": "has_return_edge",
    }
    bills = bills.withColumns({c: F.when(F.col(flag), F.col(c)) for c, flag in nulled.items()})
    joined = delivery_rollup(flow, delivery, rules).join(bills, LINE_KEY, "full")
    flags = {c: F.coalesce(F.col(c), F.lit("N")) for c in FLAG_COLUMNS}
    return joined.withColumns(flags).select(*SUMMARY_COLUMNS)


def first_scheduled_col() -> Column:
    """Date of the lowest-numbered entry of a line's schedule list (not the earliest date).

    Among entries with the same number the earliest date wins, NULL dates last. The choice is
    a per-row array minimum, so it needs no window or shuffle.
    """
    keyed = F.transform(
        "schedule",
        lambda s: F.struct(
            s["sequence"].isNull().alias("no_seq"),
            s["sequence"].alias("seq"),
            s["scheduled"].isNull().alias("no_date"),
            s["scheduled"].alias("scheduled"),
        ),
    )
    return F.array_min(keyed)["scheduled"]


def first_schedule_date(items: DataFrame) -> DataFrame:
    """Per order line with a schedule, the date of its lowest-numbered schedule entry."""
    return items.where(F.size("schedule") > 0).select(
        *LINE_KEY, first_scheduled_col().alias("first_scheduled")
    )


def first_sea_transport(flow: DataFrame, delivery: DataFrame, rules: ExportRules = ExportRules()) -> DataFrame:
    """Per order line with sea transport: earliest parsed creation date and the first transport
    id by raw date text (NULL first), then id; the two are chosen independently."""
    sea = F.filter(
        "transports",
        lambda t: (F.trim(t["transport_type"]) == rules.sea_transport_type)
        & (F.trim(t["mode"]) == rules.sea_transport_mode),
    )
    transports = delivery.select(F.col("delivery_id").alias("target_id"), F.inline(sea))
    edges = flow.where(F.col("target_type") == rules.delivery_edge).select(
        "order_id", "line_no", "target_id"
    )
    joined = edges.join(transports, "target_id")
    return joined.groupBy(*LINE_KEY).agg(
        F.min(parse_date_text(F.col("created"))).alias("transport_created"),
        F.min(F.struct("created", "transport_id"))["transport_id"].alias("first_transport_id"),
    )
