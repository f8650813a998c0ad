"""Line fulfilment on several reporting dates from one pass over orders and documents.

Deliveries and invoices are joined to their order lines once; each date then has its own aggregates
of the same group and its own category of the same row. Another date costs a few columns, not
another run of the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.config import SalesRules
from panelflow.operators import documents as docs
from panelflow.operators import fulfilment as ful
from panelflow.plans.sales import LINE_KEY, SalesPlan
from panelflow.sources.tables import Tables


def fulfilment_on(
    tables: Tables, dates: Sequence[date], rules: SalesRules = SalesRules(), rewind: bool = False
) -> DataFrame:
    """Per line in scope on any of ``dates``: its category on each, as columns ``on_0``, ``on_1``, ...

    NULL says that the line was not in scope on that date. With ``rewind`` a date knows only what had
    happened by then: later deliveries, goods issues and invoices don't count for it.
    """
    plan = SalesPlan(tables, max(dates), rules)
    edges = docs.delivery_edges(plan.flow, tables.delivery, rules)
    bills = docs.invoice_edges(plan.flow, tables.billing_header, rules)
    shipped, billed = [], []
    for i, day in enumerate(dates):
        until = F.lit(day if rewind else date.max)
        known = F.col("created") <= until
        shipped += [
            F.max(F.when(known & (F.col("real_issue") <= until), F.col("real_issue"))).alias(f"issue_{i}"),
            F.sum(F.when(known, F.col("edge_qty"))).alias(f"qty_{i}"),
        ]
        billed.append(F.max(F.when(F.col("billed") <= until, F.col("billed"))).alias(f"billed_{i}"))
    lines = plan.lines
    lines = lines.join(edges.groupBy(*LINE_KEY).agg(*shipped), LINE_KEY, "left")
    lines = lines.join(bills.groupBy(*LINE_KEY).agg(*billed), LINE_KEY, "left")
    for i, day in enumerate(dates):
        lines = lines.withColumns(
            {"last_goods_issue": F.col(f"issue_{i}"), "delivered_qty": F.col(f"qty_{i}"), "last_invoiced": F.col(f"billed_{i}")}
        ).withColumn(f"on_{i}", F.when(F.col("created") < F.lit(day), ful.line_fulfilment_col(day)))
    return lines.select(*LINE_KEY, *[f"on_{i}" for i in range(len(dates))])


def fulfilment_changes(
    tables: Tables, report_date: date | None = None, prior_date: date | None = None, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Lines whose category differs between two dates, each seen with what was known then.

    Without dates, the latest day on which an order was created is compared with the week before.
    Lines new since the prior date have no category there and always appear.
    """
    if report_date is None:
        report_date = tables.order_header.agg(F.max("created")).first()[0] or date.today()
    prior_date = prior_date or report_date - timedelta(days=7)
    both = fulfilment_on(tables, [prior_date, report_date], rules, rewind=True)
    return both.where(F.col("on_1").isNotNull() & ~F.col("on_0").eqNullSafe(F.col("on_1"))).select(
        *LINE_KEY,
        F.col("on_0").alias("category_before"),
        F.col("on_1").alias("category_after"),
        F.lit(report_date).alias("report_date"),
    )
