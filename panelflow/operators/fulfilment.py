"""On-time-in-full classification of order lines and orders.

Each classifier is an ordered ``when`` chain over columns of a line that already carries its
deadlines (``valid_until``, ``preferred``, ``is_key_account``) and its document rollups
(``first_delivery_created``, ``last_goods_issue``, ``delivered_qty``, ``last_invoiced``). Order
results are aggregations by order joined back to the lines, which keeps a very large order's
lines spread over tasks instead of sorting them in one window partition.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.config import SalesRules

SHIPPED = "Despachado"
PICKUP = "Cliente retira"
PLANNED = "Planificado"
UNPLANNED = "No planificado"
DONE = "Cumplido"
PARTIAL = "Cumple parcial"
DONE_LATE = "Cumplido con atraso"
LOST = "Venta perdida"
LATE_OPEN = "Atrasado en curso"
PENDING = "Pendiente"


def _d(value) -> Column:
    return F.lit(value).cast("date") if isinstance(value, (date, str)) else value


def shipment_status_col(rules: SalesRules = SalesRules()) -> Column:
    """Shipping state of a line."""
    return (
        F.when(F.col("last_goods_issue").isNotNull(), SHIPPED)
        .when(F.col("incoterm").isin(list(rules.pickup_incoterms)), PICKUP)
        .when(F.col("first_delivery_created").isNotNull(), PLANNED)
        .otherwise(UNPLANNED)
    )


def days_to_dispatch_col() -> Column:
    return F.datediff(F.col("last_goods_issue"), F.col("first_delivery_created"))


def on_time_col(as_of) -> Column:
    """Dispatch against the preferred date; unshipped lines are late once it has passed."""
    gi, preferred = F.col("last_goods_issue"), F.col("preferred")
    return (
        F.when(gi.isNull() & (preferred < _d(as_of)), "No enviado")
        .when(gi.isNull(), F.lit(None).cast("string"))
        .when(gi <= preferred, "A tiempo")
        .otherwise("Atrasado")
    )


def is_full_col() -> Column:
    return F.coalesce(F.col("delivered_qty"), F.lit(0)) >= F.col("quantity")


def line_fulfilment_col(as_of) -> Column:
    """On-time-in-full category of a line; key accounts are judged against their validity."""
    as_of = _d(as_of)
    gi = F.col("last_goods_issue")
    done = gi.isNotNull() & F.col("last_invoiced").isNotNull()
    full = F.when(is_full_col(), DONE).otherwise(PARTIAL)
    valid, preferred = F.col("valid_until"), F.col("preferred")
    key_account = (
        F.when(done & (gi <= valid), full).when(as_of > valid, LOST).otherwise(PENDING)
    )
    others = (
        F.when(done & (gi <= preferred), full)
        .when(done & (gi <= valid), DONE_LATE)
        .when(as_of > valid, LOST)
        .when(as_of > preferred, LATE_OPEN)
        .otherwise(PENDING)
    )
    return F.when(F.col("is_key_account"), key_account).otherwise(others)


def closure_col() -> Column:
    """How a line closed by a closure code was closed; NULL for lines not closed."""
    return (
        F.when(~F.coalesce(F.col("is_closure"), F.lit(False)), F.lit(None).cast("string"))
        .when(F.col("last_goods_issue").isNull(), "Cerrado sin despacho")
        .when(is_full_col(), "Cerrado con despacho completo")
        .otherwise("Cerrado con despacho parcial")
    )


def ageing_band_cols(rules: SalesRules = SalesRules()) -> dict[str, Column]:
    """Band of days late (late in progress) or days left (pending), with its sort rank."""
    cuts = rules.day_cuts
    late_labels = ["-7 a 0 días", "-15 a -7 días", "-30 a -15 días", "-45 a -30 días",
                   "-60 a -45 días", "Menos de -60 días"]
    left_labels = ["0-7 días", "7-15 días", "15-30 días", "30-45 días", "45-60 días",
                   "Más de 60 días"]
    n = len(cuts) + 1
    late_rank = [n - i for i in range(n)]
    left_rank = [n + 1 + i for i in range(n)]

    def banded(days: Column, values: list) -> Column:
        out = F.when(days <= cuts[0], F.lit(values[0]))
        for cut, v in zip(cuts[1:], values[1:-1]):
            out = out.when(days <= cut, F.lit(v))
        return out.otherwise(F.lit(values[-1]))

    category = F.col("fulfilment")
    late, left = F.col("days_late"), F.col("days_left")
    band = F.when(category == LATE_OPEN, banded(late, late_labels)).when(
        category == PENDING, banded(left, left_labels)
    )
    rank = F.when(category == LATE_OPEN, banded(late, late_rank)).when(
        category == PENDING, banded(left, left_rank)
    )
    return {"band": band, "band_rank": rank.cast("int")}


def order_rollup(lines: DataFrame, as_of) -> DataFrame:
    """Per order: units ordered and delivered, fulfilment category and shipment state.

    ``lines`` carries ``quantity``, ``delivered_qty``, ``valid_until``, ``fulfilment`` and
    ``shipment_status`` per line.
    """
    agg = lines.groupBy("order_id").agg(*order_aggregates())
    return agg.select(
        "order_id",
        "ordered_units",
        "delivered_units",
        *[c.alias(n) for n, c in order_categories(as_of).items()],
    )


def order_aggregates(over: Callable[[Column], Column] = lambda c: c) -> list[Column]:
    """Per-order aggregates behind the order fulfilment and shipment categories.

    ``over`` may turn each aggregate into a window function, which keeps the lines.
    """
    status = F.col("shipment_status")
    return [
        over(F.sum("quantity")).cast("decimal(28,3)").alias("ordered_units"),
        over(F.sum(F.coalesce(F.col("delivered_qty"), F.lit(0)))).cast("decimal(28,3)").alias("delivered_units"),
        over(F.max("valid_until")).alias("order_valid_until"),
        over(F.bool_or(F.col("fulfilment").isin(DONE_LATE, LATE_OPEN))).alias("any_late"),
        over(F.count(F.lit(1))).alias("n_lines"),
        over(F.count_if(status == SHIPPED)).alias("n_shipped"),
        over(F.bool_or(status == PICKUP)).alias("any_pickup"),
        over(F.bool_or(status == PLANNED)).alias("any_planned"),
    ]


def order_categories(as_of) -> dict[str, Column]:
    """Order fulfilment and shipment categories from ``order_aggregates``."""
    as_of = _d(as_of)
    delivered = F.col("delivered_units")
    fulfilment = (
        F.when((delivered == 0) & (F.col("order_valid_until") >= as_of), PENDING)
        .when(delivered == 0, LOST)
        .when(delivered < F.col("ordered_units"), PARTIAL)
        .when(F.col("any_late"), DONE_LATE)
        .otherwise(DONE)
    )
    shipment = (
        F.when(F.col("n_shipped") == F.col("n_lines"), "Despachado total")
        .when(F.col("n_shipped") > 0, "Despachado parcial")
        .when(F.col("any_pickup"), PICKUP)
        .when(F.col("any_planned"), PLANNED)
        .otherwise(UNPLANNED)
    )
    return {"order_fulfilment": fulfilment, "order_shipment": shipment}


def order_load(lines: DataFrame) -> DataFrame:
    """Per order: volume and gross weight, missing values counting 0, rounded to 3 decimals."""
    return lines.groupBy("order_id").agg(*order_load_aggregates())


def order_load_aggregates(over: Callable[[Column], Column] = lambda c: c) -> list[Column]:
    return [
        F.round(over(F.sum(F.coalesce(F.col("line_m3"), F.lit(0.0)))), 3).alias("order_m3"),
        F.round(over(F.sum(F.coalesce(F.col("gross_kg"), F.lit(0.0)))), 3).alias("order_kg"),
    ]


def truck_utilisation(load: DataFrame, routing: DataFrame) -> DataFrame:
    """Order volume and weight against the capacity of the truck that serves each ship-to."""
    joined = routing.select("order_id", "ship_to", "max_m3", "max_kg").join(load, "order_id")
    return joined.select(
        "order_id",
        "ship_to",
        "order_m3",
        "order_kg",
        "max_m3",
        "max_kg",
        F.round(F.col("order_m3") / F.col("max_m3"), 4).alias("m3_utilisation"),
        F.round(F.col("order_kg") / F.col("max_kg"), 4).alias("kg_utilisation"),
    )
