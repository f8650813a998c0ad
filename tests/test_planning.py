"""Stock promises, backlog history, changes between dates, billing gaps and forecasts on rows made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from panelflow.operators import allocation, backlog, documents, exporters, forecast
from panelflow.plans.fulfilment_dates import fulfilment_changes
from panelflow.sources.tables import SCHEMAS

DAY = dt.date(2026, 6, 15)


def days(n: int) -> dt.timedelta:
    return dt.timedelta(days=n)


def frame(spark, table: str, *rows: dict):
    """Rows of an input table; columns that are not given are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


class Frames:
    """Input tables made of given rows; a table without rows is empty."""

    def __init__(self, spark, **tables):
        self.spark, self.tables = spark, tables

    def __getattr__(self, name):
        return frame(self.spark, name, *self.tables.get(name, []))


# Stock allocation


def test_allocation_equals_serving_lines_one_by_one(spark):
    rng = random.Random(2)
    lines, left = [], {"hot": Decimal(700), "b": Decimal("10.5"), "minus": Decimal(-3)}
    for i in range(600):
        material = rng.choice(["hot"] * 5 + ["b", "minus", "none"])
        day = DAY + days(rng.randrange(6))
        lines.append((f"{i // 3:03}", str(i % 3), material, day, day - days(rng.randrange(2)), Decimal(rng.randrange(1, 9000)) / 1000))
    stock = [(m, units, Decimal(0), Decimal(0)) for m, units in left.items()]
    expected = {}
    for order, line, material, _, _, needed in sorted(lines, key=lambda r: (r[3], r[4], r[0], r[1])):
        given = min(needed, max(left.get(material, Decimal(0)), Decimal(0)))
        left[material] = left.get(material, Decimal(0)) - given
        expected[order, line] = (given, "Sin stock" if not given else "Stock parcial" if given < needed else "Stock disponible")
    schema = "order_id string, line_no string, material_id string, preferred date, created date, needed_units decimal(28,3)"
    units = spark.createDataFrame(stock, "material_id string, tcds_units decimal(28,3), tcdc_units decimal(28,3), tcd4_units decimal(28,3)")
    found = allocation.allocate_stock(spark.createDataFrame(lines, schema), units)
    assert {(r.order_id, r.line_no): (r.allocated_units, r.coverage) for r in found.collect()} == expected
    # Lines are only put in order within their day, so the hot material is no task of its own.
    plan = found._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Window" in line and "needed_units" in line]
    assert sorts and all("preferred" in line for line in sorts)


# Backlog history


def test_backlog_equals_counting_every_monday(spark):
    rng = random.Random(4)
    start, end = dt.date(2026, 1, 5), dt.date(2026, 3, 30)
    zones = {f"o{i}": {rng.choice("xyz") for _ in range(rng.randrange(1, 3))} for i in range(40)}
    lines = []
    for order in [o for o in zones for _ in range(rng.randrange(1, 6))]:
        created = dt.date(2025, 12, 1) + days(rng.randrange(120))
        issue = created + days(rng.randrange(90)) if rng.random() < 0.5 else None
        lines.append((order, created, created + days(rng.randrange(80)), created + days(rng.randrange(-5, 60)), issue, rng.randrange(9000) / 1000))
    expected = defaultdict(lambda: [0, set(), 0.0, 0.0])
    day = start
    while day <= end:
        for order, created, valid, preferred, issue, m3 in lines:
            if created < day <= valid and not (issue and issue <= day):
                for zone in zones[order]:
                    row = expected[day, zone]
                    row[0] += 1
                    row[1].add(order)
                    row[2] += m3
                    row[3] += m3 * (preferred < day)
        day += days(7)
    schema = "order_id string, created date, valid_until date, preferred date, first_goods_issue date, line_m3 double"
    routing = spark.createDataFrame([(o, z) for o in zones for z in sorted(zones[o]) * 2], "order_id string, zone string")
    found = backlog.backlog_history(spark.createDataFrame(lines, schema), routing, start, end).collect()
    got = {(r.day, r.zone): (r.lines, r.orders, round(r.open_m3, 3), round(r.late_m3, 3)) for r in found}
    assert got == {key: (n, len(orders), round(m3, 3), round(late, 3)) for key, (n, orders, m3, late) in expected.items()}


# Changes between two dates


def order(number: str, created: dt.date, requested: dt.date) -> dict:
    return {"order_id": number, "order_type": "ZPN", "sales_org": "CL11", "created": created, "requested_date": requested, "partners": []}


def changes(spark, **options) -> dict:
    """Order A ships and is billed on the 10th, B misses its date on the 12th, C is new on the 13th."""
    lines = [{"order_id": o, "line_no": "10", "material_id": "m", "quantity": Decimal(2), "schedule": []} for o in "ABC"]
    edge = {"order_id": "A", "line_no": "10", "target_line": "1"}
    tables = Frames(
        spark,
        order_header=[order("A", DAY - days(30), DAY), order("B", DAY - days(30), DAY - days(4)), order("C", DAY - days(2), DAY + days(9))],
        order_item=lines,
        doc_flow=[edge | {"target_id": "d1", "target_type": "J"}, edge | {"target_id": "i1", "target_type": "M"}],
        delivery=[{"delivery_id": "d1", "created": DAY - days(6), "goods_issue": DAY - days(5), "items": [("1", Decimal(2))], "transports": []}],
        billing_header=[{"billing_id": "i1", "billing_type": "ZF2", "billed": DAY - days(5)}],
    )
    found = fulfilment_changes(tables, **options).collect()
    return {r.order_id: (r.category_before, r.category_after) for r in found}


def test_changes_see_only_what_was_known_on_each_date(spark):
    week = changes(spark, report_date=DAY)
    assert week == {"A": ("Pendiente", "Cumplido"), "B": ("Pendiente", "Atrasado en curso"), "C": (None, "Pendiente")}
    # A day before the delivery nothing of it is known, although the tables hold it.
    assert changes(spark, report_date=DAY - days(7)) == {}
    assert changes(spark, report_date=DAY, prior_date=DAY - days(1)) == {}
    # By default the day of the latest order counts, on which that order is not in scope yet.
    assert set(changes(spark)) == {"A", "B"}


# Shipped but not billed


def test_only_standing_invoices_settle_a_shipment(spark):
    def flow(line: str, target: str, kind: str) -> dict:
        return {"order_id": "A", "line_no": line, "target_id": target, "target_line": "1", "target_type": kind}

    def sent(number: str, issue: dt.date | None, status: str = "C ") -> dict:
        return {"delivery_id": number, "created": DAY - days(9), "goods_issue": issue, "movement_status": status, "items": [("1", Decimal(3))], "transports": []}

    edges = [flow(str(i), "d", "J") for i in range(6)] + [flow("0", "d", "J"), flow("6", "planned", "J"), flow("7", "open", "J")]
    edges += [flow("1", "stands", "M"), flow("2", "void", "M"), flow("2", "void", "M"), flow("3", "void", "M"), flow("3", "stands", "M")]
    edges += [flow("4", "credit", "M"), flow("5", "undated", "M")]
    found = documents.shipped_not_billed(
        frame(spark, "order_item", *[{"order_id": "A", "line_no": str(i), "net_value": Decimal(i)} for i in range(8)]),
        frame(spark, "doc_flow", *edges),
        frame(spark, "delivery", sent("d", DAY - days(4)), sent("planned", DAY + days(1)), sent("open", DAY - days(4), "B")),
        frame(
            spark, "billing_header",
            *[{"billing_id": b, "billing_type": t, "billed": d} for b, t, d in
              [("stands", "ZF2", DAY), ("void", "ZF2", DAY), ("credit", "ZNC", DAY), ("undated", "ZF2", None)]],
        ),
        frame(spark, "billing_cancellation", {"billing_id": "c1", "cancelled_id": "void"}, {"billing_id": "c2", "cancelled_id": "void"}, {"billing_id": "c3"}),
        DAY,
    )
    rows = {r.line_no: (r.shipped_qty, r.void_invoices, r.days_open, r.net_value) for r in found.collect()}
    assert rows == {line: (Decimal(3), voids, 4, Decimal(line)) for line, voids in {"0": 0, "2": 1, "4": 0, "5": 0}.items()}


# Exporters


def test_rows_without_id_follow_the_vote_of_their_name(spark):
    rows = [("1.0", "Sur S.P.A. "), ("1", "SUR SPA"), (" 2 ", "sur spa"), (None, "Sur Spa"), ("", "SUR, SPA")]
    rows += [("4", "Tie"), ("3", "TIE"), (None, "tie"), (None, "Súr Spa"), (None, "..."), (" .0", None), ("5", None)]
    customs = frame(spark, "customs_line", *[{"tax_id": t, "party": p, "fob_usd": "1.5" if t else "junk"} for t, p in rows])
    found = {r.exporter_id: tuple(r)[1:] for r in exporters.exporter_registry(customs).collect()}
    assert found == {
        "1": ("SUR SPA", 4, 4, 2, 3.0),
        "2": ("sur spa", 1, 1, 0, 1.5),
        "3": ("TIE", 2, 2, 1, 1.5),
        "4": ("Tie", 1, 1, 0, 1.5),
        "5": (None, 0, 1, 0, 1.5),
        None: ("...", 2, 3, 0, 1.5),
    }


# Shipment load


# Forecast


def test_forecast_uses_nothing_after_its_day_and_beats_repeating(spark):
    rng = random.Random(8)
    rows = []
    for m in range(60):
        level = rng.choice([0.02, 0.3, 1]) * rng.randrange(20, 200)
        for day in range(1, 330):
            if rng.random() < min(level / 40, 0.8):
                rows.append((f"m{m}", DAY - days(day), float(rng.randrange(1, 20))))
    schema = "material_id string, created date, base_quantity double"

    def run(data):
        history = forecast.demand_by_period(spark.createDataFrame(data, schema), DAY).cache()
        return {r.material_id: r for r in forecast.demand_forecast(history).collect()}, {r.material_id: r.p1 for r in history.collect()}

    found, before = run(rows)
    error = sum(abs(r.holdout_forecast - r.holdout_actual) for r in found.values())
    assert error <= sum(abs(before[m] - r.holdout_actual) for m, r in found.items())
    assert all(r.forecast_units >= 0 for r in found.values())
    # Later orders, and orders of the last period for the forecast made before it, change nothing.
    more, _ = run([*rows, ("m0", DAY, 1e6), ("m0", DAY + days(3), 1e6)])
    assert more == found
    other, _ = run([*rows, ("m0", DAY - days(28), 1e6)])
    assert {m: r.holdout_forecast for m, r in other.items()} == {m: r.holdout_forecast for m, r in found.items()}
    assert other["m0"].holdout_actual == found["m0"].holdout_actual + 1e6
