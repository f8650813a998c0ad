"""The open backlog as it stood on each of many days.

A line is open from the day after its creation until it ships or expires. It enters the sums as an
opening and a closing event, and the state on any day is the running total of the events before.
The lines are read once, however many days are asked for, and only the events per zone and week,
a few hundred rows, are ever put in order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VOLUME = "decimal(28,3)"
SPANS = "array<struct<first:bigint,last:bigint>>"


def _week_after(day: Column | str, start: date) -> Column:
    """Number of the first weekly day after a date, the day ``start`` being number 0."""
    return F.floor(F.datediff(day, F.lit(start)) / 7) + 1


def _joined_spans(spans: Column) -> Column:
    """Spans of weeks without overlaps, from a sorted list."""

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        touches = (F.size(done) > 0) & (span["first"] <= last["last"] + 1)
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast(SPANS), add)


def _event(week: Column, sign: int, **amounts: Column) -> Column:
    values = {"lines": F.lit(0), "orders": F.lit(0), "m3": F.lit(0), "late": F.lit(0)} | amounts
    return F.struct(
        week.alias("week"),
        *[(F.lit(sign) * value).cast(VOLUME if name in ("m3", "late") else "bigint").alias(name) for name, value in values.items()],
    )


def _line_events(span: Column) -> Column:
    """Both ends of a line's open time, and of the part of it that the line is late."""
    one, m3, end = F.lit(1), span["m3"], span["last"] + 1
    return F.array(
        _event(span["first"], 1, lines=one, m3=m3),
        _event(end, -1, lines=one, m3=m3),
        _event(F.least(span["late"], end), 1, late=m3),
        _event(end, -1, late=m3),
    )


def _order_events(span: Column) -> Column:
    return F.array(_event(span["first"], 1, orders=F.lit(1)), _event(span["last"] + 1, -1, orders=F.lit(1)))


def backlog_history(lines: DataFrame, zones: DataFrame, start: date, end: date) -> DataFrame:
    """Open lines, their orders, and open and late m3 per zone on every seventh day from ``start`` to ``end``.

    ``lines`` has ``order_id``, ``created``, ``valid_until``, ``preferred``, ``first_goods_issue`` and
    ``line_m3``; ``zones`` has (order_id, zone), where an order may ship to several zones and counts
    once in each. A line is open on a day after its creation, up to its validity, and before its
    first goods issue. It is late after its preferred date.
    """
    weeks = (end - start).days // 7 + 1
    until = F.least(F.col("valid_until"), F.date_sub("first_goods_issue", 1))  # the one that exists, if only one does
    spans = lines.select(
        "order_id",
        F.greatest(_week_after("created", start), F.lit(0)).alias("first"),
        F.least(_week_after(until, start) - 1, F.lit(weeks - 1)).alias("last"),
        F.greatest(_week_after("created", start), _week_after("preferred", start), F.lit(0)).alias("late"),
        F.col("line_m3").cast(VOLUME).alias("m3"),
    ).where("first <= last")

    orders = spans.groupBy("order_id").agg(
        F.collect_list(F.struct("first", "last", "late", "m3")).alias("lines"),
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"),
    )
    events = F.concat(
        F.flatten(F.transform("lines", _line_events)), F.flatten(F.transform(_joined_spans(F.col("spans")), _order_events))
    )
    per_order = orders.select("order_id", F.inline(events))
    amounts = ["lines", "orders", "m3", "late"]
    changes = per_order.join(zones.select("order_id", "zone").distinct(), "order_id").groupBy("zone", "week")
    changes = changes.agg(*[F.sum(a).alias(a) for a in amounts])
    quiet = changes.select("zone").distinct().withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    steps = changes.unionByName(quiet, allowMissingColumns=True).groupBy("zone", "week").agg(*[F.coalesce(F.sum(a), F.lit(0)).alias(a) for a in amounts])
    so_far = Window.partitionBy("zone").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    state = steps.select("zone", "week", *[F.sum(a).over(so_far).alias(a) for a in amounts])
    return state.where((F.col("week") < weeks) & (F.col("lines") > 0)).select(
        F.date_add(F.lit(start), (F.col("week") * 7).cast("int")).alias("day"),
        "zone",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("m3").cast("double").alias("open_m3"),
        F.col("late").cast("double").alias("late_m3"),
    )
