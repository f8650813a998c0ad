"""Comparison of result tables as multisets of normalised rows.

Rounded doubles can legitimately differ by one unit in their last rounded place between engines
when the unrounded value sits on a tie (Spark rounds the exact binary value, other engines round
a scaled copy). Rows left over after an exact comparison are therefore paired again allowing that
one-unit difference and nothing more.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(value).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def rows_of(records: list[tuple]) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in records)


def spark_rows(df) -> Counter:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(relation) -> Counter:
    return rows_of(relation.fetchall())


def _decimals(x: float) -> int:
    text = repr(x)
    return len(text.split(".")[1]) if "." in text and "e" not in text else 0


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        unit = 10.0 ** -min(_decimals(a), _decimals(b))
        return abs(a - b) <= unit * 1.000001
    return False


def _key(row: tuple) -> tuple:
    return tuple(v for v in row if not isinstance(v, float))


def leftovers(left: Counter, right: Counter) -> tuple[list, list]:
    """Rows of each side with no partner, after pairing rows equal up to rounding ties."""
    only_left = list((left - right).elements())
    only_right = list((right - left).elements())
    unmatched = []
    for row in only_left:
        for i, other in enumerate(only_right):
            if _key(row) == _key(other) and len(row) == len(other) and all(
                _close(a, b) for a, b in zip(row, other)
            ):
                del only_right[i]
                break
        else:
            unmatched.append(row)
    return unmatched, only_right


def same_rows(left: Counter, right: Counter) -> bool:
    a, b = leftovers(left, right)
    return not a and not b


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    a, b = leftovers(left, right)
    return f"{len(a)} rows only in the first, {len(b)} only in the second\nfirst: {a[:limit]}\nsecond: {b[:limit]}"
