"""Column functions that clean keys, codes, numbers and dates.

All are built-in Spark expressions, so they stay inside whole-stage code generation and are pushed
wherever Catalyst can push them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no exponent or
# thousands separator.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# 'YYYY-MM-DD', optionally followed by a time that is ignored, or 'YYYYMMDD'.
ISO_DATE_PREFIX = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?( ?(Z|[+-][0-9]{2}:?[0-9]{2}))?)?$"
)
COMPACT_DATE = r"^[0-9]{8}$"
# 'YYYYMM' with a month from 01 to 12.
YEAR_MONTH = r"^[0-9]{4}(0[1-9]|1[0-2])$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_key(c: Column | str) -> Column:
    """Surrounding spaces trimmed and leading zeros removed, for joins across key formats."""
    return F.regexp_replace(F.trim(_col(c)), "^0+", "")


def pad_key(c: Column | str, width: int) -> Column:
    """Left-pads a key with zeros to ``width``; longer keys are kept whole."""
    s = _col(c).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result as NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def norm_code(c: Column | str) -> Column:
    """Trimmed, upper-cased code for lenient flag comparisons."""
    return F.upper(F.trim(_col(c)))


def to_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    s = F.trim(_col(c).cast("string"))
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def is_bad_number(c: Column | str) -> Column:
    """True when a value is present but is not a plain decimal number."""
    s = _col(c).cast("string")
    return s.isNotNull() & ~F.coalesce(F.trim(s).rlike(PLAIN_NUMBER), F.lit(False))


def parse_date_text(c: Column | str) -> Column:
    """Date text in 'YYYY-MM-DD' (time ignored) or 'YYYYMMDD'; anything else, including
    impossible calendar dates, is NULL."""
    s = _col(c).cast("string")
    iso = F.regexp_extract(s, ISO_DATE_PREFIX, 1)
    return F.when(s.rlike(ISO_DATE_PREFIX), F.try_to_date(iso, "yyyy-MM-dd")).when(
        s.rlike(COMPACT_DATE), F.try_to_date(s, "yyyyMMdd")
    )


def parse_year_month(c: Column | str) -> Column:
    """First day of the month of a 'YYYYMM' code, NULL when the code is not a valid month."""
    s = _col(c).cast("string")
    return F.when(s.rlike(YEAR_MONTH), F.try_to_date(s, "yyyyMM"))


def repair_date(c: Column | str, sentinels: Sequence[date], typo_year: int | None) -> Column:
    """Sentinel dates become NULL; dates in a known typo year move back one year."""
    d = _col(c)
    out = F.when(
        d.isin([F.lit(s.isoformat()).cast("date") for s in sentinels]), F.lit(None).cast("date")
    )
    if typo_year is not None:
        out = out.when(F.year(d) == typo_year, F.add_months(d, -12))
    return out.otherwise(d)


def lookup(c: Column | str, pairs: Iterable[tuple[object, object]]) -> Column:
    """Value of a fixed code table, as a literal map; NULL for codes not in the table."""
    items = []
    for key, value in pairs:
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)[_col(c)]


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when the divisor is zero or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def round_sum(total: Column | str, places: int) -> Column:
    """Rounds a sum of doubles the same way whatever the order its rows were added in.

    That order changes the last binary digits only. They are rounded away first, so that a total
    halfway between two results always goes up.
    """
    return F.round(F.round(_col(total), places + 4), places)
