"""Column functions: key and code cleaning, lenient parsing and free-text measures."""

from panelflow.functions.cleaning import (
    blank_to_null,
    is_bad_number,
    lookup,
    norm_code,
    pad_key,
    parse_date_text,
    parse_year_month,
    repair_date,
    safe_ratio,
    strip_key,
    to_number,
)

__all__ = [
    "blank_to_null",
    "is_bad_number",
    "lookup",
    "norm_code",
    "pad_key",
    "parse_date_text",
    "parse_year_month",
    "repair_date",
    "safe_ratio",
    "strip_key",
    "to_number",
]
