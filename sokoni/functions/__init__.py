"""Reusable column expressions; each returns a ``Column`` and runs inside
Spark's generated code, with no Python per row."""

from sokoni.functions.codes import (
    canonical_county,
    canonicalize,
    canonical_status,
    classify_keywords,
    latest_non_null,
    normalize_code,
    normalize_phone,
    parse_amount,
    rewrite_key_prefix,
    surrogate_key,
    tristate_flag,
)
from sokoni.functions.dates import parse_mixed_date, sunday_week, two_digit_year
from sokoni.functions.masking import mask_value
from sokoni.functions.text import blank_to_null, is_blank, normalize_text, sanitize_name, title_case, trim_ws

__all__ = [
    "blank_to_null", "canonical_county", "canonical_status", "canonicalize", "classify_keywords", "is_blank",
    "latest_non_null", "mask_value", "normalize_code", "normalize_phone", "normalize_text", "parse_amount",
    "parse_mixed_date", "rewrite_key_prefix", "sanitize_name", "sunday_week", "surrogate_key",
    "title_case", "tristate_flag", "trim_ws", "two_digit_year",
]
