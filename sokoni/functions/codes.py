"""Codes, phones, amounts, flags and keys as column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokoni.functions.text import col_of, title_case, trim_ws
from sokoni.schemas import MONEY

# Truthy spellings of the sheet's "Active?" column, compared upper-cased.
TRUE_SPELLINGS = ("Y", "YES", "TRUE", "1")

# Vehicle keywords in priority order, with the type each one names.
VEHICLE_TYPES: tuple[tuple[str, str], ...] = (
    ("hiace", "Toyota Hiace"),
    ("npr", "Isuzu NPR"),
    ("canter", "Mitsubishi Canter"),
    ("nv200", "Nissan NV200"),
    ("probox", "Toyota Probox"),
    ("carry", "Suzuki Carry"),
)

# County spellings of the zone master, lower-cased, and their canonical names.
COUNTY_ALIASES: dict[str, str] = {
    "nairobi": "Nairobi", "nbo": "Nairobi",
    "kiambu": "Kiambu", "kbu": "Kiambu", "kia": "Kiambu",
}


def normalize_phone(c: Column | str, country_code: str = "254") -> Column:
    """Phone number in international form, ``+<country><9 digits>``.

    Text starting ``+<country>0`` is NULL (a national zero after the country
    code).  Otherwise, on the digits alone: ``<country>`` plus 9 digits gains
    ``+``; ``0`` plus 9 digits swaps the ``0`` for ``+<country>``; 9 digits
    starting 1 or 7 gain ``+<country>``; anything else is NULL.
    """
    raw = trim_ws(c)
    digits = F.regexp_replace(raw, r"[^0-9]", "")
    cc = re.escape(country_code)
    return (
        F.when(raw.startswith(f"+{country_code}0"), F.lit(None).cast("string"))
        .when(digits.rlike(rf"^{cc}\d{{9}}$"), F.concat(F.lit("+"), digits))
        .when(digits.rlike(r"^0\d{9}$"), F.concat(F.lit(f"+{country_code}"), digits.substr(2, 9)))
        .when(digits.rlike(r"^[17]\d{8}$"), F.concat(F.lit(f"+{country_code}"), digits))
    )


def parse_amount(c: Column | str) -> Column:
    """Money written by hand (``KES 16,000``, ``28K``, ``25.9k``) as MONEY.

    Keeps digits and dots only, so signs are dropped and stray dots stay
    (``Ksh. 15,000`` reads as 0.15); multiplies by 1000 when the text ends
    in ``K`` or ``k``; rounds to cents.  Blank or unreadable text is NULL.
    """
    t = trim_ws(c)
    number = F.regexp_replace(t, r"[^0-9.]", "").try_cast("decimal(38,9)")
    scaled = F.when(t.rlike(r"[Kk]$"), number * F.lit(1000)).otherwise(number)
    return F.when(t != "", scaled.try_cast(MONEY))


def normalize_code(c: Column | str) -> Column:
    """Identifier with everything but ASCII letters and digits removed, upper-cased."""
    return F.upper(F.regexp_replace(trim_ws(c), r"[^A-Za-z0-9]", ""))


def rewrite_key_prefix(c: Column | str, old: str, new: str) -> Column:
    """Replace a leading ``old`` (case-sensitive) by ``new``; other values unchanged."""
    return F.regexp_replace(col_of(c), "^" + re.escape(old), new.replace("\\", "\\\\").replace("$", "\\$"))


def classify_keywords(c: Column | str, rules: Sequence[tuple[str, str]] = VEHICLE_TYPES,
                      default: str = "Unknown") -> Column:
    """Label of the first rule whose keyword occurs in the text, ignoring case."""
    low = F.lower(col_of(c))
    out = None
    for keyword, label in rules:
        cond = F.coalesce(low.contains(keyword.lower()), F.lit(False))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default) if out is not None else F.lit(default)


def canonicalize(c: Column | str, aliases: dict[str, str], fallback: Column | None = None) -> Column:
    """Map trimmed, lower-cased values through ``aliases``; other values
    become ``fallback`` of the trimmed text (the trimmed text itself by
    default).  NULL stays NULL."""
    t = trim_ws(c)
    low = F.lower(t)
    out = None
    for alias, name in aliases.items():
        out = F.when(low == alias, name) if out is None else out.when(low == alias, name)
    rest = t if fallback is None else fallback
    return rest if out is None else out.otherwise(rest)


def canonical_county(c: Column | str, aliases: dict[str, str] = COUNTY_ALIASES) -> Column:
    """County name: known aliases mapped, anything else title-cased; NULL stays NULL."""
    return canonicalize(c, aliases, title_case(trim_ws(c)))


def canonical_status(c: Column | str) -> Column:
    """Roster status: lower-cased, ``on leave`` as ``on_leave``, blank as ``unknown``."""
    low = F.lower(trim_ws(c))
    return F.when(low == "on leave", "on_leave").when(low == "", "unknown").otherwise(low)


def tristate_flag(c: Column | str, truthy: Iterable[str] = TRUE_SPELLINGS) -> Column:
    """True for a truthy spelling in any case, NULL when blank or NULL, else false."""
    up = F.upper(trim_ws(c))
    return F.when(up.isin(*truthy), True).when(up == "", None).when(up.isNotNull(), False)


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of the key's UTF-8 bytes."""
    return F.md5(col_of(c))


def latest_non_null(value: Column | str, order: Column | str) -> Column:
    """Aggregate: the non-NULL value of the row with the greatest ``order``.

    Rows with a NULL ``order`` rank below every ordered row; remaining ties
    go to the greatest value.  NULL when every value is NULL.
    """
    v = col_of(value)
    o = col_of(order)
    key = F.when(v.isNotNull(), F.struct(o.isNotNull().alias("dated"), o.alias("o"), v.alias("v")))
    return F.max(key).getField("v")
