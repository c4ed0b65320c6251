"""Dates typed by hand in several shapes.

The first shape that matches decides, and an impossible date such as
31/02/2026 gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokoni.functions.text import col_of, trim_ws

ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}"
DAY_MONTH_YEAR = r"^\d{2}/\d{2}/\d{4}$"
MONTH_NAME_DAY = r"^[A-Za-z]+ \d{1,2}$"
DAY_MONTH_YY = r"^\d{2}-\d{2}-\d{2}$"


def two_digit_year(yy: Column, pivot: int = 69) -> Column:
    """Four-digit year from two digits: ``pivot``-99 are 19xx, the rest 20xx."""
    return F.when(yy.cast("int") >= pivot, F.concat(F.lit("19"), yy)).otherwise(F.concat(F.lit("20"), yy))


def parse_mixed_date(c: Column | str, default_year: int = 2026, allow_two_digit_year: bool = False) -> Column:
    """Parse a hand-typed date.

    Accepted, tested on the trimmed text in this order: a ``yyyy-MM-dd``
    prefix (a time may follow); exactly ``dd/MM/yyyy``; a short or full
    English month name, one space and a one- or two-digit day, taken in
    ``default_year``; and, when ``allow_two_digit_year``, exactly
    ``dd-MM-yy``.  Anything else is NULL.
    """
    t = trim_ws(c)
    month_day = F.concat(t, F.lit(f" {default_year}"))
    out = (
        F.when(t.rlike(ISO_PREFIX), F.try_to_date(t.substr(1, 10), "yyyy-MM-dd"))
        .when(t.rlike(DAY_MONTH_YEAR), F.try_to_date(t, "dd/MM/yyyy"))
        .when(t.rlike(MONTH_NAME_DAY),
              F.coalesce(F.try_to_date(month_day, "MMM d yyyy"),
                         F.try_to_date(month_day, "MMMM d yyyy")))
    )
    if allow_two_digit_year:
        full = F.concat(t.substr(1, 6), two_digit_year(t.substr(7, 2)))
        out = out.when(t.rlike(DAY_MONTH_YY), F.try_to_date(full, "dd-MM-yyyy"))
    return out


def sunday_week(d: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday, 0-53 (days before the
    year's first Sunday are week 0)."""
    d = col_of(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")
