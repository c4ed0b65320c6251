"""Text column expressions for hand-edited data.

Spark's ``trim`` removes only spaces and its ``initcap`` splits words only
at spaces.  Sheet cells carry tabs, no-break spaces and hyphenated names,
so these helpers trim all Unicode white space and title-case at any
non-alphanumeric character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OUTER_WS = r"(?U)^\s+|\s+$"
_ANY_WS = r"(?U)\s"
# Zero-width split point right after every character that is not a letter or digit.
_AFTER_DELIMITER = r"(?<=[^\p{L}\p{N}])"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space, tabs included."""
    return F.regexp_replace(col_of(c), _OUTER_WS, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or white space only; NULL stays NULL."""
    return F.regexp_replace(col_of(c), _ANY_WS, "") == ""


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with the empty string turned into NULL."""
    t = trim_ws(c)
    return F.when(t != "", t)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each word, lower-case the rest.

    Words are split at white space and punctuation, so ``south-b`` gives
    ``South-B`` and ``o'neil`` gives ``O'Neil``.
    """
    parts = F.split(F.lower(col_of(c)), _AFTER_DELIMITER, -1)
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(p.substr(F.lit(1), F.lit(1))),
                                              p.substr(F.lit(2), F.length(p)))),
        "",
    )


def sanitize_name(c: Column | str) -> Column:
    """Column name from header text: trimmed, lower-cased, every character
    outside ``[a-z0-9_]`` replaced by ``_`` and outer underscores stripped."""
    low = F.lower(trim_ws(c))
    return F.regexp_replace(F.regexp_replace(low, r"[^a-z0-9_]", "_"), r"^_+|_+$", "")


TEXT_STYLES = ("trim", "lower", "upper", "title", "null_if_blank")


def normalize_text(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Trim each column named in ``spec``, then apply its style: ``lower``,
    ``upper``, ``title``, ``null_if_blank`` or just ``trim``."""
    styles = {"trim": lambda t: t, "lower": F.lower, "upper": F.upper, "title": title_case,
              "null_if_blank": lambda t: F.when(t != "", t)}
    unknown = set(spec.values()) - set(TEXT_STYLES)
    if unknown:
        raise ValueError(f"unknown text styles: {sorted(unknown)}")
    return df.select(*[styles[spec[c]](trim_ws(c)).alias(c) if c in spec else F.col(c) for c in df.columns])
