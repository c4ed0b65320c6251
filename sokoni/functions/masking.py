"""Masking of personal data for wide audiences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokoni.functions.text import col_of


def mask_value(c: Column | str, key: str) -> Column:
    """Keyed SHA-256 digest of the value, hex-encoded; NULL stays NULL.

    Without ``key`` the digest cannot be recomputed from a guessed value, so
    low-entropy data such as phone numbers cannot be read back.  Should the
    digest happen to contain the value itself, a second digest under a
    derived key is used instead, so a mask never reveals its input.
    """
    v = col_of(c)
    first = F.sha2(F.concat(F.lit(key + "\u0000"), v), 256)
    second = F.sha2(F.concat(F.lit(key + "\u0001"), v), 256)
    leaks = (first == v) | ((F.length(v) > 3) & (F.instr(first, v) > 0))
    return F.when(v.isNotNull(), F.when(leaks, second).otherwise(first))
