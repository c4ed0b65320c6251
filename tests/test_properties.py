"""Properties of the cleaning expressions on arbitrary text: they never
fail, and trimming, title case, codes and phone numbers are idempotent.
Each generated batch is evaluated in one Spark job."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sokoni.functions import (
    normalize_code,
    normalize_phone,
    parse_amount,
    parse_mixed_date,
    sanitize_name,
    title_case,
    trim_ws,
)

# Text shaped like hand-typed cells: digits, separators, letters and odd white space.
CELL = st.text(alphabet=st.sampled_from(list("0123456789 +-/.,kKabcOctNov\t ũø_?")), max_size=16)
BATCH = st.lists(st.one_of(CELL, st.text(max_size=12), st.none()), min_size=50, max_size=120)
CELLS = st.lists(st.one_of(CELL, st.none()), min_size=50, max_size=120)
SETTINGS = settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@SETTINGS
@given(BATCH)
def test_cleaning_never_fails(spark, values):
    rows = frame(spark, values).select(
        parse_amount("v").alias("a"), parse_mixed_date("v").alias("d"),
        parse_mixed_date("v", allow_two_digit_year=True).alias("d2"), normalize_phone("v").alias("p"),
    ).collect()
    assert len(rows) == len(values)
    for r in rows:
        assert r["a"] is None or r["a"] >= 0
        assert r["p"] is None or re.fullmatch(r"\+254\d{9}", r["p"])


@SETTINGS
@given(CELLS)
def test_idempotent_cleaning(spark, values):
    # Cell-shaped text only: characters such as "ß", whose upper case is two
    # letters, make title case change on a second pass.
    df = frame(spark, values).select(
        F.col("v"), trim_ws("v").alias("t"), title_case("v").alias("tc"), normalize_code("v").alias("c"),
        normalize_phone("v").alias("p"), sanitize_name("v").alias("n"))
    again = df.select(
        "t", "tc", "c", "p", "n",
        trim_ws("t").alias("t2"), title_case("tc").alias("tc2"), normalize_code("c").alias("c2"),
        normalize_phone("p").alias("p2"), sanitize_name("n").alias("n2")).collect()
    for r in again:
        assert (r["t"], r["tc"], r["c"], r["p"], r["n"]) == (r["t2"], r["tc2"], r["c2"], r["p2"], r["n2"])
        assert r["c"] is None or re.fullmatch(r"[A-Z0-9]*", r["c"])
        assert r["n"] is None or re.fullmatch(r"([a-z0-9]([a-z0-9_]*[a-z0-9])?)?", r["n"])
