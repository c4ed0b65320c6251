"""Reports over the warehouse job log and the assistant's query log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokoni.functions.text import trim_ws
from sokoni.operators.governed import ALLOWED_VIEWS
from sokoni.operators.metrics import as_timestamp

# A table reference after FROM or JOIN: letters, digits, _, ., - or backticks.
TABLE_AFTER_KEYWORD = r"(?U)(?:from|join)\s+([`\w.-]+)"

UNTAGGED = "untagged"


def _first_bad(names: Column, allowed: Sequence[str]) -> Column:
    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    last_parts = F.transform(
        names, lambda n: F.try_element_at(F.split(F.regexp_replace(n, "`", ""), r"\.", -1), F.lit(-1)))
    return F.try_element_at(F.filter(last_parts, lambda p: ~F.array_contains(allowed_arr, p)), F.lit(1))


def audit_query_log(log: DataFrame, sql_col: str = "sql", allowed: Sequence[str] = ALLOWED_VIEWS,
                    id_col: str = "query_id") -> DataFrame:
    """Verdict on every logged SQL statement against a read-only allowlist.

    After white space runs are collapsed and the text lower-cased (NULL as
    empty), the first failing rule decides: ``not_select`` when it does not
    start with ``select``; ``multiple_statements`` when a ``;`` remains
    after trailing ones are removed; ``no_table`` when no name follows
    ``from`` or ``join``; ``table_not_allowed`` when a name's last dotted
    part is not an allowed view (``bad_table`` is the first such part).

    This is an audit report, not access control: comma-joined tables are
    not examined.
    """
    s = F.lower(trim_ws(F.regexp_replace(F.coalesce(F.col(sql_col), F.lit("")), r"(?U)\s+", " ")))
    names = F.regexp_extract_all(s, F.lit(TABLE_AFTER_KEYWORD), 1)
    bad = _first_bad(names, allowed)
    reason = (
        F.when(~s.startswith("select"), F.lit("not_select"))
        .when(F.regexp_replace(s, r";+$", "").contains(";"), F.lit("multiple_statements"))
        .when(F.size(names) == 0, F.lit("no_table"))
        .when(bad.isNotNull(), F.lit("table_not_allowed"))
    )
    return log.select(
        F.col(id_col),
        reason.isNull().alias("is_safe"),
        reason.alias("reason"),
        F.when(reason == "table_not_allowed", bad).alias("bad_table"),
    )


def top_costly_jobs(jobs: DataFrame, as_of: dt.datetime | str | Column | None = None, days: int = 7,
                    k: int = 20) -> DataFrame:
    """The ``k`` query jobs with the most bytes billed since ``as_of`` minus
    ``days`` days, for cost review (a top-k report)."""
    since = as_timestamp(as_of) - F.make_interval(days=F.lit(days))
    recent = jobs.filter((F.col("job_type") == "QUERY") & (F.col("creation_time") >= since))
    return recent.orderBy(F.col("total_bytes_billed").desc_nulls_last(), F.col("job_id").asc()).limit(k).select(
        "job_id", "query", "total_bytes_billed", "total_bytes_processed")


def team_label(labels: Column, key: str = "team") -> Column:
    """Value of the first label with ``key``, trimmed and lower-cased; jobs
    with no such label or a blank value are ``untagged``."""
    value = F.try_element_at(F.filter(labels, lambda lab: lab.getField("key") == key), F.lit(1)).getField("value")
    v = F.lower(trim_ws(value))
    return F.when(v.isNull() | (v == ""), F.lit(UNTAGGED)).otherwise(v)


def cost_by_team(jobs: DataFrame) -> DataFrame:
    """Jobs, query jobs and bytes billed and processed per team label."""
    return jobs.groupBy(team_label(F.col("labels")).alias("team")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("job_type") == "QUERY").alias("query_jobs"),
        F.coalesce(F.sum("total_bytes_billed"), F.lit(0)).cast("bigint").alias("bytes_billed"),
        F.coalesce(F.sum("total_bytes_processed"), F.lit(0)).cast("bigint").alias("bytes_processed"),
    )


def query_pattern(query: Column) -> Column:
    """A query's text without what differs between runs: literals become ``?``, lists of equal items one
    item, and case and white space don't matter."""
    item = r"[^\s,()]"
    # The possessive + keeps Java's matching of long lists from recursing.
    repeats = rf"(?U)(?<!{item})({item}++)(?:\s*,\s*\1(?!{item}))++"
    p = F.regexp_replace(F.regexp_replace(F.lower(query), "'[^']*'", "?"), "[0-9]+", "?")
    return trim_ws(F.regexp_replace(F.regexp_replace(p, repeats, "$1"), r"(?U)\s+", " "))


def cost_by_query_pattern(jobs: DataFrame) -> DataFrame:
    """Jobs, users and bytes of queries that differ only in literals, case or spacing."""
    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    return jobs.groupBy(query_pattern(F.col("query")).alias("pattern")).agg(
        F.count("*").alias("jobs"), F.count_distinct("user_email").alias("users"),
        total("total_bytes_billed").alias("bytes_billed"), total("total_bytes_processed").alias("bytes_processed"))
