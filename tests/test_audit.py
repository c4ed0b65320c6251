"""Verdicts of the assistant query audit on hand-written statements."""

from __future__ import annotations

from sokoni.operators.joblog import audit_query_log, cost_by_team

CASES = [
    ("select * from ai_daily_metrics", True, None, None),
    ("SELECT * FROM `project.ai.ai_daily_metrics`;", True, None, None),
    ("select x from ai.ai_products_summary join ai_customers_summary on true", True, None, None),
    ("delete from ai_daily_metrics", False, "not_select", None),
    ("WITH t AS (select 1) select * from t", False, "not_select", None),
    ("select 1; drop table x", False, "multiple_statements", None),
    ("select 1", False, "no_table", None),
    ("select * from raw.orders", False, "table_not_allowed", "orders"),
    ("select * from stg_orders join raw.customers on 1=1", False, "table_not_allowed", "stg_orders"),
    ("select * from ai_daily_metrics, raw.customers", True, None, None),
    ("select extract(year from metric_date) from ai_daily_metrics", False, "table_not_allowed", "metric_date"),
    ("  Select *\tfrom\n ai_customers_summary ;;", True, None, None),
    ("", False, "not_select", None),
    (None, False, "not_select", None),
]


def test_audit_cases(spark):
    log = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "query_id bigint, sql string")
    got = {r["query_id"]: (r["is_safe"], r["reason"], r["bad_table"]) for r in audit_query_log(log).collect()}
    for i, (_, safe, reason, bad) in enumerate(CASES):
        assert got[i] == (safe, reason, bad), CASES[i]


def test_cost_by_team_labels(spark):
    jobs = spark.createDataFrame([
        ("j1", "QUERY", 10, 20, [("team", "Finance "), ("env", "prod")]),
        ("j2", "LOAD", None, 5, [("team", "finance")]),
        ("j3", "QUERY", 1, 1, []),
        ("j4", "QUERY", 2, 2, [("env", "dev"), ("team", " ")]),
    ], "job_id string, job_type string, total_bytes_billed bigint, total_bytes_processed bigint, "
       "labels array<struct<key:string,value:string>>")
    got = {r["team"]: (r["jobs"], r["query_jobs"], r["bytes_billed"], r["bytes_processed"])
           for r in cost_by_team(jobs).collect()}
    assert got == {"finance": (2, 1, 10, 25), "untagged": (2, 2, 3, 3)}
