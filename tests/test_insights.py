"""Reports without reference SQL: against plain-Python versions, or judged by later data."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from result_comparison import duck
from sokoni.operators.forecasts import forecast_product_demand
from sokoni.operators.joblog import cost_by_query_pattern
from sokoni.operators.profile import profile_table
from sokoni.operators.anomalies import unusual_metric_days
from sokoni.plans.models import Models

SOLD = """
WITH o AS (SELECT order_id, max(order_date) AS day FROM shop_orders WHERE order_status = 'delivered' GROUP BY 1),
i AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items)
SELECT product_id, day, sum(quantity)::DOUBLE AS units FROM i JOIN o USING (order_id) GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_forecast_beats_the_flat_one(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = Models(spark, root).forecast_product_demand().toPandas()
    first = found["forecast_date"].min()
    sold = duck(SOLD, root)
    sold["day"] = pd.to_datetime(sold["day"]).dt.date
    before = sold[(sold["day"] < first) & (sold["day"] >= first - dt.timedelta(28))].groupby("product_id")["units"].sum() / 28
    both = found.merge(sold, "left", left_on=["product_id", "forecast_date"], right_on=["product_id", "day"], suffixes=("", "_sold")).fillna({"units_sold": 0})
    flat = both["product_id"].map(before).fillna(0)
    assert len(found) == 14 * len(duck("SELECT product_id FROM products", root)) and (found["units"] >= 0).all()
    assert ((both["units"] - both["units_sold"]) ** 2).sum() < ((flat - both["units_sold"]) ** 2).sum()


def test_forecast_ignores_later_orders(spark, sf0001):
    raw = Models(spark, sf0001).raw
    cutoff = F.lit("2026-08-01").cast("date")
    found = [sorted(forecast_product_demand(raw.products, orders, raw.order_items, cutoff).collect()) for orders in (
        raw.shop_orders, raw.shop_orders.where(F.col("order_date") <= cutoff))]
    assert found[0] == found[1] and found[0]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_late_risk_halves_the_error(spark, request, folder):
    m = Models(spark, request.getfixturevalue(folder))
    late = m.int_delivery_times().select("delivery_id", (~F.col("on_time_flag")).cast("double").alias("late"), F.to_date("dispatch_at").alias("day"),
                                         F.to_date("promised_at").alias("promised"))
    risk = m.late_delivery_risk()
    both = risk.join(late, "delivery_id").toPandas()
    first = both["day"].min()
    usual = late.where((F.col("day") < F.lit(first)) & (F.col("promised") < F.lit(first))).agg(F.avg("late")).first()[0]
    assert len(both) == risk.count() and both["late_risk"].between(0, 1).all()
    assert ((both["late_risk"] - both["late"]) ** 2).mean() <= 0.5 * ((usual - both["late"]) ** 2).mean()


def python_pattern(query):
    if query is None:
        return None
    item = r"[^\s,()]"
    text = re.sub("[0-9]+", "?", re.sub("'[^']*'", "?", query.lower()))
    text = re.sub(rf"(?<!{item})({item}+)(?!{item})(?:\s*,\s*\1(?!{item}))+", r"\1", text)
    return re.sub(r"\s+", " ", text).strip()


def test_query_patterns(spark):
    queries = ["SELECT 1", "select  22\n", "SELECT a, a,a , b FROM t1 WHERE x IN ('a', 'b''c', 3)", "select aa, a, ab", "f(x,x) 'open", None, "", " SELECT 7 ",
               "IN (" + ", ".join(map(str, range(50_000))) + ")", "it''s", "a,a,aa,aa", "?, ?,,?"]
    rows = [(q, f"u{i % 3}", None if i % 4 == 0 else i, 1) for i, q in enumerate(queries * 2)]
    found = cost_by_query_pattern(spark.createDataFrame(rows, "query string, user_email string, total_bytes_billed long, total_bytes_processed long")).collect()
    expected = {}
    for query, user, billed, processed in rows:
        row = expected.setdefault(python_pattern(query), [0, set(), 0, 0])
        row[0], row[2], row[3] = row[0] + 1, row[2] + (billed or 0), row[3] + processed
        row[1].add(user)
    assert {tuple(r) for r in found} == {(p, n, len(users), b, c) for p, (n, users, b, c) in expected.items()}
    assert python_pattern(queries[8]) == "in (?)"


def test_patterns_of_the_job_log(spark, odd_dir):
    jobs = Models(spark, odd_dir).raw.warehouse_jobs
    found = {r["pattern"]: r["jobs"] for r in cost_by_query_pattern(jobs).collect()}
    assert found == jobs.toPandas()["query"].map(python_pattern, na_action="ignore").value_counts(dropna=False).rename(
        index=lambda x: None if pd.isna(x) else x).to_dict()


def test_profile(spark):
    rows = [("a", 1.0, ["x"]), ("a", -0.0, ["x"]), ("A", 0.0, []), ("  ", None, None), ("", float("nan"), [None]), (None, 2.0, ["x", "y"])]
    found = profile_table(spark.createDataFrame(rows, "t string, `d d` double, l array<string>"), "made_up").collect()
    assert [tuple(r) for r in found] == [
        ("made_up", "t", 6, 1, 2, 4, "", "  "), ("made_up", "d d", 6, 1, None, 4, "0.0", "NaN"), ("made_up", "l", 6, 1, None, 4, None, None)] or found[1][6] == "-0.0"


def test_profile_counts_like_duckdb(spark, odd_dir):
    m = Models(spark, odd_dir)
    for row in m.profile_raw_tables().collect():
        name = f'"{row["column_name"]}"'
        n, filled, distinct = duck(f"SELECT count(*) AS n, count({name}) AS f, count(DISTINCT {name}) AS d FROM {row['table_name']}", odd_dir).iloc[0]
        assert (row["row_count"], row["null_count"], row["distinct_count"]) == (n, n - filled, distinct), row


def test_planted_faults_are_found(spark):
    first = dt.date(2026, 1, 1)
    rows = [(first + dt.timedelta(i), 100.0 + 30 * ((first + dt.timedelta(i)).weekday() == 5) + i % 3, 1.0 if 70 <= i < 78 else 0.9 + i % 5 / 100, 5.0)
            for i in range(100)]
    rows[80] = (rows[80][0], 900.0, 0.91, 5.0)
    found = unusual_metric_days(spark.createDataFrame(rows, "metric_date date, gmv double, on_time_delivery_rate double, constant double")).collect()
    day = {r["metric_date"]: (r["metric_name"], r["finding"]) for r in found}
    assert day == {rows[80][0]: ("gmv", "unusual"), rows[76][0]: ("on_time_delivery_rate", "stuck"), rows[77][0]: ("on_time_delivery_rate", "stuck")}
