"""Planted violations and boundaries for the quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sokoni.operators import quality as Q
from sokoni.operators.metrics import METRICS_DAILY_COLUMNS


def test_order_totals_tolerance(spark):
    orders = spark.createDataFrame([("a", "10.00"), ("b", "10.00"), ("c", "5.00")], "order_id string, s string") \
        .select("order_id", F.col("s").cast("decimal(38,2)").alias("items_subtotal"))
    items = spark.createDataFrame([("a", "10.01"), ("b", "10.02")], "order_id string, t string") \
        .select("order_id", F.col("t").cast("decimal(18,2)").alias("line_total"))
    bad = [r["order_id"] for r in Q.check_order_totals(orders, items).collect()]
    assert bad == ["b"]


def test_payment_limit_tolerance(spark):
    payments = spark.createDataFrame(
        [("p1", "a", "100.01", "paid"), ("p2", "a", "100.02", "paid"), ("p3", "a", "500.00", "pending"),
         ("p4", "x", "900.00", "paid")], "payment_id string, order_id string, amount string, status string"
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    orders = spark.createDataFrame([("a", "100.00")], "order_id string, net_revenue string") \
        .withColumn("net_revenue", F.col("net_revenue").cast("decimal(18,2)"))
    assert [r["payment_id"] for r in Q.check_payment_limit(payments, orders).collect()] == ["p2"]


def test_delivery_timing(spark):
    t = dt.datetime
    deliveries = spark.createDataFrame([
        ("d1", "a", t(2026, 1, 1, 9), t(2026, 1, 1, 10)),
        ("d2", "a", t(2026, 1, 1, 11), t(2026, 1, 1, 10)),
        ("d3", "a", t(2026, 1, 1, 11), None),
        ("d4", "zz", t(2020, 1, 1), None),
    ], "delivery_id string, order_id string, dispatch_at timestamp, delivered_at timestamp")
    orders = spark.createDataFrame([("a", t(2026, 1, 1, 9, 30))], "order_id string, order_timestamp timestamp")
    assert sorted(r["delivery_id"] for r in Q.check_delivery_timing(deliveries, orders).collect()) == ["d1", "d2"]


def test_metric_bounds(spark):
    doubles = {"gmv", "net_revenue", "total_discount", "total_delivery_fees", "total_gross_margin"}
    base = {c: (0.0 if c in doubles else 0) for c in METRICS_DAILY_COLUMNS}
    rows = []
    for i, change in enumerate([{}, {"on_time_delivery_rate": 1.5}, {"gmv": -1.0}, {"deliveries_delivered": 2,
                                                                                 "deliveries_on_time": 3},
                                {"deliveries_delivered": 0, "deliveries_on_time": 3}]):
        r = dict(base, metric_date=dt.date(2026, 1, 1 + i), on_time_delivery_rate=None,
                 average_order_value=None, avg_delivery_minutes=None)
        r.update(change)
        rows.append(r)
    schema = ("metric_date date, total_orders bigint, gmv double, net_revenue double, total_discount double, "
              "total_delivery_fees double, total_items bigint, total_units bigint, total_gross_margin double, "
              "average_order_value double, deliveries_delivered bigint, deliveries_on_time bigint, "
              "on_time_delivery_rate double, avg_delivery_minutes double, stockout_products bigint")
    df = spark.createDataFrame([tuple(r[c] for c in METRICS_DAILY_COLUMNS) for r in rows], schema)
    bad = sorted(r["metric_date"].day for r in Q.check_metric_bounds(df).collect())
    assert bad == [2, 3, 4]


def test_raw_scan_row_count_bounds(spark):
    def scan(n):
        orders = spark.range(n).selectExpr("cast(id as string) as order_id", "1.0d as net_revenue",
                                           "1.0d as gross_amount", "0.0d as discount_amount")
        inv = spark.range(1).selectExpr("'p' as product_id", "1L as qty_on_hand")
        return {r["check_name"]: r["status"] for r in Q.raw_quality_scan(orders, inv)
                .filter("table_name = 'orders'").collect()}
    assert scan(100)["row_count_range"] == "pass"
    assert scan(99)["row_count_range"] == "warn"
    assert scan(0)["row_count_positive"] == "fail"


def test_relationship_aggregates_child_first(spark):
    child = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("y",)], "k string")
    assert [(r["key_value"], r["child_rows"]) for r in Q.check_relationship(child, "k", parent, "k").collect()] == [
        ("x", 2)]


def test_unique_ignores_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert [(r["k"], r["occurrences"]) for r in Q.check_unique(df, "k").collect()] == [("a", 2)]


def test_values_of_a_large_table_are_counted_in_bounded_pieces(spark, monkeypatch):
    monkeypatch.setattr(Q, "ROWS_COUNTED_TOGETHER", 100)
    ids = spark.range(1000).select(F.when(F.col("id") > 3, F.greatest("id", F.lit(20))).cast("string").alias("id"))
    found = Q.check_unique(ids, "id")
    assert [tuple(r) for r in found.collect()] == [("20", 17)]
    assert found.rdd.getNumPartitions() == 11
