"""The worked daily-metrics case: three orders, three deliveries and two
stockouts give exactly three metric rows, none for the empty day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sokoni.operators import intermediate as I
from sokoni.operators import marts as M
from sokoni.operators import metrics as MT
from sokoni.operators import staging as S
from sokoni.schemas import RAW_SCHEMAS

T = dt.datetime


def fixture_frames(spark):
    orders = spark.createDataFrame([
        ("A", "C1", dt.date(2026, 9, 1), T(2026, 9, 1, 9), "delivered", "express", "ZN001", "WH1", 100.0, 10.0, 5.0, 95.0),
        ("B", "C1", dt.date(2026, 9, 1), T(2026, 9, 1, 9), "delivered", "express", "ZN001", "WH1", 50.0, 0.0, 5.0, 55.0),
        ("C", "C1", dt.date(2026, 9, 1), T(2026, 9, 1, 9), "cancelled", "express", "ZN001", "WH1", 80.0, 0.0, 0.0, 80.0),
    ], RAW_SCHEMAS["shop_orders"])
    items = spark.createDataFrame([
        ("i1", "A", "P1", 2, 30.0, 20.0, 60.0),
        ("i2", "A", "P2", 1, 40.0, 25.0, 40.0),
        ("i3", "C", "P3", 1, 80.0, 60.0, 80.0),
    ], RAW_SCHEMAS["order_items"])
    base = T(2026, 9, 2, 10)
    promised = T(2026, 9, 2, 11)
    deliveries = spark.createDataFrame([
        ("d1", "A", base, T(2026, 9, 2, 11), promised, "delivered", "DRV1", "ZN001"),
        ("d2", "B", base, T(2026, 9, 2, 11, 30, 59), promised, "delivered_late", "DRV1", "ZN001"),
        ("d3", "C", base, T(2026, 9, 2, 12), promised, "failed", "DRV1", "ZN001"),
    ], RAW_SCHEMAS["deliveries"])
    snaps = spark.createDataFrame([
        (dt.date(2026, 9, 4), "P1", "WH1", 5, 5, 0),
        (dt.date(2026, 9, 4), "P1", "WH2", 3, 3, 0),
    ], RAW_SCHEMAS["inventory_snapshots"])
    return orders, items, deliveries, snaps


def test_metrics_daily_fixture(spark):
    orders, items, deliveries, snaps = fixture_frames(spark)
    fo = M.fct_orders(I.int_order_totals(S.stg_orders(orders), S.stg_order_items(items)))
    fd = M.fct_deliveries(I.int_delivery_times(S.stg_deliveries(deliveries)))
    fi = M.fct_inventory_snapshots(I.int_inventory_movements(S.stg_inventory_snapshots(snaps)))
    rows = {r["metric_date"]: r.asDict() for r in MT.metrics_daily(fo, fd, fi).collect()}
    assert sorted(rows) == [dt.date(2026, 9, 1), dt.date(2026, 9, 2), dt.date(2026, 9, 4)]
    d1, d2, d4 = rows[dt.date(2026, 9, 1)], rows[dt.date(2026, 9, 2)], rows[dt.date(2026, 9, 4)]
    assert (d1["total_orders"], d1["gmv"], d1["net_revenue"], d1["total_discount"], d1["total_delivery_fees"]) == (
        2, Decimal("150.00"), Decimal("150.00"), Decimal("10.00"), Decimal("10.00"))
    assert (d1["total_items"], d1["total_units"], d1["total_gross_margin"], d1["average_order_value"]) == (
        2, 3, Decimal("35.00"), 75.0)
    assert (d1["deliveries_delivered"], d1["on_time_delivery_rate"], d1["stockout_products"]) == (0, None, 0)
    assert (d2["total_orders"], d2["gmv"], d2["average_order_value"]) == (0, Decimal("0.00"), None)
    assert (d2["deliveries_delivered"], d2["deliveries_on_time"], d2["on_time_delivery_rate"],
            d2["avg_delivery_minutes"]) == (2, 1, 0.5, 75.0)
    assert (d4["stockout_products"], d4["deliveries_delivered"], d4["avg_delivery_minutes"]) == (2, 0, None)


def test_late_by_seconds_is_zero_minutes_but_late(spark):
    _, _, deliveries, _ = fixture_frames(spark)
    rows = {r["delivery_id"]: r for r in I.int_delivery_times(S.stg_deliveries(deliveries)).collect()}
    assert rows["d2"]["minutes_vs_promise"] == 30 and rows["d2"]["on_time_flag"] is False
    assert rows["d1"]["minutes_vs_promise"] == 0 and rows["d1"]["on_time_flag"] is True
    assert rows["d1"]["zone_id"] == "Z001"


def test_null_dates_never_match_across_sources(spark):
    orders, items, deliveries, snaps = fixture_frames(spark)
    orders = orders.filter("order_id = 'A'").withColumn("order_date", F.lit(None).cast("date"))
    nulls = deliveries.filter("delivery_id = 'd1'").withColumn("delivered_at", F.lit(None).cast("timestamp"))
    fo = M.fct_orders(I.int_order_totals(S.stg_orders(orders), S.stg_order_items(items)))
    fd = M.fct_deliveries(I.int_delivery_times(S.stg_deliveries(nulls)))
    fi = M.fct_inventory_snapshots(I.int_inventory_movements(S.stg_inventory_snapshots(snaps)))
    out = MT.metrics_daily(fo, fd, fi).filter("metric_date is null").collect()
    assert len(out) == 2
