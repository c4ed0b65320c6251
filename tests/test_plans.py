"""Plan and property checks: built-in expressions only, no personal data
in the governed views, results independent of input partitioning, and
skew-safe paths that give the same answer as the plain ones."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from sokoni.operators import governed as G
from sokoni.operators import marts as M
from sokoni.operators import ops_sheets as O
from sokoni.operators import staging as S
from sokoni.plans.models import Models
from sokoni.plans.registry import QUERIES
from sokoni.sources.raw import RAW_TABLE_NAMES, RawTables

PII_COLUMNS = {"first_name", "last_name", "email", "phone", "city", "customer_id", "driver_name", "phone_e164"}
LAZY = ["metrics_daily", "int_order_totals", "fct_order_items", "int_inventory_movements", "stg_ops_driver_roster",
        "dim_vehicles", "orphan_keys_report", "audit_assistant_queries", "cost_by_team", "customer_kpis",
        "finance_kpis", "masked_customers", "check_order_totals"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_in_plans(spark, sf0001, name):
    text = plan_text(QUERIES[name](spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, f"{name} runs Python per row: {marker}"


def test_governed_views_hold_no_personal_data(spark, sf0001):
    m = Models(spark, sf0001)
    for df in (m.ai_daily_metrics(), m.ai_customers_summary(), m.ai_products_summary()):
        assert not PII_COLUMNS.intersection(df.columns)


def test_filters_reach_the_scan(spark, sf0001):
    text = plan_text(Models(spark, sf0001).orders_by_day())
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in text


class Repartitioned(RawTables):
    """Raw tables spread over many small partitions in a shuffled order."""

    def table(self, name: str):
        if name not in self._frames:
            df = super().table(name)
            self._frames[name] = df.repartition(13, F.rand(7))
        return self._frames[name]


@pytest.mark.parametrize("name", ["metrics_daily", "int_inventory_movements", "dim_drivers", "stg_ops_zone_master",
                                  "orphan_keys_report", "fct_order_items"])
def test_same_result_after_repartitioning(spark, sf0001, name):
    plain = getattr(Models(spark, sf0001), name)()
    shuffled = getattr(Models(spark, sf0001, Repartitioned(spark, sf0001)), name)()
    assert plain.exceptAll(shuffled).isEmpty() and shuffled.exceptAll(plain).isEmpty()


def test_null_order_lines_kept_once(spark):
    items = spark.createDataFrame(
        [("i1", None, "P1", 1, 1.0, 1.0, 1.0), ("i2", None, "P1", 1, 1.0, 1.0, 1.0), ("i3", "A", "P1", 2, 1.0, None, 2.0),
         ("i4", "Z", "P1", 1, 1.0, 1.0, 1.0)],
        "order_item_id string, order_id string, product_id string, quantity bigint, unit_price double, "
        "unit_cost double, line_total double")
    orders = spark.createDataFrame([("A", "C", "delivered", "express"), ("A", "C", "delivered", "express")],
                                   "order_id string, customer_id string, order_status string, channel string") \
        .withColumn("order_date", F.lit("2026-01-01").cast("date"))
    out = M.fct_order_items(S.stg_order_items(items), orders).collect()
    by_id = sorted((r["order_item_id"], r["order_status"], r["line_cost"]) for r in out)
    assert by_id == [("i1", None, 1), ("i2", None, 1), ("i3", "delivered", None), ("i3", "delivered", None),
                     ("i4", None, 1)]


def test_most_complete_pick_with_a_hot_key(spark):
    rows = [("Z1", f"name{i:03d}", "Nairobi", "hub", None) for i in range(300)] + [("Z1", "zzz", "Nairobi", "hub", True)]
    df = spark.createDataFrame(rows, "zone_id string, zone_name string, county string, dispatch_hub string, "
                                     "is_active boolean").repartition(7)
    got = O.dedupe_most_complete(df, ["zone_id"], ["zone_name", "county", "dispatch_hub", "is_active"]).collect()
    assert [(r["zone_name"], r["is_active"]) for r in got] == [("zzz", True)]


def test_governed_read_refuses_other_views(spark, sf0001):
    views = Models(spark, sf0001).governed_views()
    with pytest.raises(PermissionError, match="dim_customers"):
        G.governed_read(views, "dim_customers")
    assert G.governed_read(views, "ai_daily_metrics", limit=500).count() <= 100


def test_raw_tables_cover_the_exports(sf0001):
    present = {f[:-8] for f in os.listdir(sf0001) if f.endswith(".parquet")}
    assert set(RAW_TABLE_NAMES) <= present


def test_daily_totals_reconcile_with_facts(spark, sf001):
    m = Models(spark, sf001)
    daily = m.metrics_daily().agg(F.sum("total_orders").alias("n"), F.sum("gmv").alias("gmv"),
                                  F.sum("total_units").alias("units"), F.sum("deliveries_delivered").alias("d"),
                                  F.sum("stockout_products").alias("s")).first()
    delivered = m.fct_orders().filter(F.col("order_status") == "delivered").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gross_amount").alias("gmv"), F.sum("total_quantity").alias("units")).first()
    done = m.fct_deliveries().filter(F.col("delivery_status").isin("delivered", "delivered_late")).count()
    stockouts = m.fct_inventory_snapshots().filter(F.col("stockout_flag")).count()
    assert (daily["n"], daily["gmv"], daily["units"]) == (delivered["n"], delivered["gmv"], delivered["units"])
    assert (daily["d"], daily["s"]) == (done, stockouts)
