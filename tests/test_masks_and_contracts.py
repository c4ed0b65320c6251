"""Laws of masking and of source contracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sokoni.functions.masking import mask_value
from sokoni.operators.quality import EVENT_COLUMNS, source_contract_row
from sokoni.plans.models import Models
from sokoni.schemas import RAW_SCHEMAS


def test_masks_hide_their_inputs(spark, sf001):
    key = "made-up key for the test"
    m = Models(spark, sf001)
    pii = ("first_name", "last_name", "email", "phone")
    for c in pii:
        for v, masked in m.dim_customers().select(c, mask_value(c, key).alias("m")).collect():
            if v is None:
                assert masked is None
                continue
            assert masked != v
            if len(v) > 3:
                assert v not in masked
    spark.conf.set("sokoni.mask.secret", key)
    try:
        masked = Models(spark, sf001).masked_customers()
        assert masked.columns == m.dim_customers().columns
        kept = [c for c in masked.columns if c not in pii]
        assert masked.select(*kept).exceptAll(m.dim_customers().select(*kept)).isEmpty()
        assert masked.count() == m.dim_customers().count()
        assert masked.join(m.dim_customers(), ["email"]).isEmpty()
    finally:
        spark.conf.unset("sokoni.mask.secret")


def test_source_contract_flags_breaks(spark):
    schema = RAW_SCHEMAS["payments"]
    t = dt.datetime
    good = spark.createDataFrame([("p1", "o1", "mpesa", 10.0, "paid", t(2026, 9, 30, 12))], schema)
    as_of = F.lit("2026-10-01 00:00:00").cast("timestamp")
    row = source_contract_row("payments", good, schema, as_of, 24).first()
    assert (row["status"], row["fresh"], row["missing_columns"], row["wrong_type_columns"]) == ("pass", True, [], [])
    stale = source_contract_row("payments", good, schema, as_of, 6).first()
    assert (stale["status"], stale["fresh"]) == ("fail", False)
    broken = good.drop("method").withColumn("amount", F.col("amount").cast("string")).withColumn(
        "payment_id", F.lit(None).cast("string"))
    row = source_contract_row("payments", broken, schema, as_of, 24).first()
    assert row["missing_columns"] == ["method"] and row["wrong_type_columns"] == ["amount"]
    assert row["null_key_rows"] == 1 and row["status"] == "fail"


def test_build_health_counts_and_lag(spark, sf0001):
    m = Models(spark, sf0001)
    row = m.mon_build_health("2026-10-10 06:00:00").first()
    assert row["checked_at"] == dt.datetime(2026, 10, 10, 6, 0)
    assert row["total_orders"] == m.fct_orders().count()
    assert row["total_order_items"] == m.fct_order_items().count()
    assert row["total_deliveries"] == m.fct_deliveries().count()
    assert row["total_inventory_rows"] == m.fct_inventory_snapshots().count()
    latest = m.metrics_daily().agg(F.max("metric_date")).first()[0]
    assert row["latest_metric_date"] == latest
    assert row["metric_freshness_lag_days"] == (dt.date(2026, 10, 10) - latest).days
    assert row["latest_order_date"] == m.stg_orders().agg(F.max("order_date")).first()[0]


def test_model_suite_finds_planted_faults(spark):
    from sokoni.operators.quality import ModelTest, model_test_suite

    child = spark.createDataFrame([("a", "p1"), ("a", "p2"), (None, "p9"), ("b", None)], "id string, parent string")
    parent = spark.createDataFrame([("p1",), ("p2",)], "pid string")
    zones = spark.createDataFrame([("Nairobi",), ("Mombasa",), (None,)], "county string")
    tests = [ModelTest("unique", "child", "id"), ModelTest("not_null", "child", "id"),
             ModelTest("relationships", "child", "parent", "parent", "pid"),
             ModelTest("accepted_values", "zones", "county", values=("Nairobi", "Kiambu")),
             ModelTest("not_null", "zones", "county"), ModelTest("unique", "parent", "pid")]
    got = {r["test_name"]: (r["violations"], r["status"])
           for r in model_test_suite(spark, {"child": child, "parent": parent, "zones": zones}, tests).collect()}
    assert got == {"unique_child_id": (1, "fail"), "not_null_child_id": (1, "fail"),
                   "relationships_child_parent_parent": (1, "fail"), "accepted_values_zones_county": (1, "fail"),
                   "not_null_zones_county": (1, "fail"), "unique_parent_pid": (0, "pass")}


def test_each_source_has_its_own_age_limit(spark):
    def fresh(name, value, kind, as_of):
        column = EVENT_COLUMNS[name]
        df = spark.createDataFrame([("k", value)], f"id string, {column} string").withColumn(column, F.col(column).cast(kind))
        return source_contract_row(name, df, df.schema, F.lit(as_of).cast("timestamp")).first()["fresh"]

    assert fresh("payments", "2026-01-01 10:00:00", "timestamp", "2026-01-02 10:00:00")
    assert not fresh("payments", "2026-01-01 10:00:00", "timestamp", "2026-01-02 10:00:01")
    # A stock count holds until the end of its day, and then for six hours.
    assert fresh("inventory_snapshots", "2026-01-01", "date", "2026-01-02 06:00:00")
    assert not fresh("inventory_snapshots", "2026-01-01", "date", "2026-01-02 06:00:01")
