"""Laws that hold between models over the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sokoni.operators import marts as M
from sokoni.plans.models import Models


def same(a, b) -> bool:
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_adjoining_order_ranges_make_their_span(spark, sf001):
    totals = Models(spark, sf001).int_order_totals()
    a, b, c = dt.date(2025, 12, 1), dt.date(2026, 1, 15), dt.date(2026, 3, 31)
    left = M.fct_orders(totals, a, b)
    right = M.fct_orders(totals, b + dt.timedelta(days=1), c)
    assert same(left.unionByName(right), M.fct_orders(totals, a, c))
    assert M.fct_orders(totals, a, None).count() == totals.count()


def test_customer_summaries_agree(spark, sf001):
    m = Models(spark, sf001)
    assert m.ai_customers_summary().agg(F.sum("customer_count")).first()[0] == m.dim_customers().count()
    renamed = m.customer_segments().withColumnRenamed("customer_count", "customers")
    assert same(m.customers_per_segment(), renamed)


def test_team_bytes_sum_to_table_totals(spark, sf001):
    m = Models(spark, sf001)
    teams = m.cost_by_team().agg(F.sum("bytes_billed"), F.sum("bytes_processed"), F.sum("jobs")).first()
    table = m.raw.warehouse_jobs.agg(F.sum("total_bytes_billed"), F.sum("total_bytes_processed"), F.count(F.lit(1)))
    assert tuple(teams) == tuple(table.first())


def test_header_names_are_distinct_per_tab(spark, sf001):
    names = Models(spark, sf001).sheet_header_names()
    assert names.groupBy("export_id", "tab", "column_name").count().filter("count > 1").isEmpty()


def test_on_time_never_exceeds_delivered(spark, sf001):
    daily = Models(spark, sf001).metrics_daily()
    assert daily.filter(F.col("deliveries_on_time") > F.col("deliveries_delivered")).isEmpty()


def test_rewrite_is_stable_on_the_exports(spark, sf001):
    from sokoni.functions.codes import rewrite_key_prefix

    once = Models(spark, sf001).stg_deliveries()
    twice = once.withColumn("zone_id", rewrite_key_prefix("zone_id", "ZN", "Z"))
    assert same(once, twice)
