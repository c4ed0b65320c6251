"""Dashboard reports and headline KPIs.

Each KPI is a one-row Spark aggregate over the daily metrics window or
the customer dimension, so dashboards receive a single row instead of the
rows behind it.  Dates such as ``as_of`` may be literals or columns (for
example a scalar subquery giving the latest date in the data); ``None``
means today in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokoni.operators.metrics import METRICS_DAILY_COLUMNS

DateLike = dt.date | str | Column | None


def as_date(value: DateLike) -> Column:
    """A date column from a literal or column; NULL means today (UTC)."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def daily_metrics_window(metrics: DataFrame, as_of: DateLike = None, days: int = 90) -> DataFrame:
    """Daily metrics from ``days`` days before ``as_of`` onward (no upper
    bound), in date order."""
    start = F.date_sub(as_date(as_of), days)
    return metrics.filter(F.col("metric_date") >= start).select(*METRICS_DAILY_COLUMNS).orderBy("metric_date")


def _count_by(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("customer_count")).orderBy(
        F.col("customer_count").desc(), F.col(col).asc())


def customer_segments(dim_customers: DataFrame) -> DataFrame:
    """Customers per segment, largest first."""
    return _count_by(dim_customers, "segment")


def customer_channels(dim_customers: DataFrame) -> DataFrame:
    """Customers per acquisition channel, largest first."""
    return _count_by(dim_customers, "acquisition_channel")


def signups_by_month(dim_customers: DataFrame, as_of: DateLike = None, months: int = 24) -> DataFrame:
    """Signups per calendar month since ``as_of`` minus ``months`` months
    (the first month may be partial; no upper bound)."""
    since = F.add_months(as_date(as_of), -months)
    return (
        dim_customers.filter(F.col("signup_date") >= since)
        .groupBy(F.trunc("signup_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("signups"))
        .orderBy("month")
    )


def operations_kpis(window: DataFrame) -> DataFrame:
    """Total orders and unweighted means of the daily on-time rate, delivery
    minutes and stockouts."""
    return window.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.avg("on_time_delivery_rate").alias("avg_on_time_rate"),
        F.avg("avg_delivery_minutes").alias("avg_delivery_minutes"),
        F.avg(F.col("stockout_products").cast("double")).alias("avg_stockouts"),
    )


def _money_total(c: str) -> Column:
    return F.coalesce(F.sum(c).cast("double"), F.lit(0.0))


def commercial_kpis(window: DataFrame) -> DataFrame:
    """Total GMV, net revenue and units, and the mean daily order value."""
    return window.agg(
        _money_total("gmv").alias("total_gmv"),
        _money_total("net_revenue").alias("total_net_revenue"),
        F.avg("average_order_value").alias("avg_order_value"),
        F.coalesce(F.sum("total_units"), F.lit(0)).cast("bigint").alias("total_units"),
    )


def finance_kpis(window: DataFrame) -> DataFrame:
    """Net revenue, discounts, fees and gross margin, with margin as a share
    of net revenue (0.0 when net revenue is 0)."""
    totals = window.agg(
        _money_total("net_revenue").alias("total_net_revenue"),
        _money_total("total_discount").alias("total_discount"),
        _money_total("total_delivery_fees").alias("total_delivery_fees"),
        _money_total("total_gross_margin").alias("total_gross_margin"),
    )
    net = F.col("total_net_revenue")
    return totals.withColumn(
        "margin_pct", F.when(net == 0, F.lit(0.0)).otherwise(F.col("total_gross_margin") / net))


def customer_kpis(dim_customers: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Total customers, number of segments, top segment and channel with
    their counts, and signups in the latest month present.

    Every figure comes from a small aggregate, combined as scalar
    subqueries into one row; counts are 0 and names NULL when empty.
    """
    spark = dim_customers.sparkSession
    seg = customer_segments(dim_customers)
    chan = customer_channels(dim_customers)
    top_seg = seg.limit(1)
    top_chan = chan.limit(1)
    latest = signups_by_month(dim_customers, as_of).orderBy(F.col("month").desc()).limit(1)
    zero = F.lit(0).cast("bigint")
    return spark.range(1).select(
        F.coalesce(seg.agg(F.sum("customer_count")).scalar(), zero).cast("bigint").alias("total_customers"),
        F.coalesce(seg.agg(F.count(F.lit(1))).scalar(), zero).cast("bigint").alias("segment_count"),
        top_seg.select("segment").scalar().alias("top_segment"),
        F.coalesce(top_seg.select("customer_count").scalar(), zero).alias("top_segment_count"),
        top_chan.select("acquisition_channel").scalar().alias("top_channel"),
        F.coalesce(top_chan.select("customer_count").scalar(), zero).alias("top_channel_count"),
        F.coalesce(latest.select("signups").scalar(), zero).alias("latest_month_signups"),
    )
