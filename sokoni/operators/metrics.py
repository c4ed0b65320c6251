"""Daily business metrics and the build-health row.

Each source fact is aggregated to one row per day before anything is
joined, so the joins in ``metrics_daily`` see a few hundred rows per year
whatever the size of the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokoni.schemas import MONEY_SUM

ORDER_METRICS = (
    "total_orders", "gmv", "net_revenue", "total_discount", "total_delivery_fees",
    "total_items", "total_units", "total_gross_margin", "average_order_value",
)
DELIVERY_METRICS = ("deliveries_delivered", "deliveries_on_time", "on_time_delivery_rate", "avg_delivery_minutes")
METRICS_DAILY_COLUMNS = ("metric_date",) + ORDER_METRICS + DELIVERY_METRICS + ("stockout_products",)

# Order status counted as revenue, and delivery statuses counted as completed.
DELIVERED_ORDER = "delivered"
COMPLETED_DELIVERY = ("delivered", "delivered_late")


def orders_by_day(fct_orders: DataFrame) -> DataFrame:
    """Per order date over delivered orders: count, GMV, net revenue,
    discounts, fees, items, units, gross margin and average order value."""
    delivered = fct_orders.filter(F.col("order_status") == DELIVERED_ORDER)
    agg = delivered.groupBy(F.col("order_date").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("gross_amount").cast(MONEY_SUM).alias("gmv"),
        F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"),
        F.sum("discount_amount").cast(MONEY_SUM).alias("total_discount"),
        F.sum("delivery_fee").cast(MONEY_SUM).alias("total_delivery_fees"),
        F.sum("item_count").cast("bigint").alias("total_items"),
        F.sum("total_quantity").cast("bigint").alias("total_units"),
        F.sum("gross_margin").cast(MONEY_SUM).alias("total_gross_margin"),
    )
    return agg.withColumn(
        "average_order_value",
        F.try_divide(F.col("net_revenue").cast("double"), F.col("total_orders").cast("double")),
    )


def deliveries_by_day(fct_deliveries: DataFrame) -> DataFrame:
    """Per UTC date of arrival over completed (on-time or late) deliveries:
    count, count on time, on-time rate and mean delivery minutes."""
    done = fct_deliveries.filter(F.col("delivery_status").isin(*COMPLETED_DELIVERY))
    agg = done.groupBy(F.to_date("delivered_at").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("deliveries_delivered"),
        F.count_if(F.col("on_time_flag")).alias("deliveries_on_time"),
        F.avg(F.col("delivery_minutes").cast("double")).alias("avg_delivery_minutes"),
    )
    return agg.select(
        "metric_date", "deliveries_delivered", "deliveries_on_time",
        F.try_divide(F.col("deliveries_on_time").cast("double"),
                     F.col("deliveries_delivered").cast("double")).alias("on_time_delivery_rate"),
        "avg_delivery_minutes",
    )


def stockouts_by_day(fct_inventory: DataFrame) -> DataFrame:
    """Per snapshot date: stocked-out product x warehouse rows."""
    return fct_inventory.groupBy(F.col("snapshot_date").alias("metric_date")).agg(
        F.count_if(F.col("stockout_flag")).alias("stockout_products"))


def metrics_daily(fct_orders: DataFrame, fct_deliveries: DataFrame, fct_inventory: DataFrame) -> DataFrame:
    """The fourteen daily metrics, one row per date present in any source.

    Counts and sums missing for a date are 0; the average order value,
    on-time rate and mean minutes stay NULL.  NULL dates never match across
    sources.
    """
    o = orders_by_day(fct_orders)
    d = deliveries_by_day(fct_deliveries)
    i = stockouts_by_day(fct_inventory)
    j = o.join(d, "metric_date", "full").join(i, "metric_date", "full")
    zero_money = F.lit(0).cast(MONEY_SUM)

    def z(c: str, zero: Column) -> Column:
        return F.coalesce(F.col(c), zero).alias(c)

    return j.select(
        "metric_date",
        z("total_orders", F.lit(0).cast("bigint")),
        z("gmv", zero_money), z("net_revenue", zero_money), z("total_discount", zero_money),
        z("total_delivery_fees", zero_money),
        z("total_items", F.lit(0).cast("bigint")), z("total_units", F.lit(0).cast("bigint")),
        z("total_gross_margin", zero_money),
        "average_order_value",
        z("deliveries_delivered", F.lit(0).cast("bigint")),
        z("deliveries_on_time", F.lit(0).cast("bigint")),
        "on_time_delivery_rate", "avg_delivery_minutes",
        z("stockout_products", F.lit(0).cast("bigint")),
    )


def as_timestamp(value: dt.datetime | str | Column | None) -> Column:
    """A timestamp column from a literal or column; NULL means now."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.lit(value).cast("timestamp")


def mon_build_health(metrics: DataFrame, fct_orders: DataFrame, fct_deliveries: DataFrame,
                     fct_inventory: DataFrame, fct_items: DataFrame,
                     as_of: dt.datetime | str | Column | None = None) -> DataFrame:
    """One monitoring row: check time, latest metric date and its lag in
    days, row counts of the four facts and the latest order date.

    Each input is reduced by a global aggregate; the one-row results are
    combined through scalar subqueries, so no input is joined to another.
    """
    spark = metrics.sparkSession
    checked = as_timestamp(as_of)
    latest_metric = metrics.agg(F.max("metric_date")).scalar()
    orders = fct_orders.agg(F.count(F.lit(1)).alias("n"), F.max("order_date").alias("d"))
    return spark.range(1).select(
        checked.alias("checked_at"),
        latest_metric.alias("latest_metric_date"),
        F.datediff(F.to_date(checked), latest_metric).cast("bigint").alias("metric_freshness_lag_days"),
        orders.select("n").scalar().alias("total_orders"),
        fct_deliveries.agg(F.count(F.lit(1))).scalar().alias("total_deliveries"),
        fct_inventory.agg(F.count(F.lit(1))).scalar().alias("total_inventory_rows"),
        fct_items.agg(F.count(F.lit(1))).scalar().alias("total_order_items"),
        orders.select("d").scalar().alias("latest_order_date"),
    )
