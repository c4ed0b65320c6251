"""Reports that follow orders through payment and delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokoni.operators.intermediate import minutes_between

COMPLETED = ("delivered", "delivered_late")


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order date, net revenue of delivered orders against what was paid and refunded for them.

    An order exported several times counts once, on its latest date with its greatest revenue.
    """
    delivered = orders.filter((F.col("order_status") == "delivered") & F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.struct("order_date", "net_revenue")).alias("latest"))
    paid, refunded = F.col("status") == "paid", F.col("status") == "refunded"
    received = payments.filter(paid | refunded).groupBy("order_id").agg(
        F.sum(F.when(paid, F.col("amount"))).alias("paid"),
        F.sum(F.when(refunded, F.col("amount"))).alias("refunded"),
        F.count_if(refunded).alias("refunds"))
    money = "decimal(38,2)"

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(money)

    return delivered.join(received, "order_id", "left").groupBy(F.col("latest.order_date").alias("order_date")).agg(
        F.count("*").alias("delivered_orders"),
        total("latest.net_revenue").alias("net_revenue"),
        total("paid").alias("paid_amount"),
        (total("latest.net_revenue") - total("paid")).cast(money).alias("difference"),
        F.count_if(F.col("refunds") > 0).alias("refunded_orders"),
        total("refunded").alias("refunded_amount"),
        F.count_if(F.col("refunds").isNull()).alias("unpaid_orders"))


def driver_delivery_performance(deliveries: DataFrame, register: DataFrame) -> DataFrame:
    """Attempts, completed deliveries, on-time rate and mean minutes per driver, named from the register.

    Deliveries without a driver form one row of their own.
    """
    completed = F.col("delivery_status").isin(*COMPLETED)
    per_driver = deliveries.groupBy("driver_id").agg(
        F.count("*").alias("delivery_attempts"),
        F.count_if(completed).alias("completed_deliveries"),
        F.avg(F.when(completed, F.col("on_time_flag").cast("double"))).alias("on_time_rate"),
        F.avg(F.when(completed, F.col("delivery_minutes"))).alias("avg_delivery_minutes"))
    names = register.groupBy("driver_id").agg(F.max("driver_name").alias("driver_name"))
    return per_driver.join(names, "driver_id", "left").select(
        "driver_id", "driver_name", "delivery_attempts", "completed_deliveries", "on_time_rate", "avg_delivery_minutes")


def fct_order_fulfilment(orders: DataFrame, payments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order: when it was placed, paid, dispatched and delivered, and the minutes to the door."""
    placed = orders.groupBy("order_id").agg(F.min("order_timestamp").alias("ordered_at"))
    paid = payments.filter(F.col("status") == "paid").groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))
    delivered = deliveries.groupBy("order_id").agg(
        F.min("dispatch_at").alias("dispatched_at"),
        F.min(F.when(F.col("delivery_status").isin(*COMPLETED), F.col("delivered_at"))).alias("delivered_at"),
        F.count("*").alias("delivery_attempts"))
    return placed.join(paid, "order_id", "left").join(delivered, "order_id", "left").select(
        "order_id", "ordered_at", "paid_at", "dispatched_at", "delivered_at",
        F.coalesce("delivery_attempts", F.lit(0)).cast("bigint").alias("delivery_attempts"),
        minutes_between("ordered_at", "delivered_at").cast("bigint").alias("minutes_to_door"))
