"""Forecasts learned from past orders and deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def forecast_product_demand(products: DataFrame, orders: DataFrame, items: DataFrame, cutoff: Column, horizon: int = 14,
                            weeks: int = 8) -> DataFrame:
    """Units that each product will sell on each of the ``horizon`` days after ``cutoff``.

    The forecast is the product's mean daily units of the last ``weeks`` weeks times a factor for the weekday, which all
    products share: single products sell too little for one of their own.  Orders after ``cutoff`` are never read.
    """
    delivered = orders.filter((F.col("order_status") == "delivered") & (F.col("order_date") <= cutoff)).groupBy("order_id").agg(
        F.max("order_date").alias("day")).filter(F.col("day") > F.date_sub(cutoff, 7 * weeks))
    lines = items.groupBy("order_item_id").agg(F.max(F.struct("order_id", "product_id", "quantity")).alias("line")).select("line.*")
    weekdays = [F.sum(F.when(F.weekday("day") == d, F.col("quantity")).otherwise(0)).alias(f"day_{d}") for d in range(7)]
    sold = lines.join(delivered, "order_id").groupBy("product_id").agg(F.sum("quantity").alias("units"), *weekdays)
    shares = sold.agg(F.array(*(F.sum(f"day_{d}") / F.sum("units") for d in range(7)))).scalar()
    days = F.sequence(F.date_add(cutoff, 1), F.date_add(cutoff, horizon))
    units = F.col("sold") / weeks * F.get(shares, F.weekday("forecast_date"))
    return products.select("product_id", F.explode(days).alias("forecast_date")).join(
        sold.select("product_id", F.col("units").alias("sold")), "product_id", "left").select(
        "product_id", "forecast_date", F.greatest(F.coalesce(units, F.lit(0.0)), F.lit(0.0)).alias("units"))


def late_delivery_risk(deliveries: DataFrame, cutoff: Column, slack_minutes: int = 5, prior: float = 5.0) -> DataFrame:
    """How likely each delivery that leaves after ``cutoff`` is to miss its promise.

    The risk is the share of late ones among earlier deliveries that left with as much time to go, in steps of
    ``slack_minutes`` up to a day.  Rare steps lean towards the share among all, which weighs as much as ``prior`` deliveries.
    ``deliveries`` has on_time_flag, which is only read of deliveries promised by ``cutoff``.
    """
    slack = F.timestamp_diff("MINUTE", F.col("dispatch_at"), F.col("promised_at"))
    step = F.floor(F.greatest(F.lit(-1440), F.least(F.lit(1440), slack)) / slack_minutes)
    known = deliveries.filter((F.to_date("dispatch_at") <= cutoff) & (F.to_date("promised_at") <= cutoff))
    steps = known.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.count_if(~F.col("on_time_flag")).alias("late"))
    overall = F.coalesce(steps.agg(F.sum("late") / F.sum("n")).scalar(), F.lit(0.5))
    left = deliveries.filter(F.to_date("dispatch_at") > cutoff).withColumn("step", step)
    n, late = (F.coalesce(c, F.lit(0)) for c in ("n", "late"))
    return left.join(steps, "step", "left").select("delivery_id", "order_id", "dispatch_at", ((late + prior * overall) / (n + prior)).alias("late_risk"))
