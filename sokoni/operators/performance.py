"""Operational performance reports for the buying and delivery teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokoni.operators.metrics import COMPLETED_DELIVERY
from sokoni.schemas import MONEY_SUM


def supplier_performance(fct_supplier_orders: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """Per supplier and calendar month of ordering: purchase orders, orders
    still open, mean actual lead days, the supplier's promised lead time,
    mean days beyond it, receipts later than promised, and the fill rate
    (units received over units ordered, received orders only).

    Orders are first reduced to one row per supplier, month and lead-days
    value, so the join with the supplier list and the final aggregate see a
    handful of rows per supplier and month, whatever the order volume.
    """
    month = F.trunc(F.to_date("ordered_at"), "month")
    received = F.col("received_qty").isNotNull()
    by_lead = fct_supplier_orders.groupBy("supplier_id", month.alias("month"), "actual_lead_days").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~received).alias("open_n"),
        F.sum(F.when(received, F.col("ordered_qty"))).alias("ordered_received"),
        F.sum("received_qty").alias("received"),
    )
    suppliers = dim_suppliers.groupBy("supplier_id").agg(
        F.min("supplier_name").alias("supplier_name"), F.min("lead_time_days").alias("lead_time_days"))
    j = by_lead.join(suppliers, "supplier_id", "left")
    lead = F.col("actual_lead_days")
    promised = F.col("lead_time_days")
    dated_n = F.when(lead.isNotNull(), F.col("n"))
    beyond_n = F.when(lead.isNotNull() & promised.isNotNull(), F.col("n"))
    agg = j.groupBy("supplier_id", "month").agg(
        F.min("supplier_name").alias("supplier_name"),
        F.sum("n").alias("purchase_orders"),
        F.sum("open_n").alias("open_orders"),
        F.try_divide(F.sum(lead * F.col("n")).cast("double"), F.sum(dated_n).cast("double")).alias("avg_lead_days"),
        F.min("lead_time_days").alias("lead_time_days"),
        F.try_divide(F.sum((lead - promised) * F.col("n")).cast("double"),
                     F.sum(beyond_n).cast("double")).alias("avg_days_beyond_promise"),
        F.coalesce(F.sum(F.when(lead > promised, F.col("n"))), F.lit(0)).alias("late_receipts"),
        F.try_divide(F.sum("received").cast("double"), F.sum("ordered_received").cast("double")).alias("fill_rate"),
    )
    return agg.select(
        "supplier_id", "supplier_name", "month", "purchase_orders", "open_orders", "avg_lead_days",
        "lead_time_days", "avg_days_beyond_promise", "late_receipts", "fill_rate",
    )


def zone_delivery_performance(fct_deliveries: DataFrame, dim_delivery_zones: DataFrame) -> DataFrame:
    """Per delivery zone and week (Monday start) of arrival, over completed
    deliveries: count, count on time, on-time rate and mean minutes, with
    the zone's name and county from the ops zone master (NULL for zones the
    master does not list)."""
    done = fct_deliveries.filter(F.col("delivery_status").isin(*COMPLETED_DELIVERY))
    agg = done.groupBy("zone_id", F.date_trunc("week", "delivered_at").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("deliveries_delivered"),
        F.count_if(F.col("on_time_flag")).alias("deliveries_on_time"),
        F.avg(F.col("delivery_minutes").cast("double")).alias("avg_delivery_minutes"),
    )
    zones = dim_delivery_zones.select("zone_id", "zone_name", "county")
    return agg.join(zones, "zone_id", "left").select(
        "zone_id", "zone_name", "county", "week", "deliveries_delivered", "deliveries_on_time",
        F.try_divide(F.col("deliveries_on_time").cast("double"),
                     F.col("deliveries_delivered").cast("double")).alias("on_time_delivery_rate"),
        "avg_delivery_minutes",
    )


def inventory_days_of_cover(fct_inventory: DataFrame, order_items: DataFrame, orders: DataFrame,
                            dim_products: DataFrame, dim_suppliers: DataFrame, window_days: int = 28) -> DataFrame:
    """Per product and warehouse, at its latest snapshot: units available,
    units sold on delivered orders of that warehouse in the ``window_days``
    days up to the snapshot date, mean daily units, days of cover
    (available units over mean daily units; NULL without sales), the
    supplier's lead time, and whether to reorder now (cover shorter than
    the lead time, or nothing available).

    Sales are reduced to one row per product, warehouse and day before they
    meet the snapshots; the latest snapshot per pair is an aggregate pick.
    """
    keys = ["product_id", "warehouse_id"]
    latest = fct_inventory.groupBy(*keys).agg(
        F.max(F.struct("snapshot_date", "qty_available", "qty_on_hand")).alias("s")).select(
        *keys, "s.snapshot_date", "s.qty_available")
    # Only orders near a latest snapshot matter; exports repeat orders and lines, and each counts once.
    last, first = latest.agg(F.max("snapshot_date")).scalar(), latest.agg(F.min("snapshot_date")).scalar()
    delivered = orders.filter((F.col("order_status") == "delivered") & (F.col("order_date") <= last) & (
        F.col("order_date") > F.date_sub(first, window_days))).groupBy("order_id").agg(
        F.min("warehouse_id").alias("warehouse_id"), F.min("order_date").alias("order_date"))
    lines = order_items.join(delivered, "order_id", "inner").groupBy("order_item_id", "order_id").agg(
        *[F.min(c).alias(c) for c in ("product_id", "warehouse_id", "order_date", "quantity")])
    daily = lines.groupBy(
        "product_id", "warehouse_id", "order_date").agg(F.sum("quantity").alias("units"))
    in_window = (F.col("order_date") <= F.col("snapshot_date")) & (
        F.col("order_date") > F.date_sub(F.col("snapshot_date"), window_days))
    sold = latest.join(daily, keys, "left").groupBy(*keys, "snapshot_date", "qty_available").agg(
        F.coalesce(F.sum(F.when(in_window, F.col("units"))), F.lit(0)).cast("bigint").alias("units_sold"))
    lead = dim_products.select("product_id", "supplier_id").join(
        dim_suppliers.groupBy("supplier_id").agg(F.min("lead_time_days").alias("lead_time_days")), "supplier_id", "left")
    avg_daily = F.col("units_sold").cast("double") / F.lit(float(window_days))
    cover = F.when(F.col("units_sold") > 0, F.col("qty_available").cast("double") / avg_daily)
    out = sold.join(lead.select("product_id", "lead_time_days"), "product_id", "left").select(
        *keys, "snapshot_date", "qty_available", "units_sold", avg_daily.alias("avg_daily_units"),
        cover.alias("days_of_cover"), "lead_time_days",
    )
    reorder = F.coalesce(F.col("qty_available") <= 0, F.lit(False)) | F.coalesce(
        F.col("days_of_cover") < F.col("lead_time_days"), F.lit(False))
    return out.withColumn("reorder_now", reorder)


def product_margin_by_month(fct_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product category and calendar month of ordering, over lines of
    delivered orders: units, revenue (line totals), cost of the lines with a
    known unit cost, margin and margin as a share of revenue.

    Lines are reduced to one row per product and month before the product
    list is joined, so a staple product on many lines is collapsed map-side.
    """
    # Exports repeat orders and lines; each line counts once.
    delivered = fct_order_items.filter(F.col("order_status") == "delivered").groupBy("order_item_id").agg(
        *[F.min(c).alias(c) for c in ("product_id", "order_date", "quantity", "line_total", "line_cost", "line_margin")])
    by_product = delivered.groupBy("product_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.sum("line_cost").alias("cost"),
        F.sum("line_margin").alias("margin"),
    )
    categories = dim_products.groupBy("product_id").agg(F.min("category").alias("category"))
    agg = by_product.join(categories, "product_id", "left").groupBy("category", "month").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("cost").cast(MONEY_SUM).alias("cost"),
        F.sum("margin").cast(MONEY_SUM).alias("margin"),
    )
    return agg.withColumn("margin_pct", F.try_divide(F.col("margin").cast("double"), F.col("revenue").cast("double")))


def customer_cohort_retention(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per signup-month cohort and later calendar month: the cohort's
    customers, how many of them had a delivered order that month, and that
    share.  A customer exported twice counts once, in the month of its
    earliest signup date; customers without a signup date have no cohort.

    Orders are first reduced to one row per customer and month, so a very
    active customer is collapsed map-side before the join to the cohorts.
    """
    cohorts = dim_customers.filter(F.col("signup_date").isNotNull()).groupBy("customer_id").agg(
        F.trunc(F.min("signup_date"), "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = fct_orders.filter((F.col("order_status") == "delivered") & F.col("customer_id").isNotNull()).groupBy(
        "customer_id", F.trunc("order_date", "month").alias("order_month")).agg(F.count(F.lit(1)).alias("_orders"))
    per_month = active.join(cohorts, "customer_id", "inner").filter(F.col("order_month") >= F.col("cohort_month")) \
        .groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active_customers"))
    return per_month.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since_signup"),
        "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"),
    )
