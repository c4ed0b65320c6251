"""Intermediate models: order totals, delivery times, inventory movements
and supplier lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sokoni.schemas import MONEY_SUM

ITEM_TOTAL_COLUMNS = ("item_count", "total_quantity", "items_subtotal", "items_cost", "gross_margin")


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order_id over staged lines: line count, units, subtotal and cost.

    Aggregating before any join keeps one row per order on the shuffle, and
    the partial (map-side) aggregate collapses an order with very many
    lines before it leaves its task.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").cast(MONEY_SUM).alias("items_subtotal"),
        F.sum(F.col("quantity") * F.col("unit_cost")).cast(MONEY_SUM).alias("items_cost"),
    )


def int_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order row with its item count, units, item subtotal, item cost
    and gross margin (subtotal minus cost; discount and fee play no part).

    Orders without lines get zeros; lines without an order are ignored.
    Lines with a NULL cost add nothing to the cost.
    """
    totals = order_item_totals(items)
    zero = F.lit(0).cast(MONEY_SUM)
    joined = orders.join(totals, "order_id", "left")
    out = joined.select(
        *[F.col(c) for c in orders.columns],
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce("items_subtotal", zero).alias("items_subtotal"),
        F.coalesce("items_cost", zero).alias("items_cost"),
    )
    return out.withColumn("gross_margin", (F.col("items_subtotal") - F.col("items_cost")).cast(MONEY_SUM))


def minutes_between(start: str, end: str) -> F.Column:
    """Whole minutes elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", F.col(start), F.col(end))


def int_delivery_times(deliveries: DataFrame) -> DataFrame:
    """Every delivery attempt with elapsed minutes, signed minutes against
    the promise and an on-time flag (false when a time is missing)."""
    return deliveries.select(
        *deliveries.columns,
        minutes_between("dispatch_at", "delivered_at").alias("delivery_minutes"),
        minutes_between("promised_at", "delivered_at").alias("minutes_vs_promise"),
        F.coalesce(F.col("delivered_at") <= F.col("promised_at"), F.lit(False)).alias("on_time_flag"),
    )


def int_inventory_movements(snapshots: DataFrame) -> DataFrame:
    """Every snapshot with the previous on-hand quantity of the same product
    and warehouse, the change against it and a stockout flag.

    The previous row counts even across missing dates.  Rows are ordered by
    date and then by the three quantities so repeated dates are ordered too.
    The window is partitioned by product and warehouse, whose size is
    bounded by the number of snapshot days.
    """
    w = Window.partitionBy("product_id", "warehouse_id").orderBy(
        F.col("snapshot_date").asc_nulls_first(),
        F.col("qty_on_hand").asc_nulls_first(),
        F.col("qty_reserved").asc_nulls_first(),
        F.col("qty_available").asc_nulls_first(),
    )
    prev = F.lag("qty_on_hand").over(w)
    return (
        snapshots.select(*snapshots.columns, prev.alias("prev_qty_on_hand"))
        .withColumn("qty_change_day", F.col("qty_on_hand") - F.col("prev_qty_on_hand"))
        .withColumn("stockout_flag", F.coalesce(F.col("qty_available") <= 0, F.lit(False)))
    )


def int_supplier_lead_times(supplier_orders: DataFrame) -> DataFrame:
    """Every purchase order with its lead time in calendar days (UTC dates)
    and its fill rate (NULL when nothing was ordered)."""
    return supplier_orders.select(
        *supplier_orders.columns,
        F.datediff(F.to_date("received_at"), F.to_date("ordered_at")).cast("bigint").alias("actual_lead_days"),
        F.try_divide(F.col("received_qty").cast("double"), F.col("ordered_qty").cast("double")).alias("fill_rate"),
    )
