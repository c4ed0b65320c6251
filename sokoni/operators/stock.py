"""Orders against the stock counts of their warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PLACE = ["product_id", "warehouse_id"]


def units_by_item(items: DataFrame) -> DataFrame:
    """Each order line once, by its id."""
    return items.groupBy("order_item_id").agg(F.max(F.struct("order_id", "product_id", "quantity")).alias("line")).select("order_item_id", "line.*")


def order_lines_beyond_stock(orders: DataFrame, items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Order lines that asked for more than the last stock count before the order's date had available.

    The last count is looked up once for each product, warehouse and date of order, over a window that holds at
    most two rows a day.  Lines then meet their count by equal keys, so no range join is needed and
    popular products cost no more than others.
    """
    placed = orders.groupBy("order_id").agg(F.min(F.struct("order_timestamp", "warehouse_id")).alias("o")).select("order_id", "o.*")
    lines = units_by_item(items.filter(F.col("quantity") > 0)).join(placed, "order_id").withColumn("day", F.to_date("order_timestamp"))
    counts = snapshots.filter(F.col("qty_available").isNotNull()).groupBy(*PLACE, F.col("snapshot_date").alias("day")).agg(
        F.max("qty_available").alias("qty"))
    dates = lines.select(*PLACE, "day").distinct()
    both = counts.select(*PLACE, "day", F.struct(F.col("day").alias("snapshot_date"), F.col("qty").alias("qty_available")).alias("count")).unionByName(
        dates, allowMissingColumns=True)
    # Counts of the day itself come after the orders of that day.
    before = Window.partitionBy(*PLACE).orderBy("day", F.col("count").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    latest = both.withColumn("latest", F.last("count", ignorenulls=True).over(before)).filter(F.col("count").isNull() & F.col("latest").isNotNull())
    return lines.join(latest.select(*PLACE, "day", "latest.*"), [*PLACE, "day"]).filter(F.col("quantity") > F.col("qty_available")).select(
        "order_item_id", "order_id", "product_id", "warehouse_id", "order_timestamp", "quantity", "snapshot_date", "qty_available")


def stockout_lost_sales(orders: DataFrame, items: DataFrame, snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue lost on days when a product was out of stock in a warehouse.

    Lost units are what the product sells there on an in-stock day, over all stockout days, less
    what was sold on them.  They are NULL if no day was in stock.
    """
    days = snapshots.groupBy(*PLACE, F.col("snapshot_date").alias("day")).agg(F.coalesce(F.max(F.col("qty_available") <= 0), F.lit(False)).alias("out"))
    delivered = orders.filter(F.col("order_status") == "delivered").groupBy("order_id").agg(
        F.min(F.struct((-F.unix_date("order_date")).alias("latest_first"), "warehouse_id", F.col("order_date").alias("day"))).alias("o")).select(
        "order_id", "o.warehouse_id", "o.day")
    sold = units_by_item(items).join(delivered, "order_id").groupBy(*PLACE, "day").agg(F.sum("quantity").alias("units"))
    out, units = F.col("out"), F.coalesce("units", F.lit(0))
    totals = days.join(sold, [*PLACE, "day"], "left").groupBy(*PLACE).agg(
        F.count_if(out).alias("stockout_days"), F.count_if(~out).alias("in_stock_days"),
        F.sum(F.when(~out, units).otherwise(0)).alias("usual"), F.sum(F.when(out, units).otherwise(0)).alias("rest")).filter("stockout_days > 0")
    expected = F.when(F.col("in_stock_days") > 0, F.col("usual").cast("double") * F.col("stockout_days") / F.col("in_stock_days"))
    lost = F.when(expected.isNotNull(), F.greatest(expected - F.col("rest"), F.lit(0.0)))
    return totals.withColumn("lost_units", lost).join(products.select("product_id", "unit_price"), "product_id", "left").select(
        "product_id", "warehouse_id", "stockout_days", "in_stock_days", "lost_units", (F.col("lost_units") * F.col("unit_price")).alias("lost_revenue"))
