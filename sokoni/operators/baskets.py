"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How often each pair of products is in the same delivered order, and how much more often than by chance.

    A basket holds each product of an order's lines once, so it is never larger than the catalogue,
    however many lines the order has.  Orders and lines meet by order_id, and all later steps up to
    the counting of pairs keep that partitioning.  Pairs are counted within each task before they are shuffled.
    """
    delivered = orders.filter(F.col("order_status") == "delivered").select("order_id")
    baskets = items.filter(F.col("quantity") > 0).join(delivered, "order_id", "left_semi").groupBy("order_id").agg(
        F.collect_set("product_id").alias("products"))
    pairs = baskets.select(F.explode("products").alias("product_a"), "products").select(
        "product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    all_baskets = baskets.agg(F.count("*")).scalar()
    return (together
            .join(single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * all_baskets / F.col("orders_a") / F.col("orders_b")).alias("lift")))
