"""Star schema: five facts and the dimensions built from system exports.

Facts keep every row of their intermediate model, all statuses and
repeats included.  Dimensions from the ops sheet live in
``sokoni.operators.ops_sheets``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoni.functions.dates import sunday_week
from sokoni.schemas import MONEY_SUM

FCT_ORDERS_COLUMNS = (
    "order_id", "customer_id", "order_date", "order_timestamp", "order_status", "channel",
    "delivery_zone_id", "warehouse_id", "gross_amount", "discount_amount", "delivery_fee",
    "net_revenue", "item_count", "total_quantity", "items_subtotal", "items_cost", "gross_margin",
)


def _as_date(d: dt.date | str | None) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def fct_orders(order_totals: DataFrame, start: dt.date | str | None = None,
               end: dt.date | str | None = None) -> DataFrame:
    """Order fact: every order row with its financials and item totals.

    Only when both ``start`` and ``end`` are given are rows limited to
    ``order_date`` in ``[start, end]``; the filter reaches the Parquet scan.
    """
    out = order_totals.select(*FCT_ORDERS_COLUMNS)
    start, end = _as_date(start), _as_date(end)
    if start is not None and end is not None:
        out = out.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    return out


def line_amounts() -> dict[str, Column]:
    """Cost and margin of an order line, from its other columns."""
    line_cost = (F.col("quantity") * F.col("unit_cost")).cast(MONEY_SUM)
    return {"line_cost": line_cost, "line_margin": (F.col("line_total") - line_cost).cast(MONEY_SUM)}


def fct_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order line fact: each line with its order's date, status, channel and
    customer, plus line cost and margin.

    A line whose order is missing is kept once with those four NULL.  The
    join is on order_id; a skewed order is split by adaptive execution,
    which can divide the streamed (line) side of a left join.  Lines with a
    NULL order_id can match nothing, so they bypass the join in a branch of
    their own instead of all hashing to one task; that branch's filter is
    answered from Parquet null counts, and neither branch reads columns the
    query does not use.
    """
    order_cols = ("order_date", "order_status", "channel", "customer_id")
    o = orders.select("order_id", *order_cols)
    keyed = items.filter(F.col("order_id").isNotNull()).join(o, "order_id", "left")
    types = {f.name: f.dataType for f in orders.schema.fields}
    unkeyed = items.filter(F.col("order_id").isNull()).select(
        *items.columns, *[F.lit(None).cast(types[c]).alias(c) for c in order_cols])
    j = keyed.unionByName(unkeyed)
    return j.select(
        "order_item_id", "order_id", "product_id", "order_date", "order_status", "channel",
        "customer_id", "quantity", "unit_price", "unit_cost", "line_total",
        *[amount.alias(name) for name, amount in line_amounts().items()],
    )


def fct_deliveries(delivery_times: DataFrame) -> DataFrame:
    """Delivery fact: the eleven columns of the delivery-times model."""
    return delivery_times.select(
        "delivery_id", "order_id", "dispatch_at", "delivered_at", "promised_at", "delivery_status",
        "driver_id", "zone_id", "delivery_minutes", "minutes_vs_promise", "on_time_flag",
    )


def fct_inventory_snapshots(movements: DataFrame) -> DataFrame:
    """Inventory fact: the nine columns of the movements model."""
    return movements.select(
        "snapshot_date", "product_id", "warehouse_id", "qty_on_hand", "qty_reserved",
        "qty_available", "prev_qty_on_hand", "qty_change_day", "stockout_flag",
    )


def fct_supplier_orders(lead_times: DataFrame) -> DataFrame:
    """Supplier order fact: the nine columns of the lead-times model."""
    return lead_times.select(
        "supplier_order_id", "supplier_id", "product_id", "ordered_qty", "received_qty",
        "ordered_at", "received_at", "actual_lead_days", "fill_rate",
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension: the nine staged columns, personal data included."""
    return customers.select(
        "customer_id", "first_name", "last_name", "email", "phone", "city", "signup_date",
        "acquisition_channel", "segment",
    )


def dim_products(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Product dimension with the supplier's name; products whose supplier
    is missing or unknown are kept with a NULL name.

    Supplier ids are deduplicated before the join so a repeated supplier row
    can never multiply products.
    """
    names = suppliers.groupBy("supplier_id").agg(F.min("supplier_name").alias("supplier_name"))
    j = products.join(names, "supplier_id", "left")
    return j.select(
        "product_id", "product_name", "category", "brand", "unit_cost", "unit_price",
        "perishable_flag", "supplier_id", "supplier_name",
    )


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """Supplier dimension: the five staged columns."""
    return suppliers.select("supplier_id", "supplier_name", "lead_time_days", "payment_terms", "country")


def dim_warehouses(orders: DataFrame) -> DataFrame:
    """One row per distinct warehouse id seen on orders, named by its id."""
    return orders.select("warehouse_id").distinct().select(
        "warehouse_id", F.col("warehouse_id").alias("warehouse_name"))


def dim_dates(spark: SparkSession, start: str = "2025-01-01", end: str = "2027-12-31") -> DataFrame:
    """Calendar spine from ``start`` to ``end`` inclusive with date parts.

    ``week`` counts Sunday-started weeks from 0; ``day_of_week`` and
    ``month_name`` are English names.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        sunday_week(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
