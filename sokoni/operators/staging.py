"""Typed staging of the raw exports.

Each model keeps one row per raw row: nothing is filtered, trimmed or
deduplicated.  Casts are strict (Spark's ANSI mode), so money that does
not fit ``decimal(18,2)`` fails the job instead of turning into NULL.
Money is rounded to cents half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokoni.functions.codes import rewrite_key_prefix
from sokoni.schemas import RAW_SCHEMAS, staged_schema

# Zone ids of the order system start ZN; the ops sheet writes Z.
ORDER_ZONE_PREFIX = "ZN"
SHEET_ZONE_PREFIX = "Z"


def _typed(raw: DataFrame, raw_name: str) -> DataFrame:
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in staged_schema(raw_name).fields])


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders with date, timestamp and the four money columns typed."""
    return _typed(raw, "shop_orders")


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order lines with quantity as a whole number and price, cost and line
    total as MONEY; ``line_total`` is kept as exported, not recomputed."""
    return _typed(raw, "order_items")


def stg_payments(raw: DataFrame) -> DataFrame:
    """Payments with ``amount`` as MONEY; method and status kept exactly."""
    return _typed(raw, "payments")


def stg_deliveries(raw: DataFrame) -> DataFrame:
    """Deliveries with zone ids moved from the order system's ``ZN`` prefix
    to the ops sheet's ``Z`` prefix; other values unchanged."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["deliveries"].fields]
    typed = raw.select(*cols)
    return typed.withColumn("zone_id", rewrite_key_prefix("zone_id", ORDER_ZONE_PREFIX, SHEET_ZONE_PREFIX))


def stg_inventory_snapshots(raw: DataFrame) -> DataFrame:
    """Daily snapshots; ``qty_available`` is kept, not recomputed."""
    return _typed(raw, "inventory_snapshots")


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customer master data with personal columns exactly as exported."""
    return _typed(raw, "customers")


def stg_products(raw: DataFrame) -> DataFrame:
    """Product catalogue; price and cost stay doubles."""
    return _typed(raw, "products")


def stg_suppliers(raw: DataFrame) -> DataFrame:
    """Supplier master data."""
    return _typed(raw, "suppliers")


def stg_supplier_orders(raw: DataFrame) -> DataFrame:
    """Purchase orders; open orders keep NULL receipts."""
    return _typed(raw, "supplier_orders")


STAGING_MODELS = {
    "stg_orders": ("shop_orders", stg_orders),
    "stg_order_items": ("order_items", stg_order_items),
    "stg_payments": ("payments", stg_payments),
    "stg_deliveries": ("deliveries", stg_deliveries),
    "stg_inventory_snapshots": ("inventory_snapshots", stg_inventory_snapshots),
    "stg_customers": ("customers", stg_customers),
    "stg_products": ("products", stg_products),
    "stg_suppliers": ("suppliers", stg_suppliers),
    "stg_supplier_orders": ("supplier_orders", stg_supplier_orders),
}

