"""Declared schemas of the raw exports and shared types.

Money is exact: every staged money column is ``MONEY`` (two decimal
places) and every sum of money is ``MONEY_SUM``.  Ratios and means are
doubles.  Product price and cost stay doubles as exported.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw exports as the loaders receive them (money still double).
RAW_SCHEMAS: dict[str, T.StructType] = {
    "suppliers": _struct(
        ("supplier_id", _S), ("supplier_name", _S), ("lead_time_days", _L),
        ("payment_terms", _S), ("country", _S),
    ),
    "products": _struct(
        ("product_id", _S), ("product_name", _S), ("category", _S), ("brand", _S),
        ("unit_cost", _D), ("unit_price", _D), ("supplier_id", _S), ("perishable_flag", _B),
    ),
    "customers": _struct(
        ("customer_id", _S), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("phone", _S), ("city", _S), ("signup_date", _DATE), ("acquisition_channel", _S),
        ("segment", _S),
    ),
    "shop_orders": _struct(
        ("order_id", _S), ("customer_id", _S), ("order_date", _DATE), ("order_timestamp", _TS),
        ("order_status", _S), ("channel", _S), ("delivery_zone_id", _S), ("warehouse_id", _S),
        ("gross_amount", _D), ("discount_amount", _D), ("delivery_fee", _D), ("net_revenue", _D),
    ),
    "order_items": _struct(
        ("order_item_id", _S), ("order_id", _S), ("product_id", _S), ("quantity", _L),
        ("unit_price", _D), ("unit_cost", _D), ("line_total", _D),
    ),
    "payments": _struct(
        ("payment_id", _S), ("order_id", _S), ("method", _S), ("amount", _D),
        ("status", _S), ("paid_at", _TS),
    ),
    "deliveries": _struct(
        ("delivery_id", _S), ("order_id", _S), ("dispatch_at", _TS), ("delivered_at", _TS),
        ("promised_at", _TS), ("delivery_status", _S), ("driver_id", _S), ("zone_id", _S),
    ),
    "inventory_snapshots": _struct(
        ("snapshot_date", _DATE), ("product_id", _S), ("warehouse_id", _S),
        ("qty_on_hand", _L), ("qty_reserved", _L), ("qty_available", _L),
    ),
    "supplier_orders": _struct(
        ("supplier_order_id", _S), ("supplier_id", _S), ("product_id", _S),
        ("ordered_qty", _L), ("received_qty", _L), ("ordered_at", _TS), ("received_at", _TS),
    ),
}

# The nine system exports, in load order.
RAW_EXPORTS: tuple[str, ...] = (
    "suppliers", "products", "customers", "shop_orders", "order_items",
    "payments", "deliveries", "inventory_snapshots", "supplier_orders",
)

# Money columns per raw table; they become MONEY in staging.
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("gross_amount", "discount_amount", "delivery_fee", "net_revenue"),
    "order_items": ("unit_price", "unit_cost", "line_total"),
    "payments": ("amount",),
}

SHEET_ROWS_SCHEMA = _struct(
    ("export_id", _S), ("tab", _S), ("row_idx", _L), ("cells", T.ArrayType(_S, True)),
)


def staged_schema(raw_name: str) -> T.StructType:
    """Schema of a raw table after typed staging: money as MONEY."""
    money = set(MONEY_COLUMNS.get(raw_name, ()))
    return T.StructType([
        T.StructField(f.name, MONEY if f.name in money else f.dataType, True)
        for f in RAW_SCHEMAS[raw_name].fields
    ])
