"""Readers for the raw exports.

A raw folder holds one Parquet dataset per export, named
``<table>.parquet`` (a file or a folder of part files).  Reads are lazy:
Catalyst prunes columns and pushes filters into the scan of whatever a
model asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokoni.sources.published import read_table

RAW_TABLE_NAMES: tuple[str, ...] = (
    "suppliers", "products", "customers", "shop_orders", "order_items", "payments",
    "deliveries", "inventory_snapshots", "supplier_orders", "sheet_rows",
    "warehouse_jobs", "assistant_queries", "driver_register",
)


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw export from ``root``, which may be a published table."""
    return read_table(spark, raw_path(root, name))


class RawTables:
    """Lazy access to the raw exports under one folder.

    ``raw.shop_orders`` reads ``<root>/shop_orders.parquet``; each table is
    read once per instance, so a build that uses a table in several models
    shares one scan definition.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLE_NAMES:
            raise AttributeError(name)
        return self.table(name)
