"""Raw rows that may be used, and those whose keys would break the models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokoni.operators.quality import RELATIONSHIPS, REQUIRED_FOREIGN_KEYS, UNIQUE_KEYS
from sokoni.operators.staging import STAGING_MODELS

RAW_NAMES = {model: raw for model, (raw, _) in STAGING_MODELS.items()}
ID_COLUMNS = {RAW_NAMES[model]: column for model, column in UNIQUE_KEYS}
# (column, parent table, parent column) of each table's relationships.
PARENTS = {raw: [(column, RAW_NAMES[parent], field) for child, column, parent, field in RELATIONSHIPS if RAW_NAMES[child] == raw]
           for raw in RAW_NAMES.values()}
# Parents come before the tables that refer to them.
QUARANTINE_ORDER = ("suppliers", "products", "customers", "shop_orders", "order_items", "payments", "deliveries",
                    "inventory_snapshots", "supplier_orders")

MISSING, ORPHAN, REPEATED = "missing_key", "orphan_key", "repeated_key"


def orphan_values(rows: DataFrame, column: str, parents: DataFrame, field: str) -> DataFrame:
    """The distinct values of a foreign key that no accepted parent row has, as ``orphan``."""
    values = rows.select(F.col(column).alias("orphan")).filter("orphan IS NOT NULL").distinct()
    return values.join(parents.select(F.col(field).alias("orphan")), "orphan", "left_anti")


def key_faults(rows: DataFrame, table: str, orphans: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with reason: a NULL key, or a foreign key among its column's ``orphans``; else NULL."""
    keys = [column for model, column in UNIQUE_KEYS + REQUIRED_FOREIGN_KEYS if RAW_NAMES[model] == table]
    found, orphan = rows, F.lit(False)
    for i, (column, values) in enumerate(orphans.items()):
        found = found.join(values.select(F.col("orphan").alias(f"orphan_{i}")), F.col(column) == F.col(f"orphan_{i}"), "left")
        orphan = orphan | F.col(f"orphan_{i}").isNotNull()
    missing: Column = F.lit(False)
    for key in keys:
        missing = missing | F.col(key).isNull()
    return found.select(*rows.columns, F.when(missing, MISSING).when(orphan, ORPHAN).alias("reason"))


def repeated_ids(judged: DataFrame, key: str) -> DataFrame:
    """The ids that several rows without a reason share."""
    return judged.filter("reason IS NULL").groupBy(key).agg(F.count("*").alias("copies")).filter("copies > 1").select(key)


def repeated_keys(copies: DataFrame, key: str) -> DataFrame:
    """Rows that share their ids, with the reason for all but the first of each id by ``row_number``."""
    first = copies.groupBy(F.col(key).alias("repeated_id")).agg(F.min("row_number").alias("first_row"))
    return copies.join(first, F.col(key) == F.col("repeated_id")).withColumn(
        "reason", F.when(F.col("row_number") > F.col("first_row"), REPEATED)).drop("row_number", "repeated_id", "first_row")
