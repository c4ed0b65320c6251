"""Refresh of stored facts and daily metrics by the days that changed.

Tables are laid out by day.  A refresh builds each table anew, compares its days with the stored ones by row counts
and sums of row hashes, which no row order changes, and replaces only days that differ.  Unchanged days keep their files.
A table that doesn't exist yet is written at once.  A run that was stopped is completed by the next, which compares again.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoni.operators import metrics as MT
from sokoni.operators.marts import line_amounts
from sokoni.plans.models import Models
from sokoni.session import new_run_dir
from sokoni.sources.published import COMPRESSION, day_layout, read_table, replace_partitions, replace_table, table_exists

# The column whose UTC date is a row's day.
DAY_COLUMNS: dict[str, str] = {
    "fct_orders": "order_date", "fct_order_items": "order_date", "fct_deliveries": "dispatch_at",
    "fct_inventory_snapshots": "snapshot_date", "metrics_daily": "metric_date",
}
# Computed row by row from one export: reading that twice takes less than keeping a copy of the built rows.
ROW_BY_ROW = ("fct_deliveries",)


def day_digests(rows: DataFrame, date_col: str) -> DataFrame:
    """day, rows and digest: equal digests mean equal rows, equally often.

    A digest holds two sums of 64-bit row hashes.  Hashes skip NULLs, so each row's pattern of NULLs is hashed too.
    """
    values = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy(F.col(date_col).cast("date").alias("day")).agg(F.count("*").alias("rows"), F.struct(*sums).alias("digest"))


def compare_days(stored: DataFrame, fresh: DataFrame, date_col: str) -> DataFrame:
    """day, rows_before, rows_after and action for each day of either table; NULL dates form one day."""
    before, after = day_digests(stored, date_col).alias("b"), day_digests(fresh.select(*stored.columns), date_col).alias("a")
    action = (F.when(F.col("b.rows").isNull(), "added").when(F.col("a.rows").isNull(), "removed")
              .when((F.col("a.rows") == F.col("b.rows")) & (F.col("a.digest") == F.col("b.digest")), "unchanged").otherwise("rewritten"))
    # Days are joined as text, since a full join on null-safe equality alone can't use their hash.
    same_day = F.coalesce(F.col("b.day").cast("string"), F.lit("")) == F.coalesce(F.col("a.day").cast("string"), F.lit(""))
    return before.join(after, same_day, "full").select(
        F.coalesce("b.day", "a.day").alias("day"), F.coalesce("b.rows", F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce("a.rows", F.lit(0)).cast("long").alias("rows_after"), action.alias("action"))


def replace_changed_days(fresh: DataFrame, path: str, date_col: str, derived: Mapping[str, Column] | None = None,
                         copy: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Refresh the table as ``refresh_table`` does; return its rows, without reading the table again, and the report.

    Rows for a stored table are read twice: to compare all days, and to write those that changed.  With ``copy``, a new folder,
    they are computed once and read from there.
    """
    spark, layout = fresh.sparkSession, day_layout(date_col, derived)
    exists = table_exists(spark, path)
    if exists:
        if copy:
            fresh.write.option("compression", COMPRESSION).parquet(copy)
            fresh = spark.read.parquet(copy)
        stored = read_table(spark, path)
        days = compare_days(stored, fresh, date_col)
    else:
        fresh = replace_table(fresh, path, layout)
        days = fresh.groupBy(F.col(date_col).cast("date").alias("day")).agg(
            F.lit(0).cast("long").alias("rows_before"), F.count("*").alias("rows_after"), F.lit("added").alias("action"))
    folder = new_run_dir(spark, "refreshed_days")
    days.write.parquet(folder)
    report = spark.read.parquet(folder)
    if exists:
        # A row for each changed day, bounded by the calendar.
        changed = report.filter("action != 'unchanged'").select(F.col("day").alias(date_col))
        keys = [r["key"] for r in changed.select(layout.expr.alias("key")).collect()]
        if keys:
            replace_partitions(fresh.select(*stored.columns).filter(layout.expr.isin(keys)), path, layout, keys)
    return fresh, report


def refresh_table(fresh: DataFrame, path: str, date_col: str, derived: Mapping[str, Column] | None = None) -> DataFrame:
    """Make the table at ``path`` hold ``fresh``'s rows by replacing the days that differ; return what happened to each day.

    ``fresh`` must not be computed from the table itself.  ``derived`` are columns that follow from the others in their row.
    """
    return replace_changed_days(fresh, path, date_col, derived)[1]


def refresh_models(models: Models, warehouse: str) -> DataFrame:
    """Refresh the four daily facts and the daily metrics under ``warehouse``.

    Returns table_name, day, rows_before, rows_after and action ('added', 'removed', 'rewritten' or 'unchanged').
    """
    spark, folder, metrics = models.spark, new_run_dir(models.spark, "refresh_build"), "metrics_daily"

    def refreshed(name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows, report = replace_changed_days(
            rows, f"{warehouse}/{name}", DAY_COLUMNS[name], line_amounts() if name == "fct_order_items" else None,
            None if name in ROW_BY_ROW else f"{folder}/{name}")
        return rows, report.select(F.lit(name).alias("table_name"), "*")

    # The facts don't depend on each other, so their jobs run side by side.
    facts = [name for name in DAY_COLUMNS if name != metrics]
    with ThreadPoolExecutor(max_workers=len(facts)) as pool:
        done = dict(zip(facts, pool.map(refreshed, facts, [getattr(models, name)() for name in facts])))
    done[metrics] = refreshed(metrics, MT.metrics_daily(*[done[name][0] for name in ("fct_orders", "fct_deliveries", "fct_inventory_snapshots")]))
    reports = [report for _, report in done.values()]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def refresh_changed_days(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Refresh the stored facts and metrics in ``warehouse`` from the raw exports; without one, all days are added to a new one."""
    return refresh_models(Models(spark, root), warehouse or new_run_dir(spark, "refresh_changed_days"))
