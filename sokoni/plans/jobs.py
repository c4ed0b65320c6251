"""Jobs that write tables: published facts and dimensions, sheet-tab
loads, the daily build, date-range backfill, keyed upsert, incremental
inventory append and the gated publication of daily metrics.

Every write goes through ``sokoni.sources.published``: Spark swaps in new
files when a job commits, so a stopped job leaves the previous table in force
and a rerun gives the same result.  Jobs that are
given no destination write under a fresh folder inside the session's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoni.operators import governed as G
from sokoni.operators import intermediate as I
from sokoni.operators import marts as M
from sokoni.operators import metrics as MT
from sokoni.operators import quality as Q
from sokoni.operators import quarantine as QR
from sokoni.operators import staging as S
from sokoni.plans.models import Models
from sokoni.session import new_run_dir
from sokoni.sources import sheets as SH
from sokoni.sources.raw import raw_path
from sokoni.sources.published import (
    Layout,
    StagedWrite,
    append_table,
    month_layout,
    read_partitions,
    read_table,
    replace_partitions,
    replace_table,
    stage_table,
    table_exists,
)

# Physical layout of the published tables: large facts by calendar month
# of their main date, so date-range jobs rewrite only the months touched.
TABLE_LAYOUTS: dict[str, Layout | None] = {
    "fct_orders": month_layout("order_date"),
    "fct_order_items": month_layout("order_date"),
    "fct_deliveries": month_layout("dispatch_at"),
    "fct_inventory_snapshots": month_layout("snapshot_date"),
    "fct_supplier_orders": None,
    "dim_customers": None, "dim_products": None, "dim_suppliers": None, "dim_warehouses": None,
    "dim_delivery_zones": None, "dim_drivers": None, "dim_vehicles": None, "dim_dates": None,
    "metrics_daily": None, "mon_build_health": None,
}

# Inputs of every model, for withholding everything built from a failed one.
MODEL_INPUTS: dict[str, tuple[str, ...]] = {
    "int_order_totals": ("stg_orders", "stg_order_items"),
    "int_delivery_times": ("stg_deliveries",),
    "int_inventory_movements": ("stg_inventory_snapshots",),
    "int_supplier_lead_times": ("stg_supplier_orders",),
    "stg_ops_driver_roster": ("stg_ops_zone_master",),
    "fct_orders": ("int_order_totals",),
    "fct_order_items": ("stg_order_items", "stg_orders"),
    "fct_deliveries": ("int_delivery_times",),
    "fct_inventory_snapshots": ("int_inventory_movements",),
    "fct_supplier_orders": ("int_supplier_lead_times",),
    "dim_customers": ("stg_customers",),
    "dim_products": ("stg_products", "stg_suppliers"),
    "dim_suppliers": ("stg_suppliers",),
    "dim_warehouses": ("stg_orders",),
    "dim_delivery_zones": ("stg_ops_zone_master",),
    "dim_drivers": ("stg_ops_driver_roster",),
    "dim_vehicles": ("stg_ops_vehicle_log",),
    "dim_dates": (),
    "metrics_daily": ("fct_orders", "fct_deliveries", "fct_inventory_snapshots"),
    "mon_build_health": ("metrics_daily", "fct_orders", "fct_deliveries", "fct_inventory_snapshots",
                         "fct_order_items"),
    "ai_daily_metrics": ("metrics_daily",),
    "ai_customers_summary": ("dim_customers",),
    "ai_products_summary": ("dim_products",),
}


def downstream_of(failed: Iterable[str], inputs: dict[str, tuple[str, ...]] = MODEL_INPUTS) -> set[str]:
    """The failed models and every model built from them."""
    blocked = set(failed)
    changed = True
    while changed:
        changed = False
        for model, deps in inputs.items():
            if model not in blocked and blocked.intersection(deps):
                blocked.add(model)
                changed = True
    return blocked


def _dest(spark: SparkSession, dest: str | None, job: str) -> str:
    return dest or new_run_dir(spark, job)


# ------------------------------------------------------------ published models

def publish_model(df: DataFrame, path: str, name: str) -> DataFrame:
    """Write a model as a table at ``path``, replacing it whole."""
    return replace_table(df, path, TABLE_LAYOUTS.get(name))


def _published(name: str):
    def run(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
        df = getattr(Models(spark, root), name)()
        return publish_model(df, _dest(spark, dest, name), name)

    run.__name__ = f"publish_{name}"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Build ``{name}`` from the raw exports in ``root`` and publish it as a table, replaced whole."
    return run


publish_fct_orders = _published("fct_orders")
publish_fct_order_items = _published("fct_order_items")
publish_fct_deliveries = _published("fct_deliveries")
publish_fct_inventory_snapshots = _published("fct_inventory_snapshots")
publish_fct_supplier_orders = _published("fct_supplier_orders")
publish_dim_customers = _published("dim_customers")
publish_dim_products = _published("dim_products")
publish_dim_suppliers = _published("dim_suppliers")
publish_metrics_daily = _published("metrics_daily")


def publish_mon_build_health(spark: SparkSession, root: str, dest: str | None = None,
                             as_of: dt.datetime | str | None = None) -> DataFrame:
    """Overwrite the one-row build-health table."""
    return replace_table(Models(spark, root).mon_build_health(as_of), _dest(spark, dest, "mon_build_health"))


def expose_ai_view(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        Models(spark, root).governed_views()
        return spark.table(name)

    run.__name__ = f"expose_{name}"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Register the governed ``{name}`` view by name (no stored copy) and read it."
    return run


expose_ai_daily_metrics = expose_ai_view("ai_daily_metrics")
expose_ai_customers_summary = expose_ai_view("ai_customers_summary")
expose_ai_products_summary = expose_ai_view("ai_products_summary")


# ------------------------------------------------------------ sheet-tab loads

def load_sheet_tab(sheet_rows: DataFrame, tab: str, dest: str) -> DataFrame:
    """Load one workbook tab into its raw table, replacing it whole.

    When no export has a data line for the tab the target is left as it
    was (and an empty result is returned if there is none yet).
    """
    rows = SH.ingest_sheet_tab(sheet_rows, tab)
    spark = sheet_rows.sparkSession
    if rows.isEmpty():
        return read_table(spark, dest) if table_exists(spark, dest) else rows
    return replace_table(rows, dest)


def _tab_job(tab: str, job: str):
    def run(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
        return load_sheet_tab(Models(spark, root).raw.sheet_rows, tab, _dest(spark, dest, job))

    run.__name__ = job
    run.__qualname__ = job
    run.__doc__ = f"Load the ``{tab}`` tab of every export into its raw table."
    return run


ingest_zone_tab = _tab_job(SH.ZONE_TAB, "ingest_zone_tab")
ingest_roster_tab = _tab_job(SH.ROSTER_TAB, "ingest_roster_tab")
ingest_vehicle_tab = _tab_job(SH.VEHICLE_TAB, "ingest_vehicle_tab")


# ---------------------------------------------------------------- quarantine

QUARANTINE_SCHEMA = ("table_name string, input_rows bigint, missing_key bigint, orphan_key bigint, repeated_key bigint, "
                     "accepted_rows bigint")


def _judged_rows(raw: DataFrame, name: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """The rows of a raw table with the reason to quarantine them, NULL for accepted ones.

    Only keys are compared across the table.  Faulty keys are written first, so that Spark knows how many there are:
    it sends few of them to the rows, instead of shuffling whole rows.
    """
    def written(df: DataFrame) -> DataFrame:
        folder = new_run_dir(df.sparkSession, "key_faults")
        df.write.parquet(folder)
        return df.sparkSession.read.parquet(folder)

    rows = QR.key_faults(raw, name, {column: written(QR.orphan_values(raw, column, accepted[parent], field))
                                     for column, parent, field in QR.PARENTS[name]})
    key = QR.ID_COLUMNS.get(name)
    if key is None:
        return rows
    ids = written(QR.repeated_ids(rows, key))
    # Written too, since accepted and quarantined rows must agree on the row that stays.
    copies = written(rows.filter("reason IS NULL").join(ids, key, "left_semi").withColumn("row_number", F.monotonically_increasing_id()))
    single = rows.filter("reason IS NULL").join(ids, key, "left_anti")
    return single.unionByName(rows.filter("reason IS NOT NULL")).unionByName(QR.repeated_keys(copies, key))


def quarantine_raw_exports(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Split every raw table into accepted rows and rows quarantined for their keys.

    ``dest/accepted`` is a folder of raw tables that every model can be built from; ``dest/quarantined`` holds the other
    rows with their reason.  Parents go first, so rows that refer to a quarantined row are quarantined too.  A rerun
    replaces both folders' tables.  Returns the counts, one row a table.
    """
    dest = _dest(spark, dest, "quarantine_raw_exports")
    raw, accepted, report = Models(spark, root).raw, {}, []
    for name in QR.QUARANTINE_ORDER:
        rows = _judged_rows(raw.table(name), name, accepted)
        kept = rows.filter(F.col("reason").isNull()).drop("reason")
        accepted[name] = replace_table(kept, raw_path(f"{dest}/accepted", name))
        faulty = replace_table(rows.filter(F.col("reason").isNotNull()), f"{dest}/quarantined/{name}")
        counts = {r["reason"]: r["count"] for r in faulty.groupBy("reason").count().collect()}
        n = [counts.get(reason, 0) for reason in (QR.MISSING, QR.ORPHAN, QR.REPEATED)]
        n_kept = accepted[name].count()
        report.append((name, sum(n) + n_kept, *n, n_kept))
    return spark.createDataFrame(report, QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- daily build

PUBLISHED_TABLES = (
    "fct_orders", "fct_order_items", "fct_deliveries", "fct_inventory_snapshots", "fct_supplier_orders",
    "dim_customers", "dim_products", "dim_suppliers", "dim_warehouses", "dim_delivery_zones",
    "dim_drivers", "dim_vehicles", "dim_dates",
)


# Cleaned sheets that several tests read; they are written for the tests only.
TESTED_SHEETS = ("stg_ops_zone_master", "stg_ops_driver_roster", "stg_ops_vehicle_log")

# Facts that hold every row of an intermediate model.
FACT_OF: dict[str, str] = {
    "int_order_totals": "fct_orders", "int_delivery_times": "fct_deliveries",
    "int_inventory_movements": "fct_inventory_snapshots", "int_supplier_lead_times": "fct_supplier_orders",
}


def stage_models(m: Models, warehouse: str) -> tuple[dict[str, StagedWrite], dict[str, DataFrame]]:
    """Write every published model once, without publishing it; return these and all models as the tests read them."""
    def write(name: str) -> StagedWrite:
        return stage_table(getattr(m, name)(), f"{warehouse}/{name}", TABLE_LAYOUTS.get(name))

    # Independent tables are written by concurrent jobs.
    names = PUBLISHED_TABLES + TESTED_SHEETS
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        staged: dict[str, StagedWrite] = dict(zip(names, pool.map(write, names)))
    sheets = {name: staged.pop(name).read() for name in TESTED_SHEETS}
    built = {name: s.read() for name, s in staged.items()}
    metrics = MT.metrics_daily(built["fct_orders"], built["fct_deliveries"], built["fct_inventory_snapshots"])
    staged["metrics_daily"] = stage_table(metrics, f"{warehouse}/metrics_daily")
    built["metrics_daily"] = staged["metrics_daily"].read()
    views = {"ai_daily_metrics": G.ai_daily_metrics(built["metrics_daily"]),
             "ai_customers_summary": G.ai_customers_summary(built["dim_customers"]),
             "ai_products_summary": G.ai_products_summary(built["dim_products"])}
    return staged, m.all_model_frames() | {name: built[fact] for name, fact in FACT_OF.items()} | sheets | built | views


def model_test_suite(spark: SparkSession, root: str) -> DataFrame:
    """Build each model once, run the declared tests on what was written and report violations per test; nothing is published."""
    return Q.model_test_suite(spark, stage_models(Models(spark, root), new_run_dir(spark, "model_test_suite"))[1])


def daily_build(spark: SparkSession, root: str, warehouse: str | None = None,
                as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rebuild every model from the raw exports, test, then publish.

    Facts and dimensions are written as candidate versions, daily metrics
    and the health row are computed from the written facts, and the model
    tests run on what was written.  A model whose tests fail is withheld
    together with everything built from it; every other table replaces its
    published version whole.  The governed views are registered only when
    their inputs passed.  Returns the metrics_daily rows as built.
    """
    warehouse = _dest(spark, warehouse, "daily_build")
    staged, frames = stage_models(Models(spark, root), warehouse)
    health = MT.mon_build_health(frames["metrics_daily"], frames["fct_orders"], frames["fct_deliveries"],
                                 frames["fct_inventory_snapshots"], frames["fct_order_items"], as_of)
    staged["mon_build_health"] = stage_table(health, f"{warehouse}/mon_build_health")

    report = Q.model_test_suite(spark, frames)
    report_path = f"{warehouse}/model_test_results"
    written_report = replace_table(report, report_path)
    blocked = downstream_of(Q.failing_models(written_report))
    for name, s in staged.items():
        if name not in blocked:
            s.publish()
    G.register_views({v: frames[v] for v in ("ai_daily_metrics", "ai_customers_summary", "ai_products_summary")
                      if v not in blocked})
    return frames["metrics_daily"]


# --------------------------------------------------------------- backfill

def months_between(start: dt.date, end: dt.date) -> list[str]:
    """Partition keys of the calendar months overlapping ``[start, end]``."""
    out, y, mth = [], start.year, start.month
    while (y, mth) <= (end.year, end.month):
        out.append(f"{y:04d}M{mth:02d}")
        y, mth = (y + 1, 1) if mth == 12 else (y, mth + 1)
    return out


def _dates(start: dt.date | str, end: dt.date | str) -> tuple[dt.date, dt.date]:
    start_d, end_d = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    if start_d > end_d:
        raise ValueError(f"backfill start {start_d} is after end {end_d}")
    return start_d, end_d


def backfill_range(fresh: DataFrame, path: str, date_col: str, start: dt.date | str,
                   end: dt.date | str) -> DataFrame:
    """Replace the rows of ``[start, end]`` (by ``date_col``) in the table at
    ``path``, laid out by the month of ``date_col``, with ``fresh``.

    Rows outside the range stay as stored, stored rows inside it are all
    removed (also on dates ``fresh`` no longer has), and only the months
    overlapping the range are rewritten.  ``start`` later than ``end`` is
    rejected before anything is written.  Returns the table after the run.
    """
    start_d, end_d = _dates(start, end)
    spark = fresh.sparkSession
    layout = month_layout(date_col)
    keys = months_between(start_d, end_d)
    in_range = F.col(date_col).cast("date").between(F.lit(start_d), F.lit(end_d))
    touched = read_partitions(spark, path, keys) if table_exists(spark, path) else spark.createDataFrame([], fresh.schema)
    keep = touched.filter(~in_range)
    return replace_partitions(keep.unionByName(fresh.filter(in_range).select(*touched.columns)), path, layout, keys)


def backfill_fct_orders(spark: SparkSession, root: str, table: str, start: dt.date | str,
                        end: dt.date | str) -> DataFrame:
    """Recompute fct_orders for ``[start, end]`` from the current exports
    and replace exactly that range in the stored table (the date filter
    reaches the order scan).  Returns the whole stored table."""
    start_d, end_d = _dates(start, end)
    m = Models(spark, root)
    orders = m.stg_orders().filter(F.col("order_date").between(F.lit(start_d), F.lit(end_d)))
    fresh = M.fct_orders(I.int_order_totals(orders, lines_of(m.stg_order_items(), orders)), start_d, end_d)
    return backfill_range(fresh, table, "order_date", start_d, end_d)


# ---------------------------------------------------------------- upsert

def lines_of(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines of the given orders, so that totals are not made for all others."""
    return items.join(orders.select("order_id"), "order_id", "left_semi")


def order_rows_by_id(orders: DataFrame) -> DataFrame:
    """One order row per order_id (the greatest row when they differ), as an
    aggregate so a heavily repeated id is reduced map-side."""
    cols = orders.columns
    picked = orders.groupBy("order_id").agg(F.max(F.struct(*[F.col(c) for c in cols if c != "order_id"])).alias("r"))
    return picked.select("order_id", *[F.col(f"r.{c}").alias(c) for c in cols if c != "order_id"])


def upsert_fct_orders(spark: SparkSession, root: str, table: str, batch: DataFrame | None = None) -> DataFrame:
    """Merge a batch of raw order rows into the stored fct_orders, keyed on
    order_id: matched orders are replaced, new ones added, others kept.

    Each batch order gets its totals over all its lines.  Only the months
    holding a batch order, before or after the merge, are rewritten.
    Rerunning the same batch changes nothing.  Returns the stored table.
    """
    m = Models(spark, root)
    raw_batch = m.raw.shop_orders if batch is None else batch
    orders = order_rows_by_id(S.stg_orders(raw_batch))
    fresh = M.fct_orders(I.int_order_totals(orders, lines_of(m.stg_order_items(), orders)))
    layout = TABLE_LAYOUTS["fct_orders"]
    exists = table_exists(spark, table)
    stored = read_table(spark, table) if exists else spark.createDataFrame([], fresh.schema)
    ids = orders.select("order_id")
    replaced = stored.join(ids, "order_id", "left_semi")
    touched = (fresh.select(layout.expr.alias("k")).union(replaced.select(layout.expr.alias("k")))
               .distinct())
    # The touched months: a handful of partition keys, bounded by the calendar.
    keys = [r["k"] for r in touched.collect()]
    in_months = read_partitions(spark, table, keys) if exists else stored
    kept = in_months.join(ids, "order_id", "left_anti")
    return replace_partitions(kept.unionByName(fresh.select(*stored.columns)), table, layout, keys)


# ------------------------------------------------------- inventory append

def append_inventory_movements(spark: SparkSession, table: str, snapshots: DataFrame) -> DataFrame:
    """Extend the stored inventory movements with snapshot dates later than
    the latest stored date, carrying each product and warehouse's last
    stored quantity across the boundary.

    Stored rows are never rewritten; the new rows are added in files of their own.
    Returns the whole stored table after the append.
    """
    staged_snaps = S.stg_inventory_snapshots(snapshots)
    if not table_exists(spark, table):
        return append_table(I.int_inventory_movements(staged_snaps), table)
    stored = read_table(spark, table)
    latest = stored.agg(F.max("snapshot_date")).scalar()
    new = staged_snaps.filter((F.col("snapshot_date") > latest) | latest.isNull())
    keys = ["product_id", "warehouse_id"]
    seed = stored.join(new.select(*keys).distinct(), keys, "left_semi").groupBy(*keys).agg(
        F.max(F.struct("snapshot_date", "qty_on_hand", "qty_reserved", "qty_available")).alias("s"))
    seed_rows = seed.select(*keys, "s.snapshot_date", "s.qty_on_hand", "s.qty_reserved", "s.qty_available")
    combined = (new.select(*staged_snaps.columns).withColumn("_seed", F.lit(False))
                .unionByName(seed_rows.select(*staged_snaps.columns).withColumn("_seed", F.lit(True))))
    moved = I.int_inventory_movements(combined).filter(~F.col("_seed")).drop("_seed")
    return append_table(moved.select(*stored.columns), table)


# ------------------------------------------------------ gated publication

def metric_release_checks(written: DataFrame) -> DataFrame:
    """The three release checks of daily metrics: repeated dates, missing
    dates and rows outside their bounds, one report row each."""
    spark = written.sparkSession

    def count(df: DataFrame):
        return df.agg(F.count(F.lit(1)).cast("double")).scalar()

    checks = F.array(*[
        F.struct(F.lit("metrics_daily").alias("table_name"), F.lit(name).alias("check_name"), value.alias("value"))
        for name, value in (
            ("unique_metric_date", count(Q.check_unique(written, "metric_date"))),
            ("not_null_metric_date", count(Q.check_not_null(written, "metric_date"))),
            ("within_bounds", count(Q.check_metric_bounds(written))),
        )
    ])
    return spark.range(1).select(F.inline(checks)).withColumn(
        "status", F.when(F.col("value") > 0, F.lit(Q.FAIL)).otherwise(F.lit(Q.PASS)))


def publish_if_valid(candidate: DataFrame, table: str, checks=metric_release_checks) -> DataFrame:
    """Write ``candidate`` to a staging location, run ``checks`` on it as
    written, and publish it only if no check fails.  Returns the report; on
    failure the published table stays exactly as it was."""
    staged = stage_table(candidate, table)
    rows = checks(staged.read()).collect()
    if not any(r["status"] == Q.FAIL for r in rows):
        staged.publish()
    return candidate.sparkSession.createDataFrame(rows, Q.REPORT_SCHEMA)


def publish_metrics_if_valid(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Publish daily metrics only if none of their release checks fails."""
    return publish_if_valid(Models(spark, root).metrics_daily(), _dest(spark, table, "metrics_daily"))


def upsert_all_orders(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge every raw order row into the stored fct_orders (an empty table
    unless ``table`` names one)."""
    return upsert_fct_orders(spark, root, _dest(spark, table, "upsert_fct_orders"))
