"""Data-quality checks and reports.

Assertions return the violating rows: no rows means the check passes.
Reports return one row per check or per violating value.  Checks that
read the same table are fused into one aggregate, and foreign-key checks
aggregate the child column before joining, so a hot key (one customer on
a third of all orders, say) is collapsed map-side and never lands whole
in one join task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sokoni.operators.metrics import METRICS_DAILY_COLUMNS
from sokoni.operators.ops_sheets import ACCEPTED_COUNTIES, ACCEPTED_ROSTER_STATUSES, ACCEPTED_VEHICLE_TYPES

PASS, WARN, FAIL = "pass", "warn", "fail"
REPORT_SCHEMA = "table_name string, check_name string, value double, status string"
# Rows whose values one task counts at most, unless a value repeats; their hash map takes a few hundred MB.
ROWS_COUNTED_TOGETHER = 2_000_000


# ---------------------------------------------------------------- primitives

def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with counts.

    Counting within the tasks that read a large table would hold nearly all of its values in memory, since few repeat.
    Its values are spread over tasks in proportion to its rows first.
    """
    values, pieces = df.select(col).filter(F.col(col).isNotNull()), 1 + df.count() // ROWS_COUNTED_TOGETHER
    if pieces > 1:
        values = values.repartition(pieces, col)
    return (values.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child values with no equal parent value, with the
    number of child rows carrying each."""
    values = child.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value")).agg(
        F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(field).alias("key_value")).filter(F.col("key_value").isNotNull()).distinct()
    return values.join(parents, "key_value", "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``col`` outside ``values``, with row counts."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows")))


# ----------------------------------------------------------- key reports

# (model, key column) of the staged tables whose id must be unique.
UNIQUE_KEYS: tuple[tuple[str, str], ...] = (
    ("stg_suppliers", "supplier_id"), ("stg_products", "product_id"), ("stg_customers", "customer_id"),
    ("stg_orders", "order_id"), ("stg_order_items", "order_item_id"), ("stg_payments", "payment_id"),
    ("stg_deliveries", "delivery_id"), ("stg_supplier_orders", "supplier_order_id"),
)

# (model, column) of foreign keys that must always be filled.
REQUIRED_FOREIGN_KEYS: tuple[tuple[str, str], ...] = (
    ("stg_products", "supplier_id"), ("stg_orders", "customer_id"), ("stg_order_items", "order_id"),
    ("stg_order_items", "product_id"), ("stg_payments", "order_id"), ("stg_deliveries", "order_id"),
    ("stg_inventory_snapshots", "product_id"), ("stg_supplier_orders", "supplier_id"),
    ("stg_supplier_orders", "product_id"),
)

# (child model, column, parent model, parent column) of declared relationships.
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("stg_products", "supplier_id", "stg_suppliers", "supplier_id"),
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_payments", "order_id", "stg_orders", "order_id"),
    ("stg_deliveries", "order_id", "stg_orders", "order_id"),
    ("stg_inventory_snapshots", "product_id", "stg_products", "product_id"),
    ("stg_supplier_orders", "supplier_id", "stg_suppliers", "supplier_id"),
    ("stg_supplier_orders", "product_id", "stg_products", "product_id"),
)

ACCEPTED_VALUES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_ops_zone_master", "county", ACCEPTED_COUNTIES),
    ("stg_ops_driver_roster", "status", ACCEPTED_ROSTER_STATUSES),
    ("stg_ops_vehicle_log", "vehicle_type", ACCEPTED_VEHICLE_TYPES),
)


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_keys_report(models: Mapping[str, DataFrame],
                          keys: Sequence[tuple[str, str]] = UNIQUE_KEYS) -> DataFrame:
    """Key values occurring more than once in their model."""
    return _union_all([
        check_unique(models[m], c).select(
            F.lit(m).alias("table_name"), F.lit(c).alias("key_column"),
            F.col(c).cast("string").alias("key_value"), "occurrences")
        for m, c in keys
    ])


def missing_keys_report(models: Mapping[str, DataFrame],
                        columns: Sequence[tuple[str, str]] = UNIQUE_KEYS + REQUIRED_FOREIGN_KEYS) -> DataFrame:
    """NULL count of every id and required foreign-key column, one row each.

    The NULL counts of one model are computed in a single pass over it.
    """
    by_model: dict[str, list[str]] = {}
    for m, c in columns:
        by_model.setdefault(m, []).append(c)
    order = {mc: i for i, mc in enumerate(columns)}
    parts = []
    for m, cols in by_model.items():
        counts = models[m].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"),
                                     F.lit(order[(m, c)]).alias("ord")) for c in cols])
        parts.append(counts.select(F.lit(m).alias("table_name"), F.inline(entries)))
    out = _union_all(parts)
    return out.orderBy("ord").select(
        "table_name", "column_name", "null_rows",
        F.when(F.col("null_rows") > 0, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"))


def orphan_keys_report(models: Mapping[str, DataFrame],
                       relationships: Sequence[tuple[str, str, str, str]] = RELATIONSHIPS) -> DataFrame:
    """Foreign-key values without a parent row, per declared relationship."""
    return _union_all([
        check_relationship(models[c], cc, models[p], pc).select(
            F.lit(c).alias("child_table"), F.lit(cc).alias("child_column"), F.lit(p).alias("parent_table"),
            F.col("key_value").cast("string").alias("key_value"), "child_rows")
        for c, cc, p, pc in relationships
    ])


def accepted_values_report(models: Mapping[str, DataFrame],
                           checks: Sequence[tuple[str, str, Sequence[str]]] = ACCEPTED_VALUES) -> DataFrame:
    """Values outside their allowed lists in the cleaned sheet tabs."""
    return _union_all([
        check_accepted_values(models[m], c, vals).select(
            F.lit(m).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows")
        for m, c, vals in checks
    ])


# ------------------------------------------------------- business rules

def check_order_totals(fct_orders: DataFrame, fct_items: DataFrame, tol: float = 0.01) -> DataFrame:
    """Orders whose stored item subtotal differs from the sum of their line
    totals in the line fact by more than ``tol``; orders without lines are
    skipped.  Lines are summed per order before the join."""
    sums = fct_items.groupBy("order_id").agg(F.sum("line_total").cast("decimal(38,2)").alias("summed_line_total"))
    j = fct_orders.select("order_id", "items_subtotal").join(sums, "order_id", "inner")
    return j.filter(F.abs(F.col("items_subtotal") - F.col("summed_line_total")) > F.lit(tol).cast("decimal(38,2)"))


def check_delivery_timing(fct_deliveries: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Deliveries dispatched before their order was placed, or delivered
    before they were dispatched."""
    o = fct_orders.select("order_id", "order_timestamp")
    j = fct_deliveries.select("delivery_id", "order_id", "dispatch_at", "delivered_at").join(o, "order_id", "inner")
    bad = F.coalesce(F.col("dispatch_at") < F.col("order_timestamp"), F.lit(False)) | F.coalesce(
        F.col("delivered_at") < F.col("dispatch_at"), F.lit(False))
    return j.filter(bad).select("delivery_id", "order_id", "order_timestamp", "dispatch_at", "delivered_at")


def check_payment_limit(payments: DataFrame, orders: DataFrame, tol: float = 0.01) -> DataFrame:
    """Single paid payments above their order's net revenue by more than
    ``tol``; payments are judged one by one, never summed."""
    p = payments.filter(F.col("status") == "paid").select("payment_id", "order_id", F.col("amount").alias("paid_amount"))
    o = orders.select("order_id", F.col("net_revenue").alias("order_net_revenue"))
    j = p.join(o, "order_id", "inner")
    return j.filter(F.col("paid_amount") > F.col("order_net_revenue") + F.lit(tol).cast("decimal(18,2)")).select(
        "payment_id", "order_id", "paid_amount", "order_net_revenue")


def check_inventory_non_negative(fct_inventory: DataFrame) -> DataFrame:
    """Snapshots with a negative on-hand, reserved or available quantity."""
    neg = (F.coalesce(F.col("qty_on_hand") < 0, F.lit(False)) | F.coalesce(F.col("qty_reserved") < 0, F.lit(False))
           | F.coalesce(F.col("qty_available") < 0, F.lit(False)))
    return fct_inventory.filter(neg)


def check_supplier_receipts(fct_supplier_orders: DataFrame) -> DataFrame:
    """Supplier orders where more units were received than ordered."""
    return fct_supplier_orders.filter(F.coalesce(F.col("received_qty") > F.col("ordered_qty"), F.lit(False)))


def metric_bound_violation() -> Column:
    """True for a daily metric row outside its valid ranges."""
    def lt0(c: str) -> Column:
        return F.coalesce(F.col(c) < 0, F.lit(False))

    rate = F.col("on_time_delivery_rate")
    return (
        lt0("gmv") | lt0("net_revenue") | lt0("total_orders") | lt0("total_items") | lt0("average_order_value")
        | F.coalesce((rate < 0) | (rate > 1), F.lit(False)) | lt0("avg_delivery_minutes") | lt0("stockout_products")
        | F.coalesce((F.col("deliveries_delivered") > 0) & (F.col("deliveries_on_time") > F.col("deliveries_delivered")),
                     F.lit(False))
    )


def check_metric_bounds(metrics: DataFrame) -> DataFrame:
    """Daily metric rows with negative money, counts or minutes, a rate
    outside zero to one, or more on time than delivered."""
    return metrics.filter(metric_bound_violation()).select(*METRICS_DAILY_COLUMNS)


# ------------------------------------------------------------ measured checks

@dataclass(frozen=True)
class MeasuredCheck:
    """A measured check: an aggregate of one table compared with thresholds.

    ``measure`` is ``row_count``, ``duplicate_count`` (distinct non-NULL
    values of ``column`` occurring more than once), ``missing_count``
    (NULLs in ``column``) or ``min`` (minimum of ``column``; a NULL minimum
    passes).  The check fails when the value is above ``fail_above``,
    below ``fail_below`` or, for ``fail_when_zero``, zero; otherwise it warns
    outside ``[warn_below, warn_above]``; otherwise it passes.
    """

    table: str
    name: str
    measure: str
    column: str | None = None
    fail_above: float | None = None
    fail_below: float | None = None
    fail_when_zero: bool = False
    warn_below: float | None = None
    warn_above: float | None = None


def check_row_count(name: str = "row_count_positive", table: str = "", warn_below: float | None = None,
                    warn_above: float | None = None) -> MeasuredCheck:
    """Rows in the table: fails when empty; optionally warns outside a range."""
    return MeasuredCheck(table, name, "row_count", fail_when_zero=warn_below is None and warn_above is None,
                         warn_below=warn_below, warn_above=warn_above)


def check_duplicate_count(col: str, name: str | None = None, table: str = "") -> MeasuredCheck:
    """Number of repeated non-NULL values of ``col``; must be 0."""
    return MeasuredCheck(table, name or f"duplicate_{col}", "duplicate_count", col, fail_above=0)


def check_missing_count(col: str, name: str | None = None, table: str = "") -> MeasuredCheck:
    """Number of NULLs in ``col``; must be 0."""
    return MeasuredCheck(table, name or f"missing_{col}", "missing_count", col, fail_above=0)


def check_min(col: str, bound: float = 0, name: str | None = None, table: str = "") -> MeasuredCheck:
    """Minimum of ``col``; must be at least ``bound`` (a NULL minimum passes)."""
    return MeasuredCheck(table, name or f"min_{col}", "min", col, fail_below=bound)


def _measure(c: MeasuredCheck) -> Column:
    if c.measure == "row_count":
        return F.count(F.lit(1)).cast("double")
    if c.measure == "missing_count":
        return F.count_if(F.col(c.column).isNull()).cast("double")
    if c.measure == "min":
        return F.min(F.col(c.column)).cast("double")
    raise ValueError(c.measure)


def _status(c: MeasuredCheck, v: Column) -> Column:
    fail = F.lit(False)
    if c.fail_when_zero:
        fail = fail | (v == 0)
    if c.fail_above is not None:
        fail = fail | (v > c.fail_above)
    if c.fail_below is not None:
        fail = fail | (v < c.fail_below)
    warn = F.lit(False)
    if c.warn_below is not None:
        warn = warn | (v < c.warn_below)
    if c.warn_above is not None:
        warn = warn | (v > c.warn_above)
    return (F.when(F.coalesce(fail, F.lit(False)), F.lit(FAIL))
            .when(F.coalesce(warn, F.lit(False)), F.lit(WARN)).otherwise(F.lit(PASS)))


def run_checks(tables: Mapping[str, DataFrame], suite: Sequence[MeasuredCheck]) -> DataFrame:
    """One report row per check: ``table_name, check_name, value, status``.

    All row counts, NULL counts and minimums of one table are measured in a
    single aggregate over it; each duplicate count is one grouped count.
    """
    spark = next(iter(tables.values())).sparkSession
    fused: dict[str, DataFrame] = {}
    for t in dict.fromkeys(c.table for c in suite):
        plain = [c for c in suite if c.table == t and c.measure != "duplicate_count"]
        if plain:
            fused[t] = tables[t].agg(*[_measure(c).alias(f"m{i}") for i, c in enumerate(plain)])
    entries = []
    for c in suite:
        if c.measure == "duplicate_count":
            value = check_unique(tables[c.table], c.column).agg(F.count(F.lit(1)).cast("double")).scalar()
        else:
            plain = [x for x in suite if x.table == c.table and x.measure != "duplicate_count"]
            value = fused[c.table].select(f"m{plain.index(c)}").scalar()
        entries.append(F.struct(F.lit(c.table).alias("table_name"), F.lit(c.name).alias("check_name"),
                                value.alias("value"), _status(c, value).alias("status")))
    return spark.range(1).select(F.inline(F.array(*entries)))


# The ten release checks on raw orders and inventory snapshots.
RAW_SUITE: tuple[MeasuredCheck, ...] = (
    check_row_count(table="orders"),
    check_duplicate_count("order_id", "duplicate_order_id", "orders"),
    check_missing_count("order_id", "missing_order_id", "orders"),
    check_min("net_revenue", 0, "min_net_revenue", "orders"),
    check_min("gross_amount", 0, "min_gross_amount", "orders"),
    check_min("discount_amount", 0, "min_discount_amount", "orders"),
    check_row_count("row_count_range", "orders", warn_below=100, warn_above=10_000),
    check_row_count(table="inventory_snapshots"),
    check_missing_count("product_id", "missing_product_id", "inventory_snapshots"),
    check_min("qty_on_hand", 0, "min_qty_on_hand", "inventory_snapshots"),
)


def raw_quality_scan(orders: DataFrame, inventory: DataFrame, suite: Sequence[MeasuredCheck] = RAW_SUITE) -> DataFrame:
    """The ten release checks on raw orders and inventory snapshots, each
    reported with its measured value and pass, warn or fail."""
    return run_checks({"orders": orders, "inventory_snapshots": inventory}, suite)


def failed_checks(report: DataFrame) -> DataFrame:
    """Report rows whose status is ``fail``."""
    return report.filter(F.col("status") == FAIL)


class ChecksFailed(RuntimeError):
    """Raised by jobs that must stop when a check fails."""


def raise_on_failure(report: DataFrame, what: str = "checks") -> DataFrame:
    """Raise ``ChecksFailed`` when any report row failed; else return it."""
    bad = failed_checks(report).collect()  # a report has one row per declared check
    if bad:
        raise ChecksFailed(f"{what} failed: " + "; ".join(str(r.asDict()) for r in bad))
    return report


# ------------------------------------------------------------- model suite

@dataclass(frozen=True)
class ModelTest:
    """A declared test of one model column, or a business rule."""

    kind: str            # unique, not_null, relationships, accepted_values, rule
    model: str
    column: str | None = None
    parent: str | None = None
    parent_column: str | None = None
    values: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        if self.kind == "rule":
            return self.model
        tail = f"_{self.parent}" if self.parent else ""
        return f"{self.kind}_{self.model}_{self.column}{tail}"


# The business rules and the models that each one reads.
RULES: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "check_order_totals": (check_order_totals, ("fct_orders", "fct_order_items")),
    "check_delivery_timing": (check_delivery_timing, ("fct_deliveries", "fct_orders")),
    "check_payment_limit": (check_payment_limit, ("stg_payments", "stg_orders")),
    "check_inventory_non_negative": (check_inventory_non_negative, ("fct_inventory_snapshots",)),
    "check_supplier_receipts": (check_supplier_receipts, ("fct_supplier_orders",)),
    "check_metric_bounds": (check_metric_bounds, ("metrics_daily",)),
}


def _tests() -> tuple[ModelTest, ...]:
    u, n = "unique", "not_null"
    out: list[ModelTest] = []

    def both(model: str, col: str) -> None:
        out.extend([ModelTest(u, model, col), ModelTest(n, model, col)])

    def rel(model: str, col: str, parent: str, pcol: str) -> None:
        out.extend([ModelTest(n, model, col), ModelTest("relationships", model, col, parent, pcol)])

    for model, col in UNIQUE_KEYS:
        both(model, col)
    for child, col, parent, pcol in RELATIONSHIPS:
        rel(child, col, parent, pcol)
    both("stg_ops_zone_master", "zone_id")
    out.append(ModelTest(n, "stg_ops_zone_master", "county"))
    out.append(ModelTest(n, "stg_ops_driver_roster", "driver_name_raw"))
    out.append(ModelTest(n, "stg_ops_vehicle_log", "vehicle_reg"))
    out.append(ModelTest(n, "stg_ops_vehicle_log", "vehicle_type"))
    for model, col, vals in ACCEPTED_VALUES:
        out.append(ModelTest("accepted_values", model, col, values=tuple(vals)))
    both("int_order_totals", "order_id")
    both("int_delivery_times", "delivery_id")
    for col in ("product_id", "warehouse_id", "snapshot_date"):
        out.append(ModelTest(n, "int_inventory_movements", col))
    both("int_supplier_lead_times", "supplier_order_id")
    for model, col in (("dim_customers", "customer_id"), ("dim_products", "product_id"),
                       ("dim_suppliers", "supplier_id"), ("dim_delivery_zones", "zone_id"),
                       ("dim_drivers", "driver_id"), ("dim_warehouses", "warehouse_id"),
                       ("dim_dates", "date_day"), ("fct_orders", "order_id"),
                       ("fct_order_items", "order_item_id"), ("fct_deliveries", "delivery_id"),
                       ("fct_supplier_orders", "supplier_order_id"), ("metrics_daily", "metric_date"),
                       ("ai_daily_metrics", "metric_date")):
        both(model, col)
    out.append(ModelTest(n, "dim_drivers", "driver_name"))
    rel("fct_orders", "customer_id", "dim_customers", "customer_id")
    rel("fct_order_items", "order_id", "fct_orders", "order_id")
    rel("fct_order_items", "product_id", "dim_products", "product_id")
    rel("fct_deliveries", "order_id", "fct_orders", "order_id")
    rel("fct_inventory_snapshots", "product_id", "dim_products", "product_id")
    rel("fct_supplier_orders", "supplier_id", "dim_suppliers", "supplier_id")
    out.append(ModelTest(n, "ai_customers_summary", "segment"))
    out.append(ModelTest(n, "ai_products_summary", "category"))
    for rule in RULES:
        out.append(ModelTest("rule", rule))
    return tuple(out)


MODEL_TESTS: tuple[ModelTest, ...] = _tests()

def rule_violations(rule: str, models: Mapping[str, DataFrame]) -> DataFrame:
    check, inputs = RULES[rule]
    return check(*[models[name] for name in inputs])


def _violations(test: ModelTest, models: Mapping[str, DataFrame]) -> DataFrame:
    """One-row DataFrame with the violation count of one test."""
    if test.kind == "unique":
        found = check_unique(models[test.model], test.column)
    elif test.kind == "relationships":
        found = check_relationship(models[test.model], test.column, models[test.parent], test.parent_column)
        return found.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("violations"))
    elif test.kind == "accepted_values":
        found = check_accepted_values(models[test.model], test.column, test.values)
    elif test.kind == "rule":
        found = rule_violations(test.model, models)
    else:
        raise ValueError(test.kind)
    return found.agg(F.count(F.lit(1)).alias("violations"))


def tests_of(models: Mapping[str, DataFrame], tests: Sequence[ModelTest] = MODEL_TESTS) -> list[ModelTest]:
    """The declared tests whose models (and parents) are available."""
    def has(t: ModelTest) -> bool:
        need = RULES[t.model][1] if t.kind == "rule" else (t.model,) + ((t.parent,) if t.parent else ())
        return all(m in models for m in need)
    return [t for t in tests if has(t)]


SUITE_SCHEMA = T.StructType([
    T.StructField("test_name", T.StringType()),
    T.StructField("test_type", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("status", T.StringType()),
])


def model_test_suite(spark: SparkSession, models: Mapping[str, DataFrame],
                     tests: Sequence[ModelTest] | None = None, parallelism: int = 16) -> DataFrame:
    """Run the declared tests over built models: one row per test with its
    violation count and status.

    One aggregate per model counts the NULLs of all its tested columns; each
    other test is a small aggregate job of its own.  Up to ``parallelism``
    jobs are submitted at once so the cluster runs them side by side.
    Only the counts, one number per test, come back.
    """
    tests = tests_of(models) if tests is None else list(tests)
    filled: dict[str, list[ModelTest]] = {}
    for t in tests:
        if t.kind == "not_null":
            filled.setdefault(t.model, []).append(t)

    def run(job: list[ModelTest]) -> list[tuple[ModelTest, int]]:
        if job[0].kind == "not_null":
            return list(zip(job, models[job[0].model].agg(*[F.count_if(F.col(t.column).isNull()) for t in job]).first()))
        return [(job[0], int(_violations(job[0], models).first()["violations"] or 0))]

    jobs = [*filled.values(), *([t] for t in tests if t.kind != "not_null")]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = {t: n for found in pool.map(run, jobs) for t, n in found}
    rows = [(t.name, t.kind, t.model, t.column, counts[t], FAIL if counts[t] > 0 else PASS) for t in tests]
    return spark.createDataFrame(rows, SUITE_SCHEMA)


def failing_models(report: DataFrame) -> list[str]:
    """Models with at least one failed test (a small, bounded list); a failed business rule counts against all models it reads."""
    failed = [r["model"] for r in report.filter(F.col("status") == FAIL).select("model").distinct().collect()]
    return sorted({m for name in failed for m in (RULES[name][1] if name in RULES else (name,))})


# ------------------------------------------------------ source contracts

# The event-time column whose latest value shows how fresh each export is.
EVENT_COLUMNS: dict[str, str] = {
    "shop_orders": "order_timestamp", "payments": "paid_at", "deliveries": "dispatch_at",
    "supplier_orders": "ordered_at", "inventory_snapshots": "snapshot_date",
}


# How old the latest event may be.
MAX_AGE_HOURS: dict[str, float] = {name: 6.0 if name == "inventory_snapshots" else 24.0 for name in EVENT_COLUMNS}


def source_contract_row(name: str, df: DataFrame, declared: T.StructType, as_of: Column,
                        max_age_hours: float | None = None) -> DataFrame:
    """One contract row for a raw table: missing and mistyped columns (from
    its schema), NULL keys and the latest event time (one aggregate).

    ``max_age_hours`` is by default the source's own limit.  A stock count by date
    holds until the end of its day, so its age counts from there.
    """
    max_age_hours = MAX_AGE_HOURS.get(name, 24.0) if max_age_hours is None else max_age_hours
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = sorted(f.name for f in declared.fields if f.name not in present)
    wrong = sorted(f.name for f in declared.fields if f.name in present and present[f.name] != f.dataType)
    key = declared.fields[0].name
    event = EVENT_COLUMNS.get(name)
    null_keys = F.count_if(F.col(key).isNull()) if key in present else F.count(F.lit(1))
    latest = F.max(F.col(event)).cast("timestamp") if event in present else F.lit(None).cast("timestamp")
    agg = df.agg(null_keys.cast("bigint").alias("null_key_rows"), latest.alias("latest_at"))
    since = as_of - F.make_interval(hours=F.lit(int(max_age_hours)),
                                    secs=F.lit(float(max_age_hours - int(max_age_hours)) * 3600.0))
    by_day = event in present and isinstance(present[event], T.DateType)
    fresh = F.col("latest_at") + F.make_interval(hours=F.lit(24 if by_day else 0)) >= since
    broken = (F.lit(bool(missing or wrong)) | (F.col("null_key_rows") > 0) | ~F.coalesce(fresh, F.lit(True)))
    return agg.select(
        F.lit(name).alias("table_name"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.array(*[F.lit(c) for c in wrong]).cast("array<string>").alias("wrong_type_columns"),
        "null_key_rows", "latest_at", fresh.alias("fresh"),
        F.when(broken, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
    )
