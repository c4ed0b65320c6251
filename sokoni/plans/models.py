"""Every model of the pipeline, built lazily from one raw-data folder.

``Models(spark, root)`` wires the operators together the way the daily
build does: staging over the raw exports, intermediate models over
staging, facts and dimensions over those, and metrics over the facts.
Each model is defined once per instance and reused by the models built on
it, so Catalyst sees a single plan per output with shared scans.

The module-level functions take ``(spark, root)`` and return one model;
they are the entry points for running a single model against a folder of
raw exports.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokoni.functions.masking import mask_value
from sokoni.operators.anomalies import unusual_metric_days as unusual_days
from sokoni.operators.baskets import products_bought_together as bought_together
from sokoni.operators import forecasts as FC
from sokoni.operators import governed as G
from sokoni.operators import intermediate as I
from sokoni.operators import joblog as J
from sokoni.operators import quality as Q
from sokoni.operators import reports as R
from sokoni.operators import marts as M
from sokoni.operators import metrics as MT
from sokoni.operators import ops_sheets as O
from sokoni.operators import order_reports as OR
from sokoni.operators import performance as P
from sokoni.operators.profile import profile_table
from sokoni.operators import rosters as RO
from sokoni.operators import staging as S
from sokoni.operators import stock as ST
from sokoni.sources import sheets as SH
from sokoni.schemas import RAW_EXPORTS, RAW_SCHEMAS
from sokoni.session import configure
from sokoni.sources.raw import RAW_TABLE_NAMES, RawTables


def _once(build: Callable[["Models"], DataFrame]) -> Callable[["Models"], DataFrame]:
    name = build.__name__

    @wraps(build)
    def wrapper(self: "Models") -> DataFrame:
        if name not in self._built:
            self._built[name] = build(self)
        return self._built[name]

    return wrapper


class Models:
    """Lazily built models over the raw exports in ``root``.

    Dates and times are taken in UTC, so the session is switched to UTC and
    adaptive execution when models are built.
    """

    def __init__(self, spark: SparkSession, root: str, raw: RawTables | None = None):
        configure(spark)
        self.spark = spark
        self.root = root
        self.raw = raw or RawTables(spark, root)
        self._built: dict[str, DataFrame] = {}

    # staging
    @_once
    def stg_orders(self) -> DataFrame:
        return S.stg_orders(self.raw.shop_orders)

    @_once
    def stg_order_items(self) -> DataFrame:
        return S.stg_order_items(self.raw.order_items)

    @_once
    def stg_payments(self) -> DataFrame:
        return S.stg_payments(self.raw.payments)

    @_once
    def stg_deliveries(self) -> DataFrame:
        return S.stg_deliveries(self.raw.deliveries)

    @_once
    def stg_inventory_snapshots(self) -> DataFrame:
        return S.stg_inventory_snapshots(self.raw.inventory_snapshots)

    @_once
    def stg_customers(self) -> DataFrame:
        return S.stg_customers(self.raw.customers)

    @_once
    def stg_products(self) -> DataFrame:
        return S.stg_products(self.raw.products)

    @_once
    def stg_suppliers(self) -> DataFrame:
        return S.stg_suppliers(self.raw.suppliers)

    @_once
    def stg_supplier_orders(self) -> DataFrame:
        return S.stg_supplier_orders(self.raw.supplier_orders)

    # intermediate
    @_once
    def int_order_totals(self) -> DataFrame:
        return I.int_order_totals(self.stg_orders(), self.stg_order_items())

    @_once
    def int_delivery_times(self) -> DataFrame:
        return I.int_delivery_times(self.stg_deliveries())

    @_once
    def int_inventory_movements(self) -> DataFrame:
        return I.int_inventory_movements(self.stg_inventory_snapshots())

    @_once
    def int_supplier_lead_times(self) -> DataFrame:
        return I.int_supplier_lead_times(self.stg_supplier_orders())

    # facts
    @_once
    def fct_orders(self) -> DataFrame:
        return M.fct_orders(self.int_order_totals())

    @_once
    def fct_order_items(self) -> DataFrame:
        return M.fct_order_items(self.stg_order_items(), self.stg_orders())

    @_once
    def fct_deliveries(self) -> DataFrame:
        return M.fct_deliveries(self.int_delivery_times())

    @_once
    def fct_inventory_snapshots(self) -> DataFrame:
        return M.fct_inventory_snapshots(self.int_inventory_movements())

    @_once
    def fct_supplier_orders(self) -> DataFrame:
        return M.fct_supplier_orders(self.int_supplier_lead_times())

    # dimensions
    @_once
    def dim_customers(self) -> DataFrame:
        return M.dim_customers(self.stg_customers())

    @_once
    def dim_products(self) -> DataFrame:
        return M.dim_products(self.stg_products(), self.stg_suppliers())

    @_once
    def dim_suppliers(self) -> DataFrame:
        return M.dim_suppliers(self.stg_suppliers())

    @_once
    def dim_warehouses(self) -> DataFrame:
        return M.dim_warehouses(self.stg_orders())

    @_once
    def dim_dates(self) -> DataFrame:
        return M.dim_dates(self.spark)

    # ops workbook
    @_once
    def sheet_header_names(self) -> DataFrame:
        return SH.sheet_header_names(self.raw.sheet_rows)

    @_once
    def ingest_zone_tab(self) -> DataFrame:
        return SH.ingest_zone_tab(self.raw.sheet_rows)

    @_once
    def ingest_roster_tab(self) -> DataFrame:
        return SH.ingest_roster_tab(self.raw.sheet_rows)

    @_once
    def ingest_vehicle_tab(self) -> DataFrame:
        return SH.ingest_vehicle_tab(self.raw.sheet_rows)

    @_once
    def stg_ops_zone_master(self) -> DataFrame:
        return O.stg_ops_zone_master(self.ingest_zone_tab())

    @_once
    def stg_ops_driver_roster(self) -> DataFrame:
        return O.stg_ops_driver_roster(self.ingest_roster_tab(), self.stg_ops_zone_master())

    @_once
    def stg_ops_vehicle_log(self) -> DataFrame:
        return O.stg_ops_vehicle_log(self.ingest_vehicle_tab())

    @_once
    def unmatched_roster_zones(self) -> DataFrame:
        return O.unmatched_roster_zones(self.stg_ops_driver_roster())

    @_once
    def dim_delivery_zones(self) -> DataFrame:
        return O.dim_delivery_zones(self.stg_ops_zone_master())

    @_once
    def dim_drivers(self) -> DataFrame:
        return O.dim_drivers(self.stg_ops_driver_roster())

    @_once
    def dim_vehicles(self) -> DataFrame:
        return O.dim_vehicles(self.stg_ops_vehicle_log())

    # performance reports
    @_once
    def supplier_performance(self) -> DataFrame:
        return P.supplier_performance(self.fct_supplier_orders(), self.dim_suppliers())

    @_once
    def inventory_days_of_cover(self) -> DataFrame:
        return P.inventory_days_of_cover(self.fct_inventory_snapshots(), self.stg_order_items(), self.stg_orders(),
                                         self.dim_products(), self.dim_suppliers())

    @_once
    def product_margin_by_month(self) -> DataFrame:
        return P.product_margin_by_month(self.fct_order_items(), self.dim_products())

    @_once
    def customer_cohort_retention(self) -> DataFrame:
        return P.customer_cohort_retention(self.dim_customers(), self.fct_orders())

    @_once
    def zone_delivery_performance(self) -> DataFrame:
        return P.zone_delivery_performance(self.fct_deliveries(), self.dim_delivery_zones())

    @_once
    def payment_reconciliation(self) -> DataFrame:
        return OR.payment_reconciliation(self.stg_orders(), self.stg_payments())

    @_once
    def driver_delivery_performance(self) -> DataFrame:
        return OR.driver_delivery_performance(self.int_delivery_times(), self.raw.driver_register)

    @_once
    def fct_order_fulfilment(self) -> DataFrame:
        return OR.fct_order_fulfilment(self.stg_orders(), self.stg_payments(), self.stg_deliveries())

    # baskets, stock and demand
    @_once
    def products_bought_together(self) -> DataFrame:
        return bought_together(self.raw.shop_orders, self.raw.order_items)

    @_once
    def order_lines_beyond_stock(self) -> DataFrame:
        return ST.order_lines_beyond_stock(self.raw.shop_orders, self.raw.order_items, self.raw.inventory_snapshots)

    @_once
    def stockout_lost_sales(self) -> DataFrame:
        return ST.stockout_lost_sales(self.raw.shop_orders, self.raw.order_items, self.raw.inventory_snapshots, self.raw.products)

    def forecast_product_demand(self, cutoff: Column | None = None, horizon: int = 14) -> DataFrame:
        if cutoff is None:
            cutoff = F.date_sub(self.latest_order_date(), horizon)
        return FC.forecast_product_demand(self.raw.products, self.raw.shop_orders, self.raw.order_items, cutoff, horizon)

    def late_delivery_risk(self, cutoff: Column | None = None) -> DataFrame:
        if cutoff is None:
            cutoff = F.date_sub(F.to_date(self.raw.deliveries.agg(F.max("dispatch_at")).scalar()), 28)
        return FC.late_delivery_risk(self.int_delivery_times(), cutoff)

    # rosters
    @_once
    def roster_delivery_gaps(self) -> DataFrame:
        return RO.roster_delivery_gaps(self.stg_ops_driver_roster(), self.raw.driver_register, self.raw.deliveries)

    @_once
    def driver_status_history(self) -> DataFrame:
        return RO.driver_status_history(self.stg_ops_driver_roster())

    # metrics
    @_once
    def orders_by_day(self) -> DataFrame:
        return MT.orders_by_day(self.fct_orders())

    @_once
    def deliveries_by_day(self) -> DataFrame:
        return MT.deliveries_by_day(self.fct_deliveries())

    @_once
    def stockouts_by_day(self) -> DataFrame:
        return MT.stockouts_by_day(self.fct_inventory_snapshots())

    @_once
    def metrics_daily(self) -> DataFrame:
        return MT.metrics_daily(self.fct_orders(), self.fct_deliveries(), self.fct_inventory_snapshots())

    def mon_build_health(self, as_of: dt.datetime | str | None = None) -> DataFrame:
        return MT.mon_build_health(
            self.metrics_daily(), self.fct_orders(), self.fct_deliveries(),
            self.fct_inventory_snapshots(), self.fct_order_items(), as_of)

    # reference dates taken from the data
    def latest_order_date(self) -> Column:
        """The latest order date in the exports, as a scalar subquery."""
        return self.stg_orders().agg(F.max("order_date")).scalar()

    def latest_order_time(self) -> Column:
        """The latest order timestamp in the exports, as a scalar subquery."""
        return self.stg_orders().agg(F.max("order_timestamp")).scalar()

    def latest_job_time(self) -> Column:
        """The latest job creation time in the job log, as a scalar subquery."""
        return self.raw.warehouse_jobs.agg(F.max("creation_time")).scalar()

    def metrics_since(self, as_of: R.DateLike, days: int) -> DataFrame:
        """Daily metrics from ``days`` days before ``as_of`` onward, built from
        the orders, deliveries and snapshots of those days only."""
        start = F.date_sub(R.as_date(as_of), days)
        orders = self.stg_orders().filter(F.col("order_date") >= start)
        lines = self.stg_order_items().join(orders.select("order_id"), "order_id", "left_semi")
        deliveries = self.stg_deliveries().filter(F.col("delivered_at") >= start.cast("timestamp"))
        return MT.metrics_daily(
            M.fct_orders(I.int_order_totals(orders, lines)), M.fct_deliveries(I.int_delivery_times(deliveries)),
            self.fct_inventory_snapshots().filter(F.col("snapshot_date") >= start))

    # reports and KPIs
    def daily_metrics_window(self, as_of: R.DateLike = None, days: int = 90) -> DataFrame:
        return R.daily_metrics_window(self.metrics_since(as_of, days), as_of, days)

    @_once
    def customer_segments(self) -> DataFrame:
        return R.customer_segments(self.dim_customers())

    @_once
    def customer_channels(self) -> DataFrame:
        return R.customer_channels(self.dim_customers())

    def signups_by_month(self, as_of: R.DateLike = None, months: int = 24) -> DataFrame:
        return R.signups_by_month(self.dim_customers(), as_of, months)

    def operations_kpis(self, as_of: R.DateLike = None, days: int = 90) -> DataFrame:
        return R.operations_kpis(self.daily_metrics_window(as_of, days))

    def commercial_kpis(self, as_of: R.DateLike = None, days: int = 90) -> DataFrame:
        return R.commercial_kpis(self.daily_metrics_window(as_of, days))

    def finance_kpis(self, as_of: R.DateLike = None, days: int = 90) -> DataFrame:
        return R.finance_kpis(self.daily_metrics_window(as_of, days))

    def customer_kpis(self, as_of: R.DateLike = None) -> DataFrame:
        return R.customer_kpis(self.dim_customers(), as_of)

    # governed views
    @_once
    def ai_daily_metrics(self) -> DataFrame:
        return G.ai_daily_metrics(self.metrics_daily())

    @_once
    def ai_customers_summary(self) -> DataFrame:
        return G.ai_customers_summary(self.dim_customers())

    @_once
    def ai_products_summary(self) -> DataFrame:
        return G.ai_products_summary(self.dim_products())

    def governed_views(self) -> dict[str, DataFrame]:
        views = {"ai_daily_metrics": self.ai_daily_metrics(), "ai_customers_summary": self.ai_customers_summary(),
                 "ai_products_summary": self.ai_products_summary()}
        G.register_views(views)
        return views

    def period_on_time_rate(self, as_of: R.DateLike = None, days: int = 7) -> DataFrame:
        return G.period_on_time_rate(G.ai_daily_metrics(self.metrics_since(as_of, days)), as_of, days)

    def top_categories_by_margin(self, k: int | None = None) -> DataFrame:
        return G.top_categories_by_margin(self.ai_products_summary(), k)

    @_once
    def customers_per_segment(self) -> DataFrame:
        return G.customers_per_segment(self.ai_customers_summary())

    @_once
    def masked_customers(self) -> DataFrame:
        key = self.spark.conf.get("sokoni.mask.secret", None) or uuid.uuid4().hex
        d = self.dim_customers()
        masked = {c: mask_value(c, key).alias(c) for c in ("first_name", "last_name", "email", "phone")}
        return d.select(*[masked.get(c, F.col(c)) for c in d.columns])

    # logs
    @_once
    def cost_by_query_pattern(self) -> DataFrame:
        return J.cost_by_query_pattern(self.raw.warehouse_jobs)

    @_once
    def audit_assistant_queries(self) -> DataFrame:
        return J.audit_query_log(self.raw.assistant_queries)

    def top_costly_jobs(self, as_of: dt.datetime | str | Column | None = None, days: int = 7,
                        k: int = 20) -> DataFrame:
        return J.top_costly_jobs(self.raw.warehouse_jobs, as_of, days, k)

    @_once
    def cost_by_team(self) -> DataFrame:
        return J.cost_by_team(self.raw.warehouse_jobs)

    # quality
    @_once
    def unusual_metric_days(self) -> DataFrame:
        return unusual_days(self.metrics_daily())

    @_once
    def profile_raw_tables(self) -> DataFrame:
        return reduce(DataFrame.unionByName, (profile_table(self.raw.table(name), name) for name in RAW_TABLE_NAMES))

    def model_frames(self, names: list[str] | tuple[str, ...]) -> dict[str, DataFrame]:
        return {n: getattr(self, n)() for n in names}

    def staged_frames(self) -> dict[str, DataFrame]:
        return self.model_frames(tuple(S.STAGING_MODELS))

    @_once
    def duplicate_keys_report(self) -> DataFrame:
        return Q.duplicate_keys_report(self.staged_frames())

    @_once
    def missing_keys_report(self) -> DataFrame:
        return Q.missing_keys_report(self.staged_frames())

    @_once
    def orphan_keys_report(self) -> DataFrame:
        return Q.orphan_keys_report(self.staged_frames())

    @_once
    def accepted_values_report(self) -> DataFrame:
        return Q.accepted_values_report(self.model_frames(
            ("stg_ops_zone_master", "stg_ops_driver_roster", "stg_ops_vehicle_log")))

    @_once
    def check_order_totals(self) -> DataFrame:
        return Q.check_order_totals(self.fct_orders(), self.fct_order_items())

    @_once
    def check_delivery_timing(self) -> DataFrame:
        return Q.check_delivery_timing(self.fct_deliveries(), self.fct_orders())

    @_once
    def check_payment_limit(self) -> DataFrame:
        return Q.check_payment_limit(self.stg_payments(), self.stg_orders())

    @_once
    def check_inventory_non_negative(self) -> DataFrame:
        return Q.check_inventory_non_negative(self.fct_inventory_snapshots())

    @_once
    def check_supplier_receipts(self) -> DataFrame:
        return Q.check_supplier_receipts(self.fct_supplier_orders())

    @_once
    def check_metric_bounds(self) -> DataFrame:
        return Q.check_metric_bounds(self.metrics_daily())

    @_once
    def raw_quality_scan(self) -> DataFrame:
        return Q.raw_quality_scan(self.raw.shop_orders, self.raw.inventory_snapshots)

    def all_model_frames(self) -> dict[str, DataFrame]:
        names = list(S.STAGING_MODELS) + [
            "stg_ops_zone_master", "stg_ops_driver_roster", "stg_ops_vehicle_log",
            "int_order_totals", "int_delivery_times", "int_inventory_movements", "int_supplier_lead_times",
            "fct_orders", "fct_order_items", "fct_deliveries", "fct_inventory_snapshots", "fct_supplier_orders",
            "dim_customers", "dim_products", "dim_suppliers", "dim_warehouses", "dim_delivery_zones",
            "dim_drivers", "dim_vehicles", "dim_dates", "metrics_daily",
            "ai_daily_metrics", "ai_customers_summary", "ai_products_summary",
        ]
        return self.model_frames(names)

    def source_contract_check(self, as_of: dt.datetime | str | Column | None = None,
                              *, max_age_hours: float | None = None) -> DataFrame:
        as_of_ts = MT.as_timestamp(as_of)
        rows = [Q.source_contract_row(name, self.raw.table(name), RAW_SCHEMAS[name], as_of_ts, max_age_hours)
                for name in RAW_EXPORTS]
        out = rows[0]
        for r in rows[1:]:
            out = out.unionByName(r)
        return out


def _model(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, root: str) -> DataFrame:
        return getattr(Models(spark, root), name)()

    run.__name__ = name
    run.__qualname__ = name
    run.__doc__ = f"The ``{name}`` model built from the raw exports in ``root``."
    return run


stg_orders = _model("stg_orders")
stg_order_items = _model("stg_order_items")
stg_payments = _model("stg_payments")
stg_deliveries = _model("stg_deliveries")
stg_inventory_snapshots = _model("stg_inventory_snapshots")
stg_customers = _model("stg_customers")
stg_products = _model("stg_products")
stg_suppliers = _model("stg_suppliers")
stg_supplier_orders = _model("stg_supplier_orders")
int_order_totals = _model("int_order_totals")
int_delivery_times = _model("int_delivery_times")
int_inventory_movements = _model("int_inventory_movements")
int_supplier_lead_times = _model("int_supplier_lead_times")
dim_customers = _model("dim_customers")
dim_warehouses = _model("dim_warehouses")
orders_by_day = _model("orders_by_day")
deliveries_by_day = _model("deliveries_by_day")
stockouts_by_day = _model("stockouts_by_day")
fct_orders = _model("fct_orders")
fct_order_items = _model("fct_order_items")
fct_deliveries = _model("fct_deliveries")
fct_inventory_snapshots = _model("fct_inventory_snapshots")
fct_supplier_orders = _model("fct_supplier_orders")
dim_products = _model("dim_products")
dim_suppliers = _model("dim_suppliers")
metrics_daily = _model("metrics_daily")
sheet_header_names = _model("sheet_header_names")
stg_ops_zone_master = _model("stg_ops_zone_master")
stg_ops_driver_roster = _model("stg_ops_driver_roster")
stg_ops_vehicle_log = _model("stg_ops_vehicle_log")
unmatched_roster_zones = _model("unmatched_roster_zones")
dim_delivery_zones = _model("dim_delivery_zones")
dim_drivers = _model("dim_drivers")
dim_vehicles = _model("dim_vehicles")
ingest_zone_tab_rows = _model("ingest_zone_tab")
ingest_roster_tab_rows = _model("ingest_roster_tab")
ingest_vehicle_tab_rows = _model("ingest_vehicle_tab")
supplier_performance = _model("supplier_performance")
zone_delivery_performance = _model("zone_delivery_performance")
inventory_days_of_cover = _model("inventory_days_of_cover")
product_margin_by_month = _model("product_margin_by_month")
customer_cohort_retention = _model("customer_cohort_retention")
payment_reconciliation = _model("payment_reconciliation")
driver_delivery_performance = _model("driver_delivery_performance")
fct_order_fulfilment = _model("fct_order_fulfilment")
products_bought_together = _model("products_bought_together")
order_lines_beyond_stock = _model("order_lines_beyond_stock")
stockout_lost_sales = _model("stockout_lost_sales")
forecast_product_demand = _model("forecast_product_demand")
late_delivery_risk = _model("late_delivery_risk")
roster_delivery_gaps = _model("roster_delivery_gaps")
driver_status_history = _model("driver_status_history")
cost_by_query_pattern = _model("cost_by_query_pattern")
unusual_metric_days = _model("unusual_metric_days")
profile_raw_tables = _model("profile_raw_tables")
customer_segments = _model("customer_segments")
customer_channels = _model("customer_channels")
ai_daily_metrics = _model("ai_daily_metrics")
ai_customers_summary = _model("ai_customers_summary")
ai_products_summary = _model("ai_products_summary")
customers_per_segment = _model("customers_per_segment")
masked_customers = _model("masked_customers")
audit_assistant_queries = _model("audit_assistant_queries")
cost_by_team = _model("cost_by_team")
duplicate_keys_report = _model("duplicate_keys_report")
missing_keys_report = _model("missing_keys_report")
orphan_keys_report = _model("orphan_keys_report")
accepted_values_report = _model("accepted_values_report")
check_order_totals = _model("check_order_totals")
check_delivery_timing = _model("check_delivery_timing")
check_payment_limit = _model("check_payment_limit")
check_inventory_non_negative = _model("check_inventory_non_negative")
check_supplier_receipts = _model("check_supplier_receipts")
check_metric_bounds = _model("check_metric_bounds")
raw_quality_scan = _model("raw_quality_scan")


# Jobs with a reference date.  Registered runs take the date from the data
# (the latest order, or the latest job), so a window always covers the
# most recent activity whatever the scale of the exports.

def daily_metrics_window(spark: SparkSession, root: str) -> DataFrame:
    """Daily metrics of the 90 days up to the latest order date."""
    m = Models(spark, root)
    return m.daily_metrics_window(m.latest_order_date(), 90)


def signups_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly signups over the 24 months up to the latest order date."""
    m = Models(spark, root)
    return m.signups_by_month(m.latest_order_date(), 24)


def operations_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Operations KPIs over the 90 days up to the latest order date."""
    m = Models(spark, root)
    return m.operations_kpis(m.latest_order_date(), 90)


def commercial_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Commercial KPIs over the 90 days up to the latest order date."""
    m = Models(spark, root)
    return m.commercial_kpis(m.latest_order_date(), 90)


def finance_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Finance KPIs over the 90 days up to the latest order date."""
    m = Models(spark, root)
    return m.finance_kpis(m.latest_order_date(), 90)


def customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Customer KPIs with signups counted up to the latest order date."""
    m = Models(spark, root)
    return m.customer_kpis(m.latest_order_date())


def period_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate of the 7 days up to the latest order date."""
    m = Models(spark, root)
    return m.period_on_time_rate(m.latest_order_date(), 7)


def top_categories_by_margin(spark: SparkSession, root: str) -> DataFrame:
    """Every category ranked by mean margin."""
    return Models(spark, root).top_categories_by_margin()


def governed_read(spark: SparkSession, root: str) -> DataFrame:
    """The 100 latest days of the governed daily metrics view."""
    views = Models(spark, root).governed_views()
    return G.governed_read(views, "ai_daily_metrics",
                           order_by=[F.col("metric_date").desc_nulls_last()], limit=100)


def top_costly_jobs(spark: SparkSession, root: str) -> DataFrame:
    """The 20 costliest query jobs of the 7 days up to the latest job."""
    m = Models(spark, root)
    return m.top_costly_jobs(m.latest_job_time(), 7, 20)


def mon_build_health(spark: SparkSession, root: str) -> DataFrame:
    """Build-health row checked now."""
    return Models(spark, root).mon_build_health()


def source_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Source contracts, with freshness judged from the latest order."""
    m = Models(spark, root)
    return m.source_contract_check(m.latest_order_time())
