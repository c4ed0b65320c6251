"""Name -> job of ``(spark, raw_root)`` for every model, report and job
of the library."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sokoni.plans import jobs, models, refresh

Job = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Job] = {
    "duplicate_keys_report": models.duplicate_keys_report,
    "missing_keys_report": models.missing_keys_report,
    "orphan_keys_report": models.orphan_keys_report,
    "accepted_values_report": models.accepted_values_report,
    "check_order_totals": models.check_order_totals,
    "check_delivery_timing": models.check_delivery_timing,
    "check_payment_limit": models.check_payment_limit,
    "check_inventory_non_negative": models.check_inventory_non_negative,
    "check_supplier_receipts": models.check_supplier_receipts,
    "check_metric_bounds": models.check_metric_bounds,
    "dim_customers": jobs.publish_dim_customers,
    "dim_products": jobs.publish_dim_products,
    "dim_suppliers": jobs.publish_dim_suppliers,
    "dim_warehouses": models.dim_warehouses,
    "orders_by_day": models.orders_by_day,
    "deliveries_by_day": models.deliveries_by_day,
    "stockouts_by_day": models.stockouts_by_day,
    "metrics_daily": jobs.publish_metrics_daily,
    "mon_build_health": jobs.publish_mon_build_health,
    "int_order_totals": models.int_order_totals,
    "int_delivery_times": models.int_delivery_times,
    "int_inventory_movements": models.int_inventory_movements,
    "int_supplier_lead_times": models.int_supplier_lead_times,
    "fct_orders": jobs.publish_fct_orders,
    "fct_order_items": jobs.publish_fct_order_items,
    "fct_deliveries": jobs.publish_fct_deliveries,
    "fct_inventory_snapshots": jobs.publish_fct_inventory_snapshots,
    "fct_supplier_orders": jobs.publish_fct_supplier_orders,
    "ai_products_summary": jobs.expose_ai_products_summary,
    "governed_read": models.governed_read,
    "period_on_time_rate": models.period_on_time_rate,
    "top_categories_by_margin": models.top_categories_by_margin,
    "customers_per_segment": models.customers_per_segment,
    "audit_assistant_queries": models.audit_assistant_queries,
    "top_costly_jobs": models.top_costly_jobs,
    "cost_by_team": models.cost_by_team,
    "masked_customers": models.masked_customers,
    "sheet_header_names": models.sheet_header_names,
    "stg_ops_zone_master": models.stg_ops_zone_master,
    "stg_ops_driver_roster": models.stg_ops_driver_roster,
    "stg_ops_vehicle_log": models.stg_ops_vehicle_log,
    "unmatched_roster_zones": models.unmatched_roster_zones,
    "dim_delivery_zones": models.dim_delivery_zones,
    "dim_drivers": models.dim_drivers,
    "dim_vehicles": models.dim_vehicles,
    "daily_metrics_window": models.daily_metrics_window,
    "customer_segments": models.customer_segments,
    "customer_channels": models.customer_channels,
    "signups_by_month": models.signups_by_month,
    "operations_kpis": models.operations_kpis,
    "commercial_kpis": models.commercial_kpis,
    "finance_kpis": models.finance_kpis,
    "customer_kpis": models.customer_kpis,
    "ai_daily_metrics": jobs.expose_ai_daily_metrics,
    "ai_customers_summary": jobs.expose_ai_customers_summary,
    "stg_orders": models.stg_orders,
    "stg_order_items": models.stg_order_items,
    "stg_payments": models.stg_payments,
    "stg_deliveries": models.stg_deliveries,
    "stg_inventory_snapshots": models.stg_inventory_snapshots,
    "stg_customers": models.stg_customers,
    "stg_products": models.stg_products,
    "stg_suppliers": models.stg_suppliers,
    "stg_supplier_orders": models.stg_supplier_orders,
    "source_contract_check": models.source_contract_check,
    "ingest_zone_tab": jobs.ingest_zone_tab,
    "ingest_roster_tab": jobs.ingest_roster_tab,
    "ingest_vehicle_tab": jobs.ingest_vehicle_tab,
    "daily_build": jobs.daily_build,
    "raw_quality_scan": models.raw_quality_scan,
    "model_test_suite": jobs.model_test_suite,
    "refresh_changed_days": refresh.refresh_changed_days,
    "upsert_fct_orders": jobs.upsert_all_orders,
    "publish_metrics_if_valid": jobs.publish_metrics_if_valid,
    "supplier_performance": models.supplier_performance,
    "zone_delivery_performance": models.zone_delivery_performance,
    "inventory_days_of_cover": models.inventory_days_of_cover,
    "product_margin_by_month": models.product_margin_by_month,
    "customer_cohort_retention": models.customer_cohort_retention,
    "payment_reconciliation": models.payment_reconciliation,
    "driver_delivery_performance": models.driver_delivery_performance,
    "fct_order_fulfilment": models.fct_order_fulfilment,
    "quarantine_raw_exports": jobs.quarantine_raw_exports,
    "products_bought_together": models.products_bought_together,
    "order_lines_beyond_stock": models.order_lines_beyond_stock,
    "stockout_lost_sales": models.stockout_lost_sales,
    "forecast_product_demand": models.forecast_product_demand,
    "late_delivery_risk": models.late_delivery_risk,
    "roster_delivery_gaps": models.roster_delivery_gaps,
    "driver_status_history": models.driver_status_history,
    "cost_by_query_pattern": models.cost_by_query_pattern,
    "unusual_metric_days": models.unusual_metric_days,
    "profile_raw_tables": models.profile_raw_tables,
}
