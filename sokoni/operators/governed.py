"""Personal-data-free views for the data assistant and the reads it may
make of them.

Only three views are exposed: daily metrics, customer counts per segment
and channel, and product averages per category.  None carries a name,
email, phone, city or id.  ``governed_read`` refuses any other name and
never returns more than 100 rows; storage permissions must still back it,
since it controls what this library reads, not what a user can reach.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokoni.operators.metrics import METRICS_DAILY_COLUMNS
from sokoni.operators.reports import DateLike, as_date

# The only views the assistant may read, and the most rows one read returns.
ALLOWED_VIEWS = ("ai_daily_metrics", "ai_customers_summary", "ai_products_summary")
MAX_ROWS = 100


def ai_daily_metrics(metrics: DataFrame) -> DataFrame:
    """Metric date and the fourteen metrics, nothing else."""
    return metrics.select(*METRICS_DAILY_COLUMNS)


def ai_customers_summary(dim_customers: DataFrame) -> DataFrame:
    """Customer count per segment and acquisition channel."""
    return dim_customers.groupBy("segment", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("customer_count"))


def ai_products_summary(dim_products: DataFrame) -> DataFrame:
    """Per category: product count and mean price, cost and margin."""
    return dim_products.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg("unit_price").alias("avg_price"),
        F.avg("unit_cost").alias("avg_cost"),
        F.avg(F.col("unit_price") - F.col("unit_cost")).alias("avg_margin"),
    )


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames to SQL by name without storing them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def governed_read(views: Mapping[str, DataFrame], name: str, columns: Sequence[str] | None = None,
                  order_by: Sequence[str | Column] | None = None, limit: int = MAX_ROWS) -> DataFrame:
    """Rows of one allowed view, optionally projected and ordered, capped at
    ``limit`` rows (at most 100).  Any other view name is refused."""
    if name not in ALLOWED_VIEWS:
        raise PermissionError(f"view {name!r} is not one of the governed views {', '.join(ALLOWED_VIEWS)}")
    if name not in views:
        raise KeyError(f"view {name!r} was not provided")
    df = views[name]
    if columns:
        df = df.select(*columns)
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(max(0, min(int(limit), MAX_ROWS)))


def period_on_time_rate(daily: DataFrame, as_of: DateLike = None, days: int = 7) -> DataFrame:
    """On-time rate over ``[as_of - days, as_of]``: total on time over total
    delivered (not a mean of daily rates)."""
    end = as_date(as_of)
    rows = daily.filter(F.col("metric_date").between(F.date_sub(end, days), end))
    return rows.agg(
        F.try_divide(F.sum("deliveries_on_time").cast("double"),
                     F.sum("deliveries_delivered").cast("double")).alias("on_time_rate"))


def top_categories_by_margin(summary: DataFrame, k: int | None = None) -> DataFrame:
    """Categories by mean margin, highest first; the first ``k`` if given."""
    out = summary.select("category", "avg_margin").orderBy(
        F.col("avg_margin").desc_nulls_last(), F.col("category").asc())
    return out.limit(k) if k is not None else out


def customers_per_segment(summary: DataFrame) -> DataFrame:
    """Customers per segment from the customer summary, largest first."""
    return summary.groupBy("segment").agg(F.sum("customer_count").cast("bigint").alias("customers")).orderBy(
        F.col("customers").desc(), F.col("segment").asc())
