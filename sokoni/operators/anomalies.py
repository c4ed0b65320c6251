"""Daily metrics that break their usual pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LOOK_BACK_DAYS, LEAST_VALUES, STUCK_DAYS = 56, 4, 7


def unusual_metric_days(metrics: DataFrame, spreads: float = 6.0) -> DataFrame:
    """Values of daily metrics that are far from the median of the same weekday in the eight weeks before.

    Far means more than ``spreads`` times the median distance of all values of these weeks from the median of their own weekday.
    An on-time rate of exactly 1 for seven days in a row is reported as stuck.  All work is on one row for each metric and day, or 56 of them.
    """
    names = [c for c in metrics.columns if c != "metric_date"]
    values = metrics.filter(F.col("metric_date").isNotNull()).select("metric_date", F.inline(F.array(*(
        F.struct(F.lit(c).alias("metric_name"), F.col(c).cast("double").alias("value")) for c in names)))).filter(F.col("value").isNotNull())

    # Each value counts for the 56 days after it.
    seen = values.select("metric_name", "value", F.weekday("metric_date").alias("weekday"), F.explode(F.sequence(
        F.date_add("metric_date", 1), F.date_add("metric_date", LOOK_BACK_DAYS))).alias("metric_date"))
    usual = F.median("value").over(Window.partitionBy("metric_name", "metric_date", "weekday"))
    same = F.col("weekday") == F.weekday("metric_date")
    usual_days = seen.withColumn("usual", usual).groupBy("metric_name", "metric_date").agg(
        F.median(F.abs(F.col("value") - F.col("usual"))).alias("spread"), F.max(F.when(same, F.col("usual"))).alias("usual"), F.count_if(same).alias("n"))

    week = Window.partitionBy("metric_name").orderBy(F.unix_date("metric_date")).rangeBetween(1 - STUCK_DAYS, 0)
    stuck = (F.col("metric_name") == "on_time_delivery_rate") & (F.count_if(F.col("value") == 1.0).over(week) == STUCK_DAYS)
    judged = values.withColumn("stuck", stuck).join(usual_days, ["metric_name", "metric_date"], "left").withColumn(
        "expected", F.when(F.col("n") >= LEAST_VALUES, F.col("usual")))
    finding = F.when(F.col("stuck"), "stuck").when(F.abs(F.col("value") - F.col("expected")) > spreads * F.col("spread"), "unusual")
    return judged.select("metric_date", "metric_name", "value", "expected", finding.alias("finding")).filter(F.col("finding").isNotNull())
