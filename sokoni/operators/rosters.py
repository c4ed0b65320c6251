"""The driver roster over time and against actual deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sokoni.functions.codes import surrogate_key
from sokoni.functions.text import trim_ws


def name_key(name: str) -> Column:
    """A person's name in small letters with single spaces, for matching."""
    return F.lower(F.regexp_replace(trim_ws(name), r"(?U)\s+", " "))


def roster_delivery_gaps(roster: DataFrame, register: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days on which a driver delivered without being rostered active, or the other way round.

    The register gives a roster name its driver ids; a name with several ids rosters each of them.  Names without an id
    and ids without a name are left out, and so are days before the first or after the last dispatch.
    """
    names = register.select("driver_id", name_key("driver_name").alias("name")).filter("name != ''").distinct()
    span = deliveries.agg(F.min("dispatch_at").alias("first"), F.max("dispatch_at").alias("last"))
    in_span = F.col("work_date").between(F.to_date(span.select("first").scalar()), F.to_date(span.select("last").scalar()))
    rostered = roster.filter(F.col("status") == "active").select(name_key("driver_name_raw").alias("name"), F.col("roster_date").alias("work_date")).filter(
        in_span).join(names, "name").select("driver_id", "work_date", F.lit(True).alias("rostered")).distinct()
    delivered = deliveries.filter(F.col("dispatch_at").isNotNull()).groupBy("driver_id", F.to_date("dispatch_at").alias("work_date")).agg(
        F.count("*").alias("attempts")).join(names, "driver_id", "left_semi")
    return delivered.join(rostered, ["driver_id", "work_date"], "full").filter(F.col("attempts").isNull() | F.col("rostered").isNull()).select(
        "driver_id", "work_date", F.when(F.col("rostered"), "no_deliveries").otherwise("not_rostered").alias("finding"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("delivery_attempts"))


def driver_status_history(roster: DataFrame) -> DataFrame:
    """Each driver's status as periods of dates without overlap or gap.

    The last export's last line decides a date.  A period lasts until the day before the status changes; the last one is open.
    """
    days = roster.filter(F.col("roster_date").isNotNull()).groupBy(F.col("driver_name_raw").alias("driver_name"), "roster_date").agg(
        F.max_by("status", F.struct("export_id", "row_idx")).alias("status"))
    driver = Window.partitionBy("driver_name")
    order = driver.orderBy("roster_date")
    number = F.row_number().over(order)
    starts = days.select("*", number.alias("number"), F.count("*").over(driver).alias("days"), (
        (number == 1) | ~F.lag("status").over(order).eqNullSafe(F.col("status"))).alias("starts")).filter("starts")
    return starts.select(
        surrogate_key("driver_name").alias("driver_id"), "driver_name", "status", F.col("roster_date").alias("valid_from"),
        F.date_sub(F.lead("roster_date").over(order), 1).alias("valid_to"),
        (F.coalesce(F.lead("number").over(order), F.col("days") + 1) - F.col("number")).cast("bigint").alias("rostered_days"))
