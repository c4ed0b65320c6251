"""Cleaning of the ops workbook tabs and the dimensions built on them.

Sheet cells are typed by hand: ids with blanks and lower case, counties
as codes, dates in many shapes, phones with and without country codes,
costs such as ``28K`` or ``Ksh. 15,000``.  Each model turns one ingested
tab into typed, canonical values with column expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokoni.functions.codes import (
    canonical_county,
    canonical_status,
    classify_keywords,
    latest_non_null,
    normalize_code,
    normalize_phone,
    parse_amount,
    surrogate_key,
    tristate_flag,
)
from sokoni.functions.dates import parse_mixed_date
from sokoni.functions.text import blank_to_null, title_case, trim_ws
from sokoni.schemas import MONEY_SUM

# Allowed values checked on the cleaned tabs.
ACCEPTED_COUNTIES = ("Nairobi", "Kiambu")
ACCEPTED_ROSTER_STATUSES = ("active", "on_leave", "sick", "unknown")
ACCEPTED_VEHICLE_TYPES = (
    "Toyota Hiace", "Isuzu NPR", "Mitsubishi Canter", "Nissan NV200", "Toyota Probox", "Suzuki Carry", "Unknown",
)


def drop_junk_keys(df: DataFrame, key: str, header_like: str | None = None) -> DataFrame:
    """Drop rows whose key is NULL or blank, and repeated header lines whose
    upper-cased key matches the SQL ``LIKE`` pattern ``header_like``."""
    k = F.col(key)
    keep = k.isNotNull() & (k != "")
    if header_like is not None:
        keep = keep & ~F.upper(k).like(header_like)
    return df.filter(keep)


def dedupe_most_complete(df: DataFrame, keys: list[str], score_cols: list[str]) -> DataFrame:
    """Keep one row per key: the one with most non-NULL ``score_cols``, then
    the smallest values of ``score_cols`` in order (NULL first), so the
    choice never depends on input order.

    The pick is the minimum of a struct (fewest missing, then the columns),
    an aggregate that reduces each key map-side however many rows it has.
    """
    missing = sum((F.col(c).isNull().cast("int") for c in score_cols), F.lit(0))
    others = [c for c in df.columns if c not in keys and c not in score_cols]
    best = df.groupBy(*keys).agg(F.min(F.struct(missing.alias("_missing"), *[F.col(c) for c in score_cols + others]))
                                 .alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in score_cols + others]).select(*df.columns)


def stg_ops_zone_master(raw_zones: DataFrame) -> DataFrame:
    """One row per zone id: title-cased name, canonical county, trimmed hub
    and a three-valued active flag."""
    cleaned = raw_zones.select(
        trim_ws("zone_id").alias("zone_id"),
        title_case(trim_ws("zone_name")).alias("zone_name"),
        canonical_county("county").alias("county"),
        trim_ws("dispatch_hub").alias("dispatch_hub"),
        tristate_flag("active").alias("is_active"),
    )
    kept = drop_junk_keys(cleaned, "zone_id", "ZONE_ID%")
    return dedupe_most_complete(kept, ["zone_id"], ["zone_name", "county", "dispatch_hub", "is_active"])


def flag_unmatched(df: DataFrame, lookup: DataFrame, col: str, lookup_col: str, out: str) -> DataFrame:
    """Add ``out``: true when ``col`` matches no ``lookup_col`` value, ignoring
    case.  The lookup is reduced to its distinct upper-cased values first, so
    repeated names can never multiply rows."""
    names = lookup.select(F.upper(F.col(lookup_col)).alias("_match")).distinct().withColumn("_hit", F.lit(True))
    j = df.join(names, F.upper(F.col(col)) == F.col("_match"), "left")
    return j.withColumn(out, F.col("_hit").isNull()).drop("_match", "_hit")


def stg_ops_driver_roster(raw_roster: DataFrame, zones: DataFrame) -> DataFrame:
    """Roster lines with a non-blank driver: parsed date, lower-cased name,
    phone in +254 form, upper-cased zone, canonical status and a flag for
    zones that match no zone name of the zone master."""
    cleaned = raw_roster.select(
        "export_id", "row_idx",
        parse_mixed_date("date").alias("roster_date"),
        F.lower(trim_ws("driver_name")).alias("driver_name_raw"),
        normalize_phone("phone").alias("phone_e164"),
        F.upper(trim_ws("zone")).alias("zone_raw"),
        canonical_status("status").alias("status"),
    ).filter(F.col("driver_name_raw").isNotNull() & (F.col("driver_name_raw") != ""))
    return flag_unmatched(cleaned, zones, "zone_raw", "zone_name", "zone_unknown_flag")


def stg_ops_vehicle_log(raw_vehicles: DataFrame) -> DataFrame:
    """Vehicle log lines: normalised plate, type from the description,
    parsed service date and cost; repeated header lines dropped."""
    cleaned = raw_vehicles.select(
        "export_id", "row_idx",
        normalize_code("vehicle_reg").alias("vehicle_reg"),
        classify_keywords("description").alias("vehicle_type"),
        trim_ws("description").alias("description_raw"),
        parse_mixed_date("last_service", allow_two_digit_year=True).alias("last_service_date"),
        parse_amount("cost").alias("cost_kes"),
        blank_to_null("remarks").alias("remarks"),
    )
    return drop_junk_keys(cleaned, "vehicle_reg", "VEHICLE%")


def unmatched_roster_zones(roster: DataFrame) -> DataFrame:
    """Roster zone values matching no zone name, with how many roster rows
    carry each, for the ops team to fix."""
    return roster.filter(F.col("zone_unknown_flag")).groupBy("zone_raw").agg(
        F.count(F.lit(1)).alias("roster_rows"))


def dim_delivery_zones(zones: DataFrame) -> DataFrame:
    """Delivery zone dimension: the cleaned zone master."""
    return zones.select("zone_id", "zone_name", "county", "dispatch_hub", "is_active")


def dim_drivers(roster: DataFrame) -> DataFrame:
    """One row per normalised driver name: MD5 id, latest phone, assignment
    counts and first and last roster dates, in a single aggregate."""
    agg = roster.groupBy("driver_name_raw").agg(
        latest_non_null("phone_e164", "roster_date").alias("phone_e164"),
        F.count(F.lit(1)).alias("roster_assignments"),
        F.count_if(F.col("status") == "active").alias("active_assignments"),
        F.min("roster_date").alias("first_assignment"),
        F.max("roster_date").alias("last_assignment"),
    )
    return agg.select(
        surrogate_key("driver_name_raw").alias("driver_id"),
        F.col("driver_name_raw").alias("driver_name"),
        "phone_e164", "roster_assignments", "active_assignments", "first_assignment", "last_assignment",
    )


def dim_vehicles(vehicle_log: DataFrame) -> DataFrame:
    """One row per plate: type (greatest by code point, so ``Unknown`` wins),
    service count, first and last service, last known cost and total cost."""
    return vehicle_log.groupBy("vehicle_reg").agg(
        F.max("vehicle_type").alias("vehicle_type"),
        F.count(F.lit(1)).alias("service_count"),
        F.min("last_service_date").alias("first_service_date"),
        F.max("last_service_date").alias("last_service_date"),
        latest_non_null("cost_kes", "last_service_date").alias("last_service_cost_kes"),
        F.sum("cost_kes").cast(MONEY_SUM).alias("total_cost_kes"),
    )
