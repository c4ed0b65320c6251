"""Loading of the system exports delivered as CSV files.

Each export is one CSV file (or a folder of part files) with a header
line, ISO dates and timestamps, and empty fields for NULL.  Files are read
with their declared schema and strict parsing: a malformed value fails the
table, and the run stops there.  Each loaded table replaces its target
whole, so rerunning after a stop or a success gives the same targets.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sokoni.schemas import RAW_EXPORTS, RAW_SCHEMAS
from sokoni.session import new_run_dir
from sokoni.sources.published import read_table, replace_table

# File and report name of each export; the order system calls its orders "orders".
EXPORT_FILE_NAMES: dict[str, str] = {name: ("orders" if name == "shop_orders" else name) for name in RAW_EXPORTS}

# Reading: strict, the header must name the declared columns in order, and
# values keep their blanks exactly (" Nairobi", "kenya ").  An empty field is
# NULL and "" an empty string, which needs a NULL mark that no export holds.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "escape": "\"",
    "enforceSchema": "false",
    "nullValue": "\u0001",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writing the same convention: NULL as an empty field, an empty string as
# "", blanks kept (Spark's CSV writer trims them unless told otherwise).
CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": "\"",
    "nullValue": "",
    "emptyValue": "\"\"",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of CSV files, ended by line feeds, with file, start (of the part of the file that a task reads),
    line (their order in that part) and odd: 1 if the number of quotes is odd, so that a value opens or closes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), (quotes % 2).alias("odd"))


def join_records(lines: DataFrame) -> DataFrame:
    """The records of ``csv_lines`` without their headers: lines joined again where a quoted value holds line breaks.

    Quotes are counted from the start of each file.  An odd count leaves a value open, so the lines from the
    (2n-1)th to the 2n-th odd line are the file's n-th record of several lines.
    """
    part, earlier = Window.partitionBy("file", "start"), Window.partitionBy("file").orderBy("start")
    parts = lines.groupBy("file", "start").agg(F.sum("odd").alias("n")).select(
        "file", "start", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    counted = lines.withColumn("place", F.row_number().over(part.orderBy("line"))).withColumn(
        "seen", F.sum("odd").over(part.orderBy("line"))).join(parts, ["file", "start"]).withColumn("seen", F.col("seen") + F.col("before"))
    counted = counted.filter((F.col("start") > 0) | (F.col("place") > 1))
    joined = (F.col("odd") == 1) | (F.col("seen") % 2 == 1)
    several = counted.filter(joined).groupBy("file", F.ceil(F.col("seen") / 2).alias("n")).agg(
        F.array_sort(F.collect_list(F.struct("start", "line", "value"))).alias("lines"))
    return counted.filter(~joined).select("value").unionByName(several.select(F.array_join("lines.value", "\n").alias("value")))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   multi_line: bool = True) -> DataFrame:
    """Read a headered CSV export: with ``schema`` strictly typed, without it with inferred types.

    Values may hold line breaks.  A first pass over typed exports looks for them, so that large files are read by
    many tasks either way; ``multi_line=False`` leaves it out for files known to have none.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        return reader.options(inferSchema=True, multiLine=multi_line).csv(path)
    reader = reader.schema(schema)
    if not multi_line:
        return reader.csv(path)
    lines = csv_lines(spark, path)
    text, returned = F.regexp_replace("value", "\r\\z", ""), F.col("value").endswith("\r")
    # Lines that Spark's reader of single lines would cut at a carriage return, or skip as blank.
    special = text.contains("\r") | text.rlike(r"^[\x00-\x20]+$")
    # A row for each part of a file.
    parts = lines.groupBy("file", "start").agg(
        F.max((F.col("odd") == 1) | special).alias("special"), F.min(returned).alias("all_returned"), F.max(returned).alias("any_returned"),
        F.when(F.col("start") == 0, F.min_by("value", "line")).alias("header")).collect()
    if not any(p["special"] for p in parts) and len({p[c] for p in parts for c in ("all_returned", "any_returned")}) < 2:
        return reader.csv(path)
    headers = {p["header"] for p in parts if p["header"] is not None}
    names = [name.lower() for name in schema.names]
    if len(headers) != 1 or [name.lower() for name in next(csv.reader(headers), [])] != names:
        return reader.option("multiLine", True).csv(path)  # reports a wrong header; reads rarer forms, a task a file
    # Both passes over the lines must see the same parts.
    folder = new_run_dir(spark, "csv_lines")
    lines.write.parquet(folder)
    records = join_records(spark.read.parquet(folder))
    if headers.pop().endswith("\r"):
        records = records.select(F.regexp_replace("value", "\r\\z", "").alias("value"))
    row = F.from_csv("value", schema.toDDL(), CSV_OPTIONS | {"multiLine": "true", "lineSep": "\n"})
    return records.filter("value != ''").select(row.alias("row")).select("row.*")


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV export in the convention the loader
    reads (one file per task; coalesce first for a single file)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def csv_path(src: str, name: str) -> str:
    return f"{src.rstrip('/')}/{EXPORT_FILE_NAMES.get(name, name)}.csv"


def load_raw_tables(spark: SparkSession, src: str, dest: str,
                    tables: Sequence[str] = RAW_EXPORTS, multi_line: bool = True) -> DataFrame:
    """Load each export from ``src`` into ``dest/<table>``, in order.

    A missing file is skipped; the first table that fails to parse stops
    the run with its error, leaving that target as it was.  Returns one row
    per table attempted: its name, ``loaded`` or ``skipped``, and the rows
    read.
    """
    report: list[tuple[str, str, int | None]] = []
    for name in tables:
        label = EXPORT_FILE_NAMES.get(name, name)
        try:
            df = read_csv_table(spark, csv_path(src, name), RAW_SCHEMAS[name], multi_line)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                report.append((label, "skipped", None))
                continue
            raise
        target = f"{dest.rstrip('/')}/{name}"
        replace_table(df, target)
        count = read_table(spark, target).count()
        report.append((label, "loaded", count))
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)
