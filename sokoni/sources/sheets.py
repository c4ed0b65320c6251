"""Ingestion of the operations workbook's tabs.

The workbook arrives as exported lines: ``(export_id, tab, row_idx,
cells)`` with ``""`` for a blank cell.  Each tab has a header line at a
known 0-based position (the zone master has a title and an empty line
above its header).  Ingestion takes column names from the header, drops
lines above it and blank lines, pads short lines with ``""`` and cuts
long ones, keeping every value as the string it was in the sheet.

Everything is expressed on the arrays themselves, so an export of any
size is processed in parallel; only the distinct header layouts (a few
names) reach the driver to fix the output columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokoni.functions.text import is_blank, sanitize_name

ZONE_TAB = "Zone Master"
ROSTER_TAB = "Driver Roster"
VEHICLE_TAB = "Vehicle Log"

# 0-based line of the header in each tab; tabs not listed have it on line 0.
HEADER_ROWS: dict[str, int] = {ZONE_TAB: 2, ROSTER_TAB: 0, VEHICLE_TAB: 0}
DEFAULT_HEADER_ROW = 0


def header_row_of(tab: str) -> int:
    return HEADER_ROWS.get(tab, DEFAULT_HEADER_ROW)


def distinct_lines(sheet_rows: DataFrame) -> DataFrame:
    """One line per (export, tab, line number); repeated exports of a line
    are copies, so any one of them stands for all."""
    return sheet_rows.dropDuplicates(["export_id", "tab", "row_idx"])


def unique_names(base: Column) -> Column:
    """Make an array of names distinct: a name already used earlier gets
    ``_2``, ``_3`` ... , and a suffixed name that is itself taken keeps
    counting until it is free (``a, a, a_2`` gives ``a, a_2, a_2_2``)."""
    empty = F.array().cast("array<string>")

    def pick(acc: Column, name: Column) -> Column:
        candidates = F.transform(F.sequence(F.lit(2), F.size(acc) + 2),
                                 lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.filter(candidates, lambda c: ~F.array_contains(acc, c))
        return F.when(F.array_contains(acc, name), F.try_element_at(free, F.lit(1))).otherwise(name)

    return F.aggregate(base, empty, lambda acc, name: F.concat(acc, F.array(pick(acc, name))))


def column_names(cells: Column) -> Column:
    """Sanitised, distinct column names for a header line's cells: trimmed,
    lower-cased, characters outside ``[a-z0-9_]`` as ``_``, outer ``_``
    stripped, empty as ``col``."""
    base = F.transform(cells, lambda c: F.coalesce(F.nullif(sanitize_name(c), F.lit("")), F.lit("col")))
    return unique_names(base)


def header_lines(sheet_rows: DataFrame) -> DataFrame:
    """Per export and tab, the header line's cells and column names."""
    header_at = None
    for tab, row in HEADER_ROWS.items():
        cond = F.col("tab") == tab
        header_at = F.when(cond, F.lit(row)) if header_at is None else header_at.when(cond, F.lit(row))
    header_at = header_at.otherwise(F.lit(DEFAULT_HEADER_ROW)) if header_at is not None else F.lit(DEFAULT_HEADER_ROW)
    lines = distinct_lines(sheet_rows)
    return lines.filter(F.col("row_idx") == header_at).select(
        "export_id", "tab", F.col("cells").alias("header_cells"),
        column_names(F.col("cells")).alias("names"),
    )


def sheet_header_names(sheet_rows: DataFrame) -> DataFrame:
    """Every header cell of every exported tab with its sanitised name."""
    h = header_lines(sheet_rows)
    return h.select(
        "export_id", "tab",
        F.posexplode(F.arrays_zip(F.col("header_cells").alias("raw"), F.col("names").alias("name"))).alias("pos", "cell"),
    ).select(
        "export_id", "tab", F.col("pos").cast("bigint").alias("position"),
        F.col("cell.raw").alias("raw_name"), F.col("cell.name").alias("column_name"),
    )


def tab_columns(headers: DataFrame) -> list[str]:
    """Output columns of a tab: the distinct header names over its exports,
    in order of their first position.  Reads only header lines."""
    pairs = headers.select(F.posexplode("names").alias("pos", "name")).groupBy("name").agg(F.min("pos").alias("pos"))
    return [r["name"] for r in pairs.orderBy("pos", "name").collect()]


def ingest_sheet_grid(grid: DataFrame, header_row_index: int, columns: Sequence[str] | None = None,
                      group_cols: Sequence[str] = ("export_id",)) -> DataFrame:
    """Rows of a sheet grid ``(row_idx, cells)`` under its header's names.

    The header is the line at ``header_row_index`` of each group (by default
    each export).  Lines above it and lines whose cells are all blank are
    dropped; a repeated header inside the data is an ordinary row.  Cells
    are matched to header positions by name, missing trailing cells become
    ``""`` and cells beyond the header are dropped.  ``columns`` fixes the
    output columns; by default they are discovered from the headers.
    """
    groups = [c for c in group_cols if c in grid.columns]
    lines = grid.dropDuplicates([*groups, "row_idx"])
    headers = lines.filter(F.col("row_idx") == header_row_index).select(
        *groups, column_names(F.col("cells")).alias("names"))
    if columns is None:
        columns = tab_columns(headers)
    data = lines.filter(
        (F.col("row_idx") > header_row_index)
        & F.coalesce(F.exists("cells", lambda c: ~F.coalesce(is_blank(c), F.lit(True))), F.lit(False))
    )
    if groups:
        j = data.join(headers, groups, "inner")
    else:
        # A single grid has one header line: its names are a scalar subquery.
        j = data.withColumn("names", headers.select("names").scalar()).filter(F.col("names").isNotNull())
    out = [F.col(c) for c in groups] + [F.col("row_idx").cast("bigint").alias("row_idx")]
    for name in columns:
        idx = F.array_position(F.col("names"), F.lit(name)).cast("int")
        out.append(F.when(idx > 0, F.coalesce(F.get(F.col("cells"), idx - 1), F.lit(""))).otherwise(F.lit("")).alias(name))
    return j.select(*out)


def ingest_sheet_tab(sheet_rows: DataFrame, tab: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of one tab across all exports, as strings under header names
    (see ``ingest_sheet_grid``); the header line is the tab's known one."""
    return ingest_sheet_grid(sheet_rows.filter(F.col("tab") == tab).drop("tab"), header_row_of(tab), columns)


def ingest_zone_tab(sheet_rows: DataFrame) -> DataFrame:
    """The zone master tab: header on line 2."""
    return ingest_sheet_tab(sheet_rows, ZONE_TAB)


def ingest_roster_tab(sheet_rows: DataFrame) -> DataFrame:
    """The driver roster tab: header on line 0."""
    return ingest_sheet_tab(sheet_rows, ROSTER_TAB)


def ingest_vehicle_tab(sheet_rows: DataFrame) -> DataFrame:
    """The vehicle log tab: header on line 0."""
    return ingest_sheet_tab(sheet_rows, VEHICLE_TAB)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename a DataFrame's columns by the header rules (trim, lower-case,
    ``_`` for other characters, ``col`` when empty, suffixes for repeats)."""
    spark = df.sparkSession
    names = spark.createDataFrame([(list(df.columns),)], "cells array<string>").select(
        column_names(F.col("cells")).alias("n")).first()["n"]
    return df.toDF(*names)
