"""Profiles of the columns of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sokoni.functions.text import is_blank


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row a column: rows, NULLs, blank texts, distinct values and the range.

    Two aggregates profile all columns.  One counts: each task first drops the repeats it sees, so what is shuffled
    grows with the distinct values.  The other finds the ranges, since with texts among them Spark would have to sort the counted rows.
    """
    counts, ranges, entries = [F.count("*").alias("rows")], [], []
    for i, field in enumerate(df.schema):
        column, nested = F.col(f"`{field.name}`"), isinstance(field.dataType, (T.ArrayType, T.StructType))
        blank = F.count_if(is_blank(column)) if isinstance(field.dataType, T.StringType) else F.lit(None).cast("bigint")
        counts += [F.count_if(column.isNull()).alias(f"null_{i}"), F.count_distinct(column).alias(f"distinct_{i}")]
        ranges.append(F.struct(blank.alias("blank"), *(
            (F.lit(None) if nested else f(column)).cast("string").alias(name) for name, f in (("least", F.min), ("greatest", F.max)))))
        of_range = F.get("ranges", F.lit(i))
        entries.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), F.col("rows").alias("row_count"),
            F.col(f"null_{i}").alias("null_count"), of_range["blank"].alias("blank_count"), F.col(f"distinct_{i}").alias("distinct_count"),
            of_range["least"].alias("least_value"), of_range["greatest"].alias("greatest_value")))
    found = df.agg(*counts).withColumn("ranges", df.agg(F.array(*ranges)).scalar())
    return found.select(F.inline(F.array(*entries)))
