"""Published tables: Parquet folders partitioned by calendar month or day, or kept in one partition.

Spark's own writer replaces partitions.  It computes all new files first and swaps them in when the job
commits, so a job that fails or is stopped before leaves the table as it was, and a rerun completes it.  Results that replace
stored rows are first written to a folder of their own in the session's shared folder, since they may have been
computed from the same table.

A DataFrame that was read before a partition is replaced can't be read afterwards; read the table again.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoni.session import new_run_dir

PARTITION = "table_part"
# Months look like 2026M03, which Spark doesn't take for a date when it reads the folder names.
MONTH_FORMAT = "yyyy'M'MM"
DAY_FORMAT = "yyyy'M'MM'D'dd"
NO_MONTH, WHOLE = "none", "all"
# About a third smaller than Spark's default on ids and money.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Layout:
    """Partitions by the calendar month, or the day, of one of the table's date or timestamp columns.

    ``derived`` holds columns that follow from the others in their row: they are computed where the row is written, not shuffled.
    """

    date_col: str
    date_format: str = MONTH_FORMAT
    derived: Mapping[str, Column] = field(default_factory=dict, compare=False)

    @property
    def expr(self) -> Column:
        return F.coalesce(F.date_format(F.col(self.date_col), self.date_format), F.lit(NO_MONTH))

    def holds(self, key: str) -> bool:
        """Whether a partition's key is one of this layout."""
        return key == NO_MONTH or len(key) == len(self.date_format.replace("'", ""))


def month_layout(date_col: str) -> Layout:
    return Layout(date_col)


def day_layout(date_col: str, derived: Mapping[str, Column] | None = None) -> Layout:
    return Layout(date_col, DAY_FORMAT, derived or {})


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a published table."""
    return spark.read.parquet(path).drop(PARTITION)


def read_partitions(spark: SparkSession, path: str, keys: Iterable[str]) -> DataFrame:
    """The rows of the given months; no other folder is read."""
    return spark.read.parquet(path).filter(F.col(PARTITION).isin(*keys)).drop(PARTITION)


def _keys(rows: DataFrame, key: Column) -> set[str]:
    """The partitions that hold rows: a few per year of data."""
    return {r["key"] for r in rows.select(key.alias("key")).distinct().collect()}


def _write(df: DataFrame, path: str, layout: Layout | None, mode: str = "overwrite") -> None:
    laid = df.withColumn(PARTITION, layout.expr if layout else F.lit(WHOLE))
    if layout:
        # Each month's rows meet in few tasks, and adaptive execution splits large months, so the files follow the month's size.
        columns = laid.columns
        laid = laid.drop(*layout.derived).hint("rebalance", PARTITION)
        for name, value in layout.derived.items():
            laid = laid.withColumn(name, value)
        laid = laid.select(*columns)
    laid.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).partitionBy(PARTITION).parquet(path)


def _clear(df: DataFrame, path: str, keys: Iterable[str]) -> None:
    """Leave the partitions without rows; the writer swaps in only partitions that have some."""
    for key in sorted(keys):
        df.limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION}={key}")


@dataclass
class StagedWrite:
    """A table's next rows, written to a folder of their own."""

    spark: SparkSession
    path: str
    folder: str
    layout: Layout | None

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder)

    def publish(self) -> None:
        """Replace the table whole with these rows."""
        rows = self.read()
        stored = _keys(self.spark.read.parquet(self.path), F.col(PARTITION)) if table_exists(self.spark, self.path) else {NO_MONTH}
        _write(rows, self.path, self.layout)
        _clear(rows, self.path, stored - _keys(rows, self.layout.expr if self.layout else F.lit(WHOLE)))


def stage_table(df: DataFrame, path: str, layout: Layout | None = None) -> StagedWrite:
    """Write ``df`` as the next rows of the table at ``path`` without publishing them."""
    folder = new_run_dir(df.sparkSession, "staged_tables")
    df.write.option("compression", COMPRESSION).parquet(folder)
    return StagedWrite(df.sparkSession, path, folder, layout)


def replace_table(df: DataFrame, path: str, layout: Layout | None = None) -> DataFrame:
    """Replace the table at ``path`` whole with ``df``; return the new rows."""
    spark = df.sparkSession
    if table_exists(spark, path):
        stage_table(df, path, layout).publish()
    else:
        _write(df, path, layout)
        if not table_exists(spark, path):  # there were no rows
            _clear(df, path, [NO_MONTH])
    return read_table(spark, path)


def append_table(df: DataFrame, path: str, layout: Layout | None = None) -> DataFrame:
    """Add ``df``'s rows to the table; its files stay as they are."""
    if not table_exists(df.sparkSession, path):
        return replace_table(df, path, layout)
    _write(df, path, layout, "append")
    return read_table(df.sparkSession, path)


def replace_partitions(df: DataFrame, path: str, layout: Layout, keys: Iterable[str]) -> DataFrame:
    """Replace the partitions ``keys`` of a table with ``df``'s rows, which must all lie in them.

    Other partitions keep their files.  One that gets no rows ends up empty.
    """
    spark, keys = df.sparkSession, set(keys)
    if table_exists(spark, path) and not all(map(layout.holds, _keys(spark.read.parquet(path), F.col(PARTITION)))):
        raise ValueError(f"{path} is laid out otherwise")
    rows = stage_table(df, path, layout).read()
    found = _keys(rows, layout.expr)
    if found - keys:
        raise ValueError(f"rows outside the replaced partitions: {sorted(found - keys)}")
    _write(rows, path, layout)
    _clear(rows, path, keys - found)
    return read_table(spark, path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Publish ``df`` as a table, replaced whole, optionally laid out by the month of the date column ``partition_by``."""
    return replace_table(df, path, month_layout(partition_by) if partition_by else None)
