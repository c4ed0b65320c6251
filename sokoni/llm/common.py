"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoni.session import new_run_dir

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def staged(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared store and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
