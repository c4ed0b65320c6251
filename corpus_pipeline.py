"""Turn the documents table into packed training sequences.

Each stage takes the session, the documents that the one before has kept and the
folder of the tables, and its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoni.llm import language
from sokoni.llm.common import documents, staged
from sokoni.llm.line_dedup import remove_repeated_chunks
from sokoni.llm.mixing import mixed_documents
from sokoni.llm.near_duplicates import keep_one_per_class
from sokoni.llm.packing import pack_documents
from sokoni.llm.tokens import tokenizer_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents with their predicted language; those without a letter go.

    If no document has a label to learn from, the others stay with an unknown language.
    """
    found = language.identify(docs.select(F.struct("*").alias("row"), "text"), language.train(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) | F.col("text").rlike(r"\p{L}")).select(
        *(F.col("lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that an earlier document holds out of the texts."""
    return remove_repeated_chunks(docs, counts=False).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return keep_one_per_class(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"), end_id=0)


STAGES = [
    ("language", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
