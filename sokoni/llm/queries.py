"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoni.llm import language, line_quality
from sokoni.llm.common import documents
from sokoni.llm.lexical_search import build_index, search
from sokoni.llm.line_dedup import remove_repeated_chunks
from sokoni.llm.mixing import mix_report
from sokoni.llm.near_duplicates import near_duplicates
from sokoni.llm.packing import pack_documents
from sokoni.llm.personal_data import find_personal_data, span_report
from sokoni.llm.token_files import read_token_files, write_token_files
from sokoni.llm.tokens import tokenizer_path
from sokoni.llm.warc import read_archive, write_archive
from sokoni.llm.whitening import whitened_components
from sokoni.session import new_run_dir


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids and read each one's place, length and checksum back."""
    files = write_token_files(documents(spark, folder), new_run_dir(spark, "token_files"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(files)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of each document."""
    return mix_report(documents(spark, folder))


def held_out() -> Column:
    """A quarter of the documents, by a checksum of the id, that language models never learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document."""
    docs = documents(spark, folder)
    model = language.train(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document."""
    return span_report(find_personal_data(documents(spark, folder)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pieces and their places in training sequences of 2048 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_path("byte_bpe_50k.tiktoken"), end_id=0).drop("ids")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_duplicates(documents(spark, folder)).select("doc_id", "class_id", "n_links")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of each document and whether it is kept."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    return line_quality.judge_lines(docs, line_quality.train(docs, labels))


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages that an earlier document holds."""
    return remove_repeated_chunks(documents(spark, folder)).select("doc_id", "text", "removed_lines", "removed_chars")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    return search(build_index(documents(spark, folder)), spark.read.parquet(f"{folder}/benchmark.parquet"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    return whitened_components(spark.read.parquet(f"{folder}/embeddings.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_archive(write_archive(pages, new_run_dir(spark, "warc")), payloads=False).drop("payload")
