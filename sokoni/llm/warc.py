"""WARC archives of web pages, written in parallel and always the same for the same pages.

Pages are sorted by page_id and cut into shards of about ``shard_bytes`` of HTML.  The cuts follow the running size of the
sorted pages, so they don't depend on how Spark deals out the work.  One task writes each shard, and begins a new file
once the compressed size of the last one reaches ``file_bytes``.  All headers and digests are made anew, and
each record is a gzip member of its own.

A payload that several pages share is stored once, with the smallest of their ids; the other records are
revisits that refer to it.  Payloads under ``revisit_bytes`` are always stored.

Each attempt of a task writes under temporary names, which only its result lists.  Listed files then get their final names, and
the manifest, a table of them, is written last.  Readers go by the manifest, so they never see part of an archive.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sokoni.llm.common import staged, text_or_empty

MANIFEST_SCHEMA = "shard int, file string, written string, n_records long, n_bytes long, sha256 string"
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def page_of(uri: str) -> int | None:
    number = uri.removeprefix("urn:page:")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit if ``refers_to`` names the page that holds the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if refers_to is not None else payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_uri(page_id)}>",
        "WARC-Date": date,
        # What may not stand in a header is percent-encoded, and so is %, so that the address can be read back.
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=~"),
        "WARC-Refers-To": None if refers_to is None else f"<{record_uri(refers_to)}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in small letters) and block of every record of an unpacked archive."""
    while version := source.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {version[:40]!r}")
        headers = {}
        while (line := source.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = source.read(int(headers["content-length"]))
        if source.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def _listed(pages: DataFrame, revisit_bytes: int, shard_bytes: int) -> tuple[DataFrame, list[int]]:
    """The revisits (page_id, digest, refers_to), and the first page_id of every shard but the first."""
    payload = text_or_empty("html")
    sizes = staged(pages.select("page_id", F.octet_length(payload).cast("long").alias("n_bytes"), F.when(
        F.octet_length(payload) >= revisit_bytes, F.unhex(F.sha2(payload, 256))).alias("digest")).repartitionByRange(
        "page_id").withColumn("part", F.spark_partition_id()), "warc")
    shared = sizes.where("digest IS NOT NULL").groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = sizes.join(shared, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    parts = sizes.groupBy("part").agg(F.sum("n_bytes").alias("n_bytes")).select("part", F.coalesce(F.sum("n_bytes").over(before), F.lit(0)).alias("before"))
    # Rows with the same page_id get the same running size.
    running = F.sum("n_bytes").over(Window.partitionBy("part").orderBy("page_id")) + F.col("before")
    cuts = sizes.join(parts, "part").select("page_id", F.floor((running - 1) / shard_bytes).alias("shard")).where("page_id IS NOT NULL").groupBy(
        "shard").agg(F.min("page_id").alias("first")).orderBy("first").collect()
    return revisits, [r["first"] for r in cuts[1:]]


class _Archive:
    """The open file of a shard, under its temporary name."""

    def __init__(self, folder: str, shard: int, number: int):
        self.store, path = fs.FileSystem.from_uri(folder)
        self.store.create_dir(path, recursive=True)
        self.row = {"shard": shard, "file": f"pages-{shard:06d}-{number:04d}.warc.gz", "written": f"{uuid.uuid4().hex}.tmp", "n_records": 0, "n_bytes": 0}
        self.sink, self.digest = self.store.open_output_stream(f"{path}/{self.row['written']}", compression=None), hashlib.sha256()

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, 6, mtime=0)
        self.sink.write(packed)
        self.digest.update(packed)
        self.row["n_records"] += 1
        self.row["n_bytes"] += len(packed)

    def close(self) -> dict:
        self.sink.close()
        return self.row | {"sha256": self.digest.hexdigest()}


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = 256 << 20, file_bytes: int = 64 << 20, revisit_bytes: int = 100,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html); return the manifest of the archive's files.

    ``folder`` is a new folder on any store that pyarrow can write.  ``date`` is the records' date.  A NULL html is an empty payload.  Rows
    that repeat a page_id get records with the same name, and of equal ones each is a response.  Rows without a page_id come first
    and are always responses.
    """
    spark = pages.sparkSession
    revisits, cuts = _listed(pages, revisit_bytes, shard_bytes)
    firsts = spark.sparkContext.broadcast(np.array(cuts, np.int64))  # one number a shard

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        found = np.searchsorted(firsts.value, page_id.fillna(np.iinfo(np.int64).min).astype("int64"), "right")
        return pd.Series(found, dtype="int32")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done, page, refers = None, [], None, {}
        for batch in batches:
            for shard, page_id, url, html, digest, refers_to in zip(*(batch[c].to_pylist() for c in (
                    "shard", "page_id", "url", "html", "digest", "refers_to"))):
                if page_id != page:
                    page, refers = page_id, {}
                if digest is not None:  # a page's revisits come before the page
                    refers[digest] = refers_to
                    continue
                number = 0
                if archive and (archive.row["shard"] != shard or archive.row["n_bytes"] >= file_bytes):
                    number = len([x for x in done if x["shard"] == shard]) + (archive.row["shard"] == shard)
                    done.append(archive.close())
                    archive = None
                archive = archive or _Archive(folder, shard, number)
                payload = html.encode()
                archive.add(warc_record(page_id, url, payload, refers.get(hashlib.sha256(payload).digest()) if refers else None, date))
        if archive:
            done.append(archive.close())
        yield pa.RecordBatch.from_pylist(done, pa.schema([("shard", pa.int32()), ("file", pa.string()), ("written", pa.string()),
                                                          ("n_records", pa.int64()), ("n_bytes", pa.int64()), ("sha256", pa.string())]))

    rows = pages.select("page_id", "url", text_or_empty("html").alias("html"), F.lit(None).cast("binary").alias("digest"), F.lit(None).cast(
        "long").alias("refers_to")).union(revisits.select("page_id", F.lit(None), F.lit(None), "digest", "refers_to"))
    dealt = rows.withColumn("shard", shard_of(F.col("page_id").cast("long"))).repartitionById(len(cuts) + 1, F.col("shard"))
    # Equal pages are in a fixed order, so that every run writes the same files.
    ordered = dealt.sortWithinPartitions("shard", "page_id", F.desc_nulls_last("digest"), "url", F.hash("html"))
    written = staged(ordered.mapInArrow(write, MANIFEST_SCHEMA), "warc")
    return _publish(written, folder)


def _publish(written: DataFrame, folder: str) -> DataFrame:
    """Give the listed files their final names, then write the manifest."""
    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, file in zip(batch["written"].to_pylist(), batch["file"].to_pylist()):
                # A lost task may have renamed the file already.
                if store.get_file_info(f"{path}/{name}").type != fs.FileType.NotFound:
                    store.move(f"{path}/{name}", f"{path}/{file}")
            yield batch

    written.mapInArrow(rename, MANIFEST_SCHEMA).drop("written").write.parquet(f"{folder}/manifest")
    return read_manifest(written.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of an archive, with the number of records, size and digest of each."""
    return spark.read.schema("shard int, file string, n_records long, n_bytes long, sha256 string").parquet(f"{folder}/manifest").withColumn("folder", F.lit(folder))


def read_archive(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """One row a record: page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload.

    payload_bytes and payload_digest are those of the full payload.  A revisit holds no payload; its refers_to is the page that does.
    Payloads that don't match their digest raise an error.  ``payloads=False`` leaves them out of the result.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, file in zip(batch["folder"].to_pylist(), batch["file"].to_pylist()):
                store, path = fs.FileSystem.from_uri(folder)
                with store.open_input_file(f"{path}/{file}") as packed, gzip.open(packed) as source:
                    rows, held = [], 0
                    for headers, block in read_records(source):
                        rows.append(_row(headers, block, payloads))
                        held += len(block)
                        if held > 8 << 20 or len(rows) == 10_000:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)

    return manifest.select("folder", "file").repartition(max(1, manifest.count())).mapInArrow(read, RECORD_SCHEMA)


def _row(headers: dict[str, str], block: bytes, payloads: bool) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(line.partition(b":")[2]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest, kind = headers["warc-payload-digest"].removeprefix("sha256:"), headers["warc-type"]
    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, digest):
        raise ValueError(f"the payload of record {headers['warc-record-id']} does not match its digest")
    refers_to = headers.get("warc-refers-to")
    url = headers.get("warc-target-uri")
    return (page_of(headers["warc-record-id"].strip("<>")), None if url is None else unquote(url), length, digest, kind,
            None if refers_to is None else page_of(refers_to.strip("<>")), payload if payloads and kind == "response" else None)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)
