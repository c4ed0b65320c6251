"""WARC archives read back, against what the pages hold."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from sokoni.llm.warc import read_archive, write_archive

SCHEMA = "page_id long, url string, html string, shard string"
LARGE, SMALL = "<p>made up for the test é</p>\r\n\r\n" * 5, "short"


def expected(rows):
    """page_id, url, length, digest, type, refers_to and payload of every row."""
    first = {}
    for page_id, _, html, _ in rows:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    found = []
    for page_id, url, html, _ in rows:
        payload = (html or "").encode()
        refers = first.get(html) if page_id is not None and first.get(html) != page_id else None
        found.append((page_id, url, len(payload), hashlib.sha256(payload).hexdigest(), "response" if refers is None else "revisit",
                      refers, payload if refers is None else None))
    return sorted(found, key=repr)


def files(folder):
    found = {}
    for name in os.listdir(folder):
        if name.endswith(".warc.gz"):
            with open(folder / name, "rb") as f:
                found[name] = f.read()
    return found


def test_round_trip(spark, tmp_path):
    rows = [(i * 37 % 501 - 200, f"http://a.b/{i}?q=ä ü%20\n", f"{i} " * (i % 90), "x") for i in range(300)]
    rows += [(1000 + i, None, LARGE, "x") for i in range(150)] + [(2000 + i, "", SMALL, "x") for i in range(5)]
    rows += [(3000, "u", None, "x"), (3001, "u", "", "x"), (3002, "u", "z" * 3_000_000, "x"), (None, "u", "no id " * 30, "x"),
             (4000, "u", LARGE, "x"), (4000, "u", LARGE, "x"), (4001, "u", "a" * 200, "x"), (4001, "u", "a" * 200, "x"), (1 << 62, "u", LARGE, "x")]
    pages = spark.createDataFrame(rows, SCHEMA)
    sizes = {"shard_bytes": 20_000, "file_bytes": 2_000}
    manifest = write_archive(pages, (tmp_path / "a").as_uri(), **sizes)
    found = sorted((tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in read_archive(manifest).collect()), key=repr)
    assert found == expected(rows)

    # Other partitions, the same files.
    write_archive(pages.repartition(13, "url"), (tmp_path / "b").as_uri(), **sizes)
    written = files(tmp_path / "a")
    assert written == files(tmp_path / "b") and len(written) > 20
    listed = manifest.collect()
    assert {r["file"]: r["sha256"] for r in listed} == {name: hashlib.sha256(data).hexdigest() for name, data in written.items()}
    assert sum(r["n_records"] for r in listed) == len(rows)
    ordered = [line for name in sorted(written) for line in gzip.decompress(written[name]).split(b"\r\n") if line.startswith(b"WARC-Record-ID")]
    ids = [int(line.rpartition(b":")[2].strip(b"> ") or -1 << 63) for line in ordered]
    assert ids == sorted(ids)


def test_empty_table(spark, tmp_path):
    manifest = write_archive(spark.createDataFrame([], SCHEMA), (tmp_path / "a").as_uri())
    assert manifest.count() == 0 and read_archive(manifest).count() == 0


def test_damaged_payload_is_noticed(spark, tmp_path):
    manifest = write_archive(spark.createDataFrame([(1, "u", LARGE, "x")], SCHEMA), (tmp_path / "a").as_uri())
    (name, data), = files(tmp_path / "a").items()
    with open(tmp_path / "a" / name, "wb") as f:  # deliberately corrupted
        f.write(gzip.compress(gzip.decompress(data).replace(b"made up", b"made UP", 1)))
    with pytest.raises(Exception, match="does not match its digest"):
        read_archive(manifest).collect()
