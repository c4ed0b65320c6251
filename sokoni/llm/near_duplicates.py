"""N-gram Jaccard join: documents whose sets of five-word shingles are alike.

1. Every text gets MinHash values, in bands chosen for the wanted recall.
2. Different texts that share a band are candidates.  Each points to the band's
   smallest text, and the connected groups of these links bound all pairs that can match.
3. Within a group, texts are compared on their full shingle sets.  Large groups are
   cut into blocks and each pair of blocks is a task of its own; it returns a count of links and
   one link towards the block's smallest match for each text, not the pairs.
4. The verified links' connected groups are the classes of near duplicates.

Equal texts are compared once and counted with their copies.  A text with
fewer than five words is one shingle; texts without words match only equal texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokoni.llm.common import staged
from sokoni.llm.components import connected_components

WIDTH = 5
MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_for(similarity: float, recall: float, hashes: int = 100) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find pairs at ``similarity`` with ``recall``."""
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity**rows)) if similarity < 1 else 1
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def shingles(text: str, width: int = WIDTH) -> np.ndarray:
    """The distinct hashes of all runs of ``width`` words."""
    words = np.fromiter(map(zlib.crc32, text.encode("utf-8", "replace").split()), np.uint64)
    n = max(1, len(words) - width + 1) if len(words) else 0
    out = np.zeros(n, np.uint64)
    for k in range(min(width, len(words))):
        out = (out ^ words[k:k + n]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signatures(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash per set and band over the minima of ``rows`` permutations; sets must not be empty."""
    factors = np.random.default_rng(5).integers(1, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    starts, all_ = np.cumsum([0, *map(len, sets[:-1])]), np.concatenate(sets)
    out = np.zeros((len(sets), bands), np.uint64)
    for k, factor in enumerate(factors):
        least = np.minimum.reduceat(all_ * factor, starts)
        band = out[:, k // rows]
        band ^= least
        band *= MIX
        band ^= band >> np.uint64(31)
    return out.view(np.int64)


def common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets shares."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1  # only these can be in two sets
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(shared.sum()), 8192):
        low, high = np.searchsorted(column, [first, first + 8192])
        part = np.zeros((len(sets), 8192), np.float32)
        part[owner[low:high], column[low:high] - first] = 1
        out += part @ part.T
    return out


def verified_links(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between the texts of two blocks (or within one): copies linked to and the smallest text reached."""
    group = group.drop_duplicates("key").sort_values("key")
    keys, copies = group["key"].to_numpy(), group["copies"].to_numpy()
    sets = [shingles(t) for t in group["text"]]
    sizes, shared = np.array([len(s) for s in sets]), common(sets)
    alike = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-4
    np.fill_diagonal(alike, False)
    blocks = group["block"].to_numpy()
    if group["i"].iloc[0] != group["j"].iloc[0]:
        alike &= blocks[:, None] != blocks
    root = np.arange(len(keys))
    while True:
        reached = np.minimum(root, np.where(alike, root, len(root)).min(axis=1))
        reached = reached[reached]
        if (reached == root).all():
            break
        root = reached
    return pd.DataFrame({"key": keys, "links": alike @ copies, "root": keys[root]})


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs``: doc_id, key, class_id, n_links and first_in_class.

    class_id is the smallest doc_id of the class; n_links counts the other rows whose text is equal or
    at least ``similarity`` alike.  key identifies the text, and first_in_class is true for the rows that
    hold the class's smallest doc_id and, among those, its smallest key.  A NULL text is empty.  Texts are told
    apart by a 64-bit hash.
    """
    bands, rows = bands_for(similarity, recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.iloc[at:at + 64]
                sets = [shingles(t) for t in part.pop("text")]
                full = [i for i, s in enumerate(sets) if len(s)]
                found: list = [[]] * len(sets)
                if full:
                    for i, signature in zip(full, signatures([sets[i] for i in full], bands, rows)):
                        found[i] = signature
                yield part.assign(bands=found)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    signed = staged(texts.select("doc_id", "key", "text").mapInPandas(sign, "doc_id long, key long, bands array<long>"), "near_duplicates")
    distinct = staged(signed.groupBy("key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "near_duplicates")

    banded = distinct.select("key", F.posexplode("bands").alias("band", "value"))
    shared = staged(banded.groupBy("band", "value").agg(F.min("key").alias("least"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "near_duplicates")
    groups = connected_components(banded.join(shared, ["band", "value"]).where("key != least").select(
        F.col("key").alias("a"), F.col("least").alias("b")), "near_duplicates")

    # Blocks of 64 texts, or of the square root of a larger group, so that neither blocks nor copies of a text grow large.
    sized = staged(groups.groupBy("component").agg(F.count("*").alias("n")), "near_duplicates").withColumn(
        "blocks", F.ceil(F.col("n") / F.greatest(F.lit(64.0), F.sqrt("n"))).cast("int"))
    members = groups.join(sized, "component").withColumnRenamed("node", "key").join(
        distinct.drop("bands"), "key").withColumn("block", F.pmod(F.hash("key"), "blocks"))
    members = staged(members.select("component", "key", "doc_id", "copies", "block", "blocks"), "near_duplicates")
    # The hint spares small inputs no shuffle, so that cost follows the input and no growing side is broadcast.
    compared = (texts.join(members.withColumnRenamed("doc_id", "first_id").hint("merge"),
                           (texts["key"] == members["key"]) & F.col("doc_id").eqNullSafe(F.col("first_id")))
                .select("component", members["key"], "copies", "block", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
                .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other"))
    links = staged(compared.groupBy("component", "i", "j").applyInPandas(
        lambda g: verified_links(g, similarity), "key long, links long, root long"), "near_duplicates")

    classes = connected_components(links.where("key != root").select(F.col("key").alias("a"), F.col("root").alias("b")), "near_duplicates")
    linked = links.groupBy("key").agg(F.sum("links").alias("links"))
    named = distinct.select("key", "copies", "doc_id").join(linked, "key", "left").join(
        classes.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "copies", "doc_id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "key").alias("component"))
    named = staged(named, "near_duplicates")
    firsts = staged(named.groupBy("component").agg(F.min(F.struct("doc_id", "key")).alias("first")), "near_duplicates")
    per_text = staged(named.join(firsts, "component").select(
        "key", "first", (F.col("copies") - 1 + F.col("links")).alias("n_links")), "near_duplicates")
    return signed.drop("bands").join(per_text, "key").select(
        "doc_id", "key", F.col("first.doc_id").alias("class_id"), "n_links",
        ((F.col("key") == F.col("first.key")) & F.col("doc_id").eqNullSafe(F.col("first.doc_id"))).alias("first_in_class"))


def keep_one_per_class(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class of near duplicates: the one with the smallest doc_id.

    Repeated rows are reduced to one as well.  All columns are kept.
    """
    kept = near_duplicates(docs, similarity).where("first_in_class").select(
        F.col("doc_id").alias("kept_id"), F.col("key").alias("kept_key")).distinct()
    # In one column, the rows' own names can't clash with those used here.
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    return (keyed.join(kept, (F.col("key") == F.col("kept_key")) & F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
            .dropDuplicates(["key", "doc_id"]).select("row.*"))
