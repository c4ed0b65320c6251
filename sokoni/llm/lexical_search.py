"""Ranked search for the documents that share rare words with a query.

A document's score for a query is the sum, over the query's terms that it holds, of the term's
weight (rarer terms weigh more) times an impact that rises with the term's count ``tf`` and
falls with the document's length normaliser ``m``.  All impacts are whole numbers.

The index groups documents by equal ``m``.  Within such a stratum a term's postings are grouped by
``tf``, and all postings of a group have the same impact, which is computed once.  The impact of the first
group, whose tf is the largest, bounds the term's share of any score in the stratum.  A search
visits the strata in order of these bounds and stops when the next bound is below its k-th score.

Documents of like length are indexed together in shards of about ``shard_bytes`` of text; a length that
many documents have is dealt out over several shards.  Each shard answers with its k best
documents, and the best of these are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from sokoni.llm.common import staged

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The same rule for UTF-8 bytes: small letters for capitals, blanks for what no term holds.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(CAPITALS.encode(), SMALL.encode()))

# Each shard has a row for every term, and one for the empty term with all its documents.
# m, tf and n describe the groups of equal impact; docs holds their documents, as places in the shard's order.
INDEX_SCHEMA = "shard int, term string, df long, m array<long>, tf array<int>, n array<int>, docs array<long>"
EMPTY_INDEX = pa.table({"shard": pa.array([], pa.int32()), "term": pa.array([], pa.string()), "df": pa.array([], pa.int64()),
                        "m": pa.array([], pa.list_(pa.int64())), "tf": pa.array([], pa.list_(pa.int32())),
                        "n": pa.array([], pa.list_(pa.int32())), "docs": pa.array([], pa.list_(pa.int64()))})
BANDS_PER_DOUBLING = 4


class Index(NamedTuple):
    """postings as in INDEX_SCHEMA, and the numbers of documents with a term and of all their terms."""

    postings: DataFrame
    documents: int
    terms: int


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


@F.pandas_udf(T.LongType())
def count_terms(text: pd.Series) -> pd.Series:
    return text.map(lambda x: len(terms_of(x)) if x else 0).astype("int64")


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` cut into lists that end before ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def _shard_index(documents: int, terms: int):
    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        counts = [Counter(terms_of(text)) for text in table["text"].to_pylist()]
        length = np.array([c.total() for c in counts])
        ids, counts, length = table["doc_id"].to_numpy()[length > 0], [c for c in counts if c], length[length > 0]
        if not counts:
            return EMPTY_INDEX
        m = np.array([10 + 90 * n * documents // terms for n in length.tolist()], np.int64)
        order = np.lexsort((ids, m))
        known: dict[bytes, int] = {}
        term = np.array([known.setdefault(t, len(known)) for i in order for t in counts[i]], np.int32)
        tf = np.array([n for i in order for n in counts[i].values()], np.int32)
        place = np.repeat(np.arange(len(ids)), [len(counts[i]) for i in order])
        m = m[order]
        strata, size = np.unique(m, return_counts=True)
        by_group = np.lexsort((place, -tf, m[place], term))
        term, tf, place = term[by_group], tf[by_group], place[by_group]
        opens = np.flatnonzero(np.concatenate([[True], (np.diff(term) != 0) | (np.diff(m[place]) != 0) | (np.diff(tf) != 0)]))
        groups = np.cumsum(np.bincount(term[opens]))
        df = np.bincount(term)
        names = [""] + [t.decode() for t in known]
        return pa.table({
            "shard": pa.array([key[0].as_py()] * len(names), pa.int32()), "term": names,
            "df": np.concatenate([[0], df]),
            "m": _lists(np.concatenate([strata, m[place[opens]]]), np.concatenate([[0], groups]) + len(strata)),
            "tf": _lists(np.concatenate([0 * size, tf[opens]]).astype(np.int32), np.concatenate([[0], groups]) + len(strata)),
            "n": _lists(np.concatenate([size, np.diff(np.append(opens, len(term)))]).astype(np.int32), np.concatenate([[0], groups]) + len(strata)),
            "docs": _lists(np.concatenate([ids[order], place]), np.concatenate([[0], np.cumsum(df)]) + len(ids))})

    return build


def build_index(docs: DataFrame, shard_bytes: int = 8 << 20) -> Index:
    """Index every row of ``docs`` (doc_id, text) that has an id and a term.

    Repeated rows are documents of their own, so an id can then rank more than once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL").withColumn("length", count_terms("text"))
    # Texts without a term have no band.
    texts = texts.withColumn("band", F.floor(F.log2("length") * BANDS_PER_DOUBLING).cast("int"))
    # One row for each length band, of which there are four for every doubling.
    bands = [b for b in texts.groupBy("band").agg(F.count("*").alias("n"), F.sum("length").alias("terms"), F.sum(F.octet_length("text")).alias("bytes")).collect()
             if b["band"] is not None]
    documents, terms = sum(b["n"] for b in bands), sum(b["terms"] for b in bands)
    first, width, shards = {}, {}, 0
    for b in sorted(bands):
        first[b["band"]], width[b["band"]] = shards, -(-b["bytes"] // shard_bytes)
        shards += width[b["band"]]

    def of_band(values: dict[int, int]):
        return F.get(F.array(*(F.lit(values.get(k, 0)) for k in range(max(values, default=0) + 1))), F.col("band"))

    # Texts without a term go anywhere and are left out there; to filter them here would count their terms again.
    chance = F.xxhash64("doc_id")
    shard = F.coalesce(of_band(first) + F.pmod(chance, F.greatest(of_band(width), F.lit(1))), F.pmod(chance, F.lit(max(shards, 1))))
    dealt = texts.select(shard.cast("int").alias("shard"), "doc_id", "text")
    postings = dealt.groupBy("shard").applyInArrow(_shard_index(documents, terms), INDEX_SCHEMA)
    return Index(staged(postings, "lexical_index"), documents, terms)


class _Shard:
    """A shard's postings of the terms that are asked for."""

    def __init__(self, table: pa.Table):
        rows = {t: i for i, t in enumerate(table["term"].to_pylist())}
        column = {c: table[c].combine_chunks() for c in ("m", "tf", "n", "docs")}

        def values(name: str, row: int) -> np.ndarray:
            return column[name][row].values.to_numpy(zero_copy_only=False)

        top = rows.pop("")
        self.ids, self.m = values("docs", top), values("m", top)
        self.starts = np.concatenate([[0], np.cumsum(values("n", top))])
        self.places, self.impacts, self.cuts, self.bounds = {}, {}, {}, {}
        for term, row in rows.items():
            m, n = values("m", row), values("n", row)
            worth = impact(values("tf", row).astype(np.int64), m)
            self.places[term], self.impacts[term] = values("docs", row), np.repeat(worth, n)
            stratum = np.searchsorted(self.m, m)
            self.cuts[term] = np.concatenate([[0], np.cumsum(np.bincount(stratum, n, len(self.m)))]).astype(np.int64)
            self.bounds[term] = np.zeros(len(self.m), np.int64)
            np.maximum.at(self.bounds[term], stratum, worth)

    def best(self, weights: list[tuple[str, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best documents."""
        weights = [(t, w) for t, w in weights if t in self.places]
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not weights:
            return ids, scores
        bounds = sum(w * self.bounds[t] for t, w in weights)
        for s in np.argsort(-bounds, kind="stable").tolist():
            if bounds[s] == 0 or len(ids) == k and bounds[s] < scores[-1]:
                break
            start, end = self.starts[s:s + 2].tolist()
            found = np.zeros(end - start, np.int64)
            for t, w in weights:
                a, b = self.cuts[t][s:s + 2]
                if a < b:
                    found[self.places[t][a:b] - start] += w * self.impacts[t][a:b]
            good = np.flatnonzero(found >= max(1, scores[-1] if len(ids) == k else 1))
            if len(good):
                ids, scores = np.concatenate([ids, self.ids[start + good]]), np.concatenate([scores, found[good]])
                top = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top], scores[top]
        return ids, scores


def search(index: Index, queries: DataFrame, k: int = 10, block_terms: int = 1_000_000) -> DataFrame:
    """The k best documents of each query: item_id, rank (from 1), doc_id, score.

    ``queries`` has item_id and text.  Rows with the same item_id are one query with the terms of all its texts.
    Only documents with a score above 0 count; equal scores rank by ascending doc_id.  A query without known terms gets no
    row.  Queries are answered in blocks of about ``block_terms`` terms, which every task holds in memory.
    """
    asked = staged(queries.select("item_id", F.explode(F.regexp_extract_all(
        F.translate("text", CAPITALS, SMALL), F.lit(TERM), F.lit(0))).alias("term")).distinct(), "lexical_queries")
    blocks = -(-asked.count() // block_terms) or 1
    answers = [_answer(index, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    found = answers[0]
    for more in answers[1:]:
        found = found.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _answer(index: Index, asked: DataFrame, k: int) -> DataFrame:
    """Each shard's k best documents for a block of queries."""
    terms = F.broadcast(asked.select("term").union(asked.sparkSession.createDataFrame([("",)], "term string")).distinct())
    wanted = index.postings.join(terms, "term", "left_semi")
    df = wanted.groupBy("term").agg(F.sum("df").alias("df")).where("df > 0")
    weights: dict = {}
    for row in asked.join(df, "term").collect():
        weight = math.floor(1000 * math.log((2 * index.documents + 2) / (2 * row["df"] + 1)))
        weights.setdefault(row["item_id"], []).append((row["term"], weight))
    block = asked.sparkSession.sparkContext.broadcast(sorted(weights.items(), key=lambda x: (x[0] is None, x[0])))
    item = asked.schema["item_id"].dataType
    item_type = to_arrow_type(item)

    def answer(table: pa.Table) -> pa.Table:
        shard = _Shard(table)
        best = [shard.best(terms, k) for _, terms in block.value]
        items = [name for (name, _), (ids, _) in zip(block.value, best) for _ in ids]
        return pa.table({"item_id": pa.array(items, item_type), "doc_id": np.concatenate([np.empty(0, np.int64), *(b[0] for b in best)]),
                         "score": np.concatenate([np.empty(0, np.int64), *(b[1] for b in best)])})

    schema = T.StructType([T.StructField("item_id", item), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return wanted.groupBy("shard").applyInArrow(answer, schema)
