"""Lexical search against a plain-Python ranking of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from sokoni.llm.lexical_search import TERM, build_index, search

SCHEMA = "doc_id long, text string, score string, _key long"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def ranking(docs, queries, k=10):
    """item_id, rank, doc_id and score from every document's counts."""
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None and terms(text)]
    n, words = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    rows = set()
    for item, wanted in asked.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if c[t])
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


def found(spark, docs, queries, shard_bytes=8 << 20, **options):
    index = build_index(spark.createDataFrame([(i, t, "x", i) for i, t in docs], SCHEMA), shard_bytes)
    rows = search(index, spark.createDataFrame(queries, "item_id long, text string"), **options).collect()
    assert len(rows) == len({(r["item_id"], r["rank"]) for r in rows})
    return {tuple(r) for r in rows}


def test_ranks_like_a_full_scan(spark):
    rng = random.Random(5)
    vocabulary = ["The", "the", "été", "ÉTÉ", "a1", "零一", " ", *(f"w{i}" for i in range(60))]

    def text(n):
        return rng.choice([" ", ". ", "\n_"]).join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))

    docs = [(i, text(rng.choice([1, 5, 5, 30, 200]))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(400, 460)]  # ties
    docs += [(460, None), (461, ""), (462, " .\n-"), (463, "w1 " * 40_000), (None, "w2"), (464, "x" * 100_000)]
    queries = [(i, text(12)) for i in range(15)] + [(20, None), (21, "absent"), (22, "w1 w1 W1"), (22, "w5"), (None, docs[7][1]), (23, "the")]
    expected = ranking(docs, queries)
    assert found(spark, docs, queries) == expected
    assert found(spark, docs, queries, shard_bytes=2000, block_terms=50) == expected
    assert found(spark, docs, queries, k=3) == {r for r in expected if r[1] <= 3}


def test_no_documents_or_no_queries(spark):
    assert found(spark, [(1, None)], [(1, "a")]) == set()
    assert found(spark, [(1, "a")], [(1, None)]) == set()


def test_repeated_rows_rank_apart(spark):
    rows = found(spark, [(1, "a b"), (1, "a b"), (2, "c")], [(1, "a")])
    assert [r[1:3] for r in sorted(rows)] == [(1, 1), (2, 1)]
