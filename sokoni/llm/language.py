"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else becomes one kind of gap, so markup
and numbers carry no weight.  Runs of two and three characters are hashed to
buckets.  Training counts buckets per language on the executors; the model is a
matrix of log probabilities of fixed width, which scoring tasks receive whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
PIECE = 1 << 18  # characters handled at a time
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probability: np.ndarray  # buckets x languages, float32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 if it is none."""
    points = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)]
    return np.array(points, np.uint32)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of all n-grams that hold a letter."""
    joined = "\n".join(["", *texts, ""])
    letters = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    keep = (letters[1:] != 0) | (letters[:-1] != 0)  # one gap between words
    letters, owner = np.append(np.uint32(0), letters[1:][keep]), owner[keep[:len(owner)]]
    two = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:]
    three = two[:-1] * np.uint32(0x85EBCA6B) + letters[2:]
    owner = owner[:len(two)]
    two, three = two[:len(owner)], three[:max(len(owner) - 1, 0)]
    buckets = np.concatenate([two * np.uint32(0xC2B2AE35), three * np.uint32(0xC2B2AE35)]) >> np.uint32(17)
    return buckets, np.concatenate([owner, owner[:len(three)]])


def pieces(texts: pd.Series) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about ``PIECE`` characters; longer texts come in parts."""
    rows, group, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text), PIECE):
            rows.append(row)
            group.append(text[at:at + PIECE])
            size += len(group[-1])
            if size >= PIECE:
                yield rows, group
                rows, group, size = [], [], 0
    if rows:
        yield rows, group


def train(labelled: DataFrame, per_language: int = 4000) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), rows with a NULL in text or lang left out.

    About ``per_language`` documents of each language are used, chosen by a hash of doc_id, so
    that no language weighs more than another.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    n = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # one row a language
    languages = sorted(n)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    chance = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / n[k])]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance * (1 << 20)).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            number = batch["lang"].map(languages.index).to_numpy()
            for rows, group in pieces(batch["text"]):
                buckets, owner = ngrams(group)
                both = number[rows][owner] * BUCKETS + buckets
                counts += np.bincount(both, minlength=counts.size).reshape(counts.shape)
        lang, bucket = counts.nonzero()
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": counts[lang, bucket]})

    counted = sample.mapInPandas(count, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # at most a row per language and bucket
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[found["bucket"], found["lang"]] += found["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score, from text alone.

    score is the language's chance against the other ones.  A text that is NULL or
    has no letter is ``und`` with score 0, as is every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, table = shared.value
        for texts in batches:
            texts = texts.fillna("")
            scores, grams = np.zeros((len(texts), len(languages))), np.zeros(len(texts))
            for rows, group in pieces(texts) if languages else ():
                buckets, owner = ngrams(group)
                held = np.bincount(owner, minlength=len(rows))
                np.add.at(grams, rows, held)
                for k in range(len(languages)):
                    np.add.at(scores[:, k], rows, np.bincount(owner, table[:, k][buckets], len(rows)))
            known = grams > 0
            best = scores.argmax(axis=1) if languages else np.zeros(len(texts), int)
            names = np.array([*languages, UNKNOWN], object)[np.where(known, best, len(languages))]
            # Neighbouring n-grams overlap and say much the same, so ten count as one.
            gap = np.exp((scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) / np.maximum(1, np.minimum(grams, 10))[:, None])
            yield pd.DataFrame({"lang_pred": names, "score": np.where(known, 1 / np.maximum(gap.sum(axis=1), 1), 0.0)})

    return docs.withColumn("_found", predict("text")).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
