"""Keep or reject documents by the share of their lines that are content.

A linear-chain conditional random field labels each line as content or
boilerplate from its looks (symbols, capitals, digits, length, ending) and its
neighbours' labels; Viterbi decoding finds the best labels of a whole document.

The field is trained on documents labelled good or bad.  All lines of a good document are
content.  A bad document may hold good lines too, so a first fit, in which it is all boilerplate, decides
about each of its lines, and the second fit learns from that.

Plain counts of words, symbols and repetition reject a document before the field is asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE, SYMBOLS = " \t\n\r\x0b\x0c", "#*$%&|<>"
_SYMBOLS, _DIGITS, _CAPITALS = SYMBOLS.encode(), b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineField(NamedTuple):
    """Weights of a line's features for being content, and of neighbours having [from, to] labels."""

    weights: np.ndarray
    steps: np.ndarray


def text_lines(text: str) -> list[str]:
    """The lines that hold a word."""
    return [x for x in text.split("\n") if x.strip(SPACE)]


def line_features(lines: list[str]) -> np.ndarray:
    rows = []
    for line in lines:
        raw = line.encode("utf-8", "replace")
        n, words = len(raw), line.count(" ") + 1
        rows.append((1.0, min(words, 40) / 40, min((n - len(raw.translate(None, _SYMBOLS))) / words, 1),
                     (n - len(raw.translate(None, _CAPITALS))) / n, (n - len(raw.translate(None, _DIGITS))) / n,
                     min(raw.count(b"!") / words, 1), raw.rstrip()[-1:] in (b".", b"?", b":", b'"')))
    return np.array(rows, np.float64).reshape(-1, 7)


def fit(features: list[np.ndarray], labels: list[np.ndarray], rounds: int = 150, ridge: float = 1e-3) -> LineField:
    """Maximise the labels' likelihood by gradient steps, all documents side by side."""
    longest = max(map(len, features))
    x = np.zeros((len(features), longest, features[0].shape[1]))
    y, there = np.zeros((len(features), longest), int), np.zeros((len(features), longest), bool)
    for i, (f, lab) in enumerate(zip(features, labels)):
        x[i, :len(f)], y[i, :len(f)], there[i, :len(f)] = f, lab, True
    pairs = there[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    w, t = np.zeros(x.shape[2]), np.zeros((2, 2))
    memory = [np.zeros(w.size + 4), np.zeros(w.size + 4)]
    for step in range(1, rounds + 1):
        score = np.stack([np.zeros_like(x[..., 0]), x @ w], -1)
        ahead, back = score.copy(), np.zeros_like(score)
        for k in range(1, longest):
            ahead[:, k] += np.where(there[:, k, None], np.logaddexp(ahead[:, k - 1, :1] + t[0], ahead[:, k - 1, 1:] + t[1]), 0)
        for k in range(longest - 2, -1, -1):
            after = back[:, k + 1] + score[:, k + 1]
            back[:, k] = np.where(there[:, k + 1, None], np.logaddexp(after[:, :1] + t[:, 0], after[:, 1:] + t[:, 1]), 0)
        whole = np.logaddexp(*np.moveaxis(ahead + back, -1, 0))
        content = np.where(there, np.exp(ahead[..., 1] + back[..., 1] - whole), 0)
        joint = ahead[:, :-1, :, None] + t + (score + back)[:, 1:, None, :] - whole[:, 1:, None, None]
        expected = np.where(pairs[..., None, None], np.exp(np.minimum(joint, 0)), 0).sum((0, 1))
        slope = np.concatenate([np.einsum("ij,ijk->k", y * there - content, x), (seen - expected).ravel()]) / there.sum()
        slope -= ridge * np.concatenate([w, t.ravel()])
        memory = [0.9 * memory[0] + 0.1 * slope, 0.99 * memory[1] + 0.01 * slope**2]  # Adam's step
        move = 0.2 * (memory[0] / (1 - 0.9**step)) / (np.sqrt(memory[1] / (1 - 0.99**step)) + 1e-8)
        w, t = w + move[:w.size], t + move[w.size:].reshape(2, 2)
    return LineField(w, t)


def train(docs: DataFrame, labels: DataFrame, documents: int = 2000, piece: int = 60) -> LineField:
    """Fit the field on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    At most ``documents`` labels are used, half of each kind, chosen by a hash of doc_id, and only their texts are fetched.
    All lines of these texts count; long texts are learned in pieces of ``piece`` neighbouring lines.  Without texts of both
    kinds every line is content.
    """
    labels = labels.where("doc_id IS NOT NULL")
    sample = reduce(DataFrame.union, (labels.where(F.col("quality") == q).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents // 2)
                                      for q in (0, 1)))
    # The sample has at most ``documents`` rows.
    found = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id").orderBy("doc_id", "quality", "text").collect()
    features, quality = [], []
    for row in found:
        lines = text_lines(row["text"])
        for at in range(0, len(lines), piece):
            features.append(line_features(lines[at:at + piece]))
            quality.append(row["quality"])
    if len(set(quality)) < 2:
        return LineField(np.array([1.0, *[0.0] * 6]), np.zeros((2, 2)))
    first = fit([row[None] for f in features for row in f], [np.array([q]) for f, q in zip(features, quality) for _ in f], 80)
    return fit(features, [np.ones(len(f), int) if q else (f @ first.weights > 0).astype(int) for f, q in zip(features, quality)])


def decode(scores: list[float], steps: list[list[float]]) -> list[int]:
    """The best labels (1: content) of a document's lines, by the Viterbi algorithm."""
    (stay0, to1), (to0, stay1) = steps
    choices, best0, best1 = [], 0.0, scores[0]
    for score in scores[1:]:
        from0, from1 = best1 + to0 > best0 + stay0, best1 + stay1 > best0 + to1
        best0, best1 = (best1 + to0 if from0 else best0 + stay0), (best1 + stay1 if from1 else best0 + to1) + score
        choices.append((from0, from1))
    labels = [int(best1 > best0)]
    for choice in reversed(choices):
        labels.append(int(choice[labels[-1]]))
    return labels[::-1]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found more than once."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    pairs = ids[:-1] * len(known) + ids[1:]
    if len(known) > 2_000_000:  # three of them would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, run, held = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again, inside = held[run] > 1, np.zeros(len(ids), bool)
    for k in range(3):
        inside[k:len(ids) - 2 + k] |= again
    return int(inside.sum())


def judge_lines(docs: DataFrame, field: LineField, least_content: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: doc_id, the counts, base_failed, content_share and kept.

    base_failed: under 50 words, or more than half of them in repeated runs of three.  Others are kept if
    content lines hold at least ``least_content`` of the characters.  A NULL text has no words.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = field.steps.tolist()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words, lines = text.encode("utf-8", "replace").split(), text_lines(text)
                repeated = repeated_words(words)
                failed, share = len(words) < 50 or 100 * repeated > 50 * len(words), 0.0
                if lines:
                    labels = decode((line_features(lines) @ field.weights).tolist(), steps)
                    share = sum(len(x) for x, content in zip(lines, labels) if content) / sum(map(len, lines))
                rows.append((doc_id, len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
                             len(lines) - len(set(lines)), repeated, failed, share, not failed and share >= least_content))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                              "base_failed", "content_share", "kept"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, content_share double, kept boolean")
