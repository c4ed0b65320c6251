"""Best-fit packing of documents into training sequences of fixed length.

Lengths are whole numbers up to the sequence length, so however large the
corpus is, the packing problem is a table of at most that many counts.  It is
solved on the driver, and the solution (again a small table) tells every piece
its sequence by its length and its number among pieces of that length.

Before the best-fit pass, the dominance test of Martello and Toth fixes sets
that are at least as good as any other set with the same largest piece, which
shrinks the instance without costing a sequence.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sokoni.llm.common import staged
from sokoni.llm.tokens import byte_encoder, tokenizer_spec

# Pieces of one kind of sequence, longest first, and how many such sequences there are.
Pattern = tuple[tuple[int, ...], int]


def fix_dominating(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Take sets that dominate all others with their largest piece out of ``counts``.

    A piece alone dominates if nothing fits beside it.  A pair dominates if it
    fills the sequence, or if its second piece is the largest that fits and no
    two pieces fit in that space.
    """
    fixed: list[Pattern] = []
    left = sorted(counts)
    for length in sorted(counts, reverse=True):
        while counts.get(length):
            free = capacity - length
            counts[length] -= 1  # beside itself a piece needs a second one of its length
            fitting = [x for x in left[:bisect_right(left, free)] if counts[x]]
            counts[length] += 1
            if not fitting:
                fixed.append(((length,), counts.pop(length)))
                break
            partner, least = fitting[-1], fitting[0]
            second = least if counts[least] - (least == length) > 1 else fitting[1] if len(fitting) > 1 else capacity
            if partner < free and least + second <= free:
                break
            n = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
            counts[length] -= n
            counts[partner] -= n
            fixed.append(((length, partner), n))
        left = [x for x in left if counts.get(x)]
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing over counts: each piece goes where the least space is left."""
    open_: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for length in sorted((x for x in counts if counts[x]), reverse=True):
        n = counts[length]
        while n:
            space = next((s for s in range(length, capacity) if open_[s]), None)
            if space is None:
                each = min(capacity // length, n)
                made = n // each
                open_[capacity - each * length].append(((length,) * each, made))
                n -= made * each
                continue
            pattern, there = open_[space].pop()
            used = min(there, n)
            open_[space - length].append(((*pattern, length), used))
            if there > used:
                open_[space].append((pattern, there - used))
            n -= used
    return [p for group in open_ for p in group]


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold every counted piece in sequences of at most ``capacity``."""
    counts = dict(counts)
    return fix_dominating(counts, capacity) + best_fit(counts, capacity)


def places(patterns: list[Pattern]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """length, first number, first sequence and offset of each run of pieces, by length and number."""
    runs, seen, sequence = [], {}, 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            runs.append((length, seen.get(length, 0), sequence, offset))
            seen[length] = seen.get(length, 0) + n
            offset += length
        sequence += n
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1], table[:, 2], table[:, 3]


def encode_pieces(docs: DataFrame, rank_file: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids with ``end_id`` after them, in pieces of at most ``capacity``.

    Only the first piece of a longer document may be shorter.  nth numbers a
    partition's pieces of each length.
    """
    specs = docs.sparkSession.sparkContext.broadcast((tokenizer_spec(rank_file), tokenizer_spec(f"{os.path.splitext(rank_file)[0]}.json")))
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen, encode_text = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64), byte_encoder(*specs.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows, ids = [], []
                for doc_id, text in zip(batch["doc_id"].slice(at, 256).to_pylist(), batch["text"].slice(at, 256).to_pylist()):
                    tokens = np.array([*encode_text(text), end_id], "<u4")
                    cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(tokens[start:end].tobytes()), part, seen[end - start]))
                        seen[end - start] += 1
                    ids.append(tokens)
                columns = list(zip(*rows))
                ends = np.cumsum([0, *columns[3]]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, f.type) for c, f in zip(columns, schema)), lists], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long, ids array<int>")


def pack_documents(docs: DataFrame, rank_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack all documents; one row per piece with its ids, sequence_id and offset there.

    ``rank_file`` is a byte-level vocabulary in tiktoken's form; the same in the tokenizers library's form
    lies beside it, with the ending .json.  NULL texts are empty and hold
    ``end_id`` only.  Repeated rows are packed each.
    """
    pieces = staged(encode_pieces(docs, rank_file, end_id, capacity), "packing")
    by_part = staged(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "packing")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # <= capacity rows
    table = docs.sparkSession.sparkContext.broadcast(places(pack_lengths(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, firsts, sequences, offsets = table.value
        out = np.empty((len(length), 2), np.int64)
        for x in length.unique():
            rows = (length == x).to_numpy()
            low, high = np.searchsorted(lengths, [x, x + 1])
            run = low + np.searchsorted(firsts[low:high], number[rows], "right") - 1
            out[rows, 0] = sequences[run] + number[rows] - firsts[run]
            out[rows, 1] = offsets[run]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    found = pieces.join(numbered, ["length", "part"]).withColumn("place", place("length", F.col("nth") + F.col("earlier")))
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", "ids")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its ids and the offsets at which its pieces begin."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most a sequence's length of pieces
    return packed.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id", F.flatten("pieces.ids").alias("ids"), F.col("pieces.offset").alias("piece_offsets"))
