"""Token files and packing: exact round trips against the tokenizers library."""

from __future__ import annotations

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sokoni.llm.packing import pack_documents, pack_lengths, sequences
from sokoni.llm.token_files import BLOCK, TokenFile, TokenFileWriter, pack, read_token_files, unpack, write_token_files
from sokoni.llm.tokens import tokenizer_path

# Made-up texts with the signs that tokenizers treat specially.
TEXTS = [None, "", " ", "It's  a\n\n test,\tisn't IT?", "x" * 5000, "<|endoftext|> \x1c! ³ İΣΣ ΑΣ.", "é é    x  y \U0001f600", "word " * 9000, " \n"]


def encoded(name: str, end: int) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in TEXTS]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000, np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == 16 * bits * 8 and (unpack(packed, bits)[:1000] == ids).all()


def test_random_access_across_blocks():
    sink, rng = io.BytesIO(), np.random.default_rng(1)
    sink.close = lambda: None
    docs = [rng.integers(0, 50_000, n, np.uint32) for n in (0, 5, BLOCK - 5, 3 * BLOCK + 7, 1, 0)]
    writer = TokenFileWriter(sink, 16)
    for i, ids in enumerate(docs):
        writer.add(i or None, ids)
    writer.close()
    file = TokenFile(pa.BufferReader(sink.getvalue()))
    assert file.doc_ids == [None, 1, 2, 3, 4, 5]
    for i in (3, 0, 4, 1, 5, 2):
        assert (file.ids(i) == docs[i]).all()


def test_token_files_hold_the_tokenizers_ids(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    rows = sorted(read_token_files(write_token_files(docs, str(tmp_path), tokenizer_path("word_bpe_49k.json"), 2)).collect())
    ids = encoded("word_bpe_49k.json", 2)
    starts = np.cumsum([0, *map(len, ids)])
    assert [tuple(r) for r in rows] == [(i, starts[i], len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)]
    assert read_token_files(write_token_files(docs.limit(0), str(tmp_path), tokenizer_path("word_bpe_49k.json"), 2)).count() == 0


def test_packed_sequences_hold_every_piece(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) * 2, "doc_id long, text string").repartition(3)
    packed = pack_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"), 0, 512)
    ids = encoded("byte_bpe_50k.json", 0)
    rows = packed.collect()
    assert sum(r["length"] for r in rows) == 2 * sum(map(len, ids))
    for r in rows:
        assert r["ids"] == ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tolist() and (r["length"] == 512 or r["piece"] == 0)
    for s in sequences(packed).collect():
        own = sorted((r["offset"], r["ids"]) for r in rows if r["sequence_id"] == s["sequence_id"])
        assert s["ids"] == [x for _, piece in own for x in piece] and len(s["ids"]) <= 512 and s["piece_offsets"] == [o for o, _ in own]
    assert pack_documents(docs.limit(0), tokenizer_path("byte_bpe_50k.tiktoken"), 0).count() == 0


def test_packing_takes_any_run_of_white_space(spark):
    text = "made up" + " \n" * 1_000_000 + "end"
    packed = pack_documents(spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string"), tokenizer_path("byte_bpe_50k.tiktoken"), 0)
    ids = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert [x for r in sorted(packed.where("doc_id = 1").collect(), key=lambda r: r["start"]) for x in r["ids"]] == [*ids, 0]


def test_packing_is_tight():
    rng = np.random.default_rng(3)
    for most in (5, 40, 100):
        counts = {int(k): int(rng.integers(1, 50)) for k in rng.integers(1, most + 1, 30)}
        patterns = pack_lengths(counts, 100)
        held: dict[int, int] = {}
        for pattern, n in patterns:
            assert sum(pattern) <= 100 and n > 0
            for length in pattern:
                held[length] = held.get(length, 0) + n
        assert held == counts
        large = sum(n for k, n in counts.items() if k > 50)
        assert sum(n for _, n in patterns) <= 1.03 * max(large, sum(k * n for k, n in counts.items()) / 100) + 2
