"""Token-id files with fixed-width bit packing.

Every id takes as many bits as the largest id of the vocabulary needs.  Ids are
packed in blocks, 64 ids to each group of 64-bit words, so numpy packs and
unpacks a whole block with a few vector operations.  A file holds

- the packed blocks, ``BLOCK`` ids each (the last one padded with zeros),
- the documents' ids (int64), a flag for each NULL id (uint8) and the place of
  each document's first token in the file (int64, and the total at the end),
- the byte offset of each block (int64, and the end of the last one),
- a trailer of five int64: magic number, bits per id, documents, tokens, blocks.

A reader finds a document's blocks by its offsets and reads no others.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sokoni.llm.common import staged
from sokoni.llm.tokens import encoder, tokenizer_spec

BLOCK = 64 * 1024
MAGIC = 0x31534449504B4F53


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack unsigned ids, padded with zeros to a multiple of 64, into ``bits`` bits each."""
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(groups), bits), "<u8")
    for j in range(64):
        word, shift = divmod(j * bits, 64)
        words[:, word] |= groups[:, j] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, j] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """The uint32 ids of packed bytes, padding included."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    groups = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for j in range(64):
        word, shift = divmod(j * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        groups[:, j] = value & mask
    return groups.reshape(-1)


class TokenFileWriter:
    """Writes one file, holding no more than a block and the index in memory."""

    def __init__(self, sink, bits: int):
        self.sink, self.bits, self.waiting, self.n_waiting = sink, bits, [], 0
        self.doc_ids: list[int | None] = []
        self.starts, self.blocks = [0], [0]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            for at in range(0, whole, BLOCK):
                self._block(ids[at:at + BLOCK])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        packed = pack(ids, self.bits)
        self.sink.write(packed)
        self.blocks.append(self.blocks[-1] + len(packed))

    def close(self) -> None:
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        self.sink.write(np.array([x or 0 for x in self.doc_ids], "<i8").tobytes())
        self.sink.write(np.array([x is None for x in self.doc_ids], "u1").tobytes())
        self.sink.write(np.array(self.starts, "<i8").tobytes())
        self.sink.write(np.array(self.blocks, "<i8").tobytes())
        self.sink.write(np.array([MAGIC, self.bits, len(self.doc_ids), self.starts[-1], len(self.blocks) - 1], "<i8").tobytes())
        self.sink.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self.source, size = source, source.size()
        magic, self.bits, n_docs, self.n_tokens, n_blocks = np.frombuffer(source.read_at(40, size - 40), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        index = source.read_at(n := 9 * n_docs + 8 * (n_docs + n_blocks + 2), size - 40 - n)
        ids = np.frombuffer(index, "<i8", n_docs)
        missing = np.frombuffer(index, "u1", n_docs, 8 * n_docs)
        self.doc_ids = [None if gone else x for x, gone in zip(ids.tolist(), missing)]
        self.starts = np.frombuffer(index, "<i8", n_docs + 1, 9 * n_docs)
        self.blocks = np.frombuffer(index, "<i8", n_blocks + 1, 17 * n_docs + 8)
        self.last: tuple[int, np.ndarray] = (-1, np.empty(0, np.uint32))

    def _block(self, k: int) -> np.ndarray:
        if self.last[0] != k:
            at, end = self.blocks[k:k + 2].tolist()
            self.last = (k, unpack(self.source.read_at(end - at, at), self.bits))
        return self.last[1]

    def ids(self, i: int) -> np.ndarray:
        """The ids of the file's document number ``i``."""
        at, end = self.starts[i:i + 2].tolist()
        parts = [self._block(k)[max(at - k * BLOCK, 0):end - k * BLOCK] for k in range(at // BLOCK, -(-end // BLOCK))]
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode all texts into files in ascending doc_id order; return the files' table.

    The table has file, part (the files' order), n_tokens and start, the number of tokens
    in all earlier files.  Each attempt of a task writes a file of its own, and only those in
    the table count, so a lost or repeated task leaves no gap and no double.  ``folder`` is any
    store that pyarrow can write.  NULL texts are empty and hold ``end_id`` only; NULL ids come first.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer_file))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode = encoder(spec.value)
        bits = max(encode.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        part, end, writer = TaskContext.get().partitionId(), np.array([end_id], np.uint32), None
        file = f"part-{part:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            writer = writer or TokenFileWriter(store.open_output_stream(f"{path}/{file}"), bits)
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                writer.add(None if pd.isna(doc_id) else int(doc_id), np.concatenate([encode.encode(text), end]))
        if writer:
            writer.close()
            yield pd.DataFrame({"file": [f"{folder}/{file}"], "part": [part], "n_tokens": [writer.starts[-1]]})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    files = staged(texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInPandas(write, "file string, part int, n_tokens long"), "token_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read from the files.

    start counts the tokens of all documents before it; the checksum is over
    the document's ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                store, path = fs.FileSystem.from_uri(name)
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    yield pd.DataFrame({
                        "doc_id": pd.array(file.doc_ids, "Int64"), "start": start + file.starts[:-1], "n_tokens": np.diff(file.starts),
                        "ids_crc32": [zlib.crc32(file.ids(i).astype("<u4").tobytes()) for i in range(len(file.doc_ids))]})

    return files.select("file", "start").repartition(max(1, files.count())).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
