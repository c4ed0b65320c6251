"""Encoding with public tokenizers.

``UnitEncoder`` is for the tokenizers library.  Its tokenizers split a text
before each run of white space that follows a visible character, and never
merge across it.  So a text's ids are those of its units (white space and the
characters up to the next white space) in a row, and each task encodes a frequent unit only once.

``byte_encoding`` reads a byte-level vocabulary's ranks for tiktoken, which gives the same ids as the
tokenizers library does with that vocabulary, and faster.  tiktoken fails on about a million
white-space characters in a row, so ``byte_encoder`` leaves texts with long runs to the tokenizers library.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np

# Unicode white space; Python's \s also takes the separators \x1c to \x1f, which tokenizers treat as symbols.
UNITS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
WORDS = re.compile(r"[\S\x1c-\x1f]+")
SPACE = re.compile(r"\s+")
LONG_SPACE = 100_000

# How byte-level vocabularies split a text: contractions, letters, numbers and other signs, each with a space before, and white space.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` or, by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class UnitEncoder:
    """Encodes texts to uint32 ids, remembering up to ``room`` characters of units."""

    def __init__(self, spec: str, room: int = 8_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        encoded = [self.tokenizer.encode(x, add_special_tokens=False).ids for x in (" ", "\n", "\u00c0B", "\u00e0b")]
        self.units = UNITS if encoded[0] or encoded[1] else WORDS  # white space that has no ids is left out
        self.folds_case = encoded[2] == encoded[3]
        self.known: dict[str, bytes] = {}
        self.room = self.left = room

    def encode(self, text: str) -> np.ndarray:
        if self.folds_case:
            try:
                text.encode("latin-1")  # among these letters, lower case is the same everywhere
                text = text.lower()
            except UnicodeEncodeError:
                pass
        units = self.units.findall(text)
        known = self.known
        new = list({u for u in units if u not in known})
        if new:
            for unit, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                known[unit] = np.array(found.ids, "<u4").tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, units)), "<u4")
        self.left -= sum(map(len, new))
        if self.left < 0:
            self.known, self.left = {}, self.room
        return ids


@lru_cache(maxsize=2)
def encoder(spec: str) -> UnitEncoder:
    """The worker process's encoder for the tokenizer with this JSON text."""
    return UnitEncoder(spec)


def tokenizer_spec(path: str) -> str:
    """A tokenizer file's text, which tasks receive so that they need no local file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def byte_encoding(ranks: str):
    """The worker process's tiktoken encoding for the text of a rank file."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=BYTE_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def byte_encoder(ranks: str, spec: str) -> Callable[[str], Sequence[int]]:
    """Encodes texts by a byte-level vocabulary, given as a rank file's text and as a tokenizer's JSON text."""
    encode_fast = byte_encoding(ranks).encode_ordinary

    def encode(text: str) -> Sequence[int]:
        if len(text) >= LONG_SPACE and any(len(m[0]) >= LONG_SPACE for m in SPACE.finditer(text)):
            return encoder(spec).encode(text)
        return encode_fast(text)

    return encode
