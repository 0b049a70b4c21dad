"""Byte-level BPE encoding and decoding.

The merge ranks of a vocabulary define one token sequence for every text.
Instead of replaying merges, the encoder takes the longest vocabulary entry at
each position and steps back to shorter ones wherever two neighbours could not
have come out of the merges side by side. Whether two tokens are compatible
neighbours is worked out once per pair and remembered, so long pieces take time
linear in their length.

Token ids travel as packed little-endian unsigned 32-bit integers
(``numpy.frombuffer(ids, "<u4")``), four bytes a token.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Entries that a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 150_000
#: Ranks later than any merge.
NEVER = 1 << 32
#: A space that is not a plain gap between two other characters.
_UNEVEN_SPACE = re.compile(r"\s |^ | (?:\s|$)")


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``: a base64 token and its rank per line."""
    return Path(path).read_bytes()


def default_ranks() -> bytes:
    """The 50k byte-level ranks in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Tokens and their ranks."""
    rows = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in rows}


def merge(data: bytes, ranks: dict[bytes, int], until: int = 1) -> list[bytes]:
    """Merge the best-ranked neighbours until ``until`` parts or no pair is left; for short inputs."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > until:
        rank, i = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == NEVER:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class _Memo(dict):
    """Remembers ``fn(key)``, up to ``REMEMBERED`` entries at a time."""

    def __init__(self, fn):
        super().__init__()
        self.fn = fn

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.fn(key)
        return value


class ByteBpe:
    """Encoder and decoder for one vocabulary of merge ranks."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = parse_ranks(rank_file)
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        self.width = max(map(len, self.ranks))
        self.trie = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            # The trie holds text: one Latin-1 character stands for each byte.
            self.trie.add_word(token.decode("latin-1"), token)
        self.split = regex.compile(pattern).findall
        self.halves = _Memo(lambda token: merge(token, self.ranks, until=2))
        self.edges = _Memo(self._edge)
        self.fits = _Memo(self._fit)
        self.shorter = _Memo(self._shorter)
        self.pieces = _Memo(lambda piece: self.encode_piece(piece.encode()))
        self.words = _Memo(lambda word: self._chunk(" " + word))

    def _edge(self, key: tuple[bytes, int]) -> list[tuple[bytes, int]]:
        """The parts that stood at one end of a token while it was merged, smallest
        first, each with the rank of the merge that used it up. Side 0 is the left end."""
        token, side = key
        parts, until = [], NEVER
        while True:
            parts.append((token, until))
            if len(token) == 1:
                return parts[::-1]
            until, token = self.ranks[token], self.halves[token][side]

    def _fit(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether two tokens can be neighbours: at no time during the merges would the
        parts on either side of their border have merged with each other first."""
        left, right = self.edges[pair[0], 1], self.edges[pair[1], 0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            across = self.ranks.get(a + b, NEVER)
            # Equal ranks merge from left to right.
            if across < a_until and across <= b_until and across != NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _shorter(self, token: bytes) -> bytes | None:
        """The longest vocabulary entry that ``token`` properly starts with."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _longest(self, text: str) -> bytes:
        """The longest vocabulary entry that a Latin-1 text starts with."""
        n = self.trie.longest_prefix(text)
        while text[:n] not in self.trie:  # so far only the start of an entry
            n -= 1
        return self.trie.get(text[:n])

    def encode_piece(self, data: bytes) -> bytes:
        """Packed token ids of one piece, as replaying the merges would give them."""
        if data in self.packed:
            return self.packed[data]
        text, closed = data.decode("latin-1"), set()
        out: list[bytes] = []
        at, token = 0, self._longest(text[: self.width])
        while at < len(text):
            end = at + len(token)
            if end not in closed and (not out or self.fits[out[-1], token]):
                out.append(token)
                at = end
                token = self._longest(text[at:at + self.width]) if at < len(text) else b""
                continue
            while (shorter := self.shorter[token]) is None:  # nothing fits here: step back
                closed.add(at)
                token = out.pop()
                at -= len(token)
            token = shorter
        return b"".join([self.packed[t] for t in out])

    def _chunk(self, text: str) -> bytes:
        pieces = self.split(text)
        return b"".join([self.pieces[p] if len(p) < 64 else self.encode_piece(p.encode()) for p in pieces])

    def encode(self, text: str) -> bytes:
        """Packed token ids of ``text``.

        A single space between two other characters always starts a new piece,
        so texts are cut there first and each word is looked up as a whole.
        """
        if _UNEVEN_SPACE.search(text):
            return self._chunk(text)
        first, *words = text.split(" ")
        return self._chunk(first) + b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def shared(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """One encoder per worker process, so that later tasks profit from what it remembers."""
    return ByteBpe(rank_file, pattern)


def encoded(text: Column | str, rank_file: bytes | None = None, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a text column; a null or empty text has no tokens.

    Strings that look like special tokens are ordinary text.
    """
    ranks = rank_file or default_ranks()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = shared(ranks, pattern)
        for batch in batches:
            yield pa.array([bpe.encode(t.as_py() or "") for t in batch], pa.binary())

    return encode(F.col(text) if isinstance(text, str) else text)


def decoded(ids: Column | str, rank_file: bytes | None = None) -> Column:
    """The bytes behind a column of packed token ids; null ids decode to no bytes."""
    ranks = rank_file or default_ranks()

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = shared(ranks)
        for batch in batches:
            yield pa.array([bpe.decode(i.as_py() or b"") for i in batch], pa.binary())

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def with_token_ids(docs: DataFrame, text: str = "text", into: str = "token_ids", **vocabulary) -> DataFrame:
    """``docs`` with packed token ids of ``text`` in column ``into`` (replaced if it exists)."""
    return docs.withColumn(into, encoded(text, **vocabulary))
