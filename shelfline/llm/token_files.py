"""Token ids in flat binary files, packed in blocks with exceptions.

A file holds the documents of one range of ids. It is a row of records, each
followed by a line feed:

* blocks of ``BLOCK`` token ids, the last one shorter;
* one index: the document ids, the tokens of each document and the place where
  each block starts, packed like the tokens, then the ``TRAILER``.

A block is stored relative to its least value. Its bit width is the one that
``FITTING`` of the values need; the others are exceptions, whose places and
upper bits follow the packed ones. Any run of tokens is read by its blocks alone.

Spark's text writer puts the records into files. So they can lie in any storage
that Spark reaches, and only tasks that were committed leave files; that writer
is also what adds the line feeds.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK = 8192
FITTING = 0.99
#: Least value, number of values, number of exceptions, bits of a value.
HEADER = struct.Struct("<qIIB")
#: Tokens, documents, documents without an id, bytes of the index.
TRAILER = struct.Struct(">QQQQ")
#: Bytes of text that go into one file.
FILE_TEXT = 64 << 20
#: Words whose tokens a task remembers.
REMEMBERED = 1 << 19
#: Words that lower-casing and Unicode composition treat letter by letter.
PLAIN = re.compile("[!-~\u00c0-\u00ff]*").fullmatch


def pack_block(values: np.ndarray) -> bytes:
    """Integers as one block; ``unpack_blocks`` reverses it."""
    least = values.min() if len(values) else 0
    rest = (values - least).astype("<u8")
    width = int(np.quantile(rest, FITTING, method="higher")).bit_length() if len(values) else 0
    wide = np.flatnonzero(rest >= np.uint64(1 << width)) if width < 64 else np.zeros(0, int)
    short = rest.astype("<u4") if width <= 32 else rest
    bits = np.unpackbits(short.view(np.uint8).reshape(len(rest), -1), axis=1, count=width, bitorder="little")
    return b"".join([
        HEADER.pack(int(least), len(values), len(wide), width), np.packbits(bits, bitorder="little").tobytes(),
        wide.astype("<u4").tobytes(), (rest[wide] >> np.uint64(width)).astype("<u8").tobytes() if len(wide) else b"",
    ])


def unpack_block(data: memoryview, at: int) -> tuple[np.ndarray, int]:
    """The values of the block that starts at ``at`` and where it ends."""
    least, n, exceptions, width = HEADER.unpack_from(data, at)
    at += HEADER.size
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little").reshape(n, width)
    kind = np.dtype("<u4" if width <= 32 else "<u8")
    whole = np.zeros((n, kind.itemsize), np.uint8)
    short = np.packbits(bits, axis=1, bitorder="little")
    whole[:, :short.shape[1]] = short
    values = whole.view(kind)[:, 0].astype(np.int64)
    at += size
    if exceptions:
        places = np.frombuffer(data, "<u4", exceptions, at)
        upper = np.frombuffer(data, "<u8", exceptions, at + 4 * exceptions)
        values[places] |= (upper << np.uint64(width)).astype(np.int64)
        at += 12 * exceptions
    return values + least, at


def pack(values: np.ndarray) -> bytes:
    """Integers as consecutive blocks."""
    return b"".join(pack_block(values[i:i + BLOCK]) for i in range(0, len(values), BLOCK))


def unpack(data: memoryview, at: int, n: int) -> tuple[np.ndarray, int]:
    """``n`` values from consecutive blocks and where these end."""
    parts = [np.zeros(0, np.int64)]
    while n > 0:
        values, at = unpack_block(data, at)
        parts.append(values)
        n -= len(values)
    return np.concatenate(parts), at


class TokenFile:
    """One file's content: its documents and any run of its tokens."""

    def __init__(self, content: bytes):
        self.data = memoryview(content)
        end = len(content) - 1 - TRAILER.size
        self.tokens, documents, self.without_id, size = TRAILER.unpack_from(content, end)
        self.ids, at = unpack(self.data, end - size, documents - self.without_id)
        self.lengths, at = unpack(self.data, at, documents)
        self.blocks, _ = unpack(self.data, at, -(-self.tokens // BLOCK))

    def read(self, first: int, last: int) -> np.ndarray:
        """Token ids from place ``first`` up to ``last``, without the latter."""
        found = [unpack_block(self.data, at)[0] for at in self.blocks[first // BLOCK:-(-last // BLOCK)]]
        skip = first % BLOCK
        return np.concatenate([np.zeros(0, np.int64), *found])[skip:skip + last - first]


def default_tokenizer() -> str:
    """The word-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    printable = [b for b in range(256) if chr(b).isprintable() and b != 32]
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts by a lower-casing byte-level BPE whose tokens mark word ends and never span white space.

    Each word is encoded once and then remembered. Words of printable Latin-1
    letters go through tiktoken, with a zero byte for the word end, and all others
    through the tokenizers library. Strings that look like special tokens are ordinary text.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        spec = json.loads(tokenizer)
        end, special = spec["model"]["end_of_word_suffix"], {t["content"] for t in spec["added_tokens"]}
        byte = _byte_characters()
        ranks = {
            bytes(map(byte.__getitem__, token.removesuffix(end))) + b"\0" * token.endswith(end): i
            for token, i in spec["model"]["vocab"].items() if token not in special
        }
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.line_feed = ranks[b"\n"]
        self.plain = tiktoken.Encoding("words", pat_str="\n|[^\0\n]+\0", mergeable_ranks=ranks, special_tokens={})

    def _learn(self, words: set[str]) -> None:
        plain = list(filter(PLAIN, words))
        marked = self.parts.sub("\\g<0>\0", "\n".join(plain).lower()) + "\n"
        ids = self.plain.encode_to_numpy(marked, disallowed_special=()).astype("<u4")
        ends = (np.flatnonzero(ids == self.line_feed) * 4).tolist()
        data = ids.tobytes()
        self.known.update((w, data[a:b]) for w, a, b in zip(plain, [0, *(e + 4 for e in ends)], ends))
        others = list(words.difference(plain))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian unsigned 32-bit ids of each text."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        words = set(chain.from_iterable(split))
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn(words - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def _records(encoder: WordEncoder, rows: Iterator[tuple[list, list[str]]], end_token: int) -> Iterator[bytes]:
    """The records of one file from batches of document ids and texts."""
    end = np.array([end_token], "<u4").tobytes()
    ids, lengths, starts, tokens, at, rest = [], [], [], 0, 0, b""
    for doc_ids, texts in rows:
        ids += doc_ids
        encoded = encoder.encode(texts)
        lengths += [len(e) // 4 + 1 for e in encoded]
        values = np.frombuffer(rest + b"".join(chain.from_iterable((e, end) for e in encoded)), "<u4").astype(np.int64)
        whole = len(values) - len(values) % BLOCK
        for i in range(0, whole, BLOCK):
            block = pack_block(values[i:i + BLOCK])
            starts.append(at)
            at += len(block) + 1
            yield block
        tokens += whole
        rest = values[whole:].astype("<u4").tobytes()
    if not ids:
        return
    if rest:
        starts.append(at)
        yield pack_block(np.frombuffer(rest, "<u4").astype(np.int64))
    known = [i for i in ids if i is not None]
    index = b"".join(pack(np.array(v, np.int64)) for v in (known, lengths, starts))
    yield index + TRAILER.pack(tokens + len(rest) // 4, len(ids), len(ids) - len(known), len(index))


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_token: int = 2) -> None:
    """Write the tokens of all ``docs`` to the new folder ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is the content of a tokenizer file whose tokens never span white
    space. Every document ends with ``end_token``; null and empty texts are just
    that. Documents without an id come first and those that share one are ordered
    by text. An empty table gives a folder without tokens.
    """
    spec = tokenizer or default_tokenizer()
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    files = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // FILE_TEXT))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512))
        rows = ((p.column(0).to_pylist(), p.column(1).to_pylist()) for p in parts)
        for record in _records(_encoder(spec), rows, end_token):
            yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], ["record"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    records = slim.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, "record binary")
    records.select(F.col("record").cast("string")).write.option("compression", "none").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a folder of token files: ``doc_id``, ``start`` and ``token_ids``.

    ``start`` counts the tokens of all documents before it, over all files.
    ``token_ids`` are packed little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(
        F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file"), "content"
    )
    tokens = F.conv(F.hex(F.substring("content", -1 - TRAILER.size, 8)), 16, 10).cast("long")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One number per file of FILE_TEXT bytes: some 30 MB for 100 TB of text.
    starts = files.select("file", tokens.alias("tokens")).select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, content in ((a.as_py(), b.as_py()) for batch in batches for a, b in zip(*batch.columns)):
            file = TokenFile(content)
            ids = [None] * file.without_id + file.ids.tolist()
            ends = np.cumsum(file.lengths)
            done = 0
            while done < len(ids):
                start = int(ends[done - 1]) if done else 0
                until = max(done + 1, int(np.searchsorted(ends, start + (1 << 20), side="right")))
                tokens = file.read(start, int(ends[until - 1])).astype("<u4").tobytes()
                places = np.append(start, ends[done:until])
                offsets = pa.array((places - start) * 4, pa.int64())
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), until - done, [None, offsets.buffers()[1], pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[done:until], pa.int64()), pa.array(places[:-1] + first, pa.int64()), packed.cast(pa.binary())],
                    ["doc_id", "start", "token_ids"],
                )
                done = until

    return files.join(F.broadcast(starts), "file").select("first", "content").mapInArrow(documents, "doc_id long, start long, token_ids binary")
