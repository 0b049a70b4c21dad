"""Packing documents into training sequences of a fixed number of tokens.

Only the lengths of the pieces decide how they are packed, and there are no more
of those than tokens in a sequence. So the plan is made on a histogram: pieces
longer than a third of a sequence are matched in pairs, longest first, each with
the longest partner that fits, and shorter ones go where they leave the smallest
gap. The plan then says for the n-th piece of every length where it belongs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .bpe import SPLIT_PATTERN, default_ranks, parse_ranks

PLAN = "length int, first long, pieces long, sequence long, offset int"


@lru_cache(maxsize=1)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(rank_file), special_tokens={})


def encoded_fast(text: Column | str, rank_file: bytes | None = None) -> Column:
    """Packed token ids of a text column by the tiktoken library; null and empty texts have none."""
    ranks = rank_file or default_ranks()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encode = _encoding(ranks).encode_to_numpy
        return pa.array([encode(t.as_py() or "", disallowed_special=()).astype("<u4").tobytes() for t in texts], pa.binary())

    return encode(F.col(text) if isinstance(text, str) else text)


def cut_points(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document start: all are full but possibly the first."""
    return [0, *range(tokens % capacity or capacity, tokens, capacity)]


def token_pieces(
    docs: DataFrame, text: str = "text", capacity: int = 1024, end_token: int = 2, rank_file: bytes | None = None
) -> DataFrame:
    """One row per piece of each document, with ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    A document is its byte-level BPE tokens (strings that look like special
    tokens are ordinary text) and ``end_token``; null and empty texts are just the
    latter. ``token_ids`` are packed little-endian unsigned 32-bit integers.
    """
    ranks = rank_file or default_ranks()

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,token_ids:binary>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks)
        for batch in batches:
            rows, sizes = [], [0]
            for text in batch:
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()), end_token).astype("<u4")
                starts = cut_points(len(ids), capacity)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((piece, a, b - a, ids[a:b].tobytes()))
                sizes.append(len(rows))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            pieces = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["piece", "start", "length", "token_ids"])
            yield pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pieces)

    return docs.select("doc_id", F.inline(cut(text)))


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where to put ``counts[length]`` pieces of each length, as rows of ``PLAN``.

    A row places pieces number ``first`` on of its length, one in each sequence
    from ``sequence`` on, at ``offset``. Alike sequences are handled together, so
    the number of rows depends on the capacity, not on the number of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int, int]] = []
    open_: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence and number of alike ones
    sequences = 0

    def put(length: int, number: int, sequence: int, offset: int) -> None:
        rows.append((length, placed[length], number, sequence, offset))
        placed[length] += number
        left[length] -= number

    for length in range(capacity, capacity // 3, -1):
        while left.get(length):
            partner = next((m for m in range(min(length, capacity - length), capacity // 3, -1) if left.get(m, 0) > (m == length)), 0)
            number = left[length] if not partner else left[length] // 2 if partner == length else min(left[length], left[partner])
            put(length, number, sequences, 0)
            if partner:
                put(partner, number, sequences, length)
            open_.setdefault(capacity - length - partner, []).append((sequences, number))
            sequences += number

    for length in range(capacity // 3, 0, -1):
        while left.get(length):
            gap = next((g for g in range(length, capacity + 1) if open_.get(g)), capacity)
            if not open_.get(gap):
                number = -(-left[length] // (capacity // length))
                open_[gap] = [(sequences, number)]
                sequences += number
            sequence, alike = open_[gap].pop()
            number = min(alike, left[length])
            if number < alike:
                open_[gap].append((sequence + number, alike - number))
            put(length, number, sequence, capacity - gap)
            open_.setdefault(gap - length, []).append((sequence, number))
    return rows


def pack(pieces: DataFrame, capacity: int = 1024, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into few sequences of at most ``capacity`` tokens.

    ``pieces`` needs a ``length`` from 1 to ``capacity`` and should be stored, as
    it is read more than once; its other columns stay. Pieces are numbered within
    their length in many independent groups, so a length that most pieces share
    is no bottleneck.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = pieces.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups)).cast("int"))
    sizes = rows.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_size").alias("n")).collect()}
    places = spark.createDataFrame(plan(counts, capacity), PLAN).withColumnsRenamed({"length": "_length", "offset": "_offset"})

    within = Window.partitionBy("_group", "length").orderBy(*key)
    numbered = (
        rows.drop("sequence_id", "offset").withColumn("_within", F.row_number().over(within) - 1)
        .join(before, ["length", "_group"]).withColumn("_number", F.col("_within") + F.col("_before"))
    )
    rank = F.col("_number") - F.col("first")
    return numbered.join(F.broadcast(places), F.col("length") == F.col("_length")).where(rank.between(0, F.col("pieces") - 1)).select(
        *(c for c in pieces.columns if c not in ("sequence_id", "offset")),
        (F.col("sequence") + rank).alias("sequence_id"), F.col("_offset").cast("long").alias("offset"),
    )
