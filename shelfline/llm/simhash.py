"""Near-duplicate documents by SimHash.

A text's 64-bit fingerprint holds the majority of its shingle hashes for every
bit; near copies differ in a few bits. To find all fingerprints within a few
bits of each other, each is embedded as the bit counts of its two-bit segments.
The Manhattan distance of two such vectors never exceeds the bit distance, so a
range join over a grid of the vectors finds every close pair, and the bits
themselves decide. Equal fingerprints are one row throughout, and a fingerprint
has only so many others within a few bits, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from .components import components
from .tables import stored

SEED = 42
SEGMENTS = 32
_LOW_BITS = 0x5555555555555555


def fingerprint(text: str, shingle: int = 3) -> int:
    """Fingerprint of a text as a signed 64-bit integer.

    Words are runs without ASCII white space, with A-Z in lower case; a shingle
    is ``shingle`` words joined by spaces and counts as often as it occurs. A
    shorter text is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    majority = 2 * np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def fingerprints(text: Column | str, shingle: int = 3) -> Column:
    """Fingerprints of a text column; a null text has fingerprint 0."""
    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t.as_py() or "", shingle) for t in batch], pa.int64())

    return simhash(F.col(text) if isinstance(text, str) else text)


def segment_counts(bits: Column) -> Column:
    """Bit counts of the two-bit segments, each written as 00, 01 or 11.

    In this form the Manhattan distance of two count vectors is the number of
    bits in which they differ.
    """
    high = F.shiftrightunsigned(bits, 1)
    some, both = (bits.bitwiseOR(high)).bitwiseAND(F.lit(_LOW_BITS)), (bits.bitwiseAND(high)).bitwiseAND(F.lit(_LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _grid(distance: int) -> list[int]:
    """Masks of the grid's cells: half of ``2 * distance`` groups of segments.

    Vectors within ``distance`` differ in at most that many groups, so they agree
    on the others and share a cell.
    """
    count = max(2 * distance, 1)
    masks = [sum(3 << 2 * s for s in range(SEGMENTS) if s * count // SEGMENTS == g) for g in range(count)]
    cells = [sum(c) for c in combinations(masks, max(distance, 1))]
    return [c - (1 << 64) if c >> 63 else c for c in cells]


def _apart(a: str, b: str) -> Column:
    """Number of bits in which two columns differ."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in column ``fingerprint`` that differ in 1 to ``distance`` bits."""
    bits = prints.select("fingerprint").distinct().withColumn("counts", segment_counts(F.col("fingerprint")))
    cells = F.array(*(F.struct(F.lit(i).alias("cell"), F.col("counts").bitwiseAND(F.lit(m)).alias("at")) for i, m in enumerate(_grid(distance))))
    rows = bits.select("fingerprint", "counts", F.inline(cells))
    left, right = (rows.select("cell", "at", F.col("fingerprint").alias(n), F.col("counts").alias(f"{n}_counts")) for n in "ab")
    return (
        left.join(right, ["cell", "at"])
        .where((F.col("a") < F.col("b")) & (_apart("a_counts", "b_counts") <= distance) & (_apart("a", "b") <= distance))
        .select("a", "b").distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``fingerprint``, ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id that a document reaches over
    links, its own included. Texts without words link with each other.
    """
    prints = stored(docs.select("doc_id", fingerprints("text", shingle).alias("fingerprint")), "simhash")
    roots = components(close_pairs(prints, distance), "simhash-links").select(F.col("node").alias("fingerprint"), "root")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(roots, "fingerprint", "left")
    least = stored(least.withColumn("root", F.coalesce("root", "fingerprint")), "simhash-prints")
    groups = least.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(least.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
