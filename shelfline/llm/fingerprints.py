"""Compact document fingerprints that estimate how alike two texts are.

The five-word shingles of a text are hashed once and dealt into bins; every bin
keeps its smallest hash. An empty bin borrows from the first filled one in an
order of its own, which keeps the estimate as sharp as the filled bins allow.
Only the four lowest bits of each bin are stored, and the share of bins that
agree by chance is taken out of the estimate.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

SHINGLE, BINS, BITS = 5, 512, 4
#: Bins that an empty bin tries before all filled ones are compared.
FIRST = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _orders() -> tuple[np.ndarray, np.ndarray]:
    """For each bin all bins in a random order of its own, and the place of each bin in that order."""
    order = np.argsort(np.random.default_rng(2017).random((BINS, BINS)), axis=1)
    return order[:, :FIRST].copy(), np.argsort(order, axis=1).astype(np.uint16)


def shingle_hashes(text: str, shingle: int = SHINGLE) -> np.ndarray:
    """One 64-bit hash per run of ``shingle`` words; a shorter text is one run."""
    words = text.encode().split() or [b""]
    values = np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)
    size = min(shingle, len(words))
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        hashes = hashes * _MIX + values[i:i + len(hashes)]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def fingerprint(text: str) -> bytes:
    """Fingerprint of a text: ``BITS`` bits for each of ``BINS`` bins. Equal texts have equal ones."""
    hashes = np.sort(shingle_hashes(text))
    bins = (hashes >> np.uint64(55)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[first]
    values = np.zeros(BINS, np.uint8)
    values[filled] = hashes[first] & np.uint64(15)
    if len(filled) < BINS:
        first, place = _orders()
        is_filled = np.zeros(BINS, bool)
        is_filled[filled] = True
        empty = np.flatnonzero(~is_filled)
        hit = is_filled[first[empty]]
        near = hit.any(axis=1)
        values[empty[near]] = values[first[empty[near], hit[near].argmax(axis=1)]]
        rest = empty[~near]
        values[rest] = values[filled[place[rest][:, filled].argmin(axis=1)]]
    return (values[::2] << 4 | values[1::2]).tobytes()


def fingerprints(text: Column | str) -> Column:
    """Fingerprints of a text column; null texts count as empty, and texts without words are all alike."""
    @F.arrow_udf("binary")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "") for t in texts], pa.binary())

    return compute(F.col(text) if isinstance(text, str) else text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share (0 to 1) of shingles that two fingerprinted texts have in common; null if either is."""
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        known = np.array([x.is_valid and y.is_valid for x, y in zip(left, right)], bool)
        pairs = [(x.as_py(), y.as_py()) for x, y, k in zip(left, right, known) if k]
        rows = np.frombuffer(b"".join(x + y for x, y in pairs), np.uint8).reshape(len(pairs), 2, BINS // 2)
        differ = rows[:, 0] ^ rows[:, 1]
        same = ((differ & 15 == 0).sum(axis=1) + (differ >> 4 == 0).sum(axis=1)) / BINS
        out = np.zeros(len(known))
        out[known] = np.clip((same - 2.0**-BITS) / (1 - 2.0**-BITS), 0, 1)
        return pa.array(out, pa.float64(), mask=~known)

    return compare(*(F.col(c) if isinstance(c, str) else c for c in (a, b)))
