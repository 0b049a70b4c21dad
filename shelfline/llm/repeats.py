"""Removing byte passages that occur more than once, in one text or across texts.

A passage counts as repeated if ``length`` bytes of it also start anywhere else.
Every window of that length is filed under one of its grams, the one with the
smallest hash, so equal windows share a gram. Windows with the same gram form a
stretch. Stretches that occur twice are repeated as they are; among the different
stretches of one gram a suffix array, built by induced sorting for a shard of
grams at a time, finds the windows they have in common. Only those stretches'
bytes move between machines before the final cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .suffixes import permuted_common_prefixes, suffix_array
from .tables import stored

#: Window starts handled at a time within a text, and bytes of one suffix array.
BLOCK, SHARD = 1 << 20, 1 << 19
#: Different stretches of one gram from which on they are filed again under longer grams.
CROWDED = 64
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones((2, 1), np.uint64)


def _powers(n: int) -> np.ndarray:
    """Powers of an odd number and of its inverse modulo 2**64."""
    global _POWERS
    if _POWERS.shape[1] < n:
        factors = np.empty((2, max(n, 1 << 17)), np.uint64)
        factors[:, 0] = 1
        factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _POWERS = np.multiply.accumulate(factors, axis=1)
    return _POWERS


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` bytes at each position."""
    up, down = _powers(len(data))[:, : len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _first_minimum(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of ``width`` hashes from each position on; the first one of equals."""
    n = len(hashes) - width + 1
    place = np.uint64(BLOCK * 2 - 1)
    ranked = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & place).astype(np.int64)


def stretches(data: bytes, length: int, gram: int) -> list[tuple[int, int, int, int, int]]:
    """The stretches of a text, filed under grams of ``gram`` bytes, as (start, windows, times, gram, content).

    ``times`` equal stretches that follow each other, as in a text that repeats
    a few characters, are one entry.
    """
    out: list[tuple[int, int, int, int, int]] = []
    values = np.frombuffer(data, np.uint8)
    for at in range(0, len(data) - length + 1, BLOCK):
        part = values[at:at + BLOCK + length - 1]
        hashes = gram_hashes(part, gram)
        least = _first_minimum(hashes, length - gram + 1)
        cuts = np.flatnonzero(np.diff(least)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(least))
        for start, end, key in zip((starts + at).tolist(), (ends + at).tolist(), hashes[least[starts]].view(np.int64).tolist()):
            content = xxh3_64_intdigest(data[start:end + length - 1]) - (1 << 63)
            if out and out[-1][1] == end - start and out[-1][3:] == (key, content):
                first, windows, times, *_ = out[-1]
                out[-1] = (first, windows, times + 1, key, content)
            else:
                out.append((start, end - start, 1, key, content))
    return out


def shared_windows(parts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each part the ranges of window starts whose ``length`` bytes occur elsewhere in ``parts``."""
    sizes = np.array([len(p) + 1 for p in parts])
    text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64) + 2
    first = np.cumsum(sizes) - sizes
    text[first + sizes - 1] = 1
    text = np.append(text, 0)
    before, common = permuted_common_prefixes(text, suffix_array(text), length)
    hits = np.flatnonzero(common >= length)
    marked = np.zeros(len(text) + 1, np.int8)
    marked[hits] = marked[before[hits]] = 1
    out = []
    for at, size in zip(first, sizes):
        # Later starts would run on into the next part.
        edges = np.flatnonzero(np.diff(marked[at:at + size - length], prepend=0, append=0))
        out.append([(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])])
    return out


def _sharded(length: int):
    """Runs suffix arrays over (gram, content, part) rows sorted by gram, whole grams at a time."""
    def solve(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        rows = [(g, c, *w) for (g, c, _), found in zip(held, shared_windows([p for *_, p in held], length)) for w in found]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["gram", "content", "first", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield solve(held)

    return run


def _stretches_of(data: Column, length: int, gram: int) -> Column:
    """``stretches`` as a column: an array of structs."""
    names, kinds = ["start", "windows", "times", "gram", "content"], [pa.int32()] * 3 + [pa.int64()] * 2

    @F.arrow_udf("array<struct<start:int,windows:int,times:int,gram:bigint,content:bigint>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [stretches(t.as_py(), length, gram) for t in batch]
            columns = list(zip(*(s for f in found for s in f))) or [[]] * 5
            rows = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), rows)

    return find(data)


def repeated_windows(rows: DataFrame, length: int, gram: int) -> DataFrame:
    """Ranges ``first`` to ``end`` of window starts in ``data`` that occur twice in ``rows`` (row, data).

    Where very many different stretches share a gram, as at the edge of a passage
    that a large part of all texts quote, they are filed again under longer grams,
    at last under the windows themselves.
    """
    found = stored(rows.select("row", F.inline(_stretches_of(F.col("data"), length, gram))), "stretches")
    contents = found.groupBy("gram", "content").agg(
        F.sum("times").alias("times"), F.min(F.struct("row", "start", "windows")).alias("sample")
    )
    grams = found.groupBy("gram").agg(
        F.sum("times").alias("all"), (F.min("content") != F.max("content")).alias("differ")
    ).where(F.col("all") > 1)
    contents = stored(contents.join(grams.drop("all"), "gram"), "repeated-grams")
    windows = contents.where(F.col("times") > 1).select("gram", "content", F.lit(0).alias("first"), F.col("sample.windows").alias("end"))

    if gram < length:
        # One sample of every stretch that shares its gram with a different one.
        differing = contents.where("differ")
        crowds = differing.groupBy("gram").agg((F.count("*") > CROWDED).alias("crowded"))
        wanted = differing.join(crowds, "gram").select("sample.*", "gram", "content", "crowded")
        wanted = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "gram", "content", "crowded")).alias("wanted"))
        samples = stored(
            rows.join(wanted, "row").select("data", F.inline("wanted")).select(
                "gram", "content", "crowded", F.substring("data", F.col("start") + 1, F.col("windows") + length - 1).alias("part")
            ), "shared-grams"
        )
        matched = (
            samples.where(~F.col("crowded")).select("gram", "content", "part")
            .repartition("gram").sortWithinPartitions("gram", "content")
            .mapInArrow(_sharded(length), "gram bigint, content bigint, first int, end int")
        )
        windows = windows.union(matched)
        crowded = samples.where("crowded").select(F.struct("gram", "content").alias("row"), F.col("part").alias("data"))
        if not crowded.isEmpty():
            longer = 7 * length // 8 if gram < 7 * length // 8 else length
            windows = windows.union(repeated_windows(crowded, length, longer).select("row.*", "first", "end"))

    # A stretch that follows itself ``times`` times is repeated as a whole.
    return found.join(windows, ["gram", "content"]).select(
        "row", (F.col("start") + F.col("first")).alias("first"),
        (F.col("start") + F.col("windows") * (F.col("times") - 1) + F.col("end")).alias("end"),
    )


def repeated_passages(rows: DataFrame, length: int = 400, gram: int | None = None) -> DataFrame:
    """Columns ``row`` and ``passages`` for the rows of ``rows`` (row, data) with repeats.

    ``row`` must be unique. Passages are structs of first and end byte, in
    order; they may overlap. A shorter ``gram`` (default: half the length) means
    fewer and longer stretches, of which more are compared by suffix array.
    """
    windows = repeated_windows(rows.where(F.length("data") >= length), length, gram or length // 2)
    passage = F.struct("first", (F.col("end") + length - 1).alias("end"))
    return windows.groupBy("row").agg(F.sort_array(F.collect_set(passage)).alias("passages"))


def long_passages(data: bytes, passages: list[dict], window: int, length: int, words: int) -> list[dict]:
    """The passages of at least ``length`` bytes or ``words`` words; words at the edges count even if partly covered.

    Passages are first joined where every ``window`` bytes across them are repeated too.
    """
    joined: list[dict] = []
    for passage in passages:
        if joined and passage["first"] <= joined[-1]["end"] - window + 1:
            joined[-1]["end"] = max(joined[-1]["end"], passage["end"])
        else:
            joined.append(dict(passage))
    return [p for p in joined if p["end"] - p["first"] >= length or len(data[p["first"]:p["end"]].split()) >= words]


def cut(data: bytes, passages: list[dict], whole_characters: bool = False) -> tuple[bytes, int]:
    """``data`` without its passages, and the number of separate gaps that leaves.

    With ``whole_characters`` a UTF-8 character that is only partly covered stays.
    """
    gaps: list[list[int]] = []
    for passage in passages:
        if gaps and passage["first"] <= gaps[-1][1]:
            gaps[-1][1] = max(gaps[-1][1], passage["end"])
        else:
            gaps.append([passage["first"], passage["end"]])
    kept, at = [], 0
    for first, end in gaps:
        while whole_characters and first < len(data) and data[first] & 0xC0 == 0x80:
            first += 1
        while whole_characters and end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        kept.append(data[at:first])
        at = max(first, end)
    return b"".join([*kept, data[at:]]), len(gaps)


def without_repeats(
    docs: DataFrame, text: str = "text", length: int = 400, key: str = "doc_id", whole_characters: bool = False,
    kept: str = "kept", gaps: str = "gaps", words: int | None = None,
) -> DataFrame:
    """``docs`` with the bytes left of ``text`` in column ``kept`` and the number of separate passages removed in ``gaps``.

    Every byte covered by ``length`` bytes that also start anywhere else, in the
    same text or another, is removed, first occurrences included; matches are
    judged on the input. With ``whole_characters`` what is left is valid text:
    characters that are only partly covered stay. A null text counts as empty. ``key`` need not be unique:
    rows with equal key and text are alike. Existing columns of the two names
    are replaced.

    With ``words``, repeated passages of that many words go too, though they are
    shorter than ``length``. The search then looks for half of ``length``: a passage
    counts if every ``length // 2`` bytes of it occur elsewhere and it has
    ``length`` bytes or ``words`` words.
    """
    window, gram = (length // 2, length // 8) if words else (length, length // 2)

    @F.arrow_udf("struct<kept:binary,gaps:int>")
    def remove(data: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = []
        for d, found in zip(data.to_pylist(), passages.to_pylist()):
            if d is not None and words:
                found = long_passages(d, found, window, length, words)
            pairs.append(cut(d, found, whole_characters) if d is not None else (None, 0))
        left, number = zip(*pairs) if pairs else ([], [])
        return pa.StructArray.from_arrays([pa.array(left, pa.binary()), pa.array(number, pa.int32())], ["kept", "gaps"])

    data = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    row = F.unhex(F.md5(F.concat_ws(":", F.col(key).cast("string"), F.col(text))))
    passages = repeated_passages(docs.select(row.alias("row"), data.alias("data")), window, gram)
    joined = docs.drop(kept, gaps).withColumn("_row", row).join(
        passages.select(F.col("row").alias("_row"), F.col("passages").alias("_passages")), "_row", "left"
    )
    # Texts without repeats stay as they are and never leave the JVM.
    left = remove(F.when(F.col("_passages").isNotNull(), data), "_passages")
    return joined.withColumn("_left", left).withColumn(kept, F.coalesce("_left.kept", data)).withColumn(
        gaps, F.col("_left.gaps")
    ).drop("_row", "_passages", "_left")
