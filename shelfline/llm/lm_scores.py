"""Scoring documents by how much more a target text model expects them than a general one.

Two bigram models over the same byte-level BPE vocabulary are counted, one on the
documents of a target set and one on all documents, with the counts of the second
scaled to the size of the first, so that smoothing treats both alike. A document's
score is the mean difference of the two models' losses per token. Its own tokens
are left out of the counts that judge it.

Counts are exact and cover every token of every document. The table of token pairs
grows with the documents, so no process holds it: documents are scored in chunks,
and each chunk gets the counts of the pairs that occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .packing import encoded_fast
from .tables import stored

#: Token ids as they are kept; a vocabulary has at most 65,536 tokens.
IDS = np.dtype("<u2")

#: Tokens of a chunk of documents; only a longer document makes a larger one.
CHUNK = 1 << 21
#: Tokens that the single-token probability counts for after each token.
SMOOTHING = 50.0


def pairs(ids: np.ndarray, vocabulary: int) -> np.ndarray:
    """Each token with the one before it, as ``before << 32 | token``.

    The first token follows the number after the last of the vocabulary.
    """
    after = ids.astype(np.int64)
    return np.concatenate([[vocabulary], after[:-1]])[: len(after)] << 32 | after


def _short(token_ids: Column) -> Column:
    """Packed 32-bit ids in ``IDS``."""
    @F.arrow_udf("binary")
    def shorten(packed: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(ids.as_py(), "<u4").astype(IDS).tobytes() for ids in packed], pa.binary())

    return shorten(token_ids)


def _chunk(tokens: Column) -> Column:
    """Numbers the chunks that rows with so many tokens form, in the order of the rows."""
    @F.arrow_udf("bigint")
    def number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first, passed = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = passed + np.cumsum(batch.to_numpy(zero_copy_only=False), dtype=np.int64)
            passed = int(ends[-1]) if len(ends) else passed
            yield pa.array(first + ends // CHUNK, pa.int64())

    return number(tokens)


def _count(vocabulary: int):
    """Counts the pairs of each chunk; a chunk that several tasks read gets rows from each."""
    def counted(chunk: int, held: list[np.ndarray], aimed: list[bool]) -> Iterator[pa.RecordBatch]:
        found, at = np.unique(np.concatenate(held), return_inverse=True)
        general = np.bincount(at, minlength=len(found))
        target = np.bincount(at, np.repeat(aimed, list(map(len, held))), len(found)).astype(np.int64)
        for rows in np.array_split(np.arange(len(found)), len(found) // 100_000 + 1):
            columns = [np.full(len(rows), chunk), found[rows], general[rows], target[rows]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["chunk", "pair", "general", "target"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held, aimed = 0, [], []
        for batch in batches:
            for chunk, target, ids in zip(batch["chunk"].to_pylist(), batch["target"].to_pylist(), batch["token_ids"]):
                if held and chunk != last:
                    yield from counted(last, held, aimed)
                    held, aimed = [], []
                last = chunk
                held.append(pairs(np.frombuffer(ids.as_py(), IDS), vocabulary))
                aimed.append(target)
        if held:
            yield from counted(last, held, aimed)

    return run


def _own(found: np.ndarray) -> np.ndarray:
    """How often each value occurs in its array."""
    _, at, times = np.unique(found, return_inverse=True, return_counts=True)
    return times[at]


@dataclass
class Models:
    """Counts of both models: row 0 for all documents, row 1 for the target set.

    ``singles`` counts each token of the vocabulary and then, behind those, each
    token (and the start of a text) as the one before another.
    """

    singles: np.ndarray
    vocabulary: int

    def losses(self, ids: np.ndarray, target: bool, known: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
        """Mean loss per token under the general and the target model, without the document's own counts.

        ``known`` holds pairs in ascending order, among them all of the document, and ``counts`` (2 x pairs) theirs.
        """
        found = pairs(ids, self.vocabulary)
        after, before = found & 0xFFFFFFFF, self.vocabulary + (found >> 32)
        own = np.stack([_own(f) for f in (found, after, before)])
        at = np.searchsorted(known, found)
        totals = self.singles[:, :self.vocabulary].sum(axis=1)
        scale = min(1.0, totals[1] / max(totals[0], 1)) or 1.0
        out = []
        for row, part in ((0, scale), (1, 1.0)):
            mine = row == 0 or target
            pair, single, context = (np.stack([counts[row][at], self.singles[row][after], self.singles[row][before]]) - own * mine) * part
            alone = (single + 1) / ((totals[row] - len(ids) * mine) * part + self.vocabulary)
            out.append(float(-np.log((pair + SMOOTHING * alone) / (context + SMOOTHING)).mean()))
        return out[0], out[1]

    def score(self, docs: pa.Table, counted: pa.Table) -> pa.Table:
        """``doc_id``, ``n_tokens`` and both losses of a chunk's documents; losses are null without tokens."""
        known, general, target = (counted[c].to_numpy() for c in ("pair", "general", "target"))
        order = np.argsort(known)
        known, counts = known[order], np.stack([general, target])[:, order]
        texts = [np.frombuffer(ids.as_py(), IDS) for ids in docs["token_ids"]]
        losses = [self.losses(i, t, known, counts) if len(i) else (None, None) for i, t in zip(texts, docs["target"].to_pylist())]
        columns = [pa.array(c, pa.float64()) for c in zip(*losses)] or [pa.array([], pa.float64())] * 2
        return pa.table([docs["doc_id"], pa.array(list(map(len, texts)), pa.int64()), *columns], ["doc_id", "n_tokens", "general_loss", "target_loss"])


def difference_scores(docs: DataFrame, target_ids: DataFrame, vocabulary: int = 50_257) -> DataFrame:
    """``doc_id``, ``n_tokens``, both losses and ``score`` for every row of ``docs`` (doc_id, text).

    ``target_ids`` names the documents (doc_id) of the target set. ``score`` is the
    general loss minus the target loss: above 0 for texts that resemble the target
    set more than the average document. A text without tokens (null or empty) scores 0.
    """
    aimed = target_ids.select("doc_id").where("doc_id is not null").distinct().withColumn("target", F.lit(True))
    # The target set grows with the documents, so it is never sent to every task.
    encoded = (
        docs.select("doc_id", "text").join(aimed.hint("merge"), "doc_id", "left")
        .select("doc_id", F.coalesce("target", F.lit(False)).alias("target"), _short(encoded_fast("text")).alias("token_ids"))
    )
    tokens = stored(encoded.withColumn("chunk", _chunk((F.length("token_ids") / IDS.itemsize).cast("long"))), "tokens")
    counted = stored(
        tokens.select("chunk", "target", "token_ids").mapInArrow(_count(vocabulary), "chunk long, pair long, general long, target long"), "pairs"
    )
    places = F.array(F.col("pair").bitwiseAND(0xFFFFFFFF), vocabulary + F.shiftright("pair", 32))
    summed = (
        counted.select(F.explode(places).alias("place"), "general", "target")
        .groupBy("place").agg(F.sum("general").alias("general"), F.sum("target").alias("target")).toArrow()
    )
    singles = np.zeros((2, 2 * vocabulary + 1), np.int64)
    for row, name in enumerate(("general", "target")):
        singles[row][summed["place"].to_numpy()] = summed[name].to_numpy()

    everywhere = Window.partitionBy("pair")
    totals = counted.select("chunk", "pair", *(F.sum(c).over(everywhere).alias(c) for c in ("general", "target")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    model = Models(singles, vocabulary)
    scored = tokens.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        lambda texts, known: model.score(texts, known), f"doc_id {kind}, n_tokens long, general_loss double, target_loss double"
    )
    return scored.withColumn("score", F.coalesce(F.col("general_loss") - F.col("target_loss"), F.lit(0.0)))
