"""Language identification with string kernels.

Two texts are as alike as the share of their character n-grams, one to three
characters long, that occur in both. Some training texts serve as landmarks
(Nyström's approximation of that kernel), and kernel ridge regression learns one
language against the rest. Since the kernel is a product of presence vectors,
landmarks and regression weights fold into one matrix, and whole batches of
texts are scored by a single matrix product.

The regression only tells the learned languages apart. Whether a text is in any
of them shows in how many of a language's training texts its n-grams occur. Half
of those texts are counted, and the other half, cut to many lengths, shows how
common the n-grams of a text with as many different ones have to be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Presence bits; n-grams are hashed to them.
BITS = 1 << 16
#: Training texts and landmarks for each language.
TEXTS, LANDMARKS = 600, 60
#: Texts scored by one matrix product.
BLOCK = 64
UNKNOWN = "und"
#: Lengths in characters at which likeness is learned, and most characters read for each.
LENGTHS, LENGTH_CHARS = [1 << k for k in range(3, 18)], 1 << 20
#: Standard deviations below the mean likeness at which a text is in no learned language.
DEVIATIONS = 5.0
#: Fewest held-out texts that the deviation at a length is taken from.
MIN_CUTS = 8
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def mark_present(text: str, bits: np.ndarray) -> None:
    """Set the bits of all n-grams of 1 to 3 characters of the lower-case ``text``."""
    chars = np.frombuffer(text.lower().encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    gram = np.zeros(len(chars), np.uint64)
    for n in range(min(3, len(chars))):
        gram = gram[: len(chars) - n] + chars[n:] * _MIX[n]
        bits[(gram * _MIX[0]) >> np.uint64(48)] = 1


def presence(texts: list[str]) -> np.ndarray:
    """One row of presence bits per text, scaled to length 1."""
    bits = np.zeros((len(texts), BITS), np.float32)
    for text, row in zip(texts, bits):
        mark_present(text, row)
    return bits / np.sqrt(np.maximum(bits.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Languages and the matrix that maps presence bits to their scores.

    ``profiles`` has the share of each language's texts that set a bit, and ``least``
    two rows for each language: sizes as in ``likeness``, and the least likeness there.
    """

    languages: list[str]
    weights: np.ndarray
    profiles: np.ndarray
    least: np.ndarray

    def familiar(self, texts: list[str | None]) -> np.ndarray:
        """Whether each text is as like a learned language as texts of its size are; never without letters."""
        out = np.zeros(len(texts), bool)
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        for at in range(0, len(known) if self.languages else 0, BLOCK):
            block = known[at:at + BLOCK]
            sizes, found = likeness([texts[i] for i in block], self.profiles)
            out[block] = (found >= np.column_stack([np.interp(sizes, *points) for points in self.least])).any(axis=1)
        return out

    def is_familiar(self, text: Column | str) -> Column:
        """``familiar`` for a text column."""
        model = self

        @F.arrow_udf("boolean")
        def familiar(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(model.familiar(batch.to_pylist()), pa.bool_())

        return familiar(F.col(text) if isinstance(text, str) else text)

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; null or letterless texts are ``und`` with score 0."""
        best, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        for at in range(0, len(known) if self.languages else 0, BLOCK):
            block = known[at:at + BLOCK]
            found = presence([texts[i] for i in block]) @ self.weights
            scores[block] = np.clip((1 + found.max(axis=1)) / 2, 0, 1)
            for i, k in zip(block, found.argmax(axis=1)):
                best[i] = self.languages[k]
        return best, scores

    def predict(self, text: Column | str) -> Column:
        """Struct of ``lang_pred`` and ``score`` for a text column."""
        model = self

        @F.arrow_udf("struct<lang_pred:string,score:double>")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                languages, scores = model.score(batch.to_pylist())
                yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"])

        return predict(F.col(text) if isinstance(text, str) else text)


def likeness(texts: list[str], profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text (binary logarithm of its bits) and the mean of each profile over its bits."""
    found = presence(texts)
    one = found.max(axis=1)
    return -2 * np.log2(one), found @ profiles * one[:, None]


def profile(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A language's column of ``LanguageModel.profiles`` and its rows of ``least``.

    Held-out texts that are too short for a length are continued with the next ones.
    Texts with more bits than were seen need less likeness.
    """
    counted, rest = texts[::2], texts[1::2]
    share = sum((presence(counted[i:i + BLOCK]) > 0).sum(axis=0) for i in range(0, len(counted), BLOCK)) / len(counted)
    share = share.astype(np.float32)[:, None]
    joined, starts = " ".join(rest), np.cumsum([0, *(len(t) + 1 for t in rest)])[:-1]
    points = [(0.0, 0.0)]
    for length in LENGTHS:
        cut = [joined[a:a + length] for a in starts[: LENGTH_CHARS // length] if a + length <= len(joined)]
        if len(cut) >= MIN_CUTS:
            sizes, found = map(np.concatenate, zip(*(likeness(cut[i:i + BLOCK], share) for i in range(0, len(cut), BLOCK))))
            points.append((max(sizes.mean(), points[-1][0]), found.mean() - DEVIATIONS * found.std()))
    points += [(np.log2(BITS), 0.0)] * (len(LENGTHS) + 2 - len(points))
    return share[:, 0], np.array(points).T


def fit(texts: list[str], languages: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on the landmark approximation of the n-gram kernel.

    The first ``landmarks`` texts of each language are the landmarks.
    """
    if not texts:
        return LanguageModel([], *[np.zeros((BITS, 0), np.float32)] * 2, np.zeros((0, 2, len(LENGTHS) + 2)))
    names = sorted(set(languages))
    at = np.array([names.index(x) for x in languages])
    marks = presence([texts[i] for k in range(len(names)) for i in np.flatnonzero(at == k)[:landmarks]])
    near = np.vstack([presence(texts[i:i + BLOCK]) @ marks.T for i in range(0, len(texts), BLOCK)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-4 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    z = near @ whiten
    target = np.where(at[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Every language weighs the same, however many texts it has.
    weight = (1 / np.bincount(at))[at][:, None]
    solved = np.linalg.solve(z.T @ (z * weight) + ridge * np.eye(z.shape[1]), z.T @ (target * weight))
    profiles, least = zip(*(profile([texts[i] for i in np.flatnonzero(at == k)]) for k in range(len(names))))
    return LanguageModel(names, (marks.T @ (whiten @ solved)).astype(np.float32), np.column_stack(profiles), np.array(least))


def train(docs: DataFrame, texts: int = TEXTS) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of ``docs``.

    For each language at most ``texts`` documents are used, picked by a hash of
    their id; the rows are chosen before any text is moved.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).where(F.col("place") <= texts)
    rows = (
        usable.join(F.broadcast(picked.select("doc_id", "lang")), ["doc_id", "lang"])
        .where(F.col("text").rlike(r"\p{L}")).select("text", "lang", "doc_id").collect()
    )
    rows.sort(key=lambda r: (r["lang"], r["doc_id"], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])
