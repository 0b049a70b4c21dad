"""Toxicity scores from weak supervision.

Words and word beginnings that occur mostly in texts marked toxic become
voters. A generative label model estimates how often each voter fires on toxic
and on clean texts and how far voters repeat each other, and gives every
training text a probability of being toxic; the marks themselves are only one
more, fallible, voter. A linear classifier trained on those probabilities
scores texts by the voters that fire on them, in any language the marks cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most marked texts to learn from, and most voters.
MAX_TEXTS, MAX_VOTERS = 20_000, 600
#: Correlation from which on two voters are taken to see the same thing.
SAME_EVENT = 0.3
#: Letters of the word beginnings that can vote.
BEGINNING = 5
#: How much oftener a voter has to fire on toxic texts, and the least evidence for
#: that: its toxic texts times the logarithm of the ratio.
MIN_RATIO, MIN_EVIDENCE = 8.0, 10.0


class Voters:
    """Finds which words (``idiot``) and word beginnings (``idiot-``) a text has."""

    def __init__(self, names: list[str]):
        self.names = names
        self.find = ahocorasick.Automaton()
        by_word: dict[str, list[tuple[int, bool]]] = {}
        for i, name in enumerate(names):
            by_word.setdefault(name.removesuffix("-"), []).append((i, name.endswith("-")))
        for word, voters in by_word.items():
            self.find.add_word(word, (len(word), voters))
        self.find.make_automaton()

    def votes(self, text: str) -> list[int]:
        """Numbers of the voters that fire, in ascending order."""
        if not self.names:
            return []
        text, fired = f" {text.lower()} ", set()
        for end, (length, voters) in self.find.iter(text):
            if not text[end - length].isalnum():
                whole = not text[end + 1].isalnum()
                fired.update(i for i, beginning in voters if whole or beginning)
        return sorted(fired)


@dataclass
class ToxicityModel:
    """Voter names with the weights of the linear classifier."""

    names: list[str]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Probability that a text is toxic; null and empty texts get that of a text without votes."""
        names, weights, bias = self.names, self.weights, self.bias

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            voters = Voters(names)
            for batch in batches:
                logits = np.array([weights[voters.votes(t.as_py() or "")].sum() for t in batch]) + bias
                yield pa.array(1 / (1 + np.exp(-logits)), pa.float64())

        return score(F.col(text) if isinstance(text, str) else text)


def find_voters(marked: DataFrame) -> list[str]:
    """Words and word beginnings that tell toxic texts from clean ones in ``marked`` (text, toxic)."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    beginnings = F.transform(
        F.filter(words, lambda w: F.length(w) > BEGINNING),
        lambda w: F.concat(F.substring(w, 1, BEGINNING), F.lit("-")),
    )
    names = F.explode(F.filter(F.array_union(words, beginnings), lambda w: F.length(w) > 1))
    totals = marked.agg(F.sum("toxic").alias("n"), F.count("*").alias("all")).first()
    toxic, clean = totals["n"] or 0, totals["all"] - (totals["n"] or 0)
    ratio = (F.col("on_toxic") + 0.5) / (toxic + 1) / ((F.col("texts") - F.col("on_toxic") + 0.5) / (clean + 1))
    best = (
        marked.select("toxic", names.alias("name")).groupBy("name")
        .agg(F.sum("toxic").alias("on_toxic"), F.count("*").alias("texts"))
        .where((ratio >= MIN_RATIO) & (F.col("on_toxic") * F.log(ratio) >= MIN_EVIDENCE))
        .orderBy((F.col("on_toxic") * F.log(ratio)).desc(), "name").limit(MAX_VOTERS)
    )
    return [r["name"] for r in best.select("name").collect()]


def posterior_labels(votes: np.ndarray, marks: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability that each text is toxic, by a generative model of its votes.

    ``votes`` (texts x voters) is 1 where a voter fires; a voter that does not
    fire abstains. Voters that fire together on toxic texts share their weight,
    so that two voters reading the same word count once. Each round estimates
    every voter's firing rate on toxic and on clean texts and weighs its votes by it.
    """
    together = votes[marks == 1] - votes[marks == 1].mean(axis=0) if marks.any() else votes
    spread = np.sqrt((together**2).sum(axis=0)) + 1e-6
    correlation = together.T @ together / np.outer(spread, spread)
    repeats = np.maximum(1, np.where(correlation > SAME_EVENT, correlation, 0).sum(axis=0))
    evidence = np.column_stack([votes, marks, 1 - marks]).astype(np.float64)
    repeats = np.append(repeats, [1, 1])
    prior = np.clip(marks.mean(), 1e-4, 1 - 1e-4)
    posterior = np.clip(marks.astype(np.float64), 0.01, 0.99)
    for _ in range(rounds):
        on_toxic = (posterior @ evidence + prior) / (posterior.sum() + 1)
        on_clean = ((1 - posterior) @ evidence + prior) / ((1 - posterior).sum() + 1)
        logits = np.log(prior / (1 - prior)) + evidence @ (np.log(on_toxic / on_clean) / repeats)
        posterior = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
    return posterior


def fit_linear(votes: np.ndarray, labels: np.ndarray, penalty: float = 0.03, steps: int = 12) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the bias."""
    x = np.column_stack([votes, np.ones(len(votes))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        weights -= np.linalg.solve(curve, slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from texts of ``docs`` marked in ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_texts`` marked documents are used, picked by a hash of their
    id. Null marks are ignored. Without any mark every text scores 0.5.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    )
    marked = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(picked), "doc_id").repartition("doc_id").persist()
    )
    names = find_voters(marked)

    @F.arrow_udf("array<int>")
    def votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        voters = Voters(names)
        for batch in batches:
            yield pa.array([voters.votes(t.as_py()) for t in batch], pa.list_(pa.int32()))

    rows = marked.select(votes("text").alias("votes"), "toxic").collect()
    marked.unpersist()
    if not rows:
        return ToxicityModel([], np.zeros(0), 0.0)
    fired = np.zeros((len(rows), len(names)), np.float32)
    for i, row in enumerate(rows):
        fired[i, row["votes"]] = 1
    marks = np.array([r["toxic"] for r in rows])
    weights = fit_linear(fired, posterior_labels(fired, marks))
    return ToxicityModel(names, weights[:-1], float(weights[-1]))
