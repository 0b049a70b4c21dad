"""Quality rules with an isolation forest over rule statistics.

Every text gets the counts that quality rules look at: words, symbols, repeated
lines, repeated eight-word windows and so on. Fixed limits reject texts that are
too short or too repetitive. For the others an isolation forest measures how few
random splits set a text's statistics apart from the rest, and a cut-off
calibrated on labelled documents turns that into a verdict. The forest sees all
statistics, each in units of its spread among good documents, and splits most
where texts lie furthest apart. So a text that is odd in one way stands out,
however few others are odd in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from .tables import stored

#: Words in a window that counts as repeated when it is found twice.
WINDOW = 8
#: Limits of the fixed rules: fewest words, and most percent of words in repeated windows.
MIN_WORDS, MAX_REPEATED = 20, 30
#: Trees of the forest, documents that a tree has at least if there are as many, and most splits above a leaf.
#: Trees of more splits set single odd documents apart, but not many of one kind.
TREES, TREE_TEXTS, HEIGHT = 100, 256, 6
#: Most good documents that the cut-off may reject.
MAX_LOSS = 0.002

#: Shares are taken over this many more characters, words and lines than a text has,
#: so that chance moves those of a short text no more than those of a long one.
MORE_CHARS, MORE_WORDS, MORE_LINES = 300, 60, 5
#: A statistic's spread is the range of good documents without this share at either end, and at least ``LEAST_SPREAD``.
TAIL, LEAST_SPREAD = 0.001, 0.01

_CHARACTERS = np.zeros((256, 6))
_CHARACTERS[:, 0] = (np.arange(256) & 0xC0) != 0x80  # first bytes of characters
_CHARACTERS[[*range(9, 14), 32], 1] = 1  # white space
_CHARACTERS[[*b"#*$%&|<>"], 2] = 1  # symbols
_CHARACTERS[[*range(65, 91)], 3] = 1  # capitals
_CHARACTERS[[*range(48, 58)], 4] = 1  # digits
_CHARACTERS[[*b"!?.,;:"], 5] = 1  # punctuation

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbols", "capitals", "digits", "punctuation", "word_length", "distinct_words", "dup_lines", "repeated_words"]
_TYPE = "struct<" + ",".join([f"{c}:bigint" for c in COUNTS] + [f"{s}:double" for s in SHARES]) + ">"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    values = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    gram = np.zeros(n, np.uint64)
    for i in range(window):
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + values[i:i + n]
    order = np.argsort(gram, kind="stable")
    same = gram[order][1:] == gram[order][:-1]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    found = np.union1d(order[1:][same], order[:-1][same])
    edges[found] += 1
    edges[found + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def statistics(text: str) -> tuple:
    """The values of ``COUNTS`` and ``SHARES``; words are runs without ASCII white space."""
    data = text.encode()
    words = data.split()
    n = len(words)
    chars, spaces, symbols, capitals, digits, punctuation = (
        np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CHARACTERS
    )
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    letters, repeats, repeated = chars - spaces, len(lines) - len(set(lines)), repeated_words(words)
    return (
        n, int(letters), int(symbols), repeats, repeated,
        *(count / (letters + MORE_CHARS) for count in (symbols, capitals, digits, punctuation)),
        (letters + MORE_CHARS) / (n + MORE_WORDS), len(set(words)) / (n + MORE_WORDS),
        repeats / (len(lines) + MORE_LINES), repeated / (n + MORE_WORDS),
    )


def with_statistics(docs: DataFrame, text: str = "text", into: str = "rules") -> DataFrame:
    """``docs`` with a struct of rule statistics; a null text counts as empty."""
    @F.arrow_udf(_TYPE)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = zip(*(statistics(t.as_py() or "") for t in batch)) if len(batch) else [[]] * len(COUNTS + SHARES)
            kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(SHARES)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], COUNTS + SHARES)

    return docs.withColumn(into, measure(text))


def fails_rules(rules: str = "rules") -> Column:
    """Whether the fixed limits reject a text."""
    n, repeated = F.col(f"{rules}.n_words"), F.col(f"{rules}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n)


@dataclass
class IsolationForest:
    """Random split trees, stored level by level: node k has children 2k+1 and 2k+2."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    texts: int

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row: near 1 if few splits isolate it, under 0.5 if ordinary."""
        total = np.zeros(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                value = rows[np.arange(len(rows)), np.maximum(feature[node], 0)]
                node = np.where(inner, 2 * node + 1 + (value > split[node]), node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / max(_path(self.texts), 1))


def _path(n: int) -> float:
    """Average depth at which a random tree isolates one of ``n`` rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow(rows: np.ndarray, trees: int = TREES, seed: int = 7) -> IsolationForest:
    """Grow ``trees`` trees on all ``rows``, until rows are alone or ``HEIGHT`` splits lie above them.

    A column is split as often as its range asks for, compared with the others' ranges.
    """
    random, size = np.random.default_rng(seed), 2 ** (HEIGHT + 1) - 1
    feature, split, depth = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
    for tree in range(trees):
        nodes = [(0, rows, 0)]
        while nodes:
            k, held, level = nodes.pop()
            low, high = (held.min(axis=0), held.max(axis=0)) if len(held) else (np.zeros(1), np.zeros(1))
            wide = high - low
            if level == HEIGHT or not wide.any():
                depth[tree, k] = level + _path(len(held))
                continue
            f = feature[tree, k] = random.choice(len(wide), p=wide / wide.sum())
            cut = split[tree, k] = random.uniform(low[f], high[f])
            nodes += [(2 * k + 1, held[held[:, f] <= cut], level + 1), (2 * k + 2, held[held[:, f] > cut], level + 1)]
    return IsolationForest(feature, split, depth, len(rows))


def grow_from_all(passing: DataFrame, spread: np.ndarray) -> IsolationForest:
    """Grow a forest from all documents in ``passing`` (doc_id, rules): they are dealt to the trees, each of which is a group.

    In a small table a document goes to several trees, so that each has ``TREE_TEXTS`` or all of them.
    """
    n = passing.count()
    copies = min(TREES, -(-TREES * TREE_TEXTS // n))

    def tree(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        grown = grow(docs[SHARES].to_numpy() / spread, trees=1, seed=key[0])
        return pd.DataFrame({"feature": [grown.feature[0]], "split": [grown.split[0]], "depth": [grown.depth[0]]})

    first = F.xxhash64("doc_id", "rules")
    dealt = passing.select("rules.*", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(copies - 1)), lambda i: F.pmod(F.pmod(first, F.lit(TREES)) + i, F.lit(TREES))
    )).alias("tree")).select("tree", *SHARES)
    trees = dealt.groupBy("tree").applyInPandas(tree, "feature array<int>, split array<double>, depth array<double>").collect()
    return IsolationForest(*(np.array([t[c] for t in trees]) for c in ("feature", "split", "depth")), n * copies // len(trees))


@dataclass
class QualityModel:
    """A forest over ``SHARES`` in units of their spread, and the anomaly score above which a text is rejected."""

    forest: IsolationForest | None = None
    spread: np.ndarray | float = 1.0
    cutoff: float = 1.0

    def anomaly(self, rules: str = "rules") -> Column:
        """Anomaly score of a statistics struct; 0 if there was nothing to learn from."""
        forest, spread = self.forest, self.spread

        @F.arrow_udf("double")
        def score(*shares: pa.Array) -> pa.Array:
            rows = np.column_stack([s.to_numpy(zero_copy_only=False) for s in shares])
            return pa.array(forest.anomaly(rows / spread) if forest else np.zeros(len(rows)), pa.float64())

        return score(*(F.col(f"{rules}.{s}") for s in SHARES))


def around_quantiles(values: DataFrame, n: int, shares: list[float]) -> np.ndarray:
    """Exact quantiles of each column in ``values``, which has ``n`` rows (column, value) of every column.

    Returns, per share and column, the nearest values below and above the quantile.
    """
    # Many documents share a value such as 0; the id deals them out to several tasks.
    own = values.withColumn("tie", F.monotonically_increasing_id())
    ordered = number_rows(own, [F.col("column"), F.col("value"), F.col("tie")], "place", start=0)
    places = [[int(np.floor(s * (n - 1))), int(np.ceil(s * (n - 1)))] for s in shares]
    inside = F.col("place") % n
    found = ordered.where(inside.isin(sum(places, []))).select("column", inside.alias("place"), "value").collect()
    value = {(r["column"], r["place"]): r["value"] for r in found}
    columns = sorted({c for c, _ in value})
    return np.array([[[value[c, place] for place in pair] for c in columns] for pair in places])


def train(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Grow the forest on ``measured`` documents (doc_id, rules) and calibrate it on ``labels`` (doc_id, quality).

    Both use all documents that pass the fixed rules. The labelled ones decide how
    far good documents spread and, with ``MAX_LOSS``, where the cut-off lies.
    Without both good and bad labels nothing is rejected.
    """
    passing = measured.where(~fails_rules()).select("doc_id", "rules")
    marks = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    known = stored(passing.join(marks, "doc_id").select("quality", "rules"), "quality_known")
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return QualityModel()
    good, n = known.where("quality = 1"), sizes[1]
    shares = good.select(F.posexplode(F.array(*(f"rules.{s}" for s in SHARES))).alias("column", "value"))
    low, high = around_quantiles(shares, n, [TAIL, 1 - TAIL]).mean(axis=2)
    spread = np.maximum(high - low, LEAST_SPREAD)
    model = QualityModel(grow_from_all(passing, spread), spread)
    anomalies = good.select(F.lit(0).alias("column"), model.anomaly().alias("value"))
    model.cutoff = float(around_quantiles(anomalies, n, [1 - MAX_LOSS])[0, 0, 1])
    return model


def judged(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with ``base_failed`` (fixed rules), ``anomaly`` and ``kept`` (passes both)."""
    return (
        measured.withColumn("base_failed", fails_rules()).withColumn("anomaly", model.anomaly())
        .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= model.cutoff))
    )
