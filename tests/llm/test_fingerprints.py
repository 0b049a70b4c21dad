"""Estimated likeness against the exact share of common shingles."""

from __future__ import annotations

import random

import pytest

from shelfline.llm.fingerprints import BINS, BITS, fingerprint, fingerprints, likeness


def exact(a: str, b: str) -> float:
    one, two = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split()))
    return len(one & two) / len(one | two)


@pytest.mark.parametrize("words", [12, 60, 500, 5000])
def test_estimates(spark, docs, words):
    rng = random.Random(words)
    pairs = []
    for _ in range(40):
        text = [str(rng.randint(0, 10**6)) for _ in range(words)]
        keep = rng.randint(0, words)
        pairs.append((" ".join(text), " ".join(text[:keep] + [str(rng.randint(0, 10**6)) for _ in range(words - keep)])))
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", likeness(fingerprints("a"), fingerprints("b")).alias("near")).collect()
    errors = [r.near - exact(r.a, r.b) for r in rows]
    spread = 0.05 + 0.5 / words**0.5  # short texts fill few bins
    assert abs(sum(errors) / len(errors)) < spread / 2
    assert max(map(abs, errors)) < 4 * spread


def test_odd_texts(spark, docs):
    rows = docs(None, "", " \n", "one", "one", "word " * 50_000).select("doc_id", fingerprints("text").alias("f")).orderBy("doc_id").collect()
    prints = [bytes(r.f) for r in rows]
    assert prints[0] == prints[1] == prints[2] and prints[3] == prints[4] != prints[0]
    assert {len(p) for p in prints} == {BINS * BITS // 8}
    assert fingerprint("a b c") != fingerprint("a b d")
    nothing = spark.createDataFrame([(None, None)], "a binary, b binary").select(likeness("a", "b")).first()[0]
    assert nothing is None
