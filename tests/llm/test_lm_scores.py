"""Bigram losses against a plain count, and separation of two kinds of text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfline.llm import lm_scores
from shelfline.llm.bpe import default_ranks
from shelfline.llm.lm_scores import SMOOTHING, difference_scores
from shelfline.llm.packing import _encoding


def plain_losses(texts: list[list[int]], aimed: int, i: int, vocabulary: int) -> tuple[float, ...]:
    """Both losses of text ``i``, counted on the other texts; the first ``aimed`` ones are the target set."""
    sizes, want = [sum(map(len, texts)), sum(map(len, texts[:aimed]))], []
    for others, part in ((texts[:i] + texts[i + 1:], sizes[1] / sizes[0]), ([t for j, t in enumerate(texts[:aimed]) if j != i], 1.0)):
        found = [p for t in others for p in zip([vocabulary, *t[:-1]], t)]
        pairs, befores, afters = Counter(found), Counter(x for x, _ in found), Counter(y for _, y in found)
        loss = 0
        for a, b in zip([vocabulary, *texts[i][:-1]], texts[i]):
            alone = (part * afters[b] + 1) / (part * len(found) + vocabulary)
            loss -= np.log((part * pairs[a, b] + SMOOTHING * alone) / (part * befores[a] + SMOOTHING))
        want.append(loss / len(texts[i]))
    return tuple(want)


@pytest.mark.parametrize("letters, length, chunk", [("ab", 30, 1 << 21), ("abcdefghijklmnopqrstuvwxyz", 3000, 1 << 21), ("abcdefghijklmnopqrstuvwxyz", 3000, 10_000)])
def test_losses_equal_a_plain_count(spark, docs, monkeypatch, letters, length, chunk):
    """Also with some 200,000 different pairs, and with documents in many chunks."""
    monkeypatch.setattr(lm_scores, "CHUNK", chunk)
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(rng.randint(1, length))) for _ in range(80)]
    ids = [_encoding(default_ranks()).encode(t) for t in texts]
    table = docs(*texts)
    rows = {r.doc_id: r for r in difference_scores(table, table.where("doc_id < 30")).collect()}
    assert [rows[i].n_tokens for i in range(80)] == list(map(len, ids))
    for i in (0, 29, 30, 79):
        assert (rows[i].general_loss, rows[i].target_loss) == pytest.approx(plain_losses(ids, 30, i, 50_257), rel=1e-6)


def test_target_texts_score_higher(spark, docs):
    rng = random.Random(2)
    kinds = ["the quiet river ran past the old mill".split(), "buy cheap watches now click here fast".split()]
    table = docs(*(" ".join(rng.choices(kinds[i % 2], k=40)) for i in range(120)), None, "")
    rows = difference_scores(table, table.where("doc_id < 60 and doc_id % 2 = 0").union(table.where("doc_id = 0"))).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == 122 and scores[120] == scores[121] == 0
    assert min(scores[i] for i in range(0, 120, 2)) > max(scores[i] for i in range(1, 120, 2))
    assert difference_scores(table.limit(0), table).count() == 0
