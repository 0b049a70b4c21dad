"""Packing keeps every token, overfills nothing and wastes little."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfline.llm.packing import cut_points, pack, plan, token_pieces


def test_cut_points():
    assert [cut_points(n, 4) for n in (1, 4, 5, 8, 9)] == [[0], [0], [0, 1], [0, 4], [0, 1, 5]]


@pytest.mark.parametrize("seed", range(12))
def test_plan_places_each_piece_once_without_overlap(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 30, 64])
    counts = {n: rng.choice([0, 1, 2, 9, 50]) for n in range(1, capacity + 1)}
    numbers = {n: set() for n in counts}
    filled: dict[int, list[tuple[int, int]]] = {}
    for length, first, pieces, sequence, offset in plan(counts, capacity):
        for i in range(pieces):
            assert first + i not in numbers[length]
            numbers[length].add(first + i)
            filled.setdefault(sequence + i, []).append((offset, length))
    assert all(numbers[n] == set(range(c)) for n, c in counts.items())
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    total = sum(n * c for n, c in counts.items())
    least = max(total / capacity, sum(c for n, c in counts.items() if 2 * n > capacity))
    assert len(filled) <= 1.1 * least + 2


def test_documents(spark, docs):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["alpha", "beta", "Gamma!", "δ"], k=rng.randint(0, 90))) for _ in range(60)] + [None, "", "same text"] * 3
    pieces = token_pieces(docs(*texts), capacity=32).cache()
    rows = pack(pieces, capacity=32).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.token_ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == cut_points(len(ids), 32)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 32
    assert pack(pieces.limit(0), capacity=32).count() == 0
