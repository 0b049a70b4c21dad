"""Repeated passages against comparing every window with every other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfline.llm import repeats
from shelfline.llm.repeats import without_repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        runs = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        out.append((bytes(b for b, c in zip(d, covered) if not c), runs))
    return out


def made_up_texts(rng: random.Random) -> list[str]:
    def prose(n):
        return "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [prose(rng.randint(20, 120)) for _ in range(5)]
    texts = [prose(rng.randint(0, 60)) + rng.choice(shared)[rng.randint(0, 9):] + prose(rng.randint(0, 60)) for _ in range(70)]
    copy = prose(200)
    return texts + [copy] * 9 + [copy[:90] + "x" + copy[90:], "a" * 300, "ab" * 80 + "c", "abcdefg " * 30, "", None, "short", prose(3000) * 2]


@pytest.mark.parametrize("seed,crowded", [(1, 64), (2, 64), (3, 2)])
def test_equals_brute_force(spark, docs, monkeypatch, seed, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = made_up_texts(random.Random(seed))
    rows = without_repeats(docs(*texts), length=40).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.gaps) for r in rows] == brute_force(texts, 40)


def test_long_texts_are_searched_in_blocks(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 64)
    found = repeats.stretches(bytes(random.Random(1).choices(range(256), k=1000)), 40, 20)
    assert sum(windows * times for _, windows, times, *_ in found) == 961
    assert all(a[0] + a[1] * a[2] == b[0] for a, b in zip(found, found[1:]))


def test_repeated_ids_and_empty_table(spark):
    schema = "doc_id long, text string, kept int, gaps string"
    text = "".join(random.Random(2).choices("abcdefgh", k=80))
    rows = without_repeats(spark.createDataFrame([(1, text, 1, ""), (1, text, 2, ""), (None, "b" * 39, 3, ""), (None, None, 4, "")], schema), length=40)
    assert sorted(bytes(r.kept) for r in rows.collect()) == [b"", b"", b"", b"b" * 39]
    assert without_repeats(spark.createDataFrame([], schema), length=40).count() == 0


def test_whole_characters_stay():
    data = "aéb€c".encode()
    assert repeats.cut(data, [{"first": 2, "end": 5}], True) == ("aé€c".encode(), 1)
    assert repeats.cut(data, [{"first": 0, "end": 3}, {"first": 3, "end": 4}], True) == ("€c".encode(), 1)
    assert repeats.cut(data, [{"first": 5, "end": 6}], True) == (data, 1)


def test_long_passages_are_joined_and_measured():
    data = b"one two three four five six"
    near = [{"first": 0, "end": 8}, {"first": 4, "end": 14}, {"first": 14, "end": 20}]
    assert repeats.long_passages(data, near, 5, 14, 9) == [{"first": 0, "end": 14}]
    assert repeats.long_passages(data, near, 5, 15, 3) == [{"first": 0, "end": 14}]
    assert repeats.long_passages(data, near, 5, 15, 4) == []
    assert repeats.long_passages(data, near, 6, 10, 9) == [{"first": 4, "end": 14}]
