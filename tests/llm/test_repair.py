"""The cheapest edits against an exhaustive search. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from shelfline.llm import repair

TURNS = "conv_id long, turn long, role string, text string"
VISIBLE = set(" \t\n\x0b\f\r")


def faults_of(turns):
    out, seen = [], set()
    for role, text in turns:
        visible = [c for c in text if c not in VISIBLE]
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def legal(roles: str) -> bool:
    pairs = roles.removeprefix("s")
    return roles == "" or (pairs != "" and pairs == "ua" * (len(pairs) // 2))


def cheapest(turns):
    """Edits in order of cost, then of letters, until one gives a sound conversation."""
    faults = faults_of(turns)
    queue = [(0, "", 0, ())]
    while queue:
        cost, edits, i, result = heapq.heappop(queue)
        if i == len(turns) and legal("".join(r[:1] or "?" for r, _ in result)):
            return cost, edits, "\n".join(f"{r}:{t}" for r, t in result)
        if len(edits) <= 2 * len(turns) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 2, edits + "I", i, (*result, (role, ""))))
        if i < len(turns):
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, result))
            if faults[i] not in ("blank", "duplicate"):
                left = cost + (faults[i] == "truncated")
                heapq.heappush(queue, (left, edits + "K", i + 1, (*result, turns[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (left + 2, edits + "R", i + 1, (*result, (role, turns[i][1]))))


def search(turns):
    found = repair.Search()
    for (role, _), fault in zip(turns, faults_of(turns)):
        found.add(role[:1] if role[:1] and role[:1] in "sua" else "?", ["", "blank", "duplicate", "truncated"].index(fault))
    cost, edits = found.finish()
    return cost, edits, "\n".join(f"{r}:{t}" for r, t in repair.edited(edits, iter(turns)))


def test_search():
    rng = random.Random(13)
    for _ in range(1500):
        turns = [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["a.", "b", "c!", " ", "d?", "e."])) for _ in range(rng.randrange(5))]
        assert search(turns) == cheapest(turns), turns


def test_steps_on_disk(monkeypatch):
    turns = [("user", f"{i}.") for i in range(70_000)]
    expected = search(turns)
    monkeypatch.setattr(repair, "IN_MEMORY", 1000)
    assert search(turns) == expected and expected[0] == 2 * 70_000 // 2 and len(expected[1]) >= 70_000


@pytest.mark.parametrize("batch", [3, 10_000])
def test_conversations(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rng = random.Random(7)
    rows = [(c, rng.choice([None, 0, 1, 2, 5, 9]), rng.choice(["user", "assistant", "system", None]), rng.choice(["a.", "b", None, " \t", "d?"]))
            for c in (1, 2, 3, 4, None, 2**60 + 1) for _ in range(rng.randrange(1, 5))]
    table = spark.createDataFrame(rows, TURNS).withColumn("fault", F.lit("a further column"))
    found = {r.conv_id: r for r in repair.reports(table).collect()}
    mended = repair.mended(table).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    assert found.keys() == {r[0] for r in rows}
    for conv_id, report in found.items():
        own = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id)
        turns = [(r, x) for _, _, r, x in own]
        cost, audit, text = cheapest(turns)
        assert (report.cost, report.audit, report.checksum) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert "\n".join(f"{r.role}:{r.text}" for r in sorted((r for r in mended if r.conv_id == conv_id), key=lambda r: r.turn)) == text
        assert [report.blank, report.duplicate, report.truncated] == [faults_of(turns).count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t for known, t, _, _ in own if known}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [r[:1] for r, _ in turns]
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_no_turns(spark):
    assert repair.reports(spark.createDataFrame([], TURNS)).count() == 0
