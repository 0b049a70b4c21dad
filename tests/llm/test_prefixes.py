"""The trie against a plain one of whole conversations. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfline.llm import prefixes
from shelfline.llm.prefixes import NODE, end_checksums, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(rows, forks):
    """Each node as in the operator, keyed by its smallest conversation and depth."""
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    whole = {}
    for c, turns in own.items():
        base, head = forks.get(c, (None, 0))
        whole[c] = tuple(own.get(base, [])[:head] + turns[head:])
    members = defaultdict(list)
    for c, turns in sorted(whole.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(whole[c]) == len(node))
        out[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(turns, forks=None):
    nodes, ends = prefix_trie(turns, forks)
    rows = nodes.join(end_checksums(ends), NODE, "left").withColumn("checksum", F.coalesce("checksum", F.sha2(F.lit(""), 256))).collect()
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.checksum) for r in rows}


@pytest.mark.parametrize("seed", range(3))
def test_forks(spark, monkeypatch, seed):
    monkeypatch.setattr(prefixes, "STRETCH", 3)
    rng = random.Random(seed)
    rows = [(c, t if rng.random() < 0.9 else None, rng.choice(["user", "assistant", None]), rng.choice(["a b", "c", None, " d  e f"]))
            for c in rng.sample(range(60), 25) for t in range(rng.randrange(1, 9))]
    # Turns without a number, and with equal ones, have no order of their own here: leave one of each kind.
    rows = list({(c, t): (c, t, r, x) for c, t, r, x in rows}.values())
    forks = {c: (rng.randrange(60), rng.randrange(5)) for c in range(60) if c % 3}
    table = spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("a further column"))
    split = spark.createDataFrame([(c, b, h) for c, (b, h) in forks.items()], "conv_id long, base_id long, head int")
    assert found(table, split) == plain_trie(rows, forks)


def test_copies_and_long_conversations(spark):
    rows = [(c, t, "user", f"turn {t}") for c in range(40) for t in range(3)] + [(100 + c, t, "user", f"turn {t % 7}") for c in range(2) for t in range(150)]
    assert found(spark.createDataFrame(rows, TURNS)) == plain_trie(rows, {})


def test_colliding_fingerprints(spark, monkeypatch):
    """If different beginnings have equal fingerprints, these are computed anew."""
    tried, begin = [], prefixes._beginnings

    def beginnings(own, forks, seed):
        tried.append(seed)
        found = begin(own, forks, seed)
        return found if seed else found.withColumn("high", F.lit(0)).withColumn("low", F.lit(0))

    monkeypatch.setattr(prefixes, "_beginnings", beginnings)
    rows = [(c, t, "user", f"{c // 2} {t}") for c in range(9) for t in range(2)]
    assert found(spark.createDataFrame(rows, TURNS)) == plain_trie(rows, {})
    assert tried == [0, 1]


def test_no_turns(spark):
    assert found(spark.createDataFrame([], TURNS)) == {}
    assert found(spark.createDataFrame([(None, 1, "user", "a")], TURNS)) == {}
