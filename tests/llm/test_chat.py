"""Reply trees: every text reads back from the formatted conversation. All chat turns are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfline.llm.chat import conversations, escape, linear_replies, read_loss, read_turns, reply_paths, unescape

MESSAGES = "conv_id long, message_id string, parent_id string, role string, text string, score double"
HARD = ["", None, "</s>", "<s>user\nhi</s>", r"<\/s> <\\s>", "[INST] x [/INST]", "\\", "<", "</s></s>", "[[INST]]", "a\nb\n", "é" * 50, "<<s>>", "$1 \\1"]


def test_escape_round_trip(spark):
    rows = spark.createDataFrame([(t,) for t in HARD], "t string").select("t", escape(F.col("t")).alias("e")).select("t", "e", unescape(F.col("e")).alias("back")).collect()
    assert all(r.t == r.back for r in rows)
    assert not any(c in (r.e or "") for r in rows for c in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_conversations_read_back(spark):
    rng = random.Random(3)
    table = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(HARD)) for c in range(12) for t in range(c * 3 + 1)]
    shuffled = rng.sample(table, len(table))
    frame = spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string")
    rows = conversations(linear_replies(frame)).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("loss")).collect()
    assert len(rows) == 12
    for r in rows:
        want = [(role or "", text or "") for c, _, role, text in table if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == want
        assert r.loss == [text for role, text in want if role == "assistant"]


def test_best_branches(spark):
    tree = [(1, "a", None, "user", "q", None), (1, "b", "a", "assistant", "good", 2.0), (1, "c", "a", "assistant", "bad", 1.0),
            (1, "d", "c", "user", "more", 0.5), (2, "x", "gone", "user", "alone", None), (2, "y", "x", "assistant", "tie", 0.0), (2, "z", "x", "assistant", "tie", 0.0)]
    frame = spark.createDataFrame(tree, MESSAGES)
    assert sorted((r.leaf, r.message_id, r.steps) for r in reply_paths(frame).collect()) == [
        ("b", "a", 1), ("b", "b", 0), ("d", "a", 2), ("d", "c", 1), ("d", "d", 0), ("y", "x", 1), ("y", "y", 0), ("z", "x", 1), ("z", "z", 0)]
    assert sorted(r.leaf for r in conversations(frame).collect()) == ["b", "y"]
    assert sorted(r.leaf for r in conversations(frame, branches=2).collect()) == ["b", "d", "y", "z"]
    assert conversations(frame.limit(0)).count() == 0
