r"""Formatting reply trees as training conversations.

Messages reply to each other, so a conversation can branch. Self-joins that
double their reach list every path from a first message to one without replies;
paths of a tree are ranked by the scores of their messages, and the best ones
become one text each::

    <s>user
    How are you?</s><s>assistant
    Fine.</s>

Control strings inside a text get a backslash after their first character
(``<\/s>``), and one more if they already have some, so texts read back unchanged.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

_CONTROL = r"/?(?:s>|INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL})", "$1$2")


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Rows of ``conversations`` (conv_id, turn, role, text) as messages that each reply to the turn before.

    Rows without a turn come last; rows of one turn follow each other by role and text.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    place = F.row_number().over(in_order)
    name = lambda n: F.concat_ws(":", F.col("conv_id").cast("string"), n.cast("string"))
    return conversations.select("conv_id", "role", "text", place.alias("_n")).select(
        "conv_id", name(F.col("_n")).alias("message_id"), F.when(F.col("_n") > 1, name(F.col("_n") - 1)).alias("parent_id"),
        "role", "text", F.lit(None).cast("double").alias("score"),
    )


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path as rows ``leaf``, ``message_id`` and ``steps`` (replies between the two).

    ``messages`` needs a unique ``message_id`` and a ``parent_id``; a parent that is
    missing from the table makes a first message. Each round joins messages to
    ancestors twice as far away, so even long threads need few rounds.
    """
    ids = messages.select("message_id", "parent_id")
    known = ids.select(F.col("message_id").alias("parent_id"))
    up = stored(ids.where("parent_id is not null").join(known, "parent_id", "left_semi").select("message_id", "parent_id"), "replies")
    answered = up.select(F.col("parent_id").alias("message_id"))
    paths = stored(ids.join(answered, "message_id", "left_anti").select(
        F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("steps")), "paths")
    reach, most = 1, ids.count()
    while reach <= most and not up.isEmpty():
        further = paths.join(up, "message_id").select("leaf", F.col("parent_id").alias("message_id"), (F.col("steps") + reach).alias("steps"))
        paths = stored(paths.union(further), "paths")
        above = up.select(F.col("message_id").alias("parent_id"), F.col("parent_id").alias("above"))
        up = stored(up.join(above, "parent_id").select("message_id", F.col("above").alias("parent_id")), "replies")
        reach *= 2
    return paths


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` paths of each tree with the highest sum of message scores; a missing score counts as 0."""
    paths = reply_paths(messages)
    scored = paths.join(messages.select("message_id", "score"), "message_id").groupBy("leaf").agg(
        F.sum(F.coalesce("score", F.lit(0.0))).alias("score"), F.max_by("message_id", "steps").alias("root")
    )
    best = Window.partitionBy("root").orderBy(F.col("score").desc(), "leaf")
    return paths.join(scored.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= branches).select("leaf"), "leaf")


def conversations(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """One row per chosen path: ``conv_id``, ``leaf``, ``formatted`` and ``loss``.

    ``loss`` lists the character ranges (``first``, ``end``) of ``formatted`` to train
    on: the texts of role ``learn``. A null text counts as empty, a null role
    as a role without a name; line breaks in a role become spaces.
    """
    head = F.concat(F.lit("<s>"), escape(F.translate(F.coalesce("role", F.lit("")), "\n", " ")), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turns = chosen_paths(messages, branches).join(messages.select("conv_id", "message_id", "role", "text"), "message_id").select(
        "conv_id", "leaf", (-F.col("steps")).alias("place"), F.concat(head, body, F.lit("</s>")).alias("turn"),
        F.length(head).alias("head"), F.length(body).alias("body"), F.coalesce(F.col("role") == learn, F.lit(False)).alias("learn"),
    )
    earlier = Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + F.col("head")
    ranges = turns.withColumn("first", first).withColumn("end", F.col("first") + F.col("body"))
    whole = ranges.groupBy("conv_id", "leaf").agg(F.sort_array(F.collect_list(F.struct("place", "turn", "first", "end", "learn"))).alias("turns"))
    return whole.select(
        "conv_id", "leaf", F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["first"], t["end"])).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    turns = F.split(formatted, "</s>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, 4, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.substring(t, F.instr(t, "\n") + 1, F.lit(1 << 30))).alias("text"),
    ))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss ranges, as they were before formatting."""
    return F.transform(loss, lambda r: unescape(F.substring(formatted, (r["first"] + 1).cast("int"), (r["end"] - r["first"]).cast("int"))))
