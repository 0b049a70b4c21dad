"""The trie of conversation beginnings, from fingerprints that can be put together.

A conversation may be a fork: the first turns of another one, then its own turns
after as many. No such text is built. Turns refer to the first stored turn with the
same role and text, and a run of turns has a fingerprint, the sum over its turns of
a value of that turn times a power of a base modulo a prime. Moving a run multiplies
its fingerprint by a power and joining two runs adds theirs, so the fingerprints
of a fork's beginnings follow from those of the two stored conversations.

Beginnings with equal fingerprints are one node if they agree in their last turn and
in the beginning before it, which is checked for all of them. Should two different ones
ever meet, everything is computed again with other bases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from .tables import stored

PRIME = 2**31 - 1
#: Fingerprints have so many parts, each with a base of its own.
PARTS = 4
#: Turns of a conversation that are summed up in one task.
STRETCH = 1 << 16
NODE = ["depth", "high", "low"]
WORD = r"[^\x20\x09-\x0D]+"


class Trie(NamedTuple):
    """``nodes`` and ``ends``, both keyed by ``depth``, ``high`` and ``low``: the two halves of a fingerprint."""

    nodes: DataFrame
    ends: DataFrame


def _powers(exponent: Column, bases: list[int]) -> Column:
    """Each base to the power of a column, which may be negative, modulo the prime."""
    @F.arrow_udf("array<long>")
    def power(exponents: pa.Array) -> pa.Array:
        left = exponents.to_numpy(zero_copy_only=False).astype(np.int64)[:, None] % (PRIME - 1)
        square, out = np.array(bases, np.int64)[None, :], np.ones((len(left), len(bases)), np.int64)
        while left.any():
            out = np.where(left & 1, out * square % PRIME, out)
            square, left = square * square % PRIME, left >> 1
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * len(bases), pa.int32()), pa.array(out.ravel()))

    return power(exponent)


def _each(make) -> Column:
    return F.array(*(F.pmod(make(k), F.lit(PRIME)) for k in range(PARTS)))


def running(rows: DataFrame, place: str, values: list[str], backwards: bool = False) -> DataFrame:
    """``rows`` with totals of ``values`` over each conversation up to ``place``, or from there on.

    Places count from 0 or 1 without gaps. Long conversations are cut into
    stretches, whose totals are summed up once more, so that none needs a task of its own.
    """
    order = F.col(place).desc() if backwards else F.col(place)
    cut = rows.withColumn("stretch", F.floor(F.col(place) / STRETCH))
    within = Window.partitionBy("conv_id", "stretch").orderBy(order)
    stretch = F.col("stretch").desc() if backwards else F.col("stretch")
    earlier = Window.partitionBy("conv_id").orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy("conv_id", "stretch").agg(*(F.sum(v).alias(v) for v in values))
    carried = totals.select("conv_id", "stretch", *(F.sum(v).over(earlier).alias(f"{v}_before") for v in values)).where(f"{values[0]}_before is not null")
    summed = cut.select("*", *(F.sum(v).over(within).alias(f"{v}_here") for v in values)).join(carried, ["conv_id", "stretch"], "left")
    others = [c for c in rows.columns if c not in values]
    return summed.select(*others, *(F.col(f"{v}_here") + F.coalesce(f"{v}_before", F.lit(0)) for v in values)).toDF(*others, *values)


def _stored_turns(turns: DataFrame) -> DataFrame:
    """One slim row per turn: ``conv_id``, its ``place`` there from 0, ``turn`` (the first equal one) and ``words``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("number"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    numbered = number_rows(slim, [F.col("conv_id"), F.col("number").asc_nulls_first(), F.col("content")], "at")
    equal = numbered.groupBy("content").agg(F.min("at").alias("equal"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = numbered.groupBy("conv_id").agg(F.min("at").alias("first"))
    return numbered.join(first, "conv_id").join(equal, "content", "left").select(
        "conv_id", (F.col("at") - F.col("first")).alias("place"), F.coalesce("equal", "at").alias("turn"), "words"
    )


def _beginnings(stored_turns: DataFrame, forks: DataFrame | None, seed: int) -> DataFrame:
    """Every beginning of every conversation: the node it is, the one before it, its last turn and whether more follows."""
    bases = np.random.default_rng(seed).integers(2**20, PRIME - 1, PARTS).tolist()
    powers = stored_turns.withColumn("power", _powers(F.col("place"), bases))
    value = lambda k: F.pmod(F.xxhash64(F.lit(seed * PARTS + k), F.col("turn")), F.lit(PRIME))
    parts = [f"part{k}" for k in range(PARTS)]
    terms = powers.select("conv_id", "place", "turn", "words", *((value(k) * F.col("power")[k] % PRIME).alias(p) for k, p in enumerate(parts)))
    own = stored(running(terms.withColumn("term", F.array(*parts)), "place", parts).select(
        "conv_id", "place", "turn", "words", "term", _each(lambda k: F.col(parts[k])).alias("print")
    ), "beginnings")

    sizes = own.groupBy("conv_id").agg(F.count("*").alias("size"))
    if forks is None:
        forks = sizes.select("conv_id", F.lit(None).cast("long").alias("base_id"), F.lit(0).alias("head")).limit(0)
    zero = F.array(*[F.lit(0).cast("long")] * PARTS)
    until = own.select("conv_id", (F.col("place") + 1).alias("taken"), "print")
    joints = (
        sizes.join(forks.select("conv_id", "base_id", F.col("head").cast("long").alias("head")), "conv_id", "left")
        .join(sizes.toDF("base_id", "base_size"), "base_id", "left")
        .select("conv_id", "base_id", "size", F.coalesce("head", F.lit(0)).alias("head"), F.least(F.coalesce("head", F.lit(0)), F.coalesce("base_size", F.lit(0))).alias("kept"))
        .withColumn("skipped", F.least("head", "size"))
        .join(until.toDF("base_id", "kept", "base_print"), ["base_id", "kept"], "left")
        .join(until.toDF("conv_id", "skipped", "own_print"), ["conv_id", "skipped"], "left")
        .withColumn("power", _powers(F.col("kept") - F.col("head"), bases))
        .withColumn("base_print", F.coalesce("base_print", zero)).withColumn("own_print", F.coalesce("own_print", zero))
        .select("conv_id", "base_id", "kept", "head", "power", (F.col("kept") + F.col("size") - F.col("skipped")).alias("length"),
                _each(lambda k: F.col("base_print")[k] - F.col("own_print")[k] * F.col("power")[k] % PRIME).alias("shift"))
    )
    joints = stored(joints, "joints")

    moved = lambda c: _each(lambda k: F.pmod(c(k), F.lit(PRIME)) * F.col("power")[k] % PRIME + F.col("shift")[k])
    last = F.col("depth") == F.col("length")
    tails = own.join(joints, "conv_id").where("place >= head").select(
        "conv_id", (F.col("place") - F.col("head") + F.col("kept") + 1).alias("depth"), "length", "turn", "words",
        moved(lambda k: F.col("print")[k]).alias("print"), moved(lambda k: F.col("print")[k] - F.col("term")[k]).alias("before"),
    )
    taken = joints.where("kept > 0").select("conv_id", "length", "base_id", F.explode(F.sequence(F.lit(0), F.col("kept") - 1)).alias("place"))
    heads = taken.join(own.withColumnRenamed("conv_id", "base_id"), ["base_id", "place"]).select(
        "conv_id", (F.col("place") + 1).alias("depth"), "length", "turn", "words", "print", _each(lambda k: F.col("print")[k] - F.col("term")[k]).alias("before")
    )
    roots = joints.select("conv_id", F.lit(0).cast("long").alias("depth"), "length", F.lit(0).alias("turn"), F.lit(0).alias("words"), zero.alias("print"), zero.alias("before"))
    half = lambda c, k: F.shiftleft(F.col(c)[k], 31) + F.col(c)[k + 1]
    return tails.union(heads).union(roots).select(
        "conv_id", "depth", half("print", 0).alias("high"), half("print", 2).alias("low"),
        half("before", 0).alias("high_before"), half("before", 2).alias("low_before"), "turn", "words", last.cast("long").alias("last"),
    )


def prefix_trie(turns: DataFrame, forks: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns``, some of which may be forks of others.

    ``forks`` has a row for each fork: ``conv_id``, ``base_id`` and ``head``. It starts with the
    first ``head`` stored turns of ``base_id`` (all if there are fewer, none if there is no such
    conversation) and goes on with its own turns after its first ``head``.

    Each distinct beginning is one of ``nodes``. ``conv_id`` is the smallest of the ``n_convs``
    conversations that start with it; so a node's text is turn ``depth`` of that conversation, and
    the root at depth 0 has none. ``parent_conv_id`` is the parent's ``conv_id``; ``n_children`` counts
    children, ``n_leaves`` the childless nodes below or at it, and ``saved_tokens`` the words that
    need not be stored or computed again below or at it. ``ends`` has a row for each conversation with the node at which it ends.

    Turns without a number come first; those that share one are in a fixed order. Null roles and
    texts count as empty, and turns without a ``conv_id`` are left out. An empty table has no nodes.
    """
    own = stored(_stored_turns(turns), "turns")
    for seed in count():
        beginnings = stored(_beginnings(own, forks, seed), "beginnings")
        checked = ["high_before", "low_before", "turn"]
        nodes = stored(beginnings.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), (F.sum("last") == F.count("*")).cast("long").alias("leaf"),
            *(F.min(c).alias(c) for c in checked), F.min("words").alias("words"),
            *(F.max(c).alias(f"{c}_max") for c in checked),
        ), "nodes")
        if nodes.where(" or ".join(f"{c} != {c}_max" for c in checked)).isEmpty():
            break

    # A node counts for the smallest conversation that goes through it, and that one for all nodes on its way.
    counted = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), F.col("leaf").alias("n_leaves"))
    sums = ["saved_tokens", "n_leaves"]
    ways = beginnings.select("conv_id", *NODE).join(counted, ["conv_id", "depth"], "left").fillna(0, sums)
    below = running(ways, "depth", sums, backwards=True).select(*NODE, *sums, F.lit(0).alias("n_children"))
    children = nodes.where("depth > 0").select(F.col("depth") - 1, "high_before", "low_before", F.lit(0), F.lit(0), F.lit(1))
    totals = below.union(children).groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in (*sums, "n_children")))

    first = F.coalesce(F.lit(nodes.where("depth = 0").agg(F.min("conv_id")).first()[0]), F.lit(None).cast("long"))
    parents = nodes.where("depth > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("high").alias("high_before"), F.col("low").alias("low_before"), F.col("conv_id").alias("parent")
    )
    known = nodes.join(parents, ["depth", "high_before", "low_before"], "left").withColumn("parent_conv_id", F.when(F.col("depth") == 1, first).otherwise(F.col("parent")))
    return Trie(
        known.join(totals, NODE).select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        beginnings.where("last = 1").select(*NODE, "conv_id"),
    )


def end_checksums(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ids of the conversations that end at each node.

    Ids are joined where they lie after sorting; only these pieces of a node meet in one task, which reads them as a stream.
    """
    tasks = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth, high, low, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            new = (np.diff(depth) != 0) | (np.diff(high) != 0) | (np.diff(low) != 0)
            starts = np.concatenate([[0], np.flatnonzero(new) + 1]) if len(ids) else np.zeros(0, int)
            texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([*(pa.array(c[starts]) for c in (depth, high, low, ids)), pa.array(texts, pa.string())], [*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 4, kinds)], [*NODE, "checksum"])

    order = [*NODE, "conv_id"]
    pieces = ends.select(*order).repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(join, "depth long, high long, low long, first long, ids string")
    return pieces.repartition(tasks, *NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "depth long, high long, low long, checksum string")
