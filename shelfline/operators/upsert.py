"""Write-by-key: the last write of each key wins.

Rows are reduced per key to the greatest write-order struct. The
aggregate is partial before the shuffle, so a key written many times (a hot
product, a heavy reviewer) is pre-reduced in every task and never gathers in
one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` struct (nulls lowest).

    Exact repeats of a row are harmless: they tie and carry the same values.
    """
    named = [c for c in order if isinstance(c, str)]
    rest = [c for c in df.columns if c not in keys and c not in named]
    if len(named) == len(order) and not any("map<" in dict(df.dtypes)[c] for c in rest):
        # The greatest row by its order columns; every column is carried once.
        best, cols = F.max(F.struct(*named, *rest)), [*named, *rest]
    else:
        cols = [c for c in df.columns if c not in keys]
        best = F.max_by(F.struct(*cols), F.struct(*order))
    found = df.groupBy(*keys).agg(best.alias("_best"))
    return found.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols if c not in keys]).select(*df.columns)


def upsert(
    current: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_order: Sequence[str],
) -> DataFrame:
    """Apply ``updates`` to ``current`` by ``keys``: every current row is written first,
    then the updates in ``update_order``; the last write replaces the whole row.
    """
    cols = current.columns
    ordered_current = current.select(
        *cols,
        F.lit(0).alias("_source"),
        *[F.lit(None).cast(t).alias(f"_o{i}") for i, t in enumerate(_types(updates, update_order))],
    )
    ordered_updates = updates.select(
        *cols, F.lit(1).alias("_source"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(update_order)]
    )
    order = ["_source"] + [f"_o{i}" for i in range(len(update_order))]
    merged = latest_by_key(ordered_current.unionByName(ordered_updates), keys, order)
    return merged.select(*cols)


def _types(df: DataFrame, names: Sequence[str]) -> list[str]:
    types = dict(df.dtypes)
    return [types[n] for n in names]
