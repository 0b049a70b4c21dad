"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node they can see.

    The large star moves a node's larger neighbours, the small star its smaller
    ones and the node itself. Minima are taken before the join, and a node with
    very many neighbours is split like any skewed join key.
    """
    if large:
        edges = edges.union(edges.select("to", "node"))
    least = edges.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = edges.join(least, "node")
    if large:
        return moved.where(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    # An edge to the smallest neighbour itself becomes the node's own edge.
    return moved.select(F.when(F.col("to") > F.col("least"), F.col("to")).otherwise(F.col("node")).alias("node"), F.col("least").alias("to"))


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) for every node with an edge that is not its root.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops don't matter. Alternating stars need a number of rounds that grows with
    the logarithm of the component sizes; each round is written to the shared folder.
    """
    a, b = edges.columns
    now = stored(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), job
    )
    seen = None
    while True:
        mark = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")).alias("sum")).first()
        if mark == seen:
            return now.select("node", F.col("to").alias("root"))
        seen = mark
        now = stored(_star(_star(now, large=True).distinct(), large=False).distinct(), job)
