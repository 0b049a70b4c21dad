"""The stored rollup totals: one part per grain and month, so that adding counts rewrites few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators.events import merge_rollups, rollup_part
from .sinks import current_version, publish_parts, read_parts


def read_totals(spark: SparkSession, table_root: str) -> DataFrame:
    """The current totals; none if nothing is published."""
    return read_parts(spark, table_root, schemas.ROLLUP)


def add_counts(counts: DataFrame, table_root: str, initial: DataFrame | None = None, through_batch: int = -1) -> None:
    """Add ``counts`` to the stored totals and publish the result.

    Only the grains and months that have new counts are read and written again.
    ``initial`` holds the totals to start from if none are published yet. The
    totals before stay current until the new ones are complete.
    """
    spark = counts.sparkSession
    counts = counts.persist()  # read for its months and again for the totals
    try:
        if current_version(spark, table_root) is None:
            before = initial if initial is not None else spark.createDataFrame([], schemas.ROLLUP)
        else:
            changed = [row["part"] for row in counts.select(rollup_part().alias("part")).distinct().collect()]
            before = read_parts(spark, table_root, schemas.ROLLUP, only=changed)
        publish_parts(merge_rollups(before, counts), table_root, rollup_part(), schemas.ROLLUP_KEY, through_batch)
    finally:
        counts.unpersist()
