"""Global row numbers without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Instead the
rows are range-sorted across partitions, each row takes its position inside
its partition, and a small table of per-partition counts (one row per
partition) gives each partition's starting offset. The sorted rows are
materialized once with a reliable checkpoint so both passes see the same
partitions, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1) -> DataFrame:
    """``df`` with a dense 0- or 1-based ``name`` column following ``order`` (a total order)."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rowid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_part = F.col("_rowid") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    # offsets has one row per partition of `ordered`: a bounded broadcast.
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + in_part + F.lit(start)
    )
    return numbered.drop("_part", "_rowid", "_offset")
