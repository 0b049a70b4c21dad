"""Reading the shop's stored tables with their declared schemas.

A table root is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Columns are pruned and filters pushed into the Parquet
scan by Catalyst; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_rollup_store(spark: SparkSession, root: str) -> DataFrame:
    """Stored rollup totals with the counter widened to 64 bits."""
    df = read_table(spark, root, "rollup_store")
    return df.select(*schemas.ROLLUP_KEY, F.col("rollup_value").cast("long").alias("rollup_value"))
