"""Reading text tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import new_run_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Table ``table`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation
    and every reader sees the same rows.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
