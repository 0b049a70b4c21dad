"""Reading rows by full or leading key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_by_key(table: DataFrame, keys: Mapping[str, object] | DataFrame) -> DataFrame:
    """Rows whose key columns match.

    A mapping of literal values becomes equality filters that reach the
    Parquet scan; a DataFrame of keys becomes a left semi join on its
    columns, so many keys are looked up in one distributed pass.
    """
    if isinstance(keys, DataFrame):
        return table.join(keys.dropDuplicates(), keys.columns, "left_semi")
    cond = F.lit(True)
    for column, value in keys.items():
        cond = cond & (F.col(column) == F.lit(value))
    return table.filter(cond)
