"""Writing tables.

A table is replaced by writing a complete new version to a fresh folder and
then recording it as current; readers of the previous version are never
disturbed, and a failed write leaves the current version in place. Sorted
tables are range-partitioned on their full key, so one hot leading value is
spread over several files and never lands in one task.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

LOG_DIR = "_versions"


def write_table(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    mode: str = "errorifexists",
    global_sort: bool = True,
) -> str:
    """Write ``df`` to ``path`` sorted by ``sort_by`` and partitioned by ``partition_by``.

    With ``global_sort`` the rows are range-partitioned first, so files hold
    disjoint key ranges (this samples the input once more). Without it each
    task sorts its own rows, which suits data already partitioned by its key,
    such as the output of an aggregation.
    """
    out = df
    if sort_by and global_sort:
        out = out.repartitionByRange(*sort_by).sortWithinPartitions(*partition_by, *sort_by)
    elif sort_by or partition_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish_table(
    df: DataFrame,
    table_root: str,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    through_batch: int = -1,
    global_sort: bool = True,
) -> str:
    """Write a new version of the table under ``table_root`` and record it as current.

    The version is written to its own folder first; only after that write has
    committed is a one-row record appended to the table's version log, so the
    previous version stays current and readable until the new one is complete.
    ``through_batch`` records the last stream batch a snapshot includes.
    Returns the new version's folder.
    """
    version = _new_version(table_root)
    write_table(df, version, sort_by=sort_by, partition_by=partition_by, global_sort=global_sort)
    _record(df.sparkSession, table_root, version, through_batch)
    return version


def _new_version(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def _record(spark: SparkSession, table_root: str, version: str, through_batch: int) -> None:
    record = spark.createDataFrame(
        [(version, int(time.time() * 1000), through_batch)], "path string, published_ms long, through_batch long"
    )
    record.coalesce(1).write.mode("append").parquet(f"{table_root.rstrip('/')}/{LOG_DIR}")


def current_parts(spark: SparkSession, table_root: str) -> dict[str, str]:
    """The parts of a table that is published in parts, each with its folder; none if it is not published."""
    version = current_version(spark, table_root)
    return dict(spark.read.parquet(f"{version}/parts").collect()) if version else {}


def publish_parts(df: DataFrame, table_root: str, part: Column, sort_by: Sequence[str], through_batch: int = -1) -> None:
    """Publish a version in which the parts that ``df`` has rows of are replaced by them.

    The other parts keep their files, so the cost follows the change and not the
    table. ``part`` names each row's part in letters, digits and hyphens; a table
    has few enough parts that one small list names their folders. Earlier
    versions stay readable.
    """
    spark, version = df.sparkSession, _new_version(table_root)
    write_table(df.withColumn("part", part), f"{version}/rows", sort_by=["part", *sort_by], partition_by=["part"])
    folders = current_parts(spark, table_root)
    written = read_if_exists(spark, f"{version}/rows")  # None if there were no rows
    # A row's part is in its file's path, so the names need no rows read.
    names = {file.rpartition("/part=")[2].partition("/")[0] for file in written.inputFiles()} if written is not None else ()
    folders |= {name: f"{version}/rows/part={name}" for name in names}
    spark.createDataFrame(list(folders.items()), "part string, folder string").coalesce(1).write.parquet(f"{version}/parts")
    _record(spark, table_root, version, through_batch)


def read_parts(spark: SparkSession, table_root: str, schema: StructType, only: Iterable[str] | None = None) -> DataFrame:
    """The current rows of a table published in parts, or of ``only`` some parts."""
    folders = current_parts(spark, table_root)
    wanted = [folder for part, folder in folders.items() if only is None or part in set(only)]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def read_if_exists(
    spark: SparkSession, path: str, fmt: str = "parquet", reader: DataFrameReader | None = None
) -> DataFrame | None:
    """The dataset at ``path``, or None when nothing has been written there yet.

    ``reader`` may carry a schema and options.
    """
    try:
        return (reader or spark.read).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def current_record(spark: SparkSession, table_root: str) -> tuple[str, int] | None:
    """(folder, through_batch) of the newest published version, or None if none is published."""
    log = read_if_exists(spark, f"{table_root.rstrip('/')}/{LOG_DIR}")
    if log is None:
        return None
    newest = F.max_by(F.struct("path", "through_batch"), F.struct("published_ms", "path")).alias("v")
    best = log.agg(newest).collect()[0]["v"]
    return (best["path"], best["through_batch"]) if best else None


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest published version of a table, or None if none is published."""
    record = current_record(spark, table_root)
    return record[0] if record else None


def read_current(spark: SparkSession, table_root: str, fmt: str = "parquet") -> DataFrame:
    """The current version of a published table."""
    version = current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    return spark.read.format(fmt).load(version)
