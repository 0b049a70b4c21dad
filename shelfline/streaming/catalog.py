"""Catalog and search postings kept current while product update files stream in.

Each micro-batch of update lines is classified (valid, invalid, blank) and
appended, partitioned by status, with its batch id. Nothing is rewritten per
batch, so a file is searchable as soon as its batch commits:

* the current catalog is the base catalog with every parsed update applied in
  (file_name, line_no) order, last write winning;
* the current postings are the base postings with every updated product's
  entries replaced by those of its current row.

Copies of a line (same file name and line number) are identical, so a
replayed batch changes nothing. ``publish_current`` (also every
``compact_every`` batches inside the stream) writes catalog and postings
snapshots; readers start from the newest snapshot and re-reduce only the
products updated after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import index as IX
from ..operators.upsert import latest_by_key
from ..sources import product_csv
from ..sources.sinks import current_record, publish_table, read_if_exists

LINE_KEY = ["file_name", "line_no"]
# The update each catalog row last took, kept in catalog snapshots.
APPLIED = ["_applied_file", "_applied_line"]


@dataclass(frozen=True)
class CatalogStreamPaths:
    lines: str
    checkpoint: str
    catalog: str
    postings: str

    @classmethod
    def under(cls, base: str) -> "CatalogStreamPaths":
        return cls(f"{base}/update_lines", f"{base}/_checkpoint", f"{base}/catalog", f"{base}/postings")


def append_classified(path: str):
    """Classify a batch of update lines and append it under ``path`` (no compaction)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = product_csv.classify_lines(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        classified.write.mode("append").partitionBy("status").parquet(path)

    return handle


def process_batch(paths: "CatalogStreamPaths", base: DataFrame | None = None,
                  base_postings: DataFrame | None = None, compact_every: int | None = None):
    """The ``foreachBatch`` handler: append the classified batch; every ``compact_every``
    batches publish catalog and postings snapshots (``base`` and ``base_postings``
    are the tables before the first snapshot)."""
    append = append_classified(paths.lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        if compact_every and base is not None and base_postings is not None and (batch_id + 1) % compact_every == 0:
            publish_current(batch.sparkSession, base, base_postings, paths, upto_batch=batch_id)

    return handle


def start_catalog_stream(
    lines: DataFrame,
    paths: CatalogStreamPaths,
    trigger_interval: str = "2 seconds",
    available_now: bool = False,
    base: DataFrame | None = None,
    base_postings: DataFrame | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start classifying streamed update lines into ``paths.lines``.

    Products are searchable once their file's batch is written. Files are to be
    within 10 seconds of arrival, so new ones are looked for more often than that.
    """
    handler = process_batch(paths, base, base_postings, compact_every)
    writer = lines.writeStream.foreachBatch(handler).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def _lines(spark: SparkSession, paths: CatalogStreamPaths, status: str,
           after: int = -1, upto: int | None = None) -> DataFrame | None:
    """Stored lines of one status from batches in ``(after, upto]``; copies of a line count once."""
    stored = read_if_exists(spark, paths.lines)
    if stored is None:
        return None
    rows = stored.filter((F.col("status") == status) & (F.col("batch_id") > after))
    if upto is not None:
        rows = rows.filter(F.col("batch_id") <= upto)
    return rows.drop("batch_id").dropDuplicates(LINE_KEY)


def parsed_updates(spark: SparkSession, paths: CatalogStreamPaths,
                   after: int = -1, upto: int | None = None) -> DataFrame | None:
    rows = _lines(spark, paths, "valid", after, upto)
    return None if rows is None else product_csv.parsed_products(rows)


def quarantined(spark: SparkSession, paths: CatalogStreamPaths) -> DataFrame | None:
    rows = _lines(spark, paths, "invalid")
    return None if rows is None else product_csv.quarantined_lines(rows)


def _snapshot(spark: SparkSession, root: str, initial: DataFrame) -> tuple[DataFrame, int]:
    record = current_record(spark, root)
    if record is None:
        return initial, -1
    return spark.read.parquet(record[0]), record[1]


def _catalog_state(spark: SparkSession, base: DataFrame, paths: CatalogStreamPaths,
                   upto: int | None = None) -> DataFrame:
    """Catalog rows with the (file, line) of the update each one last took.

    Only products updated after the newest snapshot are reduced again; the
    rest of the snapshot passes through an anti join.
    """
    initial = base.select(
        *schemas.PRODUCT_COLUMNS, F.lit(None).cast("string").alias(APPLIED[0]), F.lit(None).cast("long").alias(APPLIED[1])
    )
    snapshot, through = _snapshot(spark, paths.catalog, initial)
    updates = parsed_updates(spark, paths, after=through, upto=upto)
    if updates is None:
        return snapshot
    written = updates.select(
        *schemas.PRODUCT_COLUMNS, F.col("file_name").alias(APPLIED[0]), F.col("line_no").alias(APPLIED[1])
    )
    changed = written.select("product_id").distinct()
    untouched = snapshot.join(changed, "product_id", "left_anti")
    touched = latest_by_key(snapshot.join(changed, "product_id", "left_semi").unionByName(written), ["product_id"], APPLIED)
    return untouched.unionByName(touched)


def current_catalog(spark: SparkSession, base: DataFrame, paths: CatalogStreamPaths) -> DataFrame:
    """The catalog with every streamed update applied, last (file_name, line_no) winning."""
    return _catalog_state(spark, base, paths).select(*schemas.PRODUCT_COLUMNS)


def _postings_state(spark: SparkSession, base: DataFrame, base_postings: DataFrame,
                    paths: CatalogStreamPaths, upto: int | None = None) -> DataFrame:
    postings, through = _snapshot(spark, paths.postings, base_postings)
    updates = parsed_updates(spark, paths, after=through, upto=upto)
    if updates is None:
        return postings
    changed = _catalog_state(spark, base, paths, upto).join(
        updates.select("product_id").distinct(), "product_id", "left_semi"
    )
    return IX.refresh_postings(postings, changed)


def current_postings(spark: SparkSession, base: DataFrame, base_postings: DataFrame,
                     paths: CatalogStreamPaths) -> DataFrame:
    """The base postings with every updated product's entries replaced by its current ones."""
    return _postings_state(spark, base, base_postings, paths)


def publish_current(spark: SparkSession, base: DataFrame, base_postings: DataFrame,
                    paths: CatalogStreamPaths, upto_batch: int | None = None) -> tuple[str, str]:
    """Publish catalog and postings snapshots through ``upto_batch`` (default: newest batch).

    The catalog snapshot keeps each row's last applied (file, line), so files
    that arrive later still resolve by the same order. Catalog and postings
    snapshots are read independently, so a stop between the two publishes
    loses nothing.
    """
    last = upto_batch
    if last is None:
        stored = read_if_exists(spark, paths.lines)
        newest = None if stored is None else stored.agg(F.max("batch_id").alias("m")).collect()[0]["m"]
        last = -1 if newest is None else newest
    catalog = publish_table(_catalog_state(spark, base, paths, last), paths.catalog,
                            sort_by=["product_id"], through_batch=last)
    postings = publish_table(_postings_state(spark, base, base_postings, paths, last), paths.postings,
                             sort_by=IX.POSTINGS_ORDER, through_batch=last)
    return catalog, postings
