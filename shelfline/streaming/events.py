"""The event job as a stream: archive every message once and keep rollup totals.

Every trigger (10 seconds by default) a micro-batch of landed messages is:

1. reduced to distinct messages and enriched into archive rows;
2. anti-joined with the archive's messages of its days (a redelivered copy has
   the time of the first, so no other folder is listed or read; key columns
   only), and the missing rows are appended by year, month and day;
3. counted once at all six grains, from the messages that no earlier batch
   archived, and appended as that batch's rollup delta.

Rollup totals are the last snapshot plus the deltas of later batches. A
replayed batch writes nothing new to the archive and the same delta rows
again, which readers count once, so no batch is counted twice and none is
skipped. The job keeps no Spark state, drops no late message, and a snapshot
(``compact_rollups``, also every ``compact_every`` batches inside the stream)
folds deltas into a new table version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions import timegrain as TG
from ..operators import events as EV
from ..sources.rollups import add_counts, read_totals
from ..sources.sinks import current_record, read_if_exists


@dataclass(frozen=True)
class EventJobPaths:
    """Where the event job keeps its outputs and progress (all on shared storage)."""

    archive: str
    deltas: str
    totals: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> "EventJobPaths":
        return cls(f"{base}/archive", f"{base}/rollup_deltas", f"{base}/rollup", f"{base}/_checkpoint")


DAY = ["year", "month", "day"]
ARCHIVED = "kafka_offset long, topic string, kafka_partition int, batch_id long, year int, month int, day int"


def archived_days(spark: SparkSession, archive_path: str, days: DataFrame) -> DataFrame | None:
    """Keys of the archived messages of some days; None if there are none.

    The days' folders are named in one path pattern, so that neither the rest of
    the archive is listed nor a long filter planned. A batch has few days; only
    these are brought to the driver.
    """
    folders = sorted("/".join(f"{c}={row[c]}" for c in DAY) for row in days.select(*DAY).distinct().collect())
    if not folders:
        return None
    reader = spark.read.schema(ARCHIVED).option("basePath", archive_path)
    return read_if_exists(spark, f"{archive_path}/{{{','.join(folders)}}}", reader=reader)


def rows_to_store(msgs: DataFrame) -> DataFrame:
    """Archive rows of messages in ranges of day and message key, as they are stored.

    The messages are shuffled as they came, which is less than the archive rows
    hold, and made into rows where they are written.
    """
    dealt = msgs.repartitionByRange(F.to_date(TG.as_wallclock("msg_time")), *schemas.MESSAGE_KEY)
    return EV.enrich(dealt).sortWithinPartitions(*DAY, *schemas.MESSAGE_KEY)


def archive_batch(msgs: DataFrame, batch_id: int, archive_path: str) -> DataFrame:
    """Append the batch's not yet archived messages; return the messages no earlier batch archived.

    ``msgs`` holds the batch's distinct messages. Rows are written by ranges of
    day and message key: a batch gives each of its days one file, or more if
    the day needs several tasks.
    """
    known = archived_days(msgs.sparkSession, archive_path, EV.enrich(msgs))
    to_write, fresh = msgs, msgs
    if known is not None:
        to_write = msgs.join(known.select(*schemas.MESSAGE_KEY), schemas.MESSAGE_KEY, "left_anti")
        fresh = msgs.join(known.filter(F.col("batch_id") < batch_id).select(*schemas.MESSAGE_KEY), schemas.MESSAGE_KEY, "left_anti")
    rows = rows_to_store(to_write).withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("append").partitionBy(*DAY).parquet(archive_path)
    return fresh


def delta_batch(fresh: DataFrame, batch_id: int, deltas_path: str) -> None:
    """Append the batch's counts at all six grains, from one aggregation."""
    delta = EV.rollup(fresh, TG.GRAINS, deduplicate=False).withColumn("batch_id", F.lit(batch_id).cast("long"))
    delta.write.mode("append").parquet(deltas_path)


def process_batch(paths: EventJobPaths, initial: DataFrame | None = None, compact_every: int | None = None,
                  deltas: bool = True):
    """The ``foreachBatch`` handler of the event job.

    With ``deltas`` off, messages are archived but not counted. With ``compact_every``, every that many batches the deltas so far are
    folded into a new totals snapshot (``initial`` holds the totals before the
    first snapshot).
    """
    if compact_every and initial is None:
        raise ValueError("compact_every needs the initial totals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Deduplicate once; the archive write, the lookup and the delta reuse it.
        msgs = EV.distinct_messages(batch.select(*schemas.MESSAGE_KEY, "msg_time", "msg_value")).persist()
        try:
            fresh = archive_batch(msgs, batch_id, paths.archive)
            if deltas:
                delta_batch(fresh, batch_id, paths.deltas)
        finally:
            msgs.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_rollups(batch.sparkSession, paths, initial, upto_batch=batch_id)

    return handle


def start_event_job(
    stream: DataFrame,
    paths: EventJobPaths,
    trigger_interval: str = "10 seconds",
    available_now: bool = False,
    initial: DataFrame | None = None,
    compact_every: int | None = None,
    deltas: bool = True,
) -> StreamingQuery:
    """Start the event job on a stream of landed messages."""
    handler = process_batch(paths, initial, compact_every, deltas)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def archive_rows(spark: SparkSession, paths: EventJobPaths) -> DataFrame:
    """The archive as stored, without the writing batch id."""
    archived = read_if_exists(spark, paths.archive)
    if archived is None:
        return spark.createDataFrame([], schemas.ARCHIVE)
    return archived.select(*schemas.ARCHIVE_COLUMNS)


def _later_counts(spark: SparkSession, paths: EventJobPaths, through: int, upto: int | None = None) -> DataFrame:
    """Counts of the batches after ``through``, each batch once, with their ``batch_id``."""
    deltas = read_if_exists(spark, paths.deltas)
    if deltas is None:
        return spark.createDataFrame([], schemas.ROLLUP).withColumn("batch_id", F.lit(-1).cast("long"))
    later = deltas.filter(F.col("batch_id") > through)
    if upto is not None:
        later = later.filter(F.col("batch_id") <= upto)
    return later.dropDuplicates(["batch_id", *schemas.ROLLUP_KEY])


def rollup_totals(spark: SparkSession, paths: EventJobPaths, initial: DataFrame) -> DataFrame:
    """Current totals: the newest snapshot (else ``initial``) plus the counts of later batches."""
    record = current_record(spark, paths.totals)
    base, through = (initial, -1) if record is None else (read_totals(spark, paths.totals), record[1])
    return EV.merge_rollups(base, _later_counts(spark, paths, through))


def compact_rollups(spark: SparkSession, paths: EventJobPaths, initial: DataFrame, upto_batch: int | None = None) -> DataFrame:
    """Fold the counts so far into the snapshot of the totals, which records the last batch it includes; return the totals.

    The snapshot takes counts up to ``upto_batch`` (default: the newest
    present); those that land meanwhile belong to later batches and stay
    outside it. A replayed batch at or below the recorded one is ignored by
    readers, so compacting inside the stream is safe. Months without new counts keep their files.
    """
    record = current_record(spark, paths.totals)
    through = -1 if record is None else record[1]
    counts = _later_counts(spark, paths, through, upto_batch).persist()  # read for the newest batch and again for the totals
    try:
        newest = upto_batch if upto_batch is not None else counts.agg(F.max("batch_id")).first()[0]
        add_counts(counts, paths.totals, initial, through_batch=max(through, -1 if newest is None else newest))
    finally:
        counts.unpersist()
    return read_totals(spark, paths.totals)
