"""Running rollup counts kept as streaming state.

Distinct messages are counted per grain, bucket label and group by a stateful
streaming aggregation in update mode; each batch emits the buckets it
changed with their new totals, and the state lives in the checkpoint, so a
restart continues from it.

Redelivered copies are known by their offsets. Those seen are kept as ranges, so
that state follows the gaps between them and not the number of messages; in a
topic without gaps it is one range for every ``BLOCK`` offsets. Any late message
still counts. With ``watermark`` set, messages and second-to-day windows are
forgotten once event time has moved that far past them, which bounds the
counts' state too; messages later than the watermark are dropped. Large state
belongs in the RocksDB state store, which the session chooses.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import schemas
from ..functions import timegrain as TG
from ..sources.sinks import read_if_exists

#: Consecutive offsets of a topic's partition whose ranges are kept together; a busy partition spreads over tasks by them.
BLOCK = 1 << 16


@dataclass(frozen=True)
class RunningCountPaths:
    updates: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> "RunningCountPaths":
        return cls(f"{base}/updates", f"{base}/_checkpoint")


_WINDOWS = {"second": "1 second", "minute": "1 minute", "hour": "1 hour", "day": "1 day"}


def _rows(counts: DataFrame, grain: str, label, group: str) -> DataFrame:
    return counts.select(
        F.lit(grain).alias("rollup_type"), label.cast("string").alias("rollup_time"),
        F.lit(group).alias("rollup_grouping_id"), F.lit("").alias("rollup_sub_grouping_id"),
        F.col("_n").cast("long").alias("rollup_value"),
    )


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the sorted, distinct ``offsets`` lie in no range, and the ranges with them added.

    Ranges are sorted, include their start and exclude their end.
    """
    place = np.searchsorted(starts, offsets, side="right") - 1
    new = place < 0
    new[~new] = offsets[~new] >= ends[place[~new]]
    low, high = np.concatenate([starts, offsets[new]]), np.concatenate([ends, offsets[new] + 1])
    order = np.argsort(low, kind="stable")
    low, high = low[order], high[order]
    gaps = low[1:] > high[:-1]
    edge = np.ones(min(1, len(low)), bool)
    return new, low[np.concatenate([edge, gaps])], high[np.concatenate([gaps, edge])]


def _unseen(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The messages whose offsets have not been seen."""
    starts, ends = (np.frombuffer(part, np.int64) for part in (state.get if state.exists else (b"", b"")))
    for batch in batches:
        offsets, first = np.unique(batch["kafka_offset"].to_numpy(np.int64), return_index=True)
        new, starts, ends = add_offsets(starts, ends, offsets)
        yield batch.iloc[first[new]].drop(columns=["topic", "kafka_partition", "block", "kafka_offset"])
    state.update((starts.tobytes(), ends.tobytes()))


def unseen_messages(stream: DataFrame, *others: str) -> DataFrame:
    """``msg_time`` of every message of a stream, without redelivered copies however late they are.

    ``others`` are further columns to keep, with their types, such as ``"msg_value string"``.
    """
    block = F.floor(F.col("kafka_offset") / F.lit(BLOCK)).alias("block")
    keyed = stream.select("topic", "kafka_partition", block, "kafka_offset", "msg_time", *(c.split()[0] for c in others))
    return keyed.groupBy("topic", "kafka_partition", "block").applyInPandasWithState(
        _unseen, ", ".join(["msg_time timestamp_ntz", *others]), "starts binary, ends binary", "append", GroupStateTimeout.NoTimeout
    )


def running_counts(stream: DataFrame, grains=TG.GRAINS, watermark: str | None = None,
                   group: str = "click") -> DataFrame:
    """Streaming DataFrame of running totals per (grain, label, group), in update mode.

    Without ``watermark`` every bucket and the ranges of seen offsets stay in
    state, so any late message still counts. With ``watermark`` (such as
    ``"3 days"``) the deduplication forgets messages, and the second to day
    counts their windows, once event time has moved that far past them, which
    bounds the state; messages later than that are dropped.
    """
    if watermark is None:
        # A message's time is computed once, in a column of its own, and not again for every label.
        msgs = unseen_messages(stream).select(TG.epoch_millis("msg_time").alias("_ms"))
        labels = F.array(
            *[F.struct(F.lit(g).alias("t"), TG.label_from_millis("_ms", g).alias("l")) for g in grains]
        )
        counts = (
            msgs.select(F.explode(labels).alias("b"))
            .groupBy(F.col("b.t").alias("_t"), F.col("b.l").alias("_l"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        return counts.select(
            F.col("_t").alias("rollup_type"), F.col("_l").alias("rollup_time"),
            F.lit(group).alias("rollup_grouping_id"), F.lit("").alias("rollup_sub_grouping_id"),
            F.col("_n").cast("long").alias("rollup_value"),
        )
    # Watermarks run on instants; the UTC wall-clock time is converted exactly.
    timed = (
        stream.select(*schemas.MESSAGE_KEY, "msg_time").withColumn("_event_time", TG.utc_instant(F.col("msg_time")))
        .withWatermark("_event_time", watermark)
        .dropDuplicatesWithinWatermark(schemas.MESSAGE_KEY)
    )
    parts = []
    for grain in grains:
        if grain in _WINDOWS:
            # Epoch-aligned windows on the instant: finished windows leave the state.
            counts = timed.groupBy(F.window("_event_time", _WINDOWS[grain]).alias("_w")).agg(
                F.count(F.lit(1)).alias("_n")
            )
            parts.append(_rows(counts, grain, F.unix_millis(F.col("_w.start")), group))
        else:
            counts = timed.groupBy(TG.bucket_label(F.col("msg_time"), grain).alias("_l")).agg(
                F.count(F.lit(1)).alias("_n")
            )
            parts.append(_rows(counts, grain, F.col("_l"), group))
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def append_updates(path: str):
    """The ``foreachBatch`` handler: append the batch's changed buckets under ``path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return handle


def start_running_counts(
    stream: DataFrame,
    paths: RunningCountPaths,
    trigger_interval: str = "10 seconds",
    available_now: bool = False,
    watermark: str | None = None,
) -> StreamingQuery:
    """Start the running-count query; every batch appends its changed buckets to ``paths.updates``."""
    counts = running_counts(stream, watermark=watermark)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(append_updates(paths.updates))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def latest_counts(spark: SparkSession, paths: RunningCountPaths) -> DataFrame:
    """The last emitted total of every bucket (a replayed batch re-emits the same values)."""
    updates = read_if_exists(spark, paths.updates)
    if updates is None:
        return spark.createDataFrame([], schemas.ROLLUP)
    best = F.max_by(F.col("rollup_value"), F.col("batch_id")).alias("rollup_value")
    return updates.groupBy(*schemas.ROLLUP_KEY).agg(best).select(*schemas.ROLLUP_COLUMNS)
