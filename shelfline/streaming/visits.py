"""Visits of customers, sessions of actions less than 30 minutes apart, kept current from the click stream.

Redelivered messages are dropped by their offsets. A batch's actions form pieces
of visits, which are appended. Two pieces belong to one visit if they overlap or
lie less than 30 minutes apart, and its counts are their sums. So a late
message, however late, extends a visit or joins two, in whichever batch it comes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.json import text_member
from ..sources.sinks import current_record, publish_table, read_if_exists
from .running_counts import unseen_messages

#: Actions this far apart belong to different visits.
PAUSE = "30 minutes"
#: What is counted besides all actions, by the action's type.
COUNTED = {"clicks": "click", "views": "view", "cart_additions": "add_to_cart", "searches": "search"}
VISITS = "customer_id string, started_at timestamp_ntz, ended_at timestamp_ntz, actions long, clicks long, views long, cart_additions long, searches long"


@dataclass(frozen=True)
class VisitPaths:
    """Where the job keeps pieces of visits, snapshots and progress (all on shared storage)."""

    pieces: str
    visits: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> "VisitPaths":
        return cls(f"{base}/visit_pieces", f"{base}/visits", f"{base}/_checkpoint")


def visit_pieces(found: DataFrame) -> DataFrame:
    """Pieces of visits: a customer's actions of the same ten minutes together.

    Every task adds up its own first, so a busy customer brings few rows to the shuffle.
    """
    ten_minutes = F.window(F.col("started_at"), "10 minutes")["start"]
    ends = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")]
    sums = [F.sum(c).alias(c) for c in ("actions", *COUNTED)]
    return found.groupBy("customer_id", ten_minutes.alias("near")).agg(*ends, *sums).drop("near")


def merge_visits(pieces: DataFrame) -> DataFrame:
    """Visits from pieces of visits.

    One sort by customer and time serves all steps: a visit's counts are the
    running totals at its last piece, less those at the last piece of the visit
    before.
    """
    by_time = Window.partitionBy("customer_id").orderBy("started_at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.max("ended_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("started_at") >= before + F.expr(f"INTERVAL {PAUSE}"), F.lit(True))
    totals = {c: F.sum(c).over(so_far) for c in ("actions", *COUNTED)}
    last = pieces.withColumn("starts", starts).withColumns({
        "began": F.max(F.when(F.col("starts"), F.col("started_at"))).over(so_far), "ended_at": F.max("ended_at").over(so_far),
        "is_last": F.lead("starts", 1, True).over(by_time), **totals,
    }).filter("is_last")
    return last.select("customer_id", F.col("began").alias("started_at"), "ended_at", *((F.col(c) - F.lag(c, 1, 0).over(by_time)).alias(c) for c in totals))


def actions(messages: DataFrame) -> DataFrame:
    """Messages that are JSON objects with texts ``customer_id`` and ``type``, each as a visit of one action."""
    parsed = messages.select(F.try_parse_json("msg_value").alias("body"), "msg_time")
    found = parsed.select(text_member("body", "customer_id").alias("customer_id"), F.lower(text_member("body", "type")).alias("type"), "msg_time").dropna()
    return found.select(
        "customer_id", F.col("msg_time").alias("started_at"), F.col("msg_time").alias("ended_at"), F.lit(1).cast("long").alias("actions"),
        *((F.col("type") == kind).cast("long").alias(name) for name, kind in COUNTED.items()),
    )


def current_visits(spark: SparkSession, paths: VisitPaths) -> tuple[DataFrame, int]:
    """All visits so far, and the last batch they include.

    The pieces are shuffled once, into ranges of customers; all later steps and
    the stored table keep that layout.
    """
    record, pieces = current_record(spark, paths.visits), read_if_exists(spark, paths.pieces)
    through = record[1] if record else -1
    found = spark.read.schema(VISITS).parquet(record[0]) if record else spark.createDataFrame([], VISITS)
    found = found.withColumn("batch_id", F.lit(-1).cast("long"))
    if pieces is not None:
        later = pieces.filter(F.col("batch_id") > through)
        through = max(through, later.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0])
        found = found.unionByName(later.filter(F.col("batch_id") <= through))
    # A replayed batch writes the same pieces again. The sort that finds these copies also serves the merging.
    copies = Window.partitionBy("customer_id", "started_at", "batch_id").orderBy("ended_at")
    once = found.repartitionByRange("customer_id").withColumn("copy", F.row_number().over(copies)).filter("copy = 1")
    return merge_visits(once.drop("copy", "batch_id")), through


def publish_visits(spark: SparkSession, paths: VisitPaths) -> str:
    """Replace the visits table by one with all pieces merged; visits that were joined or extended are gone from it."""
    found, through = current_visits(spark, paths)
    return publish_table(found, paths.visits, sort_by=["customer_id", "started_at"], through_batch=through, global_sort=False)


def process_batch(paths: VisitPaths, publish_every: int | None = None):
    """The ``foreachBatch`` handler: append the batch's pieces of visits, and publish the table every so many batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        visit_pieces(actions(batch)).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(paths.pieces)
        if publish_every and (batch_id + 1) % publish_every == 0:
            publish_visits(batch.sparkSession, paths)

    return handle


def start_visits(
    stream: DataFrame, paths: VisitPaths, trigger_interval: str = "10 seconds", available_now: bool = False, publish_every: int | None = 360,
) -> StreamingQuery:
    """Start the job on a stream of landed messages; by default it publishes the table about every hour."""
    once = unseen_messages(stream, "msg_value string")
    writer = once.writeStream.foreachBatch(process_batch(paths, publish_every)).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


# Expected result as DuckDB SQL, over views named like the tables.
VISITS_SQL = f"""
WITH messages AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM event_messages),
objects AS (SELECT msg_time, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS body FROM messages),
actions AS (
  SELECT body->>'customer_id' AS customer_id, lower(body->>'type') AS type, msg_time FROM objects
  WHERE json_type(body, '$.customer_id') = 'VARCHAR' AND json_type(body, '$.type') = 'VARCHAR'),
starts AS (
  SELECT *, coalesce(msg_time - lag(msg_time) OVER (PARTITION BY customer_id ORDER BY msg_time) >= INTERVAL {PAUSE}, true) AS starts FROM actions),
visits AS (SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY msg_time ROWS UNBOUNDED PRECEDING) AS visit FROM starts)
SELECT customer_id, min(msg_time) AS started_at, max(msg_time) AS ended_at, count(*) AS actions,
  {', '.join(f"count(*) FILTER (type = '{kind}') AS {name}" for name, kind in COUNTED.items())}
FROM visits GROUP BY customer_id, visit
"""
