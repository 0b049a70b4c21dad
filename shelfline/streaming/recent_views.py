"""Each shopper's recently viewed products, kept current from the click stream.

A micro-batch is reduced to every customer's last ten distinct products with
the time of their latest view, and these few rows are appended. The last ten
of any union are among the last ten of its parts, and a repeated view changes
no latest time. So parts merge in any order and any number of times: late or
redelivered messages, replayed batches and restarts need no bookkeeping, and
the job keeps no state. Snapshots keep the number of rows to merge small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.json import text_member
from ..sources.sinks import current_record, publish_table, read_if_exists

#: Products in a shopper's list.
LISTED = 10
VIEWS = "customer_id string, product_id string, viewed_at timestamp_ntz"


@dataclass(frozen=True)
class RecentViewPaths:
    """Where the job keeps its parts, snapshots and progress (all on shared storage)."""

    parts: str
    merged: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> "RecentViewPaths":
        return cls(f"{base}/view_parts", f"{base}/views", f"{base}/_checkpoint")


def views(messages: DataFrame) -> DataFrame:
    """The product views among landed messages: JSON objects of type ``view``, in any case, with customer and product as texts."""
    parsed = messages.select(F.try_parse_json("msg_value").alias("body"), F.col("msg_time").alias("viewed_at"))
    return parsed.filter(F.lower(text_member("body", "type")) == "view").select(
        text_member("body", "customer_id").alias("customer_id"), text_member("body", "product_id").alias("product_id"), "viewed_at"
    ).filter("customer_id is not null and product_id is not null")


def last_viewed(found: DataFrame, count: int = LISTED) -> DataFrame:
    """Each customer's ``count`` distinct products viewed last, with their latest view; ties by product id."""
    latest = found.groupBy("customer_id", "product_id").agg(F.max("viewed_at").alias("viewed_at"))
    order = Window.partitionBy("customer_id").orderBy(F.col("viewed_at").desc(), "product_id")
    return latest.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count).drop("place")


def merged_views(spark: SparkSession, paths: RecentViewPaths) -> tuple[DataFrame, int]:
    """Every customer's last views so far, and the last batch they include for certain."""
    record, parts = current_record(spark, paths.merged), read_if_exists(spark, paths.parts)
    through = record[1] if record else -1
    found = spark.read.schema(VIEWS).parquet(record[0]) if record else spark.createDataFrame([], VIEWS)
    if parts is not None:
        later = parts.filter(F.col("batch_id") > through)
        through = max(through, later.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0])
        found = found.unionByName(later.filter(F.col("batch_id") <= through).drop("batch_id"))
    return last_viewed(found), through


def publish_views(spark: SparkSession, paths: RecentViewPaths) -> str:
    """Merge all parts into a new snapshot; readers then start from it."""
    found, through = merged_views(spark, paths)
    return publish_table(found, paths.merged, sort_by=["customer_id", "product_id"], through_batch=through, global_sort=False)


def process_batch(paths: RecentViewPaths, publish_every: int | None = None):
    """The ``foreachBatch`` handler: append the batch's last views, and publish a snapshot every so many batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        part = last_viewed(views(batch)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        part.write.mode("append").parquet(paths.parts)
        if publish_every and (batch_id + 1) % publish_every == 0:
            publish_views(batch.sparkSession, paths)

    return handle


def start_recent_views(
    stream: DataFrame, paths: RecentViewPaths, trigger_interval: str = "10 seconds", available_now: bool = False,
    publish_every: int | None = 360,
) -> StreamingQuery:
    """Start the job on a stream of landed messages; by default it publishes a snapshot about every hour."""
    writer = stream.writeStream.foreachBatch(process_batch(paths, publish_every)).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def updated_lists(shoppers: DataFrame, found: DataFrame, count: int = LISTED) -> DataFrame:
    """Every shopper's ``last_10_products_views`` after the views ``found``, as a sorted set.

    Products of the stored list fill up a shorter one, by id. Shoppers without
    views keep their stored list, and views by unknown customers are left out.
    """
    viewed = found.groupBy("customer_id").agg(F.collect_list("product_id").alias("viewed"))
    stored = F.array_compact(F.coalesce("last_10_products_views", F.array().cast("array<string>")))
    others = F.array_sort(F.array_except(stored, F.col("viewed")))
    filled = F.concat("viewed", F.slice(others, 1, F.greatest(count - F.size("viewed"), F.lit(0))))
    return shoppers.join(viewed, "customer_id", "left").select(
        "customer_id",
        F.when(F.col("viewed").isNull(), F.col("last_10_products_views")).otherwise(F.array_sort(filled)).alias("last_10_products_views"),
    )


# Expected result as DuckDB SQL, over views named like the tables.
RECENT_VIEWS_SQL = """
WITH objects AS (
  SELECT msg_time, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS body FROM event_messages),
latest AS (
  SELECT body->>'customer_id' AS customer_id, body->>'product_id' AS product_id, max(msg_time) AS viewed_at
  FROM objects
  WHERE lower(body->>'type') = 'view' AND json_type(body, '$.type') = 'VARCHAR'
    AND json_type(body, '$.customer_id') = 'VARCHAR' AND json_type(body, '$.product_id') = 'VARCHAR'
  GROUP BY ALL),
viewed AS (
  SELECT customer_id, list(product_id) AS products FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY viewed_at DESC, product_id) AS place FROM latest) l
  WHERE place <= 10 GROUP BY customer_id)
SELECT customer_id, CASE WHEN products IS NULL THEN last_10_products_views ELSE list_sort(list_concat(products,
  list_sort(list_filter(coalesce(last_10_products_views, []), lambda p: NOT list_contains(products, p)))[1:10 - len(products)])) END
  AS last_10_products_views
FROM shoppers LEFT JOIN viewed USING (customer_id)
"""
