"""Erasing customers on request, from every table that names them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_run_dir
from ..sources.tables import read_table

#: A word of a message value; ids are such words.
WORD = "[A-Za-z0-9-]+"
TABLES = ("shoppers", "reviews", "prediction_scores", "event_messages")


@dataclass(frozen=True)
class Erased:
    """The tables without the erased customers, and what was erased for each of them."""

    tables: dict[str, DataFrame]
    report: DataFrame


def erase_customers(requests: DataFrame, tables: dict[str, DataFrame]) -> Erased:
    """Remove the customers in ``requests`` (distinct ``customer_id``) from ``tables``, named as in ``TABLES``.

    Rows of shoppers, reviews and prediction scores go. A message that names one of
    them keeps its row, so that event counts stay, but loses its value. All other rows stay
    as they are, repeated ones included.
    """
    messages = tables["event_messages"]
    # Each distinct value is searched once, however often it was delivered.
    values = messages.filter("msg_value is not null").groupBy("msg_value").agg(F.count("*").alias("copies"))
    words = values.select("msg_value", "copies", F.explode(F.array_distinct(F.regexp_extract_all("msg_value", F.lit(WORD), 0))).alias("customer_id"))
    naming = words.join(requests, "customer_id")
    blanked = naming.select("msg_value").distinct().withColumn("named", F.lit(True))
    cleaned = {name: tables[name].join(requests, "customer_id", "left_anti").select(tables[name].columns) for name in TABLES[:3]}
    value = F.when(F.col("named").isNull(), F.col("msg_value")).alias("msg_value")
    cleaned["event_messages"] = messages.join(blanked, "msg_value", "left").select(*(value if c == "msg_value" else c for c in messages.columns))

    counts = [
        tables["reviews"].groupBy("customer_id").agg(F.count("*").alias("reviews_erased")),
        tables["prediction_scores"].groupBy("customer_id").agg(F.count("*").alias("predictions_erased")),
        naming.groupBy("customer_id").agg(F.sum("copies").alias("messages_erased")),
    ]
    report = requests
    for count in counts:
        report = report.join(count, "customer_id", "left")
    return Erased(cleaned, report.fillna(0))


def customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Erase the shoppers without an email and report what was erased.

    The cleaned tables go to a folder of this run, which never held the erased data.
    """
    tables = {name: read_table(spark, root, name) for name in TABLES}
    requests = tables["shoppers"].filter("email is null").select("customer_id").distinct()
    erased = erase_customers(requests, tables)
    folder = new_run_dir(spark, "customer_erasure")
    for name, table in erased.tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    erased.report.write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


# Expected result as DuckDB SQL, over views named like the tables.
ERASURE_SQL = f"""
WITH gone AS (SELECT customer_id FROM shoppers WHERE email IS NULL),
named AS (
  SELECT word AS customer_id, count(*) AS n FROM (
    SELECT unnest(list_distinct(regexp_extract_all(msg_value, '{WORD}'))) AS word FROM event_messages) w GROUP BY word)
SELECT g.customer_id,
  (SELECT count(*) FROM reviews r WHERE r.customer_id = g.customer_id) AS reviews_erased,
  (SELECT count(*) FROM prediction_scores p WHERE p.customer_id = g.customer_id) AS predictions_erased,
  coalesce(n, 0)::BIGINT AS messages_erased
FROM gone g LEFT JOIN named USING (customer_id)
"""
