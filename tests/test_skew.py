"""One key holding a third of all rows: results stay exact and plans pre-reduce before shuffles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.operators import events as EV
from shelfline.plans.shoppers import shared_emails


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def hot_messages(spark):
    n = 30000
    base = dt.datetime(2025, 12, 31, 23, 0, 0)
    df = spark.range(n).select(
        F.lit("events").alias("topic"),
        (F.col("id") % 6).cast("int").alias("kafka_partition"),
        F.col("id").alias("kafka_offset"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("p"), (F.col("id") % 997).cast("string"))).alias("msg_key"),
        F.lit("{}").alias("msg_value"),
        (F.lit(base) + F.make_dt_interval(secs=(F.col("id") % 7200).cast("decimal(10,0)"))).cast("timestamp_ntz").alias("msg_time"),
    )
    return df.unionByName(df.filter(F.col("id") % 10 == 0))  # redelivered copies


def test_hot_product_rollups_are_exact_and_pre_aggregated(spark, hot_messages, capsys):
    rolled = EV.rollup(hot_messages, ["hour", "year"], group_col="msg_key")
    hot = rolled.filter("rollup_grouping_id = 'hot'").collect()
    assert sum(r[4] for r in hot if r[0] == "year") == 10000
    assert sum(r[4] for r in hot if r[0] == "hour") == 10000
    assert len([r for r in hot if r[0] == "year"]) == 2  # the hour before and after new year
    plan = plan_of(rolled, capsys)
    assert "partial_sum" in plan


def test_shared_hot_email_counts_before_joining(spark, capsys):
    view = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot@example.com")).otherwise(F.concat(F.col("id").cast("string"), F.lit("@x"))).alias("email"),
        F.col("id").cast("string").alias("customer_id"),
    )
    shared = shared_emails(view)
    assert shared.filter("email = 'hot@example.com'").select("accounts").distinct().first()[0] == 3000
    assert shared.filter("email <> 'hot@example.com'").count() == 0
    assert "partial_count" in plan_of(shared, capsys)


def test_common_prefix_is_cut_before_the_shuffle(spark, capsys):
    from shelfline.operators import suggest as SG

    entries = spark.range(9000).select(
        F.col("id").cast("string").alias("product_id"), F.concat(F.lit("l"), F.col("id").cast("string")).alias("term"), F.col("id").alias("weight"),
        F.lit(None).cast("string").alias("payload"), F.lit("all").alias("context"),
    )
    table = SG.completions(entries)
    assert [r["product_id"] for r in SG.complete(table, "L").collect()] == [str(8999 - i) for i in range(10)]
    plan = plan_of(table, capsys)
    # The inner cut lies below the exchange by prefix.
    assert plan.index("Final") < plan.index("hashpartitioning(context") < plan.index("Partial")


def test_busy_shopper_is_cut_before_the_shuffle(spark, capsys):
    from shelfline.streaming.recent_views import last_viewed

    seen = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("customer_id"), (F.col("id") % 999).cast("string").alias("product_id"),
        (F.lit(dt.datetime(2025, 1, 1)) + F.make_dt_interval(secs=F.col("id").cast("decimal(10,0)"))).cast("timestamp_ntz").alias("viewed_at"))
    found = last_viewed(seen)
    assert sorted(int(r.product_id) for r in found.filter("customer_id = 'hot'").collect()) == sorted((29997 - 3 * i) % 999 for i in range(10))
    plan = plan_of(found, capsys)
    assert "partial_max" in plan and "Partial" in plan[plan.index("hashpartitioning(customer_id"):]
