"""Recently viewed products: streaming in any split, order and repetition equals one pass over all messages. Shoppers and messages are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os

import pytest

from shelfline import schemas
from shelfline.config import new_run_dir
from shelfline.sources.tables import read_table
from shelfline.streaming import jobs
from shelfline.streaming import recent_views as RV
from shelfline.streaming.sources import table_stream
from tests.conftest import rows_of, sql_rows

SHOPPERS = "customer_id string, last_10_products_views array<string>"
OFFSET = itertools.count()


def message(second: int, value) -> tuple:
    text = value if isinstance(value, str) or value is None else json.dumps(value)
    return "events", 0, next(OFFSET), None, text, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=second)


def view(customer, product, **more) -> dict:
    return {"type": "view", "customer_id": customer, "product_id": product, **more}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_stream_equals_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert rows_of(jobs.recent_views_stream(spark, root)) == sql_rows(root, RV.RECENT_VIEWS_SQL)


def test_what_counts_as_a_view(spark):
    values = [view("a", "1", type="VIEW"), view("a", "2", type="click"), view("a", 3), view(None, "4"), {"type": "view", "customer_id": "a"},
              [view("a", "5")], '{"type":"view","customer_id":"a","product_id":"6"', "", None, "view", view("a", ""), view("a", "7", type=1)]
    found = RV.views(spark.createDataFrame([message(i, v) for i, v in enumerate(values)], schemas.EVENT_MESSAGES)).collect()
    assert sorted((r.customer_id, r.product_id) for r in found) == [("a", ""), ("a", "1")]


def test_lists(spark):
    rows = [message(i, view("a", f"p{i % 12:02}")) for i in range(30)] + [message(5, view("b", "x")), message(5, view("c", "y")), message(5, view("unknown", "y"))]
    stored = [("a", ["old"]), ("b", [f"s{i}" for i in range(9)] + ["x"]), ("c", None), ("d", None), ("e", ["k"])]
    found = RV.last_viewed(RV.views(spark.createDataFrame(rows, schemas.EVENT_MESSAGES)))
    got = {r.customer_id: r.last_10_products_views for r in RV.updated_lists(spark.createDataFrame(stored, SHOPPERS), found).collect()}
    assert got == {
        "a": sorted(f"p{i % 12:02}" for i in range(20, 30)), "b": [f"s{i}" for i in range(9)] + ["x"], "c": ["y"], "d": None, "e": ["k"]}


def test_splits_replays_and_restart(spark, sf001, tmp_path):
    messages = read_table(spark, sf001, "event_messages")
    want = rows_of(RV.last_viewed(RV.views(messages)))
    paths, landing = RV.RecentViewPaths.under(new_run_dir(spark, "test_views")), str(tmp_path)
    thirds = messages.randomSplit([1.0, 1.0, 1.0], seed=5)
    # Later parts first, and the first one redelivered with the last.
    for run in ([thirds[2]], [thirds[1], thirds[0].union(thirds[2])]):
        for part in run:
            part.coalesce(1).write.mode("append").parquet(landing)
        stream = table_stream(spark, landing, "event_messages", files="*.parquet", max_files_per_trigger=1)
        RV.start_recent_views(stream, paths, available_now=True, publish_every=2).awaitTermination()
    assert rows_of(RV.merged_views(spark, paths)[0]) == want
    # A batch replayed after a stop between writing and committing it, before and after a snapshot.
    for batch_id in (2, 0):
        RV.process_batch(paths)(thirds[1], batch_id)
        assert rows_of(RV.merged_views(spark, paths)[0]) == want
        RV.publish_views(spark, paths)
    assert rows_of(RV.merged_views(spark, paths)[0]) == want


def test_nothing_viewed(spark):
    paths = RV.RecentViewPaths.under(new_run_dir(spark, "test_views"))
    assert RV.merged_views(spark, paths)[0].count() == 0
    RV.process_batch(paths)(spark.createDataFrame([], schemas.EVENT_MESSAGES), 0)
    assert RV.merged_views(spark, paths)[0].count() == 0
