"""Nightly refresh, product history, erasure of customers and visits. Customers and messages in hand-made rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.config import new_run_dir
from shelfline.plans import catalog, erasure, events, index, stock
from shelfline.sources.tables import read_table
from shelfline.streaming import jobs
from shelfline.streaming import visits as VS
from shelfline.streaming.sources import table_stream
from tests.conftest import data_dir, rows_of, sql_rows


def test_history_of_the_stored_catalog(spark, sf01):
    history = catalog.product_history(spark, sf01)
    current = history.filter("valid_to is null").select(*schemas.PRODUCT_COLUMNS)
    assert rows_of(current) == rows_of(catalog.product_catalog_upsert(spark, sf01))
    # File by file it comes out the same.
    updates = catalog.parsed_rows(spark, catalog.load_product_lines(spark, sf01))
    step = read_table(spark, sf01, "product").withColumn("valid_from", F.lit(None).cast("string")).withColumn("valid_to", F.col("valid_from"))
    for name in sorted(r[0] for r in updates.select("file_name").distinct().collect()):
        path = new_run_dir(spark, "test_history")
        catalog.add_versions(step, updates.filter(F.col("file_name") == name)).write.parquet(path)
        step = spark.read.parquet(path)
    assert rows_of(step) == rows_of(history)


def test_history_rules(spark):
    def row(pid, name, tags=None):
        return (pid, name, *[None] * 8, tags, None, None, None, None)

    first = spark.createDataFrame([row("a", "x", ["t"]), row("b", "x")], schemas.PRODUCT).withColumn("valid_from", F.lit(None).cast("string")).withColumn("valid_to", F.lit(None).cast("string"))
    lines = [("f1", 1, row("a", "lost")), ("f1", 2, row("a", "x", ["t"])), ("f2", 1, row("a", "y")), ("f3", 1, row("a", "x", ["t"])), ("f3", 1, row("c", None))]
    parsed = spark.createDataFrame([(f, n, *r) for f, n, r in lines], "file_name string, line_no long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PRODUCT))
    got = sorted(((r.product_id, r.name, r.valid_from, r.valid_to) for r in catalog.add_versions(first, parsed).collect()), key=repr)
    assert got == sorted([("a", "x", None, "f2"), ("a", "y", "f2", "f3"), ("a", "x", "f3", None), ("b", "x", None, None), ("c", None, "f3", None)], key=repr)


def test_erasure_matches_sql(spark, sf01):
    assert rows_of(erasure.customer_erasure(spark, sf01)) == sql_rows(sf01, erasure.ERASURE_SQL)


def test_erasure_leaves_all_else(spark, sf001):
    tables = {name: read_table(spark, sf001, name) for name in erasure.TABLES}
    ids = [r[0] for r in tables["shoppers"].select("customer_id").orderBy("customer_id").limit(2).collect()]
    time = dt.datetime(2026, 1, 1)
    values = [f'{{"customer_id":"{ids[0]}"}}', f"x{ids[0]}", f"{ids[0]} met {ids[1]}, broken", None, f"{ids[0].upper()}", f"<{ids[1]}>"]
    extra = [("made-up", 0, i, None, v, time) for i, v in enumerate(values)] + [("made-up", 0, 0, None, values[0], time)]
    base = tables["event_messages"].filter(~F.coalesce(F.col("msg_value").rlike("|".join(ids)), F.lit(False)))
    tables["event_messages"] = base.union(spark.createDataFrame(extra, schemas.EVENT_MESSAGES))
    erased = erasure.erase_customers(spark.createDataFrame([(i,) for i in ids], "customer_id string"), tables)
    assert {r.customer_id: r.messages_erased for r in erased.report.collect()} == {ids[0]: 3, ids[1]: 2}
    messages = erased.tables["event_messages"]
    kept = [v for i, v in enumerate(values) if i in (1, 3, 4)]
    assert sorted(map(repr, kept + [None] * 4)) == sorted(repr(r.msg_value) for r in messages.filter("topic = 'made-up'").collect())
    assert rows_of(messages.filter("topic != 'made-up'")) == rows_of(base)
    assert rows_of(events.EV.rollup(messages)) == rows_of(events.EV.rollup(tables["event_messages"]))
    for name in ("shoppers", "reviews", "prediction_scores"):
        assert rows_of(erased.tables[name]) == rows_of(tables[name].filter(~F.col("customer_id").isin(ids)))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_visits_match_sql(spark, folder):
    assert rows_of(jobs.shopper_visits_stream(spark, data_dir(folder))) == sql_rows(data_dir(folder), VS.VISITS_SQL)


def test_visits_in_any_order(spark, tmp_path):
    offset, rng = itertools.count(), random.Random(9)
    start = dt.datetime(2025, 12, 31, 20)

    def action(minute, customer="a", kind="click"):
        return "events", 0, next(offset), None, json.dumps({"customer_id": customer, "type": kind}), start + dt.timedelta(minutes=minute)

    # 0-29 and 59-88 are joined by the late 44; 118 is exactly 30 minutes later.
    late = action(44, kind="VIEW")
    first = [action(m) for m in (0, 29, 59, 88, 118)] + [action(7, "b", "other")]
    many = [action(rng.uniform(0, 5000), "busy") for _ in range(300)]
    rng.shuffle(many)
    paths, landing = VS.VisitPaths.under(new_run_dir(spark, "test_visits")), str(tmp_path)
    for part in (first + many[:100], many[100:] + first[:3], [late, late]):
        spark.createDataFrame(part, schemas.EVENT_MESSAGES).coalesce(1).write.mode("append").parquet(landing)
        stream = table_stream(spark, landing, "event_messages", files="*.parquet")
        VS.start_visits(stream, paths, available_now=True, publish_every=2).awaitTermination()
    found = VS.current_visits(spark, paths)[0]
    minutes = lambda t: (t - start).total_seconds() / 60
    assert sorted((minutes(r.started_at), minutes(r.ended_at), r.actions, r.clicks, r.views) for r in found.filter("customer_id = 'a'").collect()) == [
        (0, 88, 5, 4, 1), (118, 118, 1, 1, 0)]
    times = sorted(m[5] for m in many)
    gaps = sum(b - a >= dt.timedelta(minutes=30) for a, b in zip(times, times[1:]))
    busy = found.filter("customer_id = 'busy'").collect()
    assert len(busy) == gaps + 1 and sum(r.actions for r in busy) == 300
    # A batch replayed after its pieces were written changes nothing.
    want = rows_of(found)
    VS.process_batch(paths)(spark.createDataFrame([late], schemas.EVENT_MESSAGES).select("msg_time", "msg_value"), 2)
    assert rows_of(VS.current_visits(spark, paths)[0]) == want


def test_visits_are_merged_with_one_shuffle(spark, capsys):
    """A replayed batch, one without actions, a late action and a stored table, merged after one exchange of the pieces."""
    start = dt.datetime(2026, 1, 1)

    def batch(*found):
        rows = [("events", 0, i, None, value, start + dt.timedelta(minutes=minute)) for i, (minute, value) in enumerate(found)]
        return spark.createDataFrame(rows, schemas.EVENT_MESSAGES)

    click = '{"customer_id": "%s", "type": "click"}'
    odd = [(1, None), (2, ""), (3, "{"), (4, '{"customer_id": null, "type": "click"}'), (5, '{"customer_id": "a"}'), (6, '{"customer_id": 7, "type": "view"}')]
    paths = VS.VisitPaths.under(new_run_dir(spark, "test_visit_shuffles"))
    handle = VS.process_batch(paths)
    first = batch((0, click % "a"), (0, click % "a"), (25, click % "a"), (60, click % "a"), (0, click % ""), *odd)
    handle(first, 0)
    handle(first, 0)
    VS.publish_visits(spark, paths)
    handle(batch(*odd), 1)
    for _ in range(2):
        handle(batch((40, click % "a"), (60, click % "b")), 2)
    found, through = VS.current_visits(spark, paths)
    minutes = lambda t: (t - start).total_seconds() / 60
    want = [("", 0, 0, 1), ("a", 0, 60, 5), ("b", 60, 60, 1)]
    assert through == 2 and sorted((r.customer_id, minutes(r.started_at), minutes(r.ended_at), r.actions) for r in found.collect()) == want
    capsys.readouterr()
    found.sortWithinPartitions("customer_id", "started_at").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "rangepartitioning(customer_id" in plan
    # A busy customer's actions are added up before they are shuffled.
    VS.visit_pieces(VS.actions(first)).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("partial_sum")


def test_command_line_knows_the_jobs():
    from shelfline.cli import jobs as registered

    assert {"store_reload", "nightly_shop_refresh", "customer_erasure", "product_history", "shopper_visits_stream", "autocomplete_table"} <= set(registered())


def test_login_lookup_is_exact(spark, tmp_path):
    """Accounts are made up; their emails differ in case and spaces only."""
    from shelfline.plans import shoppers

    emails = {"c1": "ann@example.com", "c2": "Ann@example.com", "c3": " ann@example.com", "c4": "ann@example.com", "c5": None}
    rows = [(c, None, e, *[None] * 7) for c, e in emails.items()]
    spark.createDataFrame(rows, schemas.SHOPPERS).write.parquet(f"{tmp_path}/shoppers.parquet")
    for email, found in ((None, ["c1", "c4"]), ("Ann@example.com", ["c2"]), ("nobody", [])):
        assert sorted(r.customer_id for r in shoppers.customer_login_lookup(spark, str(tmp_path), email).collect()) == found
