import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.config import new_run_dir
from shelfline.functions import timegrain as TG
from shelfline.operators import events as EV
from shelfline.plans import events
from shelfline.sources.rollups import add_counts, read_totals
from shelfline.sources.sinks import current_parts, current_version
from shelfline.sources.tables import read_table
from tests.conftest import rows_of, sql_rows

ORACLES = {
    events.event_enrich: events.ENRICH_SQL,
    events.archive_second_lookup: events.ARCHIVE_SECOND_SQL,
    events.rollup_second: events.ROLLUP_SQL["second"],
    events.rollup_minute: events.ROLLUP_SQL["minute"],
    events.rollup_hour: events.ROLLUP_SQL["hour"],
    events.rollup_day: events.ROLLUP_SQL["day"],
    events.rollup_month: events.ROLLUP_SQL["month"],
    events.rollup_year: events.ROLLUP_SQL["year"],
    events.rollup_all_grains: events.ALL_GRAINS_SQL,
    events.product_click_rollups: events.PRODUCT_CLICK_SQL,
    events.rollup_merge: events.MERGE_SQL,
    events.rollup_lookup: events.ROLLUP_LOOKUP_SQL,
    events.rollup_bucket_lookup: events.BUCKET_LOOKUP_SQL,
}


@pytest.mark.parametrize("job", list(ORACLES), ids=lambda j: j.__name__)
def test_event_jobs_match_expected_sql(spark, sf01, job):
    assert rows_of(job(spark, sf01)) == sql_rows(sf01, ORACLES[job])


def _rollup_rows(spark, rows):
    return spark.createDataFrame(rows, "rollup_type string, rollup_time string, rollup_grouping_id string,"
                                       " rollup_sub_grouping_id string, rollup_value long")


def test_merge_adds_key_by_key_in_64_bits(spark):
    stored = _rollup_rows(spark, [("day", "1", "a", "", 3), ("day", "1", "b", "", 1), ("year", "0", "a", "", 2**31 - 1)])
    delta = _rollup_rows(spark, [("day", "1", "a", "", 2), ("day", "1", "c", "", 4), ("year", "0", "a", "", 1)])
    got = {(r[0], r[2]): r[4] for r in EV.merge_rollups(stored, delta).collect()}
    assert got == {("day", "a"): 5, ("day", "b"): 1, ("day", "c"): 4, ("year", "a"): 2**31}


def test_merging_halves_equals_merging_all(spark, sf01):
    msgs = read_table(spark, sf01, "event_messages")
    stored = read_table(spark, sf01, "rollup_store")
    first = msgs.filter("kafka_offset % 2 = 0")
    second = msgs.filter("kafka_offset % 2 = 1")
    step = EV.merge_rollups(EV.merge_rollups(stored, EV.rollup(first)), EV.rollup(second))
    assert rows_of(step) == rows_of(EV.merge_rollups(stored, EV.rollup(msgs)))


def test_every_grain_sums_to_distinct_messages(spark, sf01):
    msgs = read_table(spark, sf01, "event_messages")
    n = EV.distinct_messages(msgs).count()
    sums = {r[0]: r[1] for r in EV.rollup(msgs).groupBy("rollup_type").sum("rollup_value").collect()}
    assert sums == {g: n for g in TG.GRAINS}


def test_redelivered_and_late_messages(spark):
    t = dt.datetime(2025, 12, 31, 23, 59, 59, 999000)
    rows = [
        ("events", 0, 1, "k", "{}", t), ("events", 0, 1, "k", "{}", t),  # redelivered copy
        ("events", 0, 2, None, None, t + dt.timedelta(milliseconds=1)),
        ("events", 0, 3, "k", "x", t - dt.timedelta(days=3)),  # late
    ]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, msg_key string,"
                                     " msg_value string, msg_time timestamp_ntz")
    counts = {(r[0], r[1]): r[4] for r in EV.rollup(df).collect()}
    assert counts[("year", "1735603200000")] == 2 and counts[("year", "1767139200000")] == 1
    assert counts[("month", "1764460800000")] == 2
    enriched = {r["kafka_offset"]: r for r in EV.enrich(EV.distinct_messages(df)).collect()}
    assert len(enriched) == 3 and enriched[1]["month"] == 11 and enriched[2]["month"] == 0
    assert enriched[2]["value"] is None and enriched[1]["uuid"] != enriched[2]["uuid"]
    keyed = EV.rollup(df, group_col="msg_key")
    assert {r[2] for r in keyed.collect()} == {"k"}


def test_bucket_bounds_of_stored_labels():
    day = dt.timedelta(days=1)
    assert EV.bucket_bounds("month", "1764460800000") == (dt.datetime(2025, 12, 1), dt.datetime(2026, 1, 1))
    assert EV.bucket_bounds("year", "1735603200000") == (dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1))
    assert EV.bucket_bounds("day", "1766534400000") == (dt.datetime(2025, 12, 24), dt.datetime(2025, 12, 24) + day)
    assert EV.bucket_bounds("second", "1767225599000")[1] == dt.datetime(2026, 1, 1)
    assert EV.bucket_bounds("month", "1764547200000", "calendar")[0] == dt.datetime(2025, 12, 1)


@pytest.mark.parametrize("grain", ["hour", "month", "year"])
def test_bucket_lookup_equals_full_merge(spark, sf01, grain):
    merged = events.merged_rollups(spark, sf01).filter(f"rollup_type = '{grain}'")
    label = merged.orderBy(F.col("rollup_value").desc(), "rollup_time").first()["rollup_time"]
    got = events.merged_bucket(spark, sf01, grain, label)
    assert rows_of(got) == rows_of(merged.filter(F.col("rollup_time") == label))


def test_adding_counts_rewrites_only_their_months(spark):
    root = new_run_dir(spark, "test_totals")
    december, november = str(dt.datetime(2025, 12, 5, tzinfo=dt.UTC).timestamp() * 1000)[:-2], "1763424000000"
    add_counts(_rollup_rows(spark, [("day", december, "a", "", 3), ("day", november, "a", "", 1), ("year", "x", "a", "", 7)]), root)
    before, version = current_parts(spark, root), current_version(spark, root)
    assert sorted(before) == ["day-2025-11", "day-2025-12", "year-other"]
    old = read_totals(spark, root)
    add_counts(_rollup_rows(spark, [("day", december, "a", "", 2), ("day", december, "b", "", 4), ("hour", november, "a", "", 1)]), root)
    after = current_parts(spark, root)
    assert {part for part in before if before[part] == after[part]} == {"day-2025-11", "year-other"}
    assert sorted(tuple(r) for r in read_totals(spark, root).collect()) == [
        ("day", november, "a", "", 1), ("day", december, "a", "", 5), ("day", december, "b", "", 4), ("hour", november, "a", "", 1), ("year", "x", "a", "", 7)]
    # The totals before stay as they were.
    assert old.count() == 3 and dict(spark.read.parquet(f"{version}/parts").collect()) == before
    add_counts(_rollup_rows(spark, []), root)
    assert current_parts(spark, root) == after
