"""Click-stream jobs in batch: archive rows, rollups at six grains, per-product
rollups, merges into the stored totals, and lookups of stored buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..config import new_run_dir
from ..functions import timegrain as TG
from ..operators import events as EV
from ..sources.rollups import add_counts, read_totals
from ..sources.tables import read_rollup_store, read_table

ARCHIVE_SECOND = dt.datetime(2025, 12, 31, 23, 59, 59)
LOOKUP_DAY = "1766534400000"  # 2025-12-24 00:00 UTC
BUCKET_DAY = "1763596800000"  # 2025-11-20 00:00 UTC


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_messages")


def event_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct message as an archive row: calendar fields (month from 0), uuid, type click, raw value."""
    return EV.enrich(EV.distinct_messages(messages(spark, root)))


def archive_second(spark: SparkSession, root: str, at: dt.datetime) -> DataFrame:
    """Archive rows of one second; the time range prunes the message scan."""
    msgs = EV.messages_between(messages(spark, root), at, at + dt.timedelta(seconds=1))
    return EV.enrich(EV.distinct_messages(msgs))


def archive_second_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Archived events of 2025-12-31 23:59:59 UTC."""
    return archive_second(spark, root, ARCHIVE_SECOND)


def _grain(grain: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return EV.rollup(messages(spark, root), [grain])

    job.__name__ = f"rollup_{grain}"
    job.__doc__ = f"Distinct message counts per {grain} bucket for the click group, as stored rollup rows."
    return job


rollup_second = _grain("second")
rollup_minute = _grain("minute")
rollup_hour = _grain("hour")
rollup_day = _grain("day")
rollup_month = _grain("month")
rollup_year = _grain("year")


def rollup_all_grains(spark: SparkSession, root: str) -> DataFrame:
    """All six grains of the click group in one table, counted in one aggregation."""
    return EV.rollup(messages(spark, root), TG.GRAINS)


def product_click_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Message counts per product (the message key) at all six grains; keyless messages left out."""
    return EV.rollup(messages(spark, root), TG.GRAINS, group_col="msg_key")


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages per event type read from the message value (unknown when unreadable)."""
    return EV.count_by_type(messages(spark, root))


def event_type_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Message counts at all six grains per event type read from the message value."""
    return EV.rollup(messages(spark, root), TG.GRAINS, group=EV.event_type())


def merged_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Stored totals plus the counts of all messages (not stored)."""
    return EV.merge_rollups(read_rollup_store(spark, root), EV.rollup(messages(spark, root), TG.GRAINS))


def rollup_merge(spark: SparkSession, root: str) -> DataFrame:
    """Add the messages' counts to the stored totals and publish the result by grain and month.

    The stored totals themselves stay as they are. Later counts can be added to the
    published table at the price of the months they fall in.
    """
    table = new_run_dir(spark, "rollup")
    add_counts(EV.rollup(messages(spark, root), TG.GRAINS), table, initial=read_rollup_store(spark, root))
    return read_totals(spark, table)


def merged_bucket(spark: SparkSession, root: str, grain: str, label: str,
                  group: str | None = None, sub_group: str | None = None) -> DataFrame:
    """Merged totals of one bucket; only messages inside the bucket's time range are read."""
    start, end = EV.bucket_bounds(grain, label)
    cond = EV.rollup_key_filter(grain, label, group, sub_group)
    stored = read_rollup_store(spark, root).filter(cond)
    fresh = EV.rollup(EV.messages_between(messages(spark, root), start, end), [grain]).filter(cond)
    return EV.merge_rollups(stored, fresh)


def rollup_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The merged click total of the day 2025-12-24."""
    return merged_bucket(spark, root, "day", LOOKUP_DAY, EV.CLICK, "")


def rollup_bucket_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every merged total of the day 2025-11-20, whatever the group."""
    return merged_bucket(spark, root, "day", BUCKET_DAY)


# Expected results as DuckDB SQL, over views named like the tables.
_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM event_messages
"""
ENRICH_SQL = f"""
WITH m AS ({_MESSAGES_SQL}), h AS (
  SELECT *, md5(concat_ws(chr(0), topic, kafka_partition::VARCHAR, kafka_offset::VARCHAR)) AS hx FROM m)
SELECT topic, kafka_partition, kafka_offset, year(msg_time)::INTEGER AS year, (month(msg_time) - 1)::INTEGER AS month,
       day(msg_time)::INTEGER AS day, hour(msg_time)::INTEGER AS hour, minute(msg_time)::INTEGER AS minute,
       second(msg_time)::INTEGER AS second,
       concat_ws('-', substr(hx, 1, 8), substr(hx, 9, 4), '3' || substr(hx, 14, 3),
                 substr('89ab', (('0x' || substr(hx, 17, 1))::INTEGER % 4) + 1, 1) || substr(hx, 18, 3),
                 substr(hx, 21, 12)) AS uuid,
       'click' AS record_type_code, msg_value AS value
FROM h
"""
ARCHIVE_SECOND_SQL = f"""
SELECT * FROM ({ENRICH_SQL}) e
WHERE year = 2025 AND month = 11 AND day = 31 AND hour = 23 AND minute = 59 AND second = 59
"""
_LABELS = {
    "second": "(epoch_ms(msg_time) // 1000) * 1000",
    "minute": "(epoch_ms(msg_time) // 60000) * 60000",
    "hour": "(epoch_ms(msg_time) // 3600000) * 3600000",
    "day": "(epoch_ms(msg_time) // 86400000) * 86400000",
    "month": "epoch_ms(date_trunc('month', msg_time)) - 86400000",
    "year": "epoch_ms(date_trunc('year', msg_time)) - 86400000",
}


def _grain_sql(grain: str, group: str = "'click'") -> str:
    return f"""
SELECT '{grain}' AS rollup_type, ({_LABELS[grain]})::VARCHAR AS rollup_time, {group} AS rollup_grouping_id,
       '' AS rollup_sub_grouping_id, count(*)::BIGINT AS rollup_value
FROM ({_MESSAGES_SQL}) m WHERE {group} IS NOT NULL GROUP BY 1, 2, 3
"""


ROLLUP_SQL = {g: _grain_sql(g) for g in TG.GRAINS}
ALL_GRAINS_SQL = " UNION ALL ".join(f"({ROLLUP_SQL[g]})" for g in TG.GRAINS)
PRODUCT_CLICK_SQL = " UNION ALL ".join(f"({_grain_sql(g, 'msg_key')})" for g in TG.GRAINS)
MERGE_SQL = f"""
SELECT rollup_type, rollup_time, rollup_grouping_id, rollup_sub_grouping_id, sum(rollup_value)::BIGINT AS rollup_value
FROM (SELECT rollup_type, rollup_time, rollup_grouping_id, rollup_sub_grouping_id, rollup_value::BIGINT AS rollup_value
      FROM rollup_store UNION ALL ({ALL_GRAINS_SQL})) u
GROUP BY 1, 2, 3, 4
"""
ROLLUP_LOOKUP_SQL = f"""
SELECT * FROM ({MERGE_SQL}) m WHERE rollup_type = 'day' AND rollup_time = '{LOOKUP_DAY}'
  AND rollup_grouping_id = 'click' AND rollup_sub_grouping_id = ''
"""
BUCKET_LOOKUP_SQL = f"SELECT * FROM ({MERGE_SQL}) m WHERE rollup_type = 'day' AND rollup_time = '{BUCKET_DAY}'"
