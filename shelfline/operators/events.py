"""Click-stream events: one row per message, archive rows, time rollups and
merges with stored totals.

A message is identified by (topic, kafka_partition, kafka_offset); a
redelivered copy is an exact repeat and counts once. Time is the message's
own UTC time, so a late message counts in its own bucket.

Rollups count the distinct messages of each second, then add those counts up at
every grain. Partial counts are taken in every task before each shuffle. A hot group (one product with a large share of
messages) is pre-counted in every task, so it never gathers in one place.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import timegrain as TG

CLICK = "click"


UNKNOWN_TYPE = "unknown"


def event_type(value="msg_value") -> Column:
    """The event type named in a message's JSON value, trimmed and lower-cased.

    Null, empty, truncated or non-JSON values, and values without a type,
    give ``unknown``.
    """
    raw = F.get_json_object(F.col(value) if isinstance(value, str) else value, "$.type")
    typed = F.lower(F.trim(raw))
    return F.when(typed.isNull() | (typed == ""), F.lit(UNKNOWN_TYPE)).otherwise(typed)


def count_by_type(messages: DataFrame) -> DataFrame:
    """Distinct messages per event type: ``(record_type_code, messages)``; partial counts before the shuffle."""
    typed = distinct_messages(messages.select(*schemas.MESSAGE_KEY, "msg_value"))
    return typed.groupBy(event_type().alias("record_type_code")).agg(F.count(F.lit(1)).alias("messages"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position; redelivered copies dropped."""
    return messages.dropDuplicates(schemas.MESSAGE_KEY)


def message_uuid(topic="topic", partition="kafka_partition", offset="kafka_offset") -> Column:
    """A name-based UUID (version 3 layout) of the message position: stable across runs."""
    name = F.concat_ws("\u0000", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))
    h = F.md5(name)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def enrich(messages: DataFrame, type_col: str | None = None, month_from_zero: bool = True) -> DataFrame:
    """Archive rows: message position, calendar fields of its time, uuid, type and raw value.

    ``month_from_zero`` numbers January 0, as the stored archive does.
    """
    ts = TG.as_wallclock(F.col("msg_time"))
    month = F.month(ts) - F.lit(1) if month_from_zero else F.month(ts)
    record_type = F.col(type_col) if type_col else F.lit(CLICK)
    return messages.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        F.year(ts).alias("year"),
        month.cast("int").alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
        F.second(ts).alias("second"),
        message_uuid().alias("uuid"),
        record_type.alias("record_type_code"),
        F.col("msg_value").alias("value"),
    )


def fan_out(counts: DataFrame, grains: Sequence[str], label_style: str = "stored", sub_group: str = "") -> DataFrame:
    """Counts ``(_sec, _group, _n)`` at epoch milliseconds ``_sec`` summed per grain, bucket and group."""
    labels = F.array(
        *[
            F.struct(F.lit(g).alias("rollup_type"), TG.label_from_millis("_sec", g, label_style).alias("rollup_time"))
            for g in grains
        ]
    )
    exploded = counts.select(F.explode(labels).alias("_b"), "_group", "_n")
    return (
        exploded.groupBy(F.col("_b.rollup_type").alias("rollup_type"), F.col("_b.rollup_time").alias("rollup_time"),
                         F.col("_group").alias("rollup_grouping_id"))
        .agg(F.sum("_n").cast("long").alias("rollup_value"))
        .select(
            "rollup_type", "rollup_time", "rollup_grouping_id",
            F.lit(sub_group).alias("rollup_sub_grouping_id"), "rollup_value",
        )
    )


def rollup(
    messages: DataFrame,
    grains: Sequence[str] = TG.GRAINS,
    group_col: str | None = None,
    label_style: str = "stored",
    deduplicate: bool = True,
    group: Column | None = None,
) -> DataFrame:
    """Message counts per grain, bucket and group as rollup rows.

    The group is the constant ``click`` unless ``group_col`` names a column or
    ``group`` gives an expression over the message columns (messages whose
    group is null are left out).
    """
    if group is not None:
        msgs = messages.select(*schemas.MESSAGE_KEY, "msg_time", group.alias("_grouping"))
        group_col = "_grouping"
    else:
        msgs = messages.select(*schemas.MESSAGE_KEY, "msg_time", *([group_col] if group_col else []))
    if deduplicate:
        msgs = distinct_messages(msgs)
    key = F.col(group_col) if group_col else F.lit(CLICK)
    millis = TG.epoch_millis(F.col("msg_time"))
    if len(grains) == 1:
        label = TG.label_from_millis(millis, grains[0], label_style)
        counts = msgs.select(label.alias("rollup_time"), key.alias("rollup_grouping_id")).filter("rollup_grouping_id is not null")
        return counts.groupBy("rollup_time", "rollup_grouping_id").agg(F.count(F.lit(1)).alias("rollup_value")).select(
            F.lit(grains[0]).alias("rollup_type"), "rollup_time", "rollup_grouping_id", F.lit("").alias("rollup_sub_grouping_id"), "rollup_value"
        )
    per_second = (
        msgs.select((millis - F.pmod(millis, F.lit(1000))).alias("_sec"), key.alias("_group"))
        .filter(F.col("_group").isNotNull())
        .groupBy("_sec", "_group").agg(F.count(F.lit(1)).alias("_n"))
    )
    return fan_out(per_second, grains, label_style)


def merge_rollups(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored totals plus new counts, key by key, as 64-bit sums; keys in only one side keep their value."""
    both = stored.select(*schemas.ROLLUP_KEY, F.col("rollup_value").cast("long")).unionByName(
        delta.select(*schemas.ROLLUP_KEY, F.col("rollup_value").cast("long"))
    )
    return both.groupBy(*schemas.ROLLUP_KEY).agg(F.sum("rollup_value").cast("long").alias("rollup_value"))


def rollup_part() -> Column:
    """The part of the stored totals a row belongs to: its grain and the month of its label, as ``day-2025-12``."""
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rollup_time").try_cast("long") / F.lit(TG.DAY_MS)).cast("int"))
    month = F.format_string("%04d-%02d", F.year(date), F.month(date))
    return F.concat_ws("-", F.regexp_replace("rollup_type", "[^A-Za-z0-9]", ""), F.when(date.isNotNull(), month).otherwise("other"))


def rollup_key_filter(grain: str, label: str, group: str | None = None, sub_group: str | None = None) -> Column:
    cond = (F.col("rollup_type") == grain) & (F.col("rollup_time") == label)
    if group is not None:
        cond = cond & (F.col("rollup_grouping_id") == group)
    if sub_group is not None:
        cond = cond & (F.col("rollup_sub_grouping_id") == sub_group)
    return cond


def lookup_rollup(rollups: DataFrame, grain: str, label: str, group: str | None = None,
                  sub_group: str | None = None) -> DataFrame:
    """Stored rows of one bucket; with ``group`` (and ``sub_group``) one total. Filters reach the scan."""
    return rollups.filter(rollup_key_filter(grain, label, group, sub_group))


_EPOCH = dt.datetime(1970, 1, 1)
_DAY = dt.timedelta(days=1)


def bucket_bounds(grain: str, label: str, label_style: str = "stored") -> tuple[dt.datetime, dt.datetime]:
    """UTC wall-clock [start, end) of the bucket a label names, for pruning message scans."""
    at = _EPOCH + dt.timedelta(milliseconds=int(label))
    if grain in ("month", "year") and label_style == "stored":
        at = at + _DAY
    if grain == "second":
        return at, at + dt.timedelta(seconds=1)
    if grain == "minute":
        return at, at + dt.timedelta(minutes=1)
    if grain == "hour":
        return at, at + dt.timedelta(hours=1)
    if grain == "day":
        return at, at + _DAY
    if grain == "month":
        days = calendar.monthrange(at.year, at.month)[1]
        return at, at + dt.timedelta(days=days)
    if grain == "year":
        return at, at.replace(year=at.year + 1)
    raise ValueError(f"unknown grain {grain!r}")


def messages_between(messages: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Messages with ``start <= msg_time < end``; the range reaches the Parquet scan."""
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return messages.filter((F.col("msg_time") >= lo) & (F.col("msg_time") < hi))
