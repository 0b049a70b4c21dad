import pytest
from pyspark.sql import functions as F

from shelfline.functions import text, timegrain as TG


def test_tokens_split_like_words(spark):
    df = spark.createDataFrame([("Light-Weight O'Neil 3.5mm a_b Café, U.S.A. 1,000 a.1",)], "s string")
    got = df.select(text.tokens("s").alias("t")).first()["t"]
    assert got == ["light", "weight", "o'neil", "3.5mm", "a_b", "café", "u.s.a", "1,000", "a", "1"]


def test_token_match_is_whole_word_and_case_blind(spark):
    names = ["Light", "light-weight", "lights", "delight", None, "LIGHT BULB", "Überlight"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r["name"] for r in df.filter(text.has_token("name", "light")).collect()]
    assert got == ["Light", "light-weight", "LIGHT BULB"]


def _labels(spark, ts: str, style: str):
    df = spark.createDataFrame([(ts,)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    return [df.select(TG.bucket_label("t", g, style)).first()[0] for g in TG.GRAINS]


def test_bucket_labels_calendar_and_stored(spark):
    calendar = _labels(spark, "2024-03-15 10:20:30.5", "calendar")
    assert calendar == ["1710498030000", "1710498000000", "1710496800000", "1710460800000",
                        "1709251200000", "1704067200000"]
    stored = _labels(spark, "2024-03-15 10:20:30.5", "stored")
    # Month and year buckets are labelled by the day before their first day.
    assert stored[4] == "1709164800000" and stored[5] == "1703980800000"
    assert stored[:4] == calendar[:4]


@pytest.mark.parametrize("ts", ["2025-12-31 23:59:59.999", "2025-07-01 00:30:00", "1969-12-31 23:59:59.5"])
def test_bucket_labels_ignore_session_time_zone(spark, ts):
    before = _labels(spark, ts, "stored")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _labels(spark, ts, "stored") == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_summer_labels(spark):
    assert _labels(spark, "2025-07-01 00:30:00.250", "calendar") == [
        "1751329800000", "1751329800000", "1751328000000", "1751328000000", "1751328000000", "1735689600000"]


def test_year_end_falls_in_different_buckets(spark):
    a = _labels(spark, "2023-12-31 23:59:59.999", "stored")
    b = _labels(spark, "2024-01-01 00:00:00", "stored")
    assert all(x != y for x, y in zip(a, b))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_utc_instant_round_trips(spark, zone):
    df = spark.createDataFrame([("2025-11-02 05:30:00.123456",), ("1969-12-31 23:59:59.5",)], "s string")
    df = df.select(F.col("s").cast("timestamp_ntz").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = df.select(F.unix_micros(TG.utc_instant("t")).alias("us"), TG.epoch_millis("t").alias("ms")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["us"] for r in got] == [1762061400123456, -500000]
    assert [r["ms"] for r in got] == [1762061400123, -500]
