import datetime as dt
import os
import random
import tempfile
import time

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfline import schemas
from shelfline.config import new_run_dir
from shelfline.operators import index as IX
from shelfline.plans import catalog, events, index
from shelfline.sources.tables import read_rollup_store, read_table
from shelfline.streaming import catalog as CS
from shelfline.streaming import events as ES
from shelfline.streaming import running_counts as RC
from shelfline.streaming.sources import table_stream
from tests.conftest import data_dir, rows_of


def land(table, parts, folder, redeliver=0):
    """Split a stored table into ``parts`` landed files, in order; optionally repeat
    ``redeliver`` rows of the first part at the start of the last part."""
    pieces = []
    n = table.num_rows
    for i in range(parts):
        pieces.append(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts))
    if redeliver:
        import pyarrow as pa

        pieces[-1] = pa.concat_tables([pieces[0].slice(0, redeliver), pieces[-1]])
    return pieces


def write_piece(piece, folder, i):
    pq.write_table(piece, os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def events_root():
    return data_dir("sf0.001")


def test_event_job_survives_restart_and_replay(spark, events_root):
    source = pq.read_table(os.path.join(events_root, "event_messages.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    pieces = land(source, 4, landing, redeliver=25)
    paths = ES.EventJobPaths.under(new_run_dir(spark, "test_event_job"))
    initial = read_rollup_store(spark, events_root)
    for i in range(2):
        write_piece(pieces[i], landing, i)
    stream = table_stream(spark, landing, "event_messages", files="*.parquet", max_files_per_trigger=1)
    # Snapshot the totals every other batch while the stream runs.
    ES.start_event_job(stream, paths, available_now=True, initial=initial, compact_every=2).awaitTermination()
    # Replay batch 1 as if the job had stopped after writing but before committing.
    handler = ES.process_batch(paths, initial, compact_every=2)
    handler(spark.read.schema(stream.schema).parquet(os.path.join(landing, "part-001.parquet")), 1)
    for i in range(2, 4):
        write_piece(pieces[i], landing, i)
    stream = table_stream(spark, landing, "event_messages", files="*.parquet", max_files_per_trigger=1)
    ES.start_event_job(stream, paths, available_now=True).awaitTermination()

    batch = rows_of(events.event_enrich(spark, events_root))
    assert rows_of(ES.archive_rows(spark, paths)) == batch
    want = rows_of(events.merged_rollups(spark, events_root))
    assert rows_of(ES.rollup_totals(spark, paths, initial)) == want
    assert rows_of(ES.compact_rollups(spark, paths, initial)) == want
    assert rows_of(ES.rollup_totals(spark, paths, initial)) == want


@pytest.mark.parametrize("watermark", [None, "30 days"])
def test_running_counts_continue_from_checkpoint(spark, events_root, watermark):
    source = pq.read_table(os.path.join(events_root, "event_messages.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    pieces = land(source, 3, landing, redeliver=10)
    paths = RC.RunningCountPaths.under(new_run_dir(spark, "test_running_counts"))
    write_piece(pieces[0], landing, 0)
    stream = table_stream(spark, landing, "event_messages", files="*.parquet", max_files_per_trigger=1)
    RC.start_running_counts(stream, paths, available_now=True, watermark=watermark).awaitTermination()
    for i in (1, 2):
        write_piece(pieces[i], landing, i)
    stream = table_stream(spark, landing, "event_messages", files="*.parquet", max_files_per_trigger=1)
    RC.start_running_counts(stream, paths, available_now=True, watermark=watermark).awaitTermination()
    assert rows_of(RC.latest_counts(spark, paths)) == rows_of(events.rollup_all_grains(spark, events_root))


def test_catalog_stream_equals_batch_refresh(spark):
    root = data_dir("sf0.01")
    lines = pq.read_table(os.path.join(root, "product_lines.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    files = sorted(set(lines.column("file_name").to_pylist()))
    paths = CS.CatalogStreamPaths.under(new_run_dir(spark, "test_catalog_stream"))
    base = read_table(spark, root, "product")
    base_postings = IX.build_postings(base)
    half = len(files) // 2
    for phase in (files[:half], files[half:]):
        for name in phase:
            write_piece(lines.filter(pc.equal(lines.column("file_name"), name)), landing, files.index(name))
        stream = table_stream(spark, landing, "product_lines", files="*.parquet")
        # Snapshots of catalog and postings every other batch while the stream runs.
        CS.start_catalog_stream(stream, paths, available_now=True, base=base, base_postings=base_postings,
                                compact_every=2).awaitTermination()
    # Replay the first file's batch, as after a stop between writing and committing it.
    first = spark.read.schema(stream.schema).parquet(os.path.join(landing, "part-000.parquet"))
    CS.append_classified(paths.lines)(first, 0)
    got_catalog = CS.current_catalog(spark, base, paths)
    version = catalog.load_product_lines(spark, root)
    want_catalog = catalog.upserted_catalog(base, catalog.parsed_rows(spark, version))
    assert rows_of(got_catalog) == rows_of(want_catalog)
    got = CS.current_postings(spark, base, base_postings, paths)
    assert rows_of(got) == rows_of(index.search_index_refresh(spark, root))
    # Refreshing equals rebuilding over the updated catalog.
    assert rows_of(got) == rows_of(IX.build_postings(want_catalog))
    assert rows_of(CS.quarantined(spark, paths)) == rows_of(catalog.quarantine_rows(spark, version))
    # A final snapshot reads the same as merging on read.
    _, postings = CS.publish_current(spark, base, base_postings, paths)
    assert rows_of(spark.read.parquet(postings)) == rows_of(got)
    assert rows_of(CS.current_catalog(spark, base, paths)) == rows_of(want_catalog)


def test_table_stream_reads_single_file_and_folder_tables(spark, events_root):
    folder = tempfile.mkdtemp(prefix="tables-")
    # The same table landed as a folder of part files.
    read_table(spark, events_root, "event_messages").repartition(3).write.parquet(f"{folder}/event_messages.parquet")
    for root in (events_root, folder):
        paths = ES.EventJobPaths.under(new_run_dir(spark, "test_layout"))
        ES.start_event_job(table_stream(spark, root, "event_messages"), paths, available_now=True).awaitTermination()
        assert rows_of(ES.archive_rows(spark, paths)) == rows_of(events.event_enrich(spark, events_root))


def test_batches_may_span_years(spark):
    """Messages of 1,000 days arrive in two batches, with a replay; a batch gives a day one file, or two where tasks meet."""
    import datetime as dt
    from pyspark.sql import functions as F
    from shelfline import schemas
    from shelfline.operators import events as EV

    messages = spark.range(2000).select(
        F.lit("events").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"), F.lit("p").alias("msg_key"),
        F.lit("{}").alias("msg_value"), (F.lit(dt.datetime(2023, 1, 1)) + F.make_dt_interval((F.col("id") % 1000).cast("int"))).cast("timestamp_ntz").alias("msg_time"),
    ).select(*schemas.EVENT_MESSAGES.fieldNames())
    paths = ES.EventJobPaths.under(new_run_dir(spark, "test_event_years"))
    handle = ES.process_batch(paths)
    for batch, part in ((0, "kafka_offset < 1100"), (1, "kafka_offset >= 900"), (1, "kafka_offset >= 900")):
        handle(messages.filter(part), batch)
    assert ES.archive_rows(spark, paths).count() == 2000
    assert rows_of(ES.rollup_totals(spark, paths, EV.rollup(messages.limit(0)))) == rows_of(EV.rollup(messages))
    files = spark.read.parquet(paths.archive).select("year", "month", "day", "batch_id", F.input_file_name().alias("file"))
    assert files.groupBy("year", "month", "day", "batch_id").agg(F.countDistinct("file").alias("n")).filter("n > 2").isEmpty()


def test_redelivery_reads_only_the_days_of_its_batch(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from shelfline import schemas
    from shelfline.operators import events as EV

    rows = [("events", 0, i, None, "{}", dt.datetime(2025, 12, 1) + dt.timedelta(days=i)) for i in range(60)]
    messages = spark.createDataFrame(rows, schemas.EVENT_MESSAGES)
    paths = ES.EventJobPaths.under(new_run_dir(spark, "test_event_days"))
    assert ES.archived_days(spark, paths.archive, EV.enrich(messages)) is None
    ES.process_batch(paths)(messages, 0)
    again = messages.filter(F.col("kafka_offset").isin(3, 40))
    known = ES.archived_days(spark, paths.archive, EV.enrich(again))
    assert len(known.inputFiles()) == 2 and known.count() == 2
    ES.process_batch(paths)(again, 1)
    assert ES.archive_rows(spark, paths).count() == 60
    assert ES.archived_days(spark, paths.archive, EV.enrich(again.limit(0))) is None


def test_a_batch_takes_all_landed_files(spark, events_root):
    landing = tempfile.mkdtemp(prefix="landing-")
    for i, piece in enumerate(land(pq.read_table(os.path.join(events_root, "event_messages.parquet")), 20, landing)):
        write_piece(piece, landing, i)
    paths = ES.EventJobPaths.under(new_run_dir(spark, "test_event_files"))
    query = ES.start_event_job(table_stream(spark, landing, "event_messages", files="*.parquet"), paths, available_now=True)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) < 5
    assert rows_of(ES.archive_rows(spark, paths)) == rows_of(events.event_enrich(spark, events_root))


def wait_for(condition, seconds):
    """Seconds until ``condition`` holds; fails after ``seconds``."""
    start = time.monotonic()
    while not condition():
        assert time.monotonic() - start < seconds
        time.sleep(0.2)
    return time.monotonic() - start


def test_a_landed_file_is_searchable_within_ten_seconds(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "product_lines").limit(1)
    pid = "{:08x}-d62a-11e7-8a11-3b7e91c04d25"
    made_up = [(f"product_2026010{i}_001.csv", 1, f"{pid.format(i)},zyzzyva{i},,,,,,,,,,,,,") for i in (1, 2)]
    base = read_table(spark, sf001, "product").limit(20)
    postings = IX.build_postings(base)
    paths = CS.CatalogStreamPaths.under(new_run_dir(spark, "test_timing"))
    landing = str(tmp_path)

    def land_file(row):
        spark.createDataFrame([row], lines.schema).coalesce(1).write.mode("append").parquet(landing)

    def found(word):
        return not IX.products_with_token(CS.current_postings(spark, base, postings, paths), "name", word).isEmpty()

    land_file(made_up[0])
    query = CS.start_catalog_stream(table_stream(spark, landing, "product_lines", files="*.parquet"), paths)
    try:
        wait_for(lambda: found("zyzzyva1"), 60)  # the first batch compiles the parser
        land_file(made_up[1])
        wait_for(lambda: found("zyzzyva2"), 10)
    finally:
        query.stop()


def test_event_job_on_a_timed_trigger(spark, events_root, tmp_path):
    pieces = land(pq.read_table(os.path.join(events_root, "event_messages.parquet")), 2, str(tmp_path))
    paths = ES.EventJobPaths.under(new_run_dir(spark, "test_timed_events"))
    write_piece(pieces[0], str(tmp_path), 0)
    query = ES.start_event_job(table_stream(spark, str(tmp_path), "event_messages", files="*.parquet"), paths, trigger_interval="1 second")
    try:
        wait_for(lambda: query.lastProgress and query.lastProgress["batchId"] >= 0, 60)
        write_piece(pieces[1], str(tmp_path), 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(ES.archive_rows(spark, paths)) == rows_of(events.event_enrich(spark, events_root))
    initial = read_rollup_store(spark, events_root)
    assert rows_of(ES.rollup_totals(spark, paths, initial)) == rows_of(events.merged_rollups(spark, events_root))


def test_offset_ranges():
    rng = np.random.default_rng(4)
    for _ in range(200):
        seen, starts, ends = set(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _ in range(5):
            offsets = np.unique(rng.integers(0, 30, rng.integers(0, 12)))
            new, starts, ends = RC.add_offsets(starts, ends, offsets)
            assert set(offsets[new].tolist()) == set(offsets.tolist()) - seen
            seen |= set(offsets.tolist())
            assert {i for a, b in zip(starts, ends) for i in range(a, b)} == seen
            assert (starts[1:] > ends[:-1]).all()  # one range between two gaps


def test_state_follows_the_gaps(spark, tmp_path):
    """Messages of two partitions in three files, shuffled and with copies; the state is a range per block and gap."""
    rows = [("events", p, o, None, None, dt.datetime(2025, 1, 1)) for p in (0, 1) for o in range(3000) if p == 0 or o != 1500]
    rng = random.Random(2)
    rng.shuffle(rows)
    paths = RC.RunningCountPaths.under(new_run_dir(spark, "test_ranges"))
    for part in (rows[:2000], rows[2000:4000] + rows[:50], rows[4000:] + rows[1000:3000]):
        spark.createDataFrame(part, schemas.EVENT_MESSAGES).write.mode("append").parquet(str(tmp_path))
        stream = table_stream(spark, str(tmp_path), "event_messages", files="*.parquet")
        RC.start_running_counts(stream, paths, available_now=True).awaitTermination()
    assert {r.rollup_value for r in RC.latest_counts(spark, paths).collect()} == {len(rows)}
    # The operators of the plan are numbered from the sink, so the offsets' state is the second.
    state = spark.read.format("statestore").option("operatorId", 1).load(paths.checkpoint).select("value.groupState.*").collect()
    assert sorted(len(r.starts) // 8 for r in state) == [1, 2]


def test_running_counts_compute_a_message_time_once(spark, tmp_path, capsys):
    """The labels of all grains share the message's time; odd times keep the labels of the batch counts."""
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(1970, 1, 1), dt.datetime(2024, 2, 29, 12, 0, 0, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1)]
    messages = spark.createDataFrame([("events", 0, i, None, None, t) for i, t in enumerate(times)], schemas.EVENT_MESSAGES)
    messages.union(messages.limit(2)).write.parquet(f"{tmp_path}/event_messages.parquet")
    stream = table_stream(spark, str(tmp_path), "event_messages")
    paths = RC.RunningCountPaths.under(new_run_dir(spark, "test_label_times"))
    RC.start_running_counts(stream, paths, available_now=True).awaitTermination()
    assert rows_of(RC.latest_counts(spark, paths)) == rows_of(events.EV.rollup(messages))
    capsys.readouterr()
    RC.running_counts(stream).explain()
    assert capsys.readouterr().out.count("hour(") == 1


def test_archive_rows_are_made_after_the_shuffle(spark, capsys):
    """Rows hold more than their messages, so messages are shuffled; messages without a value or key stay, in order of day and key."""
    times = [dt.datetime(2025, 12, 31, 23, 59, 59), dt.datetime(2026, 1, 1), dt.datetime(2025, 2, 28, 1, 2, 3)]
    rows = [("events", 0, 5 - i, None, None if i % 2 else "{", times[i % 3]) for i in range(6)]
    messages = spark.createDataFrame(rows, schemas.EVENT_MESSAGES)
    stored = ES.rows_to_store(messages)
    assert rows_of(stored) == rows_of(events.EV.enrich(messages))
    assert [(r.year, r.month, r.day, r.kafka_offset) for r in stored.collect()] == [
        (2025, 1, 28, 0), (2025, 1, 28, 3), (2025, 11, 31, 2), (2025, 11, 31, 5), (2026, 0, 1, 1), (2026, 0, 1, 4)]
    capsys.readouterr()
    ES.rows_to_store(messages).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("md5(") < plan.index("Exchange")


def test_new_counts_are_read_once_for_the_totals(spark, monkeypatch):
    """Without counts, with a replayed batch and with nothing new, the totals and the last batch they include are right."""
    rows = [("events", 0, i, None, "{}", dt.datetime(2025, 12, 1) + dt.timedelta(days=i)) for i in range(40)]
    messages = spark.createDataFrame(rows, schemas.EVENT_MESSAGES)
    initial = events.EV.rollup(messages.limit(1))
    paths = ES.EventJobPaths.under(new_run_dir(spark, "test_counts_read"))
    assert rows_of(ES.compact_rollups(spark, paths, initial)) == rows_of(initial)
    assert ES.current_record(spark, paths.totals)[1] == -1
    for batch_id in (0, 1, 1):
        ES.process_batch(paths)(messages.filter(f"kafka_offset % 2 = {batch_id}"), batch_id)
    want = rows_of(events.EV.merge_rollups(initial, events.EV.rollup(messages)))
    read, reads = ES.read_if_exists, []
    monkeypatch.setattr(ES, "read_if_exists", lambda session, path, **more: reads.append(path) or read(session, path, **more))
    for _ in range(2):
        assert rows_of(ES.compact_rollups(spark, paths, initial)) == want
        assert ES.current_record(spark, paths.totals)[1] == 1
    assert reads == [paths.deltas] * 2
