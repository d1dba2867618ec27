"""Sources, sinks and stream-job guarantees: generator, drain, event time, state store, replays."""

from __future__ import annotations

import datetime as dt
import re
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data, duck, rows_of
from tideway.functions import records
from tideway.operators import intervals, logging_sink
from tideway.plans import batch
from tideway.plans.sql import reference_sql
from tideway.sources import generator, tables
from tideway.sources.tables import KEYED_EVENTS, TOPIC_MESSAGES
from tideway.streaming import landing, pipelines, state_tables, totals
from tideway.streaming.totals import RunningTotals


def test_generated_records(spark):
    rows = generator.synthetic_events(spark, 2000, seed=3, partitions=4).collect()
    assert len(rows) == 2000 and len({r["gen_seq"] for r in rows}) == 2000
    for r in rows:
        assert 5 <= len(r["key"]) <= 9
        assert all(0x0001 <= ord(ch) <= 0xD7FE for ch in r["key"])
        assert 0 <= r["value"] <= 9
    again = generator.synthetic_events(spark, 2000, seed=3, partitions=7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert len({r["value"] for r in rows}) == 10


def test_drain_evaluates_everything(spark):
    df = spark.range(10).withColumn("x", F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.lit(1)))
    with pytest.raises(Exception, match="boom"):
        logging_sink.drain(df)


def test_event_time_matches_sql(spark):
    folder = data("sf0.01")
    got = [(s, t.astimezone(dt.timezone.utc).replace(tzinfo=None)) for s, t in rows_of(batch.event_time(spark, folder))]
    expected = [tuple(r) for r in duck(folder).sql(reference_sql("event_time")).fetchall()]
    assert_same_rows(got, expected)
    zero = batch.event_time(spark, folder).filter(F.col("seq").isNotNull()).join(
        tables.keyed_events(spark, folder).filter(F.col("timestamp") == 0).select("seq"), "seq"
    )
    assert all(r["event_time"].astimezone(dt.timezone.utc) == dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) for r in zero.collect())


def test_state_store_running_mean_and_reader(spark, tmp_path):
    folder = data("sf0.001")
    events = tables.keyed_events(spark, folder)
    landing.land_slice(events, str(tmp_path / "in"), 0)
    q = pipelines.running_mean_stateful_job(
        landing.read_landed(spark, str(tmp_path / "in"), KEYED_EVENTS), str(tmp_path / "ck"), str(tmp_path / "out"), {"availableNow": True}
    )
    q.awaitTermination()
    means = spark.read.parquet(str(tmp_path / "out")).select("seq", "timestamp", "key_name", "key_value", "mean_value")
    assert_same_rows(rows_of(means), rows_of(batch.running_mean_batch(spark, folder)))
    state = state_tables.running_state(spark, str(tmp_path / "ck"))
    expected = events.groupBy("key_name", "key_value").agg(F.sum(F.col("value").cast("long")).alias("sum"), F.count(F.lit(1)).alias("count"))
    assert_same_rows(rows_of(state), rows_of(expected))
    assert state_tables.state_metadata(spark, str(tmp_path / "ck")).count() == 1


def _events(spark, rows):
    return spark.createDataFrame([(s, t, n, v, val, "UTC", 0) for s, t, n, v, val in rows], KEYED_EVENTS)


def test_upsert_replay_changes_nothing(spark, tmp_path):
    initial = spark.createDataFrame([("a", "x", 100, 4)], "key_name string, key_value string, sum long, count long")
    job = pipelines.UpsertJob(str(tmp_path / "ck"), initial)
    b0 = _events(spark, [(1, 0, "a", "x", 10), (2, 0, "b", "x", 5)])
    b1 = _events(spark, [(3, 0, "a", "x", 2147483647), (4, 0, "a", "X", 1)])
    for batch_df, batch_id in [(b0, 0), (b0, 0), (b1, 1), (b1, 1)]:
        job.process_batch(batch_df, batch_id)
    got = {(r["key_name"], r["key_value"]): (r["sum"], r["count"]) for r in job.table(spark).collect()}
    assert got == {("a", "x"): (100 + 10 + 2147483647, 6), ("b", "x"): (5, 1), ("a", "X"): (1, 1)}


def test_running_mean_batch_replay_changes_nothing(spark, tmp_path):
    job = pipelines.RunningMeanJob(str(tmp_path / "ck"), str(tmp_path / "out"))
    b0 = _events(spark, [(1, 0, "a", "x", 10), (2, 0, "a", "x", 20)])
    b1 = _events(spark, [(3, 0, "a", "x", 60)])
    for batch_df, batch_id in [(b0, 0), (b1, 1), (b1, 1)]:
        job.process_batch(batch_df, batch_id)
    got = sorted((r["seq"], r["mean_value"]) for r in job.outputs(spark).collect())
    assert got == [(1, 10.0), (2, 15.0), (3, 30.0)]
    assert [tuple(r) for r in job.state(spark).collect()] == [("a", "x", 90, 3)]
    assert [tuple(r) for r in job.state(spark, 0).collect()] == [("a", "x", 30, 2)]


def test_totals_save_only_changed_keys_and_read_back_at_any_batch(spark, tmp_path):
    saved = RunningTotals(str(tmp_path / "totals"), merge_every=3)
    initial = spark.createDataFrame([("z", "", 7, 1), ("a", "x", 100, 4)], totals.SCHEMA)
    state = {("z", ""): (7, 1), ("a", "x"): (100, 4)}
    history = []
    for batch in range(8):
        key = ("a", "x") if batch % 2 else ("b", str(batch))
        events = _events(spark, [(batch, 0, *key, 5)])
        for _ in range(2):
            saved.add(saved.before(spark, batch, initial), events, batch)
        before = state.get(key, (0, 0))
        state = {**state, key: (before[0] + 5, before[1] + 1)}
        history.append(state)
    for batch, expected in enumerate(history):
        assert {(r[0], r[1]): (r[2], r[3]) for r in saved.as_of(spark, batch).collect()} == expected
    assert rows_of(saved.as_of(spark)) == rows_of(saved.as_of(spark, 7))
    assert saved.changes(spark).count() == 8


def test_rolling_back_withdraws_later_output(spark, tmp_path):
    job = pipelines.RunningMeanJob(str(tmp_path / "ck"), str(tmp_path / "out"))
    for batch in range(4):
        job.process_batch(_events(spark, [(batch, 0, "a", "x", 10 * batch)]), batch)
    again = job.rolled_back(spark, 1, str(tmp_path / "ck2"))
    assert sorted(r["seq"] for r in job.outputs(spark).collect()) == [0, 1]
    again.process_batch(_events(spark, [(9, 0, "a", "x", 80)]), 0)
    assert sorted((r["seq"], r["mean_value"]) for r in job.outputs(spark).collect()) == [(0, 0.0), (1, 5.0), (9, 30.0)]


def test_a_hot_key_has_its_map_state_in_many_partitions(spark, tmp_path):
    path = lambda name: str(tmp_path / name)
    now = {"availableNow": True}
    for part, values in enumerate([range(60), range(30, 90)]):
        landing.land_slice(_events(spark, [(100 * part + v, 0, "a", "x", v) for v in values]), path("in"), part)
        pipelines.map_state_job(landing.read_landed(spark, path("in"), KEYED_EVENTS), path("ck"), now).awaitTermination()
    entries = state_tables.map_entries(spark, path("ck"))
    assert_same_rows(rows_of(entries), [("a", "x", v, 2 if 30 <= v < 60 else 1) for v in range(90)])
    assert state_tables.read_state(spark, path("ck")).select("partition_id").distinct().count() > 1
    # A job that also keeps the latest seq takes the entries over, stops and goes on.
    landing.land_slice(entries, path("old"), 0)
    for part, seq in enumerate([500, 400]):
        landing.land_slice(_events(spark, [(seq, 0, "a", "x", 7)]), path("new"), part)
        before = landing.read_landed(spark, path("old"), entries.schema)
        events = landing.read_landed(spark, path("new"), KEYED_EVENTS)
        pipelines.latest_map_state_job(events, before, path("ck2"), now).awaitTermination()
    latest = state_tables.latest_map_entries(spark, path("ck2"))
    assert rows_of(latest.filter("value in (7, 40)")) == [("a", "x", 40, 2, None), ("a", "x", 7, 3, 500)]
    assert state_tables.read_state(spark, path("ck2")).select("partition_id").distinct().count() > 1


def test_list_state_is_appended_to_without_reading_earlier_entries(spark, tmp_path):
    path = lambda name: str(tmp_path / name)
    for part in range(3):
        seqs = range(20 * part, 20 * part + 20)
        landing.land_slice(_events(spark, [(s, 0, "a", "x" if s % 4 else "y", -s) for s in seqs]), path("in"), part)
        events = landing.read_landed(spark, path("in"), KEYED_EVENTS)
        pipelines.list_state_job(events, path("ck"), {"availableNow": True}).awaitTermination()
    expected = [("a", "y", s // 4 + 1, s, -s) if s % 4 == 0 else ("a", "x", s - s // 4, s, -s) for s in range(60)]
    assert_same_rows(rows_of(state_tables.list_entries(spark, path("ck"))), expected)
    assert_same_rows(rows_of(state_tables.list_entries(spark, path("ck"), 0)), [e for e in expected if e[3] < 20])


def test_log_rows_runs_on_executors(spark, tmp_path):
    df = _events(spark, [(1, 1000, "a", "x", 10)])
    logging_sink.log_rows(df, records.event_text(), "error", enabled=True)
    logging_sink.write_lines(df, records.event_text(), str(tmp_path / "lines"))
    assert [r[0] for r in spark.read.text(str(tmp_path / "lines")).collect()] == ["GenericKeyValue(1000,KeyValue(a,x),10)"]


def test_folder_table_streams_in_place(spark, tmp_path):
    # A table written as a folder of part files, as on a cluster.
    rows = [(i, 1000 * i, "a", "x", i, "UTC", 0) for i in range(1, 41)]
    table = str(tmp_path / "keyed_events.parquet")
    spark.createDataFrame(rows, KEYED_EVENTS).repartition(4).write.parquet(table)
    stream = landing.read_table_stream(spark, table, KEYED_EVENTS)
    q = pipelines.tap_job(stream, records.event_text(), str(tmp_path / "ck"), str(tmp_path / "out"), {"availableNow": True})
    q.awaitTermination()
    assert sorted(r["seq"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(1, 41))


def test_slices_follow_arrival_order(spark, tmp_path):
    rows = [(i, 0, "a", "x", i, "UTC", 0) for i in range(1, 101)]
    paths = landing.land_in_order(spark.createDataFrame(rows, KEYED_EVENTS), str(tmp_path / "land"), "seq", 4)
    slices = [sorted(r["seq"] for r in spark.read.parquet(p).collect()) for p in paths]
    assert sum(len(s) for s in slices) == 100
    assert all(max(a) < min(b) for a, b in zip(slices, slices[1:]) if a and b)


def _messages(spark, offsets):
    """Made-up topic messages, one for each offset."""
    body = '{"timestamp": 1, "key": {"key": "a", "value": "x"}, "value": %d}'
    rows = [("device-metrics", 0, o, dt.datetime(2026, 3, 5), None, (body % o).encode() if o % 5 else b"broken") for o in offsets]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def test_ingest_keeps_messages_that_arrive_below_the_highest_offset(spark, tmp_path):
    events, bad = str(tmp_path / "events"), str(tmp_path / "bad")
    job = pipelines.IngestJob(str(tmp_path / "ck"), events, bad)
    for batch, offsets in enumerate([[1, 3, 10], [2, 3, 4, 5, 10], [1, 5, 11]]):
        for _ in range(2):
            job.process_batch(_messages(spark, offsets), batch)
    assert sorted(r["msg_offset"] for r in pipelines.ingested(spark, events).collect()) == [1, 2, 3, 4, 11]
    assert sorted(r["msg_offset"] for r in pipelines.quarantined(spark, bad).collect()) == [5, 10]
    assert sorted(map(tuple, job.received(spark).collect())) == [(0, 1, 5, 5), (0, 10, 11, 2)]


def test_ingest_joins_ranges_that_cross_cells_and_reads_no_history(spark, tmp_path):
    edge = intervals.CELL
    job = pipelines.IngestJob(str(tmp_path / "ck"), str(tmp_path / "events"), str(tmp_path / "bad"))
    job.process_batch(_messages(spark, [edge - 2, edge + 1, edge + 1, 2 * edge]), 0)
    (tmp_path / "events").rename(tmp_path / "moved")
    (tmp_path / "bad").rename(tmp_path / "moved-bad")
    job.process_batch(_messages(spark, [edge + 1, edge, edge - 1, edge - 2]), 1)
    written = pipelines.ingested(spark, job.events).select("msg_offset").union(pipelines.quarantined(spark, job.quarantine).select("msg_offset"))
    assert sorted(r[0] for r in written.collect()) == [edge - 1, edge]
    assert sorted(map(tuple, job.received(spark).collect())) == [(0, edge - 2, edge + 1, 4), (0, 2 * edge, 2 * edge, 1)]


def test_logged_lines_reach_the_executor_log(tmp_path):
    # A session of its own, so that what its worker processes write can be read.
    code = """
from pyspark.sql import SparkSession, functions as F
from tideway.operators import logging_sink
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
rows = spark.range(50)
logging_sink.tap(rows, F.concat(F.lit("tapped "), "id"), "debug", enabled=True).collect()
logging_sink.log_rows(rows, F.concat(F.lit("written "), "id"), "error")
logging_sink.log_rows(rows, F.concat(F.lit("silent "), "id"), "debug")
spark.stop()
"""
    run = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    counts = [len(re.findall(rf"^{word} \d+$", run.stderr, re.M)) for word in ("tapped", "written", "silent")]
    assert counts == [50, 50, 0]
