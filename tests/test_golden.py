"""Small hand-made cases: window boundaries, late rows, composite keys, overflow and failures."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tideway.functions import records
from tideway.operators import  logging_sink, running, windows
from tideway.sources.tables import KEYED_EVENTS
from tideway.streaming import landing, pipelines

# Ten made-up events: (seq, timestamp, key_name, key_value, value).
TEN = [
    (1, 1000, "a", "x", 10),
    (2, 5000, "b", "x", 5),
    (3, 19999, "a", "x", 20),
    (4, 20000, "a", "x", 30),
    (5, 3000, "a", "x", 60),
    (6, 25000, "a", "y", 7),
    (7, 39000, "a", "x", 41),
    (8, 21000, "a", "x", 4),
    (9, 40000, "b", "x", -6),
    (10, 45000, "b", "x", 9),
]
RUNNING = [10.0, 5.0, 15.0, 20.0, 30.0, 7.0, 32.2, 27.5, -0.5, 2.6666666666666665]


def events(spark, rows=TEN):
    return spark.createDataFrame([(s, t, n, v, val, "UTC", 0) for s, t, n, v, val in rows], KEYED_EVENTS)


def test_running_mean(spark):
    out = running.running_mean(events(spark)).orderBy("seq").select("mean_value").collect()
    assert [r[0] for r in out] == RUNNING


def test_batch_windowed_mean(spark):
    out = {tuple(r) for r in windows.tumbling_mean(events(spark)).collect()}
    assert out == {
        ("a", "x", 20000, 30.0),
        ("b", "x", 20000, 5.0),
        ("a", "x", 40000, 25.0),
        ("a", "y", 40000, 7.0),
        ("b", "x", 60000, 1.5),
    }


def test_floor_alignment_and_missing_timestamp(spark):
    df = events(spark, [(1, -1, "a", "x", 1), (2, 19999, "a", "x", 1), (3, 20000, "a", "x", 1)])
    got = [tuple(r) for r in windows.assign_tumbling(df, 20000).orderBy("seq").select("window_start", "window_end").collect()]
    assert got == [(-20000, 0), (0, 20000), (20000, 40000)]
    bad = events(spark, [(1, -9223372036854775808, "a", "x", 1)])
    with pytest.raises(PySparkException, match="no timestamp"):
        windows.assign_tumbling(bad, 20000).select("seq").collect()
    null_ts = spark.createDataFrame([(1, None, "a", "x", 1, "UTC", 0)], KEYED_EVENTS)
    with pytest.raises(PySparkException, match="no timestamp"):
        windows.tumbling_mean(null_ts).collect()


def test_log_levels(spark, caplog):
    df = events(spark, TEN[:2])
    assert logging_sink.resolve_level("WARN") == "warn"
    with caplog.at_level("WARNING", logger="tideway"):
        out = logging_sink.log_lines(df, records.event_text(), "loud").collect()
    assert {r["level"] for r in out} == {"info"}
    assert ["loud" in r.getMessage() for r in caplog.records] == [True]
    assert sorted(r["line"] for r in out) == ["GenericKeyValue(1000,KeyValue(a,x),10)", "GenericKeyValue(5000,KeyValue(b,x),5)"]


def test_tap_keeps_event_time_downstream(spark, tmp_path):
    landing.land_slice(events(spark), str(tmp_path / "in"), 0)
    stream = landing.read_landed(spark, str(tmp_path / "in"), KEYED_EVENTS)
    tapped = logging_sink.tap(stream, records.event_text(), "debug", enabled=True)
    agg = (
        tapped.withColumn("event_time", F.timestamp_millis("timestamp"))
        .withWatermark("event_time", "0 seconds")
        .groupBy("key_name", "key_value", F.window("event_time", "20 seconds"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = pipelines._sink(agg.select("key_name", "key_value", F.col("window.end").alias("end"), "n"), str(tmp_path / "ck"), str(tmp_path / "out"), {"availableNow": True})
    q.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() >= 1
