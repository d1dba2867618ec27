"""Zoned one-day windows: known values and a brute-force check over the tables."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.conftest import assert_same_rows, data, rows_of
from tests.zone_oracle import zoned_day_end
from tideway.functions import time
from tideway.operators import windows
from tideway.plans import batch, streams

# (zone, window start in ms, expected end in ms): clock changes, zones west of UTC,
# skipped and ambiguous local end times.
KNOWN = [
    ("Europe/Berlin", 1711843200000, 1711926000000),
    ("Europe/Berlin", 1729987200000, 1730077200000),
    ("America/New_York", 1710028800000, 1710111600000),
    ("Asia/Kolkata", 1711843200000, 1711929600000),
    ("Asia/Jerusalem", 1711584000000, 1711670400000),
    ("Europe/London", 1729900800000, 1729987200000),
    ("Europe/Berlin", 1729900800000, 1729987200000),
    ("Europe/Berlin", 1774742400000, 1774742400000 + 23 * 3_600_000),
    ("Australia/Sydney", 1775260800000, 1775260800000 + 25 * 3_600_000),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_known_ends(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(z, s) for z, s, _ in KNOWN], "zone string, start long")
        got = [r[0] for r in df.select(time.zoned_window_end("start", "zone", 1, "day")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [e for _, _, e in KNOWN]
    assert [zoned_day_end(s, z) for z, s, _ in KNOWN] == [e for _, _, e in KNOWN]


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_zoned_assign_equals_brute_force(spark, tables_name):
    folder = data(tables_name)
    ev = pd.read_parquet(f"{folder}/keyed_events.parquet", columns=["seq", "timestamp", "zone"])
    start = ev["timestamp"] - ev["timestamp"] % 86_400_000
    expected = [
        (int(q), z, int(s), zoned_day_end(int(s), z)) for q, z, s in zip(ev["seq"], ev["zone"], start)
    ]
    assert_same_rows(rows_of(batch.zoned_assign(spark, folder)), expected)


def _zoned_rows(folder: str) -> pd.DataFrame:
    ev = pd.read_parquet(f"{folder}/keyed_events.parquet").sort_values("seq").reset_index(drop=True)
    ev["window_start"] = ev["timestamp"] - ev["timestamp"] % 86_400_000
    ev["window_end"] = [zoned_day_end(int(s), z) for s, z in zip(ev["window_start"], ev["zone"])]
    return ev


def _means(df: pd.DataFrame) -> list[tuple]:
    agg = df.groupby(["key_name", "key_value", "window_start", "window_end"])["value"].agg(["sum", "count"])
    return [(k[0], k[1], int(k[2]), int(k[3]), float(s) / c) for k, s, c in agg.itertuples()]


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_zoned_daily_mean_equals_brute_force(spark, tables_name):
    folder = data(tables_name)
    assert_same_rows(rows_of(batch.zoned_daily_mean(spark, folder)), _means(_zoned_rows(folder)))


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_zoned_stream_equals_brute_force(spark, tables_name):
    folder = data(tables_name)
    ev = _zoned_rows(folder)
    progress = ev["timestamp"].cummax().shift(1)
    kept = ev[progress.isna() | (progress < ev["window_end"])]
    closed = kept[kept["window_end"] <= ev["timestamp"].max()]
    assert_same_rows(rows_of(streams.zoned_daily_mean_stream(spark, folder)), _means(closed))


def test_zoned_windows_ignore_session_zone(spark):
    df = spark.createDataFrame([(1, 1774785600000, "Europe/Berlin")], "seq long, timestamp long, zone string")

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        row = windows.assign_zoned(df).select("window_start", "window_end").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (1774742400000, 1774742400000 + 23 * 3_600_000)


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_zoned_late_rows_equal_brute_force(spark, tables_name):
    folder = data(tables_name)
    ev = _zoned_rows(folder)
    progress = ev["timestamp"].cummax().shift(1)
    late = ev[progress.notna() & (progress >= ev["window_end"])].assign(progress_ts=progress)
    expected = [
        (int(r.seq), int(r.timestamp), r.key_name, r.key_value, int(r.value), r.zone, int(r.window_start), int(r.window_end), int(r.progress_ts))
        for r in late.itertuples(index=False)
    ]
    assert_same_rows(rows_of(batch.zoned_late_rows_dropped(spark, folder)), expected)


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_zoned_open_windows_equal_brute_force(spark, tables_name):
    folder = data(tables_name)
    ev = _zoned_rows(folder)
    progress = ev["timestamp"].cummax().shift(1)
    kept = ev[progress.isna() | (progress < ev["window_end"])]
    still_open = kept[kept["window_end"] > ev["timestamp"].max()]
    agg = still_open.groupby(["key_name", "key_value", "window_start", "window_end"]).agg(
        timestamp=("timestamp", "max"), sum=("value", "sum"), count=("value", "size")
    )
    expected = [(k[0], k[1], int(k[2]), int(k[3]), int(t), int(s), int(c), float(s) / c) for k, t, s, c in agg.itertuples()]
    assert_same_rows(rows_of(streams.open_windows_zoned(spark, folder)), expected)
