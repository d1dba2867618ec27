"""Progress over sources, sessions, timers and folds equal plain loops, however the rows are cut."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.conftest import assert_same_rows, rows_of
from tideway.operators import folds, intervals, source_progress
from tideway.plans import streams
from tideway.streaming import landing, session_table

SOURCE_SCHEMA = "arrival_seq long, arrived_ms long, source_id long, timestamp long, key_name string, key_value string, value int"


def arrivals(seed: int, n: int) -> list[tuple]:
    """Made-up events of sources that fall silent, lag and send old rows."""
    rng, rows, arrived = random.Random(seed), [], 0
    for k in range(n):
        arrived += rng.choice([0, 500, 2_000, 9_999, 10_001, 10_001])
        source = rng.randrange(1 + k // 60 % 5)
        rows.append((3 * k + 1, arrived, source, max(0, arrived + rng.randint(-60_000, 3_000)), "k", str(rng.randrange(3)), rng.randint(-9, 9)))
    return rows


def progress_by_replay(rows: list[tuple], idle_ms: int) -> list[tuple]:
    own, latest, overall, found = {}, {}, None, []
    for order, arrived, source, timestamp, *_ in rows:
        found.append((order, timestamp, overall))
        own[source], latest[source] = max(own.get(source, timestamp), timestamp), arrived
        lowest = min(own[s] for s in own if latest[s] >= arrived - idle_ms)
        overall = lowest if overall is None else max(overall, lowest)
    return found


@pytest.mark.parametrize("rows_per_range", [1_000_000, 40, 7])
def test_combined_progress_equals_a_replay(spark, rows_per_range):
    rows = arrivals(1, 700)
    mixed = random.Random(2).sample(rows, len(rows))
    events = spark.createDataFrame(mixed, SOURCE_SCHEMA).repartition(5)
    got = source_progress.combined_progress(events, idle_ms=10_000, rows_per_range=rows_per_range)
    assert_same_rows(rows_of(got), progress_by_replay(rows, 10_000))


def test_lowest_over_stretches():
    rng = np.random.default_rng(0)
    for n in (1, 5, 64, 100):
        start = rng.integers(0, n, 30)
        end, value = np.minimum(n, start + rng.integers(0, n + 1, 30)), rng.integers(0, 1000, 30)
        expected = [min((v for s, e, v in zip(start, end, value) if s <= k < e), default=np.iinfo("i8").max) for k in range(n)]
        assert source_progress.lowest_over(n, start, end, value).tolist() == expected


def sessions_by_loop(rows: list[tuple], gap_ms: int) -> list[tuple]:
    found = []
    for row in sorted(rows, key=lambda r: (r[5], r[3])):
        key, timestamp, value = row[5], row[3], row[6]
        if found and found[-1][1] == key and timestamp - found[-1][3] <= gap_ms:
            last = found.pop()
            found.append(("k", key, last[2], timestamp, last[4] + value, last[5] + 1))
        else:
            found.append(("k", key, timestamp, timestamp, value, 1))
    return found


@pytest.mark.parametrize("seed,batches,merge_every", [(0, 1, 20), (1, 7, 3), (2, 5, 2)])
def test_sessions_in_any_order_of_arrival(spark, tmp_path, seed, batches, merge_every):
    rows = arrivals(3, 300)
    random.Random(seed).shuffle(rows)
    job = session_table.SessionJob(str(tmp_path / "checkpoint"), 5_000, merge_every)
    for k in range(batches):
        landing.land_slice(spark.createDataFrame(rows[k::batches], SOURCE_SCHEMA), str(tmp_path / "in"), k)
        stream = landing.read_landed(spark, str(tmp_path / "in"), spark.createDataFrame([], SOURCE_SCHEMA).schema)
        job.start(stream, streams.AVAILABLE_NOW).awaitTermination()
    assert_same_rows(rows_of(job.sessions(spark)), sessions_by_loop(rows, 5_000))


@pytest.mark.parametrize("buckets", [1, 4, 60])
def test_longest_rise_equals_a_loop(spark, buckets):
    rng = random.Random(buckets)
    rows = [(k, "k", rng.choice("aaab"), rng.randint(0, 9) + k % 25) for k in range(600)]
    events = spark.createDataFrame(rows, "seq long, key_name string, key_value string, value int")
    expected, state = [], {}
    for seq, name, key, value in rows:
        last, rise, longest = state.get(key, (None, 0, 0))
        rise = rise + 1 if last is not None and value > last else 1
        state[key] = (value, rise, max(longest, rise))
        expected.append((seq, name, key, value, rise, state[key][2]))
    assert_same_rows(rows_of(folds.longest_rise(events, min_buckets=buckets)), expected)


def test_offset_gaps_across_cells(spark):
    offsets = [0, 1, 2, 9, 10, 11, 35, 36, 36, 99]
    rows = spark.createDataFrame([("t", 1, o, o * 10) for o in offsets] + [("u", 1, 5, 0)], "topic string, part int, o long, at long")
    for size in (1_000_000, 10, 1):
        got = intervals.offset_gaps(rows, ["topic", "part"], "o", "at", size)
        assert_same_rows(rows_of(got), [("t", 1, 3, 8, 6, 20, 90), ("t", 1, 12, 34, 23, 110, 350), ("t", 1, 37, 98, 62, 360, 990)])
