"""Properties: ordered scans equal a sequential fold, and results do not depend on partitioning."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tideway.operators import ordering
from tideway.sources.tables import KEYED_EVENTS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up event rows: a few keys (one of them hot), values across the 32-bit range, times out of order.
EVENT = st.tuples(
    st.sampled_from([("hot", "h"), ("a", "x"), ("a", "y"), ("", ""), ("A", "x")]),
    st.integers(-(2**31), 2**31 - 1),
    st.integers(0, 200_000),
)


def _frame(spark, rows, partitions):
    data = [(i * 7 + 3, ts, k[0], k[1], v, "UTC", 0) for i, (k, v, ts) in enumerate(rows)]
    return spark.createDataFrame(data, KEYED_EVENTS).repartition(partitions)


@SETTINGS
@given(rows=st.lists(EVENT, min_size=1, max_size=60), per_bucket=st.integers(1, 20), parts=st.integers(1, 5))
def test_running_totals_equal_sequential_fold(spark, rows, per_bucket, parts):
    df = _frame(spark, rows, parts)
    got = {
        r["seq"]: (r["running_sum"], r["running_count"])
        for r in ordering.running_totals(df, ["key_name", "key_value"], "seq", "value", rows_per_bucket=per_bucket).collect()
    }
    totals: dict = {}
    for i, (k, v, _) in enumerate(rows):
        s, c = totals.get(k, (0, 0))
        totals[k] = (s + v, c + 1)
        assert got[i * 7 + 3] == totals[k]


def test_running_totals_with_split_keys_initial_totals_and_odd_rows(spark):
    # Made up: one key with most rows, a null in either key column and in the order, and initial totals that come twice.
    keys = [("hot", "h"), ("hot", "h"), ("hot", "h"), ("a", "x"), (None, "x"), ("a", None), ("b", "y"), ("c", "z")]
    rows = [(None if i % 90 == 3 else i, *keys[i % 8 if i % 5 else 0], i % 11) for i in range(1, 900)]
    starts = [("hot", "h", 100, 7), ("a", "x", 5, 1), ("b", "y", 1, 1), ("b", "y", 2, 1), ("absent", "q", 1, 1), (None, "x", 9, 9)]
    df = spark.createDataFrame(rows, "seq long, key_name string, key_value string, value int").repartition(3)
    initial = spark.createDataFrame(starts, "key_name string, key_value string, sum long, count long")
    got = ordering.running_totals(df, ["key_name", "key_value"], "seq", "value", initial=initial)
    expected = []
    for key in {r[1:3] for r in rows if None not in r[1:3]}:
        for total, count in [s[2:] for s in starts if s[:2] == key] or [(0, 0)]:
            # Rows without an order value count first and are not returned.
            for seq, *_, value in sorted((r for r in rows if r[1:3] == key), key=lambda r: r[0] or 0):
                total, count = total + value, count + 1
                expected += [(seq, *key, total, count)] if seq else []
    columns = ["seq", "key_name", "key_value", "running_sum", "running_count"]
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(expected)


def test_lower_median_counts_rows_once_and_keeps_repeats_and_nulls(spark, monkeypatch):
    counted = []
    count = type(spark.range(1)).count
    monkeypatch.setattr(type(spark.range(1)), "count", lambda df: counted.append(df) or count(df))
    for values, median in (([3, 1, 2, 2], 2), ([5] * 40, 5), ([*range(300, 0, -1)], 150), ([None], None), ([None, None], None)):
        counted.clear()
        assert ordering.lower_median(spark.createDataFrame([(v,) for v in values], "v long"), "v") == median
        assert len(counted) == 1


@SETTINGS
@given(rows=st.lists(EVENT, min_size=1, max_size=60), per_bucket=st.integers(1, 20), parts=st.integers(1, 5))
def test_progress_equals_sequential_max(spark, rows, per_bucket, parts):
    df = _frame(spark, rows, parts)
    got = {r["seq"]: r["progress_ts"] for r in ordering.progress_before(df, "seq", "timestamp", rows_per_bucket=per_bucket).collect()}
    best = None
    for i, (_, _, ts) in enumerate(rows):
        assert got[i * 7 + 3] == best
        best = ts if best is None else max(best, ts)
