"""Strict message decoding, the ingest job and the topic pipelines, checked against brute force."""

from __future__ import annotations

import datetime
import json

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tests.conftest import assert_same_rows, data, rows_of
from tests.json_oracle import decode
from tideway.plans import batch, streams
from tideway.sources import tables
from tideway.sources.tables import TOPIC_MESSAGES

GOOD = {"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 10}

# Hand-written message variants (made up for the test) and whether each must decode.
CASES = [
    (json.dumps(GOOD), True),
    (json.dumps({**GOOD, "extra": [1, {"b": 2}]}), True),
    ('  {"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 10}\n', True),
    ('{"value": "7", "key": {"value": "x", "key": "a"}, "timestamp": "1000"}', True),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 7.0}', True),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 5e2}', True),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": "5e2"}', True),
    ('{"timestamp": 1000, "key": {"key": "\\u0061", "value": " x "}, "value": -2147483648}', True),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}}', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": null}', False),
    ("", False),
    ("{bad", False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 7.5}', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 2147483648}', False),
    ("{'timestamp': 1000, 'key': {'key': 'a', 'value': 'x'}, 'value': 10}", False),
    ('{"timestamp": 1000, "key": {"key": 5, "value": "x"}, "value": 10}', False),
    ('{"timestamp": 1000, "key": "a", "value": 10}', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 10} trailing', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 10}{"timestamp": 1}', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 10}]', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 10},{}', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": true}', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": " 7"}', False),
    ('{"timestamp": 9223372036854775808, "key": {"key": "a", "value": "x"}, "value": 1}', False),
    ('[{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 10}]', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 10}]][[{}', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 10}} {', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 10}, "b": {}', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 7.0000000000000000001}', False),
    ('{"timestamp": 9007199254740993e0, "key": {"key": "a", "value": "x"}, "value": 70.00e-1}', True),
    ('{"timestamp": 922337203685477580.7E+1, "key": {"key": "5e2, ", "value": ": 7.0"}, "value": -0e99999999999}', True),
    ('{"timestamp": 9.223372036854775808e18, "key": {"key": "a", "value": "x"}, "value": 1}', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 700000000000000000001e-20}', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": "700000000000000000001e-20"}', False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 7.' + "0" * 45 + "1}", False),
    ('{"timestamp": 1000, "key": {"key": "a", "value": "x"}, "value": 1e99999}', False),
    ('{"timestamp": 1000, "key": {"key": 5e2, "value": "x"}, "value": 10}', False),
    (json.dumps({"text": 'say \\ "7.5" ' * 9000, **GOOD}), True),
]


def _messages(spark, payloads):
    at = datetime.datetime(2026, 3, 5, tzinfo=datetime.timezone.utc)
    rows = [("device-metrics", 0, i, at, None, bytearray(p) if p is not None else None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def test_strict_decode_fails_on_the_given_table(spark):
    with pytest.raises(PySparkException, match="does not decode"):
        batch.decode_messages_strict(spark, data("sf0.01")).collect()


def _expected_ingest(folder: str) -> pd.DataFrame:
    msgs = pd.read_parquet(f"{folder}/topic_messages.parquet")
    msgs = msgs[msgs["topic"] == "device-metrics"].drop_duplicates(["part_id", "msg_offset"])
    rows = []
    for r in msgs.itertuples(index=False):
        d = decode(r.payload)
        if d is not None:
            rows.append((r.part_id, r.msg_offset, r.broker_time, *d))
    return pd.DataFrame(
        rows, columns=["part_id", "msg_offset", "broker_time", "timestamp", "key_name", "key_value", "value"]
    )


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_ingest_equals_brute_force(spark, tables_name):
    folder = data(tables_name)
    got = rows_of(streams.ingest_messages(spark, folder).drop("broker_time"))
    exp = _expected_ingest(folder)
    expected = [tuple(r) for r in exp.drop(columns=["broker_time"]).itertuples(index=False)]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_topic_running_mean_equals_brute_force(spark, tables_name):
    folder = data(tables_name)
    exp = _expected_ingest(folder).sort_values(["broker_time", "part_id", "msg_offset"])
    g = exp.groupby(["key_name", "key_value"], sort=False)["value"]
    exp["mean_value"] = g.cumsum().astype("float64") / (g.cumcount() + 1)
    expected = [
        (int(a), int(b), int(c), d, e, float(f))
        for a, b, c, d, e, f in exp[["part_id", "msg_offset", "timestamp", "key_name", "key_value", "mean_value"]].itertuples(index=False)
    ]
    assert_same_rows(rows_of(streams.topic_running_mean(spark, folder)), expected)


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_topic_windowed_mean_equals_brute_force(spark, tables_name):
    folder = data(tables_name)
    exp = _expected_ingest(folder).sort_values(["broker_time", "part_id", "msg_offset"]).reset_index(drop=True)
    end = exp["timestamp"] - exp["timestamp"] % 20000 + 20000
    progress = exp["timestamp"].cummax().shift(1)
    kept = exp[progress.isna() | (progress < end)].assign(window_end=end)
    top = exp["timestamp"].max()
    agg = kept[kept["window_end"] <= top].groupby(["key_name", "key_value", "window_end"])["value"].agg(["sum", "count"])
    expected = [(k[0], k[1], int(k[2]), float(s) / c) for k, s, c in agg.itertuples()]
    assert_same_rows(rows_of(streams.topic_windowed_mean(spark, folder)), expected)


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_quarantine_equals_brute_force(spark, tables_name):
    folder = data(tables_name)
    msgs = pd.read_parquet(f"{folder}/topic_messages.parquet")
    msgs = msgs[msgs["topic"] == "device-metrics"].drop_duplicates(["part_id", "msg_offset"])
    expected = [(int(r.part_id), int(r.msg_offset)) for r in msgs.itertuples(index=False) if decode(r.payload) is None]
    got = [(r["part_id"], r["msg_offset"]) for r in streams.ingest_quarantine(spark, folder).collect()]
    assert_same_rows(got, expected)
