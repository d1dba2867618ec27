"""Keyed user functions and state rewrites, checked against brute force."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.conftest import assert_matches_sql, assert_same_rows, data, rows_of
from tideway.plans import batch, streams
from tideway.plans.sql import reference_sql
from tideway.streaming import keyed_functions


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_keyed_process_equals_brute_force(spark, tables_name):
    folder = data(tables_name)
    got = streams.keyed_process(spark, folder).toPandas().sort_values("seq").reset_index(drop=True)
    ev = pd.read_parquet(f"{folder}/keyed_events.parquet").sort_values("seq").reset_index(drop=True)
    ev["previous_value"] = ev.groupby(["key_name", "key_value"], sort=False)["value"].shift(1).astype("Int64")
    ev["seen_before"] = ev.groupby(["key_name", "key_value", "value"], sort=False).cumcount()
    assert got["seq"].tolist() == ev["seq"].tolist()
    assert got["previous_value"].astype("Int64").fillna(-1).tolist() == ev["previous_value"].fillna(-1).tolist()
    assert got["seen_before"].tolist() == ev["seen_before"].tolist()


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_state_rewrite_equals_brute_force(spark, tables_name):
    folder = data(tables_name)
    ev = pd.read_parquet(f"{folder}/keyed_events.parquet").sort_values("seq").reset_index(drop=True)
    cut = ev["seq"].iloc[(len(ev) + 1) // 2 - 1]
    first, rest = ev[ev["seq"] <= cut], ev[ev["seq"] > cut]
    totals = first.groupby(["key_name", "key_value"])["value"].agg(["sum", "count"])
    snap = pd.read_parquet(f"{folder}/state_export.parquet")
    snap = snap[snap["snapshot_batch"] == 472].set_index(["key_name", "key_value"])[["sum", "count"]]
    seed = pd.concat([totals, snap[~snap.index.isin(totals.index)]])
    expected = []
    running: dict = {}
    for r in rest.itertuples(index=False):
        k = (r.key_name, r.key_value)
        if k not in running:
            running[k] = tuple(int(x) for x in seed.loc[k]) if k in seed.index else (0, 0)
        s, c = running[k]
        running[k] = (s + int(r.value), c + 1)
        expected.append((int(r.seq), int(r.timestamp), r.key_name, r.key_value, running[k][0] / running[k][1]))
    assert_same_rows(rows_of(streams.state_rewrite(spark, folder)), expected)


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_custom_aggregate_matches_sql(spark, tables_name):
    folder = data(tables_name)
    assert_matches_sql(batch.custom_aggregate(spark, folder), reference_sql("custom_aggregate"), folder)


def test_slices_of_two_sources_do_not_decode_messages_again(spark, monkeypatch):
    read, land = [], streams.landing.land_slice
    monkeypatch.setattr(streams.landing, "land_slice", lambda df, *place: (read.extend(df.inputFiles()), land(df, *place)))
    streams.multi_source_watermark(spark, data("sf0.001"))
    assert read and not [f for f in read if "topic_messages" in f]


def test_keyed_functions_go_on_from_all_saved_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_functions, "MERGE_EVERY", 2)
    monkeypatch.setattr(keyed_functions, "CHUNK", 3)

    def history(key, events, state):
        for event in events:
            state.list.append((event.seq, event.value))
            state.map[event.value,] = (event.seq,)
            state.value = (len(state.list),)
        yield (*key, *state.value, [seq for seq, _ in state.list], sorted((k, v) for (k,), (v,) in state.map.items()))

    schema = "key_name string, key_value string, n long, seqs array<long>, latest array<struct<k: int, v: long>>"
    job = keyed_functions.KeyedFunctionJob(history, schema, f"{tmp_path}/ck", f"{tmp_path}/out", ["key_name", "key_value"])
    seen = []
    for batch_id in range(5):
        # Key "b" comes only in the first and last batch, so that its state has to outlast two merges.
        names = "ab" if batch_id in (0, 4) else "a"
        rows = [(10 * batch_id + i, name, "x", i % 2) for i in range(4) for name in names]
        seen += rows
        events = spark.createDataFrame(rows, "seq long, key_name string, key_value string, value int")
        job.process_batch(events, batch_id)
        got = rows_of(spark.read.schema(schema).parquet(f"{tmp_path}/out/batch_id={batch_id}"))
        assert [r[0] for r in got] == list(names)
        for name, _, n, seqs, latest in got:
            mine = [(seq, value) for seq, key, _, value in seen if key == name]
            assert (n, seqs) == (len(mine), [seq for seq, _ in mine])
            assert [tuple(e) for e in latest] == sorted({value: seq for seq, value in mine}.items())
        saved = job.states(spark, batch_id).selectExpr("key_name", "value.v", "size(list) AS n").groupBy("key_name").agg({"v": "max", "n": "sum"})
        lengths = {name: sum(key == name for _, key, _, _ in seen) for name in "ab"}
        assert {r[0]: (r["max(v)"], r["sum(n)"]) for r in saved.collect()} == {name: (n, n) for name, n in lengths.items()}
