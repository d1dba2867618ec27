"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data
from tideway.plans import batch
from tideway.sources.tables import KEYED_EVENTS
from tideway.streaming import corrections, pipelines, state_tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture()
def plain(spark):
    """Plans without runtime re-planning or size-based broadcasts, as for large inputs."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_scans_read_only_needed_columns(plain):
    plan = _plan(batch.event_time(plain, data("sf0.01")))
    assert "ReadSchema: struct<seq:bigint,timestamp:bigint>" in plan
    plan = _plan(batch.merge_partials(plain, data("sf0.01")))
    assert "written_at" not in plan


def test_merging_partials_shuffles_once(plain):
    plan = _plan(batch.merge_partials(plain, data("sf0.01")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_late_rule_does_not_move_rows(plain):
    plan = _plan(batch.late_drop_replay(plain, data("sf0.01")))
    # Only the bounded lookup table is gathered (then broadcast); the rows are neither shuffled nor sorted.
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange SinglePartition") == 1
    assert "Sort [seq" not in plan


def test_running_mean_shuffles_rows_once(plain):
    plan = _plan(batch.running_mean_batch(plain, data("sf0.01")))
    by_range = re.findall(r"Exchange hashpartitioning\(key_name#\d+, key_value#\d+, _order_bucket#\d+", plan)
    by_key = re.findall(r"Exchange hashpartitioning\(key_name#\d+, key_value#\d+, \d+\)", plan)
    # Rows: one exchange by (key, range), reused by the join. Carry table (one row per key and
    # range): partial aggregate, scan over ranges per key, and back to (key, range) for the join.
    assert len(by_range) == 3 and len(by_key) == 1
    assert "SinglePartition" not in plan


def test_running_mean_keeps_totals_of_ranges_only_for_heavy_keys(plain):
    plan = _plan(batch.running_mean_batch(plain, data("sf0.01")))
    # The rows are cut down to the few keys with very many of them before their totals per range are taken.
    partial = plan[plan.index("functions=[partial_sum") :].splitlines()[1:3]
    assert any("BroadcastHashJoin" in line and "Inner" in line for line in partial)


def test_corrected_means_are_dealt_out_in_one_pass(spark):
    plan = _plan(corrections.by_day(spark.range(10).withColumn("day", F.col("id") % 3)))
    # Ranges would run the plan below them once more, for a sample.
    assert "REBALANCE_PARTITIONS_BY_COL" in plan and "rangepartitioning" not in plan


def test_map_state_jobs_write_entries_without_a_lookup_for_each(spark, tmp_path):
    spark.createDataFrame([(1, 0, "a", "x", 5, "UTC", 0), (2, 0, "a", "x", 5, "UTC", 0)], KEYED_EVENTS).write.parquet(f"{tmp_path}/in")
    events = spark.readStream.schema(KEYED_EVENTS).parquet(f"{tmp_path}/in")
    query = pipelines.map_state_job(events, f"{tmp_path}/ck", {"availableNow": True})
    query.awaitTermination()
    # The state store would look up and put every entry on its own.
    assert [p["stateOperators"] for p in query.recentProgress] == [[]]
    assert [tuple(r) for r in state_tables.map_entries(spark, f"{tmp_path}/ck").collect()] == [("a", "x", 5, 2)]
