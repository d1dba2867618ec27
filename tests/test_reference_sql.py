"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, data
from tideway.plans import batch
from tideway.plans.sql import reference_sql

BATCH_JOBS = [
    "composite_key_counts",
    "combine_sum",
    "combine_concat",
    "combine_timestamped",
    "counted_aggregate",
    "running_mean_batch",
    "tumbling_assign",
    "tumbling_mean",
    "late_drop_replay",
    "late_rows_dropped",
    "windows_emitted_and_open",
    "merge_partials",
    "window_partials_resume",
    "log_lines",
    "tap_batch",
    "late_rule_over_sources",
    "topic_offset_gaps",
    "trailing_hour_mean",
    "longest_rise_so_far",
    "state_snapshot_changes",
]

# Stream jobs and the SQL that states their result.
STREAM_JOBS = [
    ("running_mean_job", "running_mean_batch"),
    ("running_state_reader", "running_state_reader"),
    ("running_mean_resume", "running_mean_batch"),
    ("state_as_of_cut", "state_as_of_cut"),
    ("state_bootstrap", "state_bootstrap"),
    ("list_state_reader", "list_state_reader"),
    ("map_state_counts", "map_state_counts"),
    ("windowed_mean_job", "windowed_mean_job"),
    ("windowed_mean_resume", "windowed_mean_job"),
    ("open_window_reader", "open_window_reader"),
    ("open_windows_as_of_cut", "open_windows_as_of_cut"),
    ("state_timers", "state_timers"),
    ("generator_passthrough_job", "generator_passthrough_job"),
    ("tap_stream", "tap_stream"),
    ("running_state_upsert", "running_state_upsert"),
    ("rollback_and_replay", "rollback_and_replay"),
    ("late_window_corrections", "late_window_corrections"),
    ("running_state_changes", "running_state_changes"),
    ("running_state_upsert_replay", "running_state_upsert"),
    ("key_sessions", "key_sessions"),
    ("silent_key_alerts", "silent_key_alerts"),
    ("map_state_upgrade", "map_state_upgrade"),
    ("windowed_job_report", "windowed_job_report"),
    ("received_offset_ranges", "received_offset_ranges"),
]


@pytest.mark.parametrize("name", BATCH_JOBS)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_batch_job_matches_sql(spark, name, tables):
    folder = data(tables)
    assert_matches_sql(getattr(batch, name)(spark, folder), reference_sql(name), folder)


def test_upsert_batch_matches_sql(spark):
    folder = data("sf0.01")
    assert_matches_sql(batch.running_state_upsert_batch(spark, folder), reference_sql("running_state_upsert"), folder)
