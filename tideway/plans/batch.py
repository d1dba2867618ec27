"""Batch jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. Every job reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions import records, time
from tideway.operators import aggregate, folds, intervals, lateness, logging_sink, running, source_progress, windows
from tideway.sources import tables, topic

WINDOW_MS = 20_000
SNAPSHOT_BATCH = 472


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's time as a UTC instant taken from its own timestamp field."""
    events = tables.keyed_events(spark, folder)
    return events.select("seq", time.event_time("timestamp").alias("event_time"))


def composite_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per composite key (both fields make the identity)."""
    return aggregate.key_counts(tables.keyed_events(spark, folder))


def combine_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Generator records with equal keys combined by adding their values."""
    return aggregate.combine_sum(tables.generated_events(spark, folder))


def combine_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Key records with equal names combined by concatenating their texts in arrival order."""
    return aggregate.combine_concat(tables.keyed_events(spark, folder))


def combine_timestamped(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamped events combined per key: latest timestamp, summed value."""
    return aggregate.combine_timestamped(tables.keyed_events(spark, folder))


def combine_across_keys(spark: SparkSession, folder: str) -> DataFrame:
    """All events of each 20 s window combined into one record; mixed keys fail the job."""
    events = windows.assign_tumbling(tables.keyed_events(spark, folder), WINDOW_MS)
    return aggregate.combine_across_keys(events, ["window_end"])


def counted_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, count and mean per key."""
    return aggregate.counted_aggregate(tables.keyed_events(spark, folder))


def custom_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """A user-chosen combine and finish per key and 20 s window: here the spread of values.

    The combine step keeps (min, max) of the values; the finish step turns the
    folded pair and the count into the range and the count.
    """
    events = windows.assign_tumbling(tables.keyed_events(spark, folder), WINDOW_MS)
    folded = aggregate.counted_aggregate(
        events,
        group_cols=["key_name", "key_value", "window_end"],
        combine=lambda v: F.struct(F.min(v).alias("lo"), F.max(v).alias("hi")),
        finish=lambda acc, n: (acc["hi"].cast("long") - acc["lo"].cast("long")),
        finished_col="value_range",
    )
    return folded.select("key_name", "key_value", "window_end", "count", "value_range")


def running_mean_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per event, its key's mean so far in arrival order, over the whole table at once."""
    return running.running_mean(tables.keyed_events(spark, folder))


def tumbling_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's 20 s UTC window; a row without a timestamp fails the job."""
    assigned = windows.assign_tumbling(tables.keyed_events(spark, folder), WINDOW_MS)
    return assigned.select("seq", "window_start", "window_end")


def tumbling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per key and 20 s UTC window over all events, stamped with the window end."""
    return windows.tumbling_mean(tables.keyed_events(spark, folder), WINDOW_MS)


def zoned_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's one-day window: 00:00 UTC start, one calendar day later in its zone."""
    assigned = windows.assign_zoned(tables.keyed_events(spark, folder), 1, "day")
    return assigned.select("seq", "zone", "window_start", "window_end")


def zoned_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per key and one-day zoned window over all events."""
    return windows.zoned_mean(tables.keyed_events(spark, folder), 1, "day")


def zoned_late_rows_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Events the zoned one-day job drops as late, with the progress that closed their window.

    A row is late when a row with smaller seq has a timestamp at or past its
    zoned window's end (23, 24 or 25 hours after 00:00 UTC, by the row's zone).
    """
    zoned = windows.assign_zoned(tables.keyed_events(spark, folder), 1, "day")
    flagged = lateness.flag_late_scan(zoned)
    return flagged.filter(F.col("is_late")).select(
        "seq", "timestamp", "key_name", "key_value", "value", "zone", "window_start", "window_end", "progress_ts"
    )


def late_drop_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose 20 s window had not closed when they arrived."""
    return lateness.kept_rows(tables.keyed_events(spark, folder), WINDOW_MS)


def late_rows_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Events dropped as late, with the progress that closed their window."""
    return lateness.dropped_rows(tables.keyed_events(spark, folder), WINDOW_MS)


def windows_emitted_and_open(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 20 s window over non-late events: mean and whether the window is still open."""
    return lateness.emitted_and_open(tables.keyed_events(spark, folder), WINDOW_MS)


def merge_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Stored partial window accumulators merged into one total per key and window."""
    merged = aggregate.merge_partials(tables.window_partials(spark, folder))
    return merged.select(
        "key_name", "key_value", "window_start", "window_end", "sum", "count", "max_ts", "mean_value"
    )


def window_partials_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stored partial accumulators carried into a windowed aggregate over all events."""
    merged = aggregate.merge_partials_with_events(
        tables.window_partials(spark, folder), tables.keyed_events(spark, folder), WINDOW_MS
    )
    return merged.select(
        "key_name", "key_value", "window_start", "window_end", "sum", "count", "max_ts", "mean_value"
    )


def log_lines(spark: SparkSession, folder: str, level: str = "WARN") -> DataFrame:
    """Every event as one text line at a configured level."""
    events = tables.keyed_events(spark, folder)
    return logging_sink.log_lines(events, records.event_text(), level)


def tap_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every event logged at debug level and passed on unchanged."""
    events = tables.keyed_events(spark, folder)
    return logging_sink.tap(events, records.event_text(), "debug", enabled=True)


def decode_messages_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The event topic decoded strictly: the job fails at a message that does not decode."""
    return topic.decode_strict(tables.topic_messages(spark, folder))


def running_state_upsert_batch(spark: SparkSession, folder: str, snapshot: int = SNAPSHOT_BATCH) -> DataFrame:
    """Per-key running state: an exported snapshot plus all events, merged by key."""
    snap = tables.state_export(spark, folder).filter(F.col("snapshot_batch") == F.lit(snapshot))
    events = tables.keyed_events(spark, folder)
    both = snap.select("key_name", "key_value", "sum", "count").unionByName(
        events.select("key_name", "key_value", F.col("value").cast("long").alias("sum"), F.lit(1).cast("long").alias("count"))
    )
    merged = both.groupBy("key_name", "key_value").agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"))
    return merged.withColumn("mean_value", records.mean("sum", "count"))


def late_rule_over_sources(spark: SparkSession, folder: str, idle_ms: int = 10_000) -> DataFrame:
    """Every event of several sources with the progress of the slowest active one, and whether that made it late."""
    return source_progress.flag_late_over_sources(tables.source_events(spark, folder), WINDOW_MS, idle_ms=idle_ms)


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of offsets that never arrived between received ones, per topic and partition."""
    return intervals.offset_gaps(tables.topic_messages(spark, folder), ["topic", "part_id"], "msg_offset", "broker_time")


def trailing_hour_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per event, count and mean of its key's values over the hour of event time that ends with it."""
    means = folds.trailing_mean(tables.keyed_events(spark, folder), 3_600_000)
    return means.select("seq", "timestamp", "key_name", "key_value", "count", "mean_value")


def longest_rise_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Per event, the unbroken rise of its key's values that ends with it, and the longest so far."""
    rises = folds.longest_rise(tables.keyed_events(spark, folder))
    return rises.select("seq", "key_name", "key_value", "value", "current_rise", "longest_rise")


def state_snapshot_changes(spark: SparkSession, folder: str, old: int = 118, new: int = SNAPSHOT_BATCH) -> DataFrame:
    """Keys added, changed or removed between two exported snapshots, with the mean of the values in between."""
    return aggregate.snapshot_changes(tables.state_export(spark, folder), old, new)
