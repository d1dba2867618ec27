"""Stream jobs replayed over a folder of Parquet tables.

Each function runs a stream job with ``availableNow`` in a fresh folder below
``spark.checkpoint.dir`` and returns a batch read of what the job wrote or of
the state it saved. A job over a whole table streams the table's files in
place; a job that must stop at a cut and resume lands the table there as
consecutive slices of arrival order (one run per slice, on one checkpoint).
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tideway import session
from tideway.functions import records
from tideway.operators.ordering import BUCKET, add_order_buckets, lower_median, values_at_ranks
from tideway.operators import logging_sink
from tideway.sources import tables, topic
from tideway.sources.tables import KEYED_EVENTS, TOPIC_MESSAGES
from tideway.streaming import corrections, landing, pipelines, session_table, silence, state_tables, windowed
from tideway.streaming.keyed_functions import KeyedState
from tideway.streaming.pipelines import INGESTED_SCHEMA
from tideway.streaming.versioned import BATCH_ID

AVAILABLE_NOW = {"availableNow": True}
SNAPSHOT_BATCH = 472
WINDOW_MS = 20_000
RUNNING_COLUMNS = ["seq", "timestamp", "key_name", "key_value", "mean_value"]


class _Run:
    """Folders of one replay: landing zone, checkpoint and outputs."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = session.configure(spark)
        self.root = session.new_run_dir(spark, name)
        self.landing = f"{self.root}/landing"
        self.checkpoint = f"{self.root}/checkpoint"
        self.output = f"{self.root}/output"

    def events(self) -> DataFrame:
        return landing.read_landed(self.spark, self.landing, KEYED_EVENTS)


def _table_stream(spark: SparkSession, folder: str, name: str = "keyed_events") -> DataFrame:
    """The whole table as one stream, read in place."""
    return landing.read_table_stream(spark, tables.table_path(folder, name), tables.SCHEMAS[name])


def _await(query) -> None:
    query.awaitTermination()


def _replay(table: str = "keyed_events"):
    """Run a replay with shuffle and state partitions sized to its input table, then restore the setting."""

    def wrap(fn):
        @functools.wraps(fn)
        def run(spark: SparkSession, folder: str, *args, **kwargs) -> DataFrame:
            rows = tables.read_table(spark, folder, table).count()
            with session.shuffle_partitions(spark, session.state_partitions(spark, rows)):
                return fn(spark, folder, *args, **kwargs)

        return run

    return wrap


def _running_output(spark: SparkSession, run: _Run) -> DataFrame:
    return spark.read.parquet(run.output).select(*RUNNING_COLUMNS)


def _running_job(run: _Run, seed: DataFrame | None = None) -> pipelines.RunningMeanJob:
    return pipelines.RunningMeanJob(run.checkpoint, run.output, seed=seed, input_line=records.event_text())


def _run_running(run: _Run, job: pipelines.RunningMeanJob, stream: DataFrame | None = None) -> None:
    _await(job.start(run.events() if stream is None else stream, AVAILABLE_NOW))


@_replay("keyed_events")
def running_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """The running-mean job over the whole table: one row per event with its key's mean so far."""
    run = _Run(spark, "running-mean")
    _run_running(run, _running_job(run), _table_stream(spark, folder))
    return _running_output(spark, run)


@_replay("keyed_events")
def running_state_reader(spark: SparkSession, folder: str) -> DataFrame:
    """The running-mean job's saved per-key state, read from its checkpoint after all events."""
    run = _Run(spark, "running-state")
    job = _running_job(run)
    _run_running(run, job, _table_stream(spark, folder))
    state = job.state(spark)
    line = F.concat(F.lit("sum = "), F.col("sum").cast("string"), F.lit(", count = "), F.col("count").cast("string"))
    logged = logging_sink.tap(state, F.concat(records.key_value_text(), F.lit(": "), line), "debug")
    return logged.withColumn("status", F.lit(state_tables.STATUS_TEXT))


@_replay("keyed_events")
def running_mean_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the running-mean job at the median seq, restart it from its checkpoint, and union both runs' rows."""
    run = _Run(spark, "running-resume")
    events = tables.keyed_events(spark, folder)
    cut = lower_median(events, "seq")
    landing.land_slice(events.filter(F.col("seq") <= cut), run.landing, 0)
    _run_running(run, _running_job(run))
    landing.land_slice(events.filter(F.col("seq") > cut), run.landing, 1)
    _run_running(run, _running_job(run))
    return _running_output(spark, run)


@_replay("keyed_events")
def state_as_of_cut(spark: SparkSession, folder: str) -> DataFrame:
    """The running-mean job's state at the checkpoint taken at the median seq, not the latest."""
    run = _Run(spark, "state-cut")
    events = tables.keyed_events(spark, folder)
    cut = lower_median(events, "seq")
    job = _running_job(run)
    landing.land_slice(events.filter(F.col("seq") <= cut), run.landing, 0)
    _run_running(run, job)
    landing.land_slice(events.filter(F.col("seq") > cut), run.landing, 1)
    _run_running(run, job)
    return job.state(spark, batch_id=0)


@_replay("keyed_events")
def state_bootstrap(spark: SparkSession, folder: str, snapshot: int = SNAPSHOT_BATCH) -> DataFrame:
    """A new running-mean job seeded from an exported snapshot, continued over all events."""
    run = _Run(spark, "bootstrap")
    seed = tables.state_export(spark, folder).filter(F.col("snapshot_batch") == F.lit(snapshot))
    _run_running(run, _running_job(run, seed), _table_stream(spark, folder))
    return _running_output(spark, run)


@_replay("keyed_events")
def state_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stopped job's state, rewrite it, and start a new job from the rewritten state.

    The first job consumes the events up to the median seq. Its per-key state
    is read from the checkpoint and changed by a user transform: keys absent
    from it but present in snapshot 472 of the exported state are added with
    their exported totals (an operator backfilling keys). A new job then
    starts from the rewritten state, written as a snapshot table, on a new
    checkpoint and consumes the rest.
    Output: the second job's rows and the final state of its checkpoint.
    """
    first = _Run(spark, "rewrite-first")
    events = tables.keyed_events(spark, folder)
    cut = lower_median(events, "seq")
    landing.land_slice(events.filter(F.col("seq") <= cut), first.landing, 0)
    first_job = _running_job(first)
    _run_running(first, first_job)
    state = first_job.state(spark)
    snapshot = tables.state_export(spark, folder).filter(F.col("snapshot_batch") == F.lit(SNAPSHOT_BATCH))
    backfill = snapshot.select("key_name", "key_value", "sum", "count").join(
        state.select("key_name", "key_value"), ["key_name", "key_value"], "left_anti"
    )
    second = _Run(spark, "rewrite-second")
    snapshot_path = f"{second.root}/snapshot"
    state.unionByName(backfill).write.parquet(snapshot_path)
    rewritten = spark.read.parquet(snapshot_path)
    landing.land_slice(events.filter(F.col("seq") > cut), second.landing, 0)
    _run_running(second, _running_job(second, rewritten))
    return _running_output(spark, second)


@_replay("keyed_events")
def rollback_and_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The running-mean job taken back to the median seq, with the later events replayed without redeliveries.

    The job first consumes everything, with a checkpoint at the median. What it
    wrote since is then withdrawn and replaced. A redelivery has the timestamp,
    key, value and partition of an event with a smaller seq.
    """
    run = _Run(spark, "rollback")
    events = tables.keyed_events(spark, folder)
    cut = lower_median(events, "seq")
    job = _running_job(run)
    landing.land_slice(events.filter(F.col("seq") <= cut), run.landing, 0)
    _run_running(run, job)
    landing.land_slice(events.filter(F.col("seq") > cut), run.landing, 1)
    _run_running(run, job)
    # The zone is left out: the job does not use it, and copies may differ in it.
    firsts = events.groupBy("timestamp", "key_name", "key_value", "value", "source_part").agg(F.min("seq").alias("seq"))
    replay = f"{run.root}/replay"
    landing.land_slice(firsts.filter(F.col("seq") > cut), replay, 0)
    again = job.rolled_back(spark, 0, f"{run.checkpoint}-replay")
    _run_running(run, again, landing.read_landed(spark, replay, KEYED_EVENTS))
    return _running_output(spark, run)


@_replay("keyed_events")
def list_state_reader(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of the per-key list state after all events, with its position in arrival order."""
    run = _Run(spark, "list-state")
    _await(pipelines.list_state_job(_table_stream(spark, folder), run.checkpoint, AVAILABLE_NOW))
    return state_tables.list_entries(spark, run.checkpoint)


@_replay("keyed_events")
def map_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The per-key map from value to occurrences, read from the checkpoint after all events."""
    run = _Run(spark, "map-state")
    _await(pipelines.map_state_job(_table_stream(spark, folder), run.checkpoint, AVAILABLE_NOW))
    return state_tables.map_entries(spark, run.checkpoint)


def _value_jumps(key: tuple, events: Iterator[tuple], state: KeyedState) -> Iterator[tuple]:
    """Per event: the key's previous value and how often this value was seen before; keeps the history."""
    for event in events:
        (previous,) = state.value or (None,)
        (seen,) = state.map.get((event.value,), (0,))
        yield event.seq, *key, event.value, previous, seen
        state.value = (event.value,)
        state.map[event.value,] = (seen + 1,)
        state.list.append((event.seq, event.value))


@_replay("keyed_events")
def keyed_process(spark: SparkSession, folder: str) -> DataFrame:
    """A user function run per key over the event stream with value, list and map state.

    The function emits, for every event, the key's previous value (value
    state), how many earlier events of the key had the same value (map state),
    and keeps the key's history in list state.
    """
    run = _Run(spark, "keyed-process")
    schema = "seq long, key_name string, key_value string, value int, previous_value long, seen_before long"
    events = _table_stream(spark, folder).select("seq", "key_name", "key_value", "value")
    _await(pipelines.keyed_process_job(events, _value_jumps, schema, run.checkpoint, run.output, AVAILABLE_NOW, value_schema="v long"))
    return spark.read.parquet(run.output).drop(BATCH_ID)


def _windowed_run(spark: SparkSession, run: _Run, assign=None) -> windowed.WindowedMeanJob:
    return windowed.WindowedMeanJob(
        run.checkpoint,
        run.output,
        assign=assign or windowed.tumbling(WINDOW_MS),
        input_line=records.event_text(),
    )


def _windowed_job_runs(spark: SparkSession, folder: str, name: str, cut=None, assign=None):
    run = _Run(spark, name)
    job = _windowed_run(spark, run, assign)
    events = tables.keyed_events(spark, folder)
    if cut is None:
        _await(job.start(_table_stream(spark, folder), AVAILABLE_NOW))
    else:
        landing.land_slice(events.filter(F.col("seq") <= cut), run.landing, 0)
        _await(job.start(run.events(), AVAILABLE_NOW))
        landing.land_slice(events.filter(F.col("seq") > cut), run.landing, 1)
        _await(job.start(run.events(), AVAILABLE_NOW))
    return run


@_replay("keyed_events")
def windowed_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed-mean job over the whole table: each closed 20 s window's mean per key."""
    run = _windowed_job_runs(spark, folder, "windowed-mean")
    return windowed.emitted(spark, run.output).select("key_name", "key_value", "window_end", "mean_value")


@_replay("keyed_events")
def windowed_mean_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed-mean job stopped at the median seq and restarted from its checkpoint."""
    cut = lower_median(tables.keyed_events(spark, folder), "seq")
    run = _windowed_job_runs(spark, folder, "windowed-resume", cut=cut)
    return windowed.emitted(spark, run.output).select("key_name", "key_value", "window_end", "mean_value")


@_replay("keyed_events")
def late_window_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of the windowed-mean job that late events touch, with their means before and after correction.

    The job's means are published as a table, which is then corrected in place.
    """
    run = _Run(spark, "late-corrections")
    late, table = f"{run.root}/late", f"{run.root}/published"
    job = windowed.WindowedMeanJob(run.checkpoint, run.output, windowed.tumbling(WINDOW_MS), late_output=late)
    _await(job.start(_table_stream(spark, folder), AVAILABLE_NOW))
    corrections.publish(spark, run.output, table)
    report = f"{run.root}/report"
    corrections.late_windows(spark, run.output, late).write.parquet(report)
    corrections.correct(spark, table, spark.read.parquet(report), f"{run.root}/days")
    return spark.read.parquet(report)


@_replay("keyed_events")
def open_window_reader(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed-mean job's open windows after all events, read from its checkpoint."""
    run = _windowed_job_runs(spark, folder, "open-windows")
    state = windowed.open_windows(spark, run.checkpoint)
    line = F.concat(
        records.key_value_text(),
        F.lit(" window ["),
        F.col("window_start").cast("string"),
        F.lit(", "),
        F.col("window_end").cast("string"),
        F.lit("): sum = "),
        F.col("sum").cast("string"),
        F.lit(", count = "),
        F.col("count").cast("string"),
        F.lit(", highest event time = "),
        F.col("timestamp").cast("string"),
    )
    return logging_sink.tap(state, line, "debug").select(
        "key_name", "key_value", "window_start", "window_end", "timestamp", "sum", "count", "mean_value"
    )


@_replay("keyed_events")
def open_windows_as_of_cut(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed job's open windows at the checkpoint taken at the median seq."""
    cut = lower_median(tables.keyed_events(spark, folder), "seq")
    run = _windowed_job_runs(spark, folder, "open-windows-cut", cut=cut)
    return windowed.open_windows(spark, run.checkpoint, batch_id=0)


@_replay("keyed_events")
def state_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Pending event-time timers of the windowed job's open windows."""
    run = _windowed_job_runs(spark, folder, "timers")
    return windowed.pending_timers(spark, run.checkpoint)


@_replay("keyed_events")
def zoned_daily_mean_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed job with one-day zoned windows: each closed window's mean per key."""
    run = _windowed_job_runs(spark, folder, "zoned-stream", assign=windowed.zoned(1, "day"))
    return windowed.emitted(spark, run.output).select(
        "key_name", "key_value", "window_start", "window_end", "mean_value"
    )


@_replay("keyed_events")
def open_windows_zoned(spark: SparkSession, folder: str) -> DataFrame:
    """The zoned one-day job's open windows after all events: mean so far and highest event time."""
    run = _windowed_job_runs(spark, folder, "zoned-open", assign=windowed.zoned(1, "day"))
    return windowed.open_windows(spark, run.checkpoint).select(
        "key_name", "key_value", "window_start", "window_end", "timestamp", "sum", "count", "mean_value"
    )


@_replay("generated_events")
def generator_passthrough_job(spark: SparkSession, folder: str) -> DataFrame:
    """The generator job: captured generator records streamed, logged and passed through."""
    run = _Run(spark, "generator")
    stream = _table_stream(spark, folder, "generated_events")
    _await(
        pipelines.passthrough_job(
            stream,
            lambda df: df.select("gen_seq", "key", "value"),
            lambda df: records.generated_text(),
            run.checkpoint,
            run.output,
            AVAILABLE_NOW,
        )
    )
    return spark.read.parquet(run.output).select("gen_seq", "key", "value")


@_replay("keyed_events")
def tap_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The event stream logged at debug level and passed on unchanged."""
    run = _Run(spark, "tap-stream")
    _await(pipelines.tap_job(_table_stream(spark, folder), records.event_text(), run.checkpoint, run.output, AVAILABLE_NOW))
    return spark.read.parquet(run.output).select(*KEYED_EVENTS.fieldNames())


@_replay("topic_messages")
def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the event topic in two runs (stop half way, resume): decoded, de-duplicated events."""
    run = _Run(spark, "ingest")
    events_path = f"{run.root}/events"
    _ingest_two_runs(spark, folder, run, events_path)
    return pipelines.ingested(spark, events_path).select(
        "part_id", "msg_offset", "broker_time", "timestamp", "key_name", "key_value", "value"
    )


@_replay("topic_messages")
def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job's quarantine: distinct event-topic messages that do not decode, raw, with the reason."""
    run = _Run(spark, "ingest-quarantine")
    _ingest_two_runs(spark, folder, run, f"{run.root}/events")
    return pipelines.quarantined(spark, f"{run.root}/quarantine")


@_replay("topic_messages")
def received_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken ranges of offsets that the ingest job has received, read from its saved state."""
    run = _Run(spark, "ingest-ranges")
    return _ingest_two_runs(spark, folder, run, f"{run.root}/events").received(spark)


def _ingest_two_runs(spark: SparkSession, folder: str, run: _Run, events_path: str) -> pipelines.IngestJob:
    messages = tables.topic_messages(spark, folder)
    cut = messages.agg(F.percentile_approx("broker_time", 0.5, 10_000)).first()[0]
    job = pipelines.IngestJob(f"{run.checkpoint}-ingest", events_path, f"{run.root}/quarantine")
    landing.land_slice(messages.filter(F.col("broker_time") <= F.lit(cut)), run.landing, 0)
    _await(job.start(landing.read_landed(spark, run.landing, TOPIC_MESSAGES), AVAILABLE_NOW))
    landing.land_slice(messages.filter(F.col("broker_time") > F.lit(cut)), run.landing, 1)
    _await(job.start(landing.read_landed(spark, run.landing, TOPIC_MESSAGES), AVAILABLE_NOW))
    return job


TOPIC_ORDER = ["broker_time", "part_id", "msg_offset"]


@_replay("topic_messages")
def topic_running_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic to running means: ingest (decode, de-duplicate, quarantine), then the running-mean job.

    The ingest job's event folders are the running-mean job's stream; arrival
    order is (broker_time, part_id, msg_offset).
    """
    run = _Run(spark, "topic-running")
    events_path = f"{run.root}/events"
    _ingest_two_runs(spark, folder, run, events_path)
    stream = spark.readStream.schema(INGESTED_SCHEMA).option("recursiveFileLookup", "true").parquet(events_path)
    out = f"{run.root}/means"
    job = pipelines.RunningMeanJob(
        f"{run.checkpoint}-means", out, order_cols=TOPIC_ORDER, out_cols=["part_id", "msg_offset", "timestamp"]
    )
    _await(job.start(stream, AVAILABLE_NOW))
    return spark.read.parquet(out).select("part_id", "msg_offset", "timestamp", "key_name", "key_value", "mean_value")


@_replay("topic_messages")
def topic_windowed_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic to closed 20 s window means: ingest, then the windowed job in broker arrival order."""
    run = _Run(spark, "topic-windowed")
    events_path = f"{run.root}/events"
    _ingest_two_runs(spark, folder, run, events_path)
    stream = spark.readStream.schema(INGESTED_SCHEMA).option("recursiveFileLookup", "true").parquet(events_path)
    out = f"{run.root}/windows"
    job = windowed.WindowedMeanJob(f"{run.checkpoint}-windows", out, order_cols=TOPIC_ORDER)
    _await(job.start(stream, AVAILABLE_NOW))
    return windowed.emitted(spark, out).select("key_name", "key_value", "window_end", "mean_value")


@_replay("keyed_events")
def running_state_upsert(spark: SparkSession, folder: str, snapshot: int = SNAPSHOT_BATCH) -> DataFrame:
    """Per-key running state: an exported snapshot upserted with every micro-batch of events."""
    run = _Run(spark, "upsert")
    events = tables.keyed_events(spark, folder)
    cut = lower_median(events, "seq")
    landing.land_between(events, run.landing, "seq", [cut])
    initial = tables.state_export(spark, folder).filter(F.col("snapshot_batch") == F.lit(snapshot))
    job = pipelines.UpsertJob(run.checkpoint, initial)
    _await(job.start(landing.read_landed(spark, run.landing, KEYED_EVENTS, max_files_per_trigger=1), AVAILABLE_NOW))
    return job.table(spark).select("key_name", "key_value", "sum", "count", "mean_value")


def _in_commits(run: _Run, events: DataFrame, order_col: str, batches: int, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Land ``events`` in ``batches`` parts of equal size along ``order_col`` and run a job to its end after each."""
    rows = events.count()
    ends = [b * rows // batches for b in range(1, batches)]
    # A part that ends at rank 0 is empty: it ends before the first value.
    values = values_at_ranks(events, order_col, [max(1, end) for end in ends])
    cuts = [value - (end == 0) for end, value in zip(ends, values)]
    for part, (lower, upper) in enumerate(zip([None, *cuts], [*cuts, None])):
        after = F.lit(True) if lower is None else F.col(order_col) > lower
        until = F.lit(True) if upper is None else F.col(order_col) <= upper
        landing.land_slice(events.filter(after & until), run.landing, part)
        _await(start(landing.read_landed(run.spark, run.landing, events.schema)))


@_replay("keyed_events")
def running_state_changes(spark: SparkSession, folder: str, batches: int = 10) -> DataFrame:
    """The keys whose running state each of ten commits changed, with their state after it.

    The events come in seq order in ``batches`` parts of equal size. The job is
    stopped after every commit and started again for the next part.
    """
    run = _Run(spark, "state-changes")
    job = pipelines.UpsertJob(run.checkpoint)
    _in_commits(run, tables.keyed_events(spark, folder), "seq", batches, lambda events: job.start(events, AVAILABLE_NOW))
    batch = (F.col("batch_id") + 1).cast("int").alias("batch")
    return job.changes(spark).select(batch, "key_name", "key_value", "sum", "count", "mean_value")


class _Stopped(Exception):
    """Raised to stop a job at a chosen point."""


class _StopsBeforeCommit(pipelines.UpsertJob):
    """An upsert job that stops once batch 1 is in its table, before Spark records the batch as done."""

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().process_batch(batch, batch_id)
        if batch_id == 1:
            raise _Stopped("stopped between a batch's write and its commit")


@_replay("keyed_events")
def running_state_upsert_replay(spark: SparkSession, folder: str, snapshot: int = SNAPSHOT_BATCH) -> DataFrame:
    """The upserted running state after a stop that makes the job apply its second batch twice."""
    run = _Run(spark, "upsert-replay")
    events = tables.keyed_events(spark, folder)
    rows = events.count()
    cuts = values_at_ranks(events, "seq", [max(1, rows // 3), max(1, 2 * rows // 3)])
    initial = tables.state_export(spark, folder).filter(F.col("snapshot_batch") == F.lit(snapshot))
    parts = [F.col("seq") <= cuts[0], (F.col("seq") > cuts[0]) & (F.col("seq") <= cuts[1]), F.col("seq") > cuts[1]]
    job = pipelines.UpsertJob(run.checkpoint, initial)
    for number, part in enumerate(parts):
        landing.land_slice(events.filter(part), run.landing, number)
        if number == 1:
            try:
                _await(_StopsBeforeCommit(run.checkpoint, initial).start(run.events(), AVAILABLE_NOW))
            except StreamingQueryException as stop:
                if _Stopped.__name__ not in str(stop):
                    raise
        _await(job.start(run.events(), AVAILABLE_NOW))
    return job.table(spark).select("key_name", "key_value", "sum", "count", "mean_value")


SOURCE_COLUMNS = ["source", "timestamp", "key_name", "key_value", "value"]
_SOURCE_STRUCT = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("value", T.IntegerType()),
    ]
)
LEGACY_TOPIC = "device-metrics-legacy"


@_replay("keyed_events")
def multi_source_watermark(spark: SparkSession, folder: str, slices: int = 4, idle_ms: int = 10_000) -> DataFrame:
    """Windowed means over two sources with a combined, idle-aware watermark.

    Sources: every partition of ``keyed_events`` (arrival order ``seq``) and
    every partition of the sparse legacy topic in ``topic_messages`` (decoded
    strictly, copies once, arrival order ``broker_time``). Both are replayed
    side by side in ``slices`` micro-batches. The watermark is the lowest
    progress among partitions that are not idle (trailing the leader by more
    than ``idle_ms``), so the legacy topic's silent partitions do not stall
    the windows of the busy ones.
    """
    run = _Run(spark, "multi-source")
    events = tables.keyed_events(spark, folder).withColumn(
        "source", F.concat(F.lit("keyed_events/"), F.col("source_part").cast("string"))
    )
    # Each slice below reads the legacy events again, so their messages are decoded once and written.
    messages = topic.distinct_messages(topic.on_topic(tables.topic_messages(spark, folder), LEGACY_TOPIC))
    topic.with_decoded(messages).drop("payload", "msg_key").write.parquet(f"{run.root}/decoded")
    legacy = spark.read.parquet(f"{run.root}/decoded").filter("decode_ok").withColumn(
        "source", F.concat(F.lit(f"{LEGACY_TOPIC}/"), F.col("part_id").cast("string"))
    )
    busy, n_busy = add_order_buckets(events, "seq", min_buckets=slices, max_buckets=slices)
    quiet, n_quiet = add_order_buckets(legacy, "broker_time", min_buckets=slices, max_buckets=slices)
    busy_in, quiet_in = f"{run.landing}/events", f"{run.landing}/legacy"
    job = windowed.CombinedProgressWindowedJob(run.checkpoint, run.output, idle_ms=idle_ms)
    for i in range(max(n_busy, n_quiet)):
        landing.land_slice(busy.filter(F.col(BUCKET) == i).select(*SOURCE_COLUMNS), busy_in, i)
        landing.land_slice(quiet.filter(F.col(BUCKET) == i).select(*SOURCE_COLUMNS), quiet_in, i)
        stream = landing.read_landed(spark, busy_in, _SOURCE_STRUCT).unionByName(
            landing.read_landed(spark, quiet_in, _SOURCE_STRUCT)
        )
        _await(job.start(stream, AVAILABLE_NOW))
    return windowed.emitted(spark, run.output).select("key_name", "key_value", "window_end", "mean_value")


@_replay("source_events")
def key_sessions(spark: SparkSession, folder: str, batches: int = 4, gap_ms: int = 20_000) -> DataFrame:
    """Each key's sessions of activity, kept up to date while the events arrive in ``batches``."""
    run = _Run(spark, "sessions")
    job = session_table.SessionJob(run.checkpoint, gap_ms)
    _in_commits(run, tables.source_events(spark, folder), "arrival_seq", batches, lambda events: job.start(events, AVAILABLE_NOW))
    return job.sessions(spark).select(
        "key_name", "key_value", F.col("first").alias("session_start"), (F.col("last") + gap_ms).alias("session_end"),
        "count", records.mean("sum", "count").alias("mean_value"),
    )


@_replay("keyed_events")
def silent_key_alerts(spark: SparkSession, folder: str, silence_ms: int = 86_400_000) -> DataFrame:
    """Alerts for keys that sent nothing for a day of event time, and the timers still pending.

    The job is stopped half way and started again from its checkpoint.
    """
    run = _Run(spark, "silent-keys")
    job = silence.SilenceJob(run.checkpoint, run.output, silence_ms)
    _in_commits(run, tables.keyed_events(spark, folder), "seq", 2, lambda events: job.start(events, AVAILABLE_NOW))
    alerts = job.alerts(spark).withColumn("fired", F.lit(True))
    return alerts.unionByName(job.pending(spark).withColumn("fired", F.lit(False)))


@_replay("keyed_events")
def map_state_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """The map-state job stopped at the median seq and replaced by one whose entries also hold their latest seq."""
    old, new = _Run(spark, "map-old"), _Run(spark, "map-new")
    events = tables.keyed_events(spark, folder)
    cut = lower_median(events, "seq")
    landing.land_slice(events.filter(F.col("seq") <= cut), old.landing, 0)
    _await(pipelines.map_state_job(old.events(), old.checkpoint, AVAILABLE_NOW))
    landing.land_slice(events.filter(F.col("seq") > cut), new.landing, 0)
    entries, taken_over = state_tables.map_entries(spark, old.checkpoint), f"{new.root}/taken-over"
    landing.land_slice(entries, taken_over, 0)
    before = landing.read_landed(spark, taken_over, entries.schema)
    _await(pipelines.latest_map_state_job(new.events(), before, new.checkpoint, AVAILABLE_NOW))
    return state_tables.latest_map_entries(spark, new.checkpoint)


@_replay("keyed_events")
def windowed_job_report(spark: SparkSession, folder: str, batches: int = 10) -> DataFrame:
    """What the windowed-mean job read, dropped as late, emitted and kept open in each of ten commits."""
    run = _Run(spark, "windowed-report")
    job = windowed.WindowedMeanJob(run.checkpoint, run.output, windowed.tumbling(WINDOW_MS), late_output=f"{run.root}/late")
    _in_commits(run, tables.keyed_events(spark, folder), "seq", batches, lambda events: job.start(events, AVAILABLE_NOW))
    return windowed.report(spark, job).select(
        (F.col("batch_id") + 1).cast("int").alias("batch"), "events", "late_events", "windows_emitted", "windows_open", "progress_ts"
    )
