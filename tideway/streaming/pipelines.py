"""Checkpointed stream jobs: running mean, keyed state, generator pass-through, ingest and upsert.

Every job writes through a checkpoint, so a restart on the same checkpoint
resumes after the last committed micro-batch: file and Kafka sources replay
from their committed offsets. Keyed processors restore their state from
Spark's state store; ``foreachBatch`` jobs (running mean, ingest, upsert)
read the state version of the previous batch kept beside the checkpoint and
write their outputs per batch with overwrite, so a re-run batch changes
nothing. ``trigger`` defaults to a micro-batch every 5 seconds; finite
replays pass ``{"availableNow": True}``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tideway.functions import records
from tideway.operators import intervals, logging_sink, ordering, running
from tideway.sources import topic
from tideway.sources.tables import TOPIC_MESSAGES
from tideway.streaming import keyed, keyed_functions, state_tables, versioned
from tideway.streaming.totals import RunningTotals

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
KEYS = ["key_name", "key_value"]


def _sink(df: DataFrame, checkpoint: str, output: str | None, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if output is None:
        writer = writer.format("noop")
    else:
        writer = writer.format("parquet").option("path", output)
    return writer.outputMode(mode).start()


class RunningMeanJob:
    """The running-mean job: one output row per event with its key's mean so far.

    Each micro-batch runs as distributed batch operators through
    ``foreachBatch``: the batch's rows are scanned per key in arrival order
    with hot keys split across order buckets
    (:func:`tideway.operators.ordering.running_totals`), starting from the
    per-key (sum, count) state of the previous batch; then the totals of the
    keys that the batch touched are written beside the checkpoint
    (:mod:`tideway.streaming.totals`). These and batch N's output rows are
    written with overwrite, so a batch re-run after a failure changes nothing.
    No row leaves the JVM except for logging.

    Input rows are logged at debug level, output rows at ``output_level``.
    ``seed`` (key columns, ``sum``, ``count``) gives keys starting totals on a
    new checkpoint. State never expires. Output folders are numbered from
    ``first_output``, which :meth:`rolled_back` sets.
    """

    def __init__(
        self,
        checkpoint: str,
        output: str,
        seed: DataFrame | None = None,
        order_cols: Sequence[str] = ("seq",),
        out_cols: Sequence[str] = ("seq", "timestamp"),
        input_line: Column | None = None,
        output_level: str = "error",
        first_output: int = 0,
    ):
        self.checkpoint = checkpoint
        self.output = output
        self.totals = RunningTotals(f"{checkpoint.rstrip('/')}/running_state")
        self.first_output = first_output
        self.seed = seed
        self.order_cols = list(order_cols)
        self.out_cols = list(out_cols)
        self.input_line = input_line
        self.output_level = output_level

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logged = self.input_line is not None and logging_sink.records_enabled("debug")
        # Several passes follow; without the log they need these columns only.
        needed = dict.fromkeys([*self.out_cols, *self.order_cols, *KEYS, "value"])
        events = (batch if logged else batch.select(*needed)).persist()
        try:
            if logged:
                logging_sink.log_rows(events, self.input_line, "debug")
            before = self.totals.before(spark, batch_id, self.seed).persist()
            means = running.running_mean(
                events, KEYS, self.order_cols, keep_cols=self.out_cols, seed=before
            )
            written = versioned.batch_path(self.output, self.first_output + batch_id)
            means.write.mode("overwrite").parquet(written)
            line = records.event_text("timestamp", "key_name", "key_value", "mean_value")
            logging_sink.log_rows(spark.read.parquet(written), line, self.output_level)
            self.totals.add(before, events, batch_id)
            before.unpersist()
        finally:
            events.unpersist()

    def start(self, events: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (
            events.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )

    def outputs(self, spark: SparkSession) -> DataFrame:
        """Every row the job has written."""
        return spark.read.parquet(self.output).drop(versioned.BATCH_ID)

    def state(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Per-key ``sum`` and ``count`` as of ``batch_id`` (default: the latest batch)."""
        return self.totals.as_of(spark, batch_id)

    def rolled_back(self, spark: SparkSession, batch_id: int, checkpoint: str) -> RunningMeanJob:
        """This job as it stood after ``batch_id``, to go on from there on a new ``checkpoint``.

        The output of later batches is withdrawn at once: their folders are
        overwritten with no rows, and the new job's batches then take their
        places one by one.
        """
        for later in range(batch_id + 1, self.totals.latest(spark) + 1):
            path = versioned.batch_path(self.output, self.first_output + later)
            spark.createDataFrame([], spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)
        return RunningMeanJob(
            checkpoint,
            self.output,
            self.state(spark, batch_id),
            self.order_cols,
            self.out_cols,
            self.input_line,
            self.output_level,
            self.first_output + batch_id + 1,
        )


def running_mean_stateful_job(
    events: DataFrame,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    seed: DataFrame | None = None,
    input_line: Column | None = None,
    output_level: str = "error",
) -> StreamingQuery:
    """The running-mean job on a keyed stateful processor in Spark's state store.

    The per-key (sum, count) lives in the RocksDB state store, readable with
    :func:`tideway.streaming.state_tables.running_state`. Each key's rows of a
    micro-batch are folded by one Python call, which suits small, frequent
    micro-batches; :class:`RunningMeanJob` is the throughput design.
    """
    logged_in = logging_sink.tap(events, input_line if input_line is not None else records.event_text(), "debug")
    means = keyed.running_mean_stream(logged_in, seed=seed)
    line = records.event_text("timestamp", "key_name", "key_value", "mean_value")
    return _sink(logging_sink.tap(means, line, output_level), checkpoint, output, trigger)


def list_state_job(events: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each key's values in list state (read it back with ``state_tables.list_entries``).

    A micro-batch appends its entries, numbered from the length that their key's
    list had before, and saves the new lengths. It neither reads nor writes
    earlier entries again, and a key with very many rows is spread over tasks.
    """
    root = state_tables.list_state_root(checkpoint)
    lengths = RunningTotals(f"{root}/lengths")

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*KEYS, "seq", "value").persist()
        before = lengths.before(batch.sparkSession, batch_id).persist()
        try:
            entries = ordering.running_totals(rows, KEYS, "seq", "value", count_col="position", initial=before)
            versioned.write_version(entries.select(*state_tables.LIST_SCHEMA.fieldNames()), root, state_tables.ENTRIES, batch_id)
            lengths.add(before, rows, batch_id)
        finally:
            before.unpersist()
            rows.unpersist()

    writer = events.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _save_map_state(entries: DataFrame, checkpoint: str, trigger: dict | None, latest: bool) -> StreamingQuery:
    """Add up a stream of map entries in tables beside the checkpoint, spread by key and value."""
    state = state_tables.map_state(checkpoint, latest)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Entries stay spread over all partitions, however few they are; the session is the stream's own.
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        state.merge(state.before(spark, batch_id), batch, batch_id)

    writer = entries.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def map_state_job(events: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count each key's values in map state (read it back with ``state_tables.map_entries``).

    The state has one row per map entry, so a key with very many rows or values
    is spread over all its partitions. A micro-batch writes the entries that it
    changes (:mod:`tideway.streaming.totals`).
    """
    return _save_map_state(events.select(*KEYS, "value", F.lit(1).cast("long").alias("count")), checkpoint, trigger, latest=False)


def latest_map_state_job(events: DataFrame, before: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Take over the map state of another job and go on with the seq of each value's latest row beside its count.

    ``before`` streams the old job's entries, as ``state_tables.map_entries``
    returns them. They have no latest seq until their value comes again.
    """
    old = before.select(*KEYS, "value", F.col("occurrences").alias("count"), F.lit(None).cast("long").alias("last_seq"))
    new = events.select(*KEYS, "value", F.lit(1).cast("long").alias("count"), F.col("seq").alias("last_seq"))
    return _save_map_state(old.unionByName(new), checkpoint, trigger, latest=True)


def keyed_process_job(
    events: DataFrame,
    fn: Callable[[tuple, Iterator[tuple], keyed_functions.KeyedState], Iterable[tuple] | None],
    output_schema: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    **state_schemas: str,
) -> StreamingQuery:
    """Run a user function per key with value, list and map state (:class:`tideway.streaming.keyed_functions.KeyedFunctionJob`)."""
    job = keyed_functions.KeyedFunctionJob(fn, output_schema, checkpoint, output, KEYS, **state_schemas)
    writer = events.writeStream.foreachBatch(job.process_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def passthrough_job(
    records_stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    line: Callable[[DataFrame], Column],
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """A job body between a source and a logging sink.

    Each input record is logged at debug level, ``transform`` maps the
    stream, and each output record is logged at error level and written.
    """
    tapped = logging_sink.tap(records_stream, line(records_stream), "debug")
    out = transform(tapped)
    return _sink(logging_sink.tap(out, line(out), "error"), checkpoint, output, trigger)


def tap_job(stream: DataFrame, line: Column, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Log every row of a stream at debug level and write the rows unchanged."""
    return _sink(logging_sink.tap(stream, line, "debug", enabled=True), checkpoint, output, trigger)


# Ingest of raw topic messages -------------------------------------------------------------

RECEIVED = "received"
RECEIVED_SCHEMA = T.StructType(
    [
        T.StructField("part_id", T.IntegerType()),
        T.StructField("cell", T.LongType()),
        T.StructField("first", T.LongType()),
        T.StructField("last", T.LongType()),
    ]
)


class IngestJob:
    """Decode the event topic into an events table and a quarantine table.

    Per micro-batch: keep the event topic, keep one copy per (partition,
    offset), and drop the copies of messages that earlier batches received.
    What was received is kept as ranges of offsets, so a batch never reads what
    earlier ones wrote, however late a copy or a missing message comes. Passing
    messages go to ``events``, failing ones, raw and with the reason, to
    ``quarantine``; both are written per batch with overwrite, and the ranges
    are versioned beside the checkpoint, so a re-run batch changes nothing.

    A range ends with its cell of offsets at the latest: a topic without gaps
    has one row for every :data:`tideway.operators.intervals.CELL` messages.
    """

    def __init__(self, checkpoint: str, events: str, quarantine: str, topic_name: str = topic.EVENT_TOPIC):
        self.checkpoint = checkpoint
        self.events = events
        self.quarantine = quarantine
        self.topic_name = topic_name
        self.root = f"{checkpoint.rstrip('/')}/ingest_state"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = versioned.read_version(spark, self.root, RECEIVED, batch_id - 1, RECEIVED_SCHEMA)
        fresh = intervals.unreceived(topic.on_topic(batch, self.topic_name), before, ["part_id"], "msg_offset")
        decoded = topic.with_decoded(fresh).persist()
        try:
            decoded.filter(F.col("decode_ok")).select(
                "part_id", "msg_offset", "broker_time", "timestamp", "key_name", "key_value", "value"
            ).write.mode("overwrite").parquet(versioned.batch_path(self.events, batch_id))
            decoded.filter(~F.col("decode_ok")).select(*TOPIC_MESSAGES.fieldNames(), "decode_error").write.mode(
                "overwrite"
            ).parquet(versioned.batch_path(self.quarantine, batch_id))
            after = intervals.with_received(before, decoded, ["part_id"], "msg_offset")
            versioned.write_version(after, self.root, RECEIVED, batch_id)
        finally:
            decoded.unpersist()

    def received(self, spark: SparkSession) -> DataFrame:
        """Unbroken ranges of offsets received so far: part_id, first_offset, last_offset, messages."""
        latest = versioned.latest_batch(spark, self.root, RECEIVED, RECEIVED_SCHEMA)
        ranges = versioned.read_version(spark, self.root, RECEIVED, latest, RECEIVED_SCHEMA)
        return intervals.merge_intervals(ranges.drop("cell"), ["part_id"], gap=1).select(
            "part_id",
            F.col("first").alias("first_offset"),
            F.col("last").alias("last_offset"),
            (F.col("last") - F.col("first") + 1).alias("messages"),
        )

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (
            messages.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )


INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("value", T.IntegerType()),
    ]
)


def ingested(spark: SparkSession, events: str) -> DataFrame:
    """All events an ingest job has written."""
    return versioned.read_batches(spark, events, INGESTED_SCHEMA).drop(versioned.BATCH_ID)


QUARANTINE_SCHEMA = T.StructType([*TOPIC_MESSAGES.fields, T.StructField("decode_error", T.StringType())])


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    """All messages an ingest job has quarantined, raw, with the reason."""
    return versioned.read_batches(spark, quarantine, QUARANTINE_SCHEMA).drop(versioned.BATCH_ID)


# Upsert of per-key running state ----------------------------------------------------------

class UpsertJob:
    """Maintain a per-key (sum, count) table by upserting each micro-batch of events.

    A batch writes the new totals of the keys that it touches, starting from
    the ``initial`` table; a replayed batch writes the same rows again and
    counts nothing twice.
    """

    def __init__(self, checkpoint: str, initial: DataFrame | None = None):
        self.checkpoint = checkpoint
        self.totals = RunningTotals(f"{checkpoint.rstrip('/')}/upsert_state")
        self.initial = initial

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.add(self.totals.before(batch.sparkSession, batch_id, self.initial), batch, batch_id)

    def start(self, events: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (
            events.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )

    def table(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """The state table as of ``batch_id`` (default: the latest batch), with its mean."""
        return self.totals.as_of(spark, batch_id).withColumn("mean_value", records.mean("sum", "count"))

    def changes(self, spark: SparkSession) -> DataFrame:
        """Per batch, the keys that it touched with their state after it, with its mean."""
        return self.totals.changes(spark).withColumn("mean_value", records.mean("sum", "count"))
