"""A table of sessions per key, kept up to date as batches of events arrive in any order.

A batch writes only the sessions that it changed: new and grown ones, and marks
for those that went into another session. The table is the newest entry of every
session. All sessions are written together every few batches, so a read needs one
such table and the few changes after it. Each batch depends only on the entries of earlier ones and is written with
overwrite, so a batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tideway.functions import records
from tideway.operators.intervals import merge_intervals, sessions_of
from tideway.streaming import versioned

KEYS = list(records.KEY_COLUMNS)
CHANGED, ALL = "changed", "all"
MERGE_EVERY = 20
SESSIONS = T.StructType(
    [
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("first", T.LongType()),
        T.StructField("last", T.LongType()),
        T.StructField("sum", T.LongType()),
        T.StructField("count", T.LongType()),
    ]
)


class SessionJob:
    """Keeps the sessions of a stream of keyed events; two events at most ``gap_ms`` apart share one."""

    def __init__(self, checkpoint: str, gap_ms: int, merge_every: int = MERGE_EVERY):
        self.checkpoint = checkpoint
        self.root = f"{checkpoint.rstrip('/')}/sessions"
        self.gap_ms = gap_ms
        self.merge_every = merge_every

    def sessions(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """All sessions after ``batch_id`` (default: the latest): keys, first, last, sum and count."""
        if batch_id is None:
            batch_id = versioned.latest_batch(spark, self.root, CHANGED, SESSIONS)
        if batch_id is None or batch_id < 0:
            return spark.createDataFrame([], SESSIONS)
        merged = batch_id - (batch_id + 1) % self.merge_every
        entries = versioned.read_version(spark, self.root, ALL, merged, SESSIONS).withColumn("batch", F.lit(merged))
        for later in range(merged + 1, batch_id + 1):
            changed = versioned.read_version(spark, self.root, CHANGED, later, SESSIONS)
            entries = entries.unionByName(changed.withColumn("batch", F.lit(later)))
        newest = F.max_by(F.struct("last", "sum", "count"), "batch").alias("s")
        return entries.groupBy(*KEYS, "first").agg(newest).select(*KEYS, "first", "s.*").filter("count > 0")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.sessions(spark, batch_id - 1)
        fresh = sessions_of(batch, KEYS, self.gap_ms).persist()
        try:
            touched = before.join(fresh.select(*KEYS).distinct(), KEYS, "left_semi")
            after = merge_intervals(touched.unionByName(fresh), KEYS, self.gap_ms, ["sum", "count"])
            # What grew or is new, and with a count of 0 what another session took in.
            gone = touched.join(after, [*KEYS, "first"], "left_anti").withColumns({"sum": F.lit(0).cast("long"), "count": F.lit(0).cast("long")})
            changed = after.join(touched, [*KEYS, "first", "last", "sum", "count"], "left_anti")
            versioned.write_version(changed.unionByName(gone), self.root, CHANGED, batch_id)
        finally:
            fresh.unpersist()
        if (batch_id + 1) % self.merge_every == 0:
            written = versioned.read_version(spark, self.root, CHANGED, batch_id, SESSIONS)
            kept = before.join(written, [*KEYS, "first"], "left_anti")
            versioned.write_version(kept.unionByName(written.filter("count > 0")), self.root, ALL, batch_id)

    def start(self, events: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        writer = events.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
