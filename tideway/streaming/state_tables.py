"""A stream job's saved state as batch tables.

Keyed processors keep their state in Spark's state store; Spark's
``statestore`` data source reads it from a checkpoint as an ordinary,
distributed batch scan (one task per state partition), at the latest
committed micro-batch or at a chosen earlier one. ``state-metadata`` lists
the stateful operators and the batches still available. Reading never
changes the checkpoint.

The list and map state jobs keep their state as tables next to their
checkpoint, and windowed jobs their open windows (see :mod:`tideway.streaming.windowed`, which
has their readers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideway.streaming import keyed, versioned
from tideway.streaming.totals import PARTITION, RunningTotals

STATUS_TEXT = "State successfully read."
ENTRIES = "entries"
LIST_SCHEMA = T.StructType(
    [
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.IntegerType()),
    ]
)
MAP_SCHEMA = T.StructType(
    [
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("count", T.LongType()),
    ]
)
LATEST_MAP_SCHEMA = T.StructType([*MAP_SCHEMA.fields, T.StructField("last_seq", T.LongType())])


def state_metadata(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Stateful operators of a checkpoint with their first and last available batch."""
    return spark.read.format("state-metadata").load(checkpoint)


def read_state(
    spark: SparkSession, checkpoint: str, state_name: str | None = None, batch_id: int | None = None, operator_id: int = 0
) -> DataFrame:
    """Rows of a job's state, or of one named state variable, as of ``batch_id`` (default: the latest committed batch).

    Each has its ``partition_id``, ``key`` and ``value``, whether the job keeps
    its state in the state store or, as map state, in tables.
    """
    entries = map_state(checkpoint, latest=True)
    if state_name is None and entries.latest(spark) is not None:
        rows = entries.as_of(spark, batch_id, located=True)
        return rows.select(PARTITION, F.struct(*entries.keys).alias("key"), F.struct(*entries.folds).alias("value"))
    reader = spark.read.format("statestore").option("operatorId", operator_id)
    if state_name is not None:
        reader = reader.option("stateVarName", state_name)
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(checkpoint)


def running_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """Per-key ``sum`` and ``count`` of a running-mean job."""
    raw = read_state(spark, checkpoint, keyed.RUNNING_STATE, batch_id)
    return raw.select(
        F.col("key.key_name").alias("key_name"),
        F.col("key.key_value").alias("key_value"),
        F.col("value.sum").alias("sum"),
        F.col("value.count").alias("count"),
    )


def list_state_root(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/list_state"


def list_entries(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """Every entry of the per-key list state: key, ``position`` (from 1), ``seq`` and ``value``."""
    entries = versioned.read_all(spark, list_state_root(checkpoint), ENTRIES, LIST_SCHEMA)
    if batch_id is not None:
        entries = entries.filter(F.col(versioned.BATCH_ID) <= batch_id)
    return entries.drop(versioned.BATCH_ID)


def map_state(checkpoint: str, latest: bool) -> RunningTotals:
    """The saved map state of a job; with ``latest``, entries have their ``last_seq`` (null if the job keeps none)."""
    schema, folds = (LATEST_MAP_SCHEMA, {"count": F.sum, "last_seq": F.max}) if latest else (MAP_SCHEMA, {"count": F.sum})
    return RunningTotals(f"{checkpoint.rstrip('/')}/map_state", schema=schema, folds=folds)


def map_entries(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """Every entry of the per-key map state: key, ``value`` and ``occurrences``."""
    return map_state(checkpoint, latest=False).as_of(spark, batch_id).withColumnRenamed("count", "occurrences")


def latest_map_entries(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """Every entry of a map state that also holds the seq of its latest row: key, ``value``, ``occurrences`` and ``last_seq``."""
    return map_state(checkpoint, latest=True).as_of(spark, batch_id).withColumnRenamed("count", "occurrences")
