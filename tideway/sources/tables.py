"""Readers for the Parquet tables the jobs consume, with explicit schemas.

A reader never infers a schema: the declared types are part of the contract
between the producer and the jobs, and a drifted file then fails loudly
instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KEYED_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("zone", T.StringType()),
        T.StructField("source_part", T.IntegerType()),
    ]
)

TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

GENERATED_EVENTS = T.StructType(
    [
        T.StructField("gen_seq", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.IntegerType()),
    ]
)

WINDOW_PARTIALS = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("sum", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("max_ts", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

STATE_EXPORT = T.StructType(
    [
        T.StructField("snapshot_batch", T.LongType()),
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("sum", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("taken_at", T.TimestampType()),
    ]
)

SOURCE_EVENTS = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("arrived_ms", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("value", T.IntegerType()),
    ]
)

SCHEMAS = {
    "keyed_events": KEYED_EVENTS,
    "topic_messages": TOPIC_MESSAGES,
    "generated_events": GENERATED_EVENTS,
    "window_partials": WINDOW_PARTIALS,
    "state_export": STATE_EXPORT,
    "source_events": SOURCE_EVENTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def keyed_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "keyed_events")


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def generated_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "generated_events")


def window_partials(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "window_partials")


def state_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "state_export")


def source_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_events")
