"""Per-micro-batch versions of small state tables kept beside a checkpoint.

``foreachBatch`` jobs that need exact rules Spark's built-in operators do not
offer keep their state as one table version per micro-batch:
``<root>/<name>/batch_id=<N>``. Version N is computed only from version N-1
and batch N's rows, and is written with overwrite, so a batch that Spark
re-runs after a failure (same id, same input) rewrites the same version and
nothing counts twice. Spark's checkpoint supplies the batch ids and source
offsets; micro-batch ids of a stateless query advance by one per batch.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ID = "batch_id"


def batch_path(folder: str, batch_id: int) -> str:
    """Folder of micro-batch ``batch_id`` below ``folder``."""
    return f"{folder.rstrip('/')}/{BATCH_ID}={batch_id}"


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of every micro-batch folder below ``folder``, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    try:
        return spark.read.schema(full).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], full)


def version_path(root: str, name: str, batch_id: int) -> str:
    return batch_path(f"{root.rstrip('/')}/{name}", batch_id)


def write_version(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write (or rewrite) version ``batch_id`` of table ``name``."""
    df.write.mode("overwrite").parquet(version_path(root, name, batch_id))


def read_version(
    spark: SparkSession, root: str, name: str, batch_id: int | None, schema: T.StructType
) -> DataFrame:
    """Version ``batch_id`` of table ``name``; an empty frame before the first batch.

    Every batch writes its version, so one that is missing was lost. Reading it
    fails: a job that went on from empty state would give wrong results.
    """
    if batch_id is None or batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, name, batch_id))


def read_all(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All versions of table ``name`` with their ``batch_id``; empty when none was written."""
    return read_batches(spark, f"{root.rstrip('/')}/{name}", schema)


def latest_batch(spark: SparkSession, root: str, name: str, schema: T.StructType) -> int | None:
    """Highest version of table ``name``, or None; taken from the folder names, without reading rows."""
    files = read_all(spark, root, name, schema).inputFiles()
    return max((int(found[1]) for f in files if (found := re.search(rf"/{BATCH_ID}=(-?\d+)/", f))), default=None)
