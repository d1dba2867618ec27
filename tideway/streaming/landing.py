"""Replaying a table as a stream in arrival order.

A file stream delivers files in the order they appear. To replay a table in
arrival order, its rows are landed as consecutive slices of the order column,
each slice written by its own Spark job after the previous one has finished,
so every micro-batch holds rows that all arrived after those of earlier
batches. Within a micro-batch the jobs restore order themselves.

A run with ``availableNow`` consumes every slice landed so far and stops; a
later run on the same checkpoint continues with the slices landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideway.operators.ordering import add_order_buckets


def land_slice(df: DataFrame, folder: str, index: int) -> str:
    """Write one slice of rows below ``folder``; returns its path."""
    path = f"{folder.rstrip('/')}/slice-{index:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def land_between(df: DataFrame, folder: str, order_col: str, cuts: list, first_index: int = 0) -> list[str]:
    """Land ``df`` as slices split at the ``cuts`` values of ``order_col`` (``<= cut`` goes first)."""
    paths = []
    lower = None
    bounds = [*cuts, None]
    for i, upper in enumerate(bounds):
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (F.col(order_col) > F.lit(lower))
        if upper is not None:
            cond = cond & (F.col(order_col) <= F.lit(upper))
        paths.append(land_slice(df.filter(cond), folder, first_index + i))
        lower = upper
    return paths


def land_in_order(df: DataFrame, folder: str, order_col: str, slices: int) -> list[str]:
    """Land ``df`` as ``slices`` consecutive slices of about equal size along ``order_col``."""
    if slices <= 1:
        return [land_slice(df, folder, 0)]
    bucketed, n = add_order_buckets(df, order_col, min_buckets=slices, max_buckets=slices)
    return [
        land_slice(bucketed.filter(F.col("_order_bucket") == i).drop("_order_bucket"), folder, i)
        for i in range(n)
    ]


def read_landed(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed slices below ``folder`` as a file stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table (one file or a folder of files) read as a file stream, without copying it.

    A file stream needs a folder; a single-file table is read through its
    parent folder with a file-name filter.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    target = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + target.rsplit("/", 1)[-1]):
        parent, name = target.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.option("recursiveFileLookup", "true").parquet(target)
