"""Correcting published window means with the rows that came too late for them.

The windowed job emits a window once and ignores the rows that arrive later.
:func:`publish` puts the emitted means into a table by day. :func:`correct`
adds the late rows: it replaces the means that they change, adds the windows
that only late rows fall into, and rewrites no day that has none. It starts
from what the job wrote, not from the published means, so that running it
again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideway.functions import records
from tideway.streaming import versioned, windowed

WINDOW = [*windowed.KEYS, "window_end"]
PUBLISHED = [*WINDOW, "mean_value"]
DAY_MS = 86_400_000
TOTALS_SCHEMA = T.StructType([*windowed.OPEN_SCHEMA.fields, T.StructField("is_late", T.BooleanType())])


def _with_day(means: DataFrame) -> DataFrame:
    return means.select(*PUBLISHED, F.floor(F.col("window_end") / DAY_MS).cast("int").alias("day"))


def by_day(means: DataFrame) -> DataFrame:
    """Rows dealt out by their day, so that a task writes few files and a busy day has many tasks.

    Adaptive execution splits the busy days by the sizes that it finds after the
    shuffle; ranges of days would need the rows to be computed twice.
    """
    return means.hint("rebalance", F.col("day"))


def publish(spark: SparkSession, emitted: str, table: str) -> None:
    """Write the means of all windows that a job has emitted to ``table``."""
    by_day(_with_day(windowed.emitted(spark, emitted))).write.partitionBy("day").parquet(table)


def published(spark: SparkSession, table: str) -> DataFrame:
    """Mean per key and window, as published."""
    return spark.read.parquet(table).select(*PUBLISHED)


def late_windows(spark: SparkSession, emitted: str, late: str) -> DataFrame:
    """Every key and window with a late row: its mean without and with such rows, and their number."""
    missed = (
        versioned.read_batches(spark, late, TOTALS_SCHEMA)
        .filter("is_late")
        .groupBy(*WINDOW)
        .agg(F.sum("sum").alias("late_sum"), F.sum("count").alias("late_count"))
    )
    in_time = windowed.emitted(spark, emitted).select(*WINDOW, "sum", F.col("count").alias("in_time"), "mean_value")
    number = F.coalesce("in_time", F.lit(0)) + F.col("late_count")
    return missed.join(in_time, WINDOW, "left").select(
        *WINDOW,
        F.col("mean_value").alias("published_mean"),
        records.mean(F.coalesce("sum", F.lit(0)) + F.col("late_sum"), number).alias("corrected_mean"),
        "late_count",
        number.alias("count"),
    )


def correct(spark: SparkSession, table: str, corrections: DataFrame, scratch: str) -> None:
    """Put the corrected means into ``table``; ``scratch`` is a new folder for the days that change."""
    means = _with_day(corrections.withColumn("mean_value", F.col("corrected_mean")))
    # One row per day, however many windows there are.
    changed = F.broadcast(means.select("day").distinct())
    before = spark.read.parquet(table).join(changed, "day", "left_semi")
    kept = before.join(means, WINDOW, "left_anti")
    by_day(kept.unionByName(means)).write.partitionBy("day").parquet(scratch)
    days = spark.read.parquet(scratch)
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)
