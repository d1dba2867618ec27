"""Per-key running totals, saved as what each micro-batch changed.

Batch N writes only the keys that it touched, with their new sum and count
(``changed``). Every ``merge_every`` batches the totals of all keys are written
too (``all``), so that the state at any batch is one such table and the few
changes after it. What a batch writes depends only on the state before it and
on its own rows; a batch that runs again after a failure overwrites its own
folders and counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideway.functions import records
from tideway.streaming import versioned

KEYS = list(records.KEY_COLUMNS)
SCHEMA = T.StructType(
    [
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("sum", T.LongType()),
        T.StructField("count", T.LongType()),
    ]
)
# How a key's totals of two sets of events combine.
FOLDS = {"sum": F.sum, "count": F.sum}
CHANGED, ALL = "changed", "all"
MERGE_EVERY = 20
PARTITION = "partition_id"


class RunningTotals:
    """Sum and count per key below ``root``, readable as of any micro-batch.

    Other totals have their own ``schema``: the columns named in ``folds``, with
    ``count`` among them, and before these the key.
    """

    def __init__(
        self,
        root: str,
        merge_every: int = MERGE_EVERY,
        schema: T.StructType = SCHEMA,
        folds: dict[str, Callable[[str], Column]] = FOLDS,
    ):
        self.root = root
        self.merge_every = merge_every
        self.schema = schema
        self.folds = folds
        self.keys = [name for name in schema.fieldNames() if name not in folds]

    def _newest(self, states: DataFrame) -> DataFrame:
        """One row per key: the one with the most events, as every change adds some."""
        others = [c for c in states.columns if c not in (*self.keys, "count")]
        newest = states.groupBy(*self.keys).agg(F.max("count").alias("count"), *[F.max_by(c, "count").alias(c) for c in others])
        return newest.select(*states.columns)

    def before(self, spark: SparkSession, batch_id: int, initial: DataFrame | None = None) -> DataFrame:
        """Totals that batch ``batch_id`` starts from; the first one starts from ``initial`` or nothing."""
        if batch_id == 0:
            first = spark.createDataFrame([], self.schema) if initial is None else initial.select(*self.schema.fieldNames())
            versioned.write_version(first, self.root, ALL, -1)
        return self.as_of(spark, batch_id - 1)

    def latest(self, spark: SparkSession) -> int | None:
        """The latest batch saved, or None."""
        return versioned.latest_batch(spark, self.root, CHANGED, self.schema)

    def as_of(self, spark: SparkSession, batch_id: int | None = None, located: bool = False) -> DataFrame:
        """Totals of all keys after ``batch_id`` (default: the latest); a missing part is an error.

        ``located`` adds the ``partition_id`` of the part that holds a key.
        """
        if batch_id is None:
            batch_id = self.latest(spark)
        merged = batch_id - (batch_id + 1) % self.merge_every
        parts = [versioned.version_path(self.root, CHANGED, b) for b in range(merged + 1, batch_id + 1)]
        states = spark.read.schema(self.schema).parquet(versioned.version_path(self.root, ALL, merged), *parts)
        if located:
            part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
            states = states.select(*self.schema.fieldNames(), part.alias(PARTITION))
        return self._newest(states) if parts else states

    def add(self, before: DataFrame, events: DataFrame, batch_id: int) -> None:
        """Save what ``events`` (key columns and ``value``) change in the totals ``before`` them."""
        ones = events.select(*KEYS, F.col("value").cast("long").alias("sum"), F.lit(1).cast("long").alias("count"))
        self.merge(before, ones, batch_id)

    def merge(self, before: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        """Save what ``fresh`` totals, any number of rows per key, change in the totals ``before`` them."""
        changed = (
            before.withColumn("touched", F.lit(False))
            .unionByName(fresh.withColumn("touched", F.lit(True)))
            .groupBy(*self.keys)
            .agg(*[fold(name).alias(name) for name, fold in self.folds.items()], F.max("touched").alias("touched"))
            .filter("touched")
            .drop("touched")
        )
        versioned.write_version(changed, self.root, CHANGED, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            written = versioned.read_version(fresh.sparkSession, self.root, CHANGED, batch_id, self.schema)
            versioned.write_version(self._newest(before.unionByName(written)), self.root, ALL, batch_id)

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every key that a batch touched, with its totals after that batch and the ``batch_id``."""
        return versioned.read_all(spark, self.root, CHANGED, self.schema)
