"""Session settings and shared working folders.

Jobs that checkpoint or cut lineage write below the shared folder that the
cluster names in ``spark.checkpoint.dir``. It is read from the session; the
library never picks a machine-local folder on its own.
"""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job of the library relies on: UTC for any timestamp rendering,
# adaptive execution for runtime re-planning and skew handling, and the RocksDB
# state store, which keyed stateful processors require.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library relies on to a live session."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without the setting, a local session, where everything runs in one process,
    gets a new temporary folder. On a cluster that raises: a job that must
    survive lost executors needs a folder that every node can reach, and only
    the deployment knows it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="tideway-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all nodes"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Rows per state partition that a stream replay aims for.
ROWS_PER_STATE_PARTITION = 2_000_000


def state_partitions(spark: SparkSession, rows: int) -> int:
    """Shuffle (and state) partitions for a stream over about ``rows`` rows per micro-batch.

    They grow with the rows and are never fewer than the cluster's default
    parallelism.
    """
    return max(1, spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_STATE_PARTITION))


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore it.

    A stateful stream fixes its state partition count from this setting when
    its checkpoint is created; later restarts keep that count.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions", None)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield n
    finally:
        if before is None:
            spark.conf.unset("spark.sql.shuffle.partitions")
        else:
            spark.conf.set("spark.sql.shuffle.partitions", before)
