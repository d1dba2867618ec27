"""Scans over a global arrival order that never funnel the data into one task.

Several rules of the jobs depend on arrival order across all keys: a row is
late when any earlier row carried a timestamp at or past its window's end, and
a running mean folds a key's rows in arrival order. A window function ordered
over the whole table would move every row into a single partition, and one
partitioned only by key would put a hot key (a third of the rows, say) into one
task. Both scans here work in two levels instead:

1. The order column is cut into contiguous ranges ("buckets") holding about
   equal numbers of rows. Bounds come from quantiles of a sample whose size is
   set by the bucket count, not by the data, and rows are assigned with a
   binary search on the JVM (``Bucketizer``).
2. Inside a bucket (or a key's share of one) a window function does the exact
   scan; across buckets a small table of per-bucket totals supplies what came
   before. That table has one row per bucket (or per bucket and key with very
   many rows), so it is either broadcast under a checked bound or joined on its
   own keys.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_order_bucket"

# Rows per bucket that one task sorts comfortably in executor memory.
DEFAULT_ROWS_PER_BUCKET = 4_000_000
# Upper bound on buckets; it caps the driver-side bounds and the broadcast tables.
MAX_BUCKETS = 65_536
# Sampled rows per bucket when choosing bounds.
SAMPLES_PER_BUCKET = 64
# A key with this many sampled rows has about an eighth of a bucket's rows or more.
HEAVY_SAMPLES = SAMPLES_PER_BUCKET // 8
# In place of a bucket: all rows of a key that is not split.
WHOLE_KEY = -1
_SAMPLE_SEED = 7


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _bucket_number(df: DataFrame, total: int, rows_per_bucket: int, min_buckets: int | None, max_buckets: int) -> int:
    if min_buckets is None:
        min_buckets = df.sparkSession.sparkContext.defaultParallelism
    wanted = max(min_buckets, math.ceil(total / max(1, rows_per_bucket)))
    return max(1, min(wanted, max_buckets, total))


def _sample(df: DataFrame, total: int, buckets: int) -> DataFrame:
    return df.sample(False, min(1.0, SAMPLES_PER_BUCKET * buckets / max(1, total)), _SAMPLE_SEED)


def add_order_buckets(
    df: DataFrame,
    order_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_buckets: int | None = None,
    max_buckets: int = MAX_BUCKETS,
    total: int | None = None,
    sample: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Add ``BUCKET``: contiguous ranges of ``order_col`` with about equal row counts.

    The bucket is a non-decreasing function of ``order_col``, so bucket order
    agrees with arrival order and rows with equal order values share a bucket.
    ``total`` is the number of rows and ``sample`` a sample of them, if the caller has these.
    Returns the frame and the number of buckets (at most ``max_buckets``).
    """
    if total is None:
        total = df.select(order_col).count()
    n = _bucket_number(df, total, rows_per_bucket, min_buckets, max_buckets)
    if n <= 1:
        return df.withColumn(BUCKET, F.lit(0)), 1
    probs = [i / n for i in range(1, n)]
    if sample is None:
        sample = _sample(df.select(order_col), total, n)
    bounds = sample.select(F.col(order_col).cast("double").alias("_o")).approxQuantile("_o", probs, 1.0 / (4 * n))
    splits = sorted({b for b in bounds if b is not None and not math.isnan(b)})
    if not splits:
        return df.withColumn(BUCKET, F.lit(0)), 1
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_order_d", outputCol="_order_b", handleInvalid="keep"
    )
    out = (
        bucketizer.transform(df.withColumn("_order_d", F.col(order_col).cast("double")))
        .withColumn(BUCKET, F.col("_order_b").cast("int"))
        .drop("_order_d", "_order_b")
    )
    return out, len(splits) + 1


def progress_before(
    df: DataFrame,
    order_cols: str | Sequence[str],
    ts_col: str,
    out_col: str = "progress_ts",
    initial: int | Column | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out_col``: the largest ``ts_col`` over all rows earlier in arrival order.

    Arrival order is ``order_cols`` (the first column is used for bucketing and
    must be numeric or a timestamp; later ones break ties). ``initial`` is the
    progress carried in from rows before this frame (a previous micro-batch);
    the first row overall gets null when there is none.
    """
    order = _as_list(order_cols)
    bucketed, n = add_order_buckets(df, order[0], rows_per_bucket)
    within = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = bucketed.withColumn("_within_max", F.max(ts_col).over(within))
    earlier_buckets = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        bucketed.groupBy(BUCKET)
        .agg(F.max(ts_col).alias("_bucket_max"))
        .select(BUCKET, F.max("_bucket_max").over(earlier_buckets).alias("_carry_max"))
    )
    # The carry table has one row per bucket and n <= MAX_BUCKETS, so it is safe to broadcast.
    assert n <= MAX_BUCKETS
    parts = [F.col("_within_max"), F.col("_carry_max")]
    if initial is not None:
        parts.append(initial if isinstance(initial, Column) else F.lit(initial).cast("long"))
    return (
        rows.join(F.broadcast(carry), BUCKET, "left")
        .withColumn(out_col, F.greatest(*parts))
        .drop("_within_max", "_carry_max", BUCKET)
    )


def running_totals(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: str | Sequence[str],
    value_col: str,
    sum_col: str = "running_sum",
    count_col: str = "running_count",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add inclusive running 64-bit sum and count of ``value_col`` per key in arrival order.

    The rows of a key are scanned with a window in one task. Only a key with a
    large share of the rows is split across order buckets, so that no task
    holds more than about ``rows_per_bucket`` of its rows; the totals of its
    earlier parts come from a small (key, bucket) table. ``initial`` (key
    columns, ``sum``, ``count``) gives keys starting totals. Both are joined on
    the columns the window shuffled by, so the rows are not shuffled again.
    Rows without a key are left out. So are rows without an order value, but
    these count as their key's first ones.
    """
    keys = list(key_cols)
    order = _as_list(order_cols)
    total = df.select(order[0]).count()
    buckets = _bucket_number(df, total, rows_per_bucket, None, MAX_BUCKETS)
    sample = _sample(df.select(*dict.fromkeys([order[0], *keys])), total, buckets).persist()
    bucketed, n = add_order_buckets(df, order[0], rows_per_bucket, total=total, sample=sample)
    # Collected, so that every use below splits the same keys; their number follows that of the buckets.
    found = sample.groupBy(*keys).count().filter(F.col("count") >= HEAVY_SAMPLES).select(*keys).collect()
    sample.unpersist()
    heavy = F.broadcast(df.sparkSession.createDataFrame(found, df.select(*keys).schema))
    part_keys = [*keys, BUCKET]
    value = F.col(value_col).cast("long")
    inside = Window.partitionBy(*part_keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    bucketed = bucketed.dropna(subset=keys)
    rows = (
        bucketed.join(heavy.withColumn("_heavy", F.lit(True)), keys, "left")
        .withColumn(BUCKET, F.when(F.col("_heavy"), F.col(BUCKET)).otherwise(WHOLE_KEY))
        .drop("_heavy")
        .withColumn("_part_sum", F.sum(value).over(inside))
        .withColumn("_part_count", F.count(F.lit(1)).over(inside))
    )
    if n > 1:
        rows = rows.filter(F.col(order[0]).isNotNull())
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        bucketed.join(heavy, keys)
        .groupBy(*part_keys)
        .agg(F.sum(value).alias("_ps"), F.count(F.lit(1)).alias("_pc"))
        .select(
            *part_keys,
            F.coalesce(F.sum("_ps").over(earlier), F.lit(0)).alias("_carry_sum"),
            F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_carry_count"),
        )
    )
    if initial is not None:
        seeds = initial.select(
            *keys, F.col("sum").cast("long").alias("_seed_sum"), F.col("count").cast("long").alias("_seed_count")
        )
        carry = (
            carry.join(F.broadcast(seeds.join(heavy, keys)), keys, "left")
            .withColumn("_carry_sum", F.col("_carry_sum") + F.coalesce(F.col("_seed_sum"), F.lit(0)))
            .withColumn("_carry_count", F.col("_carry_count") + F.coalesce(F.col("_seed_count"), F.lit(0)))
            .select(*part_keys, "_carry_sum", "_carry_count")
            .union(seeds.select(*keys, F.lit(WHOLE_KEY), "_seed_sum", "_seed_count"))
        )
    return (
        rows.join(carry, part_keys, "left")
        .withColumn(sum_col, F.col("_part_sum") + F.coalesce(F.col("_carry_sum"), F.lit(0)))
        .withColumn(count_col, F.col("_part_count") + F.coalesce(F.col("_carry_count"), F.lit(0)))
        .drop("_part_sum", "_part_count", "_carry_sum", "_carry_count", BUCKET)
    )


def rank_in_order(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: str | Sequence[str],
    out_col: str = "position",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add the 1-based position of each row within its key in arrival order (hot keys split)."""
    return running_totals(
        df.withColumn("_one", F.lit(1)),
        key_cols,
        order_cols,
        "_one",
        sum_col="_pos_sum",
        count_col=out_col,
        rows_per_bucket=rows_per_bucket,
    ).drop("_one", "_pos_sum")


def values_at_ranks(df: DataFrame, col: str, ranks: Sequence[int], total: int | None = None) -> list:
    """The exact values of ``col`` at the given ``ranks`` (1 is the smallest value).

    Rows are counted per order bucket (one small row per bucket reaches the
    driver), then only the buckets that hold one of the ranks are read and sorted.
    ``total`` is the number of rows, if the caller has counted them.
    """
    bucketed, _ = add_order_buckets(df, col, total=total)
    sizes = bucketed.groupBy(BUCKET).agg(F.count(F.lit(1)), F.min(col), F.max(col)).collect()
    places, spans, seen = {}, {}, 0
    for bucket, rows, low, high in sorted(sizes, key=lambda r: r[0]):
        places |= {rank: (bucket, rank - seen) for rank in ranks if seen < rank <= seen + rows}
        spans[bucket] = F.col(col).between(low, high)
        seen += rows
    missing = set(ranks) - set(places)
    if missing:
        raise ValueError(f"ranks {sorted(missing)} are outside the {seen} rows of the frame")
    wanted = [F.struct(F.lit(b).alias("bucket"), F.lit(r).alias("rank")) for b, r in set(places.values())]
    buckets = {b for b, _ in places.values()}
    # Unlike the bucket, the values' range lets the scan skip parts of files.
    near = functools.reduce(operator.or_, [spans[b] for b in buckets], F.col(col).isNull())
    found = (
        bucketed.filter(near & F.col(BUCKET).isin(buckets))
        .select(col, BUCKET)
        .withColumn("_rank", F.row_number().over(Window.partitionBy(BUCKET).orderBy(col)))
        .filter(F.struct(F.col(BUCKET).alias("bucket"), F.col("_rank").alias("rank")).isin(*wanted))
        .collect()
    )
    values = {(r[BUCKET], r["_rank"]): r[col] for r in found}
    return [values[places[rank]] for rank in ranks]


def lower_median(df: DataFrame, col: str):
    """The lower median of ``col``: ``col <= it`` selects the first half (rounded up) of the rows."""
    total = df.select(col).count()
    if total == 0:
        raise ValueError("the frame is empty")
    return values_at_ranks(df, col, [(total + 1) // 2], total)[0]
