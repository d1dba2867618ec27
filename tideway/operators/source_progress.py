"""Event-time progress over several sources, set by the slowest one that is not silent.

A source's own progress is the highest timestamp it has delivered. It counts
while the source is active: from a row's arrival until the source's next row,
or until a row arrives more than an idle timeout later. Overall progress is
the highest value that the lowest own progress of the active sources has had.

Arrival order is cut into ranges. For each, a small table hands on how far every
source had come before it; inside a range every row lowers the progress over the
stretch of arrivals in which it counts. So neither a task nor the result depends
on how the rows are dealt.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideway import session
from tideway.operators.ordering import BUCKET, add_order_buckets

ROWS_PER_RANGE = 1_000_000
_FAR, _EARLIER = np.iinfo("i8").max, np.iinfo("i8").min


def lowest_over(n: int, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each place 0 to n - 1 the lowest ``value`` of the stretches [start, end) over it.

    A stretch is covered by two of the largest power of two that fits in it.
    From the longest length down, what covers a block also covers its halves.
    """
    some = end > start
    start, end, value = start[some], end[some], value[some]
    level = np.frexp((end - start).astype("f8"))[1] - 1
    lowest = np.full(n, _FAR)
    for k in range(int(level.max(initial=0)), -1, -1):
        here = level == k
        for first in (start[here], end[here] - (1 << k)):
            np.minimum.at(lowest, first, value[here])
        if k:
            half = 1 << (k - 1)
            upper = np.full(n, _FAR)
            upper[half:] = lowest[: n - half]
            lowest = np.minimum(lowest, upper)
    return lowest


def _range_progress(rows: pd.DataFrame, idle_ms: int) -> pd.DataFrame:
    """Highest lowest progress within one range of arrivals, up to and before each of its rows.

    Rows of order ``_EARLIER`` hand on a source's progress and latest arrival from earlier ranges.
    """
    rows = rows.sort_values("order", kind="stable", ignore_index=True)
    handed_on = int((rows["order"] == _EARLIER).sum())
    n = len(rows) - handed_on
    arrived = rows["arrived"].to_numpy()
    place = np.maximum(np.arange(len(rows)) - handed_on, 0)
    by_source = rows.groupby("source", sort=False)
    own = by_source["ts"].cummax().to_numpy()
    following = pd.Series(place).groupby(rows["source"], sort=False).shift(-1, fill_value=n).to_numpy()
    silent = np.searchsorted(arrived[handed_on:], arrived + idle_ms, side="right")
    highest = np.maximum.accumulate(lowest_over(n, place, np.minimum(following, silent), own))
    before = pd.array(np.r_[0, highest[:-1]][:n], dtype="Int64")
    before[:1] = pd.NA
    own_rows = rows[["order", "ts", BUCKET]].iloc[handed_on:]
    return own_rows.assign(_upto=highest, _before=before)


def combined_progress(
    events: DataFrame,
    *,
    idle_ms: int,
    order_col: str = "arrival_seq",
    arrived_col: str = "arrived_ms",
    ts_col: str = "timestamp",
    source_col: str = "source_id",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """``order_col`` and ``ts_col`` of every row with ``progress_ts``, the overall progress after the row before it.

    ``order_col`` is unique and ``arrived_col`` never falls along it. A source
    is silent for a row that arrives more than ``idle_ms`` after the source's
    latest one. The first row has a null progress.
    """
    spark = events.sparkSession
    rows = events.select(
        F.col(order_col).cast("long").alias("order"),
        F.col(arrived_col).alias("arrived"),
        F.col(ts_col).alias("ts"),
        F.col(source_col).alias("source"),
    )
    ranged, n = add_order_buckets(rows, "order", rows_per_range)
    # One row per source and range in which it delivered, then one per later range up to its next delivery.
    source = Window.partitionBy("source").orderBy(BUCKET)
    delivered = ranged.groupBy("source", BUCKET).agg(F.max("ts").alias("ts"), F.max("arrived").alias("arrived"))
    later = F.coalesce(F.lead(BUCKET).over(source), F.lit(n - 1))
    upto = delivered.select(
        "source", F.max("ts").over(source).alias("ts"), "arrived", F.col(BUCKET).alias("_from"), later.alias("_until")
    ).filter("_until > _from")
    handed_on = upto.select(
        F.lit(_EARLIER).alias("order"), "arrived", "ts", "source", F.explode(F.sequence(F.col("_from") + 1, "_until")).alias(BUCKET)
    )
    schema = f"order long, ts long, {BUCKET} int, _upto long, _before long"
    path = session.new_run_dir(spark, "source-progress")
    # Ranges without a row of their own cannot occur, as their bounds are taken from the rows.
    ranged.unionByName(handed_on).groupBy(BUCKET).applyInPandas(lambda part: _range_progress(part, idle_ms), schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: few enough to send to every task.
    carry = found.groupBy(BUCKET).agg(F.max("_upto").alias("_top")).select(BUCKET, F.max("_top").over(earlier).alias("_carried"))
    return found.join(F.broadcast(carry), BUCKET).select(
        F.col("order").alias(order_col), F.col("ts").alias(ts_col), F.greatest("_before", "_carried").alias("progress_ts")
    )


def flag_late_over_sources(events: DataFrame, window_ms: int, *, idle_ms: int) -> DataFrame:
    """arrival_seq, window_end, progress_ts and is_late of every row, by the progress of :func:`combined_progress`."""
    progress = combined_progress(events, idle_ms=idle_ms)
    end = (F.floor(F.col("timestamp") / window_ms) * window_ms + window_ms).cast("long")
    judged = progress.select("arrival_seq", end.alias("window_end"), "progress_ts")
    return judged.withColumn("is_late", F.coalesce(F.col("progress_ts") >= F.col("window_end"), F.lit(False)))
