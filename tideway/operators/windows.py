"""Event-time tumbling windows on tables: assignment and per-key windowed means.

A window is ``[start, end)`` in epoch milliseconds. UTC windows start at the
timestamp rounded down to a multiple of the length. Zoned windows start the
same way (the zone never moves the start) and end one calendar unit later in
the row's own zone, so a one-day window lasts 23, 24 or 25 hours.

Windowed aggregates group by key and window; Spark aggregates partially before
the shuffle, so a hot key costs one partial row per window and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.functions import records, time

KEYS = list(records.KEY_COLUMNS)
# Largest number of distinct (window start, zone) pairs whose ends are broadcast.
MAX_ZONED_PAIRS = 1_000_000


def assign_tumbling(
    df: DataFrame, size_ms: int, ts_col: str = "timestamp", guard: bool = True
) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for ``size_ms`` UTC tumbling windows.

    With ``guard`` the job fails on a row without a timestamp (null or the
    Long.MinValue marker) instead of dropping it.
    """
    ts = time.require_timestamp(ts_col) if guard else F.col(ts_col)
    out = df.withColumn("window_start", time.window_start(ts, size_ms)).withColumn(
        "window_end", F.col("window_start") + F.lit(size_ms).cast("long")
    )
    if guard:
        out = out.filter(time.timestamp_guard(ts_col))
    return out


def assign_zoned(
    df: DataFrame,
    length: int = 1,
    unit: str = "day",
    ts_col: str = "timestamp",
    zone_col: str = "zone",
    guard: bool = True,
) -> DataFrame:
    """Add ``window_start`` (UTC-aligned) and ``window_end`` (one ``length`` ``unit`` later in the row's zone)."""
    size_ms = time.duration_ms(length, unit)
    ts = time.require_timestamp(ts_col) if guard else F.col(ts_col)
    started = df.withColumn("window_start", time.window_start(ts, size_ms))
    if guard:
        started = started.filter(time.timestamp_guard(ts_col))
    if not time.is_day_unit(unit):
        return started.withColumn("window_end", time.zoned_window_end("window_start", zone_col, length, unit))
    # The end depends only on (start, zone): compute it once per distinct pair and look it up.
    pairs = started.select("window_start", zone_col).distinct()
    if pairs.count() > MAX_ZONED_PAIRS:
        return started.withColumn("window_end", time.zoned_window_end("window_start", zone_col, length, unit))
    ends = pairs.withColumn("window_end", time.zoned_window_end("window_start", zone_col, length, unit))
    # At most MAX_ZONED_PAIRS rows (checked above): broadcast, so the rows are not shuffled.
    return started.join(F.broadcast(ends), ["window_start", zone_col], "left").select(*started.columns, "window_end")


def window_totals(
    df: DataFrame,
    key_cols: Sequence[str] = KEYS,
    value_col: str = "value",
    ts_col: str = "timestamp",
) -> DataFrame:
    """Sum (64-bit), count and highest timestamp per key and window (``window_start``, ``window_end``)."""
    return df.groupBy(*key_cols, "window_start", "window_end").agg(
        F.sum(F.col(value_col).cast("long")).alias("sum"),
        F.count(F.lit(1)).alias("count"),
        F.max(ts_col).alias("max_ts"),
    )


def tumbling_mean(
    events: DataFrame, size_ms: int = 20_000, key_cols: Sequence[str] = KEYS
) -> DataFrame:
    """Mean value per key and UTC tumbling window over all rows, stamped with the exclusive end."""
    totals = window_totals(assign_tumbling(events, size_ms), key_cols)
    return totals.select(*key_cols, "window_end", records.mean("sum", "count").alias("mean_value"))


def zoned_mean(
    events: DataFrame, length: int = 1, unit: str = "day", key_cols: Sequence[str] = KEYS
) -> DataFrame:
    """Mean value per key and zoned window over all rows.

    Rows group by key, start and end, not by zone: rows of one key whose zones
    give the same bounds share a window.
    """
    totals = window_totals(assign_zoned(events, length, unit), key_cols)
    return totals.select(
        *key_cols, "window_start", "window_end", records.mean("sum", "count").alias("mean_value")
    )
