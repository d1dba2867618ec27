"""Intervals that join when they touch or lie close together, with totals that add up.

Sessions of activity and received offsets are both kept this way. An interval is
a ``first`` and a ``last`` value; two whose distance is at most a gap join
into one, and their totals are added. They can be merged in any order, from
any number of parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Length of the stretches of time into which a key's events are cut first, so that a hot key is spread over tasks.
STRETCH_MS = 3_600_000
# Offsets a cell; the offsets received in one cell are merged by themselves.
CELL = 100_000


def merge_intervals(parts: DataFrame, keys: Sequence[str], gap: int, totals: Sequence[str] = ()) -> DataFrame:
    """``parts`` with intervals of equal ``keys`` joined where at most ``gap`` lies between them."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("first") - F.max("last").over(earlier) > gap, F.lit(True))
    numbered = parts.withColumn("_apart", apart.cast("int")).withColumn(
        "_joined", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy(*keys, "_joined")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(t).alias(t) for t in totals))
        .drop("_joined")
    )


def sessions_of(events: DataFrame, keys: Sequence[str], gap_ms: int, ts_col: str = "timestamp", value_col: str = "value") -> DataFrame:
    """Sessions of ``events``: keys, first, last, sum and count.

    Events are joined within stretches of time, then the few sessions of each stretch with one another.
    """
    totals = ["sum", "count"]
    single = events.groupBy(*keys, F.col(ts_col).alias("first")).agg(
        F.sum(F.col(value_col).cast("long")).alias("sum"), F.count(F.lit(1)).alias("count")
    )
    cut = single.withColumns({"last": F.col("first"), "_stretch": F.floor(F.col("first") / STRETCH_MS)})
    return merge_intervals(merge_intervals(cut, [*keys, "_stretch"], gap_ms, totals).drop("_stretch"), keys, gap_ms, totals)


def cell(offset_col: str, size: int = CELL):
    """The cell of an offset."""
    return F.floor(F.col(offset_col) / size)


def unreceived(messages: DataFrame, ranges: DataFrame, group_cols: Sequence[str], offset_col: str) -> DataFrame:
    """One copy of every message whose offset lies in none of ``ranges`` (groups, cell, first, last).

    Ranges and messages of a cell are read in the order of their offsets, so
    copies within ``messages`` fall away in the same pass.
    """
    offset = F.col(offset_col)
    known = ranges.select(*group_cols, "cell", F.struct("first", "last").alias("_range"))
    rows = messages.select(F.struct("*").alias("_row"), *group_cols, cell(offset_col).alias("cell"), F.struct(offset.alias("first"), offset.alias("last")).alias("_range"))
    before = Window.partitionBy(*group_cols, "cell").orderBy("_range.first", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("_range.last").over(before)
    both = rows.unionByName(known, allowMissingColumns=True).withColumn("_reached", reached)
    return both.filter(F.col("_row").isNotNull() & (F.col("_reached").isNull() | (F.col("_reached") < F.col("_range.first")))).select("_row.*")


def with_received(ranges: DataFrame, messages: DataFrame, group_cols: Sequence[str], offset_col: str) -> DataFrame:
    """``ranges`` (groups, cell, first, last) joined with the offsets of ``messages``; no range leaves its cell."""
    offset = F.col(offset_col)
    new = messages.select(*group_cols, cell(offset_col).alias("cell"), offset.alias("first"), offset.alias("last"))
    return merge_intervals(ranges.unionByName(new), [*group_cols, "cell"], gap=1)


def offset_gaps(received: DataFrame, group_cols: Sequence[str], offset_col: str, time_col: str, cell_size: int = 1_000_000) -> DataFrame:
    """Offsets missing between received ones: groups, first_missing, last_missing, missing, before_time, after_time.

    Copies count once. Neighbours are found within cells of ``cell_size``
    offsets; a small table of each cell's first offset joins the cells, so a
    partition's messages never meet in one task.
    """
    group = [*group_cols, "_cell"]
    here = F.struct(F.col(offset_col).alias("offset"), "time")
    rows = received.groupBy(*group_cols, offset_col).agg(F.min(time_col).alias("time")).withColumn("_cell", cell(offset_col, cell_size))
    following = Window.partitionBy(*group_cols).orderBy("_cell")
    starts = rows.groupBy(*group).agg(F.min(here).alias("_start")).withColumn("_later", F.lead("_start").over(following)).drop("_start")
    after = F.coalesce(F.lead(here).over(Window.partitionBy(*group).orderBy(offset_col)), "_later")
    first, last = F.col(offset_col) + 1, F.col("after.offset") - 1
    return (
        rows.join(starts, group)
        .withColumn("after", after)
        .filter(last >= first)
        .select(
            *group_cols, first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing"),
            F.col("time").alias("before_time"), F.col("after.time").alias("after_time"),
        )
    )
