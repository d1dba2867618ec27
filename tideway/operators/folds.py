"""Running folds of any associative combine per key, in arrival order and in two levels.

A running sum can be split by adding up what came before each part. Other folds,
like the longest rise so far, need more than a number from the parts before. Here
every part of a key is summed up in an accumulator of the caller's; a key's few
accumulators are combined in order, and each part gets what all earlier ones
add up to. No task holds all rows of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.operators.ordering import BUCKET, DEFAULT_ROWS_PER_BUCKET, add_order_buckets


def with_earlier_parts(
    parted: DataFrame, keys: Sequence[str], summary: Column, combine: Callable[[Column, Column], Column], out_col: str = "earlier"
) -> DataFrame:
    """``parted`` (rows with a ``BUCKET``) with the combined ``summary`` of all earlier parts of the row's key.

    ``summary`` is an aggregate over a part; ``combine`` joins an accumulator
    with the next part's into one of the same type. The first part of a key has null.
    """
    parts = parted.groupBy(*keys, BUCKET).agg(summary.alias("_part"))
    listed = parts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(BUCKET, "_part"))).alias("_parts"))
    kind = parts.schema["_part"].dataType.simpleString()
    upto = lambda done: F.get(done, F.size(done) - 1)
    step = lambda done, part: F.concat(
        done, F.array(F.when(F.size(done) == 0, part["_part"]).otherwise(combine(upto(done), part["_part"])).cast(kind))
    )
    empty = F.array().cast(f"array<{kind}>")
    carried = listed.select(*keys, "_parts", F.aggregate("_parts", empty, step).alias("_done")).select(
        *keys, F.posexplode("_parts").alias("_k", "_p"), "_done"
    )
    earlier = carried.select(*keys, F.col(f"_p.{BUCKET}").alias(BUCKET), F.get("_done", F.col("_k") - 1).alias(out_col))
    return parted.join(earlier, [*keys, BUCKET])


def longest_rise(
    events: DataFrame,
    keys: Sequence[str] = ("key_name", "key_value"),
    order_col: str = "seq",
    value_col: str = "value",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_buckets: int | None = None,
) -> DataFrame:
    """``events`` with ``current_rise`` and ``longest_rise``: the rise that ends with a row, and the longest so far.

    A rise is a run of a key's rows in which each value is larger than the one
    before. A part is summed up by its first and last value, its length, the
    rises at its two ends and the longest in it.
    """
    bucketed, _ = add_order_buckets(events, order_col, rows_per_bucket, min_buckets)
    part = Window.partitionBy(*keys, BUCKET).orderBy(order_col)
    upto = part.rowsBetween(Window.unboundedPreceding, 0)
    place = F.row_number().over(part)
    falls = F.coalesce(F.col(value_col) <= F.lag(value_col).over(part), F.lit(False))
    # Rows since the last fall in the part; before the first one the rise may go on from an earlier part.
    counted = bucketed.withColumns({"_place": place, "_falls": falls}).withColumn(
        "_since", F.max(F.when(F.col("_falls"), F.col("_place"))).over(upto)
    )
    local = counted.withColumn("_rise", (F.col("_place") - F.coalesce("_since", F.lit(1)) + 1).cast("long"))
    opening = F.max(F.when(F.col("_since").isNull(), F.col("_place"))).cast("long")
    summary = F.struct(
        F.min_by(value_col, order_col).alias("first"),
        F.max_by(value_col, order_col).alias("last"),
        F.count(F.lit(1)).alias("length"),
        opening.alias("opening"),
        F.max_by("_rise", order_col).alias("closing"),
        F.max("_rise").alias("longest"),
    )

    def combine(a: Column, b: Column) -> Column:
        joined = F.when(b["first"] > a["last"], a["closing"]).otherwise(0)
        whole = b["opening"] == b["length"]
        return F.struct(
            a["first"].alias("first"), b["last"].alias("last"), (a["length"] + b["length"]).alias("length"),
            a["opening"].alias("opening"),
            F.when(whole, joined + b["length"]).otherwise(b["closing"]).alias("closing"),
            F.greatest(a["longest"], b["longest"], joined + b["opening"]).alias("longest"),
        )

    rows = with_earlier_parts(local, keys, summary, combine)
    first = F.first(value_col).over(upto)
    goes_on = F.when(F.col("_since").isNull() & (first > F.col("earlier.last")), F.col("earlier.closing")).otherwise(F.lit(0))
    return (
        rows.withColumn("current_rise", F.col("_rise") + F.coalesce(goes_on, F.lit(0)))
        .withColumn("longest_rise", F.greatest(F.max("current_rise").over(upto), "earlier.longest"))
        .select(*events.columns, "current_rise", "longest_rise")
    )


def trailing_mean(
    events: DataFrame, span_ms: int, keys: Sequence[str] = ("key_name", "key_value"), ts_col: str = "timestamp", value_col: str = "value"
) -> DataFrame:
    """``events`` with ``count`` and ``mean_value`` of their key's rows in the ``span_ms`` that end with each.

    Time is cut into cells of ``span_ms``. A row is needed in its own cell and in the next
    one only, so it goes to those two, and a hot key is spread over its cells.
    """
    own = F.floor(F.col(ts_col) / span_ms)
    both = events.withColumn("_own", own).withColumn("_cell", F.explode(F.array("_own", F.col("_own") + 1)))
    span = Window.partitionBy(*keys, "_cell").orderBy(ts_col).rangeBetween(1 - span_ms, 0)
    summed = both.withColumns({"count": F.count(F.lit(1)).over(span), "_sum": F.sum(F.col(value_col).cast("long")).over(span)})
    return (
        summed.filter(F.col("_cell") == F.col("_own"))
        .withColumn("mean_value", F.col("_sum").cast("double") / F.col("count"))
        .drop("_own", "_cell", "_sum")
    )
