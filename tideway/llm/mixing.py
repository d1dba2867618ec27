"""Mixing of sources to target weights, by hashed thresholds instead of a sort.

A source's target says how many words the mix takes from it. Whole copies of
the source cover as much of the target as they can. The rest comes from the
documents whose hash lies below a threshold. To find it, words are summed by
source and hash bucket, the bucket where the budget runs out is split into
finer buckets, and so on until it holds one document. That document does not
fit; what it leaves of the budget is filled in further rounds from smaller
documents behind the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideway.llm.common import saved, word_count

BUCKET_BITS = 10
HASH_BITS = 60
EVERY_HASH = 1 << HASH_BITS


def ranked(table: DataFrame, column: str) -> DataFrame:
    """``table`` with ``rank``: its place from 0 in the order of ``column``, null last.

    Ranges are numbered apart and shifted by the sizes of those before them.
    """
    key = [F.col(column).isNull(), F.col(column)]
    ranges = saved(table.repartitionByRange(*key).withColumn("range", F.spark_partition_id()), "source-ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*key)) - 1
    return (
        ranges.withColumn("place", place)
        .join(sizes.select("range", before.alias("before")), "range")
        .withColumn("rank", F.col("before") + F.col("place"))
        .drop("range", "place", "before")
    )


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: their words in the mix.

    ``share`` times all words are dealt out by weight. No target exceeds
    ``most`` times its source; what is over goes to the others by weight.
    """
    cap = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        now = sources.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if now[0] == capped or not now[2]:
            break
        capped = now[0]
        level = (total * share - (now[1] or 0.0)) / now[2]
    if not now[2]:  # every source is at its most
        level = math.inf
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(cap, F.lit(level) * F.col("weight"))).otherwise(0.0))


def _boundary(rows: DataFrame) -> DataFrame:
    """For each source of ``rows`` (source, hash, size, budget): ``upto``, below which all hashes fit.

    A source that fits as a whole has no row in the result. ``spent`` has the
    words below the threshold.
    """
    low, bits, spent = F.lit(0), HASH_BITS, F.lit(0)
    while True:
        bits -= BUCKET_BITS
        width = 1 << bits
        bucket = F.shiftright(F.col("hash") - low, bits)
        order = Window.partitionBy("source").orderBy("bucket")
        edge = saved(
            rows.groupBy("source", bucket.alias("bucket"))
            .agg(
                F.sum("size").alias("words"), F.count("*").alias("n"), F.first("budget").alias("budget"),
                F.first(low).alias("low"), F.first(spent).alias("before"),
            )
            .withColumn("sum", F.col("before") + F.sum("words").over(order))
            .filter("sum > budget")
            .groupBy("source")
            .agg(F.min_by(F.struct("bucket", "low", "n", (F.col("sum") - F.col("words")).alias("spent")), "bucket").alias("e"))
            .select("source", (F.col("e.low") + F.col("e.bucket") * width).alias("upto"), F.col("e.spent").alias("spent"), "e.n"),
            "mix-thresholds",
        )
        crowded = edge.agg(F.max("n")).first()[0] or 0
        if crowded <= 1 or bits == 0:
            return edge.drop("n")
        names = edge.select(F.col("source").alias("s"), F.col("upto").alias("low"), F.col("spent").alias("spent"))
        rows = (
            rows.select("source", "hash", "size", "budget")
            .join(names, F.col("source").eqNullSafe(F.col("s")))
            .filter((F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("low") + width))
        )
        low, spent = F.col("low"), F.col("spent")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    most: float = 2.0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    rounds: int = 3,
    seed: int = 0,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken.

    ``weight`` is an expression over ``source`` and its ``rank`` in code-point
    order. ``copies`` says how often the mix holds the document and ``taken``
    is ``copies * size``. A document appears at most ``ceil(most)`` times. The
    choice depends on ids, sizes and ``seed`` alone, so reruns agree.

    Null texts have size 0. A null source is a source of its own, last in
    order. Rows with the same id are chosen together. A source without words
    has target 0. An empty table gives no rows. Other columns are not read.
    """
    sized = saved(
        docs.select(
            docs[doc_id].alias("doc_id"),
            docs[source].alias("source"),
            word_count(docs[text]).alias("size"),
            F.shiftrightunsigned(F.xxhash64(docs[doc_id], F.lit(seed)), 64 - HASH_BITS).alias("hash"),
        ),
        "mix-sizes",
    )
    sources = ranked(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source")
    plan = saved(
        targets(sources.withColumn("weight", weight.cast("double")), share, most)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .select(F.col("source").alias("s"), "source_size", "target", "whole", "budget", F.lit(-1).cast("long").alias("after"),
                F.array().cast("array<struct<after:bigint,upto:bigint,budget:double>>").alias("picks")),
        "mix-plan",
    )
    here = F.col("source").eqNullSafe(F.col("s"))
    for _ in range(rounds):
        open_rows = sized.join(plan, here).filter(
            (F.col("size") > 0) & (F.col("size") <= F.col("budget")) & (F.col("hash") > F.col("after"))
        )
        edge = _boundary(open_rows.select("source", "hash", "size", "budget"))
        upto = F.coalesce("upto", F.lit(EVERY_HASH))
        pick = F.struct("after", upto.alias("upto"), "budget")
        plan = saved(
            plan.join(edge, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "s", "source_size", "target", "whole",
                F.when(F.col("upto").isNull(), 0.0).otherwise(F.col("budget") - F.col("spent")).alias("budget"),
                upto.alias("after"),
                F.concat("picks", F.array(pick)).alias("picks"),
            ),
            "mix-plan",
        )
    picked = F.exists(
        "picks",
        lambda p: (F.col("size") > 0) & (F.col("hash") > p["after"]) & (F.col("hash") < p["upto"]) & (F.col("size") <= p["budget"]),
    )
    copies = (F.col("whole") + picked.cast("int")).cast("int")
    return sized.join(plan, here).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
