"""Exact duplicate texts, found by merging sorted runs of digests in a tree.

Documents are dealt into runs by a hash of their id. Each run is the sorted
list of its distinct text digests with the id to keep and the number of
documents. In round k the runs whose numbers agree but for their k-th digit
to base ``fan_in`` exchange their entries and become one sorted run: equal
digests turn into one entry with the best id and the summed count. The
winners then travel back down the same tree to the documents.

A text that a third of all documents share has one entry a run, so no task
ever sees more than one run's documents or ``fan_in`` entries of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideway.llm.common import saved


def duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: Column | None = None,
    keep: str = "smallest",
    rows_per_run: int = 1_000_000,
    least_runs: int = 16,
    fan_in: int = 4,
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``text`` is the text to compare, ``docs.text`` as it is by default. Two
    entries merge only if SHA-256 and length in bytes agree. ``keep`` says
    whether the ``smallest`` or ``largest`` id of a group stays.

    There are at least ``least_runs`` runs, and more where one would hold over
    ``rows_per_run`` documents.

    Null texts count as empty. Null ids lose to any other id; a group without
    one keeps one row with a null ``keep_id``. Of rows equal in id and text
    one is kept. An empty table gives no rows. Other columns are not read.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    body = F.coalesce(docs["text"] if text is None else text, F.lit(""))
    entries = saved(
        docs.select(
            docs[doc_id].alias("doc_id"),
            F.unhex(F.sha2(body, 256)).alias("digest"),
            F.octet_length(body).alias("bytes"),
        ),
        "digests",
    )
    runs = max(least_runs, math.ceil(entries.count() / rows_per_run))
    entries = entries.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))

    same = ["run", "digest", "bytes"]
    levels = [
        saved(
            entries.repartition("run")
            .groupBy(*same)
            .agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .sortWithinPartitions(*same),
            "digest-runs",
        )
    ]
    while runs > 1:
        runs = math.ceil(runs / fan_in)
        levels.append(
            saved(
                levels[-1]
                .withColumn("run", F.floor(F.col("run") / fan_in))
                .groupBy(*same)
                .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
                .sortWithinPartitions(*same),
                "digest-runs",
            )
        )

    winners = levels.pop().filter("group_size > 1")
    while levels:
        below = levels.pop().select(*same, F.floor(F.col("run") / fan_in).alias("above"))
        winners = below.join(winners.withColumnRenamed("run", "above"), ["above", "digest", "bytes"]).drop("above")

    copy = F.row_number().over(Window.partitionBy(*same, "doc_id").orderBy("doc_id"))
    return (
        entries.withColumn("copy", copy)
        .join(winners, same, "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            "copy",
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )
