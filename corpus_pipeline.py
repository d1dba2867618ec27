"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``. All but the last return
the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm import jobs, language, line_dedup, mixing, packing, simhash
from tideway.llm.common import read, saved, word_count


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the network knows; those without any letter go.

    All stay if no document names its language, as there is no network then.
    """
    network = language.fit(docs)
    if network is None:
        return docs
    rows = docs.select(F.struct("*").alias("row"), "text")
    return language.identify(rows, network).filter(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go.

    The cut texts are written first: a filter on them would have them cut again for every row that it looks at.
    """
    cut = saved(line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")), "cut-documents")
    return cut.filter(F.col("text").rlike(r"[^\s]"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Ids may be null or repeated, so rows are told apart by a number that is
    written first. Null ids come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = saved(docs.select(F.struct("*").alias("row"), key.alias("key")), "numbered-documents")
    groups = simhash.near_duplicates(rows.select("key", "row.text"), shingle=3, radius=3, doc_id="key")
    first = groups.filter("doc_id.number = component_id.number").select("doc_id.number")
    return rows.join(first, F.col("key.number") == F.col("number"), "left_semi").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    The mix takes rows of equal id, source and size equally often.
    """
    mix = mixing.mix_sources(docs, jobs.by_turns(5, 2, 1), share=1.5, most=2.0).filter("copies > 0")
    copies = mix.select("doc_id", "source", "size", "copies").distinct()
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("origin"), word_count(F.col("text")).alias("words")
    )
    same = F.col("id").eqNullSafe(F.col("doc_id")) & F.col("origin").eqNullSafe(F.col("source")) & (F.col("words") == F.col("size"))
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 1024."""
    return packing.pack(docs, jobs.tokenizer_path(), capacity=1024, end_id=2)


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("mix", mixed_sources),
    ("pack", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
