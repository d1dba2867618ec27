"""The corpus operators applied to the tables of a folder, one job each.

Every job takes ``(spark, folder)``, reads whole tables and whole texts, and
returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm import (
    exact_dedup,
    language,
    line_dedup,
    minhash,
    mixing,
    packing,
    quality_model,
    quality_rules,
    secrets,
    simhash,
    toxicity,
)
from tideway.llm.common import held_out, lower_ascii, read, saved

TOKENIZER = "byte_bpe_50k.json"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    kept_out = held_out(F.col("doc_id"), 5, 0)
    return toxicity.scored(docs, toxicity.fit(docs, labels.filter(~kept_out))).select(
        "doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    measures = saved(quality_rules.text_measures(docs), "text-measures")
    kept_out = held_out(F.col("doc_id"), 5, 0)
    labelled = measures.join(labels.select("doc_id", "quality"), "doc_id").filter(~kept_out)
    features = quality_model.default_features()
    model = quality_model.fit(labelled, features, "quality")
    return quality_model.scored(measures, features, model).select(
        "doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def rule_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the voting rules keep it."""
    return quality_rules.filter_by_rules(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, radius=3)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the smallest id of each stays."""
    return minhash.near_duplicates(read(spark, folder, "documents"), shingle=3, least_percent=85)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secret-like strings in all documents, with false positives marked; one row each."""
    docs = read(spark, folder, "documents")
    return secrets.scan(docs, path=docs["source"])


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document already has."""
    return line_dedup.drop_repeated_lines(read(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    kept_out = held_out(F.col("doc_id"), 4, 2)
    network = language.fit(docs.filter(~kept_out))
    return language.identify(docs, network).select("doc_id", kept_out.alias("held_out"), "lang_pred", "score")


def by_turns(*weights: float):
    """``weights`` dealt out to the sources in turn, in code-point order."""
    turn = F.col("rank") % len(weights)
    chosen = F.lit(weights[-1])
    for k, weight in enumerate(weights[:-1]):
        chosen = F.when(turn == k, weight).otherwise(chosen)
    return chosen


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that is half as large again as the corpus."""
    mix = mixing.mix_sources(read(spark, folder, "documents"), by_turns(5, 2, 1), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts that are equal but for the case of A-Z; the latest document stays."""
    docs = read(spark, folder, "documents")
    return exact_dedup.duplicate_groups(docs, text=lower_ascii(docs["text"]), keep="largest")


def tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1024; one row per piece."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_path(), capacity=1024, end_id=2)
