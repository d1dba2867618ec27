"""Every stage of the corpus pipeline on null, blank and repeated ids and texts."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.corpus import ODD, sentences, table
from tideway.llm import jobs, mixing
from tideway.llm.common import saved

WITH_WORDS = [(i, t) for i, t in ODD if (t or "").strip()]


def pairs(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_language_stage(spark):
    assert pairs(corpus_pipeline.known_language(spark, table(spark, ODD), "")) == Counter(WITH_WORDS)
    unnamed = table(spark, ODD, langs={i: None for i, _ in ODD})
    assert pairs(corpus_pipeline.known_language(spark, unnamed, "")) == Counter(ODD)


def test_lines_stage(spark):
    assert pairs(corpus_pipeline.unrepeated_lines(spark, table(spark, ODD), "")) == Counter(WITH_WORDS)


def test_near_duplicates_stage_keeps_one_row_of_each_group(spark):
    docs = table(spark, [*ODD, (6, "another text under a used id"), (None, "one more without id")])
    got = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(r["doc_id"] for r in got.collect()) == {1: 1, 4: 1, 5: 1, 6: 2, 7: 1, None: 2}


def test_mix_stage_repeats_each_row_as_often_as_the_mix_says(spark):
    docs = table(spark, [*ODD, (6, "another text under a used id")])
    want = Counter()
    for r in mixing.mix_sources(docs, jobs.by_turns(5, 2, 1), share=1.5, most=2.0).collect():
        want[r["doc_id"], r["size"]] += r["copies"]
    got = corpus_pipeline.mixed_sources(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r["doc_id"], len((r["text"] or "").encode().split())) for r in got.collect()) == +want
    assert want[None, 2] and want[6, 2] >= 2


def test_pack_stage(spark):
    rows = corpus_pipeline.packed(spark, table(spark, ODD), "").filter("piece = 0").collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in ODD)


def all_stages(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, ""), "stage")
    return docs


def test_all_stages_on_long_texts_that_share_passages(spark):
    shared = sentences(1, 900)
    texts = [(i, f"{sentences(10 + i, 1500)}\n{shared if i % 2 else shared.upper()}") for i in range(12)]
    texts += [(20, texts[0][1]), (21, texts[1][1] + " end"), (22, None), (23, "123")]
    rows = all_stages(spark, table(spark, texts, {i: "ab"[i % 2] for i, _ in texts})).collect()
    found = {r["doc_id"] for r in rows}
    assert len(found & set(range(12))) > 8 and not found & {20, 22, 23}
    # Half of the texts lost their shared passage.
    assert sum(r["length"] for r in rows if r["doc_id"] == 0) > 1.3 * sum(r["length"] for r in rows if r["doc_id"] == 2)


def test_all_stages_on_an_empty_table(spark):
    assert all_stages(spark, table(spark, [])).collect() == []


def test_language_stage_keeps_columns_named_like_its_own(spark):
    docs = table(spark, ODD).withColumns({"given": F.lit(1), "score": F.lit("kept"), "lang_pred": F.lit(None).cast("string")})
    got = corpus_pipeline.known_language(spark, docs, "")
    assert got.columns == docs.columns
    assert {(r["given"], r["score"], r["lang_pred"]) for r in got.collect()} == {(1, "kept", None)}
