"""Quality filtering by rules that vote, weighed by how reliable they prove to be.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0). Expectation-maximisation over the votes of all documents finds,
without labels, how often each rule casts each vote on good and on bad texts.
A document is kept if its votes make good likelier than bad.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.llm.common import GAP, saved, words

WINDOW = 8
VOTES = (-1, 0, 1)


def text_measures(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over each whole text: one row per document, all long.

    n_words and word_chars (code points in words); n_symbols (characters of
    ``#*$%&|<>``); n_lines (with a word) and n_dup_lines (equal to an earlier
    one); n_repeat_words (words inside 8-word windows that the text has more
    than once); n_letters, n_capitals, n_distinct_words and n_marks (characters other
    than letters, digits, white space and common punctuation). A null text counts
    as empty and has 0 everywhere.
    """
    body = F.coalesce(docs[text], F.lit(""))
    left = lambda pattern: F.char_length(F.regexp_replace("body", pattern, "")).cast("long")
    # A hash of each pair of values ``step`` apart; from words to windows of 2, 4 and 8.
    joined = lambda c, step: F.zip_with(c, F.slice(c, step + 1, F.size(c)), lambda a, b: F.xxhash64(a, b))
    staged = (
        docs.select(docs[doc_id].alias("doc_id"), body.alias("body"), words(docs[text]).alias("w"))
        .select(
            "doc_id",
            F.size("w").cast("long").alias("n_words"),
            F.size(F.array_distinct("w")).cast("long").alias("n_distinct_words"),
            (F.char_length("body") - left(r"[^\x20\x09-\x0D]+")).alias("word_chars"),
            left(r"[^#*$%&|<>]+").alias("n_symbols"),
            left(r"[^\p{L}]+").alias("n_letters"),
            left(r"[^\p{Lu}]+").alias("n_capitals"),
            left(r"[\p{L}\p{M}\p{N}\s.,;:?'’\"()@/+-]+").alias("n_marks"),
            F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
            F.transform("w", lambda w: F.xxhash64(w)).alias("h"),
        )
        .withColumn("h", joined("h", 1))
        .withColumn("h", joined("h", 2))
        .withColumn("h", joined("h", 4))
        .withColumn("windows", F.slice("h", 1, F.greatest(F.lit(0), F.size("h") - WINDOW + 1)))
        # Only a text that has a window twice needs its windows sorted.
        .withColumn(
            "sorted",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform("windows", lambda h, at: F.struct(h.alias("h"), at.alias("at")))),
            ).otherwise(F.array().cast("array<struct<h:bigint,at:int>>")),
        )
    )
    twin = lambda x, k: (
        F.coalesce(F.get("sorted", k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("sorted", k + 1)["h"] == x["h"], F.lit(False))
    )
    staged = staged.withColumn("again", F.sort_array(F.transform(F.filter("sorted", twin), lambda x: x["at"])))
    # Each repeated window adds the words that the one before it did not cover.
    fresh = F.transform("again", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(at - F.get("again", k - 1), F.lit(WINDOW))))
    return staged.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(fresh, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
        "n_letters", "n_capitals", "n_distinct_words", "n_marks",
    )


def default_rules() -> dict[str, Column]:
    """Votes over the columns of ``text_measures``."""
    part = lambda a, b: F.try_divide(F.col(a), F.col(b))
    vote = lambda bad, good: F.when(bad, -1).when(good, 1).otherwise(0)
    length = part("word_chars", "n_words")
    return {
        "word_length": vote((length < 2) | (length > 12), length.between(3, 10)),
        "symbols": vote(part("n_symbols", "n_words") > 0.1, part("n_symbols", "n_words") < 0.02),
        "capitals": vote(part("n_capitals", "n_letters") > 0.4, part("n_capitals", "n_letters") < 0.3),
        "repeats": vote(part("n_repeat_words", "n_words") > 0.2, part("n_repeat_words", "n_words") < 0.05),
        "lines": vote(part("n_dup_lines", "n_lines") > 0.3, part("n_dup_lines", "n_lines") < 0.05),
        "variety": vote(part("n_distinct_words", "n_words") < 0.1, part("n_distinct_words", "n_words") > 0.3),
        "marks": vote(part("n_marks", "word_chars") > 0.1, part("n_marks", "word_chars") < 0.05),
        "letters": vote(part("n_letters", "word_chars") < 0.7, part("n_letters", "word_chars") > 0.85),
    }


def vote_model(patterns: dict[tuple[int, ...], int], steps: int = 100) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Share of good texts, and per rule and vote its probability on (bad, good) texts.

    ``patterns`` counts the documents with each combination of votes, of which
    there are at most 3 to the power of the number of rules. The start assumes
    that rules seldom call a good text bad, and that a bad text has one fault
    or two, so that most rules find nothing wrong with it either.
    """
    rules = len(next(iter(patterns), ()))
    good, odds = 0.8, [{-1: (0.2, 0.01), 0: (0.1, 0.09), 1: (0.7, 0.9)} for _ in range(rules)]
    for _ in range(steps):
        sums = [{v: [1.0, 1.0] for v in VOTES} for _ in range(rules)]
        share = [1.0, 1.0]
        for votes, n in patterns.items():
            p = posterior(votes, good, odds)
            for k, weight in enumerate((n * (1 - p), n * p)):
                share[k] += weight
                for rule, v in enumerate(votes):
                    sums[rule][v][k] += weight
        good = share[1] / sum(share)
        odds = [{v: (s[v][0] / (share[0] + 2), s[v][1] / (share[1] + 2)) for v in VOTES} for s in sums]
    return good, odds


def posterior(votes: tuple[int, ...], good: float, odds: list[dict[int, tuple[float, float]]]) -> float:
    """Probability that a text with these votes is good."""
    x = math.log(good / (1 - good)) + sum(math.log(o[v][1] / o[v][0]) for o, v in zip(odds, votes))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def judged(measures: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """``measures`` with ``quality`` (probability of being good) and ``votes`` (by rule).

    An empty table gives no rows. A measure that is null makes its rule abstain.
    """
    rules = rules or default_rules()
    votes = F.struct(*(F.coalesce(v, F.lit(0)).cast("int").alias(name) for name, v in rules.items()))
    voted = measures.withColumn("votes", votes)
    patterns = {tuple(r["votes"]): r["count"] for r in voted.groupBy("votes").count().collect()}
    good, odds = vote_model(patterns)
    evidence = F.lit(math.log(good / (1 - good)))
    for name, o in zip(rules, odds):
        v = F.col("votes").getField(name)
        weight = {k: math.log(o[k][1] / o[k][0]) for k in VOTES}
        evidence = evidence + F.when(v == -1, weight[-1]).when(v == 1, weight[1]).otherwise(weight[0])
    return voted.withColumn("quality", 1 / (1 + F.exp(-evidence)))


def filter_by_rules(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``quality`` and ``kept``.

    A text fails outright with fewer than 20 words, or with more than 30 % of
    its words in repeated windows. Otherwise it is kept if ``quality`` is at
    least ``least``. Null and empty texts fail; repeated rows are judged alike;
    other columns are not read.
    """
    measures = saved(text_measures(docs, doc_id=doc_id, text=text), "text-measures")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        judged(measures)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
    )
