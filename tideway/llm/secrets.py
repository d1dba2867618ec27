"""Scan for leaked secrets, with a random forest that removes false positives.

Candidates are long runs of key characters, and shorter values of any kind that
are assigned to a secret's name. The forest judges each by its
length, its changes between kinds of characters, how much of it common words
cover, the path of its document and the words beside it. It learns from
labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.llm.common import saved, words

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
# Fixed beginnings of keys that large services issue.
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}|^xox[abprs]-|^[sr]k_live_|^AIza[A-Za-z0-9_-]{35}$"
# A candidate has a digit, changes from small to capital letters twice, or is issued by a service.
KEY_LIKE = rf"[0-9]|[a-z][A-Z].*[a-z][A-Z]|{ISSUED}"
COMMON_WORDS = (
    "example", "sample", "test", "dummy", "placeholder", "change", "your", "user", "name", "index", "image",
    "http", "https", "www", "html", "page", "file", "path", "data", "value", "default", "config", "public",
    "version", "build", "release", "license", "the", "and", "for", "with", "this", "that",
)
SECRET_WORDS = r"pass|pwd|secret|token|credential|auth|api.?key|private|access.?key"
HASH_WORDS = r"commit|sha|md5|digest|checksum|hash|uuid|guid|build|card|phone|order|isbn"
# A value of six characters or more that is assigned to a secret's name, at the end of up to three words.
ASSIGNED = rf"""(?i)(?:{SECRET_WORDS})[^\s=:]*\s*[=:]+\s*["'`]?([^\s"'`]{{6,}})"""
TEST_PATHS = r"test|example|sample|fixture|mock|doc"


def candidates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", path: Column | None = None) -> DataFrame:
    """One row per candidate: doc_id, at (its word's place from 0), value, beside, path.

    ``beside`` holds the two words before, what precedes the value in its own
    word, and the word after, in small letters. Null texts have no candidates.
    """
    near = lambda i: F.struct(
        i.cast("int").alias("at"),
        F.get("w", i).alias("word"),
        F.array_join(F.array(F.get("w", i - 2), F.get("w", i - 1)), " ").alias("before"),
        F.coalesce(F.get("w", i + 1), F.lit("")).alias("after"),
    )
    # Up to the word itself; an assigned value ends with it.
    upto = lambda i: F.array_join(F.array(F.get("w", i - 2), F.get("w", i - 1), F.get("w", i)), " ")
    found = lambda i: F.get("w", i).rlike(CANDIDATE) | upto(i).rlike(rf"{ASSIGNED}\S?$")
    spots = F.filter(F.sequence(F.lit(0), F.size("w") - 1), found)
    line = F.concat("s.before", F.lit(" "), "s.word")
    assigned = F.regexp_extract(line, rf"{ASSIGNED}\S?$", 1)
    runs = F.filter(F.regexp_extract_all("s.word", F.lit(CANDIDATE), F.lit(0)), lambda run: run.rlike(KEY_LIKE))
    return (
        docs.filter(docs[text].rlike(CANDIDATE) | docs[text].rlike(ASSIGNED))
        .select(docs[doc_id].alias("doc_id"), (F.lit("") if path is None else path).alias("path"), words(docs[text]).alias("w"))
        .select("doc_id", "path", "w", spots.alias("spots"))
        .select("doc_id", "path", F.explode(F.transform("spots", near)).alias("s"))
        .select("doc_id", "path", "s.*", assigned.alias("assigned"), runs.alias("runs"))
        # A run inside an assigned value is part of it.
        .withColumn("runs", F.filter("runs", lambda run: ~F.col("assigned").contains(run)))
        .withColumn("runs", F.when(F.col("assigned") != "", F.array_append("runs", F.col("assigned"))).otherwise(F.col("runs")))
        .select("doc_id", "path", "at", "word", "before", "after", F.explode("runs").alias("value"))
        .select(
            "doc_id", "at", "value", "path",
            F.lower(F.concat_ws(" ", "before", F.expr("substring_index(word, value, 1)"), "after")).alias("beside"),
        )
    )


def features() -> dict[str, Column]:
    """What the forest sees of a candidate."""
    value, length = F.col("value"), F.char_length("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    flag = lambda column, pattern: F.coalesce(F.lower(column).rlike(pattern), F.lit(False)).cast("double")
    uncovered = F.char_length(F.regexp_replace(F.lower(value), "|".join(COMMON_WORDS), ""))
    return {
        "length": length.cast("double"),
        "digits": count("[0-9]") / length,
        "capitals": count("[A-Z]") / length,
        "letter_to_digit": count("[A-Za-z](?=[0-9])") / length,
        "digit_to_letter": count("[0-9](?=[A-Za-z])") / length,
        "case_changes": count("[a-z](?=[A-Z])|[A-Z](?=[a-z])") / length,
        "beyond_hex": count("[G-Zg-z]") / length,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "common_words": 1 - uncovered / length,
        "slashes": count("[/_-]") / length,
        "secret_beside": flag(F.col("beside"), SECRET_WORDS),
        "hash_beside": flag(F.col("beside"), HASH_WORDS),
        "assigned": flag(F.col("beside"), "[=:]"),
        "test_path": flag(F.col("path"), TEST_PATHS),
    }


def labels_by_format() -> Column:
    """1 for keys of a known issuer or assigned to a secret's name, 0 for plain numbers, paths and words, else null."""
    value = F.col("value")
    return (
        F.when(value.rlike(ISSUED), 1.0)
        .when(value.rlike("^[0-9]+$") | value.rlike("^[a-z]*(/[a-z0-9._-]*)+$"), 0.0)
        .when(value.rlike(r"^[a-z]+[.,;:!?)]*$"), 0.0)
        .when(value.rlike("^[A-Za-z]+[-_]?[0-9]{1,4}$") | F.lower(value).rlike("example|placeholder|xxxx|0000000"), 0.0)
        .when(F.col("beside").rlike(rf"({SECRET_WORDS})\S*\s*[=:]"), 1.0)
    )


def judge(found: DataFrame, label: Column, *, most_labelled: int = 20_000, trees: int = 20, depth: int = 6) -> DataFrame:
    """``found`` with ``score``, the forest's probability that a candidate is a secret.

    The forest learns from about ``most_labelled`` candidates whose ``label``
    (1 secret, 0 not) is not null, chosen by hash, half of them of each label. Without labels of both
    kinds nothing can be told apart, and every score is 1.
    """
    inputs = features()
    rows = found.select("*", *(f.alias(f"_{n}") for n, f in inputs.items()))
    rows = VectorAssembler(inputCols=[f"_{n}" for n in inputs], outputCol="_features").transform(rows)
    labelled = rows.withColumn("_label", label).filter("_label is not null")
    counts = {r["_label"]: r["count"] for r in labelled.groupBy("_label").count().collect()}
    if len(counts) < 2:
        return found.withColumn("score", F.lit(1.0))
    # Each label has its own rate, so that a rare one is not thinned with the other.
    share = F.when(F.col("_label") == 1, most_labelled / 2 / counts[1.0]).otherwise(most_labelled / 2 / counts[0.0])
    sample = labelled.filter(F.pmod(F.xxhash64("value", "beside"), F.lit(1 << 20)) < share * (1 << 20))
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", numTrees=trees, maxDepth=depth, seed=0, probabilityCol="_probability"
    ).fit(sample)
    return forest.transform(rows).select(*found.columns, F.get(vector_to_array("_probability"), 1).alias("score"))


def scan(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", path: Column | None = None, label: Column | None = None
) -> DataFrame:
    """One row per candidate: doc_id, at, shown, length, value_sha256, score, secret.

    ``shown`` has the first four characters only, so that a report leaks
    nothing. ``secret`` is false for what the forest takes for a false
    positive. ``label`` is an expression over the columns of ``candidates``.

    Null and empty texts have no rows, nor does an empty table. Repeated rows
    are reported each. Other columns are not read.
    """
    found = saved(candidates(docs, doc_id=doc_id, text=text, path=path), "secret-candidates")
    return judge(found, labels_by_format() if label is None else label).select(
        "doc_id", "at",
        F.substring("value", 1, 4).alias("shown"),
        F.char_length("value").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        "score",
        (F.col("score") >= 0.5).alias("secret"),
    )
