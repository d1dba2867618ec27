"""Removal of passages that other documents already hold, by windows of three parts.

Lines are cut into parts at sentence ends and every few words, so that a
passage is found however few lines it stands in. Every run of three
consecutive parts is hashed. A window found more than once in the corpus stays
where it occurs first, by document id and then position; the parts that its
later occurrences cover are removed. Overlapping windows merge, so a long
shared passage goes as one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.llm.common import saved

PARTS = 3
# A part of a line ends with the first sentence that ends after 5 to 16 words, else after 16 words. In scripts
# without spaces every sentence is a part, and 20 characters are a word. The parts of a line make up all of it.
WORD = r"\S{1,20}+"
ENDS_NOTHING = r"""(?<![.!?]|[.!?]["')\]])\s*+"""
UNSPACED = r"[^\s。！？]{3,100}+[。！？]++\s*+"
PART = rf"{UNSPACED}|\s*+(?:{WORD}\s*+){{1,4}}+(?:{WORD}{ENDS_NOTHING}){{0,11}}+(?:{WORD}\s*+)?+|\s++|^\z"


def parts(text: Column) -> Column:
    """The parts of ``text`` in order, each with the number of its line."""
    cut = lambda line: F.regexp_extract_all(line, F.lit(PART), F.lit(0))
    numbered = lambda line, n: F.transform(cut(line), lambda part: F.struct(n.alias("line"), part.alias("part")))
    return F.flatten(F.transform(F.split(text, "\n"), numbered))


def drop_repeated_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with its columns, rows kept, and repeated passages cut from the text.

    A window without a word in it never counts, nor do spaces at the end of a
    part. A text of fewer than three parts is left alone, as are null texts; a
    text that is repeated as a whole becomes empty. What stays keeps its line
    breaks. The first occurrence of a window stays whole, also where a
    later one overlaps it. Rows equal in id and text are one document and are
    treated alike. Null ids come first in the order. Other columns pass
    through, whatever their names.
    """
    columns = docs.columns
    rows = docs.select(F.struct("*").alias("row"), docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("version"))
    body = F.col("row").getField(text)
    hashed = F.transform(parts(body), lambda p: F.struct(F.xxhash64(F.rtrim(p["part"])).alias("x"), F.xxhash64(F.lit(1), F.rtrim(p["part"])).alias("y")))
    # Two hashes of the three parts make up a window's digest.
    digest = lambda name, i: F.xxhash64(*(F.get("hashes", i + k)[name] for k in range(PARTS)))
    window = lambda i: F.struct(i.alias("at"), digest("x", i).alias("x"), digest("y", i).alias("y"))
    last = F.size("hashes") - PARTS
    blank = F.xxhash64(*[F.xxhash64(F.lit(""))] * PARTS)
    windows = saved(
        rows.select("id", "version", hashed.alias("hashes"))
        .select("id", "version", F.inline_outer(F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window))))
        .filter(F.col("at").isNotNull() & (F.col("x") != blank)),
        "text-windows",
    )
    # Saved by itself, so that the join below can deal a very frequent window to several tasks.
    first = saved(
        windows.groupBy("x", "y")
        .agg(F.min(F.struct("id", "version", "at")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n"),
        "repeated-windows",
    )
    place = F.struct("id", "version", "at")
    same_text = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    start = F.when(same_text, F.greatest("at", F.col("first.at") + PARTS)).otherwise(F.col("at"))
    covered = (
        windows.join(first, ["x", "y"])
        .filter(place != F.col("first"))
        .select("id", "version", F.explode(F.sequence(start, F.col("at") + PARTS - 1)).alias("part"))
        .groupBy("id", "version")
        .agg(F.sort_array(F.collect_set("part")).alias("covered"))
        .withColumnsRenamed({"id": "cut_id", "version": "cut_version"})
    )
    # The parts between one covered part and the next are kept.
    after = lambda k: F.when(k == 0, F.lit(0)).otherwise(F.get("covered", k - 1) + 1)
    until = lambda k: F.coalesce(F.get("covered", k), F.size("parts"))
    gap = lambda k: F.slice("parts", after(k) + 1, until(k) - after(k))
    new_line = lambda p, k: (k > 0) & (p["line"] != F.get("kept", k - 1)["line"])
    with_break = lambda p, k: F.concat(F.when(new_line(p, k), "\n").otherwise(""), p["part"])
    out = (
        rows.join(
            covered,
            F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version")),
            "left",
        )
        .withColumn("parts", F.when(F.col("covered").isNotNull(), parts(body)))
        .withColumn("kept", F.flatten(F.transform(F.sequence(F.lit(0), F.size("covered")), gap)))
        .withColumn("cut", F.when(F.col("covered").isNull(), body).otherwise(F.array_join(F.transform("kept", with_break), "")))
    )
    return out.select(*(F.col("cut").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in columns))
