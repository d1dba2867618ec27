"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

# Columns named like ones that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, hash string, row string, fingerprint long"


def table(spark, texts, sources=None, langs=None):
    """A documents table of (id, text) pairs."""
    rows = [
        (i, t, (langs or {}).get(i, "en"), (sources or {}).get(i, "s"), len(t or ""), 7, "h", "r", 1) for i, t in texts
    ]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(seed: int, n: int, syllables: str = "ba ko mi tu ren sal vo pi dra nel") -> str:
    """``n`` invented words in short sentences, a few to a line."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + (".\n" if k % 12 == 11 else " ") for k, w in enumerate(words)).strip()


# No text, no words, one word, non-ASCII white space, repeated rows, a null id, a very long text.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "é é"), (6, "two words"), (6, "two words"),
    (None, "no id"), (7, sentences(1, 30_000)), (8, "Two WORDS"),
]
