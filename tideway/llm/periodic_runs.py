"""Runs of words that repeat with a period, found with a dictionary of basic factors.

For every power of two, the dictionary names all stretches of that many words,
so that equal stretches have equal names. The names of one length are made from
pairs of names of half the length. Where a stretch occurs again within twice
its own length, the distance is a possible period. Inside a run these successor
occurrences follow one another at the same distance, an arithmetic progression,
which gives the run's full extent. Words that occur only once in their document
drop out at once, as no longer stretch over them can occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tideway.llm.common import in_blocks

# Texts are searched together until they hold this many bytes.
BLOCK_BYTES = 8_000_000
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def find_runs(
    words: np.ndarray, document: np.ndarray, *, least_length: int, least_repeats: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start and then period.

    ``words`` numbers the words of all documents in a row and ``document`` says
    whose each is. ``least_repeats`` is at least 4: every such run has, in the
    first power of two that is no shorter than its period, a full progression.
    """
    n = len(words)
    names = np.full(n + 1, -1)
    at, keys = np.arange(n), document * (int(words.max(initial=0)) + 1) + words
    width, found = 1, []
    while len(at):
        order = np.argsort(keys, kind="stable")
        place, key = at[order], keys[order]
        same = key[1:] == key[:-1]
        gap = np.diff(place)
        near = same & (gap <= width) & (gap > width // 2)
        first, period = place[:-1][near], gap[near]
        order = np.argsort(first)
        first, period = first[order], period[order]
        broken = (np.diff(first) != 1) | (np.diff(period) != 0)
        new, last = np.flatnonzero(np.r_[True, broken][: len(first)]), np.flatnonzero(np.r_[broken, True][: len(first)])
        length = first[last] - first[new] + period[new] + width
        found.append(np.stack([first[new], length, period[new]]))
        names[:] = -1
        again = np.r_[False, same] | np.r_[same, False]
        names[place[again]] = np.cumsum(np.r_[True, ~same])[again]
        at = np.flatnonzero(names[:-1] >= 0)
        at = at[at + width < n]
        at = at[names[at + width] >= 0]
        keys = names[at] * (n + 1) + names[at + width]
        width *= 2
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), "i8")
    long = (length >= least_length) & (length >= least_repeats * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _block(texts: list[bytes], least_length: int, least_repeats: int) -> list[pa.Array]:
    """Words, runs and collapsed text of each of ``texts``."""
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), "i8", len(split))
    flat = np.empty(sizes.sum(), object)
    flat[:] = [w for words in split for w in words]
    numbers, _ = pd.factorize(flat)
    begin = np.cumsum(sizes) - sizes
    document = np.repeat(np.arange(len(split)), sizes)
    start, length, period = find_runs(numbers, document, least_length=least_length, least_repeats=least_repeats)
    edges = np.zeros(len(flat) + 1, "i8")
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges[:-1]) == 0
    owner = document[start] if len(start) else start
    lists = np.searchsorted(owner, np.arange(len(split) + 1))
    columns = [pa.array(c) for c in (start - begin[owner], length, period)]
    runs = pa.ListArray.from_arrays(pa.array(lists, "int32"), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    collapsed = [b" ".join(compress(w, kept[b : b + len(w)].tolist())) for w, b in zip(split, begin.tolist())]
    return [pa.array(sizes), runs, pa.array(collapsed, pa.binary()).cast(pa.string())]


def periodic_runs(
    docs: DataFrame, *, least_length: int = 6, least_repeats: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_words, runs, collapsed.

    A run is a stretch of at least ``least_length`` words whose words a period
    apart are equal, with ``least_repeats`` (4 or more) periods in it, and which
    no neighbouring word continues. ``period`` is the smallest one, and ``start``
    counts words from 0. ``collapsed`` is the text with each run cut to its
    first period and words joined by single spaces.

    Words are what white space in ASCII separates. Null, empty and blank texts
    have no words and no runs. Repeated rows give equal rows, an empty table
    gives none. Other columns are not read.
    """
    if least_repeats < 4:
        raise ValueError("least_repeats must be 4 or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, BLOCK_BYTES):
            texts = [t.as_py() or b"" for t in batch.column(1).cast(pa.binary())]
            columns = [batch.column(0), *_block(texts, least_length, least_repeats)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string")
