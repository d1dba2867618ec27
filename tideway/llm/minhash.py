"""Near-duplicate texts by MinHash over word shingles.

One hash of every shingle serves all places of a signature: the hash range is
cut into bins, and each bin keeps its smallest hash. An empty bin takes the
value of another one, which it looks for in an order of its own, so that equal
sets fill it alike. Texts whose signatures agree on all bins of a band share a
bucket. A bucket links each of its texts to one of them only, so its links grow
with its size and not with the square of it.

Texts that such links connect are a family. Every real link lies within a
family, where whole shingle sets are compared. Families too large for one task
are cut into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.common import saved
from tideway.llm.components import connected_components

HASH_SEED = 42
# Values of the key part by which texts are chosen.
SLOTS = 1 << 20
# Bins that an empty one looks at in one step.
TRIES = 8


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``text``, with A-Z as a-z.

    A text of fewer words than a shingle has is one shingle as a whole; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, "u8")
    if len(words) < shingle:
        words = [b" ".join(words)]
        shingle = 1
    joined = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.sort(np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(HASH_SEED)), "u8", len(words) - shingle + 1))
    return hashes[np.r_[True, hashes[1:] != hashes[:-1]]]


class Signatures:
    """Bucket numbers of shingle sets, one for each of ``bands`` bands of ``rows`` bins."""

    def __init__(self, bands: int, rows: int):
        rng = np.random.default_rng(0)
        self.bands, self.rows, self.bins = bands, rows, bands * rows
        # For every bin the order in which it looks over the others while it is empty.
        self.lookup = np.stack([rng.permutation(self.bins) for _ in range(self.bins)])
        self.factors = rng.integers(1 << 63, size=(bands, rows), dtype="u8") * np.uint64(2) + np.uint64(1)

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """One bucket number a band for a set of at least one sorted hash."""
        bins = (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
        filled, value = np.zeros(self.bins, bool), np.zeros(self.bins, "u8")
        filled[bins[first]], value[bins[first]] = True, hashes[first]
        empty, at = np.flatnonzero(~filled), 0
        while len(empty):
            tries = self.lookup[empty, at : at + TRIES]
            full = filled[tries]
            found = full.any(axis=1)
            value[empty[found]] = value[tries[found, full[found].argmax(axis=1)]]
            empty, at = empty[~found], at + TRIES
        mixed = (value.reshape(self.bands, self.rows) * self.factors).sum(axis=1, dtype="u8")
        return (mixed ^ mixed >> np.uint64(29)).view("i8")


def similar_sets(sizes: np.ndarray, hashes: np.ndarray, least_percent: int) -> np.ndarray:
    """For each set the first set of its component, where sets link whose similarity is high enough.

    ``hashes`` holds the sets one after the other. From each set reached, the
    search goes on to all sets not yet reached that link to it. The index from
    hashes to sets is made anew whenever half of its sets have been reached.
    """
    n = len(sizes)
    ends = np.cumsum(sizes)
    terms = np.unique(hashes, return_inverse=True)[1]
    owner = np.repeat(np.arange(n), sizes)
    root, indexed, left = np.full(n, -1), 2 * n + 1, n
    for seed in range(n):
        if root[seed] >= 0:
            continue
        root[seed], queue, left = seed, [seed], left - 1
        while queue and left:
            if left <= indexed // 2:
                open_ = root[owner] < 0
                order = np.argsort(terms[open_], kind="stable")
                holders = owner[open_][order]
                begin = np.searchsorted(terms[open_][order], np.arange(terms.max() + 2))
                indexed = left
            here = queue.pop()
            mine = terms[ends[here] - sizes[here] : ends[here]]
            counts = begin[mine + 1] - begin[mine]
            places = np.repeat(begin[mine] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            common = np.bincount(holders[places], minlength=n)
            close = (root < 0) & (100 * common >= least_percent * (sizes[here] + sizes - common))
            new = np.flatnonzero(close)
            root[new] = seed
            queue += new.tolist()
            left -= len(new)
    return root


def _marks(docs: DataFrame, shingle: int, signatures: Signatures) -> DataFrame:
    """Per document its text's key, number of shingles, digest of its shingle set and buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch.column(2)]
            sizes = pa.array(map(len, sets), "int64")
            digests = pa.array((xxhash.xxh3_128_digest(s) for s in sets), "binary")
            found = [signatures.buckets(s) for s in sets if len(s)]
            ends = np.cumsum([0, *(signatures.bands * (len(s) > 0) for s in sets)])
            buckets = pa.ListArray.from_arrays(pa.array(ends, "int32"), pa.array(np.concatenate([np.zeros(0, "i8"), *found])))
            columns = [batch.column(0), batch.column(1), sizes, digests, buckets]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "digest", "buckets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, text_key long, n_shingles long, digest binary, buckets array<long>")


def _confirmed(members: DataFrame, shingle: int, least_percent: int, tasks: int) -> DataFrame:
    """Links (a, b) that connect the members of each ``family`` whose sets are similar.

    ``members`` has family, blocks, node and text. Nodes of two blocks meet in the task of that pair of blocks.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = members.withColumn("block", block).select("family", "node", "text", "block", other).select(
        "family", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "node", "text"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray]] = []
        now = None

        def links() -> pa.RecordBatch:
            nodes = np.fromiter((n for n, _ in held), "i8", len(held))
            sizes = np.fromiter((len(s) for _, s in held), "i8", len(held))
            root = similar_sets(sizes, np.concatenate([s for _, s in held]), least_percent)
            joined = np.flatnonzero(root != np.arange(len(root)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(nodes[root[joined]]), pa.array(nodes[joined])], ["a", "b"])

        for batch in batches:
            for *group, node, text in zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column(4)):
                if group != now and held:
                    yield links()
                now = group
                held.append((node, shingle_set(text.as_buffer().to_pybytes(), shingle)))
        if held:
            yield links()

    group = ["family", "x", "y"]
    return placed.repartition(tasks, *group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 5,
    least_percent: int = 80,
    bands: int = 32,
    rows: int = 7,
    shingles_per_task: int = 4_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents link if their sets of distinct shingles of ``shingle`` words have
    at least ``least_percent`` of their union in common. ``component_id`` is
    the smallest id that links reach, and ``kept`` marks its document. Whole sets
    confirm every link. A link is missed only if its texts share none of the
    buckets, which with 32 bands of 7 happens to 4 in a million pairs at a
    similarity of 0.85, and to 5 in 10,000 at 0.8; more bands or fewer rows
    lower that.

    Null and blank texts have no shingles and link to nothing. Repeated rows
    share a component and are kept alike. Null ids are never the smallest
    unless a component has no other. An empty table gives no rows. Other
    columns are not read.
    """
    texts = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_key"), docs[text].alias("text"))
    marks = saved(_marks(texts, shingle, Signatures(bands, rows)), "shingle-sets")
    sets = saved(
        marks.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.min(F.struct("text_key", "doc_id")).alias("sample"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    places = sets.select("node", F.posexplode("buckets").alias("band", "bucket"))
    hubs = places.groupBy("band", "bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    stars = places.join(hubs, ["band", "bucket"]).filter("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    families = connected_components(stars.distinct()).withColumnRenamed("root", "family")

    members = saved(sets.drop("buckets").join(families, "node"), "family-members")
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / shingles_per_task).cast("int").alias("blocks"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, 4 * total // shingles_per_task)
    # Written first, so that its size is known and few members do not make all texts move.
    wanted = saved(
        members.join(sizes, "family").select("family", "blocks", "node", F.col("sample.text_key").alias("key"), F.col("sample.doc_id").alias("id")),
        "texts-to-compare",
    )
    # Most other texts are left out by a part of their key before any text moves; it has few enough values to send to all tasks.
    slot = lambda key: F.pmod(key, F.lit(SLOTS)).cast("int")
    some = F.broadcast(wanted.select(slot(F.col("key")).alias("slot")).distinct())
    texts = texts.join(some, slot(F.col("text_key")) == F.col("slot"), "left_semi")
    found = wanted.join(texts, (wanted["key"] == texts["text_key"]) & wanted["id"].eqNullSafe(texts["doc_id"]))
    links = _confirmed(found.select("family", "blocks", "node", "text"), shingle, least_percent, tasks)

    roots = connected_components(links)
    rooted = sets.select("digest", "node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(ids, "root").select("digest", "component_id")
    linked = (F.col("n_shingles") > 0) & F.col("component_id").isNotNull()
    return (
        marks.select("doc_id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .withColumn("component_id", F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
