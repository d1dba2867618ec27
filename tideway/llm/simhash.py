"""Near-duplicate texts by SimHash fingerprints, compared as bit planes.

Fingerprints that differ in at most ``radius`` bits agree on at least one of
``radius + 1`` parts of their bits, so only fingerprints in such a bucket are
compared. A bucket that holds too many is split again by parts of the bits
that are still free, which loses no pair. Inside a task bit k of all
fingerprints lies in one plane. One XOR of a plane with itself, shifted by d
places, compares every fingerprint with the one d places on, and a bitwise
counter adds up the differences of many pairs at a time.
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

BITS = 64
HASH_SEED = 42
BLOCK_WORDS = 4096
PLANES_AT_ONCE = 8
ROWS_AT_ONCE = 200_000
SLICE = 65_536


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: bit k is set if over half of its shingles' hashes set it.

    A-Z count as a-z. A text of fewer than ``shingle`` words is one shingle; a
    text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(BITS, "i8")
    for at in range(0, n, SLICE):
        part = hashes[at : at + SLICE].view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="i4")
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id and its fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, "int64")], ["doc_id", "fingerprint"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``values`` as 64 planes of packed bits, each with a spare word at its end."""
    words = len(values) // 64 + 2
    bits = np.unpackbits(values.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
    planes = np.zeros((BITS, words * 8), "u1")
    packed = np.packbits(bits, axis=0, bitorder="little").T
    planes[:, : packed.shape[1]] = packed
    return planes.view("<u8")


def close_at_distance(planes: np.ndarray, same: np.ndarray, step: int, radius: int) -> np.ndarray:
    """Places i where ``same`` holds and the values at i and i + step differ in at most ``radius`` bits.

    The counters start at the value from which they overflow with the first
    difference beyond the radius. A block is left once every pair has.
    """
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    packed = np.packbits(same, bitorder="little")
    mask = np.zeros(-(-len(packed) // 8) * 8, "u1")
    mask[: len(packed)] = packed
    mask = mask.view("<u8")
    skip, shift = np.uint64(step // 64), np.uint64(step % 64)
    found = []
    for at in range(0, len(mask), BLOCK_WORDS):
        alive = mask[at : at + BLOCK_WORDS].copy()
        n = len(alive)
        here, there = planes[:, at : at + n], planes[:, at + int(skip) : at + int(skip) + n + 1]
        if there.shape[1] <= n:
            there = np.pad(there, ((0, 0), (0, n + 1 - there.shape[1])))
        counter = [np.full(n, np.uint64(2**64 - 1) if start >> k & 1 else np.uint64(0)) for k in range(digits)]
        for k in range(0, BITS, PLANES_AT_ONCE):
            if not alive.any():
                break
            later = there[k : k + PLANES_AT_ONCE]
            moved = later[:, :-1] >> shift
            if shift:
                moved |= later[:, 1:] << (np.uint64(64) - shift)
            for carry in moved ^ here[k : k + PLANES_AT_ONCE]:
                for digit in counter:
                    digit ^= carry
                    carry &= ~digit
                alive &= ~carry
        if alive.any():
            found.append(np.flatnonzero(np.unpackbits(alive.view("u1"), bitorder="little")) + at * 64)
    return np.concatenate(found) if found else np.zeros(0, "i8")


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest place of each place's set) after joining the sets of a and b."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def bucket_links(bucket: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close ``values`` of equal ``bucket``, as few as do it.

    ``bucket`` is sorted. Larger buckets come first, so that ever fewer of the
    leading values take part as the distance grows.
    """
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 1]
    starts, sizes = starts[order], sizes[order]
    ends = np.cumsum(sizes)
    if not len(ends):
        return values[:0], values[:0]
    place = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    values = values[np.repeat(starts, sizes) + place]
    room = np.repeat(sizes, sizes) - place
    planes, root = bit_planes(values), np.arange(len(values))
    for step in range(1, sizes[0]):
        n = ends[np.searchsorted(-sizes, -step) - 1]
        close = close_at_distance(planes, room[:n] > step, step, radius)
        root = unite(root, close, close + step)
    member = np.flatnonzero(root != np.arange(len(root)))
    return values[root[member]], values[member]


def _parts(fixed: int, parts: int) -> list[int]:
    """``fixed`` (a mask of bits) with one more part of the free bits, for each part."""
    free = [k for k in range(BITS) if not fixed >> k & 1]
    cut = [len(free) * k // parts for k in range(parts + 1)]
    return [fixed | sum(1 << k for k in free[a:b]) for a, b in zip(cut, cut[1:])]


def close_links(values: DataFrame, *, radius: int, largest_bucket: int = 2048) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` within ``radius`` bits of each other.

    Close fingerprints are connected, directly or through others; pairs inside
    a group that is already connected are left out.
    """
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    level, done = _parts(0, radius + 1), []
    rows = values.select(F.explode(F.array(*(F.lit(signed(m)) for m in level))).alias("mask"), "fingerprint")
    while True:
        rows = saved(rows.withColumn("bits", F.col("mask").bitwiseAND(F.col("fingerprint"))), "buckets")
        sizes = rows.groupBy("mask", "bits").count()
        full = saved(sizes.filter(F.col("count") > largest_bucket).drop("count"), "full-buckets")
        if full.isEmpty():
            done.append(rows)
            break
        done.append(rows.join(full, ["mask", "bits"], "left_anti"))
        finer = {m: _parts(m, radius + 1) for m in level}
        level = sorted({m for parts in finer.values() for m in parts})
        split = F.create_map(*(x for m, parts in finer.items() for x in (F.lit(signed(m)), F.array(*(F.lit(signed(p)) for p in parts)))))
        rows = rows.join(full, ["mask", "bits"], "left_semi").select(F.explode(split[F.col("mask")]).alias("mask"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def linked(last: bool) -> pa.RecordBatch:
            table = np.concatenate(held)
            new = np.r_[False, (table[1:, :2] != table[:-1, :2]).any(axis=1)]
            whole = len(table) if last else int(np.flatnonzero(new)[-1]) if new.any() else 0
            held[:] = [table[whole:]]
            a, b = bucket_links(np.cumsum(new[:whole]), table[:whole, 2].view("u8"), radius) if whole else (table[:0, 2],) * 2
            return pa.RecordBatch.from_arrays([pa.array(a.view("i8")), pa.array(b.view("i8"))], ["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns], axis=1))
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                yield linked(last=False)
        if held:
            yield linked(last=True)

    links = None
    for rows in done:
        found = (
            rows.select("mask", "bits", "fingerprint")
            .repartition("mask", "bits")
            .sortWithinPartitions("mask", "bits")
            .mapInArrow(run, "a long, b long")
        )
        links = found if links is None else links.unionByName(found)
    return links


def near_duplicates(
    docs: DataFrame, *, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links reach. Null and blank texts
    have fingerprint 0 and are linked like others. Null ids are never the
    smallest unless a component has no other. Repeated rows share a component.
    An empty table gives no rows. Other columns are not read.
    """
    marks = saved(fingerprints(docs, shingle=shingle, doc_id=doc_id, text=text), "fingerprints")
    distinct = saved(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct, radius=radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = rooted.join(ids, "root").select("fingerprint", "component_id")
    return marks.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
