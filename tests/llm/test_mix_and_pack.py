"""Source mixing and sequence packing."""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import ODD, sentences, table
from tideway.llm import mixing, packing
from tideway.llm.jobs import by_turns, tokenizer_path


def shares(sizes, share, most):
    """Targets by sharing out again what is over, source by source."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(sizes), {}
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if each * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: each * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_its_targets(spark):
    texts = [(i, sentences(i, 5 + i * 7 % 60)) for i in range(900)]
    sources = {i: [None, "a", "é", "z", "B", "big", "big"][i % 7] for i, _ in texts}
    docs = table(spark, texts + [(2000, None)], sources | {2000: "big"})
    rows = mixing.mix_sources(docs, by_turns(5, 2, 1), share=1.5, most=2.0).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 2 * r["size"] and r["size"] == len((dict(texts).get(r["doc_id"]) or "").split())
    want = shares(sizes, 1.5, 2.0)
    assert all(math.isclose(target[s], want[s]) for s in sizes)
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in sizes)
    again = mixing.mix_sources(docs.repartition(5), by_turns(5, 2, 1), share=1.5, most=2.0).collect()
    assert {(r["doc_id"], r["taken"]) for r in again} == {(r["doc_id"], r["taken"]) for r in rows}


def test_mix_of_odd_rows(spark):
    assert mixing.mix_sources(table(spark, ODD), F.lit(1)).count() == len(ODD)
    assert mixing.mix_sources(table(spark, []), F.lit(1)).count() == 0


def test_best_fit_fills_the_fullest_first():
    found, fill = packing.best_fit([3, 7, 5, 5, 2, 8], 10)
    assert sorted(fill) == [10, 10, 10] and len(found) == 6


def test_packing_is_as_tight_as_in_one_place(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [(i, sentences(i, 20 + i * 37 % 150)) for i in range(3000)]
    rows = packing.pack(table(spark, texts).repartition(6), path, fan_in=2).select("length", "sequence_id").collect()
    together = packing.best_fit([r["length"] for r in rows], 1024)[1]
    assert len({r["sequence_id"] for r in rows}) <= 1.01 * len(together)


def test_sequences_that_nothing_can_join_are_final_at_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    long = [(i, " a" * (600 + i % 5)) for i in range(400)]
    for short, most_again in (([], 0), ([(1000 + i, " a" * 300) for i in range(3)], 100)):
        texts = table(spark, long + short).repartition(8)
        rows = packing.pack(texts, path, fan_in=2).select("length", "sequence_id").collect()
        again = [r for r in rows if r["sequence_id"] >> 56]
        assert len(again) <= most_again
        assert len({r["sequence_id"] for r in rows}) == len(packing.best_fit([r["length"] for r in rows], 1024)[1])


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    special = "a <|endoftext|> b  \n\n c's 12345 x\t"
    texts = [(i + 100, sentences(i, i * 13 % 400)) for i in range(150)] + [(k, t) for k, (_, t) in enumerate(ODD)] + [(99, special)]
    tokenizer = Tokenizer.from_file(path)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts}
    for parts in (1, 9):
        pieces, sequences = defaultdict(list), defaultdict(list)
        for r in packing.pack(table(spark, texts).repartition(parts), path, with_ids=True, fan_in=3).collect():
            assert r["ids_crc32"] == zlib.crc32(r["ids"])
            pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], np.frombuffer(r["ids"], "<u4").tolist()))
            sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        for i, found in pieces.items():
            found.sort()
            assert [x for p in found for x in p[3]] == ids[i]
            assert [p[0] for p in found] == list(range(len(found))) and all(p[2] == 1024 for p in found[1:])
            assert [p[1] for p in found] == [sum(q[2] for q in found[:k]) for k in range(len(found))]
        assert set(pieces) == set(ids)
        for places in sequences.values():
            places.sort()
            assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
            assert sum(n for _, n in places) <= 1024
        together = packing.best_fit([p[2] for found in pieces.values() for p in found], 1024)[1]
        # Nine partitions hold some 18 documents each, which leaves little to choose from.
        assert len(sequences) <= 1.05 * len(together)
    assert packing.pack(table(spark, []), path).count() == 0


def test_very_long_white_space(spark):
    texts = [(1, " " * 2_000_000), (2, "\n" * 2_000_000), (3, "a" + " \t" * 60_000 + "b")]
    rows = packing.pack(table(spark, texts), tokenizer_path(), with_ids=True).orderBy("doc_id", "piece").collect()
    whole = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in texts:
        ids = np.frombuffer(b"".join(r["ids"] for r in rows if r["doc_id"] == doc_id), "<u4").tolist()
        assert ids == [*whole.encode(text, add_special_tokens=False).ids, 2]
