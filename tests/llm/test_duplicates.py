"""Exact, near and line-level duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from tests.llm.corpus import ODD, sentences, table
from tideway.llm import exact_dedup, line_dedup, simhash
from tideway.llm.common import lower_ascii
from tideway.llm.components import connected_components


def connected(nodes, pairs):
    """Smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_exact_groups_in_any_tree(spark):
    rng = random.Random(0)
    texts = [(i, rng.choice(["Same Text", "same text", "É x", "é x", None, "", f"own {i}"])) for i in range(300)]
    docs = table(spark, texts)
    members = defaultdict(list)
    for i, t in texts:
        members[(t or "").encode().lower()].append(i)
    for keep, best, tree in (
        ("largest", max, {"rows_per_run": 20, "least_runs": 1, "fan_in": 3}),
        ("smallest", min, {"least_runs": 1}),
        ("largest", max, {}),
    ):
        got = exact_dedup.duplicate_groups(docs, text=lower_ascii(docs["text"]), keep=keep, **tree)
        want = set()
        for text, ids in members.items():
            want |= {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(text).hexdigest()) for i in ids}
        assert {tuple(r) for r in got.collect()} == want


def test_exact_groups_of_odd_rows(spark):
    rows = exact_dedup.duplicate_groups(table(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert [r["kept"] for r in rows if r["doc_id"] == 6].count(True) == 1
    assert {r["doc_id"]: r["keep_id"] for r in rows if r["doc_id"] in (1, 2)} == {1: 1, 2: 1}
    assert exact_dedup.duplicate_groups(table(spark, [])).count() == 0


def fingerprint(text, size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(2), []
    for group in range(12):
        words = sentences(group, 300).split(" ")
        for copy in range(8):
            changed = list(words)
            for _ in range(copy // 2):
                changed[rng.randrange(len(words))] = "other"
            texts.append((len(texts) + 100, " ".join(changed)))
    texts += [(i, t) for i, t in dict(ODD).items() if i is not None]
    marks = {i: fingerprint(t) for i, t in texts}
    ids = sorted(marks)
    close = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :] if (marks[a] ^ marks[b]).bit_count() <= 3]
    want = {i: (f"{marks[i]:016x}", root) for i, root in connected(ids, close).items()}
    got = simhash.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == want
    assert simhash.near_duplicates(table(spark, [(None, "no id"), (None, None)])).count() == 2
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_full_buckets_are_split_without_losing_links(spark):
    rng = np.random.default_rng(1)
    values = set(map(int, rng.integers(0, 2**63, 100, dtype="u8")))
    for base in list(values)[:30]:
        for _ in range(30):
            values.add(base ^ sum(1 << int(k) for k in set(rng.integers(0, 64, rng.integers(1, 6)))))
    signed = lambda x: x - 2**64 if x >> 63 else x
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    frame = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    for largest in (2048, 16):
        links = simhash.close_links(frame, radius=3, largest_bucket=largest)
        found = [(r["a"] % 2**64, r["b"] % 2**64) for r in links.collect()]
        assert connected(values, found) == connected(values, near)


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 40)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    groups = defaultdict(set)
    for r in got:
        groups[r["root"]].add(r["node"])
    assert sorted(map(len, groups.values())) == [40, 41]


def drop_lines(texts):
    """Brute force: first occurrences stay whole, lines of later ones go."""
    first, covered = {}, defaultdict(set)
    for i, t in sorted(texts):
        lines = t.split("\n")
        for at in range(len(lines) - 2):
            window = tuple(lines[at : at + 3])
            if not "".join(window).strip():
                continue
            doc, place = first.setdefault(window, (i, at))
            if (doc, place) != (i, at):
                covered[i] |= set(range(max(at, place + 3) if doc == i else at, at + 3))
    return {i: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in covered[i]) for i, t in texts}


def test_repeated_lines(spark):
    rng = random.Random(3)
    texts = [(i, "\n".join(rng.choice(["a", "b", "c c", "", "d", f"own {i}"]) for _ in range(rng.randint(0, 25)))) for i in range(60)]
    docs = table(spark, texts)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in got.collect()} == drop_lines(texts)
    odd = line_dedup.drop_repeated_lines(table(spark, ODD)).collect()
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in odd))) == sorted(map(str, ODD))
    assert line_dedup.drop_repeated_lines(table(spark, [])).count() == 0


def test_repeated_passage_in_one_line(spark):
    words = sentences(5, 50).replace("\n", " ")
    plain = " ".join(f"w{k}" for k in range(50))
    unspaced = "。".join("字" * k + "文" for k in range(3, 12)) + "。"
    for passage in (words, plain, unspaced):
        docs = [(1, f"own one\n\n{passage}\nown two"), (2, f"own three\n{passage}\n \nown four"), (3, passage)]
        got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, docs)).collect()}
        assert got == {1: docs[0][1], 2: "own three\n \nown four", 3: ""}


def test_repeated_passage_within_a_line(spark):
    passage = sentences(6, 60).replace("\n", " ") + "."
    first, later = f"Own words stand before it. {passage}\nend", f"top\nThese others are here instead. {passage} And a last one.\n\nend"
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, [(1, first), (2, later)])).collect()}
    assert got == {1: first, 2: "top\nThese others are here instead. And a last one.\n\nend"}
