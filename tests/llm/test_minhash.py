"""Near copies by MinHash equal those that comparing all pairs finds; component rounds stay few."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import ODD, sentences, table
from tideway.llm import components
from tideway.llm.minhash import near_duplicates


def shingles(text: str | None, n: int) -> set[bytes]:
    words = (text or "").encode().lower().split()
    return {b" ".join(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def groups_by_all_pairs(texts: dict[int, str], shingle: int, percent: int) -> dict[int, int]:
    """Smallest id that links reach, by comparing every pair."""
    sets = {i: shingles(t, shingle) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def near_copies(seed: int) -> dict[int, str]:
    """Made-up texts of 5 to 300 words with copies in which more and more words change."""
    rng, texts = random.Random(seed), {}
    for group in range(40):
        words = sentences(group, rng.choice([5, 8, 40, 300])).split()
        for copy in range(rng.choice([1, 2, 12])):
            texts[len(texts)] = " ".join(words).upper() if copy % 3 == 2 else " ".join(words)
            for _ in range(max(1, len(words) // 80)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
    return texts


@pytest.mark.parametrize("shingles_per_task", [4_000_000, 500])
def test_groups_equal_all_pairs(spark, shingles_per_task):
    texts = near_copies(1)
    rows = near_duplicates(table(spark, texts.items()), shingle=3, least_percent=85, shingles_per_task=shingles_per_task).collect()
    expected = groups_by_all_pairs(texts, 3, 85)
    assert 40 < len(set(expected.values())) < len(texts)
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(shingles(t, 3)) for i, t in texts.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_odd_rows(spark):
    rows = near_duplicates(table(spark, [*ODD, (9, "no id")])).collect()
    assert len(rows) == len(ODD) + 1
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert found[1] == (0, 1) and found[2] == (0, 2) and found[3] == (0, 3)
    assert found[6] == (1, 6) and found[8] == (1, 6)
    assert found[None] == (1, 9) and found[9] == (1, 9)


def test_empty_table(spark):
    assert near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("shape,most", [("chain", 12), ("star", 1)])
def test_rounds_of_components(spark, monkeypatch, shape, most):
    links = [(i, i + 1) if shape == "chain" else (0, i + 1) for i in range(999)]
    rounds = []
    plain = components.saved

    def counted(df, name):
        rounds.extend([name] if name == "moves" else [])
        return plain(df, name)

    monkeypatch.setattr(components, "saved", counted)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == 1000 and len({r["root"] for r in found}) == 1
    assert len(rounds) <= most
