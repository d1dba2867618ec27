"""Periodic runs equal those that trying every period finds."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import ODD, table
from tideway.llm.periodic_runs import periodic_runs


def runs_by_trial(words: list[str], least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, smallest periods first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_length, least_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1 if end == start else end
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> str:
    """Made-up text over a few words, most of it with a period."""
    words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 80))]
    if words and rng.random() < 0.7:
        at, period = rng.randrange(len(words)), rng.randint(1, 12)
        words = [w if i < at else words[min(len(words) - 1, at + (i - at) % period)] for i, w in enumerate(words)]
    return " ".join(words)


@pytest.mark.parametrize("least_length,least_repeats", [(6, 4), (2, 4), (10, 5)])
def test_runs_equal_trial_of_every_period(spark, least_length, least_repeats):
    rng = random.Random(least_length)
    texts = {i: repetitive(rng) for i in range(400)}
    rows = periodic_runs(table(spark, texts.items()), least_length=least_length, least_repeats=least_repeats).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row["doc_id"]].split()
        expected = runs_by_trial(words, least_length, least_repeats)
        assert [tuple(r) for r in row["runs"]] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_rows(spark):
    long = [(20, "x " * 100_000), (21, "a b c " * 30_000 + "end")]
    rows = {(r["doc_id"], r["n_words"]): r for r in periodic_runs(table(spark, ODD + long)).collect()}
    assert rows[1, 0]["runs"] == rows[2, 0]["runs"] == rows[3, 0]["runs"] == []
    assert rows[1, 0]["collapsed"] == ""
    assert [tuple(r) for r in rows[20, 100_000]["runs"]] == [(0, 100_000, 1)]
    assert rows[20, 100_000]["collapsed"] == "x"
    assert [tuple(r) for r in rows[21, 90_001]["runs"]] == [(0, 90_000, 3)]
    assert rows[21, 90_001]["collapsed"] == "a b c end"
    assert {r["collapsed"] for r in rows.values() if r["doc_id"] == 5} == {dict(ODD)[5]}
    assert sum(r["doc_id"] == 6 for r in periodic_runs(table(spark, ODD)).collect()) == 2


def test_empty_table_and_few_repeats(spark):
    assert periodic_runs(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(table(spark, []), least_repeats=3)
