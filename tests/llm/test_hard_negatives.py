"""Hard negatives equal those found by scoring every pair."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tideway.llm.hard_negatives import mine

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score double, vector string"


def made_up(n: int, dimensions: int, seed: int = 0) -> list[tuple]:
    """Vectors around one centre for each label; the steps are coarse, so that many scores tie."""
    rng = random.Random(seed)
    centres = [[rng.choice([-0.5, 0.25, 0.5]) for _ in range(dimensions)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = rng.randrange(4)
        rows.append((i, [c / 2 + rng.randint(-2, 2) / 8 for c in centres[label]], label))
    return rows


def by_all_pairs(rows: list[tuple], positives: int, negatives: int) -> set[tuple]:
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    found = set()
    for anchor, vector, label in whole:
        if anchor % 20:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, kind) for i, v, kind in whole if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            for rank, (score, negative_id, _) in enumerate(fits[:negatives], 1):
                found.add((anchor, positive_id, rank, negative_id, -positive, -score))
    return found


@pytest.mark.parametrize("at_once", [1000, 5])
def test_negatives_equal_all_pairs(spark, at_once):
    rows = made_up(600, 19)
    table = spark.createDataFrame([(*r, "x", 0.5, "y") for r in rows], SCHEMA)
    got = mine(table, F.col("id") % 20 == 0, positives=3, negatives=4, anchors_at_once=at_once).collect()
    expected = by_all_pairs(rows, 3, 4)
    assert len(expected) > 200
    assert sorted(map(tuple, got)) == sorted(expected)


def test_rows_that_take_no_part(spark):
    rows = made_up(60, 8)
    odd = [
        (None, [0.5] * 8, 1), (100, None, 1), (101, [], 1), (102, [0.5] * 7 + [None], 1), (103, [0.5] * 7 + [float("nan")], 1),
        (104, [0.5] * 7 + [float("-inf")], 1), (105, [0.5] * 8, None), (106, [0.5] * 3, 1), rows[3], rows[20],
    ]
    table = spark.createDataFrame([(*r, "x", 0.5, "y") for r in rows + odd], SCHEMA)
    got = mine(table, F.col("id") % 20 == 0, positives=3, negatives=4).collect()
    assert sorted(map(tuple, got)) == sorted(by_all_pairs(rows, 3, 4))


def test_empty_table(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.col("id") % 20 == 0).collect() == []
