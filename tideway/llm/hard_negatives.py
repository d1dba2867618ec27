"""Hard negatives for contrastive training, found by reading vectors dimension by dimension.

An anchor's negatives are rows of another label that score close to, but well
enough below, one of its positives. Vectors lie in columns, one per dimension.
For each anchor the columns are read in the order in which they weigh most for
it. What the unread ones can still add lies between bounds taken from their
smallest and largest values, so after every few columns the rows that can no
longer reach a wanted place leave the candidates. Those left at the end have
their exact scores.

Anchors are taken in groups of a fixed size, each of which is held against all
rows; every task keeps only the best few rows for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideway.llm.common import saved

DIMENSIONS_AT_ONCE = 8
ROWS_PER_TASK = 200_000


def scan(
    columns: np.ndarray, anchor: np.ndarray, rows: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that stay ``wanted`` to the end, with their scores for ``anchor``.

    ``wanted`` gets the least and the greatest score that each row can still
    have; the two are equal after the last column.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    weights = anchor[order]
    ends = weights * np.stack([columns.min(axis=1), columns.max(axis=1)])[:, order]
    rest = np.concatenate([np.cumsum(np.sort(ends, axis=0)[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
    scores = np.zeros(len(rows))
    for k in range(0, len(order), DIMENSIONS_AT_ONCE):
        some = order[k : k + DIMENSIONS_AT_ONCE]
        scores += weights[k : k + DIMENSIONS_AT_ONCE] @ columns[some[:, None], rows]
        least, most = rest[:, min(k + DIMENSIONS_AT_ONCE, len(order))]
        kept = wanted(scores + least, scores + most)
        rows, scores = rows[kept], scores[kept]
        if not len(rows):
            break
    return rows, scores


def nth_largest(values: np.ndarray, n: int) -> float:
    """The ``n``-th largest of ``values``, or minus infinity if there are fewer."""
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else -np.inf


class Best:
    """The ``n`` best (score, id) for each of many places; higher scores come first, then smaller ids."""

    def __init__(self, places: int, n: int):
        self.scores = np.full((places, n), -np.inf)
        self.ids = np.full((places, n), np.iinfo("i8").max)

    def least(self, place: int) -> float:
        """A score below which nothing can enter ``place`` any more."""
        return self.scores[place, -1]

    def add(self, place: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.r_[self.ids[place], ids], np.r_[self.scores[place], scores]
        order = np.lexsort([ids, -scores])[: self.scores.shape[1]]
        self.ids[place], self.scores[place] = ids[order], scores[order]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, id and score of everything held."""
        place, k = np.nonzero(np.isfinite(self.scores))
        return place, self.ids[place, k], self.scores[place, k].astype("i8")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and one column per dimension of each batch."""
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield batch.column(0).to_numpy(), batch.column(1).to_numpy(), np.ascontiguousarray(vectors.T)


def find_positives(anchors: tuple, n: int, batches: Iterator[pa.RecordBatch]) -> Best:
    """For each of ``anchors`` (ids, labels, vectors) the ``n`` best other rows of its label."""
    best = Best(len(anchors[0]), n)
    for ids, labels, columns in _blocks(batches):
        for label in np.unique(labels):
            same = np.flatnonzero(labels == label)
            part, part_ids = columns[:, same], ids[same]
            for place in np.flatnonzero(anchors[1] == label):
                others = np.flatnonzero(part_ids != anchors[0][place])
                bar = best.least(place)
                rows, scores = scan(part, anchors[2][place], others, lambda low, high: high >= max(bar, nth_largest(low, n)))
                best.add(place, part_ids[rows], scores)
    return best


def find_negatives(anchors: tuple, windows: np.ndarray, n: int, batches: Iterator[pa.RecordBatch]) -> Best:
    """For each anchor and each of its ``windows`` (least and greatest score) the ``n`` best rows of other labels."""
    per = windows.shape[1]
    best = Best(len(anchors[0]) * per, n)
    for ids, labels, columns in _blocks(batches):
        for place, (label, vector) in enumerate(zip(*anchors[1:])):
            bars = [best.least(place * per + w) for w in range(per)]

            def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                kept = np.zeros(len(low), bool)
                for (least, most), bar in zip(windows[place], bars):
                    if least <= most:
                        inside = low[(low >= least) & (high <= most)]
                        kept |= (high >= max(least, bar, nth_largest(inside, n))) & (low <= most)
                return kept

            rows, scores = scan(columns, vector, np.flatnonzero(labels != label), wanted)
            for w, (least, most) in enumerate(windows[place]):
                fits = (scores >= least) & (scores <= most)
                if fits.any():
                    best.add(place * per + w, ids[rows[fits]], scores[fits])
    return best


def _vectors(rows: DataFrame, vec_id: str, embedding: str, label: str, scale: int) -> DataFrame:
    """Usable rows as id, label and vector of whole numbers; one row an id."""
    vector = F.transform(rows[embedding], lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = rows.filter(F.forall(rows[embedding], finite) & rows[vec_id].isNotNull() & rows[label].isNotNull())
    return (
        whole.select(rows[vec_id].cast("long").alias("id"), rows[label].cast("long").alias("label"), vector.alias("vector"))
        .groupBy("id")
        .agg(F.min(F.struct("vector", "label")).alias("row"))
        .select("id", "row.label", "row.vector")
    )


def mine(
    rows: DataFrame,
    anchors: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    anchors_at_once: int = 16_384,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    A score is the inner product of two vectors whose components are floor(``scale`` * x);
    it is exact below 2^53. ``anchors`` is a condition on ``id``. An anchor's
    positives are the ``positives`` best other rows of its label. Each of them
    has as negatives the best ``negatives`` rows of other labels whose score is
    between the two percentages of the positive's. Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part, nor do vectors shorter than the longest. Of rows with equal id
    the smallest vector counts. An anchor without positives, or a positive
    without negatives, has no rows; an empty table gives none. Other columns
    are not read.
    """
    spark = rows.sparkSession
    usable = saved(_vectors(rows, vec_id, embedding, label, scale), "whole-vectors")
    total, size = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(total / ROWS_PER_TASK))
    table = saved(usable.filter(F.size("vector") == F.lit(size)).repartition(tasks, "id"), "vectors")
    chosen = table.filter(anchors)
    groups = math.ceil(chosen.count() / anchors_at_once)
    found = [_for_group(table, chosen.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == g), positives, negatives, least_percent, most_percent) for g in range(groups)]
    if not found:
        return spark.createDataFrame([], RESULT)
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _for_group(table: DataFrame, chosen: DataFrame, positives: int, negatives: int, least_percent: int, most_percent: int) -> DataFrame:
    """The negatives of the anchors in ``chosen``, which are few enough to send to every task."""
    spark = table.sparkSession
    ids, labels, vectors = (c.combine_chunks() for c in chosen.toArrow().columns)
    group = spark.sparkContext.broadcast((ids.to_numpy(), labels.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)))

    def best_of(task: Callable[[Iterator[pa.RecordBatch]], Best], n: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, task(batches).rows())), ["place", "id", "score"])

        order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
        each = table.mapInArrow(run, "place long, id long, score long")
        return each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)

    near = best_of(lambda batches: find_positives(group.value, positives, batches), positives).toArrow()
    place, rank = near["place"].to_numpy(), near["rank"].to_numpy() - 1
    score, other = (np.zeros((len(ids), positives), "i8") for _ in range(2))
    score[place, rank], other[place, rank] = near["score"].to_numpy(), near["id"].to_numpy()
    windows = np.zeros((len(ids), positives, 2)) + [1, 0]
    windows[place, rank] = np.stack([-(-least_percent * score // 100), most_percent * score // 100], axis=2)[place, rank]
    limits = spark.sparkContext.broadcast(windows)
    far = best_of(lambda batches: find_negatives(group.value, limits.value, negatives, batches), negatives)
    names = pa.table(
        {"place": np.arange(score.size), "anchor_id": np.repeat(ids.to_numpy(), positives), "positive_id": other.ravel(), "positive_score": score.ravel()}
    )
    named = far.join(spark.createDataFrame(names), "place")
    return saved(
        named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")),
        "hard-negatives",
    )
