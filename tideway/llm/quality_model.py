"""Quality scores from an additive model of lookup tables, with pairwise terms.

Each feature is cut into bins. Training goes round the features again and
again; every visit fits a shallow tree to what is still wrong and adds its
leaves to the feature's table. Pairs of features that explain more together
then get tables of their own. A score is a sum of one entry per table, so it
can be read off feature by feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32


@dataclass
class AdditiveModel:
    """``tables[k]`` is added at the bin of feature k, ``pairs[i, j]`` at the bins of both."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Bin of every value, by column; missing values have the last bin to themselves."""
        found = [np.where(np.isnan(v), len(e) + 1, np.searchsorted(e, v, "right")) for v, e in zip(values.T, self.edges)]
        return np.stack(found, axis=1)

    def score(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.start)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _split(slope: np.ndarray, curve: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a histogram of first and second derivatives."""
    left, weight = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    if not len(left):
        return 0.0, 0
    value = lambda g, h: g * g / (h + 1.0)
    gain = value(left, weight) + value(slope.sum() - left, curve.sum() - weight) - value(slope.sum(), curve.sum())
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int) -> np.ndarray:
    """A tree of ``depth`` levels over one feature's bins, as the value of each bin."""
    gain, at = _split(slope, curve) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(slope), -slope.sum() / (curve.sum() + 1.0))
    return np.r_[_tree(slope[:at], curve[:at], depth - 1), _tree(slope[at:], curve[at:], depth - 1)]


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut on one feature with a cut on the other in each half: gain and values.

    All first cuts are tried together with their best second cuts, since a pair
    may tell nothing until both are made.
    """

    def halved(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, weight = g.cumsum(axis=1)[:, :-1], h.cumsum(axis=1)[:, :-1]
        right, rest = g.sum(axis=1, keepdims=True) - left, h.sum(axis=1, keepdims=True) - weight
        gain = left**2 / (weight + 1.0) + right**2 / (rest + 1.0)
        return gain.max(axis=1), gain.argmax(axis=1) + 1

    best = (0.0, np.zeros_like(slope))
    for turn in (False, True):
        g, h = (slope.T, curve.T) if turn else (slope, curve)
        upper, weight = g.cumsum(axis=0)[:-1], h.cumsum(axis=0)[:-1]
        (above, cut_above), (below, cut_below) = halved(upper, weight), halved(g.sum(axis=0) - upper, h.sum(axis=0) - weight)
        at = int((above + below).argmax())
        gain = float(above[at] + below[at] - g.sum() ** 2 / (h.sum() + 1.0))
        if gain > best[0]:
            values = np.zeros_like(g)
            for rows, cut in ((slice(0, at + 1), cut_above[at]), (slice(at + 1, None), cut_below[at])):
                for columns in (slice(0, cut), slice(cut, None)):
                    values[rows, columns] = -g[rows, columns].sum() / (h[rows, columns].sum() + 1.0)
            best = (gain, values.T if turn else values)
    return best


def fit_additive(values: np.ndarray, labels: np.ndarray, *, rounds: int = 80, rate: float = 0.15, pairs: int = 5) -> AdditiveModel:
    """A model of labels 0 and 1 from rows of feature values, which may be missing."""
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(v[~np.isnan(v)], cuts)) if (~np.isnan(v)).any() else np.zeros(0) for v in values.T]
    mean = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 2) for e in edges])
    bins = model.bins(values)

    def sums(*features: int) -> tuple[np.ndarray, np.ndarray]:
        p = model.score(bins)
        shape = [len(model.tables[k]) for k in features]
        at = np.ravel_multi_index([bins[:, k] for k in features], shape)
        histogram = lambda weights: np.bincount(at, weights, int(np.prod(shape))).reshape(shape)
        return histogram(p - labels), histogram(p * (1 - p))

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            table += rate * _tree(*sums(k), depth=2)
    every = [(i, j) for i in range(len(edges)) for j in range(i)]
    chosen = sorted(every, key=lambda pair: -_pair_tree(*sums(*pair))[0])[:pairs]
    model.pairs = {pair: np.zeros([len(model.tables[k]) for k in pair]) for pair in chosen}
    for _ in range(rounds // 2):
        for pair, table in model.pairs.items():
            table += rate * _pair_tree(*sums(*pair))[1]
    return model


def default_features() -> dict[str, Column]:
    """Features over the columns of ``quality_rules.text_measures``."""
    part = lambda a, b: F.try_divide(F.col(a), F.col(b))
    return {
        "words": F.log1p("n_words"),
        "word_length": part("word_chars", "n_words"),
        "line_length": part("n_words", "n_lines"),
        "symbols": part("n_symbols", "n_words"),
        "letters": part("n_letters", "word_chars"),
        "capitals": part("n_capitals", "n_letters"),
        "repeats": part("n_repeat_words", "n_words"),
        "same_lines": part("n_dup_lines", "n_lines"),
        "variety": part("n_distinct_words", "n_words"),
        "marks": part("n_marks", "word_chars"),
    }


def fit(labelled: DataFrame, features: dict[str, Column], label: str, *, most_rows: int = 50_000) -> AdditiveModel | None:
    """A model learned from about ``most_rows`` rows of ``labelled``, chosen by hash.

    Rows without a label are passed over; without any there is no model.
    """
    rows = labelled.filter(F.col(label).isNotNull())
    share = most_rows / max(1, rows.count())
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    table = chosen.select(*(f.cast("double").alias(n) for n, f in features.items()), F.col(label).cast("double").alias("_y")).toArrow()
    if not table.num_rows:
        return None
    columns = [table.column(n).to_numpy() for n in features]
    return fit_additive(np.stack(columns, axis=1), table.column("_y").to_numpy())


def scored(measures: DataFrame, features: dict[str, Column], model: AdditiveModel | None) -> DataFrame:
    """``measures`` with ``score``, the probability of label 1; 0.5 without a model.

    Missing features have table entries of their own, so every row gets a
    score. Repeated rows get the same one.
    """
    if model is None:
        return measures.withColumn("score", F.lit(0.5))

    @F.arrow_udf("double")
    def add_up(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            values = np.stack([c.to_numpy(zero_copy_only=False).astype("f8") for c in columns], axis=1)
            yield pa.array(model.score(model.bins(values)))

    return measures.withColumn("score", add_up(*(f.cast("double") for f in features.values())))
