"""Language identification by a small convolutional network over bytes.

A text is cut into windows of a fixed number of bytes. Filters of several
widths slide over a window; each filter's highest answer goes into a softmax
over the languages. The text's languages are the means over its windows,
weighted by their length. The network is trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 512
WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOWS_AT_ONCE = 16


@dataclass
class ByteNetwork:
    """``filters[w][j]`` has, for each byte, what it adds to the filters of width w at place j."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest answer of every filter in each window, and where it starts."""
        n, length = windows.shape
        best, places = [], []
        for width, table in self.filters.items():
            answers = table[0][windows[:, : length - width + 1]]
            for j in range(1, width):
                answers += table[j][windows[:, j : length - width + 1 + j]]
            at = answers.argmax(axis=1)
            best.append(np.take_along_axis(answers, at[:, None], axis=1)[:, 0])
            places.append(at)
        return np.concatenate(best, axis=1), np.concatenate(places, axis=1)

    def highest(self, windows: np.ndarray) -> np.ndarray:
        """Highest answer of every filter in each window."""
        length, best = windows.shape[1], []
        for width, table in self.filters.items():
            answers = table[0].take(windows[:, : length - width + 1], axis=0)
            for j in range(1, width):
                answers += table[j].take(windows[:, j : length - width + 1 + j], axis=0)
            best.append(answers.max(axis=1))
        return np.concatenate(best, axis=1)

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        x = np.maximum(pooled, 0) @ self.output + self.bias
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)


def cut(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over whole texts, padded with zero bytes; the text and the length of each."""
    counts = np.array([-(-len(t) // window) for t in texts], "i8")
    owner = np.repeat(np.arange(len(texts)), counts)
    padded = b"".join(t.ljust(n * window, b"\0") for t, n in zip(texts, counts.tolist()))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    length = np.minimum(window, np.array([len(t) for t in texts], "i8")[owner] - place * window)
    return np.frombuffer(padded, "u1").reshape(-1, window), owner, length


def train(texts: list[bytes], labels: list[str], *, epochs: int = 12, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """A network fitted to labelled texts, of which it sees the first ``WINDOW`` bytes each.

    Some windows are shortened at random, so that short texts are known too.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    kinds = np.searchsorted(languages, labels)
    windows = np.stack([np.frombuffer(t[:WINDOW].ljust(WINDOW, b"\0"), "u1") for t in texts])
    total = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype("f4") for w in WIDTHS},
        rng.normal(0, 0.3, (total, len(languages))).astype("f4"),
        np.zeros(len(languages), "f4"),
    )
    weights = [*net.filters.values(), net.output, net.bias]
    speed, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            x = windows[rows].copy()
            short = rng.random(len(rows)) < 0.4
            x[short[:, None] & (np.arange(WINDOW) >= rng.integers(8, WINDOW, len(rows))[:, None])] = 0
            pooled, places = net.pooled(x)
            error = net.softmax(pooled)
            error[np.arange(len(rows)), kinds[rows]] -= 1
            error /= len(rows)
            back = (error @ net.output.T) * (pooled > 0)
            slopes = []
            for k, (width, table) in enumerate(net.filters.items()):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                slope = np.zeros_like(table)
                for j in range(width):
                    seen = np.take_along_axis(x, places[:, part] + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)), back[:, part])
                slopes.append(slope)
            slopes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
            step += 1
            for w, m, v, g in zip(weights, speed, spread, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit(labelled: DataFrame, *, per_language: int = 1500, text: str = "text", lang: str = "lang") -> ByteNetwork | None:
    """A network learned from about ``per_language`` texts of each language.

    Texts are chosen by their hash, and of each a piece at a place given by
    the hash is used. Rows without language or text are passed over; without
    any labelled text there is no network.
    """
    seen = labelled.select(labelled[lang].alias("lang"), labelled[text].alias("text")).filter("lang is not null and text rlike '\\\\p{L}'")
    counts = {r["lang"]: r["count"] for r in seen.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    mark = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.char_length("text") - WINDOW))
    rows = (
        seen.filter(mark < share[F.col("lang")] * (1 << 20))
        .select("lang", F.substring("text", start.cast("int") + 1, F.lit(WINDOW)).alias("text"))
        .orderBy("lang", "text")
        .collect()
    )
    return train([r["text"].encode() for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, network: ByteNetwork | None, *, text: Column | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (its probability, 0 to 1).

    Every byte of a text is looked at. Texts that are null or have no letter
    are ``und`` with score 0, as is everything without a network. Columns of
    ``docs`` with these names are replaced; the others pass through.
    """
    body = docs["text"] if text is None else text
    found = "struct<lang_pred:string,score:double>"

    @F.arrow_udf(found)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for at in range(0, len(batch), 128):
                texts = batch.slice(at, 128).cast(pa.binary()).to_pylist()
                windows, owner, length = cut([t or b"" for t in texts])
                votes = np.zeros((len(texts), len(network.languages)))
                for k in range(0, len(windows), WINDOWS_AT_ONCE):
                    part = slice(k, k + WINDOWS_AT_ONCE)
                    np.add.at(votes, owner[part], network.softmax(network.highest(windows[part])) * length[part, None])
                votes /= np.maximum(votes.sum(axis=1, keepdims=True), 1e-9)
                best = votes.argmax(axis=1).tolist()
                names += [network.languages[k] if t else UNKNOWN for k, t in zip(best, texts)]
                scores += votes.max(axis=1).tolist()
            yield pa.StructArray.from_arrays([pa.array(names), pa.array(scores, "float64")], ["lang_pred", "score"])

    if network is None:
        guess = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        guess = classify(F.when(body.rlike(r"\p{L}"), body))
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*(docs[c] for c in columns), guess.alias("_language")).select(*columns, "_language.*")
