"""Toxicity scores from a lexicon that is matched with misspellings and in context.

The lexicon's terms form a trie. A Levenshtein automaton runs over the whole
trie at once: a state holds the trie nodes that a word may have reached and
the edits spent on the way, so one pass over a word finds every term within
its edit limit. All words of a block of text take their steps together.

A match is weighed by the words around it. Quotation marks and reporting words
speak for a quotation, the second person for abuse. The terms are learned from
labelled texts, as is how the sums of a text's matches make up its score.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.common import lower_ascii, saved, words

BLOCK_BYTES = 2_000_000
NEAR_WORDS = 6
PUNCTUATION = string.punctuation.encode()
# Words that report what others said, in the languages the corpus has most of.
REPORTING = re.compile(
    rb"\b(said|says|called|calls|quote[ds]?|wrote|word|term|phrase|slur|insult|reported|"
    rb"dit|mot|terme|sagte|wort|begriff|dijo|palabra)\b"
)
SECOND_PERSON = re.compile(rb"\b(you|your|youre|you're|u|ur|tu|toi|vous|du|dich|dein|ihr|eres|usted)\b")
OPENING = re.compile("[\"“„«‘]|(?<!\\w)'".encode())
CLOSING = re.compile("[\"”“»’]|'(?!\\w)".encode())
DEAD, UNKNOWN = 0, -1
# States that are kept from one block of text to the next.
MOST_STATES = 100_000
SWAPPED = 1 << 40
# Ends a term that stands for every word that starts with it.
STEM = b"*"


def edits_allowed(term: bytes) -> int:
    """Misspellings that a term may have: none up to four letters or in a stem, one up to eight, else two."""
    return 0 if term.endswith(STEM) else (len(term) > 4) + (len(term) > 8)


@dataclass
class LexiconAutomaton:
    """All words within the edit limits of ``terms`` (lower case, with weights).

    An edit is a letter left out, added, changed or swapped with the next one.
    A term that ends in ``*`` is a stem: whatever follows it in a word is free.
    A state holds such a term as ``~number`` from there on, and a swap of which
    one letter is still to come as ``SWAPPED`` plus the node it leads to. States are found when first needed and kept in a table of state by byte.
    ``accepts`` has the term and the edits of a word that ends in a state.
    """

    terms: list[tuple[bytes, float]]
    children: list[dict[int, int]] = field(default_factory=lambda: [{}])
    limits: list[int] = field(default_factory=lambda: [0])
    entered_by: list[int] = field(default_factory=lambda: [0])
    parents: list[int] = field(default_factory=lambda: [0])
    ends: dict[int, int] = field(default_factory=dict)
    stems: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for number, (term, _) in enumerate(self.terms):
            node, limit = 0, edits_allowed(term)
            self.limits[0] = max(self.limits[0], limit)
            for byte in term.removesuffix(STEM):
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.limits.append(0)
                    self.entered_by.append(byte)
                    self.parents.append(node)
                node = self.children[node][byte]
                self.limits[node] = max(self.limits[node], limit)
            (self.stems if term.endswith(STEM) else self.ends)[node] = number
        used = sorted({b for term, _ in self.terms for b in term.removesuffix(STEM)})
        self.kinds = np.zeros(256, "u1")
        self.kinds[used] = np.arange(1, len(used) + 1)
        self.bytes_of = [None, *used]
        self._clear()

    def _clear(self) -> None:
        """Forget all states but the first."""
        self.states: dict[frozenset, int] = {frozenset(): DEAD}
        self.members: list[dict[int, int]] = [{}]
        self.accepts = np.full((1024, 2), -1)
        self.table = np.full((1024, len(self.bytes_of)), UNKNOWN)
        self.table[DEAD] = DEAD
        self.start = self._state(self._closed({0: 0}))

    def _closed(self, reached: dict[int, int]) -> dict[int, int]:
        """``reached`` with the nodes that skipping letters of a term leads to, and the stems found."""
        queue = [(node, edits) for node, edits in reached.items() if 0 <= node < SWAPPED]
        while queue:
            node, edits = queue.pop()
            for child in self.children[node].values():
                if edits < self.limits[child] and edits + 1 < reached.get(child, 99):
                    reached[child] = edits + 1
                    queue.append((child, edits + 1))
        return reached | {~self.stems[node]: 0 for node, edits in reached.items() if node in self.stems and not edits}

    def _state(self, reached: dict[int, int]) -> int:
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(reached)
            done = [(e, self.ends[n]) for n, e in reached.items() if n in self.ends and e <= edits_allowed(self.terms[self.ends[n]][0])]
            done += [(0, ~n) for n in reached if n < 0]
            best = min(done, default=(-1, -1))
            if len(self.members) > len(self.table):
                self.accepts = np.vstack([self.accepts, np.full_like(self.accepts, -1)])
                self.table = np.vstack([self.table, np.full_like(self.table, UNKNOWN)])
            self.accepts[len(self.members) - 1] = best[1], best[0]
        return self.states[key]

    def _step(self, state: int, kind: int) -> int:
        """The state that a byte of ``kind`` leads to."""
        reached = {node: 0 for node in self.members[state] if node < 0}
        read = self.bytes_of[kind]
        for node, edits in self.members[state].items():
            if node < 0:
                continue
            if node >= SWAPPED:
                child = node - SWAPPED
                if read == self.entered_by[self.parents[child]] and edits < reached.get(child, 99):
                    reached[child] = edits
                continue
            if edits < self.limits[node]:
                reached[node] = min(edits + 1, reached.get(node, 99))
            for byte, child in self.children[node].items():
                cost = edits + (byte != read)
                if cost <= self.limits[child] and cost < reached.get(child, 99):
                    reached[child] = cost
                after = self.children[child].get(read)
                if after is not None and byte != read and edits < self.limits[after]:
                    reached[SWAPPED + after] = min(edits + 1, reached.get(SWAPPED + after, 99))
        return self._state(self._closed(reached))

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the words that match, with term and edits. All words move one byte a turn."""
        if len(self.members) > MOST_STATES:
            self._clear()
        state, alive, at = np.full(len(starts), self.start), np.arange(len(starts)), starts.copy()
        while len(alive):
            alive = alive[(at[alive] < ends[alive]) & (state[alive] != DEAD)]
            kinds = self.kinds[data[at[alive]]]
            after = self.table[state[alive], kinds]
            new = after == UNKNOWN
            if new.any():
                for s, k in set(zip(state[alive][new].tolist(), kinds[new].tolist())):
                    found = self._step(s, k)
                    self.table[s, k] = found
                after = self.table[state[alive], kinds]
            state[alive] = after
            at[alive] += 1
        hit = np.flatnonzero(self.accepts[state, 0] >= 0)
        return hit, *self.accepts[state[hit]].T


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, without punctuation at either end."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, blank, True]))
    starts, ends = edges[::2].copy(), edges[1::2].copy()
    mark = np.zeros(256, bool)
    mark[list(PUNCTUATION)] = True
    for side, step, byte in ((starts, 1, starts), (ends, -1, ends - 1)):
        left = np.arange(len(starts))
        while len(left):
            left = left[starts[left] < ends[left]]
            place = side[left] if step > 0 else side[left] - 1
            left = left[mark[data[place]]]
            side[left] += step
    return starts, ends


def quotation(before: bytes, after: bytes) -> float:
    """How much the words around a match speak for a quotation, 0 to 1."""
    marked = bool(OPENING.search(before)) and bool(CLOSING.search(after))
    return min(1.0, 0.6 * marked + 0.5 * bool(REPORTING.search(before) or REPORTING.search(after)))


def match_sums(texts: list[bytes], lexicon: LexiconAutomaton) -> np.ndarray:
    """Per text: weight of exact, misspelled and quoted matches, and matches per word."""
    sums = np.zeros((len(texts), 4))
    low = b"\n".join(texts).lower()
    data = np.frombuffer(low, "u1")
    starts, ends = word_spans(data)
    limits = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(limits, starts, "right")
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    for word, term, edits in zip(*(x.tolist() for x in lexicon.match(data, starts, ends))):
        text = owner[word]
        a, b = max(first[text], word - NEAR_WORDS), min(first[text] + count[text] - 1, word + NEAR_WORDS)
        text_end = limits[text] - 1
        before = low[max(starts[a] - 1, limits[text] - 1 - len(texts[text])) : starts[word]]
        after = low[ends[word] : min(ends[b] + 1, text_end)]
        quoted = quotation(before, after)
        weight = lexicon.terms[term][1] * (1.5 if SECOND_PERSON.search(before) or SECOND_PERSON.search(after) else 1.0)
        sums[text, 1 if edits else 0] += weight * (1 - quoted)
        sums[text, 2] += weight * quoted
        sums[text, 3] += (1 - quoted) / count[text]
    return sums


def inputs(sums: np.ndarray) -> np.ndarray:
    """What the final score is computed from."""
    return np.column_stack([np.log1p(sums[:, :3]), np.minimum(1, 20 * sums[:, 3]), np.ones(len(sums))])


def fit_weights(sums: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, in which no match may lower a score.

    An input that would do so is left out and the others are fitted again.
    """
    x, used = inputs(sums), [0, 1, 2, 3, 4]
    while True:
        part, w = x[:, used], np.zeros(len(used))
        for _ in range(steps):
            p = 1 / (1 + np.exp(-part @ w))
            curve = (part * (p * (1 - p))[:, None]).T @ part + 0.1 * np.eye(len(w))
            w -= np.linalg.solve(curve, part.T @ (p - labels) + 0.1 * w)
        wrong = [k for k, v in zip(used, w) if v < 0 and k < 4]
        if not wrong:
            return np.bincount(used, w, x.shape[1])
        used = [k for k in used if k not in wrong]


@dataclass
class ToxicityModel:
    lexicon: LexiconAutomaton
    weights: np.ndarray

    def score(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-inputs(sums) @ self.weights))


def learn_terms(
    labelled: DataFrame, *, most_terms: int = 300, stem_letters: tuple[int, int] = (4, 10), least_endings: int = 5
) -> list[tuple[bytes, float]]:
    """Terms of ``labelled`` (text, toxic) that mark toxic texts, with their weights.

    A term is a word or a stem: the first ``stem_letters`` (least, most) of
    words that go on in at least ``least_endings`` ways in toxic texts. It counts
    once for every different word and the word before it, so that many copies
    of one text do not make its words look common. Its weight is the log of how
    many times as often it is found in toxic texts, less three standard errors,
    so that a term seen by chance does not count.
    """
    bare = lambda word: F.regexp_replace(word, r"^\p{Punct}+|\p{Punct}+$", "")
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (int(x or 0) for x in totals)
    share = lambda n, of: (F.col(n) + 0.5) / (of + 1)
    weight = F.log(share("bad", toxic) / share("good", clean)) - 3 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    pairs = F.transform("w", lambda w, k: F.struct(w.alias("word"), F.coalesce(F.get("w", k - 1), F.lit("")).alias("before")))
    least, most = stem_letters
    lengths = F.filter(F.array(*map(F.lit, range(least, most + 1))), lambda n: n <= F.char_length("word"))
    stems = F.transform(lengths, lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit(STEM.decode())))
    rows = (
        labelled.select("toxic", words(lower_ascii(F.col("text"))).alias("w"))
        .select("toxic", F.explode(pairs).alias("pair"))
        .select("toxic", bare("pair.word").alias("word"), "pair.before")
        .filter(F.char_length("word") > 2)
        .distinct()
        .select("toxic", "word", F.explode(F.concat(F.array("word"), stems)).alias("term"))
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("bad"),
            F.sum(1 - F.col("toxic")).alias("good"),
            F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("word"))).alias("endings"),
        )
        .filter((F.col("bad") >= 3) & (~F.endswith("term", F.lit(STEM.decode())) | (F.col("endings") >= least_endings)))
        .select("term", weight.alias("weight"), "bad")
        .filter("weight > 0.5")
        .orderBy(F.desc(F.col("weight") * F.col("bad")), F.desc(F.char_length("term")), "term")
        .limit(most_terms)
        .collect()
    )
    return without_covered([(r["term"].encode(), r["weight"]) for r in rows])


def without_covered(terms: list[tuple[bytes, float]]) -> list[tuple[bytes, float]]:
    """``terms``, best first, without the stems that a better stem covers or is covered by.

    Words stay beside the stem that covers them, as only words may be misspelled.
    """
    kept, stems = [], ()
    for term, weight in terms:
        if term.endswith(STEM):
            stem = term.removesuffix(STEM)
            if stem.startswith(stems) or any(better.startswith(stem) for better in stems):
                continue
            stems += (stem,)
        kept.append((term, weight))
    return kept


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a batch in blocks of about ``BLOCK_BYTES``; null texts are empty."""
    block, size = [], 0
    for text in texts.cast(pa.binary()):
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def fit(
    docs: DataFrame, labels: DataFrame, *, most_texts: int = 8000, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> ToxicityModel | None:
    """A model learned from about ``most_texts`` texts of each label, chosen by hash.

    The choice falls on rows of ``labels``, so that only the chosen texts leave
    their place. Rows without text or label are passed over. Without both
    labels, or any term that tells them apart, there is no model.
    """
    marked = labels.select(labels[doc_id].alias("id"), labels[toxic].cast("int").alias("toxic")).dropna()
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("toxic") == 1, most_texts / counts[1]).otherwise(most_texts / counts[0])
    chosen = marked.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text")).dropna()
    sample = saved(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "toxicity-sample")
    terms = learn_terms(sample)
    if not terms:
        return None

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = LexiconAutomaton(terms)
        for batch in batches:
            found = np.concatenate([match_sums(block, lexicon) for block in _blocks(batch.column(0))])
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column(1)], ["a", "b", "c", "d", "toxic"])

    table = sample.mapInArrow(sums, "a double, b double, c double, d double, toxic int").toArrow()
    values = np.column_stack([c.to_numpy() for c in table.columns])
    return ToxicityModel(LexiconAutomaton(terms), fit_weights(values[:, :4], values[:, 4]))


def scored(docs: DataFrame, model: ToxicityModel | None, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id and ``score``, the probability that it is toxic.

    Whole texts are matched. Null and empty texts score as texts without a
    match; without a model every score is 0. Repeated rows score alike. Other
    columns are not read.
    """
    if model is None:
        return docs.select(docs[doc_id].alias("doc_id"), F.lit(0.0).alias("score"))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([model.score(match_sums(block, model.lexicon)) for block in _blocks(batch)]))

    return docs.select(docs[doc_id].alias("doc_id"), score(docs[text]).alias("score"))
