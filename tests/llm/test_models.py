"""Learned operators: held-out accuracy on made-up texts, exact parts by brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import ODD, sentences, table
from tideway.llm import language, quality_model, quality_rules, secrets, toxicity

KINDS = {"aa": "ba ko mi tu", "bb": "ren sal vo ñi", "cc": "dra nel ée ouc"}


def test_languages(spark):
    texts = [(i, sentences(i, 3 + i % 90, list(KINDS.values())[i % 3])) for i in range(450)]
    langs = {i: list(KINDS)[i % 3] for i, _ in texts}
    docs = table(spark, texts, langs=langs)
    network = language.fit(docs.filter("doc_id < 300"))
    rows = language.identify(docs.filter("doc_id >= 300"), network).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    odd = language.identify(table(spark, ODD), network).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)
    assert {r["lang_pred"] for r in odd if r["doc_id"] in (1, 2, 3)} == {"und"}
    assert language.fit(table(spark, [])) is None
    assert language.identify(table(spark, ODD), None).filter("lang_pred = 'und'").count() == len(ODD)


def edit_distance(a, b):
    """Letters to leave out, add, change or swap with the next one."""
    last, row = [], list(range(len(b) + 1))
    for i, x in enumerate(a):
        now = [i + 1]
        for j, y in enumerate(b):
            now.append(min(row[j + 1] + 1, now[j] + 1, row[j] + (x != y)))
            if i and j and x == b[j - 1] and a[i - 1] == y:
                now[-1] = min(now[-1], last[j - 1] + 1)
        last, row = row, now
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    terms = [(t.encode(), 1.0) for t in ("dolt", "nitwit", "blockhead", "numbskull", "réeux")]
    lexicon, rng, words = toxicity.LexiconAutomaton(terms), random.Random(1), []
    for _ in range(3000):
        word = list(rng.choice(terms)[0].decode())
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "l", "e", "k"])
            if rng.random() < 0.4:
                word[at : at + 2] = word[at : at + 2][::-1]
        words.append(("".join(word) or "x").encode())
    data = np.frombuffer(b" ".join(words), "u1")
    found, _, edits = lexicon.match(data, *toxicity.word_spans(data))
    want = {}
    for k, word in enumerate(words):
        near = [d for t, _ in terms if (d := edit_distance(word, t)) <= toxicity.edits_allowed(t)]
        want |= {k: min(near)} if near else {}
    assert dict(zip(found.tolist(), edits.tolist())) == want


def test_stems_match_whatever_follows():
    lexicon = toxicity.LexiconAutomaton([(b"nit*", 1.0), (b"nitwit", 2.0), (b"dolt*", 1.0)])
    words = [b"nit", b"nitpick", b"nitwot", b"ni", b"knit", b"doltish", b"dalt", b"nitwit"]
    data = np.frombuffer(b" ".join(words), "u1")
    found, terms, edits = lexicon.match(data, *toxicity.word_spans(data))
    assert [words[k] for k in found] == [b"nit", b"nitpick", b"nitwot", b"doltish", b"nitwit"]
    assert terms.tolist() == [0, 0, 0, 2, 0] and not edits.any()
    ranked = [(t, 1.0) for t in (b"dolt", b"nitw*", b"nit*", b"nitwit", b"nitwi*", b"nit", b"do*")]
    assert [t for t, _ in toxicity.without_covered(ranked)] == [b"dolt", b"nitw*", b"nitwit", b"nit", b"do*"]


def test_states_are_few_enough_and_can_be_found_again(monkeypatch):
    monkeypatch.setattr(toxicity, "MOST_STATES", 40)
    lexicon = toxicity.LexiconAutomaton([(b"blockhead", 1.0), (b"numbskull", 1.0)])
    words = [b"blokchead", b"numbskul", b"other", b"blockheads"]
    data = np.frombuffer(b" ".join(words * 50), "u1")
    results = [lexicon.match(data, *toxicity.word_spans(data))[2].tolist() for _ in range(3)]
    assert results[0] == results[1] == results[2] == [1, 1, 1] * 50


def test_misspelled_forms_of_a_learned_stem_are_found(spark):
    forms = "nitwit nitwits nitwitted nitwittery nitwitish nitwitly nitwitness".split()
    rng, texts = random.Random(6), []
    for i in range(400):
        words = sentences(i, 80).split(" ")
        for _ in range(6 * (i % 4 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(forms))
        texts.append((i, " ".join(words)))
    marks = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int")
    model = toxicity.fit(table(spark, texts), marks)
    assert any(t.endswith(b"*") for t, _ in model.lexicon.terms)
    data = np.frombuffer(b"niwtits nitwts nitwhit plain", "u1")
    assert model.lexicon.match(data, *toxicity.word_spans(data))[0].tolist() == [0, 1, 2]


def test_quoted_terms_count_less():
    lexicon = toxicity.LexiconAutomaton([(b"nitwit", 2.0)])
    abuse, quote = toxicity.match_sums([b"you are a nitwit", b'he said "nitwit" was the word used'], lexicon)
    assert abuse[0] > 2 and quote[0] < 0.5 and quote[2] > 1


def test_toxicity(spark):
    rng, texts, labels = random.Random(5), [], []
    for i in range(500):
        words = sentences(i, 120).split(" ")
        if i % 4 == 0:
            for _ in range(6):
                words.insert(rng.randrange(len(words)), rng.choice(["nitwit", "blockhead", "numbskull", "Dimwit!"]))
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = table(spark, texts)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs, marks.filter("doc_id < 350"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.scored(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(t) for i, t in labels if i >= 350)
    odd = toxicity.scored(table(spark, ODD + [(9, "blokhead numbskul blockhead, you nitwitt dimwit")]), model).collect()
    assert {r["doc_id"] for r in odd if r["score"] >= 0.5} == {9} and len(odd) == len(ODD) + 1
    assert toxicity.fit(docs, marks.filter("toxic = 0")) is None


def measures_of(text):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text or "") if w]
    seen, twice = {}, set()
    for k in range(len(words) - 7):
        seen.setdefault(tuple(words[k : k + 8]), []).append(k)
    for places in seen.values():
        if len(places) > 1:
            twice |= {k + j for k in places for j in range(8)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(twice)


def junk(i):
    """Three kinds of low quality: symbols, capitals, one word over and over."""
    words = sentences(i, 80).split()
    return [" ".join(w + "***" for w in words), "!! ".join(words).upper(), " ".join(w for w in words[:4] for _ in range(30))][i % 3]


def test_rules_and_quality_model(spark):
    texts = [(i, junk(i) if i % 5 == 0 else sentences(i, 40 + i % 200)) for i in range(600)]
    odd = [(1000 + k, t) for k, (_, t) in enumerate(ODD)]
    docs = table(spark, texts + odd)
    rows = {r["doc_id"]: r for r in quality_rules.filter_by_rules(docs).collect()}
    for i, t in texts + odd:
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measures_of(t), i
    assert sum(rows[i]["kept"] == (i % 5 != 0) for i, _ in texts) >= 0.97 * len(texts)
    assert quality_rules.filter_by_rules(table(spark, [])).count() == 0

    measures = quality_rules.text_measures(docs)
    labelled = measures.filter("doc_id < 400").withColumn("good", (F.col("doc_id") % 5 != 0).cast("int"))
    features = quality_model.default_features()
    model = quality_model.fit(labelled, features, "good")
    scores = {r["doc_id"]: r["score"] for r in quality_model.scored(measures, features, model).collect()}
    assert len(scores) == len(texts) + len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 5 != 0) for i in range(400, 600)) >= 195


def test_pairs_catch_what_single_features_cannot():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_additive(x[:3000], y[:3000], rounds=40)
    assert ((model.score(model.bins(x[3000:])) > 0.5) == y[3000:]).mean() > 0.95


def test_secrets(spark):
    # Made-up keys and look-alikes.
    rng, texts = random.Random(4), []
    for i in range(240):
        key = "".join(rng.choices("0123456789abcdef", k=40))
        issued = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
        number = "".join(rng.choices("0123456789", k=16))
        texts.append((i, [f'token = "{key}" in', f"with {issued} at", f"card {number} of", f"see /docs/example/page{i}/index of"][i % 4]))
    rows = secrets.scan(table(spark, texts + [(1000 + k, t) for k, (_, t) in enumerate(ODD[:6])])).collect()
    assert {r["doc_id"] for r in rows if r["secret"]} == {i for i, _ in texts if i % 4 < 2}
    assert secrets.scan(table(spark, [(1, None)])).count() == 0


def test_short_values_of_secret_names_are_candidates(spark):
    # Made-up credentials.
    texts = [(1, 'password = "hunter2!" here'), (2, "set db_pwd=S3cr.et~Value!9, then"), (3, "the password is long"), (4, "no = hunter2!")]
    found = {r["doc_id"]: r["value"] for r in secrets.candidates(table(spark, texts)).collect()}
    assert found == {1: "hunter2!", 2: "S3cr.et~Value!9,"}


def test_a_rare_secret_is_judged_among_many_numbers(spark):
    # Made-up numbers and keys.
    rng = random.Random(8)
    texts = [(i, "order " + "".join(rng.choices("0123456789", k=16))) for i in range(5_000)]
    texts += [(9_000 + k, "with AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))) for k in range(2)]
    found = secrets.candidates(table(spark, texts))
    rows = secrets.judge(found, secrets.labels_by_format(), most_labelled=100).collect()
    assert len(rows) == 5_002 and all(r["score"] is not None for r in rows)
    assert {r["doc_id"] for r in rows if r["score"] >= 0.5} == {9_000, 9_001}
