"""Source comparison, whitening and text probabilities against plain versions,
on texts and vectors made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from clicklake.llm import divergence
from clicklake.llm.language_model import fit_language_model, score_texts
from clicklake.llm.perfect_hash import build, string_hashes
from clicklake.llm.whitening import whiten


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_perfect_hash_numbers_its_keys_only():
    keys = pa.array([f"key{i}é" for i in range(5000)], pa.large_string())
    others = pa.array(["", "key", None, "key5000é"], pa.large_string())
    made = build(keys)
    found = made.find(keys, string_hashes(keys))
    assert sorted(found) == list(range(5000)) and made.keys.take(pa.array(found)).equals(keys)
    assert (made.find(others, string_hashes(others)) == -1).all()


def plain_comparison(rows, least, top):
    term = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    documents, counts, out = {}, {}, []
    for text, lang, source in rows:
        found = term.findall(lower(text))
        documents.setdefault(lang or "", Counter()).update(set(found))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
    for lang, sources in counts.items():
        terms = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            whole = sum(count[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 5) // whole for t in terms}

        every, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = {o: sum(abs(own[s][t] - own[o][t]) for t in terms) for o in sources if o != s}
            more = {t: own[s][t] - every[t] for t in terms if sources[s][t] and own[s][t] > every[t]}
            for part, values, last in (("pair", pairs, None), ("term", more, top)):
                ranked = sorted(values, key=lambda i: (-values[i], i.encode()))[:last]
                out += [(lang, s, part, i, values[i], rank + 1) for rank, i in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_source_comparison_equals_a_plain_one(spark, monkeypatch, small):
    if small:  # several shards, passes, blocks and early sends
        for name, size in {"SHARD": 20, "TERMS_A_PASS": 50, "SLOTS": 100, "CELLS": 90}.items():
            monkeypatch.setattr(divergence, name, size)
    random = np.random.default_rng(2)
    words = ["Une", "été", "2x3", "don't", "\x00", "ß", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150))]
    rows = [(" ".join(random.choice(words, int(random.integers(60)))), str(random.choice(["en", "de"])), f"s{min(6, int(random.integers(12)))}") for _ in range(300)]
    rows += [(None, "en", None), ("", None, "empty"), ("été " * 5000, "fr", "one"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, value string").repartition(4)
    assert sorted(map(tuple, divergence.compare_sources(table, 5, 10).collect())) == plain_comparison(rows, 5, 10)
    assert divergence.compare_sources(table.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [1, 1e6])
def test_whitening_equals_a_plain_one(spark, spread):
    random = np.random.default_rng(3)
    points = random.normal(size=(400, 20)) * np.linspace(1, 3, 20) * spread
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(7, points[7].tolist()), (None, points[8].tolist())]
    odd = [(900, None), (901, [None] * 20), (902, [float("inf")] * 20), (903, [1.0]), (904, [float("nan")] * 20)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, n int").repartition(3)
    found = whiten(table, 5).toPandas()
    whole = np.floor(64 * points).astype(int).astype(object) + 1_000_000
    n, sums = len(points), whole.sum(axis=0)
    centred = ((n * whole - sums) / n).astype(float)
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    expected = centred @ directions[:, :5] / np.sqrt(variances[:5])
    assert len(found) == 5 * len(rows) and set(found.n) == {n} and found.identity_error.max() < 1e-9
    one = found[found.vec_id < 400].drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(one.whitened.to_numpy().reshape(-1, 5)), np.abs(expected), atol=1e-8)
    assert np.allclose(one.explained[:5], variances[:5] / variances.sum())
    assert [int(d) for d in one.deviation[::5]] == [int(((n * x - sums) ** 2).sum()) for x in whole]
    assert whiten(table.limit(0)).count() == 0 and whiten(table.where("vec_id = 5")).count() == 0


def test_text_probabilities(spark):
    random = np.random.default_rng(4)
    tongues = [[f"{'ab'[k]}{i}{'xy'[k]}{'xy'[k]}{i % 5}" for i in range(200)] for k in (0, 1)]
    texts = [" ".join(random.choice(tongues[i % 2], 80)) for i in range(1500)] + [None, "", " New\tWORDS a1xx1 ", "long " * 20_000, texts_end := "a1xx1"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(4)
    learned = [t for i, t in enumerate(texts) if i % 10]
    tokens = lambda t: [*re.findall("[^\x20\x09-\x0D]+", lower(t)), None]
    counts = Counter(w for t in learned for w in tokens(t))
    whole, words = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in score_texts(table, fit_language_model(table.where("doc_id % 10 != 0"))).collect()}
    assert len(found) == len(texts) and found[len(texts) - 1].n_tokens == len(tokens(texts_end))
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in counts for w in own), whole)
        assert np.isclose(found[i].base_score, sum(log10((counts[w] + 0.1) / (whole + 0.1 * (words + 1))) for w in own))
    # The words before tell which of the two made-up languages a text is in.
    held = [found[i] for i in range(0, 1500, 10)]
    assert sum(r.score - r.base_score for r in held) > 0.15 * sum(r.n_tokens for r in held)
    unseen = score_texts(table, fit_language_model(table.limit(0))).where("n_known = 0 and score <= 0 and base_score <= 0")
    assert unseen.count() == len(texts)
