"""The random field against summing over every path, and accuracy on held-out texts."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from cartwright.llm.language import features, forward_backward, identify_language, labelled_sample, predict, train


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    weight = {p: np.exp(sum(scores[t, y] for t, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in product(range(3), repeat=5)}
    expected = np.zeros((5, 3))
    pairs = np.zeros((3, 3))
    for p, w in weight.items():
        for t, y in enumerate(p):
            expected[t, y] += w
        for a, b in zip(p, p[1:]):
            pairs[a, b] += w
    belief, transitions = forward_backward(scores, moves, np.array([0, 5]))
    assert np.allclose(belief, expected / sum(weight.values()), atol=1e-5)
    assert np.allclose(transitions, pairs / sum(weight.values()), atol=1e-4)


def test_switched_text_is_labelled_by_its_larger_part():
    english, german = "the house is here and they were with that thing", "das haus ist hier und sie waren nicht mit einem ding"
    model = train([("en", english), ("de", german)] * 30)
    assert predict(model, [f"{english} {english} {german}", f"{german} {german} the", None, "12 !?", "×"])[0] == ["en", "de", "und", "und", "und"]
    assert len(features(["", None, " a "]).single) == 1


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = identify_language(docs).filter("held_out and lang_pred <> 'und'").select((F.col("row.lang") == F.col("lang_pred")).cast("int").alias("right"))
    assert rows.agg(F.avg("right")).first()[0] > 0.97


def test_odd_rows(make_docs, odd_texts):
    rows = identify_language(make_docs(odd_texts, lang=["en", None, "fr"] * 7)).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.row.text or ""))) and 0 <= r.score <= 1
    assert identify_language(make_docs([])).count() == 0
    assert {r.lang_pred for r in identify_language(make_docs(["a b"], lang=[None])).collect()} == {"und"}


def test_copies_and_long_texts_do_not_crowd_out_the_sample(make_docs):
    english, german = "the house is here and they were with that thing", "das haus ist hier und sie waren nicht mit einem ding"
    several = [f"{english} number {k}" for k in range(30)] + [f"{german} nummer {k}" for k in range(30)]
    long = " ".join(f"w{k}" for k in range(10_000))
    texts = [english] * 3000 + several + [long, "x" * 5000]
    docs = make_docs(texts, lang=["en"] * 3030 + ["de"] * 30 + ["long"] * 2)
    sample = labelled_sample(docs, texts=20, words=50)
    by_lang = {lang: [t for name, t in sample if name == lang] for lang in ("en", "de", "long")}
    assert [len(x) for x in by_lang.values()] == [20, 20, 2] and len(set(by_lang["en"])) == 20
    words = next(t for t in by_lang["long"] if t[0] == "w").split()
    assert len(words) == 50 and words[0] == "w0" and words[-1] == "w9999" and "w5000" in words
    assert {lang for lang, _ in labelled_sample(docs, languages=1)} == {"en"}
    assert predict(train(labelled_sample(docs.filter("lang <> 'long'"))), [english, german])[0] == ["en", "de"]
