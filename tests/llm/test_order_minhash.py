"""Order MinHash: edited texts exactly, and likeness that follows edits and order."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from cartwright.llm.order_minhash import edited_fingerprints, likeness, with_fingerprint


def test_edited_texts_and_equal_fingerprints(make_docs, odd_texts):
    rows = edited_fingerprints(make_docs(odd_texts)).collect()
    texts = [t or "" for t in odd_texts]
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        half = len(t) // 2
        edited = t[: len(t) - half] + texts[i - 1][:half]
        assert by_id[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_id[i].n_chars == len(t) and 0 <= by_id[i].near_edited <= 1 and 0 <= by_id[i].near_next <= 1
    prints = {}
    assert all(prints.setdefault(t, by_id[i].fingerprint) == by_id[i].fingerprint for i, t in enumerate(texts))
    assert by_id[18].near_next == 1
    assert edited_fingerprints(make_docs([])).count() == 0


def test_likeness_falls_with_edits_and_with_moved_text(spark):
    words = [f"w{random.Random(3).random()}{i}" for i in range(600)]
    few, many = list(words), list(words)
    for i in range(0, 600, 100):
        few[i] = "new"
    for i in range(0, 600, 10):
        many[i] = "new"
    moved = [w for k in random.Random(4).sample(range(60), 60) for w in words[10 * k : 10 * k + 10]]
    table = spark.createDataFrame([(" ".join(words), " ".join(x)) for x in (words, few, many, moved)], "a string, b string")
    near = [r[0] for r in with_fingerprint(with_fingerprint(table, "a", "x"), "b", "y").select(likeness("x", "y")).collect()]
    assert near[0] == 1 and near[0] > near[1] > near[2] and near[3] < 0.6


def test_likeness_of_short_texts_falls_when_their_halves_are_swapped(spark):
    draw = random.Random(6)
    texts = [[f"w{draw.randrange(10**6)}" for _ in range(60)] for _ in range(40)]
    table = spark.createDataFrame([(" ".join(t), " ".join(t[30:] + t[:30])) for t in texts], "a string, b string")
    near = with_fingerprint(with_fingerprint(table, "a", "x"), "b", "y").agg(F.avg(likeness("x", "y")), F.min(F.size("x"))).first()
    assert near[0] < 0.55 and near[1] >= 60
