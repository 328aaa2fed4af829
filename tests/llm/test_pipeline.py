"""The corpus pipeline from end to end on a small made-up table."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(make_docs, tmp_path):
    draw = random.Random(1)
    text = lambda n: " ".join(draw.choice("aeiou") + str(draw.randrange(10**6)) + draw.choice("klmn") for _ in range(n))
    shared, copy = text(60), text(80)
    texts = [None, "", "123", copy, copy, *(text(50) + "\n" + shared for _ in range(5)), *(text(100) for _ in range(30)), shared]
    make_docs(texts, source=["a" if i % 2 else None for i in range(len(texts))]).write.parquet(f"{tmp_path}/documents.parquet")
    spark = make_docs([]).sparkSession
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["language identification"]) == set(range(3, len(texts)))
    assert set(kept["near duplicates"]) == set(range(3, len(texts))) - {4}
    assert len(texts) - 1 not in kept["repeated passages"]
    assert all(shared not in t and len(t.split()) >= 49 for t in kept["repeated passages"].values())
    assert corpus_pipeline.run(spark, str(tmp_path)).filter("length > 1024 or offset + length > 1024").count() == 0


def test_near_duplicates_with_null_and_repeated_ids(make_docs):
    draw = random.Random(2)
    a, b, c, d, e = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(80)) for _ in range(5))
    docs = make_docs([a, b, c, d, d, e, e, e], doc_id=[None, None, 7, 7, 9, None, 4, 4])
    kept = corpus_pipeline.one_of_each_group(docs.sparkSession, docs, "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(a, 0), (b, 0), (c, 7), (d, 7), (e, 4)])


def test_text_in_three_languages_is_kept(make_docs):
    draw = random.Random(3)
    # Made-up languages, each with letters of its own.
    text = lambda letters, n: " ".join("".join(draw.choice(letters) for _ in range(6)) for _ in range(n))
    letters = {"en": "abcdefgh", "de": "ijklmnop", "fr": "qrstuvwx"}
    langs = [*letters] * 30
    docs = make_docs([*(text(letters[x], 60) for x in langs), " ".join(text(x, 40) for x in letters.values())], lang=[*langs, None])
    kept = corpus_pipeline.known_language(docs.sparkSession, docs, "")
    assert kept.filter("doc_id = 90").count() == 1
