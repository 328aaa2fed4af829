"""Source targets against filling step by step, and the copies that follow from them."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwright.llm.mixing import mix_sources, plan_copies, source_targets


def filled(sizes, most=3):
    """Share by weight; whoever is above its limit stops there and the rest is shared again."""
    weights = [k % 3 + 1 for k in range(len(sizes))]
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        total = sum(weights[k] for k in open_)
        over = {k for k in open_ if left * weights[k] / total > most * sizes[k]}
        for k in over or open_:
            target[k] = most * sizes[k] if over else left * weights[k] / total
        left -= sum(target[k] for k in over)
        open_ = open_ - over if over else set()
    return target


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=8))
def test_targets_equal_repeated_sharing(spark, sizes):
    names = [chr(ord("a") + k) for k in range(len(sizes) - 1)] + [None]
    rows = source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")).collect()
    got = {r.source: r.target for r in rows}
    assert [got[n] for n in names] == pytest.approx(filled(sizes))


def test_mix_repeats_whole_rows_and_agrees_with_its_plan(make_docs, odd_texts):
    texts = [*odd_texts, *["some words here"] * 400]
    source = [("b", "a", None)[i % 3] if i % 10 else "B" for i in range(len(texts))]
    docs = make_docs(texts, source=source)
    plan = plan_copies(docs).collect()
    assert all(r.copies <= 3 and r.size == len((r.doc.text or "").replace("\0", "x").split()) or "\x85" in r.doc.text or not r.doc.text.isascii() for r in plan)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.drop("count").groupBy("doc_id").count().collect()}
    assert counts == {r.doc.doc_id: r.copies for r in plan if r.copies}
    assert mix_sources(make_docs([])).count() == 0


def test_rows_without_ids_have_draws_of_their_own(make_docs):
    n = 3000
    texts = [f"text number {i}" for i in range(n)]
    plan = plan_copies(make_docs(texts, doc_id=[None] * n, source=["ab"[i % 2] for i in range(n)]))
    for r in plan.groupBy("doc.source").agg({"target": "max", "copies": "sum"}).collect():
        assert r["sum(copies)"] * 3 == pytest.approx(r["max(target)"], rel=0.1)
