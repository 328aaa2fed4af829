"""Repeated word passages against counting every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cartwright.llm.repeated_passages import crowded_minimisers, remove_repeated_passages, repeated_spans
from cartwright.llm.spans import row_key


def expected(texts, size):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    for w in words:
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        yield len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()


def test_equals_counting_every_window(make_docs, odd_texts):
    draw = random.Random(7)
    texts = [t for t in odd_texts if not t or len(t) < 10**6]
    shared = [" ".join(f"s{draw.randrange(900)}" for _ in range(n)) for n in (9, 10, 11, 40)]
    texts += [" ".join(f"w{draw.randrange(9000)}" for _ in range(30)) + "\n" + draw.choice(shared) + f" end{k}" for k in range(60)]
    texts += ["a b " * 40, " ".join("abcdefghijkl") + " x " + " ".join("abcdefghijkl")]
    rows = remove_repeated_passages(make_docs(texts, doc_id=[None, 1, 1, *range(3, len(texts))]), window=10).collect()
    got = {r.row.length: (r.n_words, r.n_removed, r.kept) for r in rows}
    assert got == dict(enumerate(expected(texts, 10)))
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_windows_of_a_passage_in_most_documents_are_found_without_meeting_in_one_task(make_docs):
    draw = random.Random(8)
    words = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    shared = words(40)
    docs = make_docs([f"{words(20)} {shared} {words(20)}" for _ in range(50)]).select("text", *row_key())
    crowded = crowded_minimisers(docs, 10, most=1000, sample=1)
    covered = lambda spans: {(r.key_id, i) for r in spans.collect() for i in range(r.first, r.last)}
    assert 0 < len(crowded) < 40
    assert covered(repeated_spans(docs, 10, crowded)) == covered(repeated_spans(docs, 10, np.zeros(0, np.int64))) == {(k, i) for k in range(50) for i in range(20, 60)}
    met = repeated_spans(docs, 10, crowded).filter(F.col("last") - F.col("first") > 10)
    assert met.count() == 0
