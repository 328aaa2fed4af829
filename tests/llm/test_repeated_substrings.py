"""Induced suffix sorting and the removal of later copies, both against brute force."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwright.llm.repeated_substrings import remove_later_copies
from cartwright.llm.suffix_sort import sorted_suffixes


@settings(deadline=None, max_examples=200)
@given(st.binary(min_size=1, max_size=60) | st.text("ab", min_size=1, max_size=80).map(str.encode), st.integers(1, 3), st.integers(1, 20))
def test_suffix_order_and_common_prefixes(text, times, depth):
    text = text * times
    found = [(int(p), int(c)) for places, shared in sorted_suffixes(np.frombuffer(text, np.uint8), depth, memory_entries=20) for p, c in zip(places, shared)]
    assert sorted(p for p, _ in found) == list(range(len(text)))
    suffixes = [text[p:] + b"\1" + b"\0" * len(text) for p, _ in found]
    assert [s[:depth] for s in suffixes] == sorted(s[:depth] for s in suffixes)
    for (_, common), a, b in zip(found[1:], suffixes, suffixes[1:]):
        exact = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), depth)
        assert min(common, depth) == min(exact, depth)


def expected(texts, size):
    """By ascending place in ``texts``."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - size + 1):
            if data[i : i + size] in seen:
                gone.update(range(i, i + size))
            seen.add(data[i : i + size])
        out.append((len(data), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


def test_equals_comparing_every_string(make_docs, odd_texts):
    draw = random.Random(11)
    text = lambda n: "".join(draw.choice("abcdefghé \n\0") for _ in range(n))
    shared = [text(n) for n in (29, 30, 31, 200)]
    texts = [t for t in odd_texts if not t or len(t) < 10**5]
    texts += [text(50) + draw.choice(shared) + text(draw.randrange(3)) + draw.choice(shared) for _ in range(60)]
    texts += ["z" * 29, "z" * 30, "z" * 500, "zy" * 200, "\0" * 90, shared[3]]
    rows = {r.doc_id: tuple(r)[1:] for r in remove_later_copies(make_docs(texts), length=30).collect()}
    for i, want in enumerate(expected(texts, 30)):
        assert (*rows[i][:3], bytes(rows[i][3])) == want, i
    assert remove_later_copies(make_docs([])).count() == 0
    twice = remove_later_copies(make_docs(["q" * 99 + "r" * 99, "q" * 99 + "r" * 99], doc_id=[None, None])).collect()
    assert [r.n_removed for r in twice] == [0, 0]


def test_different_texts_without_an_id_are_different_documents(make_docs):
    shared = "".join(map(str, range(100)))
    for ids in ([None, None], [7, 7]):
        rows = remove_later_copies(make_docs([shared + "a" * 20, shared + "b" * 20], doc_id=ids)).collect()
        assert sorted(r.n_removed for r in rows) == [0, len(shared)]
