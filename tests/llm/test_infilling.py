"""Rearranged texts against slicing line by line, and back to the original."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from cartwright.llm.infilling import LineIndex, fill_in_middle, restored

LINE = re.compile(r"[^\n]*\n|[^\n]+")


@given(st.lists(st.sampled_from(["\n", "a", "é\n", "😀 x"]), max_size=700), st.data())
def test_index_adds_up_the_first_lines(parts, data):
    text = "".join(parts)
    lines, index = LINE.findall(text), LineIndex(text)
    rank = data.draw(st.integers(0, len(lines)))
    assert index.count == len(lines) and index.code_points(rank) == len("".join(lines[:rank]))


def expected(doc_id, text, rate, suffix_first):
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    lines = LINE.findall(text)
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    parts = ["".join(x) for x in (lines[:a], lines[a:b], lines[b:])]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    spm = h[3] % 100 < suffix_first
    output = f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}" if spm else f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"
    return len(lines), "spm" if spm else "psm", len(parts[0]), len(parts[1]), output


def test_texts_are_cut_between_lines_and_turned_back(make_docs, odd_texts):
    # Made-up texts with markers, parts of markers at line ends, and many lines.
    texts = [*odd_texts, "has <S> inside\nso stays", "<\nP>\n<S\n>\nM>", "one\ntwo\n\nthree", "\n" * 40_000 + "end", *["a\r\nb\nc é\n😀"] * 30]
    docs = make_docs(texts, doc_id=[None, *range(1, len(texts) - 1), 5])
    for rate, suffix_first in ((100, 50), (40, 100)):
        made = fill_in_middle(docs, rate=rate, suffix_first=suffix_first).withColumn("back", restored("output", "form"))
        rows = made.collect()
        assert len(rows) == len(texts)
        for r in rows:
            text = r.row.text or ""
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.row.doc_id, text, rate, suffix_first)
            assert r.back == text
    assert fill_in_middle(make_docs([])).count() == 0
