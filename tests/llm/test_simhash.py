"""SimHash groups against comparing every pair."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cartwright.llm.simhash import linked_fingerprints, near_duplicates


def fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= most and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_equals_all_pairs_on_texts(make_docs, odd_texts):
    rng = np.random.default_rng(1)
    base = [f"w{n}" for n in rng.integers(0, 500, 300)]
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 300, 5)]
    texts = [*odd_texts, " ".join(base), *near, "Two Words", "two\twords"]
    rows = {r.doc_id: r for r in near_duplicates(make_docs(texts)).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == components(prints, 4)
    assert near_duplicates(make_docs([])).count() == 0


def test_links_in_clouds_chains_and_noise(spark):
    rng = np.random.default_rng(2)
    centre = [int(x) for x in rng.integers(0, 1 << 63, 12)]
    prints = {c ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for c in centre for n in range(9) for _ in range(6)}
    prints = sorted(prints | {int(x) for x in rng.integers(0, 1 << 63, 200)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(zip(range(len(prints)), signed)), "id long, fingerprint long")
    edges = linked_fingerprints(table, 4).collect()
    root = list(range(len(prints)))
    for u, v in edges:
        low, high = sorted((root[u], root[v]))
        root = [low if r == high else r for r in root]
    assert root == components(prints, 4)
    assert len(edges) <= 15 * len(prints)


def test_null_and_repeated_ids_link_by_their_texts(make_docs):
    a, b, c = (" ".join(f"{x}{n}" for n in range(100)) for x in "abc")
    rows = near_duplicates(make_docs([a, a, b, c, c, c], doc_id=[None, 8, None, 8, 5, 5])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 8), (5, 5), (5, 5), (8, 5), (8, 8)]
