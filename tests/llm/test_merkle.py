"""Roots and proofs against a tree that is hashed step by step."""

from __future__ import annotations

from hashlib import sha256

import pytest

from cartwright.llm.merkle import add_proofs, folded, leaf_digest, proof_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The top of a tree, and for each node the (left, right) digests of its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16 : place // 16 * 16 + 16]
            proofs[i].append(("".join(run[: place % 16]), "".join(run[place % 16 + 1 :])))
            at[i] = place // 16
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def leaf(r):
    coded = ["-" if v is None else str(v) for v in (r.doc_id, r.source, r.text)]
    return digest(*("-" if v is None else f"{len(c.encode())}:{c}" for v, c in zip((r.doc_id, r.source, r.text), coded)))


def leaves(docs):
    return docs.withColumn("leaf", leaf_digest("doc_id", "source", "text"))


@pytest.mark.parametrize("sizes", [{"é": 600, "z": 17, None: 16, "": 1, "Z": 272}, {None: 1}, {str(k): 1 + k % 3 for k in range(40)}])
def test_every_proof_leads_to_the_root(make_docs, odd_texts, sizes):
    source = [s for s, n in sizes.items() for _ in range(n)]
    ids = [None if k % 97 == 5 else k // 2 * 7 % 1000 for k in range(len(source))]
    docs = make_docs([odd_texts[k % 19] for k in range(len(source))], doc_id=ids, source=source)
    proven = add_proofs(leaves(docs))
    rows = proven.select("row.*", "subroot", "root", "proof", folded("row.leaf", "proof").alias("top"), proof_digest("proof").alias("short")).collect()

    trees = {}
    for r in rows:
        assert r.leaf == leaf(r)
        trees.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, r.leaf))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([x[2] for x in sorted(trees[s])]) for s in order}
    root, upper = climb([tops[s][0] for s in order])
    expected = {(s, row[2], tuple(way + upper[i])) for i, s in enumerate(order) for row, way in zip(sorted(trees[s]), tops[s][1])}
    assert len(rows) == len(source)
    assert {(r.source, r.leaf, tuple((p.left, p.right) for p in r.proof)) for r in rows} == expected
    for r in rows:
        assert (r.subroot, r.root, r.top) == (tops[r.source][0], root, root)
        assert r.short == digest(*(p.left + p.right for p in r.proof))


def test_a_changed_row_leads_elsewhere(make_docs):
    proven = add_proofs(leaves(make_docs([f"text {k}" for k in range(40)])))
    changed = proven.select("root", "row.leaf", folded(leaf_digest("row.doc_id", "row.source", "row.lang"), "proof").alias("top")).collect()
    assert len({r.root for r in changed}) == 1 and all(r.top != r.root for r in changed)
    assert add_proofs(leaves(make_docs([]))).count() == 0
