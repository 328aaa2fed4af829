"""Token counts, token files and packing against direct calls of the tokenizer."""

from __future__ import annotations

import zlib
from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwright.llm import encoding
from cartwright.llm.elias_fano import EliasFano
from cartwright.llm.packing import best_fit_decreasing, lower_bound, pack, pack_documents
from cartwright.llm.token_counts import count_tokens
from cartwright.llm.token_files import read_shard, read_token_files, write_token_files


def ids_of(vocabulary, name, texts):
    return [e.ids for e in Tokenizer.from_file(vocabulary(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_whole_text_encoding(make_docs, vocabulary, odd_texts, name):
    rows = count_tokens(make_docs(odd_texts), vocabulary(name)).collect()
    expected = {i: len(x) for i, x in enumerate(ids_of(vocabulary, name, odd_texts))}
    assert {r.doc_id: r.n_tokens for r in rows} == expected
    assert all(r.n_bytes == len((odd_texts[r.doc_id] or "").encode()) and r.over_limit == (r.n_tokens > 2048) for r in rows)
    assert count_tokens(make_docs([]), vocabulary(name)).count() == 0


def test_new_pieces_are_encoded_as_one_text_and_forgotten_at_the_limit(vocabulary, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_PIECES", 500)
    coder = encoding.Encoder(Path(vocabulary("byte_bpe_50k.json")).read_text(encoding="utf-8"))
    coder._tokenizer = spy = Mock(wraps=coder._tokenizer)
    for first in (0, 300, 600, 0):
        texts = ["", *(f"word{i} 'tis{i}\n{'long' * 20}{i}" for i in range(first, first + 300))]
        spy.reset_mock()
        assert [x.tolist() for x in coder.ids(texts)] == ids_of(vocabulary, "byte_bpe_50k.json", texts)
        assert len(spy.mock_calls) == spy.encode.call_count == 1
        assert coder.lengths(texts) == [len(x) for x in coder.ids(texts)]


@given(st.lists(st.integers(0, 3000), min_size=1, max_size=200))
def test_elias_fano_returns_every_boundary(steps):
    values = np.cumsum(steps)
    code = EliasFano.encode(values)
    assert code.decode().tolist() == values.tolist() == [code[i] for i in range(len(values))]


def test_token_files_round_trip(make_docs, vocabulary, odd_texts, tmp_path):
    doc_ids = [None, *range(100, 99 + len(odd_texts))]
    docs = make_docs(odd_texts, doc_id=doc_ids)
    manifest = write_token_files(docs, vocabulary("byte_bpe_50k.json"), str(tmp_path / "files"), end_id=2)
    expected = [x + [2] for x in ids_of(vocabulary, "byte_bpe_50k.json", odd_texts)]
    rows = {r.doc_id: r for r in read_token_files(manifest).collect()}
    start = 0
    for doc_id, ids in zip(doc_ids, expected):
        r = rows[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    shard = read_shard(manifest.orderBy("first_doc_id").first().path)
    assert [shard.document(i).tolist() for i in range(len(shard.doc_ids))] == expected[: len(shard.doc_ids)]
    assert read_token_files(write_token_files(make_docs([]), vocabulary("byte_bpe_50k.json"), str(tmp_path / "none"), 2)).count() == 0


def test_packing_keeps_every_id_in_gapless_sequences(make_docs, vocabulary, odd_texts):
    docs = make_docs([*odd_texts, "same row"], doc_id=[*range(len(odd_texts)), 17])
    rows = pack_documents(docs, vocabulary("byte_bpe_50k.json"), capacity=64).collect()
    expected = {i: x + [2] for i, x in enumerate(ids_of(vocabulary, "byte_bpe_50k.json", odd_texts))}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id != 17:
            assert r.ids_crc32 == zlib.crc32(np.array(expected[r.doc_id][r.start : r.start + r.length], "<u4"))
            assert r.length == 64 or r.piece == 0
    assert sum(r.length for r in rows if r.doc_id != 17) == sum(len(x) for i, x in expected.items() if i != 17)
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert pack_documents(make_docs([]), vocabulary("byte_bpe_50k.json")).count() == 0


def test_exchange_between_groups_saves_sequences(spark):
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 100, 3000)
    table = spark.createDataFrame([(i, int(n)) for i, n in enumerate(sizes)], "doc_id long, length long")
    alone = pack(table, 100, group_items=100, rounds=1).select("sequence_id").distinct().count()
    rows = pack(table, 100, group_items=100, rounds=3).collect()
    assert len({r.sequence_id for r in rows}) < alone
    assert sorted(r.doc_id for r in rows) == list(range(3000))


@given(st.lists(st.integers(1, 20), max_size=9))
def test_bound_never_exceeds_a_packing(sizes):
    sizes = np.array(sizes, np.int64)
    bins, offsets, count = best_fit_decreasing(sizes, 20)
    assert lower_bound(sizes, 20) <= count
    assert all(sizes[bins == b].sum() <= 20 for b in range(count))


def test_equal_rows_are_packed_in_many_groups(spark):
    table = spark.range(4000).selectExpr("cast(null as long) as doc_id", "7L as length")
    rows = pack(table, 100, group_items=500, rounds=1).selectExpr("shiftright(sequence_id, 32) as dealt").groupBy("dealt").count().collect()
    assert len(rows) == 8 and max(r["count"] for r in rows) < 1000
