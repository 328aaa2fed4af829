"""Secrets found by looks and by structure. All keys, tokens and passwords here are made up for the tests."""

from __future__ import annotations

import json
import re
from base64 import b64encode, urlsafe_b64encode
from textwrap import wrap

import pytest
from pyspark.sql import functions as F

from cartwright.llm.secrets import KINDS, document_secrets, find_secrets, secrets_in


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x80 + (len(body).bit_length() + 7) // 8]) + len(body).to_bytes((len(body).bit_length() + 7) // 8)
    return bytes([tag]) + size + body


def string(value: bytes) -> bytes:
    return len(value).to_bytes(4) + value


ZERO, ONE = der(2, b"\0"), der(2, b"\1")
NAME = der(0x30, der(6, b"\x2b\x65\x70"))
KEYS = {
    "numbers": der(0x30, ZERO, *[der(2, bytes(range(1, 60)))] * 8),
    "wrapped": der(0x30, ZERO, NAME, der(4, bytes(34))),
    "curve": der(0x30, ONE, der(4, bytes(range(32))), der(0xA0, b"\6\1\1")),
    "openssh": b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + (1).to_bytes(4) + string(bytes(51)) + string(bytes(range(136))),
}
BROKEN = {
    "public": der(0x30, NAME, der(3, bytes(60))),
    "inner length": der(0x30, ZERO, NAME, b"\4\x7f" + bytes(34)),
    "cut off": KEYS["numbers"][:-9],
    "no version": der(0x30, der(2, bytes(5)), NAME, der(4, bytes(34))),
    "openssh length": KEYS["openssh"][:60],
    "text": b"0 is how this sentence begins, which is not a key of any kind",
}


@pytest.mark.parametrize("name", KEYS)
def test_keys_are_found_by_their_nested_lengths(name):
    key = KEYS[name]
    plain = b64encode(key).decode()
    for code in (plain, urlsafe_b64encode(key).decode(), "\n".join(wrap(plain, 64)), "\r\n".join(wrap(plain, 70))):
        for after in ("", " after", "\nafter the key\n"):
            assert ("key", 3, 3 + len(code)) in secrets_in(f"é: {code}{after}")
    if name != "openssh":
        assert ("key", 1, 1 + 2 * len(key)) in secrets_in(f"x{key.hex().upper()}") + secrets_in(f" {key.hex().upper()}ff")


@pytest.mark.parametrize("name", BROKEN)
def test_other_encoded_text_is_no_key(name):
    code = b64encode(BROKEN[name]).decode()
    assert not [s for s in secrets_in(f"{code} {BROKEN[name].hex()}") if s[0] == "key"]
    # A key further on is found although the first candidate was none.
    good = b64encode(KEYS["curve"]).decode()
    assert secrets_in(f"{code}\n\n{good}") == [("key", len(code) + 2, len(code) + 2 + len(good))]


def test_tokens_need_a_readable_header():
    part = lambda value: urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256'})}.{part({'sub': '1'})}.c2lnbmF0dXJl"
    assert secrets_in(f"see {signed}!") == [("token", 4, 4 + len(signed))]
    for other in (f"{part({'typ': 'x'})}.{part({'sub': 1})}.abc", f"{part([1])}.{part({})}.abc", "eye.contact.made", "eyJ.eyJ.eyJ", part({"alg": "HS256"})):
        assert secrets_in(other) == []


def by_looks(text):
    """Every match of the plain patterns, those too short left out."""
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def test_whole_texts_and_odd_rows(make_docs, odd_texts):
    texts = [
        *odd_texts, "PassWord = 'hunter22' é token:abc api_key==longenough", 'secret:token "=abcdefgh"', "toſken=abcdefgh toKen=abcdefgh", "AKIA" * 5 + " AKIASHORT",
        "deadbeef" * 3 + "g" + "0123456789abcdef" * 2, "word " * 200_000 + "Api-key=no apikey : last_one", "token=" + "0a" * 20,
    ]
    rows = find_secrets(make_docs(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.secrets] == by_looks(r.row.text or "")
    assert find_secrets(make_docs([])).count() == 0


def test_counts_and_places_of_a_table(make_docs, tmp_path):
    text = "token=" + "0a" * 20
    make_docs([text, None]).write.parquet(str(tmp_path / "documents.parquet"))
    spark = make_docs([]).sparkSession
    some, none = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (some.n_assign, some.n_access, some.n_hex, some.spans) == (1, 0, 1, "assign:0:46,hex:6:46")
    assert none.spans == "" and none.base_sha256 == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
