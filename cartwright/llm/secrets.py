"""Secrets in texts: credentials by their looks, keys and tokens by their structure.

Assignments, access ids and long hexadecimal runs are reported as they stand.
Encoded text is decoded first, and reported only if what comes out is built
like a private key (nested lengths that fit each other exactly) or like the
header of a signed token.
"""

from __future__ import annotations

import json
import re
from base64 import urlsafe_b64decode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

#: Kinds of secrets; spans that start together are listed in this order.
KINDS = ("assign", "access", "hex", "key", "token")
_SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))

_NAMES = ("passw", "secret", "token", "api")
_ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Encoded keys begin with a sequence (0x30: M in base64) or with the name of their format. Lines may be wrapped.
#: Each pattern begins with fixed text, which is fast to look for, and then looks back for the start of the run.
_KEY_STARTS = [re.compile(rf"{start}(?<![A-Za-z0-9+/_-]{start})[A-Za-z0-9+/_-]{{31,}}") for start in ("M", "b3BlbnNza")]
_MORE_LINES = re.compile(r"(?:[A-Za-z0-9+/_-]|\r?\n(?=[A-Za-z0-9+/_-]))*")
_HEX_KEY = re.compile(r"30(?<![0-9A-Fa-f]30)[0-9A-Fa-f]{46,}")
_TOKEN = re.compile(r"(ey(?<![A-Za-z0-9_-]ey)[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

#: Characters looked at for one key, line ends included; the longest keys in use have some 13,000.
_KEY_CHARS = 1 << 17
_OPENSSH = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _NAME, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _item(data: bytes, at: int, end: int) -> tuple[int, int, int]:
    """Tag, first byte and end of the DER item at ``at``; ValueError unless it ends by ``end``."""
    if at + 2 > end:
        raise ValueError("no item")
    tag, size, start = data[at], data[at + 1], at + 2
    if size >= 0x80:
        start += size - 0x80
        size = int.from_bytes(data[at + 2 : start]) if 0x80 < size <= 0x84 else -1
        if size < 0x80:
            raise ValueError("length not in its shortest form")
    if start + size > end:
        raise ValueError("longer than what holds it")
    return tag, start, start + size


def _items(data: bytes, at: int, end: int) -> list[tuple[int, int, int]]:
    """The items that fill ``data`` from ``at`` to ``end``."""
    found = []
    while at < end:
        found.append(_item(data, at, end))
        at = found[-1][2]
    return found


def _der_key(data: bytes) -> int:
    """Bytes of the private key that ``data`` begins with: PKCS #1, PKCS #8, SEC 1 or DSA."""
    tag, start, end = _item(data, 0, len(data))
    if tag != _SEQUENCE:
        raise ValueError("no sequence")
    parts = _items(data, start, end)
    tags = [t for t, *_ in parts]
    if tags[0] != _INTEGER or parts[0][2] - parts[0][1] != 1 or data[parts[0][1]] > 1:
        raise ValueError("no version")
    numbers = len(tags) in (6, 9) and set(tags) == {_INTEGER}
    wrapped = tags[1:3] == [_SEQUENCE, _OCTETS] and _items(data, *parts[1][1:])[0][0] == _NAME
    curve = tags[1:2] == [_OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}
    if not (numbers or wrapped or curve):
        raise ValueError("no private key")
    return end


def _openssh_key(data: bytes) -> int:
    """Bytes of the OpenSSH private key that ``data`` begins with: strings with their lengths before them."""
    at = len(_OPENSSH)

    def skip(strings: int) -> None:
        nonlocal at
        for _ in range(strings):
            at += 4 + int.from_bytes(data[at : at + 4])
            if at > len(data):
                raise ValueError("longer than the key")

    skip(3)
    keys = int.from_bytes(data[at : at + 4])
    at += 4
    if not 1 <= keys <= len(data) // 4:
        raise ValueError("no keys")
    skip(keys + 1)
    return at


def _decoded(text: str) -> bytes:
    """Bytes of base64 text in either alphabet; an incomplete last group is left out."""
    text = text.replace("+", "-").replace("/", "_")
    if len(text) % 4 == 1:
        text = text[:-1]
    return urlsafe_b64decode(text + "=" * (-len(text) % 4))


def _base64_keys(text: str, begins: re.Pattern) -> Iterator[tuple[int, int]]:
    at = 0
    while first := begins.search(text, at):
        start, at = first.span()
        lines = _MORE_LINES.match(text, start, start + _KEY_CHARS)[0]
        data = _decoded(lines.replace("\r", "").replace("\n", ""))
        try:
            size = _openssh_key(data) if data.startswith(_OPENSSH) else _der_key(data)
        except (ValueError, IndexError):
            continue
        # The key may be followed by other text; it ends with the character that holds its last bits.
        left, at = -(-size * 4 // 3), start
        while left:
            left -= text[at] not in "\r\n"
            at += 1
        while text[at : at + 1] == "=":
            at += 1
        yield start, at


def _hex_keys(text: str) -> Iterator[tuple[int, int]]:
    for found in _HEX_KEY.finditer(text):
        digits = found[0]
        try:
            yield found.start(), found.start() + 2 * _der_key(bytes.fromhex(digits[: len(digits) // 2 * 2]))
        except (ValueError, IndexError):
            continue


def _json(encoded: str) -> dict:
    value = json.loads(_decoded(encoded))
    return value if isinstance(value, dict) else {}


def _tokens(text: str) -> Iterator[tuple[int, int]]:
    for found in _TOKEN.finditer(text):
        try:
            if isinstance(_json(found[1]).get("alg"), str) and _json(found[2]):
                yield found.span()
        except (ValueError, RecursionError):
            continue


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """Kind, first code point and end of every secret, by start and kind."""
    low = text.lower()
    found = [(0, *m.span()) for m in _ASSIGNED.finditer(text) if len(m[1]) >= 6] if any(name in low for name in _NAMES) else []
    found += [(kind, *m.span()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    found += [(3, *span) for begins in _KEY_STARTS for span in _base64_keys(text, begins)]
    found += [(3, *span) for span in _hex_keys(text)]
    found += [(4, *span) for span in _tokens(text)]
    return [(KINDS[kind], start, end) for kind, start, end in sorted(found, key=lambda x: (x[1], x[0]))]


@F.arrow_udf(_SPANS)
def _found(text: pa.Array) -> pa.Array:
    keys = _SPANS.elementType.names
    return pa.array(([dict(zip(keys, s)) for s in secrets_in(t.as_py())] for t in text), pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets of every whole text.

    Returns ``row`` (the whole row, so that no name can clash) and ``secrets``:
    an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).
    Spans of different kinds may overlap. Null and empty texts have none,
    repeated rows get equal results, and an empty table gives an empty result.
    """
    return docs.select(F.struct("*").alias("row"), _found(F.coalesce("text", F.lit(""))).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets of the table ``documents`` by their places, never by their text."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    counts = [F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    by_looks = F.filter("secrets", lambda s: s.kind.isin(*KINDS[:3]))
    return found.select("row.doc_id", *counts, F.sha2(_listed(by_looks), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
