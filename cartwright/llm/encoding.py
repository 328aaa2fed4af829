"""Encoding whole texts with a public tokenizer, a batch at a time.

Byte-pair vocabularies never merge across white space, so a text may be cut
before any single space or line break that stands between two visible
characters without changing its ids. The encoder cuts there, encodes each
different piece once with the tokenizers library, in batches, and reuses the
result wherever the piece occurs again. Text around wider white space is left
whole.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: White space that isn't alone; such texts are cut with the slower pattern below.
_WIDE_SPACE = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)|(?<=\S)(?=\n\S)")
_SEGMENT_CHARS = 1 << 20
_CACHED_CHARS = 48
_CACHED_PIECES = 1_000_000
_CACHED_IDS = 16_000_000
_BATCH = 2_000


def load_vocabulary(spark: SparkSession, path: str | os.PathLike) -> Broadcast:
    """The tokenizer file at ``path`` (a few megabytes), sent to the executors once."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def segments(text: str, size: int = _SEGMENT_CHARS) -> Iterator[str]:
    """Cut a very long text into parts of about ``size`` characters at safe places."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and (text[cut - 1].isspace() or text[cut + 1 : cut + 2].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


def pieces(text: str) -> list[str]:
    """Parts of a text whose ids, put together, are the ids of the whole text."""
    if "\0" in text or _WIDE_SPACE.search(text):
        return _LONE_SPACE.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class Encoder:
    """Encodes texts with a vocabulary; remembers pieces and their ids, up to a fixed number of them.

    A known piece is a number: its place in one array with the ids of all
    pieces, from which the ids of whole batches are put together at once.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self._places: defaultdict[str, int] = defaultdict(count().__next__)
        self._ids = np.zeros(0, self.id_type)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        """Encode pieces together, as the words of one text; that costs much less than a text for each."""
        ids, sizes = [self._ids], []
        for i in range(0, len(new), _BATCH):
            some = new[i : i + _BATCH]
            encoded = self._tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoded.ids, self.id_type))
            sizes.append(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(some)))
        self._ids = np.concatenate(ids)
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.concatenate(sizes))])
        for piece in new:
            if len(piece) > _CACHED_CHARS:
                del self._places[piece]

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each piece begin, how many they are, and how many there are before each text's end."""
        if len(self._places) > _CACHED_PIECES or len(self._ids) > _CACHED_IDS:
            self._forget()
        groups = [pieces(t) for t in texts]
        known = len(self._places)
        places = np.fromiter(map(self._places.__getitem__, chain.from_iterable(groups)), np.int64)
        if new := len(self._places) - known:
            self._learn(list(islice(reversed(self._places), new))[::-1])
        starts = self._ends[places]
        sizes = self._ends[places + 1] - starts
        ends = np.cumsum(sizes)[np.cumsum([len(g) for g in groups]) - 1]
        return starts, sizes, ends

    def _some_lengths(self, texts: list[str]) -> list[int]:
        return np.diff(self._look_up(texts)[2], prepend=0).tolist()

    def _some_ids(self, texts: list[str]) -> list[np.ndarray]:
        starts, sizes, ends = self._look_up(texts)
        shifts = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.split(self._ids[shifts + np.arange(len(shifts))], ends[:-1])

    @staticmethod
    def _texts(texts: list[str], encode: Callable, combine: Callable) -> list:
        """Encode short texts together and long ones part by part."""
        some = [t for t in texts if len(t) <= _SEGMENT_CHARS]
        short = iter(encode(some) if some else [])
        return [
            next(short) if len(t) <= _SEGMENT_CHARS else combine([encode([part])[0] for part in segments(t)])
            for t in texts
        ]

    def lengths(self, texts: list[str]) -> list[int]:
        """The number of ids of each text."""
        return self._texts(texts, self._some_lengths, sum)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as little-endian numbers of ``id_type``."""
        return self._texts(texts, self._some_ids, np.concatenate)


@lru_cache(maxsize=4)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of this Python worker for a vocabulary."""
    return Encoder(vocabulary)
