"""Sorting the suffixes of a byte string by induction, with the length of each common prefix.

A suffix is of type S if it is smaller than the next one, else of type L. The
first S suffix of every run of them is sorted directly. All L suffixes follow
from these by one pass upwards, and all S suffixes from the L suffixes by one
pass downwards: the suffix before each one visited joins the queue of its first
byte. Queues hold tuples of place and common prefix with the entry before, and
move to disk when they outgrow their share of memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

_MEMORY_ENTRIES = 1 << 23
_JOINED_ENTRIES = 1 << 20
_FAR = np.int32(1 << 30)


class BucketQueue:
    """256 first-in, first-out queues of (place, common prefix) blocks, backed by one scratch file."""

    def __init__(self, memory_entries: int = _MEMORY_ENTRIES):
        self._blocks: list[list] = [[] for _ in range(256)]
        self._held, self._limit, self._file = 0, memory_entries, None

    def push(self, byte: int, places: np.ndarray, common: np.ndarray) -> None:
        block = np.stack([places.astype(np.int32), common.astype(np.int32)])
        self._held += len(places)
        if self._held > self._limit:
            self._file = self._file or tempfile.TemporaryFile()
            self._file.seek(0, 2)
            at = self._file.tell()
            self._file.write(block.tobytes())
            self._held -= len(places)
            block = (at, len(places))
        self._blocks[byte].append(block)

    def _load(self, block: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(block, tuple):
            self._file.seek(block[0])
            return np.frombuffer(self._file.read(8 * block[1]), np.int32).reshape(2, -1)
        return block

    def blocks(self, byte: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All entries of a byte in order, also those that are pushed while this goes on.

        Blocks that wait together are joined, since most of them are tiny.
        """
        waiting, i = self._blocks[byte], 0
        while i < len(waiting):
            joined, size = [], 0
            while i < len(waiting) and size < _JOINED_ENTRIES:
                joined.append(self._load(waiting[i]))
                size += joined[-1].shape[1]
                i += 1
            places, common = joined[0] if len(joined) == 1 else np.concatenate(joined, axis=1)
            yield places, common

    def all(self, byte: int) -> tuple[np.ndarray, np.ndarray]:
        found = list(self.blocks(byte)) or [(np.zeros(0, np.int32),) * 2]
        return np.concatenate([p for p, _ in found]), np.concatenate([c for _, c in found])


class _Inducer:
    """Visits suffixes in order and queues, for each, the one before it, if that has the wanted type."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, queue: BucketQueue):
        self._text, self._wanted, self._queue = text, wanted, queue
        self._since = np.zeros(256, np.int32)  # least common prefix since the last push to each queue

    def next_bucket(self) -> None:
        self._since[:] = 0

    def visit(self, places: np.ndarray, common: np.ndarray) -> None:
        if not len(places):
            return
        taken = np.flatnonzero((places > 0) & self._wanted[places - 1])
        padded = np.append(common, _FAR)
        least = int(common.min())
        if not len(taken):
            np.minimum(self._since, least, out=self._since)
            return
        byte = self._text[places[taken] - 1]
        order = np.argsort(byte, kind="stable")
        taken, byte = taken[order], byte[order]
        heads = np.flatnonzero(np.diff(byte.astype(np.int16), prepend=-1))
        begin = np.append(0, taken[:-1] + 1)
        begin[heads] = 0
        value = np.minimum.reduceat(padded, np.stack([begin, taken + 1], axis=1).ravel())[::2]
        value[heads] = np.minimum(value[heads], self._since[byte[heads]])
        tails = np.append(heads[1:], len(byte))
        np.minimum(self._since, least, out=self._since)
        for a, b in zip(heads.tolist(), tails.tolist()):
            self._queue.push(int(byte[a]), places[taken[a:b]] - 1, value[a:b] + 1)
            self._since[byte[a]] = padded[taken[b - 1] + 1 :].min()


def _words(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Eight bytes from each place on, as numbers that sort like the bytes."""
    out = np.zeros(len(places), np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | text[np.minimum(places + k, len(text) - 1)]
    return out


def _sorted_sample(text: np.ndarray, places: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in order of their first ``depth`` bytes or more, and common prefixes of neighbours up to that depth."""
    order = np.argsort(words := _words(text, places), kind="stable")
    places, words = places[order], words[order]
    common = np.zeros(len(places), np.int32)
    tied = np.ones(len(places), bool)  # with the one before, so far
    tied[:1] = False
    done = 0
    while True:
        differ = np.flatnonzero(tied[1:] & (words[1:] != words[:-1])) + 1
        apart = words[differ] ^ words[differ - 1]
        lead = np.zeros(len(differ), np.int32)
        for k in range(1, 8):
            lead += apart >> np.uint64(8 * k) == 0
        common[differ] = done + lead
        tied[differ] = False
        done += 8
        group = np.cumsum(~tied)
        some = np.flatnonzero(tied | np.append(tied[1:], False))
        if done >= depth or not len(some):
            common[tied] = done
            return places, common
        more = _words(text, places[some] + done)
        order = np.lexsort((more, group[some]))
        places[some] = places[some][order]
        words = np.zeros(len(places), np.uint64)
        words[some] = more[order]


def common_prefix(text: np.ndarray, a: int, b: int, depth: int) -> int:
    x, y = text[a : a + depth], text[b : b + depth]
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    return int(differ[0]) if len(differ) else n


def sorted_suffixes(text: np.ndarray, depth: int, memory_entries: int = _MEMORY_ENTRIES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The suffixes of ``text``, first byte by first byte, in order of at least their first ``depth`` bytes.

    Yields places and, for each, the length of the prefix it shares with the one
    before; values of ``depth`` or more may be too low, but not below ``depth``.
    """
    text = np.concatenate([text, np.array([1, 0], np.uint8)])
    step = np.diff(text.astype(np.int16))
    known = np.where(step != 0, np.arange(len(step)), len(step) - 1)
    known = np.minimum.accumulate(known[::-1])[::-1]
    rising = np.append(step[known] > 0, True)
    sample = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    sample, common = _sorted_sample(text, sample, depth)
    edges = np.searchsorted(text[sample], np.arange(257))

    falling_queue, rising_queue = BucketQueue(memory_entries), BucketQueue(memory_entries)
    up = _Inducer(text, ~rising, falling_queue)
    for byte in range(256):
        up.next_bucket()
        last = None
        for places, shared in falling_queue.blocks(byte):
            if last is None:
                shared = np.append(np.int32(0), shared[1:])
            up.visit(places, shared)
            last = places[-1]
        own, shared = sample[edges[byte] : edges[byte + 1]], common[edges[byte] : edges[byte + 1]].copy()
        if len(own):
            shared[0] = 0 if last is None else common_prefix(text, last, own[0], depth)
            up.visit(own, shared)

    down = _Inducer(text, rising, rising_queue)
    for byte in range(255, -1, -1):
        down.next_bucket()
        last = None
        for places, shared in rising_queue.blocks(byte):
            if last is None:
                shared = np.append(np.int32(0), shared[1:])
            down.visit(places, shared)
            last = places[-1]
        places, shared = falling_queue.all(byte)
        if len(places):
            first = 0 if last is None else common_prefix(text, last, places[-1], depth)
            down.visit(places[::-1], np.append(np.int32(first), shared[:0:-1]))

    for byte in range(256):
        low, low_shared = falling_queue.all(byte)
        high, high_shared = rising_queue.all(byte)
        middle = common_prefix(text, low[-1], high[-1], depth) if len(low) and len(high) else 0
        places = np.concatenate([low, high[::-1]])
        shared = np.concatenate([low_shared, [middle] if len(high) else [], high_shared[:0:-1]]).astype(np.int32)
        shared[:1] = 0
        inside = places < len(text) - 2
        if not inside.all():
            gone = np.flatnonzero(~inside)
            for g in gone[gone + 1 < len(places)]:
                shared[g + 1] = min(shared[g], shared[g + 1])
            places, shared = places[inside], shared[inside]
        yield places, shared
