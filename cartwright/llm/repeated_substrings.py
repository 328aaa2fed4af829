"""Removing byte strings that stand earlier in the corpus, found in suffix arrays.

Equal strings of a fixed length hold the same minimiser, the least hash of the
short byte runs inside them. Strings whose minimiser occurs once can't repeat.
The text around all other minimisers travels to the shard of its minimiser, so
all copies of a string meet in one shard. There the suffixes are sorted by
induction, and neighbours that share a long enough prefix are one string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.arrays import Ranges, documents, map_texts, mix, sliding_min, utf8
from cartwright.llm.spans import marked, row_key, with_spans
from cartwright.llm.suffix_sort import sorted_suffixes

#: Bytes in the runs that minimisers are chosen from.
_RUN = 24
#: A shard is sorted in parts of whole minimisers with about so many bytes.
SHARD_BYTES = 4 << 20


def _windows(part: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...] | None:
    """Of a batch: the hash of each byte run, the minimiser of each window, each byte's document, and which windows lie in one."""
    data, offsets = utf8(part["text"])
    if len(data) < length:
        return None
    run = min(_RUN, length)
    at = np.arange(len(data) - run + 1)
    hashes = Ranges(data).hash(at, at + run)
    least = sliding_min(hashes, length - run + 1)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    return hashes, least, row, row[: len(least)] == row[length - 1 :]


def anchors(part: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Every place whose hash is the minimiser of a window: its document and that hash."""
    if (found := _windows(part, length)) is None:
        return None
    hashes, least, row, whole = found
    around = np.zeros(len(hashes) - len(least), np.uint64)
    greatest = ~sliding_min(~np.concatenate([around, np.where(whole, least, 0), around]), len(around) + 1)
    places = np.flatnonzero(greatest == hashes)
    return row[places], hashes[places]


def stretches(part: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...] | None:
    """Runs of windows with one minimiser: document, first window, number of windows and minimiser."""
    if (found := _windows(part, length)) is None:
        return None
    _, least, row, whole = found
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1 : len(least)] != row[: len(least) - 1]) | ~whole[:-1]
    heads = np.flatnonzero(new & whole)
    stops = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + 1
    return row[heads], heads, stops - heads, least[heads]


def _groups(batches: Iterator[pa.RecordBatch], size: Callable[[pa.RecordBatch], int], limit: int) -> Iterator[pa.Table]:
    """Tables of about ``limit`` in size from rows sorted by ``minimiser``; none is split between two."""
    held: list[pa.RecordBatch] = []
    total = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        total += size(batch)
        if total < limit or held[0]["minimiser"][0] == batch["minimiser"][-1]:
            continue
        table = pa.Table.from_batches(held)
        keys = table["minimiser"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        total = sum(map(size, held))
    if held:
        yield pa.Table.from_batches(held)


def repeated_minimisers(texts: DataFrame, length: int) -> DataFrame:
    """For each text, its minimisers that occur again there or anywhere else."""

    def find(part: pa.RecordBatch) -> pa.RecordBatch | None:
        if (found := anchors(part, length)) is None:
            return None
        of = pa.array(found[0])
        return pa.record_batch(
            [pa.array(found[1].view(np.int64)), part["key_id"].take(of), part["key_text"].take(of)], ["minimiser", "key_id", "key_text"]
        )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.RecordBatch | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([before, batch] if before is not None else [batch]).combine_chunks()
            keys = table["minimiser"].to_numpy()
            same = keys[1:] == keys[:-1]
            again = np.append(same, False) | np.append(False, same)
            # The last row goes along to the next batch, to be compared there; seen twice does no harm.
            yield from table.filter(pa.array(again)).to_batches()
            before = table.slice(len(table) - 1).to_batches()[0]

    schema = "minimiser long, key_id long, key_text long"
    dealt = map_texts(texts, find, schema).repartition("minimiser").sortWithinPartitions("minimiser")
    return dealt.mapInArrow(keep, schema).groupBy("key_id", "key_text").agg(F.collect_set("minimiser").alias("minimisers"))


def _stretch_rows(part: pa.RecordBatch, length: int) -> pa.RecordBatch | None:
    """The bytes around the repeated minimisers of a batch."""
    if (found := stretches(part, length)) is None:
        return None
    row, heads, windows, least = found
    wanted = part["minimisers"]
    of = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
    salt = mix(np.arange(1, len(wanted) + 1, dtype=np.uint64))
    chosen = np.isin(least ^ salt[row], wanted.flatten().to_numpy().view(np.uint64) ^ salt[of])
    row, heads, windows, least = row[chosen], heads[chosen], windows[chosen], least[chosen]
    data, offsets = utf8(part["text"])
    raw = data.tobytes()
    strings = [raw[a:b] for a, b in zip(heads.tolist(), (heads + windows + length - 1).tolist())]
    columns = [part[c].take(pa.array(row)) for c in ("key_id", "key_text")]
    return pa.record_batch(
        [pa.array(least.view(np.int64)), *columns, pa.array(heads - offsets[row]), pa.array(strings, pa.binary())],
        ["minimiser", "key_id", "key_text", "first", "bytes"],
    )


def later_copies(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of bytes in windows that stand earlier too, among the stretches of ``table``.

    Of equal stretches only the earliest is sorted; the others are later copies from end to end.
    """
    ids, texts, first = (table[c].to_numpy() for c in ("key_id", "key_text", "first"))
    strings = table["bytes"].to_pylist()
    # Documents in order: by id, and by text where an id is null or stands at several texts.
    order = np.lexsort((texts, ids))
    docs = np.empty(len(ids), np.int64)
    docs[order] = np.cumsum((np.diff(ids[order], prepend=ids[order[:1]]) != 0) | (np.diff(texts[order], prepend=texts[order[:1]]) != 0))
    earliest: dict[bytes, int] = {}
    same = np.arange(len(strings))
    for i in np.lexsort((first, docs)).tolist():
        same[i] = earliest.setdefault(strings[i], i)
    chosen = np.fromiter(earliest.values(), np.int64)
    sizes = np.array([len(b) for b in strings])
    ranges = lambda of, a, b: pa.record_batch([pa.array(x) for x in (ids[of], texts[of], a, b)], ["key_id", "key_text", "first", "last"])
    copies = np.flatnonzero((docs != docs[same]) | (first != first[same]))
    yield ranges(copies, first[copies], first[copies] + sizes[copies])

    # The bytes between stretches can't be part of a window, so any will do.
    text = np.frombuffer(b"\0".join(earliest) + b"\0", np.uint8)
    ids, texts, docs, first, sizes = ids[chosen], texts[chosen], docs[chosen], first[chosen], sizes[chosen] + 1
    begin = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    window = np.arange(len(text)) - begin[row] <= sizes[row] - 1 - length
    members, groups, count = [], [], 0
    for places, shared in sorted_suffixes(text, length):
        group = count + np.cumsum(shared < length)
        count = int(group[-1]) if len(group) else count
        members.append(places[window[places]])
        groups.append(group[window[places]])
    place, group = np.concatenate(members), np.concatenate(groups)
    several = np.bincount(group, minlength=count + 1)[group] > 1
    place, group = place[several], group[several]
    start = first[row[place]] + place - begin[row[place]]
    order = np.lexsort((start, docs[row[place]], group))
    place, group, start, doc = place[order], group[order], start[order], docs[row[place]][order]
    head = np.flatnonzero(np.diff(group, prepend=-1))
    leader = np.repeat(head, np.diff(np.append(head, len(group))))
    later = np.sort(place[(doc != doc[leader]) | (start != start[leader])])
    if not len(later):
        return
    new = np.append(True, (np.diff(later) > 1) | (row[later[1:]] != row[later[:-1]]))
    last = np.append(new[1:], True)
    of = row[later[new]]
    shift = first[of] - begin[of]
    yield ranges(of, later[new] + shift, later[last] + shift + length)


def remove_later_copies(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller ``doc_id``, or the same document further left. Different
    texts with the same id or none are documents of their own, in an order
    that follows from their texts; rows equal in id and text count as one. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    other bytes. Strings are judged on the input. Null texts are empty, null
    ids come first, other columns are ignored, and an empty table gives an
    empty result.
    """
    texts = documents(docs).select("doc_id", "text", *row_key())
    repeated = repeated_minimisers(texts.select("text", "key_id", "key_text"), length)
    around = map_texts(
        texts.join(repeated, ["key_id", "key_text"]), lambda p: _stretch_rows(p, length),
        "minimiser long, key_id long, key_text long, first long, bytes binary",
    )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, lambda b: b["bytes"].nbytes, SHARD_BYTES):
            if table.num_rows:
                yield from later_copies(table, length)

    shards = around.repartition("minimiser").sortWithinPartitions("minimiser")
    spans = shards.mapInArrow(sort, "key_id long, key_text long, first long, last long")

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(part["text"])
        sizes = np.diff(offsets)
        gone = marked(part["spans"], sizes)
        starts = gone & ~np.append(False, gone[:-1])
        edges = offsets[:-1][sizes > 0]
        starts[edges] = gone[edges]
        sums = [np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, starts)]
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        columns = [pa.array(np.asarray(x, np.int64)) for x in (sizes, *sums)]
        return pa.record_batch([part["doc_id"], *columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_texts(with_spans(texts, spans), cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_later_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated strings of 100 bytes from the table ``documents``."""
    kept = remove_later_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
