"""Removing passages of words that stand anywhere else in the corpus, found by super-k-mers.

A window is a fixed number of words. Its minimiser is the least hash of the
word runs inside it, so equal windows have equal minimisers. Consecutive
windows with the same minimiser travel together, as one packed string with a
64-bit number for each window, to the bucket of that minimiser. There the
windows are sorted and counted. Windows are only compared under one minimiser,
so two different windows are taken for one only if both of their 64-bit hashes
agree.

A passage that many documents share would send a large part of the corpus to one
bucket. Minimisers with much more text than others are therefore looked for in a
sample first, and their windows are dealt out and counted one by one instead.
Both ways find the same windows, so the sample decides on the load only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.arrays import Ranges, documents, map_texts, sliding_min, utf8, word_spans
from cartwright.llm.spans import marked, row_key, with_spans
from cartwright.sources.tables import new_run_folder

#: Words in the runs that minimisers are chosen from.
_RUN = 8
_ROWS_AT_ONCE = 1 << 15
#: Bytes of packed rows from which a minimiser is crowded, and the share of documents that is searched for such.
CROWDED_BYTES = 1 << 20
_SAMPLE = 1 / 64
#: The most crowded minimisers that are told apart; their list is sent to all tasks.
_MOST_CROWDED = 1 << 20
#: Of a packed row, besides its windows.
_ROW_BYTES = 28
_PACKED = "minimiser long, key_id long, key_text long, first int, windows binary"


def packed_windows(part: pa.RecordBatch, window: int) -> pa.RecordBatch | None:
    """The super-k-mers of a batch: minimiser, first window and packed window hashes."""
    data, offsets = utf8(part["text"])
    starts, ends, first = word_spans(data, offsets)
    if len(starts) < window:
        return None
    words = Ranges(Ranges(data).hash(starts, ends), seed=1)
    run = min(_RUN, window)
    at = np.arange(len(starts))
    runs = words.hash(at[: len(at) - run + 1], at[run - 1 :] + 1)
    least = sliding_min(runs, window - run + 1)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(row[: len(least)] == row[window - 1 :])
    if not len(whole):
        return None
    hashes = words.hash(whole, whole + window).astype("<u8")
    new = np.ones(len(whole), bool)
    new[1:] = (np.diff(whole) > 1) | (least[whole[1:]] != least[whole[:-1]]) | (row[whole[1:]] != row[whole[:-1]])
    heads = np.flatnonzero(new)
    packed = pa.Array.from_buffers(
        pa.binary(), len(heads), [None, pa.py_buffer((np.append(heads, len(whole)) * 8).astype(np.int32)), pa.py_buffer(hashes)]
    )
    of = row[whole[heads]]
    return pa.record_batch(
        [
            pa.array(least[whole[heads]].view(np.int64)), part["key_id"].take(pa.array(of)), part["key_text"].take(pa.array(of)),
            pa.array((whole[heads] - first[of]).astype(np.int32)), packed,
        ],
        ["minimiser", "key_id", "key_text", "first", "windows"],
    )


def _count(table: pa.Table, window: int) -> pa.RecordBatch | None:
    """Sort and count the windows of ``table`` under their minimisers."""
    if not table.num_rows:
        return None
    # Offsets of 64 bits keep a column of any size in one chunk.
    large = table.schema.set(table.schema.get_field_index("windows"), pa.field("windows", pa.large_binary()))
    table = table.cast(large).combine_chunks()
    packed = table["windows"].chunk(0)
    offsets = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset : packed.offset + len(packed) + 1] // 8
    hashes = np.frombuffer(packed.buffers()[2], "<u8")[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)
    minimiser = table["minimiser"].to_numpy()
    order = np.lexsort((hashes, minimiser[row]))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (minimiser[row[order[1:]]] == minimiser[row[order[:-1]]])
    found = np.zeros(len(hashes), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    at = np.flatnonzero(found)
    if not len(at):
        return None
    head = np.ones(len(at), bool)
    head[1:] = (np.diff(at) > 1) | (row[at[1:]] != row[at[:-1]])
    tail = np.append(head[1:], True)
    of = row[at[head]]
    begin = table["first"].to_numpy()[of].astype(np.int64) - (offsets[of] - offsets[0])
    columns = [table[c].chunk(0).take(pa.array(of)) for c in ("key_id", "key_text")]
    return pa.record_batch([*columns, pa.array(begin + at[head]), pa.array(begin + at[tail] + window)], ["key_id", "key_text", "first", "last"])


def crowded_minimisers(docs: DataFrame, window: int, most: int = CROWDED_BYTES, sample: float = _SAMPLE) -> np.ndarray:
    """Sorted minimisers that hold over ``most`` bytes of packed rows, judged by a share ``sample`` of the rows."""
    some = docs.sample(sample, seed=5) if sample < 1 else docs
    size = F.sum(F.octet_length("windows") + _ROW_BYTES)
    packed = map_texts(some, lambda p: packed_windows(p, window), _PACKED)
    found = packed.groupBy("minimiser").agg(size.alias("size")).filter(F.col("size") > most * sample)
    return np.sort(np.array([r[0] for r in found.orderBy(F.desc("size")).limit(_MOST_CROWDED).collect()], np.int64))


def _single_windows(part: pa.RecordBatch) -> pa.RecordBatch:
    """A row for each window of packed rows."""
    sizes = pc.binary_length(part["windows"]).to_numpy() // 8
    of = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = np.frombuffer(b"".join(part["windows"].to_pylist()), "<i8")
    columns = [part[c].take(pa.array(of)) for c in ("minimiser", "key_id", "key_text")]
    first = part["first"].to_numpy()[of].astype(np.int64) + place
    return pa.record_batch([*columns, pa.array(first), pa.array(hashes)], ["minimiser", "key_id", "key_text", "first", "hash"])


def _crowded_spans(docs: DataFrame, window: int, crowded: Broadcast) -> DataFrame:
    """Repeated windows of crowded minimisers: counted within tasks first, then found again by a join that Spark can split."""

    def single(part: pa.RecordBatch) -> pa.RecordBatch | None:
        packed = packed_windows(part, window)
        return packed and _single_windows(packed.filter(pa.array(np.isin(packed["minimiser"].to_numpy(), crowded.value))))

    folder = new_run_folder(docs.sparkSession, "passages")
    map_texts(docs, single, "minimiser long, key_id long, key_text long, first long, hash long").write.parquet(folder)
    windows = docs.sparkSession.read.parquet(folder)
    repeated = windows.groupBy("minimiser", "hash").agg(F.count("*").alias("n")).filter("n > 1")
    found = windows.join(repeated, ["minimiser", "hash"])
    return found.select("key_id", "key_text", "first", (F.col("first") + window).alias("last"))


def repeated_spans(docs: DataFrame, window: int, crowded: np.ndarray | None = None) -> DataFrame:
    """Ranges of words in windows that occur more than once; ``docs`` has ``text`` and the columns of ``row_key``.

    The windows of the minimisers in ``crowded`` (sorted; else those of
    ``crowded_minimisers``) do not meet in one task.
    """
    crowded = crowded_minimisers(docs, window) if crowded is None else crowded
    shared = docs.sparkSession.sparkContext.broadcast(crowded)

    def usual(part: pa.RecordBatch) -> pa.RecordBatch | None:
        packed = packed_windows(part, window)
        return packed and packed.filter(pa.array(~np.isin(packed["minimiser"].to_numpy(), shared.value)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < _ROWS_AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            keys = table["minimiser"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
            if cut and (out := _count(table.slice(0, cut), window)) is not None:
                yield out
            held, rows = table.slice(cut).to_batches(), 0
        if held and (out := _count(pa.Table.from_batches(held), window)) is not None:
            yield out

    grouped = map_texts(docs, usual, _PACKED).repartition("minimiser").sortWithinPartitions("minimiser")
    spans = grouped.mapInArrow(count, "key_id long, key_text long, first long, last long")
    return spans.unionByName(_crowded_spans(docs, window, shared)) if len(crowded) else spans


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that stands anywhere else, first occurrence included.

    Returns ``row`` (the whole row, so that no name can clash), ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by single spaces; where
    nothing is removed and ``text`` is not null, ``row.text`` holds them as
    they were. Windows are judged on the input. Null texts have no words,
    texts shorter than a window stay whole, repeated rows lose all their
    windows, and an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), *row_key(), F.struct("*").alias("row"))
    spans = repeated_spans(texts.select("text", "key_id", "key_text"), window)
    joined = with_spans(texts.drop("text"), spans).select("row", F.coalesce("row.text", F.lit("")).alias("text"), "spans")

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(part["text"])
        starts, ends, first = word_spans(data, offsets)
        counts = np.diff(first)
        gone = marked(part["spans"], counts)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
        kept = []
        for text, a, b in zip(part["text"].to_pylist(), first[:-1], first[1:]):
            words = text.encode().split()
            kept.append(b" ".join(words if not gone[a:b].any() else [w for w, g in zip(words, gone[a:b].tolist()) if not g]))
        return pa.record_batch(
            [part["row"], pa.array(counts.astype(np.int64)), pa.array(removed.astype(np.int64)), pa.array(kept).cast(pa.string())],
            ["row", "n_words", "n_removed", "kept"],
        )

    return map_texts(joined, cut, f"row {joined.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated windows of 35 words from the table ``documents``."""
    docs = documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return remove_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
