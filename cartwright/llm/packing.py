"""Packing documents into training sequences of a fixed length, with proof of how good the packing is.

Documents longer than a sequence are cut into full sequences and one shorter
first piece. The pieces that don't fill a sequence are dealt into groups, and
each group is packed by best-fit decreasing. Dual feasible functions give a
lower bound on the sequences that a group needs. Groups that reach theirs are
done. The others exchange the documents of all sequences that have a gap, and
are packed again, as long as that saves sequences.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cartwright.llm.arrays import documents, map_texts
from cartwright.llm.encoding import encoder, load_vocabulary
from cartwright.sources.tables import new_run_folder

GROUP_ITEMS = 50_000
ROUNDS = 3


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """The fewest bins that any packing of ``sizes`` needs, as far as dual feasible functions tell.

    Two families are tried. One drops items below a limit and counts those that
    leave less than the limit free as a whole bin. The other rounds sizes to
    multiples of 1/k.
    """
    if not len(sizes):
        return 0
    counts = np.bincount(sizes, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    best = -(-int(counts @ size) // capacity)
    whole, volume = np.cumsum(counts[::-1])[::-1], np.cumsum(counts * size)
    for limit in range(1, capacity // 2 + 1):
        middle = int(volume[capacity - limit] - volume[limit - 1])
        best = max(best, int(whole[capacity - limit + 1]) + -(-middle // capacity))
    for k in range(1, 51):
        rounded = np.where((k + 1) * size % capacity == 0, size * k, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int(counts @ rounded) // (k * capacity)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The bin and the offset of each item, and the number of bins."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes, count = 0, 0  # bit i of open_sizes: some bin has i free
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = open_sizes >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                open_sizes ^= 1 << room
        else:
            room, at, count = capacity, count, count + 1
        bins[i], offsets[i] = at, capacity - room
        if room > size:
            free[room - size].append(at)
            open_sizes |= 1 << room - size
    return bins, offsets, count


def encoded_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Each text's ids with ``end_id`` after them, as pieces of at most ``capacity``; only the first may be shorter."""
    shared = load_vocabulary(docs.sparkSession, vocabulary)

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        rows: list[tuple] = []
        for row, ids in enumerate(encoder(shared.value).ids(part["text"].to_pylist())):
            ids = np.append(ids, ids.dtype.type(end_id)).astype("<u4")
            edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            rows += ((row, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:])))
        row, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows))
        return pa.record_batch(
            [part["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
            ["doc_id", "piece", "start", "length", "ids_crc32"],
        )

    key = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(documents(docs), cut, f"doc_id {key}, piece int, start long, length long, ids_crc32 long")


def _packed(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one group, unless the packing that its items had was as good."""
    sizes = group["length"].to_numpy()
    bins, offsets, count = best_fit_decreasing(sizes, capacity)
    before = group["sequence_id"].nunique() if group["sequence_id"].notna().all() else count + 1
    group = group.copy()
    if count < before:
        group["sequence_id"] = group["group"].to_numpy() * (1 << 32) + bins
        group["offset"] = offsets
    filled = group.groupby("sequence_id")["length"].transform("sum")
    group["loose"] = (filled < capacity) & (min(count, before) > lower_bound(sizes, capacity))
    return group


def pack(pieces: DataFrame, capacity: int, group_items: int = GROUP_ITEMS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Other columns stay. Repeated rows are packed one by one, and an empty table
    gives an empty result. Groups hold about ``group_items`` rows however large
    the table is, and whole sequences move between groups, so no task sees more.
    """
    spark, folder = pieces.sparkSession, new_run_folder(pieces.sparkSession, "packing")
    pieces.write.parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    full = stored.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    loose = stored.filter(F.col("length") < capacity).select(
        "*", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset")
    )
    done, used = full, 0
    for turn in range(rounds):
        count = loose.count()
        if not count:
            break
        groups = -(-count // group_items)
        # Rows are dealt by their place in the stored table, so equal ones spread too. Later, sequences
        # move whole, so that a group can compare its packing with the one before.
        dealt = F.xxhash64("sequence_id", F.lit(turn)) if turn else F.xxhash64(F.monotonically_increasing_id())
        keyed = loose.withColumn("group", F.lit(used) + F.pmod(dealt, F.lit(groups)))
        used += groups
        schema = StructType([*keyed.schema.fields, StructField("loose", BooleanType())])
        keyed.groupBy("group").applyInPandas(lambda g: _packed(g, capacity), schema).write.parquet(f"{folder}/round-{turn}")
        result = spark.read.parquet(f"{folder}/round-{turn}")
        again = F.col("loose") & F.lit(turn + 1 < rounds and groups > 1)
        done = done.unionByName(result.filter(~again).drop("group", "loose"))
        loose = result.filter(again).drop("group", "loose")
    return done


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Encode whole texts and pack them into sequences of at most ``capacity`` ids.

    Null and empty texts are one id, ``end_id``. Repeated rows are packed as
    often as they occur, and null or repeated ids stand at their pieces as given. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return pack(encoded_pieces(docs, vocabulary, capacity, end_id), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the table ``documents`` into sequences of 1024 ids."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
