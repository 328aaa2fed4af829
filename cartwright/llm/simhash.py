"""Near-duplicate documents by SimHash and a self-join of binary tries.

A fingerprint is 64 bits long and is cut into six blocks. Fingerprints that
differ in at most four bits agree in two whole blocks or more, so those that
share two blocks meet in one group, for each of the 15 pairs of blocks. In a
group, the other bits form a binary trie. The join walks down pairs of its nodes
together, counts the bits in which they differ, and leaves a pair as soon as
there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.arrays import IS_SPACE, documents, map_texts, utf8, word_spans
from cartwright.llm.components import connected_components
from cartwright.llm.spans import row_key
from cartwright.sources.tables import new_run_folder

#: First bit and width of each block.
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
_PAIRS = list(combinations(range(len(BLOCKS)), 2))
MOST_BITS = len(BLOCKS) - 2
_REST = 44
_SHINGLES_AT_ONCE = 1 << 17
_PAIRS_AT_ONCE = 1 << 20


def fingerprints(part: pa.RecordBatch, shingle: int) -> np.ndarray:
    """SimHash of each text of a batch over the XXH64 of its word shingles, repeats included."""
    data, offsets = utf8(part["text"])
    starts, ends, first = word_spans(data, offsets)
    space = IS_SPACE[data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    place = np.cumsum(keep)
    lowered = np.where((data >= 65) & (data <= 90), data + 32, data)
    joined = np.where(space, 32, lowered)[keep].astype(np.uint8).tobytes()
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), shingles)
    head = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[row]
    tail = np.minimum(head + shingle, first[row + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip((place[starts[head]] - 1).tolist(), place[ends[tail] - 1].tolist())), "<u8", len(row)
    )
    ones = np.zeros((len(counts), 64), np.int64)
    for i in range(0, len(row), _SHINGLES_AT_ONCE):
        some = row[i : i + _SHINGLES_AT_ONCE]
        bits = np.unpackbits(hashes[i : i + _SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        edges = np.flatnonzero(np.diff(some, prepend=-1))
        ones[some[edges]] += np.add.reduceat(bits, edges, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of each ``a[i]`` and ``b[i]``; a class is named after its least member."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return labels
        parent = np.arange(len(labels))
        np.minimum.at(parent, high[apart], low[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]


def join_tries(values: np.ndarray, groups: np.ndarray, bits: int, most: int) -> np.ndarray:
    """Classes of values linked, inside their group, by chains of at most ``most`` differing bits.

    ``values`` are sorted, with the number of their group above ``bits`` lower
    bits. A node is a range of values. The error budget rises from 0 to
    ``most``, and pairs of nodes that are already one class are left out, so a
    dense cloud of near copies does not cost the square of its size.
    """
    labels = np.arange(len(values))
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    ends = np.append(starts[1:], len(values))
    large = ends - starts > 1
    roots = np.stack([starts[large], ends[large], starts[large], ends[large], np.zeros(large.sum(), np.int64)])
    for budget in range(1, most + 1):
        stack = [(bits - 1, roots)]
        mixed = np.cumsum(np.diff(labels, prepend=-1) != 0)
        while stack:
            bit, nodes = stack.pop()
            if nodes.shape[1] > _PAIRS_AT_ONCE:
                half = nodes.shape[1] // 2
                stack += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
                continue
            a, a_end, b, b_end, wrong = nodes
            one_class = (labels[a] == labels[b]) & (mixed[a] == mixed[a_end - 1]) & (mixed[b] == mixed[b_end - 1])
            nodes = nodes[:, ~one_class]
            a, a_end, b, b_end, wrong = nodes
            single = (a_end - a == 1) & (b_end - b == 1)
            if single.any():
                x, y = a[single], b[single]
                near = np.bitwise_count(values[x] ^ values[y]) <= budget
                if near.any():
                    labels = merge_labels(labels, x[near], y[near])
                    mixed = np.cumsum(np.diff(labels, prepend=-1) != 0)
                nodes = nodes[:, ~single]
                a, a_end, b, b_end, wrong = nodes
            if not nodes.shape[1]:
                continue
            middle = [np.searchsorted(values, (values[x] >> np.uint64(bit) | np.uint64(1)) << np.uint64(bit)) for x in (a, b)]
            a_mid, b_mid = (np.clip(m, low, high) for m, low, high in zip(middle, (a, b), (a_end, b_end)))
            same = a == b
            children = np.concatenate(
                [
                    np.stack([a, a_mid, b, b_mid, wrong]),
                    np.stack([a_mid, a_end, b_mid, b_end, wrong]),
                    np.stack([a, a_mid, b_mid, b_end, wrong + 1]),
                    np.stack([a_mid, a_end, b, b_mid, wrong + 1])[:, ~same],
                ],
                axis=1,
            )
            a, a_end, b, b_end, wrong = children
            alone = (a == b) & (a_end - a == 1)
            stack.append((bit - 1, children[:, (a < a_end) & (b < b_end) & (wrong <= budget) & ~alone]))
    return labels


def _group_number(pair: tuple[int, int], value):
    """The two shared blocks of a fingerprint in one number; for columns and for arrays."""
    (a, wide_a), (b, wide_b) = BLOCKS[pair[0]], BLOCKS[pair[1]]
    return (value >> np.uint64(a) & np.uint64((1 << wide_a) - 1)) << np.uint64(11) | value >> np.uint64(b) & np.uint64((1 << wide_b) - 1)


def _rest(pair: tuple[int, int], value: np.ndarray) -> np.ndarray:
    """The other four blocks side by side."""
    out = np.zeros(len(value), np.uint64)
    for k, (low, width) in enumerate(BLOCKS):
        if k not in pair:
            out = out << np.uint64(width) | value >> np.uint64(low) & np.uint64((1 << width) - 1)
    return out


def linked_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """Edges (``u``, ``v``) that connect the ids of all fingerprints within ``most`` bits of each other.

    ``prints`` has each ``fingerprint`` once, with an ``id``. A group sends one
    edge for each member at most, not one for each pair.
    """
    if most > MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} differing bits")
    block = lambda k: F.shiftrightunsigned("fingerprint", BLOCKS[k][0]).bitwiseAND(F.lit((1 << BLOCKS[k][1]) - 1))
    keys = [F.struct(F.lit(n).alias("pair"), block(a).alias("a"), block(b).alias("b")) for n, (a, b) in enumerate(_PAIRS)]
    dealt = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "id").select("key.pair", "fingerprint", "id", F.xxhash64("key").alias("at"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if (held := list(batches)) else None
        if table is None or not table.num_rows:
            return
        pair, ids = table["pair"].to_numpy(), table["id"].to_numpy()
        value = table["fingerprint"].to_numpy().view(np.uint64)
        group, rest = np.zeros(len(value), np.uint64), np.zeros(len(value), np.uint64)
        for n in np.unique(pair):
            own = pair == n
            group[own] = np.uint64(n << 22) | _group_number(_PAIRS[n], value[own])
            rest[own] = _rest(_PAIRS[n], value[own])
        _, group, size = np.unique(group, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(size[group] > 1)
        group = np.unique(group[shared], return_inverse=True)[1]
        for low in range(0, int(group.max(initial=-1)) + 1, 1 << 19):
            some = (group >= low) & (group < low + (1 << 19))
            number = (group[some] - low).astype(np.uint64)
            keyed = number << np.uint64(_REST) | rest[shared[some]]
            order = np.argsort(keyed)
            labels = join_tries(keyed[order], number[order].astype(np.int64), _REST, most)
            named = ids[shared[some]][order]
            linked = labels != np.arange(len(labels))
            yield pa.record_batch([pa.array(named[linked]), pa.array(named[labels[linked]])], ["u", "v"])

    return dealt.repartition("at").select("pair", "fingerprint", "id").mapInArrow(join, "u long, v long")


def _grouped(classes: DataFrame, most: int) -> DataFrame:
    """Add to rows with one ``fingerprint`` each the ``near``, a fingerprint that all linked ones share."""
    roots = connected_components(linked_fingerprints(classes.select("fingerprint", F.col("fingerprint").alias("id")), most))
    return classes.join(roots, F.col("fingerprint") == F.col("u"), "left").withColumn("near", F.coalesce("root", "fingerprint")).drop("u", "root")


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """The fingerprint of every text and the least ``doc_id`` it is linked to, over any number of links.

    Texts are lower-cased (A to Z) and cut into shingles of ``shingle`` words;
    shorter texts are one shingle. Null texts and texts without a word have
    fingerprint 0 and are linked like any other. Rows of equal fingerprint are
    joined before links are sought, so large groups of copies cost one entry.
    Rows with a null id link like any other and take the component of their
    group, which is null only where no row of the group has an id. Repeated rows stay, other columns are ignored, and an empty table gives an
    empty result.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "simhash")

    def hashed(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([part["doc_id"], pa.array(fingerprints(part, shingle).view(np.int64))], ["doc_id", "fingerprint"])

    map_texts(documents(docs), hashed, "doc_id long, fingerprint long").write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    grouped = _grouped(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), most)
    grouped.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    named = groups.join(groups.groupBy("near").agg(F.min("id").alias("component_id")), "near")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """The ``row_key`` of one row of each group of near duplicates: the least, and null ids only where there are no others.

    Groups are those of ``near_duplicates``, but fingerprints are linked by
    themselves and not by ids, so rows whose id is null or stands at several
    texts belong to the group of their own text.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "simhash")
    names = ["key_id", "key_text"]

    def hashed(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([*(part[n] for n in names), pa.array(fingerprints(part, shingle).view(np.int64))], [*names, "fingerprint"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), *row_key())
    map_texts(texts, hashed, "key_id long, key_text long, fingerprint long").write.parquet(f"{folder}/prints")
    no_id = (F.col("key_id") == F.lit(-(1 << 63))).alias("no_id")
    classes = spark.read.parquet(f"{folder}/prints").groupBy("fingerprint").agg(F.min(F.struct(no_id, *names)).alias("least"))
    return _grouped(classes, most).groupBy("near").agg(F.min("least").alias("least")).select(*(f"least.{n}" for n in names))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the table ``documents`` into near duplicates."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
