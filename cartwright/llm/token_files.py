"""Binary files of token ids with Elias-Fano document boundaries.

A shard file holds, one after the other: a header, the boundaries of its
documents, their ids (and which of them are null), and one array with the
token ids of all documents. Numbers are little-endian; token ids take two
bytes where the vocabulary allows it. A shard never splits a document.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.arrays import by_bytes, documents
from cartwright.llm.elias_fano import EliasFano
from cartwright.llm.encoding import encoder, load_vocabulary
from cartwright.sources.tables import new_run_folder

_MAGIC = b"TOKENID1"
#: After the magic: bytes of a token id, bits of a low part, documents, bytes of the high part, token ids.
_HEADER = np.dtype("<i8")
SHARD_IDS = 1 << 23
_MANIFEST = "path string, first_doc_id long, place int, n_docs long, n_ids long"


class Shard(NamedTuple):
    doc_ids: list[int | None]
    boundaries: EliasFano
    ids: np.ndarray

    def document(self, i: int) -> np.ndarray:
        """The token ids of the shard's document at place ``i``."""
        return self.ids[self.boundaries[i] : self.boundaries[i + 1]]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w[\w+.-]*:", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


def write_shard(path: str, doc_ids: list[int | None], documents_ids: list[np.ndarray]) -> None:
    store, name = _open(path)
    store.create_dir(os.path.dirname(name), recursive=True)
    bounds = EliasFano.encode(np.cumsum([0, *map(len, documents_ids)]))
    id_type = documents_ids[0].dtype
    header = np.array([id_type.itemsize, bounds.low_width, len(doc_ids), len(bounds.high), bounds.decode()[-1]], _HEADER)
    with store.open_output_stream(name) as out:
        for part in (
            _MAGIC, header, bounds.low, bounds.high, np.array([x or 0 for x in doc_ids], "<i8"),
            np.packbits([x is None for x in doc_ids]), *documents_ids,
        ):
            out.write(part if isinstance(part, bytes) else part.tobytes())


def read_shard(path: str) -> Shard:
    store, name = _open(path)
    with store.open_input_file(name) as file:
        data = np.frombuffer(file.read_buffer(), np.uint8)
    if data[:8].tobytes() != _MAGIC:
        raise ValueError(f"{path} is no token file")
    width, low_width, count, high_size, n_ids = data[8:48].view(_HEADER).tolist()
    sizes = (48, ((count + 1) * low_width + 7) // 8, high_size, 8 * count, (count + 7) // 8, width * n_ids)
    _, low, high, names, null, ids = np.split(data, np.cumsum(sizes))[:6]
    nulls = np.unpackbits(null)[:count]
    doc_ids = [None if gone else x for x, gone in zip(np.frombuffer(names.tobytes(), "<i8").tolist(), nulls)]
    return Shard(doc_ids, EliasFano(count + 1, low_width, low, high), np.frombuffer(ids.tobytes(), f"<u{width}"))


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int) -> DataFrame:
    """Encode all texts and write them to shard files under ``folder``, in ascending ``doc_id`` order.

    Returns the manifest, one row for each file: path, first document, sizes.
    It is stored beside the files and names only those of tasks that ended
    well, so a task that runs again after an executor is lost does no harm.
    Null and empty texts hold only ``end_id``. Null ids come first, rows with
    equal ids follow each other, and an empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    shared = load_vocabulary(spark, vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[int | None] = []
        held: list[np.ndarray] = []
        size = place = 0

        def flush() -> pa.RecordBatch:
            write_shard(path := f"{folder}/shards/{uuid.uuid4().hex}.bin", names, held)
            row = [[path], [names[0]], [place], [len(names)], [size]]
            types = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            return pa.record_batch([pa.array(x, t) for x, t in zip(row, types)], ["path", "first_doc_id", "place", "n_docs", "n_ids"])

        for batch in batches:
            for part in by_bytes(batch):
                coder = encoder(shared.value)
                end = np.array([end_id], coder.id_type)
                names += part["doc_id"].to_pylist()
                held += (new := [np.append(x, end) for x in coder.ids(part["text"].to_pylist())])
                size += sum(map(len, new))
                if size >= SHARD_IDS:
                    yield flush()
                    names, held, size, place = [], [], 0, place + 1
        if names:
            yield flush()

    ordered = documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row for each document in the files: where it starts among all ids, its size and its checksum."""
    order = Window.orderBy(F.col("first_doc_id").asc_nulls_first(), "place")
    based = manifest.withColumn("base", F.sum("n_ids").over(order) - F.col("n_ids"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist()):
                shard = read_shard(path)
                bounds = shard.boundaries.decode()
                sums = [zlib.crc32(shard.ids[a:b].astype("<u4")) for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [pa.array(shard.doc_ids, pa.int64()), pa.array(bounds[:-1] + base), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return based.repartition("path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table ``documents`` as token files under the shared folder and read them back."""
    manifest = write_token_files(
        spark.read.parquet(f"{folder}/documents.parquet"),
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
        new_run_folder(spark, "token_files"),
        end_id=2,
    )
    return read_token_files(manifest)
