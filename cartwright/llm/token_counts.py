"""Token counts of documents, without storing their tokens."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.arrays import documents, map_texts
from cartwright.llm.encoding import encoder, load_vocabulary


def count_tokens(docs: DataFrame, vocabulary: str, context: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether it is longer than ``context`` tokens.

    ``vocabulary`` is the path of a tokenizers file. Texts are encoded whole,
    without added special tokens or truncation, in batches of about equal
    bytes; only lengths leave the encoder. Null and empty texts have 0 tokens.
    Repeated rows are counted one by one, other columns are ignored, and an
    empty table gives an empty result.
    """
    shared = load_vocabulary(docs.sparkSession, vocabulary)

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        n = encoder(shared.value).lengths(part["text"].to_pylist())
        return pa.record_batch([part["doc_id"], part["n_bytes"], pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    sized = documents(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    key = docs.schema["doc_id"].dataType.simpleString()
    counted = map_texts(sized, count, f"doc_id {key}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of the table ``documents`` with the lower-casing word vocabulary."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
