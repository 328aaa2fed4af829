"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and is stored before
the next begins, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.language import UNKNOWN, identify_language
from cartwright.llm.mixing import mix_sources
from cartwright.llm.packing import pack_documents
from cartwright.llm.repeated_passages import remove_repeated_passages
from cartwright.llm.simhash import first_of_each_group
from cartwright.llm.spans import row_key
from cartwright.sources.tables import new_run_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in any known language or mix of languages; null and wordless texts go."""
    return identify_language(docs).filter(F.col("lang_pred") != UNKNOWN).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Texts decide, not ids: a null id is kept where its group has no other, and
    different texts stay although they share an id.
    """
    key = ["key_id", "key_text"]
    keyed = docs.select(F.struct("*").alias("row"), *row_key())
    return keyed.join(first_of_each_group(docs, shingle=4, most=4), key, "left_semi").dropDuplicates(key).select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that stand elsewhere, and drop documents that had nothing else."""
    cut = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    columns = [changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns]
    return cut.filter("n_words > n_removed").select(columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents until sources have their target weights."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix and pack it into sequences of 1024 ids."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
