"""Mixing sources to target weights by repeating and thinning whole documents.

The words of each source are summed, targets are derived from the sums, and a
source's rate is its target over its size. A document is emitted floor(rate)
times, and once more with the probability of the remaining fraction, drawn from
a hash of its id and text. The same input and seed give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.sources.tables import storage_root

#: A source is repeated at most this often.
MOST_COPIES = 3
#: Up to so many sources, a row of some 100 bytes each, are sent to every executor.
BROADCAST_SOURCES = 100_000


def word_count(text: str | Column) -> Column:
    """The number of runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Words wanted of each source, from rows (``source``, ``source_size``).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    Together they get as many words as there are. No source gets more than
    ``most`` times its size; what it can't take goes to the others by weight.
    So each target is the lesser of that limit and its weight times one common
    level, which the running sums below find.
    """
    ranked = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    limit = F.col("source_size") * most
    rising = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.sum(limit).over(rising) + limit
    weight_left = F.sum("weight").over(every) - F.sum("weight").over(rising) + F.col("weight")
    level = ranked.withColumn("level", left / weight_left)
    return level.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.max("level").over(every)).alias("target"))


def plan_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc`` (the whole row, so that no name can clash), ``size`` in
    words, ``source_size``, ``target`` and ``copies``. Null texts have size 0
    and null sources form a source of their own. Each text has a draw of its
    own, also where ids are null or repeated; only rows equal in both get equal
    draws. An empty table gives an empty result.
    """
    storage_root(docs.sparkSession)
    sized = docs.select(F.struct("*").alias("doc"), word_count("text").alias("size"))
    sums = sized.groupBy(F.col("doc.source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sums).checkpoint()
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64("doc.doc_id", "doc.text", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    joined = sized.join(targets, F.col("doc.source").eqNullSafe(F.col("source"))).drop("source")
    return joined.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents: the rows of ``docs``, each as often as the mix takes it."""
    planned = plan_copies(docs, seed).filter("copies > 0")
    return planned.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def mixed_document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the table ``documents`` takes of each document."""
    planned = plan_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return planned.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
