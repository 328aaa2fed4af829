"""Quality rules for documents: plain counts, and the perplexity of a language model of the corpus itself.

The model reads bytes. Spark counts every run of four bytes of all documents,
by language, and derives from them an interpolated Kneser-Ney model with three
discounts. The model grows with the corpus, so it isn't sent anywhere: it is
stored as sorted arrays in the shared folder, and each task that reads texts
looks up the ranges that their runs fall into. Texts never move. Those whose perplexity is far
above their language's usual range (noise), or far below it (text that repeats
itself), are rejected.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.arrays import IS_SPACE, Ranges, map_texts, utf8, word_spans
from cartwright.sources.tables import new_run_folder

ORDER = 4
#: Width of the accepted band on each side of the middle half, in widths of that half.
BAND = 1.5
MIN_WORDS = 50
#: Runs are counted for so many text bytes at once.
_COUNTED_BYTES = 8 << 20
#: Bytes of one stored array, and how many of them a task keeps.
_RANGE_BYTES, _KEPT_RANGES = 4 << 20, 16
#: Up to so many languages, a row of some 100 bytes each, are sent to every executor.
BROADCAST_LANGUAGES = 100_000
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _codes(data: np.ndarray) -> np.ndarray:
    """For each byte, the run of ``ORDER`` bytes that ends there, in one number; white space counts as a space."""
    padded = np.concatenate([np.full(ORDER - 1, 32, np.uint8), np.where(IS_SPACE[data], 32, data)]).astype(np.uint32)
    code = padded[: len(data)]
    for k in range(1, ORDER):
        code = code << np.uint32(8) | padded[k : len(data) + k]
    return code


def _keys(part: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """For each byte of a batch, its language's number and its run in one number; and the languages.

    Every text begins as if after spaces, whatever stands before it in the batch.
    """
    data, offsets = utf8(part["text"])
    codes = _codes(data)
    for k in range(1, ORDER):
        start = offsets[:-1][np.diff(offsets) >= k] + k - 1
        own = np.uint32((1 << 8 * k) - 1)
        codes[start] = codes[start] & own | np.uint32(0x20202020) & ~own
    lang = part["lang"].dictionary_encode()
    numbers = np.repeat(lang.indices.to_numpy().astype(np.uint64), np.diff(offsets))
    return numbers << np.uint64(32) | codes, lang.dictionary


def count_runs(texts: DataFrame) -> DataFrame:
    """How often each run of bytes occurs in each language: ``lang``, ``run``, ``n``."""

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        keys, names = _keys(part)
        keys, n = np.unique(keys, return_counts=True)
        lang = names.take(pa.array(keys >> np.uint64(32)))
        return pa.record_batch([lang, pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], ["lang", "run", "n"])

    counted = map_texts(texts, count, "lang string, run long, n long", limit=_COUNTED_BYTES)
    return counted.groupBy("lang", "run").agg(F.sum("n").alias("n"))


def for_each_language(rows: DataFrame, languages: int) -> DataFrame:
    """A table with one row for each of so many languages, sent to every executor if they are few."""
    return F.broadcast(rows) if languages <= BROADCAST_LANGUAGES else rows


def smoothed(counts: DataFrame) -> DataFrame:
    """Modified Kneser-Ney: the probability ``p`` of the last byte of every counted run, given those before.

    Below the full length, a run counts as often as different bytes stand
    before it. Each level takes a discount off its counts, larger for larger
    counts, and hands what it took to the level below.
    """
    levels, languages = [counts], counts.select("lang").distinct().count()
    for size in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy("lang", F.col("run").bitwiseAND(F.lit((1 << 8 * size) - 1)).alias("run")).agg(F.count("*").alias("n")))
    lower = None
    for level in reversed(levels):
        times = [F.count(F.when(F.col("n") == k, 1)) for k in range(1, 5)]
        found = level.groupBy("lang").agg(*(t.alias(f"n{k}") for k, t in enumerate(times, 1)))
        y = F.col("n1") / F.greatest(F.col("n1") + 2 * F.col("n2"), F.lit(1))
        # Small tables can lack some counts of counts; discounts stay between 0 and the count.
        off = [F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), F.coalesce(k - (k + 1) * y * F.try_divide(f"n{k + 1}", f"n{k}"), F.lit(k / 2)))) for k in (1, 2, 3)]
        discounts = found.select("lang", *(d.alias(f"d{k}") for k, d in enumerate(off, 1)))
        context = Window.partitionBy("lang", "context")
        discount = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        own = level.join(for_each_language(discounts, languages), "lang").withColumn("context", F.shiftright("run", 8)).select(
            "lang", "run", ((F.col("n") - discount) / F.sum("n").over(context)).alias("own"), (F.sum(discount).over(context) / F.sum("n").over(context)).alias("rest")
        )
        if lower is None:
            lower = own.select("lang", "run", (F.col("own") + F.col("rest") / 256).alias("p"), F.lit(1).alias("size"))
        else:
            size = ORDER - levels.index(level)
            tail = F.col("run").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1)).alias("tail")
            below = lower.select("lang", F.col("run").alias("tail"), F.col("p").alias("below"))
            lower = own.select("*", tail).join(below, ["lang", "tail"]).select("lang", "run", (F.col("own") + F.col("rest") * F.col("below")).alias("p"))
    return lower.select("lang", "run", "p")


class _Range(NamedTuple):
    path: str
    group: int
    first_lang: str
    last_lang: str


def _parquet(uri: str) -> pq.ParquetFile:
    store, path = fs.FileSystem.from_uri(uri)
    return pq.ParquetFile(path, filesystem=store)


class StoredModel:
    """Probabilities in Parquet files that are sorted by language and run; only the ranges asked for are read."""

    def __init__(self, paths: tuple[str, ...]):
        self._ranges = []
        for path in paths:
            with _parquet(path) as file:
                footer = file.metadata
            for group in range(footer.num_row_groups):
                lang = footer.row_group(group).column(0).statistics
                self._ranges.append(_Range(path, group, lang.min, lang.max))
        self._read = lru_cache(_KEPT_RANGES)(self._entries)

    @staticmethod
    def _entries(path: str, group: int, lang: str) -> tuple[np.ndarray, np.ndarray]:
        with _parquet(path) as file:
            entries = file.read_row_group(group)
        entries = entries.filter(pc.equal(entries["lang"], lang))
        return entries["run"].to_numpy().astype(np.uint32), np.log(entries["p"].to_numpy()).astype(np.float32)

    def log_probabilities(self, lang: str, runs: np.ndarray) -> np.ndarray:
        """The value of each run; all of them are in the model."""
        values = np.zeros(len(runs), np.float32)
        for part in self._ranges:
            if part.first_lang <= lang <= part.last_lang:
                known, value = self._read(part.path, part.group, lang)
                place = np.searchsorted(known, runs)
                place[place == len(known)] = 0
                found = known[place] == runs if len(known) else np.zeros(len(runs), bool)
                values[found] = value[place[found]]
        return values


@lru_cache(maxsize=1)
def _model(paths: tuple[str, ...]) -> StoredModel:
    """The model of this Python worker."""
    return StoredModel(paths)


def mean_surprise(part: pa.RecordBatch, model: StoredModel) -> np.ndarray:
    """The log perplexity of each text of a batch; 0 for empty texts."""
    _, offsets = utf8(part["text"])
    keys, names = _keys(part)
    number, runs = keys >> np.uint64(32), keys.astype(np.uint32)
    values = np.zeros(len(keys), np.float32)
    for k, lang in enumerate(names.to_pylist()):
        own = number == k
        values[own] = model.log_probabilities(lang, runs[own])
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return -(sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def _per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each item equals another of its document, and whether it equals an earlier one."""
    order = np.lexsort((hashes, row))
    same = (row[order[1:]] == row[order[:-1]]) & (hashes[order[1:]] == hashes[order[:-1]])
    any_, later = np.zeros(len(row), bool), np.zeros(len(row), bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    return any_, later


def plain_counts(part: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of three, of each text."""
    data, offsets = utf8(part["text"])
    starts, ends, first = word_spans(data, offsets)
    bytes_ = Ranges(data)
    n_words = np.diff(first)
    row = np.repeat(np.arange(len(n_words)), n_words)
    begins = (data & 0xC0) != 0x80
    breaks = np.flatnonzero(data == 10)
    line = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line = line[line < len(data)]
    line_end = np.append(line[1:], len(data))
    line_end -= (data[line_end - 1] == 10) & (line_end > line) if len(line) else 0
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line)
    line_row = np.searchsorted(offsets, line[worded], side="right") - 1
    _, again = _repeated(line_row, bytes_.hash(line[worded], line_end[worded]))
    words = Ranges(bytes_.hash(starts, ends), seed=1)
    at = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
    found, _ = _repeated(row[at], words.hash(at, at + 3))
    covered = np.zeros(len(row), bool)
    for k in range(3):
        covered[at[found] + k] = True
    return {
        "n_words": n_words,
        "word_chars": _per_document(begins & ~IS_SPACE[data], offsets),
        "n_symbols": _per_document(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_row[again], minlength=len(n_words)),
        "n_repeat_words": _per_document(covered, first),
    }


def judge_quality(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Count, score and judge every whole text of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed`` marks texts of fewer than 50 words and those with over half
    of their words in repeated runs. The others are kept if their perplexity is
    inside the band of their language, which lies around the quartiles of all
    its documents. Null texts have no words and fail; null languages form a
    language of their own. Repeated rows are judged alike, other columns are
    ignored, and an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "quality")
    lang = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("lang")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lang)
    count_runs(texts).write.parquet(f"{folder}/runs")
    model = smoothed(spark.read.parquet(f"{folder}/runs")).select("lang", "run", F.col("p").cast("float").alias("p"))
    ordered = model.repartitionByRange("lang", "run").sortWithinPartitions("lang", "run")
    ordered.write.option("parquet.block.size", _RANGE_BYTES).parquet(f"{folder}/model")
    files = tuple(spark.read.parquet(f"{folder}/model").inputFiles())
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        counts = plain_counts(part)
        columns = [part["doc_id"], part["lang"], *(pa.array(counts[n].astype(np.int64)) for n in names), pa.array(mean_surprise(part, _model(files)))]
        return pa.record_batch(columns, ["doc_id", "lang", *names, "log_perplexity"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, {', '.join(f'{n} long' for n in names)}, log_perplexity double"
    map_texts(texts, measure, schema).write.parquet(f"{folder}/scores")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scores = spark.read.parquet(f"{folder}/scores").withColumn("base_failed", failed)
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75])
    bands = scores.filter("not base_failed").groupBy("lang").agg(quartiles.alias("q")).select("lang", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))
    bands.write.parquet(f"{folder}/bands")
    bands = spark.read.parquet(f"{folder}/bands")
    reach = band * F.greatest(F.col("high") - F.col("low"), F.lit(0.01))
    usual = F.col("log_perplexity").between(F.col("low") - reach, F.col("high") + reach)
    return scores.join(for_each_language(bands, bands.count()), "lang", "left").select(
        "doc_id", *names, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"), F.exp("log_perplexity").alias("perplexity")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the table ``documents``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
