"""Language identification word by word, with a linear-chain conditional random field.

Each word gets a score for each language from its byte trigrams (those at its
edges include the space, so they are affixes), its first and last four bytes and
the word itself. Learned transitions between neighbours keep a language going,
and forward-backward turns both into probabilities. So a text that switches
languages is read as the languages it holds. A document's language is the one
with the largest share of its words.
"""

from __future__ import annotations

import random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.arrays import IS_SPACE, Ranges, map_texts

UNKNOWN = "und"
#: What the model learns from: so many different texts of each language, so many words of each text, and so many
#: languages at most, the most frequent ones.
TEXTS_PER_LANGUAGE, WORDS_PER_TEXT, LANGUAGES = 400, 150, 200
#: Words are taken in so many stretches, spread evenly over the text. Longer words are read in parts.
_STRETCHES, _WORD = 5, r"[^\x20\x09-\x0D]{1,60}"
_TABLE_BITS = 18
#: Chains are read in parts of so many words.
_PART = 128
_STEPS = 60
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Words(NamedTuple):
    """Feature numbers of all words of a batch."""

    grams: np.ndarray
    edges: np.ndarray
    single: np.ndarray
    has_letter: np.ndarray
    first: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _slot(value: np.ndarray, kind: int) -> np.ndarray:
    return ((value.astype(np.uint64) * np.uint64(4) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def features(texts: list[str | None]) -> Words:
    coded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(coded) + b"    ", np.uint8)
    offsets = 1 + np.cumsum([0, *(len(c) + 1 for c in coded)])
    space = IS_SPACE[data]
    starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    low = np.where(space, 32, np.where((data >= 65) & (data <= 90), data + 32, data)).astype(np.uint32)
    three = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
    four = three[:-1] << 8 | low[3:]
    single = np.stack([_slot(four[starts], 1), _slot(four[np.maximum(ends - 4, 0)], 2), _slot(Ranges(low.astype(np.uint8)).hash(starts, ends), 3)], axis=1)
    letters = np.concatenate([[0], np.cumsum(_IS_LETTER[data])])
    return Words(
        _slot(three, 0).astype(np.int32), np.stack([starts - 1, ends - 1], axis=1).ravel(), single.astype(np.int32),
        letters[ends] > letters[starts], np.searchsorted(starts, offsets),
    )


def _scores(words: Words, weights: np.ndarray) -> np.ndarray:
    if not len(words.single):
        return np.zeros((0, weights.shape[1]), np.float32)
    return np.add.reduceat(weights[words.grams], words.edges, axis=0)[::2] + weights[words.single].sum(axis=1)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of each language, and the expected transitions of all words together."""
    counts = np.diff(first)
    parts = -(-counts // _PART)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(scores)) - first[row]
    part = (np.cumsum(parts) - parts)[row] + place // _PART
    place %= _PART
    sizes = np.bincount(part, minlength=parts.sum())
    n = scores.shape[1]
    emitted = np.ones((_PART, len(sizes), n), np.float32)
    emitted[place, part] = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions).astype(np.float32)
    ahead, back = np.empty_like(emitted), np.ones_like(emitted)
    steps = int(sizes.max(initial=0))
    for t in range(steps):
        ahead[t] = emitted[t] * (ahead[t - 1] @ moves if t else 1)
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    expected = np.zeros((n, n))
    for t in range(steps - 2, -1, -1):
        follows = (sizes > t + 1)[:, None]
        next_ = emitted[t + 1] * back[t + 1]
        value = next_ @ moves.T
        total = (ahead[t] * value).sum(axis=1, keepdims=True)
        expected += moves * ((ahead[t] / total * follows).T @ next_)
        back[t] = np.where(follows, value / value.sum(axis=1, keepdims=True), 1)
    belief = ahead[place, part] * back[place, part]
    return belief / belief.sum(axis=1, keepdims=True), expected


def switched_texts(samples: list[tuple[str, str]], seed: int = 0) -> tuple[list[str], list[list[str]]]:
    """Splice labelled texts into chains that change language now and then, with a label for each word."""
    draw = random.Random(seed)
    cut = [(lang, words[i : i + size]) for lang, text in samples if (words := text.split()) for i, size in [(0, draw.randrange(5, 60)), (60, 90)] if words[i : i + size]]
    draw.shuffle(cut)
    texts, labels = [], []
    for i in range(0, len(cut), 4):
        texts.append(" ".join(w for _, words in cut[i : i + 4] for w in words))
        # Words may hold white space of other kinds, which isn't a boundary here.
        labels.append([lang for lang, words in cut[i : i + 4] for w in words for _ in w.encode().split()])
    return texts, labels


def train(samples: list[tuple[str, str]], steps: int = _STEPS) -> Model:
    """Fit the field to (language, text) pairs by gradient ascent on its likelihood."""
    languages = sorted({lang for lang, _ in samples})
    n = len(languages)
    weights, transitions = np.zeros((1 << _TABLE_BITS, n), np.float32), np.zeros((n, n))
    if n < 2:
        return Model(languages, weights, transitions)
    texts, labels = switched_texts(samples)
    words = features(texts)
    truth = np.array([languages.index(x) for chain in labels for x in chain])
    moved = np.zeros((n, n))
    inner = np.ones(len(truth), bool)
    place = np.arange(len(truth)) - np.repeat(words.first[:-1], np.diff(words.first))
    inner[place % _PART == 0] = False
    np.add.at(moved, (truth[:-1][inner[1:]], truth[1:][inner[1:]]), 1)
    sizes = words.edges[1::2] - words.edges[::2]
    of_gram = np.repeat(np.arange(len(sizes)), sizes)
    grams = words.grams[np.arange(len(of_gram)) + np.repeat(words.edges[::2] - np.cumsum(sizes) + sizes, sizes)]
    slots = np.concatenate([grams, *words.single.T])
    of = np.concatenate([of_gram, *[np.arange(len(truth))] * 3])
    squares, move_squares = np.full(weights.shape, 1e-3, np.float32), np.full((n, n), 1e-3)
    for _ in range(steps):
        belief, expected = forward_backward(_scores(words, weights), transitions, words.first)
        error = -belief
        error[np.arange(len(truth)), truth] += 1
        gradient = np.stack([np.bincount(slots, error[of, k], len(weights)) for k in range(n)], axis=1) - 0.02 * weights
        squares += gradient**2
        weights += (0.3 * gradient / np.sqrt(squares)).astype(np.float32)
        change = moved - expected
        move_squares += change**2
        transitions += 0.3 * change / np.sqrt(move_squares)
    return Model(languages, weights, transitions)


def predict(model: Model, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The language of each text and its share of the text's words."""
    if not model.languages:
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    words = features(texts)
    belief, _ = forward_backward(_scores(words, model.weights), model.transitions, words.first)
    sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(belief * words.has_letter[:, None], axis=0, dtype=np.float64)])
    share = sums[words.first[1:]] - sums[words.first[:-1]]
    total = share.sum(axis=1)
    plain = np.concatenate([[0], np.cumsum(words.has_letter)])
    found = plain[words.first[1:]] > plain[words.first[:-1]]
    # Bytes above 127 may be letters or not; only texts without any of A to Z need the closer look.
    found = [bool(f) and (any(map(str.isalpha, t))) for f, t in zip(found, texts)]
    best = share.argmax(axis=1)
    return (
        [model.languages[b] if f else UNKNOWN for b, f in zip(best, found)],
        [min(1.0, float(s[b] / t)) if f else 0.0 for s, b, t, f in zip(share, best, total, found)],
    )


def labelled_sample(
    docs: DataFrame, texts: int = TEXTS_PER_LANGUAGE, words: int = WORDS_PER_TEXT, languages: int = LANGUAGES
) -> list[tuple[str, str]]:
    """Up to ``texts`` different texts of each non-null ``lang``, and up to ``words`` words from all over each.

    Texts are drawn by their hash, so copies count once and rare languages are
    drawn as often as frequent ones. What reaches the Spark driver is bounded
    by the three parameters, whatever the size of the table.
    """
    draw = F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1 << 52))
    labelled = docs.filter("lang is not null and text is not null").select("lang", "text", draw.alias("draw"))
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n"), F.count("*").alias("rows"))
    counts = counts.orderBy(F.desc("rows"), "lang").limit(languages).collect()
    if not counts:
        return []
    # Twice the share that is needed on average; the rest is cut off below.
    limit = F.create_map(*(F.lit(x) for r in counts for x in (r.lang, int(min(1.0, 2 * texts / r.n) * (1 << 52)))))
    chosen = labelled.filter(F.col("draw") < limit[F.col("lang")]).dropDuplicates(["lang", "draw"])
    chosen = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))).filter(F.col("rank") <= texts)
    found = chosen.select("lang", F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)).alias("words"))
    size, stretch = F.size("words"), words // _STRETCHES
    starts = [F.floor(k * (size - stretch) / (_STRETCHES - 1)).cast("int") + 1 for k in range(_STRETCHES)]
    spread = F.concat(*[F.slice("words", start, stretch) for start in starts])
    rows = found.select("lang", F.array_join(F.when(size > words, spread).otherwise(F.col("words")), " ")).collect()
    return sorted(map(tuple, rows))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by the checksum of their id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_language(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text; learn from the labelled rows that aren't held out.

    Returns ``row`` (the whole row, so that no name can clash), ``held_out``,
    ``lang_pred`` and ``score``. Only text decides. Null texts, texts without a
    letter and tables without labels give ``und`` with score 0. Repeated rows
    get equal results, and an empty table gives an empty result.
    """
    model = train(labelled_sample(docs.filter(~held_out())))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct("*").alias("row"), "text", held_out().alias("held_out"))

    def label(part: pa.RecordBatch) -> pa.RecordBatch:
        languages, scores = predict(shared.value, part["text"].to_pylist())
        return pa.record_batch(
            [part["row"], part["held_out"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["row", "held_out", "lang_pred", "score"]
        )

    return map_texts(rows, label, f"row {rows.schema['row'].dataType.simpleString()}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return identify_language(docs).select("row.doc_id", "held_out", "lang_pred", "score")
