"""Collecting marked ranges of documents and cutting them out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Tells apart rows that hold different texts, even where their ids are null or repeated."""
    return [F.coalesce(doc_id, F.lit(-(1 << 63))).alias("key_id"), F.xxhash64(text).alias("key_text")]


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each row of ``docs`` with its ranges (``key_id``, ``key_text``, ``first``, ``last``); none: null."""
    own = spans.groupBy("key_id", "key_text").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return docs.join(own, ["key_id", "key_text"], "left")


def marked(spans: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """For documents of ``sizes`` units laid end to end, whether a range (``last`` not included) covers each unit."""
    edges = np.zeros(int(sizes.sum()) + 1, np.int64)
    counts = np.diff(spans.offsets.to_numpy()) if spans.null_count == 0 else np.array([len(s) if s else 0 for s in spans.to_pylist()])
    base = np.repeat(np.cumsum(sizes) - sizes, counts)
    flat = spans.flatten()
    np.add.at(edges, base + flat.field("first").to_numpy(), 1)
    np.add.at(edges, base + flat.field("last").to_numpy(), -1)
    return np.cumsum(edges[:-1]) > 0

