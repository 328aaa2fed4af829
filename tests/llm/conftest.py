"""Small document tables for the tests of the text operators."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from texts; extra columns reuse names that operators use inside."""

    def make(texts: list[str | None], **columns: list) -> DataFrame:
        n = len(texts)
        rows = zip(columns.get("doc_id", range(n)), texts, columns.get("lang", ["en"] * n), columns.get("source", ["s"] * n), range(n), range(n))
        return spark.createDataFrame(list(rows), "doc_id long, text string, lang string, source string, length long, count long").repartition(3)

    return make


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Made-up texts with white space, scripts and special strings that are easy to get wrong.
ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "a  b", "x \n y", " lead", "trail ", "one\n\ntwo", "it's <|endoftext|> ok<|endoftext|>", "\0 a b\0",
    "á ́b c", "don't  do\tit\r\nnow", "Σας ΟΔΟΣ", "漢字 かな 😀😀 é", "no break  em", "same text", "same text", "long " * 250_000, "x" * 70_000,
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
