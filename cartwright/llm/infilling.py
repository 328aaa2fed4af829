"""Fill-in-the-middle training texts: a part of each text moves to its end.

Texts are cut between lines, at two places drawn from a hash of the document's
id. An indexable skip list finds them: its lanes hold how many lines and how
many code points each link passes, so a cut is reached by adding up widths from
the sparsest lane down. Only the two places leave Python; Spark puts the parts
together.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

#: What stands before the first part, the last part and the part to fill in.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A link of one lane passes as many links of the lane below.
_REACH = 16
_CUTS = StructType().add("n", LongType()).add("prefix_chars", IntegerType()).add("middle_chars", IntegerType())


class LineIndex:
    """The lines of a text as a skip list; each includes its line break."""

    def __init__(self, text: str):
        chars = [len(line) + 1 for line in text.split("\n")]
        chars[-1] -= 1
        if not chars[-1]:
            chars.pop()
        self.count = len(chars)
        self._lanes = [([1] * len(chars), chars)]
        while len(self._lanes[-1][0]) > _REACH:
            below = self._lanes[-1]
            self._lanes.append(tuple([sum(widths[i : i + _REACH]) for i in range(0, len(widths), _REACH)] for widths in below))

    def code_points(self, lines: int) -> int:
        """How many code points the first ``lines`` lines have."""
        link = passed = chars = 0
        for line_widths, char_widths in reversed(self._lanes):
            link *= _REACH
            while link < len(line_widths) and passed + line_widths[link] <= lines:
                passed += line_widths[link]
                chars += char_widths[link]
                link += 1
        return chars


@F.arrow_udf(_CUTS)
def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    found = []
    for whole, a, b in zip(text, one.to_pylist(), other.to_pylist()):
        lines = LineIndex(whole.as_py())
        first, second = sorted((a % (lines.count + 1), b % (lines.count + 1)))
        start = lines.code_points(first)
        found.append((lines.count, start, lines.code_points(second) - start))
    types = pa.int64(), pa.int32(), pa.int32()
    return pa.StructArray.from_arrays(list(map(pa.array, zip(*found), types)) if found else [pa.array([], t) for t in types], ["n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, of which ``suffix_first`` percent begin with the last part.

    Returns ``row`` (the whole row, so that no name can clash), ``n`` (lines),
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. The form is
    ``psm`` (first part, last part, middle), ``spm`` (last part, first part,
    middle) or ``plain``: the text as it is, with null widths. Plain are also
    empty texts, null ones (taken as empty) and those that hold a marker, so
    every output can be turned back with ``restored``. Draws depend on the seed
    and the id alone: rows that share an id, or have none, share their draws.
    An empty table gives an empty result.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substr(drawn, F.lit(8 * k + 1), F.lit(8)), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    text = F.coalesce("text", F.lit("")).alias("text")
    cut = docs.select(F.struct("*").alias("row"), text, *numbers).withColumn("cut", _cuts("text", "h1", "h2"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= rate)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    first, middle = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    before = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), first))
    after = F.concat(F.lit(SUFFIX), F.substr("text", first + middle + 1))
    moved = F.concat(F.lit(MIDDLE), F.substr("text", first + 1, middle))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(before, after, moved)).otherwise(F.concat(after, before, moved))
    widths = [F.when(F.col("form") != "plain", c.cast("long")).alias(name) for c, name in ((first, "prefix_chars"), (middle, "middle_chars"))]
    return cut.withColumn("form", form).select("row", "cut.n", "form", *widths, output.alias("output"))


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``.

    The parts hold no marker, and none can arise where two parts meet, so the
    output splits at its three markers only.
    """
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    psm = F.concat(parts[1], parts[3], parts[2])
    spm = F.concat(parts[2], parts[3], parts[1])
    form = F.col(form) if isinstance(form, str) else form
    return F.when(form == "plain", F.col(output) if isinstance(output, str) else output).when(form == "psm", psm).otherwise(spm)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange the table ``documents`` and turn it back; both texts are returned as checksums."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return made.select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
