"""Order MinHash fingerprints: estimates of likeness that notice moved text, not only changed words.

A text becomes overlapping runs of three words. Runs that occur again are told
apart by their number of occurrence. Their hashes fall into 64 ranges. In each
range the two least are chosen, put in the order in which they stand in the
text, and hashed together. Two texts agree in a range if they share both runs
and their order, so shuffled paragraphs lower the likeness.

Short texts leave ranges with fewer than two runs, which would record no order.
Their runs are hashed again, in as many rounds as fill the ranges; a range takes
its runs from the earliest rounds, so short and long texts stay comparable.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
#: Characters of scripts written without spaces: Thai to Lao, Khmer, Chinese and Japanese.
_ALONE = r"\u0E00-\u0EFF\u1780-\u17FF\u2E80-\u9FFF"
_RUN = 3
_RANGE_BITS = 6
#: A hash and a place in one number: the place has the lower 31 bits.
_PLACE_BITS = 31
_DIGITS = 6
#: Runs, over all rounds, that leave hardly any range with fewer than two (3 in 1000); and bits for a number below that.
_ENOUGH = 512
_ENOUGH_BITS = 9


def _hash_of(x: Column) -> Column:
    return F.shiftright(x, _PLACE_BITS)


def _place_of(x: Column) -> Column:
    return x.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))


def _range_of(x: Column) -> Column:
    return F.shiftright(x, 64 - _RANGE_BITS)


def _join(hashed: Column, place: Column) -> Column:
    return F.shiftleft(hashed, _PLACE_BITS).bitwiseOR(place)


def _units(text: str) -> Column:
    """Words; in texts of scripts without spaces, each of their characters stands alone."""
    value = F.coalesce(text, F.lit(""))
    single = F.regexp_extract_all(value, F.lit(rf"[{_ALONE}]|[^\x20\x09-\x0D{_ALONE}]+"), F.lit(0))
    words = F.split(value, _SPACE)
    return F.when(value.rlike(f"[{_ALONE}]"), single).otherwise(F.array_remove(words, ""))


def _numbered(again: str) -> Column:
    """New hashes for runs after their first occurrence, from the sorted array ``again``."""
    values = F.col(again)
    first = F.filter(
        F.sequence(F.lit(0), F.size(values) - 1),
        lambda i: (i == 0) | (_hash_of(F.get(values, i)) != _hash_of(F.get(values, i - 1))),
    )
    spans = F.transform(first, lambda a, k: F.struct(a.alias("a"), F.coalesce(F.get(first, k + 1), F.size(values)).alias("b")))
    renumber = lambda span: F.transform(
        F.slice(values, span["a"] + 1, span["b"] - span["a"]),
        lambda x, n: _join(F.xxhash64(_hash_of(x), n + 1), _place_of(x)),
    )
    return F.when(F.size(values) > 0, F.flatten(F.transform(spans, renumber))).otherwise(values)


def _refilled(run: str) -> Column:
    """The runs of a short text under the hashes of all rounds: range, round, hash and index in ``run``, in one number each."""
    count = F.size(run)
    rounds = F.ceil(F.lit(_ENOUGH) / count).cast("int")

    def entry(x: Column, i: Column, turn: Column) -> Column:
        hashed = F.when(turn == 0, x).otherwise(F.xxhash64(_hash_of(x), turn))
        after_range = F.shiftrightunsigned(F.shiftleft(hashed, _RANGE_BITS), _RANGE_BITS + 2 * _ENOUGH_BITS)
        range_ = F.shiftleft(_range_of(hashed), 64 - _RANGE_BITS)
        turn = F.shiftleft(turn.cast("long"), 64 - _RANGE_BITS - _ENOUGH_BITS)
        return range_.bitwiseOR(turn).bitwiseOR(F.shiftleft(after_range, _ENOUGH_BITS)).bitwiseOR(i.cast("long"))

    turns = F.sequence(F.lit(0), rounds - 1)
    return F.sort_array(F.flatten(F.transform(turns, lambda turn: F.transform(run, lambda x, i: entry(x, i, turn)))))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, an array with a number for each range that holds a run: the range, then 18 bits of hash.

    Null texts and texts without a word give an empty array. Texts of fewer than three words are one run.
    """
    unit, run, again, least = (f"{name}__{x}" for x in ("unit", "run", "again", "least"))
    count = F.size(unit)
    runs = F.transform(
        F.slice(unit, F.lit(1), F.greatest(count - (_RUN - 1), F.least(count, F.lit(1)))),
        lambda u, i: _join(F.xxhash64(u, *(F.get(unit, i + k) for k in range(1, _RUN))), i),
    )
    # The first has no neighbour before it; comparing with null is never true.
    repeats = lambda x, i: F.coalesce(_hash_of(x.bitwiseXOR(F.get(run, i - 1))) == 0, F.lit(False))
    short = F.size(run).between(1, _ENOUGH - 1)
    run_of = lambda v: F.when(short, F.get(run, v.bitwiseAND(F.lit(_ENOUGH - 1)).cast("int"))).otherwise(v)

    def pair(v: Column, i: Column) -> Column:
        after = F.get(least, i + 1)
        alone = after.isNull() | (_range_of(v) != _range_of(after))
        x, other = run_of(v), run_of(after)
        ordered = F.when(_place_of(x) < _place_of(other), F.xxhash64(_hash_of(x), _hash_of(other)))
        hashed = F.when(alone, F.xxhash64(_hash_of(x))).otherwise(F.coalesce(ordered, F.xxhash64(_hash_of(other), _hash_of(x))))
        low = _DIGITS * 4 - _RANGE_BITS
        digits = F.shiftleft(_range_of(v) + (1 << _RANGE_BITS - 1), low).bitwiseOR(F.shiftrightunsigned(hashed, 64 - low))
        follows = (i > 0) & (_range_of(v) == _range_of(F.get(least, i - 1)))
        return F.when(~follows, digits)

    return (
        df.withColumn(unit, _units(text))
        .withColumn(run, F.sort_array(runs))
        .drop(unit)
        .withColumn(again, F.filter(run, repeats))
        .withColumn(run, F.when(F.size(again) > 0, F.sort_array(F.concat(F.filter(run, lambda x, i: ~repeats(x, i)), _numbered(again)))).otherwise(F.col(run)))
        .withColumn(least, F.when(short, _refilled(run)).otherwise(F.col(run)))
        .withColumn(least, F.filter(least, lambda x, i: (i < 2) | (_range_of(x.bitwiseXOR(F.get(least, i - 2))) != 0)))
        .withColumn(name, F.array_compact(F.transform(least, pair)))
        .drop(run, again, least)
    )


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, six for each range."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), _DIGITS, "0")), "")


def likeness(a: str, b: str) -> Column:
    """The share of ranges in which two fingerprints agree, of those that either has; 1 if both are empty."""
    ranges = lambda x: F.transform(x, lambda v: F.shiftright(v, _DIGITS * 4 - _RANGE_BITS))
    of = F.size(F.array_union(ranges(a), ranges(b)))
    return F.when(of > 0, F.size(F.array_intersect(a, b)) / of).otherwise(F.lit(1.0))


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Add to each row, as ``next_<column>``, values of the row with the next lower ``doc_id``; after the least comes the greatest.

    The ids are cut into ranges of about equal numbers of rows. The greatest id
    of a range also visits the range above, where it follows the least id, so
    one shuffle is enough and no task sees more than its range. Rows with equal
    ids follow each other in order of the columns.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / count for k in range(1, count + 1)]
    found = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 100 * count)), F.max("doc_id")).first()
    bounds = sorted({*(found[0] or []), found[1]} - {None})
    edges = F.array(*map(F.lit, bounds)).cast("array<long>")
    own = F.size(F.filter(edges, lambda b: b < F.coalesce("doc_id", F.lit(-(1 << 63)))))
    place = lambda at, visits: F.struct(at.cast("int").alias("range"), F.lit(visits).alias("visits"))
    both = F.array(place(own, False), place((own + 1) % max(len(bounds), 1), True))
    places = F.when(F.array_contains(edges, F.col("doc_id")), both).otherwise(F.array(place(own, False)))
    row = Window.partitionBy("at.range").orderBy("at.visits", F.col("doc_id").desc(), *columns)
    dealt = docs.withColumn("at", F.explode(places))
    return dealt.withColumns({f"next_{c}": F.lead(c).over(row) for c in columns}).filter("not at.visits").drop("at")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its second half replaced by the start of the next document.

    ``near_edited`` and ``near_next`` compare a text's fingerprint with that of
    its edited text and of the next document. Null texts are empty, equal texts
    have equal fingerprints, repeated rows stay, other columns are ignored, and
    an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chars = F.length("text")
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    pairs = with_next(with_fingerprint(texts, "text", "own"), "text", "own").withColumn("edited", edited)
    return with_fingerprint(pairs, "edited", "changed").select(
        "doc_id",
        chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "next_own").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the table ``documents`` and its edited texts."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
