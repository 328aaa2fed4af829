"""A Merkle tree over a table: one digest for all rows, and a proof for each.

Every row is a leaf. Within a source, runs of ``RUN`` neighbours are hashed
into parents until one node is left, and the sources' nodes are hashed in the
same way into the root. Whoever keeps the root can check any row with the
digests that stand beside its way up.

Trees grow level by level. Window functions of fixed offset show each node the
others of its run, and the first of a run hashes them into its parent. A level
has a sixteenth of the rows of the one below, so all levels together cost
little more than the leaves, and no task holds more than its share of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.sources.tables import new_run_folder

#: Neighbours that share a parent.
RUN = 16
_PLACE_BITS = 33


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 of the values in order, each with its length before it; ``-`` stands for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _numbered(nodes: DataFrame, folder: str, name: str, *order: str) -> DataFrame:
    """Adds each node's ``place`` in its ``tree``, counted from 0 by ``order``, and the ``size`` of the tree.

    Rows are sorted in ranges, so a large tree is spread over many tasks. The
    sorted table is stored before places are derived from it, since another
    run of the same sort could draw other ranges.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    kept = _stored(ranged.withColumn("at", F.monotonically_increasing_id()), folder, name)
    kept = kept.withColumn("range", F.shiftright("at", _PLACE_BITS))
    parts = kept.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("range")) - F.col("n")
    parts = parts.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return kept.join(parts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds ``run`` and the digests of the others in it: those ``left`` of the node and those ``right`` of it."""
    slot, run = F.col("place") % RUN, F.floor(F.col("place") / RUN)
    length = F.least(F.lit(RUN), F.col("size") - run * RUN)
    near = Window.partitionBy("tree", "run").orderBy("place")
    left = [F.when(slot >= k, F.lag("digest", k).over(near)) for k in range(RUN - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(near)) for k in range(1, RUN)]
    return nodes.withColumn("run", run).withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level. The only node of a tree stays as it is."""
    hashed = F.when(F.col("size") > 1, F.sha2(F.concat("digest", "right"), 256)).otherwise(F.col("digest"))
    first = _with_siblings(nodes).filter(F.col("place") % RUN == 0)
    return first.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / RUN).alias("size"), hashed.alias("digest"))


def _levels(nodes: DataFrame, folder: str, name: str) -> list[DataFrame]:
    """``nodes`` and the levels above them, up to one with a single node for each tree."""
    levels, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(levels) == 1:
        levels.append(_stored(_parents(levels[-1]), folder, f"{name}-{len(levels)}"))
        largest = -(-largest // RUN)
    return levels


def _proven(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand proofs down from the top of ``levels`` to its first one; each node puts its own siblings in front."""
    own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array())
    for nodes in reversed(levels[:-1]):
        above = above.drop("size", "digest").withColumnsRenamed({"place": "run", "proof": "rest"})
        joined = _with_siblings(nodes).join(above, ["tree", "run"])
        above = joined.withColumn("proof", F.concat(own, "rest")).drop("left", "right", "run", "rest")
    return above


def add_proofs(leaves: DataFrame) -> DataFrame:
    """Build the tree over rows with ``source``, ``doc_id`` and ``leaf``, and give each row its proof.

    Returns ``row`` (the whole row, so that no name can clash), ``subroot``
    (the node of its source), ``root`` and ``proof``: for every level on the
    way up, the digests ``left`` and ``right`` of the node. Sources follow each
    other in UTF-8 order and the rows of a source by id; null comes first. Rows
    that share an id follow each other by leaf, so the root depends on the
    rows alone and not on how they are stored. An empty table gives an empty
    result.
    """
    folder = new_run_folder(leaves.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    rows = leaves.select(tree, F.col("doc_id").alias("id"), F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    rows = _levels(_numbered(_stored(rows, folder, "leaves"), folder, "sorted", "id", "digest").drop("id"), folder, "rows")
    tops = rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = _levels(_numbered(tops, folder, "subroots", "source"), folder, "sources")
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    proven = _proven(sources, sources[-1].withColumns({"root": F.col("digest"), "proof": nothing}))
    subroots = proven.select(F.col("source").alias("tree"), "place", F.col("digest").alias("subroot"), "root", "proof")
    return _proven(rows, subroots.withColumn("place", F.lit(0).cast("long"))).select("row", "subroot", "root", "proof")


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and a proof; it equals the tree's root if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, beside: F.sha2(F.concat(beside.left, node, beside.right), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside.left, beside.right)), ""), 256)
