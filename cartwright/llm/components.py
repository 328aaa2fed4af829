"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.sources.tables import new_run_folder


def _least(pairs: DataFrame) -> DataFrame:
    """Add the least neighbour ``m`` of each ``u``; partial sums keep a hot node's rows apart."""
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """The least id reachable, for every id in ``edges`` (long columns ``u`` and ``v``).

    Returns ``u`` and ``root``; an id that is its own root may be absent. Edges
    are turned towards smaller ids, from larger and from smaller neighbours in
    turn, until each points to its root. Every turn is stored, so a lost
    executor costs one turn at most.
    """
    spark, folder = edges.sparkSession, new_run_folder(edges.sparkSession, "components")
    turned = F.struct(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    current, before, turn = edges.filter("u <> v").select(turned.alias("e")).select("e.*").distinct(), None, 0
    while True:
        current.write.parquet(f"{folder}/{turn}")
        current = spark.read.parquet(f"{folder}/{turn}")
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return current.select("u", F.col("v").alias("root"))
        before, turn = state, turn + 1
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least(both).filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        small = _least(large)
        current = small.select("u", F.col("m").alias("v")).union(small.filter("v <> m").select("v", "m")).distinct()
