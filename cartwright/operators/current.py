"""Current state of a keyed feed.

Feeds re-send a key with new values, and a re-sent row always lands later, so
the current row of a key is the one with the latest ``loaded_at``. Rows that
share a key and ``loaded_at`` are exact copies, which makes the choice unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.sources.schemas import FEED_KEYS


def latest_rows(
    df: DataFrame, key: str | list[str], order_col: str = "loaded_at", earliest: bool = False
) -> DataFrame:
    """One row per non-NULL key: its row with the largest ``order_col`` (the
    smallest with ``earliest``).

    Written as ``row_number() = 1`` so that Catalyst plans a per-partition
    group limit on both sides of the shuffle by key; every key has only a few
    versions, so no key is hot.
    """
    keys = [key] if isinstance(key, str) else list(key)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    order = F.col(order_col).asc() if earliest else F.col(order_col).desc()
    w = Window.partitionBy(*keys).orderBy(order)
    return (
        df.where(not_null)
        .withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_feed(df: DataFrame, feed: str) -> DataFrame:
    """Current rows of a named feed, keyed by its first column."""
    return latest_rows(df, FEED_KEYS[feed])


def current_feeds(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: current_feed(df, name) for name, df in feeds.items()}


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """The order feed reduced to each order's latest landed version, raw text kept."""
    return latest_rows(shop_orders, "order_id")
