"""Reading the raw feeds.

A feed folder holds one Parquet dataset per feed, named ``<feed>.parquet``.
Feeds are read with their declared schema, so a value of
another type fails at read time, and a missing or renamed column fails before.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.expressions import ts_literal
from cartwright.sources.schemas import FEED_SCHEMAS, FEEDS


def feed_path(folder: str, feed: str) -> str:
    return f"{folder.rstrip('/')}/{feed}.parquet"


class MissingColumnsError(ValueError):
    """Raised when a feed lacks declared columns, which would otherwise read as NULL."""


def require_columns(spark: SparkSession, folder: str, feed: str) -> None:
    """Compare a feed's own columns with the declared ones; only file footers are read."""
    found = set(spark.read.parquet(feed_path(folder, feed)).columns)
    missing = [c for c in FEED_SCHEMAS[feed].names if c not in found]
    if missing:
        raise MissingColumnsError(f"{feed} lacks {', '.join(missing)}")


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One raw feed, read with its declared schema; fails if the feed lacks a declared column."""
    require_columns(spark, folder, feed)
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(feed_path(folder, feed))


def read_feeds(
    spark: SparkSession, folder: str, feeds: Iterable[str] = FEEDS
) -> dict[str, DataFrame]:
    """Several raw feeds by name. Reading is lazy: nothing is scanned yet."""
    return {name: read_feed(spark, folder, name) for name in feeds}


def landed(df: DataFrame, since: str | None = None, before: str | None = None) -> DataFrame:
    """Rows whose ``loaded_at`` is at or after ``since`` and earlier than ``before``.

    The filter is on a plain column, so it reaches the Parquet scan and skips
    row groups. A raw table stored by landing month is filtered on that month
    too, so that files of other months aren't even opened.
    """
    for limit, holds in ((since, lambda c, t: c >= t), (before, lambda c, t: c < t)):
        if limit is not None:
            df = df.where(holds(F.col("loaded_at"), ts_literal(limit)))
            if "landed_month" in df.columns:
                month = F.trunc(ts_literal(limit), "month")
                df = df.where(F.col("landed_month") >= month if limit is since else F.col("landed_month") <= month)
    return df


def landed_before(feeds: dict[str, DataFrame], before: str) -> dict[str, DataFrame]:
    """The feeds as they stood at ``before``."""
    return {name: landed(df, before=before) for name, df in feeds.items()}


def landed_between(feeds: dict[str, DataFrame], start: str, end: str) -> dict[str, DataFrame]:
    """Rows that landed in ``[start, end)``."""
    return {name: landed(df, start, end) for name, df in feeds.items()}
