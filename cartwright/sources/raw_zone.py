"""The raw zone: every feed landed as a Parquet table, exactly as delivered.

``load_raw_zone`` checks that all nine feeds are present before writing
anything, reads each with its declared schema and replaces all raw tables at once.
``load_with_quarantine`` splits the six order and merchant feeds into rows
that pass validation and rows quarantined with the rule they broke.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.sources.feeds import feed_path, read_feeds, require_columns
from cartwright.sources.schemas import CORE_FEEDS, FEED_KEYS, FEED_SCHEMAS, FEEDS
from cartwright.sources.warehouse import Warehouse


class MissingFeedsError(FileNotFoundError):
    """Raised before any write when feeds are missing; names every one of them."""

    def __init__(self, missing: list[str]):
        super().__init__(f"missing feeds: {', '.join(missing)}")
        self.missing = missing


def _readable(spark: SparkSession, path: str, reader: Callable[[str], DataFrame]) -> bool:
    try:
        reader(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def default_reader(spark: SparkSession, feed: str) -> Callable[[str], DataFrame]:
    schema = FEED_SCHEMAS[feed]
    return lambda path: spark.read.schema(schema).parquet(path)


def load_raw_zone(
    warehouse: Warehouse,
    source_dir: str,
    feeds: tuple[str, ...] = FEEDS,
    reader: Callable[[SparkSession, str], Callable[[str], DataFrame]] = default_reader,
) -> DataFrame:
    """Replace each raw table with all rows of its feed; one row per feed with its count.

    All feeds are checked first, and a missing feed fails the job naming every
    missing one. A value that cannot be read as its declared type fails it
    too. The tables are called ``raw_<feed>`` and become current together after
    the last one is written, so a failed job changes none of them. They are
    stored by landing month; ``raw_feeds`` reads them. Row counts come from the
    stored tables.
    """
    spark = warehouse.spark
    missing = [f for f in feeds if not _readable(spark, feed_path(source_dir, f), reader(spark, f))]
    if missing:
        raise MissingFeedsError(missing)
    if reader is default_reader:
        for feed in feeds:
            require_columns(spark, source_dir, feed)
    read = {f"raw_{feed}": reader(spark, feed)(feed_path(source_dir, feed)) for feed in feeds}
    written = {name: warehouse.write_by_landing_time(name, df) for name, df in read.items()}
    warehouse.commit(written, of=dict.fromkeys(written, 1))
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(feed).alias("feed"), "row_count")
        for feed, df in raw_feeds(warehouse, feeds).items()
    ])


def raw_feeds(warehouse: Warehouse, feeds: tuple[str, ...] = FEEDS) -> dict[str, DataFrame]:
    """The stored raw tables, for any job that takes feeds.

    They also have the column ``landed_month``, by which filters on the landing
    time skip the files of other months.
    """
    return {feed: warehouse.read(f"raw_{feed}") for feed in feeds}


def _rule(name: str, cond: Column) -> Column:
    return F.when(cond, F.lit(name))


def validation_rules() -> dict[str, list[tuple[str, Column]]]:
    """Validation rules per feed: a row is bad when any rule's condition holds."""
    return {
        "shop_orders": [
            (
                "order_status not accepted",
                ~F.coalesce(
                    F.col("order_status").isin(
                        "cancelled", "pending", "partially_shipped", "shipped", "partially_cancelled"
                    ),
                    F.lit(False),
                ),
            ),
            ("ordered_at is null", F.col("ordered_at").isNull()),
        ],
        "order_lines": [
            ("order_id is null", F.col("order_id").isNull()),
            ("unit_price_in_cents is null", F.col("unit_price_in_cents").isNull()),
            ("quantity is null or below 1", F.coalesce(F.col("quantity") < 1, F.lit(True))),
            ("unit_price_in_cents is negative", F.coalesce(F.col("unit_price_in_cents") < 0, F.lit(False))),
        ],
        "shipments": [("order_id is null", F.col("order_id").isNull())],
        "shipment_lines": [
            ("shipment_id is null", F.col("shipment_id").isNull()),
            ("line_item_id is null", F.col("line_item_id").isNull()),
            (
                "quantity_shipped is null or below 0",
                F.coalesce(F.col("quantity_shipped") < 0, F.lit(True)),
            ),
        ],
        "products": [
            (
                "list_price_in_cents is null or negative",
                F.coalesce(F.col("list_price_in_cents") < 0, F.lit(True)),
            ),
        ],
        "merchants": [("merchant_name is null", F.col("merchant_name").isNull())],
    }


def with_broken_rule(df: DataFrame, feed: str) -> DataFrame:
    """Adds ``broken_rule``: the first rule the row breaks, or NULL for a good row."""
    key = FEED_KEYS[feed]
    rules = [(f"{key} is null", F.col(key).isNull()), *validation_rules().get(feed, [])]
    return df.withColumn("broken_rule", F.coalesce(*[_rule(n, c) for n, c in rules]))


def load_with_quarantine(
    spark: SparkSession, source_dir: str, dest_dir: str, feeds: tuple[str, ...] = CORE_FEEDS
) -> DataFrame:
    """Write good rows to ``<dest>/raw/<feed>`` and bad rows, with their rule, to
    ``<dest>/quarantine/<feed>``; one row per feed with the three counts.

    A feed that lacks a declared column fails the job before anything is
    written. Every row is written once. Repeats and orphans are not bad rows.
    """
    read = read_feeds(spark, source_dir, feeds)
    summaries = []
    for feed, df in read.items():
        tagged, loaded = with_broken_rule(df, feed), F.col("broken_rule").isNull()
        halves = {"raw": tagged.where(loaded).drop("broken_rule"), "quarantine": tagged.where(~loaded)}
        for half, rows in halves.items():
            rows.write.mode("overwrite").parquet(feed_path(f"{dest_dir.rstrip('/')}/{half}", feed))
        stored = [spark.read.parquet(feed_path(f"{dest_dir.rstrip('/')}/{half}", feed)).select(F.lit(half).alias("half")) for half in halves]
        summaries.append(
            stored[0].union(stored[1]).agg(
                F.lit(feed).alias("feed"),
                F.count(F.lit(1)).alias("rows_in"),
                F.count_if(F.col("half") == "raw").alias("rows_loaded"),
                F.count_if(F.col("half") == "quarantine").alias("rows_quarantined"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)
