"""Merchant and product dimensions: current state and type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.expressions import cents_to_dollars
from cartwright.operators.current import latest_rows


def lkp_merchants(merchants: DataFrame) -> DataFrame:
    """Current merchant dimension: one row per merchant, latest attributes as delivered."""
    return latest_rows(merchants, "merchant_id").select(
        "merchant_id", "merchant_name", "customer_type", "tier", "merchant_created_at"
    )


def lkp_products(products: DataFrame) -> DataFrame:
    """Current product dimension; a NULL current price stays NULL."""
    return latest_rows(products, "product_id").select(
        "product_id", "product_name", cents_to_dollars("list_price_in_cents").alias("list_price")
    )


def merchant_history(merchants: DataFrame) -> DataFrame:
    """Type 2 history: one row per landed merchant version with its validity range.

    ``valid_to`` is the next version's ``loaded_at`` (NULL for the latest), so
    the ranges of a merchant neither overlap nor leave gaps. Exact repeats of a
    version collapse into one row. The window is partitioned by merchant, and a
    merchant has only a handful of versions, so no partition grows with data.
    """
    versions = latest_rows(merchants, ["merchant_id", "loaded_at"])
    w = Window.partitionBy("merchant_id").orderBy("loaded_at")
    return versions.select(
        "merchant_id",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
        "merchant_name",
        "customer_type",
        "tier",
    ).withColumn("is_current", F.col("valid_to").isNull())


def merchant_at_order_time(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the merchant tier and customer type valid when it was placed.

    A range join, written as an equi-join on ``merchant_id`` plus the range
    condition, so Spark plans it as a sort-merge (or broadcast hash) join on
    the key with the range as a post-filter. Every order matches at most one
    version, because a merchant's ranges do not overlap. The current tier is a
    second equi-join on the current versions only.
    """
    o = orders.select("order_id", "merchant_id", "ordered_at")
    h = history.select(
        F.col("merchant_id").alias("h_merchant_id"),
        "valid_from",
        "valid_to",
        F.col("tier").alias("tier_at_order"),
        F.col("customer_type").alias("customer_type_at_order"),
    )
    at_time = o.join(
        h,
        (o.merchant_id == h.h_merchant_id)
        & (h.valid_from <= o.ordered_at)
        & (h.valid_to.isNull() | (h.valid_to > o.ordered_at)),
        "left",
    ).select("order_id", "merchant_id", "ordered_at", "tier_at_order", "customer_type_at_order")
    current = history.where("is_current").select(
        F.col("merchant_id").alias("c_merchant_id"), F.col("tier").alias("tier_current")
    )
    return at_time.join(current, at_time.merchant_id == current.c_merchant_id, "left").select(
        "order_id",
        "merchant_id",
        "ordered_at",
        "tier_at_order",
        "customer_type_at_order",
        "tier_current",
    )
