"""Staging layer: typed projections of the raw feeds, one row per raw row.

Staging never filters, trims or recases: repeats, re-sent versions and
orphans all pass through. Its only work is typing (the test flag becomes a
boolean, cents become exact dollars) and choosing columns. Each function is a
plain projection, so Catalyst folds it into the scan and prunes columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.expressions import cents_to_dollars, parse_test_flag


def stg_orders(shop_orders: DataFrame) -> DataFrame:
    return shop_orders.select(
        "order_id",
        "merchant_id",
        "customer_id",
        "order_status",
        parse_test_flag("is_test").alias("is_test"),
        F.col("ordered_at").cast("timestamp_ntz").alias("ordered_at"),
        F.col("paid_at").cast("timestamp_ntz").alias("paid_at"),
        "loaded_at",
    )


def stg_order_lines(order_lines: DataFrame) -> DataFrame:
    return order_lines.select(
        "line_item_id",
        "order_id",
        "product_id",
        "quantity",
        cents_to_dollars("unit_price_in_cents").alias("unit_price"),
        "line_status",
        "loaded_at",
    )


def stg_shipments(shipments: DataFrame) -> DataFrame:
    return shipments.select(
        "shipment_id",
        "order_id",
        F.col("shipped_at").cast("timestamp_ntz").alias("shipped_at"),
        "loaded_at",
    )


def stg_shipment_lines(shipment_lines: DataFrame) -> DataFrame:
    return shipment_lines.select(
        "shipment_line_item_id", "shipment_id", "line_item_id", "quantity_shipped", "loaded_at"
    )


def stg_merchants(merchants: DataFrame) -> DataFrame:
    return merchants.select(
        "merchant_id",
        "merchant_name",
        "customer_type",
        "tier",
        F.col("merchant_created_at").cast("timestamp_ntz").alias("merchant_created_at"),
        "loaded_at",
    )


def stg_products(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        "product_name",
        cents_to_dollars("list_price_in_cents").alias("list_price"),
        "loaded_at",
    )


STAGING_MODELS = {
    "stg_orders": ("shop_orders", stg_orders),
    "stg_order_lines": ("order_lines", stg_order_lines),
    "stg_shipments": ("shipments", stg_shipments),
    "stg_shipment_lines": ("shipment_lines", stg_shipment_lines),
    "stg_merchants": ("merchants", stg_merchants),
    "stg_products": ("products", stg_products),
}


def exclude_test_orders(orders: DataFrame, flag: str = "is_test") -> DataFrame:
    """Keep real orders: drop a row only when its flag reads 'true' in any case.

    A NULL flag is a real order; most flags are NULL, so a plain ``!= true``
    would wrongly drop most of the data.
    """
    return orders.where(~F.lower(F.col(flag).cast("string")).eqNullSafe("true"))
