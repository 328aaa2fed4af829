"""Declared schemas of the nine raw commerce feeds.

Ids are text, money is integer cents and every timestamp is zone-free
(``timestamp_ntz``, UTC by convention). Each feed carries ``loaded_at``, the
time its row landed; the current state of a key is its row with the latest
``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, T = StringType(), LongType(), TimestampNTZType()

FEED_SCHEMAS: dict[str, StructType] = {
    "merchants": _schema(
        ("merchant_id", S),
        ("merchant_name", S),
        ("customer_type", S),
        ("tier", S),
        ("merchant_created_at", T),
        ("loaded_at", T),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_name", S),
        ("list_price_in_cents", L),
        ("loaded_at", T),
    ),
    "shop_orders": _schema(
        ("order_id", S),
        ("merchant_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("is_test", S),
        ("ordered_at", T),
        ("paid_at", T),
        ("loaded_at", T),
    ),
    "order_lines": _schema(
        ("line_item_id", S),
        ("order_id", S),
        ("product_id", S),
        ("quantity", L),
        ("unit_price_in_cents", L),
        ("line_status", S),
        ("loaded_at", T),
    ),
    "shipments": _schema(
        ("shipment_id", S),
        ("order_id", S),
        ("shipped_at", T),
        ("loaded_at", T),
    ),
    "shipment_lines": _schema(
        ("shipment_line_item_id", S),
        ("shipment_id", S),
        ("line_item_id", S),
        ("quantity_shipped", L),
        ("loaded_at", T),
    ),
    "refunds_storefront": _schema(
        ("refund_id", S),
        ("order_id", S),
        ("line_item_id", S),
        ("qty_refunded", L),
        ("amount_in_cents", L),
        ("refunded_at", T),
        ("loaded_at", T),
    ),
    "refunds_payments": _schema(
        ("refund_id", S),
        ("order_id", S),
        ("tender_type", S),
        ("amount_in_cents", L),
        ("processed_at", T),
        ("loaded_at", T),
    ),
    "refunds_pos": _schema(
        ("refund_id", S),
        ("order_id", S),
        ("amount_in_cents", L),
        ("refunded_at", T),
        ("loaded_at", T),
    ),
}

# The nine feeds, in load order.
FEEDS: tuple[str, ...] = tuple(FEED_SCHEMAS)

# The six order and merchant feeds that the facts are built from.
CORE_FEEDS: tuple[str, ...] = (
    "merchants",
    "products",
    "shop_orders",
    "order_lines",
    "shipments",
    "shipment_lines",
)

# A feed's key is its first column.
FEED_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in FEED_SCHEMAS.items()}

# Event time of each feed that has one (used by lateness monitoring).
EVENT_TIME: dict[str, str] = {
    "shop_orders": "ordered_at",
    "shipments": "shipped_at",
    "refunds_storefront": "refunded_at",
    "refunds_payments": "processed_at",
    "refunds_pos": "refunded_at",
}
