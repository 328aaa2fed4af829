"""Small hand-made feeds that pin the edge cases of the facts.

All rows are made up for the tests. Dates are in 2025; merchants M1 and M2
exist, M9 does not.
"""

from __future__ import annotations

from datetime import datetime

from cartwright.sources.schemas import FEED_SCHEMAS

LOAD = datetime(2025, 3, 1)


def ts(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2025, month, day, hour)


def edge_feeds(spark):
    merchants = [
        ("M1", "Alpha", "B2B", "STD", ts(1, 1), ts(1, 1)),
        ("M2", "Beta", "B2C", "ENT", ts(1, 1), ts(1, 1)),
    ]
    products = [("P1", "Widget", 1000, ts(1, 1))]
    # order_id, merchant, customer, status, is_test, ordered_at, paid_at, loaded_at
    orders = [
        ("O1", "M1", "C1", "shipped", None, ts(1, 1, 10), ts(1, 1, 11), LOAD),
        ("O2", "M1", "C2", "shipped", "false", ts(1, 1, 12), ts(1, 1, 13), LOAD),
        ("O3", "M2", "C3", "partially_shipped", None, ts(1, 2, 9), ts(1, 2, 10), LOAD),
        ("O4", "M2", "C4", "pending", None, ts(1, 2, 15), ts(1, 2, 16), LOAD),
        ("O5", "M2", "C5", "cancelled", None, ts(1, 3, 8), None, LOAD),
        ("O6", "M1", "C6", "shipped", "TRUE", ts(1, 2, 20), ts(1, 2, 21), LOAD),
        ("O7", "M9", "C7", "shipped", None, ts(1, 4, 9), ts(1, 4, 10), LOAD),
        ("O8", "M1", "C8", "shipped", None, ts(1, 4, 11), ts(1, 4, 12), LOAD),
        # O8 was first sent as pending; the later row wins.
        ("O8", "M1", "C8", "pending", None, ts(1, 4, 11), ts(1, 4, 12), ts(1, 4, 12)),
    ]
    # line_item_id, order_id, product, quantity, cents, status, loaded_at
    lines = [
        ("L01", "O1", "P1", 2, 1000, "fulfilled", LOAD),
        ("L02", "O1", "P1", 1, 550, "fulfilled", LOAD),
        ("L03", "O2", "P1", 3, 2000, "fulfilled", LOAD),
        ("L04", "O3", "P1", 4, 250, "fulfilled", LOAD),
        ("L05", "O3", "P1", 1, 999, "pending", LOAD),
        ("L06", "O4", "P1", 1, 700, "pending", LOAD),
        ("L07", "O5", "P1", 2, 300, "cancelled", LOAD),
        ("L08", "O6", "P1", 1, 5000, "fulfilled", LOAD),
        ("L09", "O7", "P1", 2, 1250, "fulfilled", LOAD),
        ("L10", "O8", "P1", 6, 100, "fulfilled", LOAD),
        ("L10", "O8", "P1", 6, 100, "fulfilled", LOAD),
    ]
    shipments = [
        ("S01", "O1", ts(1, 3), LOAD),
        ("S02", "O2", ts(1, 5), LOAD),
        ("S03", "O2", ts(2, 1), LOAD),
        ("S04", "O3", ts(1, 6), LOAD),
        ("S05", "O6", ts(1, 4), LOAD),
        ("S06", "O7", ts(1, 6), LOAD),
        ("S07", "O7", ts(1, 25), LOAD),
        ("S08", "O8", None, LOAD),
        ("S09", "O8", ts(1, 7), LOAD),
        ("S10", "O8", ts(1, 7), LOAD),
    ]
    bridge = [
        ("B01", "S01", "L01", 2, LOAD),
        ("B02", "S01", "L02", 1, LOAD),
        ("B03", "S02", "L03", 1, LOAD),
        ("B04", "S03", "L03", 2, LOAD),
        ("B05", "S04", "L04", 3, LOAD),
        ("B06", "S05", "L08", 1, LOAD),
        ("B07", "S07", "L09", 2, LOAD),
        ("B08", "S08", "L10", 3, LOAD),
        ("B09", "S09", "L10", 1, LOAD),
        ("B10", "S10", "L10", 2, LOAD),
    ]
    data = {
        "merchants": merchants,
        "products": products,
        "shop_orders": orders,
        "order_lines": lines,
        "shipments": shipments,
        "shipment_lines": bridge,
    }
    return {name: spark.createDataFrame(rows, FEED_SCHEMAS[name]) for name, rows in data.items()}
