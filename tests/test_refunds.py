"""Refund events across feeds and their exact allocation to lines (made-up refunds)."""

from __future__ import annotations

from datetime import datetime

import pytest

from cartwright.operators.refunds import refund_events, refund_fact, refund_source_mismatches
from cartwright.sources.schemas import FEED_SCHEMAS

T1, T2, T3, T4 = (datetime(2025, 5, d) for d in (1, 2, 3, 4))
LOAD = datetime(2025, 6, 1)


def _feeds(spark):
    storefront = [
        ("RS1", "O1", "L1", 1, 1000, T1, LOAD),
        ("RS1", "O1", "L1", 1, 1000, T1, LOAD),  # repeated row of one refund
        ("RS2", "O2", "L3", 2, 5000, T2, LOAD),
        ("RS3", "O3", "L5", 1, 700, T3, LOAD),
    ]
    payments = [
        ("RP1", "O2", "card", 2500, T2, LOAD),
        ("RP2", "O2", "store_credit", 2500, T2, LOAD),
        ("RP3", "O3", "card", 900, T3, LOAD),
        ("RP4", "O4", "card", 999, T4, LOAD),
    ]
    pos = [("RT1", "O5", 301, T1, LOAD)]
    lines = [
        ("L1", "O1", "P", 1, 1000, "fulfilled", LOAD),
        ("L3", "O2", "P", 2, 2500, "fulfilled", LOAD),
        ("L5", "O3", "P", 1, 700, "fulfilled", LOAD),
        ("L6", "O3", "P", 1, 300, "cancelled", LOAD),
        ("L7", "O4", "P", 1, 100, "fulfilled", LOAD),
        ("L8", "O4", "P", 1, 100, "fulfilled", LOAD),
        ("L9", "O4", "P", 1, 100, "fulfilled", LOAD),
    ]
    mk = spark.createDataFrame
    return (
        mk(storefront, FEED_SCHEMAS["refunds_storefront"]),
        mk(payments, FEED_SCHEMAS["refunds_payments"]),
        mk(pos, FEED_SCHEMAS["refunds_pos"]),
        mk(lines, FEED_SCHEMAS["order_lines"]),
    )


def test_events_count_cross_feed_refund_once(spark):
    s, p, t, _ = _feeds(spark)
    ev = {(r["order_id"]): tuple(r)[2:] for r in refund_events(s, p, t).collect()}
    assert ev == {
        "O1": (1000, 0, 0, "storefront"),
        "O2": (5000, 2500, 2500, "payments,storefront"),
        "O3": (1600, 900, 0, "payments,storefront"),
        "O4": (999, 999, 0, "payments"),
        "O5": (301, 0, 0, "pos"),
    }


def test_mismatches(spark):
    s, p, _, _ = _feeds(spark)
    rows = [tuple(r) for r in refund_source_mismatches(s, p).collect()]
    assert rows == [("O3", T3, 700, 900, 200)]


def test_allocation_is_exact_and_rounds_largest_remainder(spark):
    s, p, t, lines = _feeds(spark)
    alloc = {(r["order_id"], r["line_item_id"]): r["refund_cents"] for r in refund_fact(s, p, t, lines).collect()}
    # O3: storefront 700 to L5; the rest (900) pro rata over non-cancelled lines (L5 only).
    assert alloc[("O3", "L5")] == 1600
    # O4: 999 over three equal lines -> 333 each.
    assert [alloc[("O4", x)] for x in ("L7", "L8", "L9")] == [333, 333, 333]
    # O5 has no current line: the rest stays on a NULL line.
    assert alloc[("O5", None)] == 301
    events = {r["order_id"]: r["amount_cents"] for r in refund_events(s, p, t).collect()}
    totals: dict[str, int] = {}
    for (order, _), cents in alloc.items():
        totals[order] = totals.get(order, 0) + cents
    assert totals == events


@pytest.mark.parametrize(
    ("prices", "cents"),
    [
        ([100, 200], [333, 666]),  # exact shares
        ([200, 100, 100], [499, 250, 250]),  # 499.5, 249.75, 249.75: two cents are left
        ([100, 100], [500, 499]),  # a tie goes to the smaller line id
    ],
)
def test_leftover_cents_go_to_largest_remainders(spark, prices, cents):
    s, p, t, _ = _feeds(spark)
    lines = spark.createDataFrame(
        [(f"L{7 + i}", "O4", "P", 1, price, "fulfilled", LOAD) for i, price in enumerate(prices)],
        FEED_SCHEMAS["order_lines"],
    )
    alloc = {r["line_item_id"]: r["refund_cents"] for r in refund_fact(s, p, t, lines).where("order_id = 'O4'").collect()}
    assert alloc == {f"L{7 + i}": c for i, c in enumerate(cents)}
