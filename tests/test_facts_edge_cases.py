"""Both order facts and the daily reports on the hand-made edge cases."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

from cartwright.operators.facts import build_order_fact, build_order_fact_booked, build_order_line_fact
from cartwright.operators.quality import order_reconciliation, revenue_reconciliation
from cartwright.operators.current import latest_rows
from cartwright.operators.reporting import daily_revenue
from fixtures import edge_feeds

RUN = "2025-06-01 00:00:00"


def _by_order(df):
    return {
        r["order_id"]: (r["shipment_count"], r["line_count"], r["total_quantity"], r["revenue"])
        for r in df.collect()
    }


def test_first_shipment_fact(spark):
    fact = _by_order(build_order_fact(edge_feeds(spark), RUN))
    assert fact == {
        "O1": (1, 2, 3, D("25.50")),
        "O2": (2, 1, 1, D("20.00")),
        "O3": (1, 1, 3, D("7.50")),
        "O4": (0, 0, None, None),
        "O5": (0, 0, None, None),
        "O6": (1, 1, 1, D("50.00")),
        "O7": (2, 0, None, None),
        "O8": (3, 1, 1, D("1.00")),
    }


def test_booked_fact(spark):
    fact = _by_order(build_order_fact_booked(edge_feeds(spark), RUN))
    assert fact == {
        "O1": (1, 2, 3, D("25.50")),
        "O2": (2, 1, 3, D("60.00")),
        "O3": (1, 2, 5, D("19.99")),
        "O4": (0, 1, 1, D("7.00")),
        "O5": (0, 1, 2, D("6.00")),
        "O6": (1, 1, 1, D("50.00")),
        "O7": (2, 1, 2, D("25.00")),
        "O8": (3, 1, 6, D("6.00")),
    }


def test_fact_columns_and_lookups(spark):
    fact = {r["order_id"]: r for r in build_order_fact(edge_feeds(spark), RUN).collect()}
    assert fact["O7"]["merchant_name"] is None and fact["O7"]["customer_type"] is None
    assert fact["O1"]["merchant_name"] == "Alpha"
    assert fact["O8"]["order_status"] == "shipped"
    assert fact["O8"]["shipped_at"].day == 7
    assert fact["O6"]["is_test"] is True and fact["O1"]["is_test"] is None
    assert fact["O2"]["is_test"] is False


def test_daily_reports(spark):
    feeds = edge_feeds(spark)
    first = [tuple(r) for r in daily_revenue(build_order_fact(feeds, RUN)).collect()]
    booked = [tuple(r) for r in daily_revenue(build_order_fact_booked(feeds, RUN)).collect()]
    assert first == [
        (date(2025, 1, 1), D("45.50"), 2),
        (date(2025, 1, 2), D("7.50"), 2),
        (date(2025, 1, 3), None, 1),
        (date(2025, 1, 4), D("1.00"), 2),
    ]
    assert booked == [
        (date(2025, 1, 1), D("85.50"), 2),
        (date(2025, 1, 2), D("26.99"), 2),
        (date(2025, 1, 3), D("6.00"), 1),
        (date(2025, 1, 4), D("31.00"), 2),
    ]


def test_reconciliation_flags_first_shipment_fact_only(spark):
    feeds = edge_feeds(spark)
    lines = latest_rows(feeds["order_lines"], "line_item_id")
    orders = latest_rows(feeds["shop_orders"], "order_id")
    flagged = [tuple(r) for r in revenue_reconciliation(build_order_fact(feeds, RUN), lines, orders).collect()]
    assert flagged == [(D("54.00"), D("149.49"), D("95.49"))]
    assert revenue_reconciliation(build_order_fact_booked(feeds, RUN), lines, orders).count() == 0


def test_booked_revenue_equals_line_fact(spark):
    feeds = edge_feeds(spark)
    booked = {r["order_id"]: r["revenue"] for r in build_order_fact_booked(feeds, RUN).collect()}
    per_order: dict[str, D] = {}
    for r in build_order_line_fact(feeds, RUN).collect():
        per_order[r["order_id"]] = per_order.get(r["order_id"], D(0)) + r["line_revenue"]
    assert booked == per_order


def test_order_reconciliation_splits_gap(spark):
    feeds = edge_feeds(spark)
    c = {
        "orders": latest_rows(feeds["shop_orders"], "order_id"),
        "lines": latest_rows(feeds["order_lines"], "line_item_id"),
        "shipments": latest_rows(feeds["shipments"], "shipment_id"),
        "bridge": latest_rows(feeds["shipment_lines"], "shipment_line_item_id"),
    }
    rec = {
        r["order_id"]: (r["gap"], r["later_shipments"], r["never_shipped"])
        for r in order_reconciliation(
            build_order_fact(feeds, RUN), build_order_fact_booked(feeds, RUN),
            c["shipments"], c["bridge"], c["lines"],
        ).collect()
    }
    assert rec["O2"] == (D("40.00"), D("40.00"), D("0.00"))
    assert rec["O3"] == (D("12.49"), D("0.00"), D("12.49"))
    assert rec["O7"] == (D("25.00"), D("25.00"), D("0.00"))
    assert rec["O8"] == (D("5.00"), D("5.00"), D("0.00"))
    assert "O6" not in rec and "O1" not in rec
