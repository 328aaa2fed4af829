"""Month-end reports on small made-up feeds: what each close knew, and statements that are never changed."""

from __future__ import annotations

from datetime import date, datetime

from fixtures import edge_feeds, ts

from cartwright.operators.closes import revenue_restatements
from cartwright.operators.quality import stored_table_audit
from cartwright.plans.statements import issue_statements
from cartwright.sources.feeds import landed_before
from cartwright.sources.schemas import FEED_SCHEMAS
from cartwright.sources.warehouse import Warehouse

ORDERS = [
    # order_id, merchant, customer, status, is_test, ordered_at, paid_at, loaded_at
    ("A", "M1", "C1", "shipped", None, ts(1, 5), ts(1, 6), ts(1, 7)),
    ("B", "M1", "C1", "pending", None, ts(1, 9), None, ts(2, 1)),  # lands exactly at a close, which doesn't know it
    ("B", "M1", "C1", "shipped", None, ts(1, 9), ts(3, 2), ts(3, 3)),
    ("C", "M2", "C2", "shipped", "TRUE", ts(1, 9), ts(1, 9), ts(1, 10)),
    ("C", "M2", "C2", "shipped", "false", ts(1, 9), ts(1, 9), ts(4, 2)),  # no test after all
]
LINES = [
    ("a", "A", "P", 1, 10_000, "fulfilled", ts(1, 7)),
    ("a", "A", "P", 2, 10_000, "fulfilled", ts(2, 7)),  # the quantity was wrong
    ("b", "B", "P", 1, 500, "fulfilled", ts(1, 7)),
    ("c", "C", "P", 1, 300, "fulfilled", ts(1, 10)),
]
#: Two reports of one refund: until the second lands, the first counts alone.
STOREFRONT = [("r1", "A", "a", 1, 25_000, ts(2, 10), ts(2, 11))]
PAYMENTS = [("r2", "A", "card", 25_000, ts(2, 10), ts(3, 11))]


def _feeds(spark):
    rows = {"shop_orders": ORDERS, "order_lines": LINES, "refunds_storefront": STOREFRONT, "refunds_payments": PAYMENTS, "refunds_pos": []}
    return {f: spark.createDataFrame(r, FEED_SCHEMAS[f]) for f, r in rows.items()}


def test_restatements_show_what_each_close_knew(spark):
    feeds = _feeds(spark)
    rows = revenue_restatements(feeds["shop_orders"], feeds["order_lines"]).orderBy("close_date").collect()
    assert [(r.close_date.month, r.orders, float(r.revenue), float(r.restated)) for r in rows] == [
        (2, 1, 100, 100), (3, 2, 205, 105), (4, 2, 205, 0), (5, 3, 208, 3),
    ]
    assert {r.order_month for r in rows} == {date(2025, 1, 1)}
    empty = {f: df.limit(0) for f, df in feeds.items()}
    assert revenue_restatements(empty["shop_orders"], empty["order_lines"]).count() == 0


def _statements(table):
    return [(r.merchant_id, r.close_date.month, *map(float, tuple(r)[2:])) for r in table.orderBy("merchant_id", "close_date").collect()]


def test_issued_statements_stay_and_later_rows_go_on_the_next(spark, tmp_path):
    feeds = _feeds(spark)
    whole = _statements(issue_statements(Warehouse(spark, str(tmp_path / "whole")), feeds))
    assert whole == [
        ("M1", 2, 0, 100, 0, 100, 0), ("M1", 3, 0, 100, 250, 0, -150), ("M1", 4, -150, 5, 0, 0, -145), ("M1", 5, -145, 0, 0, 0, -145),
        ("M2", 5, 0, 3, 0, 3, 0),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "steps"))
    # The first run stops in the middle of February, after issuing the statements of 1 March.
    first = _statements(issue_statements(warehouse, landed_before(feeds, "2025-02-08 00:00:00")))
    assert first == [("M1", 2, 0, 100, 0, 100, 0), ("M1", 3, 0, 100, 0, 100, 0)]
    second = _statements(issue_statements(warehouse, feeds))
    assert second == [*first, ("M1", 4, 0, 5, 250, 0, -245), ("M1", 5, -245, 0, 0, 0, -245), ("M2", 5, 0, 3, 0, 3, 0)]
    assert _statements(issue_statements(warehouse, feeds)) == second


def test_audit_names_missing_extra_and_changed_rows(spark):
    merchants = edge_feeds(spark)["merchants"]
    other = [("M1", "Alpha", None, "ENT", ts(1, 1), datetime(2025, 1, 1)), ("M3", "New", "B2B", "STD", ts(1, 1), ts(1, 1))]
    rebuilt = spark.createDataFrame(other, FEED_SCHEMAS["merchants"])
    rows = {tuple(r)[1:] for r in stored_table_audit("m", "merchant_id", merchants, rebuilt).collect()}
    assert rows == {("M1", "changed", "customer_type,tier"), ("M2", "extra", None), ("M3", "missing", None)}
    assert stored_table_audit("m", "merchant_id", merchants, merchants).count() == 0
