"""Streams over small landing folders, including a stop and restart mid-way (made-up rows)."""

from __future__ import annotations

from datetime import datetime

import pytest

from cartwright.sources.schemas import FEED_SCHEMAS
from cartwright.sources.warehouse import Warehouse
from cartwright.streaming import feeds as streams
from cartwright.streaming import overdue


def _land(spark, folder, feed, rows, part):
    spark.createDataFrame(rows, FEED_SCHEMAS[feed]).coalesce(1).write.parquet(
        f"{folder}/{feed}/part-{part:04d}"
    )


def _line(i, order, qty, cents, day):
    return (f"L{i}", order, "P1", qty, cents, "fulfilled", datetime(2025, 1, day))


def test_line_fact_append_survives_restart(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(spark, landing, "order_lines", [_line(1, "O1", 1, 100, 1), _line(2, "O1", 2, 100, 1)], 0)
    first = streams.append_line_fact_stream(spark, landing, table, ckpt, 1)
    assert first.count() == 2
    # L1 is re-sent with a new price: ignored. L3 is new.
    _land(spark, landing, "order_lines", [_line(1, "O1", 1, 999, 2), _line(3, "O2", 1, 50, 2)], 1)
    after = streams.append_line_fact_stream(spark, landing, table, ckpt, 1)
    rows = {r["line_item_id"]: r["unit_price"] for r in after.collect()}
    assert sorted(rows) == ["L1", "L2", "L3"]
    assert str(rows["L1"]) == "1.00"
    again = streams.append_line_fact_stream(spark, landing, table, ckpt, 1)
    assert again.count() == 3


def test_raw_ingest_resumes_without_repeating_rows(spark, tmp_path):
    landing, raw, ckpt = str(tmp_path / "landing"), str(tmp_path / "raw"), str(tmp_path / "ckpt")
    pos = [("RT1", "O1", 100, datetime(2025, 1, 1), datetime(2025, 1, 2))]
    _land(spark, landing, "refunds_pos", pos, 0)
    streams.ingest_feeds(spark, landing, raw, ckpt, feeds=("refunds_pos",))
    _land(spark, landing, "refunds_pos", pos, 1)  # an exact repeat arrives later
    counts = streams.ingest_feeds(spark, landing, raw, ckpt, feeds=("refunds_pos",)).collect()
    assert counts[0]["row_count"] == 2


def test_refund_events_match_reports_landing_apart(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    t = datetime(2025, 3, 1, 12)
    _land(spark, landing, "refunds_storefront", [("RS1", "O1", "L1", 1, 500, t, datetime(2025, 3, 2))], 0)
    _land(spark, landing, "refunds_payments", [("RPX", "O9", "card", 1, t, datetime(2025, 3, 2))], 0)
    _land(spark, landing, "refunds_pos", [("RTX", "O8", 1, t, datetime(2025, 3, 2))], 0)
    streams.refund_events_stream(spark, landing, sink, ckpt, 1)
    # The processor's copy of the same refund lands weeks later.
    _land(spark, landing, "refunds_payments", [("RP1", "O1", "card", 500, t, datetime(2025, 4, 1))], 1)
    events = {r["order_id"]: (r["amount_cents"], r["sources"]) for r in
              streams.refund_events_stream(spark, landing, sink, ckpt, 1).collect()}
    assert events["O1"] == (500, "payments,storefront")


def test_overdue_orders_are_reported_when_due_and_withdrawn(spark, tmp_path, monkeypatch):
    landing, args = str(tmp_path / "landing"), (str(tmp_path / "root"), str(tmp_path / "ckpt"), "10 days", 1)
    order = lambda i, paid, day, status="pending", test=None: (i, "M1", "C1", status, test, datetime(2025, 1, 1), paid and datetime(2025, 1, paid), datetime(2025, 1, day))
    run = lambda: {r.order_id: r.first_parcel_at and r.first_parcel_at.day for r in overdue.overdue_orders_stream(spark, landing, *args).collect()}
    # O1 and O2 are due on the 12th, O3 is a test, O4 unpaid, O5 cancelled, O6 due on the 30th.
    _land(spark, landing, "shop_orders", [order("O1", 2, 3), order("O2", 2, 3), order("O3", 2, 3, test="True"), order("O4", None, 3), order("O5", 2, 3, "cancelled"), order("O6", 20, 3)], 0)
    _land(spark, landing, "shipments", [("S0", "O7", datetime(2025, 1, 2), datetime(2025, 1, 3))], 0)
    assert run() == {}
    # Rows of other orders move the time on; nothing of O1 and O2 lands.
    _land(spark, landing, "shop_orders", [order("O8", 13, 13)], 1)

    commit = Warehouse.commit
    monkeypatch.setattr(Warehouse, "commit", lambda *args, **kwargs: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        run()
    monkeypatch.setattr(Warehouse, "commit", commit)
    assert run() == {"O1": None, "O2": None}
    # O1 had left in time, O2 left late (without a ship time), O7 was paid long before its parcel was known.
    _land(spark, landing, "shipments", [("S1", "O1", datetime(2025, 1, 9), datetime(2025, 1, 14)), ("S2", "O2", None, datetime(2025, 1, 14))], 1)
    _land(spark, landing, "shop_orders", [order("O7", 1, 14, "shipped")], 2)
    assert run() == {"O2": 14} == run()
