"""Upserts, appends and change-driven refreshes on the sf0.001 feeds."""

from __future__ import annotations

from cartwright.operators.facts import FACT_COLUMNS, build_order_fact_booked, build_order_line_fact
from cartwright.plans import incremental
from cartwright.sources.feeds import landed_before, read_feeds

T0 = "2026-01-01 00:00:00"
RUN = "2026-09-01 00:00:00"
FEEDS = ("shop_orders", "order_lines", "shipments", "shipment_lines", "merchants")
MEASURES = [c for c in FACT_COLUMNS if not c.endswith("_dwh")]


def _rows(df, cols=MEASURES):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_is_idempotent_and_keeps_keys_unique(spark, data_dir):
    feeds = read_feeds(spark, str(data_dir / "sf0.001"), FEEDS)
    target = build_order_fact_booked(landed_before(feeds, T0), T0)
    batch = build_order_fact_booked(feeds, RUN).limit(50)
    merged = incremental.upsert_by_key(target, batch, "order_id")
    again = incremental.upsert_by_key(merged, batch, "order_id")
    assert merged.count() == merged.select("order_id").distinct().count()
    assert _rows(merged, FACT_COLUMNS) == _rows(again, FACT_COLUMNS)


def test_changed_order_refresh_equals_full_build(spark, data_dir, tmp_path):
    feeds = read_feeds(spark, str(data_dir / "sf0.001"), FEEDS)
    folder = str(tmp_path / "fact")
    first = incremental.changed_order_refresh(spark, folder, landed_before(feeds, T0), T0)
    assert _rows(first) == _rows(build_order_fact_booked(landed_before(feeds, T0), T0))
    second = incremental.changed_order_refresh(spark, folder, feeds, RUN)
    assert _rows(second) == _rows(build_order_fact_booked(feeds, RUN))
    third = incremental.changed_order_refresh(spark, folder, feeds, RUN)
    assert _rows(third, FACT_COLUMNS) == _rows(second, FACT_COLUMNS)


def test_order_time_refresh_misses_late_changes(spark, data_dir):
    feeds = read_feeds(spark, str(data_dir / "sf0.001"), FEEDS)
    target = build_order_fact_booked(landed_before(feeds, T0), T0)
    refreshed = incremental.refresh_by_order_time(target, feeds, RUN)
    missed = incremental.missed_by_watermark(feeds, T0).where("in_target")
    stale = {r["order_id"] for r in refreshed.where(f"updated_at_dwh < timestamp_ntz'{RUN}'").collect()}
    assert {r["order_id"] for r in missed.collect()} <= stale


def test_append_adds_only_unseen_lines(spark, data_dir, tmp_path):
    feeds = read_feeds(spark, str(data_dir / "sf0.001"), ["order_lines"])
    path = str(tmp_path / "line_fact")
    build_order_line_fact(landed_before(feeds, T0), T0).write.parquet(path)
    stored = {tuple(r) for r in spark.read.parquet(path).collect()}
    after = incremental.append_lines_to_table(spark, path, feeds["order_lines"], RUN)
    assert stored <= {tuple(r) for r in after.collect()}
    assert after.count() == after.select("line_item_id").distinct().count()
    n = after.count()
    assert incremental.append_lines_to_table(spark, path, feeds["order_lines"], RUN).count() == n


def test_watermark_floor_for_missing_target(spark):
    row = incremental.watermarks(None, ["ordered_at"], spark).first()
    assert row[0].year == 1900
