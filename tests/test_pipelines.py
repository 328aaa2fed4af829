"""Month partitions, the daily replay and the full refresh on the sf0.001 feeds."""

from __future__ import annotations

import pytest

from cartwright.operators.facts import FACT_COLUMNS, build_order_fact, build_order_fact_booked
from cartwright.plans import incremental, pipeline
from cartwright.sources.feeds import landed_before, read_feeds
from cartwright.sources.tables import current_months
from cartwright.sources.warehouse import Warehouse

T0 = "2026-01-01 00:00:00"
RUN = "2026-09-01 00:00:00"
FEEDS = ("shop_orders", "order_lines", "shipments", "shipment_lines", "merchants")
MEASURES = [c for c in FACT_COLUMNS if not c.endswith("_dwh")]


def _rows(df, cols=FACT_COLUMNS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_backfill_resumes_and_equals_booked_fact(spark, data_dir, tmp_path):
    feeds = read_feeds(spark, str(data_dir / "sf0.001"), FEEDS)
    folder = str(tmp_path / "by_month")
    staged = pipeline.stage_by_month(spark, feeds, folder)
    months = pipeline.order_months(staged)
    # A first run that stopped after two months.
    for month in months[:2]:
        pipeline.build_month(spark, staged, folder, month, RUN)
    first_paths = {m: e["path"] for m, e in current_months(spark, folder).items()}
    table = pipeline.backfill_by_month(spark, feeds, folder, RUN)
    assert _rows(table) == _rows(build_order_fact_booked(feeds, RUN))
    after = current_months(spark, folder)
    assert all(after[m]["path"] == p for m, p in first_paths.items())
    assert set(after) == set(months)


def test_monthly_upsert_rewrites_only_changed_months(spark, data_dir, tmp_path):
    feeds = read_feeds(spark, str(data_dir / "sf0.001"), FEEDS)
    folder = str(tmp_path / "by_month")
    pipeline.backfill_by_month(spark, landed_before(feeds, T0), folder, T0)
    before = {m: e["path"] for m, e in current_months(spark, folder).items()}
    table = pipeline.monthly_partition_upsert(spark, feeds, folder, T0, RUN)
    target = build_order_fact_booked(landed_before(feeds, T0), T0)
    expected = incremental.refresh_changed_orders(target, feeds, T0, RUN)
    assert _rows(table) == _rows(expected)
    after = {m: e["path"] for m, e in current_months(spark, folder).items()}
    changed_months = {
        r[0].isoformat()
        for r in expected.where(f"updated_at_dwh = timestamp_ntz'{RUN}'")
        .selectExpr("trunc(to_date(ordered_at), 'month')")
        .distinct()
        .collect()
    }
    untouched = set(before) - changed_months
    assert untouched and all(after[m] == before[m] for m in untouched)
    again = pipeline.monthly_partition_upsert(spark, feeds, folder, T0, RUN)
    assert _rows(again) == _rows(table)


@pytest.mark.parametrize("rule", ["load", "latest"])
def test_recent_refresh_leaves_older_months_alone(spark, data_dir, tmp_path, rule):
    feeds, folder = read_feeds(spark, str(data_dir / "sf0.001"), FEEDS), str(tmp_path / "fact")
    build, rebuild, whole = {
        "load": (build_order_fact, incremental.placed_since_load, incremental.refresh_by_load_time),
        "latest": (build_order_fact_booked, incremental.placed_since_latest, incremental.refresh_by_order_time),
    }[rule]
    before = build(landed_before(feeds, T0), T0)
    assert _rows(pipeline.upsert_months(spark, folder, before, T0)) == _rows(before)
    paths = {m: e["path"] for m, e in current_months(spark, folder).items()}
    table = pipeline.refresh_recent_orders(spark, feeds, folder, RUN, rebuild)
    assert _rows(table) == _rows(whole(before, feeds, RUN))
    after = {m: e["path"] for m, e in current_months(spark, folder).items()}
    kept = {m for m in paths if after[m] == paths[m]}
    assert {"2025-01-01", "2025-10-01"} <= kept and len(after) > len(paths)


def test_replay_by_day_equals_full_build(spark, data_dir, tmp_path):
    feeds = read_feeds(spark, str(data_dir / "sf0.001"), FEEDS)
    folder = str(tmp_path / "replay")
    replayed = pipeline.replay_by_day(spark, feeds, folder)
    assert _rows(replayed, MEASURES) == _rows(build_order_fact_booked(feeds, RUN), MEASURES)
    stamps = replayed.selectExpr("count(*) filter (where created_at_dwh <> updated_at_dwh)").first()[0]
    assert stamps == 0
    # Running again resumes after the last applied day and changes nothing.
    assert _rows(pipeline.replay_by_day(spark, feeds, folder)) == _rows(replayed)


def test_full_refresh_publishes_every_layer(spark, data_dir, tmp_path):
    feeds = read_feeds(
        spark, str(data_dir / "sf0.001"),
        ("merchants", "products", "shop_orders", "order_lines", "shipments", "shipment_lines"),
    )
    warehouse = Warehouse(spark, str(tmp_path / "dw"))
    warehouse.replace({"lkp_merchants": spark.range(3), "order_fact": spark.range(3)})
    counts = {r["table_name"]: r["row_count"] for r in pipeline.full_refresh(warehouse, feeds, RUN).collect()}
    assert set(counts) == {
        "stg_orders", "stg_order_lines", "stg_shipments", "stg_shipment_lines", "stg_merchants",
        "stg_products", "lkp_merchants", "lkp_products", "order_fact", "order_line_fact", "daily_revenue",
    }
    assert counts["stg_orders"] == feeds["shop_orders"].count()
    for name in ("lkp_merchants", "lkp_products", "order_fact", "order_line_fact"):
        assert spark.newSession().table(f"cartwright.{name}").count() == counts[name]
    assert spark.table("daily_revenue").count() == counts["daily_revenue"]


def test_replay_evaluates_all_days_together(spark, data_dir, tmp_path, monkeypatch):
    feeds, calls, refreshes = read_feeds(spark, str(data_dir / "sf0.001"), FEEDS), [], pipeline.daily_refreshes
    monkeypatch.setattr(pipeline, "daily_refreshes", lambda *args: calls.append(args) or refreshes(*args))
    replayed = pipeline.replay_by_day(spark, feeds, str(tmp_path / "replay"), block_days=250)
    assert _rows(replayed, MEASURES) == _rows(build_order_fact_booked(feeds, RUN), MEASURES)
    assert len(calls) == 1 and spark.read.parquet(str(tmp_path / "replay/_log")).count() > 1
