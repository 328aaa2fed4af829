"""Stored tables after stops, moved rows and changed feeds, on small made-up feeds."""

from __future__ import annotations

from datetime import datetime

import pytest
from fixtures import edge_feeds, ts
from pyspark.testing import assertDataFrameEqual

from cartwright.operators.facts import build_order_fact_booked
from cartwright.plans import incremental, pipeline
from cartwright.sources.feeds import MissingColumnsError, read_feed
from cartwright.sources.raw_zone import load_raw_zone
from cartwright.sources.schemas import FEED_SCHEMAS, FEEDS
from cartwright.sources.tables import read_table
from cartwright.sources.warehouse import Warehouse
from cartwright.streaming import feeds as streams

RUN = "2025-09-01 00:00:00"


def _moved(spark, feeds, ordered_at):
    """The feeds after O1 is re-sent with another order time."""
    row = ("O1", "M1", "C1", "shipped", None, ordered_at, ts(1, 1, 11), datetime(2025, 4, 1))
    return feeds | {"shop_orders": feeds["shop_orders"].union(spark.createDataFrame([row], FEED_SCHEMAS["shop_orders"]))}


def _orders(table):
    return sorted((r.order_id, r.ordered_at is None, str(r.revenue)) for r in table.collect())


@pytest.mark.parametrize("rebuild", ["upsert", "backfill"])
def test_a_month_that_loses_its_only_order_is_emptied(spark, tmp_path, rebuild):
    feeds, folder = edge_feeds(spark), str(tmp_path / "months")
    alone = _moved(spark, feeds, ts(5, 5))
    pipeline.backfill_by_month(spark, alone, folder, "2025-04-02 00:00:00")
    for ordered_at in (ts(6, 6), None):
        row = ("O1", "M1", "C1", "shipped", None, ordered_at, None, datetime(2025, 5, 1 + (ordered_at is None)))
        alone = alone | {"shop_orders": alone["shop_orders"].union(spark.createDataFrame([row], FEED_SCHEMAS["shop_orders"]))}
        stamp = f"2025-09-0{1 + (ordered_at is None)} 00:00:00"
        if rebuild == "upsert":
            table = pipeline.monthly_partition_upsert(spark, alone, folder, "2025-04-15 00:00:00", stamp)
        else:
            table = pipeline.backfill_by_month(spark, alone, folder, stamp)
        assert _orders(table) == _orders(build_order_fact_booked(alone, stamp))


def test_order_stream_resumes_after_a_stop_before_its_commit(spark, tmp_path, monkeypatch):
    feeds, landing = edge_feeds(spark), str(tmp_path / "landing")
    land = lambda part, source: [source[f].coalesce(1).write.parquet(f"{landing}/{f}/part-{part}") for f in streams.ORDER_STREAM_FEEDS]
    run = lambda: streams.order_fact_stream(spark, landing, str(tmp_path / "root"), str(tmp_path / "progress"))
    land(0, feeds)

    def stop(*args, **state):
        raise RuntimeError("stopped")

    commit = Warehouse.commit
    for part in (1, 2):  # in the very first batch, and in a later one
        monkeypatch.setattr(Warehouse, "commit", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
        monkeypatch.setattr(Warehouse, "commit", commit)
        result = run()
        assert _orders(result["fact"]) == _orders(build_order_fact_booked(feeds, RUN))
        land(part, feeds)


def test_a_renamed_merchant_updates_stored_orders_without_searching_the_feeds(spark, tmp_path, monkeypatch):
    feeds, landing = edge_feeds(spark), str(tmp_path / "landing")
    run = lambda: streams.order_fact_stream(spark, landing, str(tmp_path / "root"), str(tmp_path / "progress"))
    for f in streams.ORDER_STREAM_FEEDS:
        feeds[f].coalesce(1).write.parquet(f"{landing}/{f}/part-0")
    report = run()["report"].collect()
    searched, restrict = [], streams.restrict_to_orders
    monkeypatch.setattr(streams, "restrict_to_orders", lambda raw, ids: searched.append(ids.count()) or restrict(raw, ids))
    new = spark.createDataFrame([("M2", "Gamma", "B2B", "ENT", ts(1, 1), datetime(2025, 4, 2))], FEED_SCHEMAS["merchants"])
    new.coalesce(1).write.parquet(f"{landing}/merchants/part-1")
    result = run()
    whole = build_order_fact_booked(feeds | {"merchants": feeds["merchants"].union(new)}, RUN)
    measures = [c for c in whole.columns if not c.endswith("_dwh")]
    assert searched == [0] and result["fact"].where("merchant_name = 'Gamma'").count()
    assertDataFrameEqual(result["fact"].select(measures), whole.select(measures))
    assert result["report"].collect() == report


def test_a_folder_left_by_a_stopped_write_is_no_table(spark, tmp_path):
    (tmp_path / "log" / "_temporary").mkdir(parents=True)
    assert read_table(spark, str(tmp_path / "log")) is None


def test_a_missing_column_fails_before_any_raw_table_changes(spark, tmp_path):
    source, raw = str(tmp_path / "source"), str(tmp_path / "raw")
    for feed in FEEDS:
        table = spark.createDataFrame([], FEED_SCHEMAS[feed])
        (table.withColumnRenamed("amount_in_cents", "amount") if feed == "refunds_pos" else table).write.parquet(f"{source}/{feed}.parquet")
    with pytest.raises(MissingColumnsError, match="refunds_pos lacks amount_in_cents"):
        load_raw_zone(Warehouse(spark, raw), source)
    assert not (tmp_path / "raw").exists()
    with pytest.raises(MissingColumnsError):
        read_feed(spark, source, "refunds_pos")


def _with_moved_lines(spark, feeds):
    """The feeds after line L01 moves from O1 to O3, L03 loses its order, and merchant M2 is renamed."""
    lines = [
        ("L01", "O3", "P1", 2, 1000, "fulfilled", datetime(2025, 4, 2)),
        ("L03", None, "P1", 3, 2000, "fulfilled", datetime(2025, 4, 2)),
    ]
    merchants = [("M2", "Gamma", "B2B", "ENT", ts(1, 1), datetime(2025, 4, 2))]
    new = {"order_lines": lines, "merchants": merchants}
    return feeds | {f: feeds[f].union(spark.createDataFrame(rows, FEED_SCHEMAS[f])) for f, rows in new.items()}


@pytest.mark.parametrize("way", ["refresh", "months", "replay", "stream"])
def test_the_order_that_a_line_left_is_rebuilt(spark, tmp_path, way):
    before, folder = edge_feeds(spark), str(tmp_path / "fact")
    after = _with_moved_lines(spark, before)
    first, second = "2025-04-01 00:00:00", "2025-04-03 00:00:00"
    if way == "refresh":
        incremental.changed_order_refresh(spark, folder, before, first)
        table = incremental.changed_order_refresh(spark, folder, after, second)
    elif way == "months":
        pipeline.backfill_by_month(spark, before, folder, first)
        table = pipeline.monthly_partition_upsert(spark, after, folder, first, second)
    elif way == "replay":
        table = pipeline.replay_by_day(spark, {f: after[f] for f in streams.ORDER_STREAM_FEEDS}, folder, block_days=30)
    else:
        landing = str(tmp_path / "landing")
        for part, source in enumerate((before, after)):
            for f in streams.ORDER_STREAM_FEEDS:
                source[f].coalesce(1).write.parquet(f"{landing}/{f}/part-{part}")
            table = streams.order_fact_stream(spark, landing, folder, str(tmp_path / "progress"))["fact"]
    values = [c for c in table.columns if not c.endswith("_dwh")]
    whole = build_order_fact_booked(after, second)
    assert sorted(map(str, table.select(values).collect())) == sorted(map(str, whole.select(values).collect()))
    if way != "stream":
        stamped = {r.order_id for r in table.collect() if r.updated_at_dwh == datetime(2025, 4, 3)}
        assert stamped == {"O3"}


def test_a_row_landing_at_the_last_seen_time_is_not_lost(spark, tmp_path):
    feeds, folder = edge_feeds(spark), str(tmp_path / "fact")
    incremental.changed_order_refresh(spark, folder, feeds, RUN)
    late = spark.createDataFrame([("L99", "O4", "P1", 1, 100, "pending", datetime(2025, 3, 1))], FEED_SCHEMAS["order_lines"])
    feeds |= {"order_lines": feeds["order_lines"].union(late)}
    assert _orders(incremental.changed_order_refresh(spark, folder, feeds, RUN)) == _orders(build_order_fact_booked(feeds, RUN))


def test_merge_replaces_rows_by_key_without_a_join(spark, tmp_path, monkeypatch):
    warehouse, columns = Warehouse(spark, str(tmp_path / "dw")), "key string, value int"
    stored = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], columns)
    warehouse.commit({"t": warehouse.write("t", stored, "key", 2)}, of={"t": 2})
    monkeypatch.setattr(type(stored), "join", lambda *args: 1 / 0)
    batch = spark.createDataFrame([("b", 2), ("c", 2), (None, 2)], columns)
    warehouse.commit({"t": warehouse.merge("t", batch, "key")})
    assert sorted(map(str, map(tuple, warehouse.read("t").collect()))) == sorted(map(str, [("a", 1), ("b", 2), ("c", 2), (None, 1), (None, 2)]))
