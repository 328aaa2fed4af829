"""Raw-zone loading, quarantine and CSV round trips."""

from __future__ import annotations

import pytest

from cartwright.sources.csv_io import read_csv, read_csv_feed, write_csv
from cartwright.sources.feeds import MissingColumnsError, landed, read_feed
from cartwright.sources.raw_zone import MissingFeedsError, load_raw_zone, load_with_quarantine, raw_feeds
from cartwright.sources.schemas import FEED_SCHEMAS, FEEDS
from cartwright.sources.warehouse import Warehouse


def test_raw_zone_names_every_missing_feed(spark, tmp_path):
    src = tmp_path / "feeds"
    src.mkdir()
    with pytest.raises(MissingFeedsError) as err:
        load_raw_zone(Warehouse(spark, str(tmp_path / "raw")), str(src))
    assert len(err.value.missing) == 9
    assert not (tmp_path / "raw").exists()


def test_raw_zone_loads_every_row_and_reads_only_the_months_asked_for(spark, data_dir, tmp_path):
    source, warehouse = str(data_dir / "odd"), Warehouse(spark, str(tmp_path / "raw"))
    counts = {r["feed"]: r["row_count"] for r in load_raw_zone(warehouse, source).collect()}
    stored = raw_feeds(warehouse)
    for feed, n in counts.items():
        rows = read_feed(spark, source, feed)
        assert n == rows.count() and rows.exceptAll(stored[feed].drop("landed_month")).count() == 0
    since = "2026-03-01 12:00:00"
    late = landed(stored["shop_orders"], since=since)
    assert late.count() == landed(read_feed(spark, source, "shop_orders"), since=since).count()
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(landed_month" in plan


def test_a_bad_value_in_the_last_feed_changes_no_raw_table(spark, tmp_path):
    source, warehouse = str(tmp_path / "source"), Warehouse(spark, str(tmp_path / "raw"))
    for feed in FEEDS:
        spark.createDataFrame([], FEED_SCHEMAS[feed]).write.parquet(f"{source}/{feed}.parquet")
    load_raw_zone(warehouse, source)
    before = {feed: warehouse.parts(f"raw_{feed}") for feed in FEEDS}
    # Made-up row whose amount is text.
    spark.sql("SELECT 'R1' AS refund_id, 'O1' AS order_id, 'ten' AS amount_in_cents, TIMESTAMP_NTZ'2025-01-01' AS refunded_at, TIMESTAMP_NTZ'2025-01-01' AS loaded_at").write.mode("overwrite").parquet(f"{source}/{FEEDS[-1]}.parquet")
    with pytest.raises(Exception, match="(?i)convert|mismatch|expected"):
        load_raw_zone(warehouse, source)
    later = Warehouse(spark, warehouse.root)
    assert {feed: later.parts(f"raw_{feed}") for feed in FEEDS} == before


def test_quarantine_needs_every_declared_column(spark, tmp_path):
    flag = spark.createDataFrame([], FEED_SCHEMAS["shop_orders"]).withColumnRenamed("is_test", "test")
    flag.write.parquet(str(tmp_path / "in" / "shop_orders.parquet"))
    with pytest.raises(MissingColumnsError, match="is_test"):
        load_with_quarantine(spark, str(tmp_path / "in"), str(tmp_path / "out"), ("shop_orders",))
    assert not (tmp_path / "out").exists()


def test_quarantine_splits_every_row(spark, data_dir, tmp_path):
    out = tmp_path / "load"
    for r in load_with_quarantine(spark, str(data_dir / "odd"), str(out)).collect():
        assert r["rows_in"] == r["rows_loaded"] + r["rows_quarantined"]
        bad = spark.read.parquet(str(out / "quarantine" / f"{r['feed']}.parquet"))
        assert bad.count() == r["rows_quarantined"]
        assert bad.where("broken_rule is null").count() == 0


def test_csv_round_trip_keeps_rows_exactly(spark, data_dir, tmp_path):
    for feed in ("shop_orders", "merchants", "products"):
        df = read_feed(spark, str(data_dir / "odd"), feed)
        path = write_csv(df, str(tmp_path / feed))
        back = read_csv_feed(spark, path, feed)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_read_fails_on_malformed_rows(spark, tmp_path):
    bad = tmp_path / "bad.csv"
    # Made-up rows; the second has a value that is not a timestamp.
    bad.write_text(
        "product_id,product_name,list_price_in_cents,loaded_at\n"
        "P1,Kettle,100,2025-01-01T00:00:00.000000\n"
        "P2,Mug,not-a-number,2025-01-01T00:00:00.000000\n"
    )
    with pytest.raises(Exception):
        read_csv(spark, str(bad), FEED_SCHEMAS["products"]).collect()
