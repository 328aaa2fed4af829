"""Ready-made jobs over a folder of raw feeds.

Each job takes a Spark session and the folder that holds the feeds as
``<feed>.parquet`` and returns a lazy DataFrame; nothing runs until the caller
acts on it. Jobs that store tables write them under the session's shared
checkpoint folder: lookups, raw tables and a full refresh replace the tables of
the warehouse there (see ``cartwright.sources.warehouse``), and other jobs write
each run to a folder of its own.

Jobs stamp facts with ``run_ts``; the default is a fixed time so that two runs
over the same feeds give identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import approx, closes, facts, lookups, quality, refunds, reporting, staging
from cartwright.operators.current import current_feed, current_orders, latest_rows
from cartwright.sources.feeds import landed_before, read_feed, read_feeds
from cartwright.sources.schemas import CORE_FEEDS, FEEDS
from cartwright.sources.tables import new_run_folder, publish_table, publish_view
from cartwright.sources.warehouse import Warehouse

DEFAULT_RUN_TS = "2026-09-01 00:00:00"

ORDER_FEEDS = ("shop_orders", "order_lines", "shipments", "shipment_lines", "merchants")
REFUND_FEEDS = ("refunds_storefront", "refunds_payments", "refunds_pos")


# --- staging views -------------------------------------------------------------


def _staging(spark: SparkSession, source_dir: str, model: str) -> DataFrame:
    feed, fn = staging.STAGING_MODELS[model]
    return publish_view(fn(read_feed(spark, source_dir, feed)), model)


def stg_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging(spark, source_dir, "stg_orders")


def stg_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging(spark, source_dir, "stg_order_lines")


def stg_shipments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging(spark, source_dir, "stg_shipments")


def stg_shipment_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging(spark, source_dir, "stg_shipment_lines")


def stg_merchants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging(spark, source_dir, "stg_merchants")


def stg_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging(spark, source_dir, "stg_products")


def exclude_test_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.exclude_test_orders(read_feed(spark, source_dir, "shop_orders"))


def current_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_orders(read_feed(spark, source_dir, "shop_orders"))


# --- stored dimensions and facts -----------------------------------------------


def lkp_merchants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = lookups.lkp_merchants(read_feed(spark, source_dir, "merchants"))
    return Warehouse(spark).replace({"lkp_merchants": df})["lkp_merchants"]


def lkp_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = lookups.lkp_products(read_feed(spark, source_dir, "products"))
    return Warehouse(spark).replace({"lkp_products": df})["lkp_products"]


def order_fact_job(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    df = facts.build_order_fact(read_feeds(spark, source_dir, ORDER_FEEDS), run_ts)
    return publish_table(df, f"{new_run_folder(spark, 'order_fact')}/order_fact")


def order_fact_booked_job(
    spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS
) -> DataFrame:
    df = facts.build_order_fact_booked(read_feeds(spark, source_dir, ORDER_FEEDS), run_ts)
    return publish_table(df, f"{new_run_folder(spark, 'order_fact_booked')}/order_fact_booked")


def order_line_fact_job(
    spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS
) -> DataFrame:
    df = facts.build_order_line_fact(read_feeds(spark, source_dir, ["order_lines"]), run_ts)
    return publish_table(df, f"{new_run_folder(spark, 'order_line_fact')}/order_line_fact")


def shipment_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = facts.current_inputs(read_feeds(spark, source_dir, ORDER_FEEDS))
    return facts.shipment_totals(c["orders"], c["shipments"], c["shipment_lines"], c["lines"])


# --- reports -------------------------------------------------------------------


def daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = facts.build_order_fact(read_feeds(spark, source_dir, ORDER_FEEDS), DEFAULT_RUN_TS)
    return publish_view(reporting.daily_revenue(fact), "daily_revenue")


def daily_revenue_booked_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = facts.build_order_fact_booked(read_feeds(spark, source_dir, ORDER_FEEDS), DEFAULT_RUN_TS)
    return reporting.daily_revenue(fact)


def revenue_by_ship_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = facts.current_inputs(read_feeds(spark, source_dir, ORDER_FEEDS))
    return reporting.revenue_by_ship_date(
        c["orders"], c["shipments"], c["shipment_lines"], c["lines"]
    )


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, REFUND_FEEDS)
    return refunds.refund_events(
        f["refunds_storefront"], f["refunds_payments"], f["refunds_pos"]
    )


def net_daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = facts.build_order_fact_booked(read_feeds(spark, source_dir, ORDER_FEEDS), DEFAULT_RUN_TS)
    return reporting.net_daily_revenue(fact, _events(spark, source_dir))


def merchant_monthly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = read_feeds(spark, source_dir, ORDER_FEEDS)
    fact = facts.build_order_fact_booked(feeds, DEFAULT_RUN_TS)
    return reporting.merchant_monthly_revenue(fact, feeds["merchants"])


def product_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, ["shop_orders", "order_lines", "products"])
    return reporting.product_revenue(
        latest_rows(f["shop_orders"], "order_id"),
        latest_rows(f["order_lines"], "line_item_id"),
        f["products"],
    )


def refund_rate_by_merchant_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = facts.build_order_fact_booked(read_feeds(spark, source_dir, ORDER_FEEDS), DEFAULT_RUN_TS)
    return reporting.refund_rate_by_merchant(fact, _events(spark, source_dir))


def refundable_orders_by_merchant_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.refundable_orders_by_merchant(read_feed(spark, source_dir, "shop_orders"))


def refundable_order_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, ["shop_orders", "order_lines"])
    return reporting.refundable_order_totals(f["shop_orders"], f["order_lines"])


def control_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, ["shop_orders", "order_lines"])
    return reporting.control_totals(f["order_lines"], f["shop_orders"])


# --- refunds -------------------------------------------------------------------


def refund_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _events(spark, source_dir)


def refund_source_mismatches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, REFUND_FEEDS)
    return refunds.refund_source_mismatches(f["refunds_storefront"], f["refunds_payments"])


def refund_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, (*REFUND_FEEDS, "order_lines"))
    return refunds.refund_fact(
        f["refunds_storefront"],
        f["refunds_payments"],
        f["refunds_pos"],
        latest_rows(f["order_lines"], "line_item_id"),
    )


# --- dimensions over time ------------------------------------------------------


def merchant_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookups.merchant_history(read_feed(spark, source_dir, "merchants"))


def order_merchant_at_order_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, ["shop_orders", "merchants"])
    return lookups.merchant_at_order_time(
        latest_rows(f["shop_orders"], "order_id"), lookups.merchant_history(f["merchants"])
    )


# --- checks --------------------------------------------------------------------


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(stg_orders_job(spark, source_dir), "order_id")


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(stg_order_lines_job(spark, source_dir), "order_id")


def revenue_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = facts.current_inputs(read_feeds(spark, source_dir, ORDER_FEEDS))
    fact = facts.order_fact(
        c["orders"], c["lines"], c["shipments"], c["shipment_lines"], c["merchants"], DEFAULT_RUN_TS
    )
    return quality.revenue_reconciliation(fact, c["lines"], c["orders"])


def order_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = facts.current_inputs(read_feeds(spark, source_dir, ORDER_FEEDS))
    fact = facts.order_fact(
        c["orders"], c["lines"], c["shipments"], c["shipment_lines"], c["merchants"], DEFAULT_RUN_TS
    )
    booked = facts.order_fact_booked(
        c["orders"], c["lines"], c["shipments"], c["merchants"], DEFAULT_RUN_TS
    )
    return quality.order_reconciliation(
        fact, booked, c["shipments"], c["shipment_lines"], c["lines"]
    )


def line_fulfilment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, ["order_lines", "shipment_lines"])
    return quality.line_fulfilment(
        latest_rows(f["order_lines"], "line_item_id"),
        latest_rows(f["shipment_lines"], "shipment_line_item_id"),
    )


def status_mismatches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, ["shop_orders", "order_lines"])
    return quality.status_mismatches(
        latest_rows(f["shop_orders"], "order_id"), latest_rows(f["order_lines"], "line_item_id")
    )


def foreign_key_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.foreign_key_check(read_feeds(spark, source_dir, FEEDS))


def accepted_values_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.accepted_values_check(
        read_feeds(spark, source_dir, ["merchants", "shop_orders", "order_lines", "refunds_payments"])
    )


def source_freshness_job(
    spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS
) -> DataFrame:
    return quality.source_freshness(read_feeds(spark, source_dir, FEEDS), run_ts)


def repeated_row_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_row_report(read_feeds(spark, source_dir, FEEDS))


def data_tests_job(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Test the staging views and the order fact as it is stored by this run."""
    feeds = read_feeds(spark, source_dir, CORE_FEEDS)
    lines, orders = latest_rows(feeds["order_lines"], "line_item_id"), latest_rows(feeds["shop_orders"], "order_id")
    return quality.data_tests(
        staging.stg_orders(feeds["shop_orders"]),
        staging.stg_order_lines(feeds["order_lines"]),
        staging.stg_merchants(feeds["merchants"]),
        order_fact_job(spark, source_dir, run_ts),
        facts.order_line_fact(lines, run_ts),
        lines,
        orders,
    )


# --- approximations ------------------------------------------------------------


def approx_daily_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_daily_orders(read_feed(spark, source_dir, "shop_orders"))


def approx_distinct_customers_by_merchant_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_merchant(read_feed(spark, source_dir, "shop_orders"))


def order_value_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = facts.build_order_fact_booked(read_feeds(spark, source_dir, ORDER_FEEDS), DEFAULT_RUN_TS)
    return approx.order_value_percentiles(fact)


# --- loading, export and whole-pipeline runs -----------------------------------


def raw_zone_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from cartwright.sources.raw_zone import load_raw_zone

    return load_raw_zone(Warehouse(spark), source_dir)


def validated_load_with_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from cartwright.sources.raw_zone import load_with_quarantine

    return load_with_quarantine(spark, source_dir, new_run_folder(spark, "validated_load"))


def csv_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the order feed as CSV and read the files back with its declared schema."""
    from cartwright.sources.csv_io import read_csv_feed, write_csv

    path = write_csv(
        read_feed(spark, source_dir, "shop_orders"), f"{new_run_folder(spark, 'csv_export')}/shop_orders"
    )
    return read_csv_feed(spark, path, "shop_orders")


def full_refresh_job(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    from cartwright.plans.pipeline import full_refresh

    return full_refresh(Warehouse(spark), read_feeds(spark, source_dir, CORE_FEEDS), run_ts)


def backfill_by_month_job(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    from cartwright.plans.pipeline import backfill_by_month

    feeds = read_feeds(spark, source_dir, ORDER_FEEDS)
    return backfill_by_month(spark, feeds, new_run_folder(spark, "order_fact_by_month"), run_ts)


def incremental_replay_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from cartwright.plans.pipeline import replay_by_day

    feeds = read_feeds(spark, source_dir, ORDER_FEEDS)
    return replay_by_day(spark, feeds, new_run_folder(spark, "order_fact_replay"))


# --- further analysis ----------------------------------------------------------


def over_refunded_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, ["shop_orders", "order_lines"])
    refundable = reporting.refundable_order_totals(f["shop_orders"], f["order_lines"])
    return quality.over_refunded_orders(refundable, _events(spark, source_dir))


def revenue_by_tier_at_order_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = read_feeds(spark, source_dir, ORDER_FEEDS)
    fact = facts.build_order_fact_booked(feeds, DEFAULT_RUN_TS)
    at_time = lookups.merchant_at_order_time(
        latest_rows(feeds["shop_orders"], "order_id"), lookups.merchant_history(feeds["merchants"])
    )
    return reporting.revenue_by_tier_at_order_time(fact, at_time)


# --- closes, customers and payments ---------------------------------------------


def _current(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [current_feed(df, name) for name, df in read_feeds(spark, source_dir, names).items()]


def revenue_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return closes.revenue_restatements(*read_feeds(spark, source_dir, ["shop_orders", "order_lines"]).values())


def merchant_statements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue every statement that is due, into a table of this run; ``issue_statements`` continues a table."""
    from cartwright.plans.statements import issue_statements

    return issue_statements(Warehouse(spark, new_run_folder(spark, "statements")), read_feeds(spark, source_dir, ["shop_orders", "order_lines", *REFUND_FEEDS]))


def unshipped_balance_job(
    spark: SparkSession, source_dir: str, first_day: str = "2025-01-01", last_day: str = "2026-08-31"
) -> DataFrame:
    feeds = _current(spark, source_dir, "shop_orders", "order_lines", "shipments", "shipment_lines")
    return reporting.unshipped_balance(*feeds, first_day, last_day)


def customer_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.customer_cohorts(*_current(spark, source_dir, "shop_orders", "order_lines"))


def order_line_fact_with_refunds_job(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    line_fact = facts.build_order_line_fact(read_feeds(spark, source_dir, ["order_lines"]), run_ts)
    extended = refunds.order_line_fact_with_refunds(line_fact, refund_fact_job(spark, source_dir))
    return Warehouse(spark).replace({"order_line_fact_with_refunds": extended})["order_line_fact_with_refunds"]


def refund_fact_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refunds.refund_fact_daily(*_current(spark, source_dir, "shop_orders", "order_lines"), refund_fact_job(spark, source_dir))


def refund_reserve_job(spark: SparkSession, source_dir: str, as_of: str = "2026-07-01") -> DataFrame:
    known = landed_before(read_feeds(spark, source_dir, ["shop_orders", *REFUND_FEEDS]), as_of)
    events = refunds.refund_events(*[known[f] for f in REFUND_FEEDS])
    return refunds.refund_reserve(current_orders(known["shop_orders"]), events, as_of)


def revenue_to_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = read_feeds(spark, source_dir, ORDER_FEEDS)
    fact, booked = facts.build_order_fact(feeds, DEFAULT_RUN_TS), facts.build_order_fact_booked(feeds, DEFAULT_RUN_TS)
    return reporting.revenue_to_payments(fact, booked, order_reconciliation_job(spark, source_dir))
