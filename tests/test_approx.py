"""Approximate counts and percentiles against exact values on the regular and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwright.functions.expressions import is_real_order, month_start
from cartwright.operators.approx import approx_distinct
from cartwright.plans import jobs
from cartwright.sources.feeds import read_feed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_orders_within_bound(spark, data_dir, folder):
    src = str(data_dir / folder)
    orders = read_feed(spark, src, "shop_orders").where(is_real_order("is_test"))
    exact = {
        r[0]: r[1]
        for r in orders.groupBy(F.to_date("ordered_at")).agg(F.count_distinct("order_id")).collect()
    }
    approx = {r[0]: r[1] for r in jobs.approx_daily_orders_job(spark, src).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert approx[day] == n
        assert abs(approx[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_customers_by_merchant_within_bound(spark, data_dir, folder):
    src = str(data_dir / folder)
    orders = read_feed(spark, src, "shop_orders").where(is_real_order("is_test"))
    exact = {
        r[0]: r[1]
        for r in orders.groupBy("merchant_id").agg(F.count_distinct("customer_id")).collect()
    }
    approx = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_merchant_job(spark, src).collect()}
    assert set(approx) == set(exact)
    for merchant, n in exact.items():
        if n <= 100:
            assert approx[merchant] == n
        assert abs(approx[merchant] - n) <= 0.05 * n


def test_percentiles_within_rank_bound(spark, data_dir):
    src = str(data_dir / "sf0.01")
    fact = jobs.order_fact_booked_job(spark, src).where(
        is_real_order("is_test") & F.col("revenue").isNotNull()
    )
    values: dict = {}
    for r in fact.select(month_start("ordered_at").alias("m"), "revenue").collect():
        values.setdefault(r["m"], []).append(r["revenue"])
    for r in jobs.order_value_percentiles_job(spark, src).collect():
        vals = sorted(values[r["month"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = next(i for i, v in enumerate(vals, 1) if i >= q * n)
            ranks = [i for i, v in enumerate(vals, 1) if v == got]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= 0.01 * n + 1


def test_groups_of_a_hundred_values_are_exact(spark):
    groups = spark.range(5_000_000).selectExpr("nullif(id div 100, 7) AS k", "id AS v")
    assert approx_distinct(groups, "k", "v").where("n <> 100").count() == 0
