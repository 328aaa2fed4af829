"""Approximate distinct counts and percentiles with bounded memory per group.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): each
task keeps one fixed-size sketch per group and sketches merge across tasks,
so the hot marketplace merchant costs the same memory as any other. Groups
whose sketch says that they are small are counted exactly, since even a
short list of hashes can hold two that collide. Percentiles use ``percentile_approx``, whose summary is also
bounded and mergeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.expressions import is_real_order, month_start

# log2 of the HyperLogLog register count: 2^14 registers give a standard
# error of about 0.8%, so a 5% bound sits beyond six standard errors.
HLL_LG_K = 14

# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


# Groups with at most this many distinct values are counted exactly.
EXACT_UP_TO = 100


def approx_distinct(df: DataFrame, group: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group (NULL is one): about how many distinct non-NULL values it has.

    Groups with at most ``EXACT_UP_TO`` values are exact: those whose estimate
    lies within a fifth of that bound, many standard errors, are counted again.
    Their values are few, so the second count stays small however many rows
    the large groups have.
    """
    estimates = df.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("estimate"))
    few = estimates.where(F.col("estimate") <= 1.2 * EXACT_UP_TO).select(F.col(group).alias("_few"))
    counted = (
        df.join(few, F.col(group).eqNullSafe(F.col("_few")), "left_semi")
        .groupBy(F.col(group).alias("_group"))
        .agg(F.count_distinct(value).alias("exact"))
    )
    both = estimates.join(counted, F.col(group).eqNullSafe(F.col("_group")), "left")
    return both.select(group, F.coalesce("exact", "estimate").cast("bigint").alias("n"))


def approx_daily_orders(shop_orders: DataFrame) -> DataFrame:
    """Approximate distinct real orders per order date, from the raw order feed."""
    real = shop_orders.where(is_real_order("is_test"))
    days = real.select(F.to_date("ordered_at").alias("order_date"), "order_id")
    return approx_distinct(days, "order_date", "order_id").withColumnRenamed("n", "approx_orders")


def approx_distinct_customers_by_merchant(shop_orders: DataFrame) -> DataFrame:
    """Approximate distinct customers per merchant over real orders' raw rows."""
    real = shop_orders.where(is_real_order("is_test")).select("merchant_id", "customer_id")
    return approx_distinct(real, "merchant_id", "customer_id").withColumnRenamed("n", "approx_customers")


def order_value_percentiles(fact_booked: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of booked order revenue per order month."""
    pct = F.percentile_approx("revenue", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        fact_booked.where(is_real_order("is_test") & F.col("revenue").isNotNull())
        .groupBy(month_start("ordered_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
        .select(
            "month",
            "n",
            F.col("p")[0].cast("decimal(18,2)").alias("p50"),
            F.col("p")[1].cast("decimal(18,2)").alias("p90"),
            F.col("p")[2].cast("decimal(18,2)").alias("p99"),
        )
    )
