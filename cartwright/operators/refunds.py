"""Refunds: one event per order and refund time, and its allocation to lines.

Three feeds report refunds at different grains: the storefront per line, the
payment processor per order and tender, and point-of-sale terminals per
order. A refund reported by both the storefront and the processor arrives
under two ids, so a plain union counts it twice; events are therefore keyed
by (order, time), and when the storefront and processor sums agree the
storefront's copy is not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.expressions import cents_to_dollars, is_real_order, month_start, ts_literal


def refund_feed_rows(storefront: DataFrame, payments: DataFrame, pos: DataFrame) -> DataFrame:
    """The three feeds as one narrow stream of (order, time, feed, cents, tender, landing time)."""
    s = storefront.dropDuplicates(["refund_id"]).select(
        "order_id",
        F.col("refunded_at"),
        F.lit("storefront").alias("feed"),
        F.col("amount_in_cents").alias("cents"),
        F.lit(None).cast("string").alias("tender_type"),
        "loaded_at",
    )
    p = payments.dropDuplicates(["refund_id"]).select(
        "order_id",
        F.col("processed_at").alias("refunded_at"),
        F.lit("payments").alias("feed"),
        F.col("amount_in_cents").alias("cents"),
        "tender_type",
        "loaded_at",
    )
    t = pos.dropDuplicates(["refund_id"]).select(
        "order_id",
        "refunded_at",
        F.lit("pos").alias("feed"),
        F.col("amount_in_cents").alias("cents"),
        F.lit(None).cast("string").alias("tender_type"),
        "loaded_at",
    )
    return s.unionByName(p).unionByName(t)


def _sum_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("cents"))), F.lit(0)).cast("bigint")


def _any(cond) -> F.Column:
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))) == 1


def refund_feed_sums(storefront: DataFrame, payments: DataFrame, pos: DataFrame) -> DataFrame:
    """Per (order, time): summed cents of each feed, the tender split and feed presence.

    One hash aggregation over the union; partial aggregation runs before the
    shuffle by (order, time).
    """
    feed = F.col("feed")
    return (
        refund_feed_rows(storefront, payments, pos)
        .groupBy("order_id", "refunded_at")
        .agg(
            _sum_if(feed == "storefront").alias("s"),
            _sum_if(feed == "payments").alias("p"),
            _sum_if(feed == "pos").alias("t"),
            _sum_if((feed == "payments") & (F.col("tender_type") == "card")).alias("card_cents"),
            _sum_if((feed == "payments") & (F.col("tender_type") == "store_credit")).alias(
                "store_credit_cents"
            ),
            _any(feed == "storefront").alias("has_s"),
            _any(feed == "payments").alias("has_p"),
            _any(feed == "pos").alias("has_t"),
        )
    )


def events_from_sums(sums: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Refund events from per-feed sums; the storefront copy of a matching
    processor report is counted once."""
    amount = F.when(F.col("s") == F.col("p"), F.col("p") + F.col("t")).otherwise(
        F.col("s") + F.col("p") + F.col("t")
    )
    sources = F.concat_ws(
        ",",
        F.when(F.col("has_p"), F.lit("payments")),
        F.when(F.col("has_t"), F.lit("pos")),
        F.when(F.col("has_s"), F.lit("storefront")),
    )
    return sums.select(
        "order_id",
        "refunded_at",
        amount.cast("bigint").alias("amount_cents"),
        "card_cents",
        "store_credit_cents",
        sources.alias("sources"),
        *(keep or []),
    )


def refund_events(storefront: DataFrame, payments: DataFrame, pos: DataFrame) -> DataFrame:
    """One row per order and refund time across the three feeds."""
    return events_from_sums(refund_feed_sums(storefront, payments, pos))


def refund_source_mismatches(storefront: DataFrame, payments: DataFrame) -> DataFrame:
    """Events reported by both storefront and processor whose sums disagree."""
    empty_pos = storefront.sparkSession.createDataFrame(
        [], "refund_id string, order_id string, amount_in_cents bigint, refunded_at timestamp_ntz, loaded_at timestamp_ntz"
    )
    sums = refund_feed_sums(storefront, payments, empty_pos)
    return sums.where(F.col("has_s") & F.col("has_p") & (F.col("s") != F.col("p"))).select(
        "order_id",
        "refunded_at",
        F.col("s").alias("storefront_cents"),
        F.col("p").alias("payments_cents"),
        (F.col("p") - F.col("s")).alias("difference"),
    )


def refund_fact(
    storefront: DataFrame, payments: DataFrame, pos: DataFrame, lines: DataFrame
) -> DataFrame:
    """Each refund event's cents allocated to order lines, exactly.

    The storefront's cents go to the line it names. The rest of the event's
    amount is split over the order's current lines that are not cancelled,
    in proportion to quantity x unit cents: every line gets the floor of its
    share, and the leftover cents go one each to the largest remainders, ties
    to the smaller line id. With no such line the rest stays on one row with a
    NULL line. ``lines`` are current rows.

    The split is a window per event, and an event touches only its own order's
    few lines, so no window partition grows with the data.
    """
    sums = refund_feed_sums(storefront, payments, pos)
    rest = events_from_sums(sums, keep=["s"]).select(
        "order_id", "refunded_at", (F.col("amount_cents") - F.col("s")).alias("rest")
    ).where(F.col("rest") > 0)

    weights = lines.where(F.col("line_status") != "cancelled").select(
        "order_id",
        "line_item_id",
        (F.col("quantity") * F.col("unit_price_in_cents")).alias("weight"),
    ).where(F.col("weight").isNotNull() & (F.col("weight") > 0))

    per_event = Window.partitionBy("order_id", "refunded_at")
    ranked = Window.partitionBy("order_id", "refunded_at").orderBy(
        F.col("remainder").desc(), F.col("line_item_id").asc()
    )
    shares = (
        rest.join(weights, "order_id", "inner")
        .withColumn("total_weight", F.sum("weight").over(per_event))
        .withColumn("base", F.expr("(rest * weight) div total_weight"))
        .withColumn(
            "remainder",
            F.col("rest") * F.col("weight") - F.col("base") * F.col("total_weight"),
        )
        .withColumn("leftover", F.col("rest") - F.sum("base").over(per_event))
        .withColumn("rank", F.row_number().over(ranked))
        .select(
            "order_id",
            "refunded_at",
            "line_item_id",
            (F.col("base") + F.when(F.col("rank") <= F.col("leftover"), 1).otherwise(0))
            .cast("bigint")
            .alias("refund_cents"),
        )
    )
    unallocated = rest.join(weights.select("order_id"), "order_id", "left_anti").select(
        "order_id",
        "refunded_at",
        F.lit(None).cast("string").alias("line_item_id"),
        F.col("rest").alias("refund_cents"),
    )
    direct = (
        storefront.dropDuplicates(["refund_id"])
        .select(
            "order_id",
            "refunded_at",
            "line_item_id",
            F.col("amount_in_cents").alias("refund_cents"),
        )
    )
    return (
        direct.unionByName(shares)
        .unionByName(unallocated)
        .groupBy("order_id", "refunded_at", "line_item_id")
        .agg(F.sum("refund_cents").cast("bigint").alias("refund_cents"))
        .where(F.col("refund_cents") > 0)
    )


def order_line_fact_with_refunds(line_fact: DataFrame, allocations: DataFrame) -> DataFrame:
    """The line fact with the refunds allocated to each line (``refund_fact``) and what remains.

    Refunds are summed per line before the join. ``line_revenue`` stays gross,
    and refunds without a known line appear nowhere here.
    """
    per_line = allocations.where(F.col("line_item_id").isNotNull()).groupBy("line_item_id").agg(
        F.count("*").alias("refund_count"), F.sum("refund_cents").alias("cents"), F.max("refunded_at").alias("last_refunded_at")
    )
    refunded = cents_to_dollars(F.coalesce("cents", F.lit(0)), 28)
    return line_fact.join(per_line, "line_item_id", "left").select(
        "line_item_id", "order_id", "product_id", "quantity", "line_revenue",
        F.coalesce("refund_count", F.lit(0)).cast("bigint").alias("refund_count"),
        refunded.alias("refunded"),
        "last_refunded_at",
        (F.col("line_revenue") - refunded).cast("decimal(28,2)").alias("net_revenue"),
    )


def refund_fact_daily(orders: DataFrame, lines: DataFrame, allocations: DataFrame) -> DataFrame:
    """Line revenue of real orders and the refunds allocated to lines, per order day and line status.

    Inputs are current rows and ``refund_fact``. Refunds count on the day of
    their order; those without a known line have a NULL status. Lines and
    refunds meet the orders in one join.
    """
    status = lines.select("line_item_id", "line_status")
    sold = lines.select("order_id", "line_status", (F.col("quantity") * F.col("unit_price_in_cents")).alias("gross"), F.lit(0).alias("refunded"))
    returned = allocations.join(status, "line_item_id", "left").select("order_id", "line_status", F.lit(0), "refund_cents")
    days = orders.where(is_real_order("is_test")).select("order_id", F.to_date("ordered_at").alias("order_date"))
    sums = sold.union(returned).join(days, "order_id").groupBy("order_date", "line_status").agg(
        *[cents_to_dollars(F.coalesce(F.sum(c), F.lit(0)), 28).alias(c) for c in ("gross", "refunded")]
    )
    net = (F.col("gross") - F.col("refunded")).cast("decimal(28,2)")
    return sums.select("order_date", "line_status", F.col("gross").alias("gross_revenue"), F.col("refunded").alias("refunds"), net.alias("net_revenue"))


def refund_reserve(orders: DataFrame, events: DataFrame, as_of: str) -> DataFrame:
    """How much will still be refunded on each order month, from how refunds on earlier months grew.

    ``orders`` are current rows and ``events`` refund events, both as known at
    ``as_of``, the first day of a month. Refunds are summed by order month and
    the months that passed until the refund; from there on every table has one
    row for each pair of months at most.
    """
    limit = ts_literal(as_of)
    placed = orders.where(is_real_order("is_test") & (F.col("ordered_at") < limit)).select("order_id", month_start("ordered_at").alias("order_month"))
    months_to = lambda date: F.months_between(date, F.col("order_month")).cast("int")
    refunds = events.where(F.col("refunded_at") < limit).groupBy("order_id", month_start("refunded_at").alias("month")).agg(F.sum("amount_cents").alias("cents"))
    grown = placed.join(refunds, "order_id", "left").groupBy("order_month", F.greatest(F.lit(0), months_to(F.col("month"))).alias("lag")).agg(F.sum("cents").alias("cents"))
    age = months_to(F.to_date(limit)) - 1
    ages = grown.select("order_month", age.alias("age")).distinct().withColumn("lag", F.explode(F.sequence(F.lit(0), "age")))
    so_far = Window.partitionBy("order_month").orderBy("lag")
    table = ages.join(grown, ["order_month", "lag"], "left").select(
        "order_month", "age", "lag", F.sum(F.coalesce("cents", F.lit(0))).over(so_far).alias("cents")
    ).withColumn("next", F.lead("cents").over(so_far))
    growth = table.where(F.col("next").isNotNull()).groupBy(F.col("lag").alias("age")).agg(
        F.when(F.sum("cents") == 0, 1.0).otherwise(F.sum("next") / F.sum("cents")).alias("factor")
    )
    onwards = F.collect_list("factor").over(Window.orderBy(F.col("age").desc()))
    factors = growth.select("age", F.aggregate(onwards, F.lit(1.0), lambda product, factor: product * factor).alias("factor"))
    refunded = cents_to_dollars("cents", 28)
    expected = (F.round(F.col("cents") * F.coalesce("factor", F.lit(1.0))).cast("decimal(28,0)") / 100).cast("decimal(28,2)")
    return table.where("lag = age").join(factors, "age", "left").select(
        "order_month", refunded.alias("refunded"), expected.alias("expected_refunds"), (expected - refunded).cast("decimal(28,2)").alias("reserve")
    )
