"""Revenue reports over the facts and feeds.

Every report filters to real orders (test flag not 'true' in any case; NULL
is real) and aggregates with partial aggregation before its shuffle, so a hot
merchant or best-selling product only ever sends one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.expressions import cents_to_dollars, is_real_order, month_start
from cartwright.operators.current import latest_rows
from cartwright.operators.lookups import lkp_merchants, lkp_products


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and distinct orders of real orders per order date, ascending.

    Works on either order fact. Each fact holds one row per order, so counting
    its order ids counts distinct orders without a second distinct shuffle.
    A day whose revenues are all NULL reports NULL revenue.
    """
    return (
        fact.where(is_real_order("is_test"))
        .groupBy(F.to_date("ordered_at").alias("order_date"))
        .agg(
            F.sum("revenue").cast("decimal(28,2)").alias("daily_revenue"),
            F.count("order_id").alias("orders"),
        )
        .orderBy(F.asc_nulls_last("order_date"))
    )


def daily_totals(fact: DataFrame, sign: int = 1) -> DataFrame:
    """Revenue, orders and orders with a known revenue of real orders for each order date."""
    real = fact.where(is_real_order("is_test"))
    one = F.lit(sign).cast("long")
    return real.groupBy(F.to_date("ordered_at").alias("order_date")).agg(
        F.sum(F.col("revenue") * sign).cast("decimal(28,2)").alias("daily_revenue"),
        F.sum(one).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("revenue").isNotNull(), one)), F.lit(0)).alias("priced_orders"),
    )


def shifted_totals(report: DataFrame | None, old: DataFrame | None, new: DataFrame) -> DataFrame:
    """``report`` after the rows ``old`` of its fact have given way to ``new``.

    Days are summed over a few rows each, however long the history. A day
    without orders disappears, and one whose revenues are all NULL has a NULL
    revenue, as in a report that is built anew.
    """
    changes = [daily_totals(new)] + ([] if old is None else [daily_totals(old, -1)]) + ([] if report is None else [report])
    sums = reduce(DataFrame.unionByName, changes).groupBy("order_date").agg(
        *[F.sum(c).alias(c) for c in ("daily_revenue", "orders", "priced_orders")]
    )
    revenue = F.when(F.col("priced_orders") > 0, F.col("daily_revenue").cast("decimal(28,2)"))
    return sums.where("orders > 0").withColumn("daily_revenue", revenue)


def real_order_ids(orders: DataFrame) -> DataFrame:
    """Ids of current orders that are real."""
    return orders.where(is_real_order("is_test")).select("order_id")


def revenue_by_ship_date(
    orders: DataFrame, shipments: DataFrame, shipment_lines: DataFrame, lines: DataFrame
) -> DataFrame:
    """Shipped revenue per calendar ship date over real orders' dated shipments.

    Inputs are current rows. Empty shipments count in ``shipments`` only;
    ``units`` and ``shipped_revenue`` sum bridge rows naming a current line.
    """
    counted = shipments.where(F.col("shipped_at").isNotNull()).join(
        real_order_ids(orders), "order_id", "left_semi"
    )
    priced = (
        shipment_lines.select("shipment_id", "line_item_id", "quantity_shipped")
        .join(lines.select("line_item_id", "unit_price_in_cents"), "line_item_id", "inner")
        .groupBy("shipment_id")
        .agg(
            F.sum("quantity_shipped").alias("units"),
            F.sum(F.col("quantity_shipped") * F.col("unit_price_in_cents")).alias("cents"),
        )
    )
    return (
        counted.join(priced, "shipment_id", "left")
        .groupBy(F.to_date("shipped_at").alias("ship_date"))
        .agg(
            F.count("shipment_id").alias("shipments"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("cents").alias("cents"),
        )
        .select(
            "ship_date",
            "shipments",
            "units",
            cents_to_dollars("cents", 28).alias("shipped_revenue"),
        )
    )


def net_daily_revenue(fact_booked: DataFrame, events: DataFrame) -> DataFrame:
    """Booked revenue of real orders per order day next to refunds per refund day.

    Refund events count only for current real orders (a semi-join against the
    fact's real orders). Both sides are aggregated per day before the full
    outer join, so the join sees at most one row per day from each side.
    """
    real = fact_booked.where(is_real_order("is_test"))
    gross = real.groupBy(F.to_date("ordered_at").alias("day")).agg(
        F.sum("revenue").alias("gross")
    )
    refunds = (
        events.join(real.select("order_id"), "order_id", "left_semi")
        .groupBy(F.to_date("refunded_at").alias("day"))
        .agg(F.sum("amount_cents").alias("refund_cents"))
    )
    joined = gross.join(refunds, "day", "full")
    gross_col = F.coalesce(F.col("gross"), F.lit(0)).cast("decimal(28,2)")
    refunds_col = F.coalesce(cents_to_dollars("refund_cents", 28), F.lit(0)).cast("decimal(28,2)")
    return joined.select(
        "day",
        gross_col.alias("gross_revenue"),
        refunds_col.alias("refunds"),
        (gross_col - refunds_col).cast("decimal(28,2)").alias("net_revenue"),
    )


def merchant_monthly_revenue(fact_booked: DataFrame, merchants: DataFrame) -> DataFrame:
    """Booked revenue and orders of real orders per merchant and order month.

    Aggregation comes first, so the hot marketplace merchant contributes one
    partial row per task before the shuffle and one row per month after it;
    only the aggregated rows meet the merchant dimension.
    """
    agg = (
        fact_booked.where(is_real_order("is_test"))
        .groupBy("merchant_id", month_start("ordered_at").alias("month"))
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )
    dim = lkp_merchants(merchants).select(
        F.col("merchant_id").alias("_m_id"), "merchant_name", "customer_type", "tier"
    )
    return agg.join(dim, agg.merchant_id == dim._m_id, "left").select(
        "merchant_id", "month", "merchant_name", "customer_type", "tier", "orders", "revenue"
    )


def product_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, booked revenue and distinct orders per product over real orders' lines.

    ``orders`` and ``lines`` are current rows; ``products`` is the raw feed.
    The best-selling product is on about a tenth of the lines: its distinct
    order count is taken as (product, order) pairs first, which spreads that
    product's rows over many tasks by order id before the per-product shuffle.
    """
    real_lines = lines.join(real_order_ids(orders), "order_id", "left_semi")
    per_order = real_lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price_in_cents")).alias("cents"),
    )
    agg = per_order.groupBy("product_id").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("cents").alias("cents"),
        F.count("order_id").alias("orders"),
    )
    dim = lkp_products(products).select(F.col("product_id").alias("_p_id"), "product_name")
    return agg.join(dim, agg.product_id == dim._p_id, "left").select(
        "product_id",
        "product_name",
        "units",
        cents_to_dollars("cents", 28).alias("revenue"),
        "orders",
    )


def refund_rate_by_merchant(fact_booked: DataFrame, events: DataFrame) -> DataFrame:
    """Booked revenue, refunded amount and refund rate per merchant of real orders.

    Refund events are summed per order first, then joined to the real orders
    on the order key (one row per order on each side), and only then grouped
    by merchant, so the hot merchant is pre-aggregated on every task.
    """
    real = fact_booked.where(is_real_order("is_test")).select("order_id", "merchant_id", "revenue")
    per_order_refunds = events.groupBy("order_id").agg(F.sum("amount_cents").alias("refund_cents"))
    per_merchant = (
        real.join(per_order_refunds, "order_id", "left")
        .groupBy("merchant_id")
        .agg(
            F.sum("revenue").alias("booked"),
            F.sum("refund_cents").alias("refund_cents"),
        )
    )
    booked = F.coalesce(F.col("booked"), F.lit(0)).cast("decimal(28,2)")
    refunded = F.coalesce(cents_to_dollars("refund_cents", 28), F.lit(0)).cast("decimal(28,2)")
    return per_merchant.select(
        "merchant_id",
        booked.alias("booked_revenue"),
        refunded.alias("refunded"),
        F.when(booked == 0, F.lit(None).cast("double"))
        .otherwise(refunded.cast("double") / booked.cast("double"))
        .alias("refund_rate"),
    )


def refundable_orders_by_merchant(shop_orders: DataFrame) -> DataFrame:
    """Per merchant, the number of real current orders that are shipped or partly shipped."""
    return (
        latest_rows(shop_orders, "order_id")
        .where(is_real_order("is_test") & F.col("order_status").isin("shipped", "partially_shipped"))
        .groupBy("merchant_id")
        .agg(F.count("order_id").alias("eligible_orders"))
    )


def refundable_order_totals(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Refundable cents per eligible order: quantity x unit cents over lines not cancelled."""
    eligible = (
        latest_rows(shop_orders, "order_id")
        .where(is_real_order("is_test") & F.col("order_status").isin("shipped", "partially_shipped"))
        .select("order_id")
    )
    lines = latest_rows(order_lines, "line_item_id").where(
        ~F.col("line_status").eqNullSafe("cancelled")
    )
    return (
        lines.join(eligible, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("unit_price_in_cents")).alias("total_cents"))
        .where(F.col("total_cents") > 0)
    )


def control_totals(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Line revenue of all current lines and of real orders' lines, summed in cents.

    One left join of lines to the current real orders, then one global
    aggregate with a conditional sum: a single pass over the lines.
    """
    lines = latest_rows(order_lines, "line_item_id").select(
        "order_id", (F.col("quantity") * F.col("unit_price_in_cents")).alias("cents")
    )
    real = real_order_ids(latest_rows(shop_orders, "order_id")).withColumn("_real", F.lit(True))
    joined = lines.join(real, "order_id", "left")
    return joined.agg(
        F.sum("cents").alias("all_cents"),
        F.sum(F.when(F.col("_real"), F.col("cents"))).alias("real_cents"),
    ).select(
        cents_to_dollars("all_cents", 28).alias("total_all"),
        cents_to_dollars("real_cents", 28).alias("total_non_test"),
    )


def revenue_by_tier_at_order_time(fact_booked: DataFrame, at_order_time: DataFrame) -> DataFrame:
    """Booked revenue and orders of real orders per order month and the merchant
    tier valid when each order was placed (NULL for unknown merchants).

    ``at_order_time`` is one row per order (``merchant_at_order_time``); both
    sides are keyed by order, and aggregation happens after that one join.
    """
    real = fact_booked.where(is_real_order("is_test")).select("order_id", "ordered_at", "revenue")
    tiers = at_order_time.select("order_id", "tier_at_order")
    return (
        real.join(tiers, "order_id", "left")
        .groupBy(month_start("ordered_at").alias("month"), "tier_at_order")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )


def customer_cohorts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """For each month of first purchase: customers who ordered in each month, their orders and what they spent.

    Inputs are current rows; only real orders count. Orders are first summed
    per customer and month, so each customer is counted once for each month,
    and a customer with many orders reaches the next step as a few rows.
    """
    cents = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price_in_cents")).alias("cents"))
    monthly = (
        orders.where(is_real_order("is_test"))
        .join(cents, "order_id", "left")
        .groupBy("customer_id", month_start("ordered_at").alias("order_month"))
        .agg(F.count("*").alias("orders"), F.sum("cents").alias("cents"))
    )
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("cents").alias("cents")
    )
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    revenue = cents_to_dollars(F.coalesce("cents", F.lit(0)), 28).alias("revenue")
    return cohorts.select("cohort_month", "order_month", "customers", "orders", revenue, (F.col("customers") / size).alias("retention"))


def unshipped_balance(
    orders: DataFrame, lines: DataFrame, shipments: DataFrame, shipment_lines: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Lines, units and worth of goods sold but not yet shipped, at the end of every day of a range.

    Inputs are current rows. Lines of real orders count unless they are
    cancelled. A parcel without a ship time left when it landed. Each line's
    open units are followed over its own few parcels, never below 0; only
    their changes are summed per day, and the balance runs over the calendar,
    days without movement included.
    """
    days = orders.where(is_real_order("is_test")).select("order_id", F.to_date("ordered_at").alias("sold"))
    sold = lines.where(~F.col("line_status").eqNullSafe("cancelled")).join(days, "order_id").select(
        "line_item_id", "quantity", "unit_price_in_cents", "sold"
    )
    parcels = shipments.select("shipment_id", F.to_date(F.coalesce("shipped_at", "loaded_at")).alias("left"))
    shipped = shipment_lines.join(parcels, "shipment_id").groupBy("line_item_id", "left").agg(F.sum("quantity_shipped").alias("units"))
    # A line opens on the day it was sold; what left before that is taken off on the same day.
    opened = sold.withColumns({"day": F.col("sold"), "units": F.lit(0).cast("long")})
    moved = sold.join(shipped, "line_item_id").withColumn("day", F.greatest("sold", "left")).drop("left")
    keys = ["line_item_id", "quantity", "unit_price_in_cents", "day"]
    steps = opened.select(*keys, "units").union(moved.select(*keys, "units")).groupBy(*keys).agg(F.sum("units").alias("units"))
    so_far = Window.partitionBy("line_item_id").orderBy("day")
    left_open = steps.withColumn("open", F.greatest(F.lit(0), F.col("quantity") - F.sum("units").over(so_far)))
    before = F.coalesce(F.lag("open").over(so_far), F.lit(0))
    change = F.col("open") - F.col("before")
    changes = left_open.withColumn("before", before).where(F.col("open") != F.col("before")).groupBy(
        F.greatest("day", F.lit(first_day).cast("date")).alias("day")
    ).agg(
        F.sum((F.col("open") > 0).cast("long") - (F.col("before") > 0).cast("long")).alias("lines"),
        F.sum(change).alias("units"),
        F.sum(change * F.col("unit_price_in_cents")).alias("cents"),
    )
    calendar = orders.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day")
    )
    balance = {c: F.sum(F.coalesce(c, F.lit(0))).over(Window.orderBy("day")) for c in ("lines", "units", "cents")}
    return calendar.join(changes, "day", "left").select(
        "day", balance["lines"].alias("open_lines"), balance["units"].alias("open_units"), cents_to_dollars(balance["cents"], 28).alias("open_value")
    )


def revenue_to_payments(fact: DataFrame, fact_booked: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """How the revenue that ``order_fact`` reports leads to what customers paid, month by month.

    ``reconciliation`` is ``order_reconciliation`` over both facts. Every real
    order gives one row for the month it was placed in and one for the month
    it was paid in; all columns are sums over those rows.
    """
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)")
    orders = (
        fact_booked.where(is_real_order("is_test"))
        .select("order_id", month_start("ordered_at").alias("placed"), month_start("paid_at").alias("paid"), zero("revenue").alias("booked"))
        .join(fact.select("order_id", zero("revenue").alias("reported")), "order_id")
        .join(reconciliation.select("order_id", "later_shipments", "never_shipped"), "order_id", "left")
    )
    booked, none = F.col("booked"), F.lit(0).cast("decimal(28,2)")
    moved = F.col("paid").isNotNull() & ~F.col("paid").eqNullSafe(F.col("placed"))
    columns = ["month", "reported_revenue", "later_shipments", "never_shipped", "booked_revenue", "unpaid", "timing", "paid_revenue"]
    placed = [F.col("placed"), F.col("reported"), zero("later_shipments"), zero("never_shipped"), booked, F.when(F.col("paid").isNull(), booked).otherwise(none), F.when(moved, -booked).otherwise(none), none]
    paid = [F.col("paid"), none, none, none, none, none, F.when(moved, booked).otherwise(none), booked]
    row = lambda values: F.struct(*[v.alias(c) for c, v in zip(columns, values)])
    rows = orders.select(F.explode(F.array(row(placed), row(paid))).alias("row")).select("row.*").where("month IS NOT NULL")
    return rows.groupBy("month").agg(*[F.sum(c).cast("decimal(28,2)").alias(c) for c in columns[1:]])
