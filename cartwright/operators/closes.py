"""Reports of what was known at each month-end close.

A close is 00:00 on the first day of a month; it knows the rows that landed
before it. Each row version is turned into the closes between which it was
current, so amounts become changes at two closes, and running sums over the
few closes give every report at once. Nothing is rebuilt for each close.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.expressions import cents_to_dollars, is_real_order, month_start
from cartwright.operators.current import latest_rows
from cartwright.operators.refunds import refund_feed_rows


def next_close(ts: Column | str) -> Column:
    """The first close that knows a row landed at ``ts``; NULL for NULL."""
    return F.add_months(month_start(ts), 1)


def versions_by_close(df: DataFrame, key: str) -> DataFrame:
    """Row versions with the closes ``since`` and ``until`` (exclusive; NULL: still current) that see them as current.

    Versions replaced before any close saw them are left out.
    """
    versions = latest_rows(df, [key, "loaded_at"])
    later = F.lead("loaded_at").over(Window.partitionBy(key).orderBy("loaded_at"))
    timed = versions.withColumns({"since": next_close("loaded_at"), "until": next_close(later)})
    return timed.where(F.col("until").isNull() | (F.col("until") > F.col("since")))


def line_amounts(order_lines: DataFrame) -> DataFrame:
    """What each order's lines were worth between closes: ``order_id``, ``since``, ``until``, ``cents``."""
    cents = F.sum(F.col("quantity") * F.col("unit_price_in_cents")).alias("cents")
    return versions_by_close(order_lines, "line_item_id").groupBy("order_id", "since", "until").agg(cents)


def refund_amounts(storefront: DataFrame, payments: DataFrame, pos: DataFrame) -> DataFrame:
    """What was refunded on each order between closes, with reports of the same refund counted once.

    A refund's amount can fall when its second report lands, so each change of
    its sums starts a new version.
    """
    event = ["order_id", "refunded_at"]
    sums = {f: F.coalesce(F.sum(F.when(F.col("feed") == f, F.col("cents"))), F.lit(0)) for f in ("storefront", "payments", "pos")}
    landed = refund_feed_rows(storefront, payments, pos).groupBy(*event, next_close("loaded_at").alias("since")).agg(*[c.alias(f) for f, c in sums.items()])
    so_far = Window.partitionBy(*event).orderBy("since")
    known = landed.withColumns({f: F.sum(f).over(so_far) for f in sums} | {"until": F.lead("since").over(so_far)})
    once = F.when(F.col("storefront") == F.col("payments"), 0).otherwise(F.col("storefront"))
    return known.select("order_id", "since", "until", (once + F.col("payments") + F.col("pos")).alias("cents"))


def changes_at_closes(orders: DataFrame, amounts: DataFrame, group: str) -> DataFrame:
    """Changes of each group's total at each close: ``group``, ``close_date``, ``cents``.

    ``orders`` are versions with a ``group`` to which the order counts from
    ``since`` until ``until``. An amount counts while both it and the order's
    version are current.
    """
    o = orders.select("order_id", group, F.col("since").alias("o_since"), F.col("until").alias("o_until"))
    both = o.join(amounts, "order_id").select(
        group, "cents", F.greatest("since", "o_since").alias("start"), F.least("until", "o_until").alias("end")
    )
    held = both.where(F.col("end").isNull() | (F.col("end") > F.col("start")))
    return _starts_and_ends(held, group, "cents")


def _starts_and_ends(held: DataFrame, group: str, amount: str) -> DataFrame:
    step = lambda close, n: F.struct(F.col(close).alias("close_date"), n.cast("long").alias("n"))
    steps = F.explode(F.array(step("start", F.col(amount)), step("end", -F.col(amount))))
    changes = held.select(group, steps.alias("step")).select(group, "step.*").where("close_date IS NOT NULL")
    return changes.groupBy(group, "close_date").agg(F.sum("n").alias(amount))


def _every_close(groups: DataFrame, last_close: str) -> DataFrame:
    """One row for each close from a group's ``first_close`` to ``last_close``."""
    closes = F.sequence("first_close", F.lit(last_close).cast("date"), F.expr("INTERVAL 1 MONTH"))
    return groups.where(F.col("first_close") <= F.lit(last_close).cast("date")).withColumn("close_date", F.explode(closes)).drop("first_close")


def last_close(feeds: list[DataFrame]) -> str:
    """The first close after the latest landing time of all ``feeds`` (one value)."""
    latest = reduce(DataFrame.union, [df.select(F.max("loaded_at").alias("t")) for df in feeds])
    return str(latest.agg(next_close(F.max("t"))).first()[0] or "1900-01-01")


def revenue_restatements(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Booked revenue of each order month as each later close knew it, and its change since the close before.

    Only real orders count. A month has a row for every close at which it
    holds an order, up to the first close after the latest landing.
    """
    month = month_start("ordered_at").alias("order_month")
    real = versions_by_close(shop_orders, "order_id").where(is_real_order("is_test") & F.col("ordered_at").isNotNull())
    # What was known before the month's own first close shows up there.
    opening = F.add_months(month_start("ordered_at"), 1)
    orders = real.select("order_id", month, F.greatest("since", opening).alias("since"), F.when(F.col("until").isNotNull(), F.greatest("until", opening)).alias("until"))
    counted = _starts_and_ends(orders.select("order_month", F.col("since").alias("start"), F.col("until").alias("end"), F.lit(1).alias("orders")), "order_month", "orders")
    changes = changes_at_closes(orders, line_amounts(order_lines), "order_month").join(counted, ["order_month", "close_date"], "full")
    months = orders.groupBy("order_month").agg(F.min("since").alias("first_close"))
    rows = _every_close(months, last_close([shop_orders, order_lines])).join(changes, ["order_month", "close_date"], "left")
    so_far = Window.partitionBy("order_month").orderBy("close_date")
    change = F.coalesce("cents", F.lit(0))
    return rows.select(
        "order_month", "close_date", F.sum(F.coalesce("orders", F.lit(0))).over(so_far).alias("orders"),
        cents_to_dollars(F.sum(change).over(so_far), 28).alias("revenue"), cents_to_dollars(change, 28).alias("restated"),
    ).where("orders > 0")


def merchant_statements(
    shop_orders: DataFrame, order_lines: DataFrame, refund_feeds: tuple[DataFrame, DataFrame, DataFrame], issued: DataFrame | None = None
) -> DataFrame:
    """Each merchant's paid sales, refunds and payout at every close that ``issued`` doesn't cover yet.

    A positive balance is paid out, a negative one is carried forward. Issued
    statements are taken as they are: what has changed since about their time
    goes on the next one.
    """
    final = last_close([shop_orders, order_lines, *refund_feeds])
    paid = F.col("paid_at").isNotNull() & F.col("merchant_id").isNotNull() & is_real_order("is_test")
    orders = versions_by_close(shop_orders, "order_id").where(paid)
    sales = changes_at_closes(orders, line_amounts(order_lines), "merchant_id").select("merchant_id", "close_date", F.col("cents").alias("sales"), F.lit(0).alias("refunds"))
    refunds = changes_at_closes(orders, refund_amounts(*refund_feeds), "merchant_id").select("merchant_id", "close_date", F.lit(0), F.col("cents"))
    changes = sales.union(refunds).withColumn("carried", F.lit(0))
    merchants = orders.groupBy("merchant_id").agg(F.min("since").alias("first_close"))
    done = None if issued is None else issued.agg(F.max("close_date")).first()[0]
    if done is not None:
        following = F.add_months(F.lit(done), 1)
        merchants = merchants.union(issued.select("merchant_id", following)).groupBy("merchant_id").agg(F.greatest(F.min("first_close"), following).alias("first_close"))
        cents = lambda c: (F.col(c) * 100).cast("long")
        balance = F.when(F.col("close_date") == F.lit(done), cents("closing_balance")).otherwise(0)
        before = issued.select("merchant_id", following, -cents("sales"), -cents("refunds"), balance)
        changes = changes.withColumn("close_date", F.greatest("close_date", following)).union(before)
    sums = changes.groupBy("merchant_id", "close_date").agg(*[F.sum(c).alias(c) for c in ("sales", "refunds", "carried")])
    rows = _every_close(merchants, final).join(sums, ["merchant_id", "close_date"], "left").fillna(0, ["sales", "refunds", "carried"])
    so_far = Window.partitionBy("merchant_id").orderBy("close_date")
    # With all payouts so far added back, the balance has risen to its highest point, or to 0 if it never got there.
    total = F.sum(F.col("carried") + F.col("sales") - F.col("refunds")).over(so_far)
    rows = rows.withColumn("total", total).withColumn("paid_out", F.greatest(F.lit(0), F.max("total").over(so_far)))
    closing = F.col("total") - F.col("paid_out")
    payout = F.col("paid_out") - F.coalesce(F.lag("paid_out").over(so_far), F.lit(0))
    opening = closing + payout - F.col("sales") + F.col("refunds")
    named = {"opening_balance": opening, "sales": F.col("sales"), "refunds": F.col("refunds"), "payout": payout, "closing_balance": closing}
    return rows.select("merchant_id", "close_date", *[cents_to_dollars(c, 28).alias(name) for name, c in named.items()])
