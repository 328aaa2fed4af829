"""Order and order-line facts.

Two meanings of order revenue are built side by side:

* ``order_fact`` counts lines, quantity and revenue on the **first shipment
  only** - the way the warehouse has always written it. It misses later
  parcels and units never shipped.
* ``order_fact_booked`` takes them over **all ordered lines**, as the revenue
  definition says. Use this one for reporting.

Money is summed in integer cents and turned into exact decimals once, so the
results do not depend on partitioning or summation order.

Plan shape. Every input is first reduced to its current rows with a window
partitioned by its key; later joins and aggregations on that key reuse the
partitioning instead of shuffling again. Measures are aggregated per order
*before* being joined to orders, so an order's many shipment rows never meet
a join, and unshipped orders (NULL shipment) never form one hot join key.
The merchant dimension is joined last; Spark broadcasts it only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
sort-merge joins it, with adaptive skew splitting for the hot marketplace
merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.expressions import cents_to_dollars, parse_test_flag, ts_literal
from cartwright.operators.current import latest_rows

FACT_COLUMNS = [
    "order_id",
    "merchant_id",
    "merchant_name",
    "customer_id",
    "customer_type",
    "order_status",
    "is_test",
    "ordered_at",
    "paid_at",
    "shipped_at",
    "shipment_count",
    "line_count",
    "total_quantity",
    "revenue",
    "created_at_dwh",
    "updated_at_dwh",
]

LINE_FACT_COLUMNS = [
    "line_item_id",
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "line_revenue",
    "created_at_dwh",
    "updated_at_dwh",
]


def audit_stamp(df: DataFrame, run_ts: str) -> DataFrame:
    """Add ``created_at_dwh`` and ``updated_at_dwh``, both the run time."""
    stamp = ts_literal(run_ts)
    return df.withColumns({"created_at_dwh": stamp, "updated_at_dwh": stamp})


def priced_shipment_lines(shipment_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Bridge rows that name a current line, with their worth in cents.

    Inner join: a bridge row whose line does not exist is dropped. The worth is
    NULL when the line's price is NULL, and sums skip it.
    """
    bridge = shipment_lines.select("shipment_id", "line_item_id", "quantity_shipped")
    prices = lines.select("line_item_id", "unit_price_in_cents")
    return bridge.join(prices, "line_item_id", "inner").withColumn(
        "worth_cents", F.col("quantity_shipped") * F.col("unit_price_in_cents")
    )


def shipment_measures(priced: DataFrame) -> DataFrame:
    """Per shipment: distinct lines, units and worth (cents) of its priced rows.

    The first aggregation groups by (shipment, line); the join output is
    already hash-partitioned by line, which satisfies that grouping, so only
    the second aggregation shuffles.
    """
    per_line = priced.groupBy("shipment_id", "line_item_id").agg(
        F.sum("quantity_shipped").alias("qty"), F.sum("worth_cents").alias("cents")
    )
    return per_line.groupBy("shipment_id").agg(
        F.count("line_item_id").alias("line_count"),
        F.sum("qty").alias("total_quantity"),
        F.sum("cents").alias("revenue_cents"),
    )


def shipment_totals(
    orders: DataFrame, shipments: DataFrame, shipment_lines: DataFrame, lines: DataFrame
) -> DataFrame:
    """Per shipment of a known order: distinct lines, units and revenue it carried.

    Inputs are current rows. A shipment with no priced rows has 0, NULL, NULL.
    """
    measures = shipment_measures(priced_shipment_lines(shipment_lines, lines))
    known = shipments.join(orders.select("order_id"), "order_id", "left_semi")
    return known.join(measures, "shipment_id", "left").select(
        "shipment_id",
        "order_id",
        "shipped_at",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        cents_to_dollars("revenue_cents", 28).alias("shipment_revenue"),
    )


def _order_columns(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "merchant_id",
        "customer_id",
        "order_status",
        parse_test_flag("is_test").alias("is_test"),
        "ordered_at",
        "paid_at",
    )


def attach_merchant(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Name and type of each row's merchant; ``merchants`` are current rows.

    Grouping by the key tells Catalyst that it is unique, so reports that use
    neither column drop the join and the scan of the merchants.
    """
    dim = merchants.groupBy(F.col("merchant_id").alias("_m_id")).agg(
        F.first("merchant_name").alias("merchant_name"), F.first("customer_type").alias("customer_type")
    )
    return df.join(dim, df.merchant_id == dim._m_id, "left").drop("_m_id")


def first_shipments(shipments: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Per order: its first shipment (earliest ``shipped_at``, NULL last, ties to the
    smaller id), that shipment's measures, and the number of shipments.

    One hash aggregation finds both: the minimum of a struct ordered by
    (missing time, time, id) is the first shipment, so no window sort of all
    shipments is needed and partial aggregation runs before the shuffle.
    """
    ship = shipments.select("shipment_id", "order_id", "shipped_at")
    if measures is not None:
        ship = ship.join(measures, "shipment_id", "left")
    else:
        ship = ship.withColumns(
            {
                "line_count": F.lit(None).cast("bigint"),
                "total_quantity": F.lit(None).cast("bigint"),
                "revenue_cents": F.lit(None).cast("bigint"),
            }
        )
    first = F.min(
        F.struct(
            F.col("shipped_at").isNull().alias("no_time"),
            F.col("shipped_at").alias("shipped_at"),
            F.col("shipment_id").alias("shipment_id"),
            F.col("line_count").alias("line_count"),
            F.col("total_quantity").alias("total_quantity"),
            F.col("revenue_cents").alias("revenue_cents"),
        )
    )
    return ship.groupBy("order_id").agg(
        first.alias("first"), F.count("shipment_id").alias("shipment_count")
    )


def order_fact(
    orders: DataFrame,
    lines: DataFrame,
    shipments: DataFrame,
    shipment_lines: DataFrame,
    merchants: DataFrame,
    run_ts: str,
) -> DataFrame:
    """Order fact as written: measures count the first shipment only.

    All inputs are current rows. ``shipped_at`` is the first shipment's time;
    ``shipment_count`` counts all shipments naming the order. With no priced
    rows in the first shipment the measures are 0, NULL and NULL.
    """
    measures = shipment_measures(priced_shipment_lines(shipment_lines, lines))
    per_order = first_shipments(shipments, measures)
    fact = _order_columns(orders).join(per_order, "order_id", "left").select(
        "order_id",
        "merchant_id",
        "customer_id",
        "order_status",
        "is_test",
        "ordered_at",
        "paid_at",
        F.col("first.shipped_at").alias("shipped_at"),
        F.coalesce("shipment_count", F.lit(0)).cast("bigint").alias("shipment_count"),
        F.coalesce("first.line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.col("first.total_quantity").cast("bigint").alias("total_quantity"),
        cents_to_dollars("first.revenue_cents").alias("revenue"),
    )
    return audit_stamp(attach_merchant(fact, merchants), run_ts).select(FACT_COLUMNS)


def order_line_measures(lines: DataFrame) -> DataFrame:
    """Per order: number of current lines, units, and revenue in cents."""
    return lines.groupBy("order_id").agg(
        F.count("line_item_id").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("unit_price_in_cents")).alias("revenue_cents"),
    )


def order_shipment_summary(shipments: DataFrame) -> DataFrame:
    """Per order: earliest non-NULL ship time and number of shipments."""
    return shipments.groupBy("order_id").agg(
        F.min("shipped_at").alias("shipped_at"), F.count("shipment_id").alias("shipment_count")
    )


def order_fact_booked(
    orders: DataFrame,
    lines: DataFrame,
    shipments: DataFrame,
    merchants: DataFrame,
    run_ts: str,
) -> DataFrame:
    """Order fact as documented: measures over all ordered lines, gross of refunds.

    All inputs are current rows. Lines and shipments are aggregated per order
    first (map-side partial aggregation), then joined to orders on the order
    key, so the join sees one row per order from each side.
    """
    fact = (
        _order_columns(orders)
        .join(order_line_measures(lines), "order_id", "left")
        .join(order_shipment_summary(shipments), "order_id", "left")
        .select(
            "order_id",
            "merchant_id",
            "customer_id",
            "order_status",
            "is_test",
            "ordered_at",
            "paid_at",
            "shipped_at",
            F.coalesce("shipment_count", F.lit(0)).cast("bigint").alias("shipment_count"),
            F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
            F.col("total_quantity").cast("bigint").alias("total_quantity"),
            cents_to_dollars("revenue_cents").alias("revenue"),
        )
    )
    return audit_stamp(attach_merchant(fact, merchants), run_ts).select(FACT_COLUMNS)


def with_new_merchants(fact: DataFrame, merchants: DataFrame, run_ts: str) -> DataFrame:
    """Fact rows with the latest name and type of their merchant; all other measures stay."""
    orders = fact.drop("merchant_name", "customer_type")
    return audit_stamp(attach_merchant(orders, latest_rows(merchants, "merchant_id")), run_ts).select(FACT_COLUMNS)


def order_line_fact(lines: DataFrame, run_ts: str) -> DataFrame:
    """One row per current line with its revenue; nothing is filtered out."""
    priced = lines.select(
        "line_item_id",
        "order_id",
        "product_id",
        "quantity",
        cents_to_dollars("unit_price_in_cents").alias("unit_price"),
        cents_to_dollars(F.col("quantity") * F.col("unit_price_in_cents")).alias("line_revenue"),
    )
    return audit_stamp(priced, run_ts).select(LINE_FACT_COLUMNS)


def current_inputs(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Current rows of the five feeds the order facts read."""
    return {
        "orders": latest_rows(feeds["shop_orders"], "order_id"),
        "lines": latest_rows(feeds["order_lines"], "line_item_id"),
        "shipments": latest_rows(feeds["shipments"], "shipment_id"),
        "shipment_lines": latest_rows(feeds["shipment_lines"], "shipment_line_item_id"),
        "merchants": latest_rows(feeds["merchants"], "merchant_id"),
    }


def build_order_fact(feeds: dict[str, DataFrame], run_ts: str) -> DataFrame:
    c = current_inputs(feeds)
    return order_fact(
        c["orders"], c["lines"], c["shipments"], c["shipment_lines"], c["merchants"], run_ts
    )


def build_order_fact_booked(feeds: dict[str, DataFrame], run_ts: str) -> DataFrame:
    c = current_inputs(feeds)
    return order_fact_booked(c["orders"], c["lines"], c["shipments"], c["merchants"], run_ts)


def build_order_line_fact(feeds: dict[str, DataFrame], run_ts: str) -> DataFrame:
    return order_line_fact(latest_rows(feeds["order_lines"], "line_item_id"), run_ts)
