"""Data-quality checks and reconciliations.

A check returns the offending rows, so an empty result means it passed.
Reports built from many checks combine one-row aggregates with
``unionByName``; Spark runs their scans in one job.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.expressions import (
    cents_to_dollars,
    hours_between,
    is_real_order,
    ts_literal,
)
from cartwright.operators.facts import first_shipments, priced_shipment_lines, shipment_measures
from cartwright.sources.schemas import FEED_KEYS


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose column is NULL."""
    return df.where(F.col(column).isNull())


def revenue_totals(fact: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: fact revenue of real orders and expected revenue of their lines.

    ``lines`` and ``orders`` are current rows; orphan lines do not count. Both
    totals come from a single aggregation over a union of the two inputs, so
    no join of one-row results is needed.
    """
    fact_part = fact.where(is_real_order("is_test")).select(
        F.col("revenue").cast("decimal(18,2)").alias("fact_revenue"),
        F.lit(None).cast("bigint").alias("line_cents"),
    )
    real = orders.where(is_real_order("is_test")).select("order_id")
    line_part = lines.join(real, "order_id", "left_semi").select(
        F.lit(None).cast("decimal(18,2)").alias("fact_revenue"),
        (F.col("quantity") * F.col("unit_price_in_cents")).alias("line_cents"),
    )
    return (
        fact_part.unionByName(line_part)
        .agg(F.sum("fact_revenue").alias("fr"), F.sum("line_cents").alias("lc"))
        .select(
            F.col("fr").cast("decimal(28,2)").alias("total_revenue"),
            cents_to_dollars("lc", 28).alias("expected_revenue"),
        )
    )


def revenue_reconciliation(
    fact: DataFrame, lines: DataFrame, orders: DataFrame, tolerance: str = "1.00"
) -> DataFrame:
    """One row when expected minus fact revenue exceeds the tolerance either way.

    Passes silently when either total is NULL.
    """
    totals = revenue_totals(fact, lines, orders)
    disc = (F.col("expected_revenue") - F.col("total_revenue")).cast("decimal(28,2)")
    return totals.select("total_revenue", "expected_revenue", disc.alias("discrepancy")).where(
        F.abs(F.col("discrepancy")) > F.lit(tolerance).cast("decimal(28,2)")
    )


def order_reconciliation(
    fact: DataFrame,
    fact_booked: DataFrame,
    shipments: DataFrame,
    shipment_lines: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Per real order whose two revenues differ: the gap split by cause.

    ``later_shipments`` is what priced rows of shipments other than the first
    were worth; ``never_shipped`` is the rest of the gap (negative when lines
    are over-shipped). Inputs are current rows and the two facts built from
    them; every join is on the order key.
    """
    measures = shipment_measures(priced_shipment_lines(shipment_lines, lines))
    per_order = first_shipments(shipments, measures).select(
        "order_id", F.col("first.shipment_id").alias("first_shipment_id")
    )
    later = (
        shipments.select("shipment_id", "order_id")
        .join(measures.select("shipment_id", "revenue_cents"), "shipment_id", "inner")
        .join(per_order, "order_id", "inner")
        .where(F.col("shipment_id") != F.col("first_shipment_id"))
        .groupBy("order_id")
        .agg(F.sum("revenue_cents").alias("later_cents"))
    )
    f = fact.where(is_real_order("is_test")).select(
        "order_id", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("fact_revenue")
    )
    b = fact_booked.select(
        "order_id", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("booked_revenue")
    )
    gap = (F.col("booked_revenue") - F.col("fact_revenue")).cast("decimal(28,2)")
    later_amount = F.coalesce(cents_to_dollars("later_cents", 28), F.lit(0)).cast("decimal(28,2)")
    return (
        f.join(b, "order_id", "inner")
        .where(F.col("fact_revenue") != F.col("booked_revenue"))
        .join(later, "order_id", "left")
        .select(
            "order_id",
            "fact_revenue",
            "booked_revenue",
            gap.alias("gap"),
            later_amount.alias("later_shipments"),
            (gap - later_amount).cast("decimal(28,2)").alias("never_shipped"),
        )
    )


def line_fulfilment(lines: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Shipped against ordered quantity per current line: none, partial, full or over."""
    shipped = shipment_lines.groupBy("line_item_id").agg(
        F.sum("quantity_shipped").alias("shipped")
    )
    joined = lines.select("line_item_id", "quantity").join(shipped, "line_item_id", "left")
    qty = F.coalesce(F.col("shipped"), F.lit(0)).cast("bigint")
    state = (
        F.when(qty == 0, "none")
        .when(qty < F.col("quantity"), "partial")
        .when(qty == F.col("quantity"), "full")
        .otherwise("over")
    )
    return joined.select("line_item_id", "quantity", qty.alias("shipped"), state.alias("state"))


def status_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose status contradicts their lines (current rows, test orders too)."""
    cancelled = lines.groupBy("order_id").agg(
        F.max((F.col("line_status") == "cancelled").cast("int")).alias("has_cancelled")
    )
    has = F.coalesce(F.col("has_cancelled"), F.lit(0)) == 1
    kind = F.when(
        (F.col("order_status") == "shipped") & has, F.lit("shipped_with_cancelled_line")
    ).when(
        (F.col("order_status") == "partially_cancelled") & ~has,
        F.lit("partially_cancelled_without_cancelled_line"),
    )
    return (
        orders.select("order_id", "order_status")
        .join(cancelled, "order_id", "left")
        .select("order_id", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


# Child -> parent references between the raw feeds.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("shop_orders", "merchant_id", "merchants", "merchant_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("shipment_lines", "shipment_id", "shipments", "shipment_id"),
    ("shipment_lines", "line_item_id", "order_lines", "line_item_id"),
    ("refunds_storefront", "order_id", "shop_orders", "order_id"),
    ("refunds_storefront", "line_item_id", "order_lines", "line_item_id"),
    ("refunds_payments", "order_id", "shop_orders", "order_id"),
    ("refunds_pos", "order_id", "shop_orders", "order_id"),
]


def foreign_key_check(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per relation, child values that name no parent row of any version.

    All references to one parent meet its keys in a single aggregation. Rows
    are counted per value before the shuffle, and each value then takes one
    entry, whatever the number of relations, so no keys are sorted or joined.
    """
    frames = []
    for parent, key in dict.fromkeys((parent, key) for _, _, parent, key in FOREIGN_KEYS):
        children = [(child, column) for child, column, *named in FOREIGN_KEYS if named == [parent, key]]
        named = [feeds[parent].select(F.col(key).alias("value"), F.lit(-1).alias("child"))]
        named += [feeds[child].select(F.col(column).alias("value"), F.lit(i).alias("child")) for i, (child, column) in enumerate(children)]
        counts = [F.count_if(F.col("child") == i).alias(f"n_{i}") for i in range(len(children))]
        per_value = _union_all(named).where(F.col("value").isNotNull()).groupBy("value").agg(F.max(F.col("child") == -1).alias("known"), *counts)
        relations = [
            F.struct(F.lit(f"{child}.{column}->{parent}.{key}").alias("relation"), "value", F.col(f"n_{i}").alias("n_rows"))
            for i, (child, column) in enumerate(children)
        ]
        missing = per_value.where(~F.col("known")).select(F.explode(F.array(*relations)).alias("missing"))
        frames.append(missing.select("missing.*").where(F.col("n_rows") > 0))
    return _union_all(frames)


# Accepted values of the enumerated columns; matching is exact.
ACCEPTED_VALUES: list[tuple[str, str, list[str]]] = [
    ("shop_orders", "order_status", ["cancelled", "pending", "partially_shipped", "shipped", "partially_cancelled"]),
    ("order_lines", "line_status", ["pending", "fulfilled", "cancelled", "refunded"]),
    ("merchants", "customer_type", ["B2B", "B2C", "MKT"]),
    ("merchants", "tier", ["STD", "ENT", "PLT"]),
    ("refunds_payments", "tender_type", ["card", "store_credit"]),
]


def accepted_values_check(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per enumerated column, values outside the accepted set and their row counts."""
    frames = []
    for feed, column, accepted in ACCEPTED_VALUES:
        frames.append(
            feeds[feed]
            .where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(f"{feed}.{column}").alias("column_name"), "value", "n_rows")
        )
    return _union_all(frames)


def source_freshness(
    feeds: dict[str, DataFrame], run_ts: str, warn_hours: float = 24, error_hours: float = 48
) -> DataFrame:
    """Per feed: latest landing time, its age at ``run_ts`` and a pass/warn/error grade."""
    frames = [
        df.agg(F.max("loaded_at").alias("latest_loaded_at")).select(
            F.lit(name).alias("feed"), "latest_loaded_at"
        )
        for name, df in feeds.items()
    ]
    age = hours_between(ts_literal(run_ts), F.col("latest_loaded_at"))
    return _union_all(frames).select(
        "feed",
        "latest_loaded_at",
        age.alias("age_hours"),
        F.when(age <= warn_hours, "pass")
        .when(age <= error_hours, "warn")
        .otherwise("error")
        .alias("status"),
    )


def repetition_profile(df: DataFrame, key: str, feed: str) -> DataFrame:
    """One feed's repetition: rows, NULL keys, keys, repeated and conflicting keys,
    and exact repeat rows.

    Distinct rows are counted first, grouped by every column (NULLs equal),
    which spreads even the rows of one key - all NULL keys, say - over many
    tasks; the per-key counts then aggregate those distinct rows with partial
    aggregation before their shuffle, so no task receives a hot key's rows.
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return per_key.agg(
        F.sum("_rows").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"),
        F.count(key).alias("keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_rows") >= 2), True)).alias(
            "repeated_keys"
        ),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_versions") >= 2), True)).alias(
            "conflicting_keys"
        ),
        F.sum("_versions").alias("_distinct_rows"),
    ).select(
        F.lit(feed).alias("feed"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("null_keys").cast("bigint").alias("null_keys"),
        F.col("keys").cast("bigint").alias("keys"),
        F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
        F.col("conflicting_keys").cast("bigint").alias("conflicting_keys"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("_distinct_rows", F.lit(0)))
        .cast("bigint")
        .alias("exact_repeat_rows"),
    )


def repeated_row_report(feeds: dict[str, DataFrame]) -> DataFrame:
    return _union_all(repetition_profile(df, FEED_KEYS[name], name) for name, df in feeds.items())


def key_tests(model: str, df: DataFrame, key: str, *not_null: str) -> DataFrame:
    """Failures of the unique and not-null tests of a key, and of not-null tests of other columns.

    One row per test, all from a single pass: rows are counted per key before
    the shuffle, and both tests of the key read those counts.
    """
    nulls = {c: F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null}
    counted = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"), *nulls.values())
    known = F.col("_key").isNotNull()
    results = {f"unique_{model}_{key}": F.count_if(known & (F.col("_n") > 1)), f"not_null_{model}_{key}": F.sum(F.when(~known, F.col("_n")))}
    results |= {f"not_null_{model}_{c}": F.sum(f"_null_{c}") for c in not_null}
    rows = [F.struct(F.lit(name).alias("check_name"), F.lit("error").alias("severity"), F.coalesce(n, F.lit(0)).alias("failures")) for name, n in results.items()]
    return counted.agg(F.array(*rows).alias("tests")).select(F.explode("tests").alias("test")).select("test.*")


def data_tests(
    stg_orders: DataFrame,
    stg_order_lines: DataFrame,
    stg_merchants: DataFrame,
    fact: DataFrame,
    line_fact: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """The twelve data tests, each graded pass, warn or error.

    ``lines`` and ``orders`` are current rows, used by the reconciliation. The
    fact is read twice, so pass a stored one.
    """
    gap = revenue_reconciliation(fact, lines, orders).agg(
        F.lit("revenue_reconciliation").alias("check_name"), F.lit("warn").alias("severity"), F.count(F.lit(1)).alias("failures")
    )
    return _union_all([
        key_tests("stg_orders", stg_orders, "order_id"),
        key_tests("stg_order_lines", stg_order_lines, "line_item_id", "order_id"),
        key_tests("stg_merchants", stg_merchants, "merchant_id"),
        key_tests("order_fact", fact, "order_id"),
        key_tests("order_line_fact", line_fact, "line_item_id"),
        gap,
    ]).select(
        "check_name",
        "severity",
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")).alias("status"),
    )


def over_refunded_orders(refundable: DataFrame, events: DataFrame) -> DataFrame:
    """Orders refunded for more than they could be refunded.

    ``refundable`` is one row per eligible order with its refundable cents;
    ``events`` are refund events. Refunds are summed per order first, then
    joined on the order key; refunds of orders that were never refundable
    count against a refundable total of 0.
    """
    refunded = events.groupBy("order_id").agg(F.sum("amount_cents").alias("refunded_cents"))
    joined = refunded.join(refundable, "order_id", "left")
    total = F.coalesce(F.col("total_cents"), F.lit(0)).cast("bigint")
    return joined.where(F.col("refunded_cents") > total).select(
        "order_id",
        F.col("refunded_cents").cast("bigint").alias("refunded_cents"),
        total.alias("refundable_cents"),
        (F.col("refunded_cents") - total).cast("bigint").alias("excess_cents"),
    )


class FailedChecksError(AssertionError):
    """Raised when data tests end in errors; names each with its number of failures."""

    def __init__(self, failed: dict[str, int]):
        super().__init__("failed data tests: " + ", ".join(f"{name} ({n})" for name, n in failed.items()))
        self.failed = failed


def require_passing(results: DataFrame) -> None:
    """Stop the run if any row of ``data_tests`` has the status error; warnings pass.

    Only the failed checks reach the Spark driver, one small row each.
    """
    failed = results.where(F.col("status") == "error").orderBy("check_name").collect()
    if failed:
        raise FailedChecksError({r["check_name"]: r["failures"] for r in failed})


def stored_table_audit(name: str, key: str, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Rows in which a stored table differs from a fresh build, and in which columns.

    Both sides are joined once on the key. Audit stamps don't count as
    differences, and NULL equals NULL.
    """
    columns = [c for c in rebuilt.columns if not c.endswith("_dwh")]
    sides = [df.select(F.col(key).alias("row_key"), F.struct(*columns).alias(side)) for df, side in ((stored, "stored"), (rebuilt, "rebuilt"))]
    changed = F.concat_ws(",", *[F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"rebuilt.{c}")), c) for c in columns])
    difference = F.when(F.col("stored").isNull(), "missing").when(F.col("rebuilt").isNull(), "extra").when(changed != "", "changed")
    compared = sides[0].join(sides[1], "row_key", "full").select(
        F.lit(name).alias("table_name"), "row_key", difference.alias("difference"), F.when(difference == "changed", changed).alias("changed_columns")
    )
    return compared.where(F.col("difference").isNotNull())
