"""The everyday run over all stored tables, published together or not at all.

Seven tables are kept in a warehouse: the two lookups, both order facts, the
line fact and the daily report of each order fact. A run first writes what
changes to new folders, then tests the keys of every fact, and only then makes
everything current with one entry in the warehouse's log. A failed test or a
stop before that entry leaves all seven tables as they were.

Facts are dealt into parts by a hash of their key, and a run reads and writes
only the parts that hold changed keys. Reports follow from the difference: what
the old parts had is subtracted from each day, what the new ones have is added.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.current import latest_rows
from cartwright.operators.facts import build_order_fact, build_order_fact_booked, build_order_line_fact, order_line_fact
from cartwright.operators.lookups import lkp_merchants, lkp_products
from cartwright.operators.quality import key_tests, require_passing, revenue_reconciliation
from cartwright.operators.reporting import shifted_totals
from cartwright.plans.incremental import (
    LANDING_FEEDS,
    PARTS,
    latest_loaded_at,
    merge_changed_orders,
    placed_since_load,
    unseen_keys,
)
from cartwright.sources.feeds import landed
from cartwright.sources.warehouse import Parts, Warehouse

#: Stored tables and their keys.
KEYS = {
    "lkp_merchants": "merchant_id",
    "lkp_products": "product_id",
    "order_fact": "order_id",
    "order_fact_booked": "order_id",
    "order_line_fact": "line_item_id",
    "daily_revenue": "order_date",
    "daily_revenue_booked": "order_date",
}
FACTS = ("order_fact", "order_fact_booked", "order_line_fact")
REPORTS = {"daily_revenue": "order_fact", "daily_revenue_booked": "order_fact_booked"}


class RevenueGapWarning(UserWarning):
    """Fact revenue and line revenue differ by more than the reconciliation allows."""


def check_keys(facts: dict[str, DataFrame]) -> None:
    """Stop the run if a fact has a NULL or repeated key; the error names each failed test."""
    tests = reduce(DataFrame.unionByName, [key_tests(name, fact, KEYS[name]) for name, fact in facts.items()])
    require_passing(tests.withColumn("status", F.when(F.col("failures") > 0, F.col("severity")).otherwise("pass")))


def compare_tables(name: str, old: DataFrame | None, new: DataFrame | None, table: DataFrame) -> DataFrame:
    """One row: the rows of ``table``, and how many rows of ``new`` have a key that ``old`` lacks or other values.

    ``old`` and ``new`` need to hold only what was replaced. NULL equals NULL.
    """
    counted = table.select(F.lit(False).alias("added"), F.lit(False).alias("changed"), F.lit(1).alias("counted"))
    if new is not None:
        key, values = F.col(KEYS[name]), F.struct(*[c for c in new.columns if c != "priced_orders"])
        after = new.select(key.alias("after_key"), values.alias("after"))
        before = (new.limit(0) if old is None else old).select(key.alias("before_key"), values.alias("before"))
        both = after.join(before, F.col("after_key").eqNullSafe(F.col("before_key")), "left")
        added = F.col("before").isNull()
        changed = ~added & ~F.col("after").eqNullSafe(F.col("before"))
        counted = counted.union(both.select(added, changed, F.lit(0)))
    return counted.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("counted"), F.lit(0)).alias("row_count"),
        F.count_if("added").alias("rows_added"),
        F.count_if("changed").alias("rows_changed"),
    )


def _recent_orders(warehouse: Warehouse, feeds: dict[str, DataFrame], run_ts: str) -> Parts:
    """Rebuild the orders placed since the latest load stamp; earlier ones stay as they were written."""
    return warehouse.merge("order_fact", placed_since_load(warehouse.read("order_fact"), feeds, run_ts), "order_id")


def _new_lines(warehouse: Warehouse, order_lines: DataFrame, run_ts: str) -> Parts:
    """Append lines whose key isn't stored; only lines with a row landed since the last run can be such."""
    name = "order_line_fact"
    sent = landed(order_lines, since=warehouse.state(name)["last_seen"]).select("line_item_id")
    current = latest_rows(order_lines.join(sent, "line_item_id", "left_semi"), "line_item_id")
    stored = warehouse.read(name, warehouse.parts_with(name, sent, "line_item_id"))
    return warehouse.append(name, order_line_fact(unseen_keys(current, stored, "line_item_id"), run_ts), "line_item_id")


def update_tables(warehouse: Warehouse, feeds: dict[str, DataFrame], run_ts: str, parts: int = PARTS, rebuild: bool = False) -> None:
    """Bring all seven tables up to date and publish them together.

    The lookups are replaced. ``order_fact`` takes orders placed since its
    latest load stamp, ``order_fact_booked`` all orders that landed rows can
    change, and ``order_line_fact`` unseen lines. With ``rebuild``, or in a
    warehouse without these tables, everything is built from the feeds. A NULL
    or repeated key in a fact raises ``FailedChecksError`` and changes no
    table; a revenue gap only warns.
    """
    held = {name: warehouse.parts(name) for name in KEYS}
    if rebuild := rebuild or not all(held.values()):
        held = {name: {} for name in KEYS}
    seen = latest_loaded_at(feeds, LANDING_FEEDS)
    if rebuild:
        built = {
            "order_fact": build_order_fact(feeds, run_ts),
            "order_fact_booked": build_order_fact_booked(feeds, run_ts),
            "order_line_fact": build_order_line_fact(feeds, run_ts),
        }
        written = {name: warehouse.write(name, fact, KEYS[name], parts) for name, fact in built.items()}
    else:
        written = {
            "order_fact": _recent_orders(warehouse, feeds, run_ts),
            "order_fact_booked": merge_changed_orders(warehouse, feeds, run_ts),
            "order_line_fact": _new_lines(warehouse, feeds["order_lines"], run_ts),
        }

    folders = lambda parts: {f for part in parts.values() for f in part}
    after = {name: held[name] | written[name] for name in FACTS}
    facts = {name: warehouse.read_folders(folders(after[name])) for name in FACTS}
    check_keys(facts)
    lines, orders = latest_rows(feeds["order_lines"], "line_item_id"), latest_rows(feeds["shop_orders"], "order_id")
    gap = revenue_reconciliation(facts["order_fact"], lines, orders).first()
    if gap:
        warnings.warn(f"order_fact has {gap.discrepancy} less revenue than its lines", RevenueGapWarning, stacklevel=3)

    for name, lookup in (("lkp_merchants", lkp_merchants(feeds["merchants"])), ("lkp_products", lkp_products(feeds["products"]))):
        written[name] = warehouse.write(name, lookup)
    for name, fact in REPORTS.items():
        old, new = (warehouse.read_folders(folders(a[fact]) - folders(b[fact])) for a, b in ((held, after), (after, held)))
        report = warehouse.read_folders(folders(held[name]))
        if new is not None:
            written[name] = warehouse.write(name, shifted_totals(report, old, new).coalesce(1))
    whole = {name: 1 for name in written if name not in FACTS} | ({name: parts for name in FACTS} if rebuild else {})
    warehouse.commit(written, of=whole, state={"last_seen": seen, "run_ts": run_ts})
    warehouse.publish(names=KEYS)


def incremental_run(warehouse: Warehouse, feeds: dict[str, DataFrame], run_ts: str, parts: int = PARTS) -> DataFrame:
    """Update all tables and report one row for each: its rows, and how many keys were added or changed.

    Only folders that the run replaced are compared. They never change, so the
    report can be read later too.
    """
    folders = lambda name: {f for part in warehouse.parts(name).values() for f in part}
    before = {name: folders(name) for name in KEYS}
    update_tables(warehouse, feeds, run_ts, parts)
    compared = []
    for name in KEYS:
        now = folders(name)
        old, new = warehouse.read_folders(before[name] - now), warehouse.read_folders(now - before[name])
        compared.append(compare_tables(name, old, new, warehouse.read_folders(now)))
    return reduce(DataFrame.unionByName, compared)
