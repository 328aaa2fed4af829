"""Incremental refresh of the stored facts.

Plain Parquet has no MERGE, and overwriting a path that the same job reads
destroys it, so a refresh writes the changed part of a table to **new folders**
and then records those in the table's log; readers follow the log. A run
that stops before its commit leaves the previous state current, and a
rerun computes the same merge again, so no key is lost or doubled. Facts are
stored in parts by a hash of their key (``Warehouse``) or by order month
(``plans.pipeline.upsert_months``), and only parts with changed orders are rewritten.

Three refresh rules are offered:

* ``refresh_by_load_time`` - as the warehouse has always done it: rebuild
  orders placed at or after the target's latest load stamp. Orders placed
  before the last run never change again, so late rows are lost.
* ``refresh_by_order_time`` - as documented: the watermark is the target's
  latest order time. Late rows for older orders are still missed.
* ``refresh_changed_orders`` - rebuild every order whose own row, lines,
  shipments, shipment lines or merchant landed since the last run, and every
  order that a re-sent line has left. This closes the gap: the result equals
  a full rebuild apart from the audit stamps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.expressions import WATERMARK_FLOOR, ts_literal
from cartwright.operators.current import latest_rows
from cartwright.operators.facts import (
    FACT_COLUMNS,
    build_order_fact,
    build_order_fact_booked,
    order_line_fact,
)
from cartwright.sources.feeds import landed
from cartwright.sources.warehouse import Parts, Warehouse

#: Feeds whose rows can change the order facts.
LANDING_FEEDS = ["shop_orders", "order_lines", "shipments", "shipment_lines", "merchants"]


def watermarks(target: DataFrame | None, columns: list[str], spark: SparkSession) -> DataFrame:
    """One row: the maximum of each column in the target, floored at 1900-01-01.

    A missing, empty or all-NULL target gives the floor. Values are zone-free
    timestamps, so they do not shift with the session time zone.
    """
    floor = ts_literal(WATERMARK_FLOOR)
    if target is None:
        return spark.range(1).select(*[floor.alias(f"max_{c}") for c in columns])
    return target.agg(
        *[F.coalesce(F.max(F.col(c).cast("timestamp_ntz")), floor).alias(f"max_{c}") for c in columns]
    )


def watermark_value(target: DataFrame | None, column: str, spark: SparkSession) -> str:
    """The watermark as ISO text, ready to use as a literal filter.

    Only the single aggregated value travels to the Spark driver.
    """
    value = watermarks(target, [column], spark).first()[0]
    return value.isoformat(sep=" ")


def upsert_by_key(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows replace target rows with the same key; all other target rows stay.

    An anti-join keeps the untouched target rows; both sides shuffle by key
    (or the batch is broadcast when Spark measures it as small). Target rows
    missing from the batch are never deleted.
    """
    if target is None:
        return batch
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def unseen_keys(source: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Source rows whose non-NULL key is not in the target.

    A NULL key in the target excludes nothing; an empty or missing target
    returns every source row with a key. Unlike ``NOT IN``, the anti-join is
    not null-aware, so Spark can sort-merge it instead of broadcasting the
    whole target.
    """
    rows = source.where(F.col(key).isNotNull())
    if target is None:
        return rows
    keys = target.select(key).where(F.col(key).isNotNull())
    return rows.join(keys, key, "left_anti")


def landed_since(feeds: dict[str, DataFrame], since: str, include_since: bool = True) -> dict[str, DataFrame]:
    """Rows of the order feeds landed at or after ``since``, with a flag ``restamp``.

    The start time itself is always read again, since a row may land with the
    same time after the run that recorded it. Unless ``include_since`` is set,
    rows of exactly that time refresh their orders without restamping them.
    """
    lo = ts_literal(since)
    new = F.lit(True) if include_since else F.col("loaded_at") > lo
    return {f: landed(feeds[f], since=since).withColumn("restamp", new) for f in LANDING_FEEDS}


def touched_orders(new_rows: dict[str, DataFrame], feeds: dict[str, DataFrame]) -> DataFrame:
    """Orders whose fact rows the landed ``new_rows`` can change: ``order_id`` and ``restamp``.

    A landed row names an order if it is the order's own row, a line or a
    shipment with its id, or a shipment line of one of its shipments; such an
    order is restamped when the row's flag says so. Orders that an earlier
    version of a landed line named, and orders of landed merchants, take new
    values but keep their stamps. ``feeds`` hold all rows, the landed ones too.
    Every lookup starts from the landed keys, so the history is filtered
    before it is shuffled any further.
    """
    parcels = new_rows["shipment_lines"].groupBy("shipment_id").agg(F.max("restamp").alias("restamp"))
    named = [new_rows[f].select("order_id", "restamp") for f in ("shop_orders", "order_lines", "shipments")]
    named.append(feeds["shipments"].join(parcels, "shipment_id").select("order_id", "restamp"))
    left = feeds["order_lines"].join(new_rows["order_lines"].select("line_item_id"), "line_item_id", "left_semi")
    sold = feeds["shop_orders"].join(new_rows["merchants"].select("merchant_id"), "merchant_id", "left_semi")
    kept = [df.select("order_id", F.lit(False).alias("restamp")) for df in (left, sold)]
    return (
        reduce(DataFrame.unionByName, named + kept)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max("restamp").alias("restamp"))
    )


def rebuild_orders(
    target: DataFrame | None, feeds: dict[str, DataFrame], touched: DataFrame, run_ts: str
) -> DataFrame:
    """Booked fact rows of the touched orders, over all rows of ``feeds``.

    Orders that are not to be restamped keep the stamps they have in ``target``.
    """
    rebuilt = build_order_fact_booked(restrict_to_orders(feeds, touched), run_ts)
    if target is None:
        return rebuilt
    stamps = [c for c in FACT_COLUMNS if c.endswith("_dwh")]
    stored = target.join(touched.where(~F.col("restamp")), "order_id", "left_semi").select(
        "order_id", *[F.col(c).alias(f"_{c}") for c in stamps]
    )
    kept = {c: F.coalesce(f"_{c}", c) for c in stamps}
    return rebuilt.join(stored, "order_id", "left").withColumns(kept).select(FACT_COLUMNS)


def restrict_to_orders(feeds: dict[str, DataFrame], order_ids: DataFrame) -> dict[str, DataFrame]:
    """The five order feeds cut down to the rows of the given orders.

    Orders and shipments are semi-joined on the order key, shipment lines
    follow their shipments, and lines are kept by id. Merchants are kept whole: they are a
    dimension, joined by key.
    """
    ids = order_ids.select("order_id")
    ships = feeds["shipments"].join(ids, "order_id", "left_semi")
    bridge = feeds["shipment_lines"].join(
        ships.select("shipment_id").distinct(), "shipment_id", "left_semi"
    )
    # A line's versions can name different orders (a re-sent row may lose its
    # order id), and a parcel can carry a line whose current row names another
    # order. So every version of a line that ever named a chosen order, or that
    # a chosen shipment carries, is kept; the current version then decides
    # where the line counts.
    line_ids = (
        feeds["order_lines"]
        .join(ids, "order_id", "left_semi")
        .select("line_item_id")
        .union(bridge.select("line_item_id"))
        .distinct()
    )
    return {
        "shop_orders": feeds["shop_orders"].join(ids, "order_id", "left_semi"),
        "order_lines": feeds["order_lines"].join(line_ids, "line_item_id", "left_semi"),
        "shipments": ships,
        "shipment_lines": bridge,
        "merchants": feeds["merchants"],
    }


def latest_loaded_at(feeds: dict[str, DataFrame], names: list[str]) -> str:
    """Largest ``loaded_at`` over the named feeds, as ISO text (one value)."""
    parts = [feeds[n].select(F.max("loaded_at").alias("t")) for n in names]
    value = reduce(DataFrame.unionByName, parts).agg(F.max("t")).first()[0]
    return WATERMARK_FLOOR if value is None else value.isoformat(sep=" ")


def orders_placed_since(feeds: dict[str, DataFrame], watermark: str) -> DataFrame:
    """Ids of current orders placed at or after the watermark.

    The batch is cut at the orders first and lines and shipments follow by
    semi-join, instead of building every order and filtering at the end.
    """
    current = latest_rows(feeds["shop_orders"], "order_id")
    return current.where(F.col("ordered_at") >= ts_literal(watermark)).select("order_id")


def placed_since_load(target: DataFrame | None, feeds: dict[str, DataFrame], run_ts: str) -> DataFrame:
    """First-shipment fact rows of orders placed at or after the target's latest ``updated_at_dwh``."""
    spark = next(iter(feeds.values())).sparkSession
    w = watermark_value(target, "updated_at_dwh", spark)
    return build_order_fact(restrict_to_orders(feeds, orders_placed_since(feeds, w)), run_ts)


def placed_since_latest(target: DataFrame | None, feeds: dict[str, DataFrame], run_ts: str) -> DataFrame:
    """Booked fact rows of orders placed at or after the target's latest ``ordered_at``."""
    spark = next(iter(feeds.values())).sparkSession
    w = watermark_value(target, "ordered_at", spark)
    return build_order_fact_booked(restrict_to_orders(feeds, orders_placed_since(feeds, w)), run_ts)


def refresh_by_load_time(target: DataFrame | None, feeds: dict[str, DataFrame], run_ts: str) -> DataFrame:
    """First-shipment fact refresh as written: orders placed at or after the
    target's latest ``updated_at_dwh`` are rebuilt and upserted."""
    return upsert_by_key(target, placed_since_load(target, feeds, run_ts), "order_id")


def refresh_by_order_time(target: DataFrame | None, feeds: dict[str, DataFrame], run_ts: str) -> DataFrame:
    """Booked fact refresh as documented: orders placed at or after the target's
    latest ``ordered_at`` are rebuilt and upserted (the boundary order too)."""
    return upsert_by_key(target, placed_since_latest(target, feeds, run_ts), "order_id")


def refresh_changed_orders(
    target: DataFrame | None,
    feeds: dict[str, DataFrame],
    since: str,
    run_ts: str,
    include_since: bool = True,
) -> DataFrame:
    """Booked fact with every order changed since ``since`` rebuilt over all rows.

    The rebuild reads only the changed orders' rows (semi-joins on the order
    key), so its cost follows the changes, not the history; the merge then
    rewrites the target once.
    """
    if target is None:
        return build_order_fact_booked(feeds, run_ts)
    touched = touched_orders(landed_since(feeds, since, include_since), feeds)
    return upsert_by_key(target, rebuild_orders(target, feeds, touched, run_ts), "order_id")


def append_new_lines(target: DataFrame | None, order_lines: DataFrame, run_ts: str) -> DataFrame:
    """Line-fact rows for current lines whose key the target does not hold yet."""
    current = latest_rows(order_lines, "line_item_id")
    return order_line_fact(unseen_keys(current, target, "line_item_id"), run_ts)


#: Parts of a stored fact. Each is written by one task, so choose more for tables of more than some 10 GB.
PARTS = 16
BOOKED = "order_fact_booked"


def merge_changed_orders(warehouse: Warehouse, feeds: dict[str, DataFrame], run_ts: str) -> Parts:
    """New parts of the stored booked fact, with the orders rebuilt that rows landed since its last run can change.

    Only the parts that hold such orders are read and written. They are
    current once the caller commits them.
    """
    since = warehouse.state(BOOKED)["last_seen"]
    found = touched_orders(landed_since(feeds, since, include_since=False), feeds)
    touched = warehouse.read_folders(warehouse.write(f"{BOOKED}/touched", found)[0])
    stored = warehouse.read(BOOKED, warehouse.parts_with(BOOKED, touched, "order_id"))
    return warehouse.merge(BOOKED, rebuild_orders(stored, feeds, touched, run_ts), "order_id")


def changed_order_refresh(
    spark: SparkSession, table_folder: str, feeds: dict[str, DataFrame], run_ts: str, parts: int = PARTS
) -> DataFrame:
    """One change-driven refresh of a booked fact that is stored in parts under ``table_folder``.

    The run rebuilds orders touched by rows landed from the ``last_seen`` time
    on that its previous run recorded (everything, for a new table), and
    records the largest ``loaded_at`` it saw as the next run's start. Rerunning
    after a stop repeats the same merge, because the previous parts and start
    stay current until the commit.
    """
    warehouse, seen = Warehouse(spark, table_folder), latest_loaded_at(feeds, LANDING_FEEDS)
    if warehouse.parts(BOOKED):
        changes, whole = merge_changed_orders(warehouse, feeds, run_ts), {}
    else:
        changes, whole = warehouse.write(BOOKED, build_order_fact_booked(feeds, run_ts), "order_id", parts), {BOOKED: parts}
    warehouse.commit({BOOKED: changes}, of=whole, state={"last_seen": seen, "run_ts": run_ts})
    return warehouse.read(BOOKED)


def missed_by_watermark(feeds: dict[str, DataFrame], t0: str) -> DataFrame:
    """Orders whose changes an order-time watermark refresh at ``t0`` misses.

    The watermark W is the latest order time among current orders as they
    stood at ``t0``. An order is missed when it was placed before W and any
    of its rows (its own, its lines', its shipments' or its shipment lines')
    landed at or after ``t0``. ``first_change_at`` is the earliest such
    landing; ``in_target`` says whether the order was already stored.
    """
    spark = next(iter(feeds.values())).sparkSession
    cutoff = ts_literal(t0)
    before = latest_rows(feeds["shop_orders"].where(F.col("loaded_at") < cutoff), "order_id")
    w = ts_literal(watermark_value(before, "ordered_at", spark))
    ships = latest_rows(feeds["shipments"], "shipment_id").select("shipment_id", "order_id")
    late = F.col("loaded_at") >= cutoff
    changes = reduce(
        DataFrame.unionByName,
        [
            feeds["shop_orders"].where(late).select("order_id", "loaded_at"),
            feeds["order_lines"].where(late).select("order_id", "loaded_at"),
            feeds["shipments"].where(late).select("order_id", "loaded_at"),
            feeds["shipment_lines"]
            .where(late)
            .select("shipment_id", "loaded_at")
            .join(ships, "shipment_id")
            .select("order_id", "loaded_at"),
        ],
    )
    first_change = changes.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("loaded_at").alias("first_change_at")
    )
    stored = before.select("order_id").withColumn("in_target", F.lit(True))
    current = latest_rows(feeds["shop_orders"], "order_id").where(F.col("ordered_at") < w)
    return (
        current.select("order_id", "ordered_at")
        .join(first_change, "order_id", "inner")
        .join(stored, "order_id", "left")
        .select(
            "order_id",
            "ordered_at",
            "first_change_at",
            F.coalesce("in_target", F.lit(False)).alias("in_target"),
        )
    )


def append_lines_to_table(
    spark: SparkSession, table_path: str, order_lines: DataFrame, run_ts: str
) -> DataFrame:
    """Append line-fact rows for unseen keys to the stored table at ``table_path``.

    Stored rows never change. The new rows are computed against the table as
    it stands, so a rerun after a stop - even one that left some appended
    files behind - adds only keys still missing, and no key appears twice.
    Appending never overwrites the path the job reads.
    """
    from cartwright.sources.tables import read_table

    target = read_table(spark, table_path)
    new_rows = append_new_lines(target, order_lines, run_ts)
    new_rows.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)
