"""Whole-pipeline runs: full refresh, month backfill and upsert, daily replay, ad hoc SQL."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cartwright.functions.expressions import cents_to_dollars, month_start, parse_test_flag
from cartwright.operators import facts, staging
from cartwright.operators.current import latest_rows
from cartwright.plans.daily_run import KEYS, update_tables
from cartwright.plans.incremental import (
    landed_since,
    placed_since_latest,
    rebuild_orders,
    touched_orders,
)
from cartwright.sources.feeds import landed
from cartwright.sources.tables import (
    EMPTY_MONTH,
    commit_months,
    commit_version,
    current_months,
    latest_commit,
    new_month_folder,
    publish_view,
    read_months,
    write_version,
)
from cartwright.sources.warehouse import Warehouse


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def full_refresh(warehouse: Warehouse, feeds: dict[str, DataFrame], run_ts: str) -> DataFrame:
    """Rebuild every layer from the raw feeds, ignoring anything stored before.

    Publishes the six staging views and the ``daily_revenue`` view, and
    replaces all stored tables of the warehouse together, so the next everyday
    run goes on from here. Returns one row per staging view, lookup, fact of
    the warehouse's own definition and report, with its row count.
    """
    published = {model: publish_view(fn(feeds[feed]), model) for model, (feed, fn) in staging.STAGING_MODELS.items()}
    update_tables(warehouse, feeds, run_ts, rebuild=True)
    published |= {name: warehouse.read(name) for name in ("lkp_merchants", "lkp_products", "order_fact", "order_line_fact")}
    published["daily_revenue"] = publish_view(warehouse.read("daily_revenue").drop("priced_orders"), "daily_revenue")
    return reduce(DataFrame.unionByName, [_count(df, name) for name, df in published.items()])


def adhoc_sql(warehouse: Warehouse, feeds: dict[str, DataFrame], query: str) -> DataFrame:
    """Run a user's query over the published layers.

    The stored tables are read as the last run left them, whatever the
    question, and the staging views over the feeds are planned only where the
    query names them. All are temporary views of the session; the query is
    Spark SQL.
    """
    for model, (feed, fn) in staging.STAGING_MODELS.items():
        publish_view(fn(feeds[feed]), model)
    for name in KEYS:
        publish_view(warehouse.read(name).drop("priced_orders"), name)
    return warehouse.spark.sql(query)


# --- month partitions ------------------------------------------------------------


#: The partition of orders without an order time.
NO_MONTH = "1900-01-01"


def _order_month():
    return F.coalesce(month_start("ordered_at"), F.lit(NO_MONTH).cast("date"))


def stage_by_month(spark: SparkSession, feeds: dict[str, DataFrame], table_folder: str) -> dict[str, DataFrame]:
    """Store the current orders, lines and shipments by order month, and the current merchants, in one pass over the feeds.

    Each month's build then reads its own folders only, however many months
    there are. Lines and shipments without a known order go to no month.
    """
    folder = f"{table_folder.rstrip('/')}/_staged/{uuid.uuid4().hex}"
    current = {name: rows for name, rows in facts.current_inputs(feeds).items() if name != "shipment_lines"}
    dated = current["orders"].withColumn("order_month", _order_month())
    _write_by_month(dated, f"{folder}/orders")
    months = spark.read.parquet(f"{folder}/orders").select("order_id", "order_month")
    for name in ("lines", "shipments"):
        _write_by_month(current[name].join(months, "order_id"), f"{folder}/{name}")
    current["merchants"].write.parquet(f"{folder}/merchants")
    # An empty table leaves no file to read its columns from.
    month = [StructField("order_month", DateType())]
    columns = {name: StructType(rows.schema.fields + (month if name != "merchants" else [])) for name, rows in current.items()}
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in columns.items()}


def _write_by_month(rows: DataFrame, path: str) -> None:
    """One folder for each ``order_month``; busy months are written by several tasks, small ones share a task."""
    rows.hint("rebalance", "order_month").write.partitionBy("order_month").parquet(path)


def order_months(staged: dict[str, DataFrame]) -> list[str]:
    """Order months present among current orders, ascending (one row per month)."""
    rows = staged["orders"].select("order_month").distinct().orderBy("order_month").collect()
    return [r[0].isoformat() for r in rows]


def backfill_by_month(
    spark: SparkSession, feeds: dict[str, DataFrame], table_folder: str, run_ts: str
) -> DataFrame:
    """Build the booked fact one order month at a time into month partitions.

    The feeds are staged by month first, so one month's job is bounded by that
    month's data. A month becomes current when its manifest row is written; a
    rerun with the same ``run_ts`` skips months already built under it, so a
    stopped backfill resumes at the first unfinished month.
    """
    stored = current_months(spark, table_folder)
    done = {m for m, e in stored.items() if e["tag"] == run_ts}
    staged = stage_by_month(spark, feeds, table_folder)
    months = order_months(staged)
    commit_months(spark, table_folder, {m: EMPTY_MONTH for m in stored if m not in months}, run_ts)
    for month in months:
        if month not in done:
            build_month(spark, staged, table_folder, month, run_ts)
    return read_months(spark, table_folder).select(facts.FACT_COLUMNS)


def build_month(
    spark: SparkSession, staged: dict[str, DataFrame], table_folder: str, month: str, run_ts: str
) -> str:
    """Build and replace one month of the booked fact from the staged rows; other months are untouched."""
    own = F.col("order_month") == F.lit(month).cast("date")
    orders, lines, shipments = (staged[n].where(own).drop("order_month") for n in ("orders", "lines", "shipments"))
    path = new_month_folder(table_folder, month)
    facts.order_fact_booked(orders, lines, shipments, staged["merchants"], run_ts).write.parquet(path)
    commit_months(spark, table_folder, {month: path}, run_ts)
    return path


def upsert_months(spark: SparkSession, table_folder: str, batch: DataFrame, run_ts: str) -> DataFrame:
    """Put fact rows into a month-partitioned table, in place of those with the same ``order_id``.

    Only the months that hold such orders, before or after, are read whole and
    rewritten; of the others, only ids and order times are read. All affected
    months are written in one job to fresh folders, and then made current by a
    single manifest append, so a stop leaves every month either old or new and
    untouched months keep their files. A new table takes the batch as it is.
    """
    held = {m: e["path"] for m, e in current_months(spark, table_folder).items() if e["path"] != EMPTY_MONTH}
    merged, touched = batch.select(facts.FACT_COLUMNS).withColumn("order_month", _order_month()), set()
    if held:
        # Written once: the months to rewrite, the rows to replace and the new rows all come from it.
        changes = new_month_folder(table_folder, "changes")
        merged.write.parquet(changes)
        new = spark.read.parquet(changes)
        places = spark.read.parquet(*held.values()).select("order_id", _order_month().alias("order_month"))
        months = places.join(new, "order_id", "left_semi").select("order_month").union(new.select("order_month"))
        touched = {r[0].isoformat() for r in months.distinct().collect()}
        merged = new
        if rewritten := [held[m] for m in sorted(touched & held.keys())]:
            kept = spark.read.parquet(*rewritten).select(facts.FACT_COLUMNS).join(new, "order_id", "left_anti")
            merged = kept.withColumn("order_month", _order_month()).unionByName(new)
    stage = new_month_folder(table_folder, "upsert")
    _write_by_month(merged, stage)
    months = [m.isoformat() for m in _staged_months(spark, stage)]
    # A month whose last order moved away gets no folder and must not stay as it was.
    emptied = {m: EMPTY_MONTH for m in touched if m not in months}
    commit_months(spark, table_folder, emptied | {m: f"{stage}/order_month={m}" for m in months}, run_ts)
    table = read_months(spark, table_folder)
    return batch.limit(0) if table is None else table.select(facts.FACT_COLUMNS)


def refresh_recent_orders(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    table_folder: str,
    run_ts: str,
    rebuild: Callable[[DataFrame | None, dict[str, DataFrame], str], DataFrame] = placed_since_latest,
) -> DataFrame:
    """Refresh a month-partitioned fact with the orders placed since its watermark.

    ``rebuild`` is the rule: ``placed_since_latest`` or ``placed_since_load``.
    New orders fall into the latest months, so older ones are seldom rewritten.
    """
    return upsert_months(spark, table_folder, rebuild(read_months(spark, table_folder), feeds, run_ts), run_ts)


def monthly_partition_upsert(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    table_folder: str,
    since: str,
    run_ts: str,
    include_since: bool = True,
) -> DataFrame:
    """Change-driven refresh of a month-partitioned booked fact.

    Orders touched since ``since`` are rebuilt, and only the months that hold
    them are rewritten.
    """
    changed = touched_orders(landed_since(feeds, since, include_since), feeds)
    return upsert_months(spark, table_folder, rebuild_orders(read_months(spark, table_folder), feeds, changed, run_ts), run_ts)


def _staged_months(spark: SparkSession, stage: str) -> list[date]:
    """Month partitions written to a staging folder (none when nothing changed)."""
    try:
        staged = spark.read.parquet(stage)
    except Exception as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            return []
        raise
    return [r["order_month"] for r in staged.select("order_month").distinct().collect() if r["order_month"]]


# --- daily replay ------------------------------------------------------------------


def landing_days(feeds: dict[str, DataFrame], names: list[str]) -> list[date]:
    """Calendar days holding any ``loaded_at`` in the named feeds, ascending.

    One row per day reaches the Spark driver, so this is bounded by the
    length of the history in days.
    """
    parts = [feeds[n].select(F.to_date("loaded_at").alias("d")) for n in names]
    rows = reduce(DataFrame.unionByName, parts).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


ORDER_FEEDS = ["shop_orders", "order_lines", "shipments", "shipment_lines"]
STAMPS = ["created_at_dwh", "updated_at_dwh"]


def _day_cut(col: str = "day"):
    """00:00 after a day: the cut-off of that day's refresh inputs."""
    return F.date_add(F.col(col), 1).cast("timestamp_ntz")


#: Columns of a replayed table; the merchant's name and type are attached when it is read.
REPLAYED = [c for c in facts.FACT_COLUMNS if c not in ("merchant_name", "customer_type")]


def changed_days(feeds: dict[str, DataFrame], first: date, last: date) -> DataFrame:
    """Each order and day in ``[first, last]`` on which that day's refresh rebuilds the order.

    These are the orders with a row landed on the day, which it stamps
    (``stamped``), and those that a line landed on the day has left, which it
    does not stamp.
    """
    lo = F.lit(first.isoformat()).cast("date")
    hi = F.lit(last.isoformat()).cast("date")

    def landed_in_range(df: DataFrame) -> DataFrame:
        day = F.to_date("loaded_at")
        return df.where((day >= lo) & (day <= hi)).withColumn("day", day)

    ships = feeds["shipments"].select("shipment_id", "order_id", F.col("loaded_at").alias("s_at"))
    bridge_days = (
        landed_in_range(feeds["shipment_lines"])
        .select("shipment_id", "day")
        .join(ships, "shipment_id")
        .where(F.col("s_at") < _day_cut())
        .select("order_id", "day")
    )
    versions = feeds["order_lines"].select("line_item_id", "order_id", F.col("loaded_at").alias("l_at"))
    left_days = (
        landed_in_range(feeds["order_lines"])
        .select("line_item_id", "day")
        .join(versions, "line_item_id")
        .where(F.col("l_at") < _day_cut())
        .select("order_id", "day", F.lit(False).alias("stamped"))
    )
    named = reduce(
        DataFrame.unionByName,
        [
            landed_in_range(feeds["shop_orders"]).select("order_id", "day"),
            landed_in_range(feeds["order_lines"]).select("order_id", "day"),
            landed_in_range(feeds["shipments"]).select("order_id", "day"),
            bridge_days,
        ],
    ).withColumn("stamped", F.lit(True))
    return (
        named.unionByName(left_days)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id", "day")
        .agg(F.max("stamped").alias("stamped"))
    )


def daily_refreshes(feeds: dict[str, DataFrame], touched: DataFrame, first: date, block_days: int) -> DataFrame:
    """The change-driven refreshes of all days in ``touched`` (see ``changed_days``), evaluated together.

    For each day D, the refresh rebuilds its orders from the inputs as they
    stood at D + 1 day, stamped with that midnight. One day's result does not
    depend on another's, so all days are computed in one plan: the changed
    (order, day) pairs are joined to the rows of their orders landed before
    the pair's cut-off, and each pair is rebuilt from its own as-of current
    rows. Every join is on the order or line key; a pair only meets its own
    order's few rows. Returns, for each order and ``block`` of days from
    ``first`` on, the row of the last day that rebuilt it, with the last
    stamp, or null if no day of the block stamped it.
    """
    block = F.floor(F.date_diff("day", F.lit(first.isoformat()).cast("date")) / block_days).cast("int")
    pairs = touched.select("order_id", "day")
    cut = _day_cut()
    stamps = touched.where("stamped").groupBy("order_id", block.alias("block")).agg(F.max(cut).alias("_stamp"))

    orders = (
        pairs.join(feeds["shop_orders"], "order_id")
        .where(F.col("loaded_at") < cut)
        .transform(lambda df: latest_rows(df, ["order_id", "day"]))
    )
    line_ids = feeds["order_lines"].select("order_id", "line_item_id").distinct()
    line_versions = (
        pairs.join(line_ids, "order_id")
        .withColumnRenamed("order_id", "pair_order_id")
        .join(feeds["order_lines"], "line_item_id")
        .where(F.col("loaded_at") < cut)
        .transform(lambda df: latest_rows(df, ["pair_order_id", "day", "line_item_id"]))
        .where(F.col("order_id") == F.col("pair_order_id"))
    )
    line_measures = line_versions.groupBy("order_id", "day").agg(
        F.count("line_item_id").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("unit_price_in_cents")).alias("revenue_cents"),
    )
    ship_measures = (
        pairs.join(feeds["shipments"], "order_id")
        .where(F.col("loaded_at") < cut)
        .groupBy("order_id", "day")
        .agg(
            F.min("shipped_at").alias("shipped_at"),
            F.count_distinct("shipment_id").alias("shipment_count"),
        )
    )
    rows = (
        orders.join(line_measures, ["order_id", "day"], "left")
        .join(ship_measures, ["order_id", "day"], "left")
        .select(
            "order_id",
            "merchant_id",
            "customer_id",
            "order_status",
            parse_test_flag("is_test").alias("is_test"),
            "ordered_at",
            "paid_at",
            "shipped_at",
            F.coalesce("shipment_count", F.lit(0)).cast("bigint").alias("shipment_count"),
            F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
            F.col("total_quantity").cast("bigint").alias("total_quantity"),
            cents_to_dollars("revenue_cents").alias("revenue"),
            "day",
            block.alias("block"),
        )
    )
    last = latest_rows(rows, ["order_id", "block"], order_col="day").join(stamps, ["order_id", "block"], "left")
    return last.withColumns({c: F.col("_stamp") for c in STAMPS}).select(*REPLAYED, "block")


def apply_refreshes(table: DataFrame | None, rebuilt: DataFrame) -> DataFrame:
    """Put rebuilt orders in place of the stored ones; those without a stamp keep the stored stamps.

    One full join on the order key does both, so each side is shuffled once.
    """
    if table is None:
        return rebuilt
    new, old = rebuilt.select("order_id", F.struct(*REPLAYED).alias("new")), table.select("order_id", F.struct(*REPLAYED).alias("old"))
    is_new = F.col("new").isNotNull()
    columns = {c: F.when(is_new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")) for c in REPLAYED}
    columns |= {c: F.coalesce(f"new.{c}", f"old.{c}") for c in STAMPS}
    return old.join(new, "order_id", "full").select(*[value.alias(c) for c, value in columns.items()])


REPLAY_BLOCK_DAYS = 92


def replay_by_day(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    table_folder: str,
    block_days: int = REPLAY_BLOCK_DAYS,
) -> DataFrame:
    """Replay the change-driven refresh once per landing day over the whole history.

    Day ``D`` is the refresh with start ``D``, the inputs as they stood at
    ``D + 1 day`` and that midnight as its run time; its end is the next
    day's start. The refreshes of all days still to be applied are evaluated
    together (``daily_refreshes``), stored by blocks of consecutive days and
    applied in day order: a later day's row of an order replaces an earlier
    one. After each block the table is written as a new version and committed
    with the last day applied, so a stopped replay resumes at the first day
    not applied. The table keeps merchant ids; names and types as of the last
    day are attached here, so a re-sent merchant changes no stored row.
    """
    days = landing_days(feeds, list(feeds))
    busy = landing_days(feeds, ORDER_FEEDS)
    commit = latest_commit(spark, table_folder)
    target = None if commit is None else spark.read.parquet(commit["version_path"])
    day = days[0] if days else None
    if commit is not None:
        day = date.fromisoformat(commit["day"]) + timedelta(days=1)
    elif busy:
        # Before the first order row there is nothing to apply.
        day = busy[0]
    if busy and day <= days[-1]:
        folder = f"{table_folder.rstrip('/')}/_changes/{uuid.uuid4().hex}"
        touched = changed_days(feeds, day, days[-1])
        touched.write.parquet(f"{folder}/days")
        rebuilt = daily_refreshes(feeds, spark.read.schema(touched.schema).parquet(f"{folder}/days"), day, block_days)
        rebuilt.write.partitionBy("block").parquet(f"{folder}/orders")
        changes = spark.read.schema(rebuilt.schema).parquet(f"{folder}/orders")
        for block, start in enumerate(range(0, (days[-1] - day).days + 1, block_days)):
            last = min(day + timedelta(days=start + block_days - 1), days[-1])
            path = write_version(apply_refreshes(target, changes.where(F.col("block") == block).select(REPLAYED)), table_folder)
            commit_version(spark, table_folder, path, day=last.isoformat())
            target = spark.read.parquet(path)
    if target is None:
        return facts.build_order_fact_booked(feeds, "1900-01-01 00:00:00").limit(0)
    end = datetime.combine(days[-1] + timedelta(days=1), datetime.min.time()).isoformat(sep=" ")
    merchants = latest_rows(landed(feeds["merchants"], before=end), "merchant_id")
    return facts.attach_merchant(target.select(REPLAYED), merchants).select(facts.FACT_COLUMNS)
