"""Warnings of paid orders whose first parcel has not left in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.expressions import WATERMARK_FLOOR, is_real_order, ts_literal
from cartwright.sources.warehouse import Warehouse
from cartwright.streaming.feeds import feed_stream

#: What is kept of each order: its latest version and when its first parcel left.
STATE, WARNINGS = "order_parcels", "overdue_orders"
PARTS = 16


def _order_states(rows: DataFrame) -> DataFrame:
    """One row for each order named by order and shipment rows."""
    paid = F.col("paid_at").isNotNull() & ~F.col("order_status").eqNullSafe("cancelled") & is_real_order("is_test")
    latest = F.struct("merchant_id", F.when(paid, F.col("paid_at")).alias("paid_at"), F.col("loaded_at").alias("seen_at"))
    is_order = F.col("feed") == "shop_orders"
    return rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max_by(F.when(is_order, latest), F.when(is_order, F.col("loaded_at"))).alias("latest"),
        F.min(F.when(~is_order, F.coalesce("shipped_at", "loaded_at"))).alias("first_parcel_at"),
    )


def _merged(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """The states of the orders in ``new``, together with what was stored of them."""
    if stored is None:
        return new
    both = stored.join(new.select("order_id"), "order_id", "left_semi").unionByName(new)
    return both.groupBy("order_id").agg(F.max_by("latest", "latest.seen_at").alias("latest"), F.min("first_parcel_at").alias("first_parcel_at"))


def overdue_orders(states: DataFrame, now: str, ship_within: str) -> DataFrame:
    """Orders whose first parcel left after it was due, or hasn't left although it was due before ``now``."""
    due = F.col("latest.paid_at") + F.expr(f"INTERVAL {ship_within}")
    timed = states.select("order_id", "latest.merchant_id", due.cast("timestamp_ntz").alias("due_at"), "first_parcel_at")
    return timed.where(F.coalesce("first_parcel_at", ts_literal(now)) > F.col("due_at"))


def overdue_orders_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, ship_within: str = "10 days", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a table of overdue orders current from the order and shipment streams.

    The time is the latest ``loaded_at`` seen, so an order is reported by the
    first micro-batch that lands after it fell due, whether or not a row of
    its own arrives. A later row that disproves a warning withdraws it. No row
    is dropped as late; parcels don't change once they are sent. Each
    micro-batch rewrites the parts that hold its orders, then filters four
    narrow columns of all states, and commits both tables at once, so a
    restart repeats a batch without effect.
    """
    feeds = ("shop_orders", "shipments")
    streams = [feed_stream(spark, landing, f, max_files_per_trigger).withColumn("feed", F.lit(f)) for f in feeds]

    def apply(batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(spark, root)
        last = warehouse.state(WARNINGS)
        if last and int(last["batch_id"]) >= batch_id:
            return
        seen = batch.agg(F.max("loaded_at")).first()[0]
        now = max(str(seen or WATERMARK_FLOOR), last.get("now", WATERMARK_FLOOR))
        new = _order_states(batch)
        if last:
            stored = warehouse.read(STATE, warehouse.parts_with(STATE, new, "order_id"))
            parts = warehouse.merge(STATE, _merged(stored, new), "order_id")
        else:
            parts = warehouse.write(STATE, new, "order_id", PARTS)
        current = warehouse.parts(STATE) | parts
        states = warehouse.read_folders(f for folders in current.values() for f in folders)
        warnings = warehouse.write(WARNINGS, overdue_orders(states, now, ship_within))
        whole = {WARNINGS: 1} | ({} if last else {STATE: PARTS})
        warehouse.commit({STATE: parts, WARNINGS: warnings}, of=whole, state={"batch_id": str(batch_id), "now": now})

    rows = streams[0].unionByName(streams[1], allowMissingColumns=True)
    query = rows.writeStream.trigger(availableNow=True).foreachBatch(apply).option("checkpointLocation", checkpoint).start()
    query.awaitTermination()
    return Warehouse(spark, root).read(WARNINGS)
