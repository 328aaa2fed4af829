"""Streaming jobs over landing folders.

Feeds land as Parquet files in ``<landing>/<feed>/``; each job reads them with
Structured Streaming, oldest file first, with the feed's declared schema. No
job sets a watermark that drops rows: late rows are the norm here (orders
land up to 45 days late, refunds weeks apart), so every row is processed.

Every job keeps its progress in a checkpoint folder, and every sink is
idempotent per micro-batch: a batch writes to a folder named by its batch id
(replaced if the batch is replayed after a restart) or goes through the
exactly-once file sink. Stopping and restarting at any point therefore gives
the same final tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cartwright.operators.current import latest_rows
from cartwright.operators.facts import build_order_fact_booked, order_line_fact, with_new_merchants
from cartwright.operators.refunds import events_from_sums
from cartwright.operators.reporting import shifted_totals
from cartwright.plans.incremental import PARTS, restrict_to_orders, touched_orders
from cartwright.sources.schemas import EVENT_TIME, FEED_SCHEMAS, FEEDS
from cartwright.sources.tables import commit_version, latest_commit, read_table
from cartwright.sources.warehouse import Warehouse


def feed_stream(
    spark: SparkSession, landing: str, feed: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A feed's landing folder as a stream, oldest file first."""
    reader = (
        spark.readStream.schema(FEED_SCHEMAS[feed])
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landing.rstrip('/')}/{feed}")


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


# --- raw ingest ------------------------------------------------------------------


def ingest_feeds(
    spark: SparkSession,
    landing: str,
    raw: str,
    checkpoints: str,
    feeds: tuple[str, ...] = FEEDS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every arriving row of each feed to its raw table, unchanged.

    One streaming query per feed with Spark's file sink, which commits each
    micro-batch exactly once through its metadata log; after a restart the
    query resumes from its checkpoint and writes no row twice. Returns one
    row per feed with the raw table's row count.
    """
    for feed in feeds:
        stream = feed_stream(spark, landing, feed, max_files_per_trigger)
        _run(
            stream.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoints}/{feed}")
            .option("path", f"{raw}/{feed}")
            .outputMode("append")
        )
    counts = [
        spark.read.schema(FEED_SCHEMAS[f]).parquet(f"{raw}/{f}").agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(f).alias("feed"), "row_count")
        for f in feeds
    ]
    return reduce(DataFrame.unionByName, counts)


# --- line fact append ------------------------------------------------------------


def append_line_fact_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each line the first time its key arrives; later versions are ignored.

    Per micro-batch: the earliest row of each new key in the batch is built
    as a line-fact row and anti-joined with the keys stored by earlier
    batches, then written to the batch's own folder. A replayed batch
    rewrites only its own folder and excludes only earlier batches, so no key
    is ever stored twice.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        first = latest_rows(batch, "line_item_id", earliest=True)
        stored = read_table(spark, table)
        if stored is not None:
            stored = stored.where(F.col("batch_id") < batch_id).select("line_item_id")
            first = first.join(stored, "line_item_id", "left_anti")
        stamp = F.current_timestamp().cast("timestamp_ntz")
        rows = order_line_fact(first, "1970-01-01 00:00:00").withColumns(
            {"created_at_dwh": stamp, "updated_at_dwh": stamp}
        )
        rows.write.mode("overwrite").parquet(_batch_path(table, batch_id))

    stream = feed_stream(spark, landing, "order_lines", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return spark.read.parquet(table).drop("batch_id")


# --- late-data monitor -----------------------------------------------------------


def late_arrivals_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per feed and event day: rows, and rows that landed over a day after their event.

    A stateful streaming aggregation without a watermark, so no row is
    dropped for lateness; its state holds one small row per feed and event
    day. Each micro-batch's updated groups are merged into a versioned table.
    """
    parts = [
        feed_stream(spark, landing, feed, max_files_per_trigger).select(
            F.lit(feed).alias("feed"),
            F.col(col).alias("event_time"),
            "loaded_at",
        )
        for feed, col in EVENT_TIME.items()
    ]
    events = reduce(DataFrame.unionByName, parts).where(F.col("event_time").isNotNull())
    late = F.col("loaded_at") > F.col("event_time") + F.expr("INTERVAL 24 HOURS")
    counts = events.groupBy("feed", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, True)).alias("late_rows")
    )

    def apply(updated: DataFrame, batch_id: int) -> None:
        _merge_versioned(spark, sink, updated, ["feed", "event_date"], batch_id)

    _run(
        counts.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    return _read_versioned(spark, sink)


def _merge_versioned(
    spark: SparkSession, folder: str, updated: DataFrame, keys: list[str], batch_id: int
) -> None:
    """Replace rows of the updated keys in a versioned table; idempotent per batch.

    The new version merges onto the version committed by the previous batch,
    so a replayed batch recomputes the same version.
    """
    commit = latest_commit(spark, folder)
    previous = None
    if commit is not None:
        if int(commit["batch_id"]) >= batch_id:
            return
        previous = spark.read.parquet(commit["version_path"])
    if previous is None:
        merged = updated
    else:
        merged = previous.join(updated.select(*keys), keys, "left_anti").unionByName(updated)
    path = _batch_path(f"{folder}/versions", batch_id)
    merged.write.mode("overwrite").parquet(path)
    commit_version(spark, folder, path, batch_id=str(batch_id))


def _read_versioned(spark: SparkSession, folder: str) -> DataFrame:
    commit = latest_commit(spark, folder)
    return spark.read.parquet(commit["version_path"])


# --- refund events ---------------------------------------------------------------


def refund_events_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unified refund events kept current from the three refund feeds.

    Repeated refund ids are dropped with streaming deduplication, and the
    per-feed sums of each (order, time) are a stateful aggregation without a
    watermark, so a storefront report and its processor copy that land weeks
    apart still meet in one group. Updated groups are merged into a versioned
    table keyed by (order, time).
    """
    s = feed_stream(spark, landing, "refunds_storefront", max_files_per_trigger).select(
        "refund_id", "order_id", "refunded_at", F.lit("storefront").alias("feed"),
        F.col("amount_in_cents").alias("cents"), F.lit(None).cast("string").alias("tender_type"),
    )
    p = feed_stream(spark, landing, "refunds_payments", max_files_per_trigger).select(
        "refund_id", "order_id", F.col("processed_at").alias("refunded_at"),
        F.lit("payments").alias("feed"), F.col("amount_in_cents").alias("cents"), "tender_type",
    )
    t = feed_stream(spark, landing, "refunds_pos", max_files_per_trigger).select(
        "refund_id", "order_id", "refunded_at", F.lit("pos").alias("feed"),
        F.col("amount_in_cents").alias("cents"), F.lit(None).cast("string").alias("tender_type"),
    )
    rows = s.unionByName(p).unionByName(t).dropDuplicates(["feed", "refund_id"])
    feed = F.col("feed")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("cents"))), F.lit(0)).cast("bigint")

    def present(cond):
        return F.max(F.when(cond, 1).otherwise(0)) == 1

    sums = rows.groupBy("order_id", "refunded_at").agg(
        total(feed == "storefront").alias("s"),
        total(feed == "payments").alias("p"),
        total(feed == "pos").alias("t"),
        total((feed == "payments") & (F.col("tender_type") == "card")).alias("card_cents"),
        total((feed == "payments") & (F.col("tender_type") == "store_credit")).alias(
            "store_credit_cents"
        ),
        present(feed == "storefront").alias("has_s"),
        present(feed == "payments").alias("has_p"),
        present(feed == "pos").alias("has_t"),
    )

    def apply(updated: DataFrame, batch_id: int) -> None:
        _merge_versioned(spark, sink, events_from_sums(updated), ["order_id", "refunded_at"], batch_id)

    _run(
        sums.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    return _read_versioned(spark, sink)


# --- order fact upsert and daily report ------------------------------------------

ORDER_STREAM_FEEDS = ("shop_orders", "order_lines", "shipments", "shipment_lines", "merchants")


def order_feeds_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The five order feeds as one stream: each row tagged with its feed, the
    union of all feed columns, NULL where a feed lacks one."""
    parts = [
        feed_stream(spark, landing, f, max_files_per_trigger).withColumn("feed", F.lit(f))
        for f in ORDER_STREAM_FEEDS
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def order_fact_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    """Keep the booked order fact and the daily booked revenue report current.

    Per micro-batch: the batch's rows are appended to the raw tables (in the
    batch's own folder, so a replay rewrites the same files); the orders they
    touch are rebuilt from all raw rows landed so far, and replace their old
    rows in the parts of the fact that hold them; the report follows from the
    difference between those parts. Orders touched only by a re-sent merchant
    are rebuilt from their stored rows, since their lines and shipments are
    the same. Rows are never dropped as late: a row
    landing weeks after its order updates that day. Fact and report are
    committed together. Returns the current fact and report.
    """
    fact, report = "order_fact_booked", "daily_revenue_booked"

    def apply(batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(spark, root)
        last = warehouse.state(fact)
        if last and int(last["batch_id"]) >= batch_id:
            return
        for feed in ORDER_STREAM_FEEDS:
            batch.where(F.col("feed") == feed).select(*FEED_SCHEMAS[feed].names).write.mode(
                "overwrite"
            ).parquet(_batch_path(f"{root}/raw/{feed}", batch_id))
        raw = {
            f: spark.read.schema(_with_batch_id(FEED_SCHEMAS[f]))
            .parquet(f"{root}/raw/{f}")
            .where(F.col("batch_id") <= batch_id)
            .drop("batch_id")
            for f in ORDER_STREAM_FEEDS
        }
        landed = {f: batch.where(F.col("feed") == f).withColumn("restamp", F.lit(True)) for f in ORDER_STREAM_FEEDS}
        # Stored, since every feed is cut down to these orders; finding them reads the whole history.
        own_rows = landed | {"merchants": landed["merchants"].limit(0)}
        touched = warehouse.read_folders(warehouse.write(f"{fact}/touched", touched_orders(own_rows, raw))[0])
        now = _processing_time(spark)
        rebuilt = build_order_fact_booked(restrict_to_orders(raw, touched), now)
        if last:
            others = warehouse.read(fact).join(touched, "order_id", "left_anti")
            sold = others.join(landed["merchants"].select("merchant_id"), "merchant_id", "left_semi")
            rebuilt = rebuilt.unionByName(with_new_merchants(sold, raw["merchants"], now))
        parts = warehouse.merge(fact, rebuilt, "order_id") if last else warehouse.write(fact, rebuilt, "order_id", PARTS)
        changes, whole = {fact: parts}, {report: 1} | ({} if last else {fact: PARTS})
        new = warehouse.read_folders(f for folders in parts.values() for f in folders)
        if new is not None:
            totals = shifted_totals(warehouse.read(report), warehouse.read(fact, parts), new)
            changes[report] = warehouse.write(report, totals.coalesce(1))
        warehouse.commit(changes, of=whole, state={"batch_id": str(batch_id)})

    stream = order_feeds_stream(spark, landing, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    warehouse = Warehouse(spark, root)
    return {"fact": warehouse.read(fact), "report": warehouse.read(report).drop("priced_orders").orderBy("order_date")}


def _processing_time(spark: SparkSession) -> str:
    """The batch's processing time as zone-free UTC text (read once per batch)."""
    from datetime import datetime, timezone

    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


def _with_batch_id(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", IntegerType(), True)])
