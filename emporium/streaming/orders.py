"""Structured Streaming jobs over arriving order, item and review files.

Each job reads a landing folder as a file stream with the raw table's declared
schema (no inference, so a stray file cannot change types), keeps its progress
and state in a checkpoint folder, and writes to a stored table.  Stopping a job
and starting it again with the same checkpoint resumes from the saved offsets:

* append jobs write through Spark's file sink, whose commit log makes each
  micro-batch visible exactly once;
* upserting jobs write each micro-batch with ``foreachBatch`` into a
  :class:`VersionedTable`; a replayed batch replaces the same keys with the same
  rows, so a batch repeated after a failure changes nothing.

Deduplication keeps one key per distinct row in the state store for the life
of the stream, since a repeat may arrive at any time.  At volume, run with the
RocksDB state store provider so that state lives on local disk per partition
rather than in executor memory.

``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"availableNow": True}``
drains what has landed and stops, ``{"processingTime": "1 minute"}`` runs on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.plans import incremental, staging
from emporium.plans.warehouse import Warehouse
from emporium.sources.raw import RAW_SCHEMAS
from emporium.sources.store import VersionedTable

DRAIN = {"availableNow": True}

ALERT_SCORES = (1, 2)
ALERT_COLUMNS = ["review_id", "order_id", "review_score", "review_created_at", "review_message"]


def read_landing(
    spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """A stream of the files landing in ``landing``, typed by ``table``'s declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def _append(df: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(output)
    )


def _each_batch(
    df: DataFrame, mode: str, checkpoint: str, trigger: dict, fn: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
        .trigger(**trigger)
        .start()
    )


def await_stream(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for a query (a drained ``availableNow`` query stops on its own) and surface its failure.

    A query that is still running after ``timeout_seconds`` is stopped and raises
    TimeoutError, so that no one reads a result of which a part is missing.
    """
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"the stream had not ended after {timeout_seconds} seconds")
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ orders into an append-only table


def orders_bronze(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    trigger: dict = DRAIN,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every new distinct order row to ``output``.

    A row equal in every column to one already taken (NULL equal to NULL) is
    dropped; rows that differ in any column are all kept.
    """
    rows = read_landing(spark, landing, "raw_orders", max_files_per_trigger).dropDuplicates()
    return _append(rows, output, checkpoint, trigger)


# ------------------------------------------------------------ low-score review alerts


def low_review_alerts(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    trigger: dict = DRAIN,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append one alert per distinct staged review scoring 1 or 2."""
    reviews = staging.stg_order_reviews(read_landing(spark, landing, "raw_order_reviews", max_files_per_trigger))
    alerts = reviews.where(F.col("review_score").isin(*ALERT_SCORES)).select(*ALERT_COLUMNS).dropDuplicates()
    return _append(alerts, output, checkpoint, trigger)


# ------------------------------------------------------------ lines handed over late


def late_handover_alerts(
    spark: SparkSession,
    orders_landing: str,
    items_landing: str,
    output: str,
    checkpoint: str,
    trigger: dict = DRAIN,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append one alert per item line that reached the carrier after its shipping limit.

    Orders and lines are both streams: whichever arrives first waits in the join's state
    for the other, so no table is read again.  Either may come at any time later, hence
    there is no watermark and the state keeps every distinct line and shipping time.
    Repeated rows are dropped before the join, which leaves each alert once.
    """
    shipped = (
        staging.stg_orders(read_landing(spark, orders_landing, "raw_orders", max_files_per_trigger))
        .where(F.col("shipped_at").isNotNull()).select("order_id", "shipped_at").dropDuplicates()
    )
    lines = (
        staging.stg_order_items(read_landing(spark, items_landing, "raw_order_items", max_files_per_trigger))
        .where(F.col("shipping_limit_at").isNotNull())
        .select("order_id", "order_item_number", "seller_id", "shipping_limit_at").dropDuplicates()
    )
    return _append(lines.join(shipped, "order_id").where("shipped_at > shipping_limit_at"), output, checkpoint, trigger)


# ------------------------------------------------------------ running sales per purchase day


def known_order_days(stg_orders: DataFrame) -> DataFrame:
    """Distinct (order_id, purchase date) pairs of orders with a purchase time."""
    return (
        stg_orders.where(F.col("purchased_at").isNotNull())
        .select("order_id", F.to_date("purchased_at").alias("order_date"))
        .distinct()
    )


def daily_sales_table(spark: SparkSession, location: str) -> VersionedTable:
    return VersionedTable(spark, location)


def _upsert_days(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, batch_id: int) -> None:
        current = table.read()
        batch = batch.persist()  # used twice below: the aggregate behind it must run once
        merged = batch if current is None else current.join(batch.select("order_date"), "order_date", "left_anti").unionByName(batch)
        table.replace(merged, tag=str(batch_id))
        batch.unpersist()

    return apply


def daily_sales(
    spark: SparkSession,
    landing: str,
    orders: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict = DRAIN,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep item lines and item revenue per purchase day current as item lines arrive.

    Lines are staged, exact repeats dropped, and joined to the known purchase
    days of ``orders`` (staged orders, a static table); lines of unknown orders
    are dropped.  The running totals live in the aggregation state, and every
    micro-batch emits only the days it changed, which replace those days in the
    stored table.  No line is ever dropped as late.  One row per day keeps the
    stored table small whatever the item volume.
    """
    lines = staging.stg_order_items(
        read_landing(spark, landing, "raw_order_items", max_files_per_trigger)
    ).dropDuplicates()
    per_day = (
        lines.join(known_order_days(orders), "order_id", "inner")
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("item_lines"),
            F.sum("item_price").cast("decimal(38,2)").alias("revenue"),
        )
    )
    return _each_batch(per_day, "update", checkpoint, trigger, _upsert_days(daily_sales_table(spark, output)))


# ------------------------------------------------------------ order fact kept current


def order_fact_upsert(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse,
    table: VersionedTable,
    checkpoint: str,
    trigger: dict = DRAIN,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert the order fact by order id from arriving raw order rows.

    Each micro-batch of order rows is staged and built into fact rows against
    the warehouse's items, payments, reviews and customers (narrowed to the
    batch's orders before they are rolled up), then replaces every stored row of
    those order ids.  Only the purchase months the batch touches are rewritten.
    """
    orders = read_landing(spark, landing, "raw_orders", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        incremental.upsert_order_fact(table, warehouse.fct_orders_for(staging.stg_orders(batch)))

    return _each_batch(orders, "append", checkpoint, trigger, apply)
