"""Incremental jobs over files that keep arriving.

Every job reads new files of a table with Structured Streaming (a declared
schema, no inference), tracks its progress in a checkpoint folder and writes
its tables under an output folder.  Spark's stateful operators remember what has
been seen; a micro-batch writes only what it adds.  No watermark is set: late
rows still count and nothing is dropped for lateness, so state grows with the
keys it tracks.  Use the RocksDB state store provider, which keeps it on disk.

Each ``start_*`` function starts the query and returns it; ``read_*``
functions return the job's current result from its output folder.  Stopping a
query and starting it again with the same folders resumes where it ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import day_start, days_since, month_label
from ..plans import cleaning
from ..plans.ecommerce import completed_items_in_range
from ..sources.tables import SCHEMAS
from .slices import latest_per_key, read_newest_run, read_slices, write_slice


@dataclass
class StreamSource:
    """Where a table's files arrive.

    ``path`` is a folder or a glob of paths.  ``max_files`` caps the files per
    micro-batch.  ``must_exist`` refuses to wait for a path that isn't there.
    """

    path: str
    table: str
    max_files: int | None = None
    must_exist: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[self.table])
        if self.must_exist:  # a batch reader checks the path at once
            spark.read.schema(SCHEMAS[self.table]).parquet(self.path)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.path)


def table_source(tables_dir: str, table: str, max_files: int | None = None) -> StreamSource:
    """A stream over the table ``<tables_dir>/<table>.parquet``, one file or a folder of files.

    A stream accepts a single file only through a glob; this one matches
    nothing but the table's own name.
    """
    path = f"{tables_dir.rstrip('/')}/{table}.parque[t]"
    return StreamSource(path, table, max_files=max_files, must_exist=True)


def _start_slices(df: DataFrame, path: str, checkpoint: str, available_now: bool,
                  mode: str = "append", change=None) -> StreamingQuery:
    """Write every micro-batch of ``df``, after ``change``, as a slice of the table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_slice(change(batch) if change else batch, path, checkpoint, batch_id)

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Deduplicated order items --------------------------------------------------

def start_order_items_dedup(spark: SparkSession, source: StreamSource, out: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each item id once to ``out/items``, however late a repeat arrives.

    Uses Spark's streaming deduplication (state keyed by id) and the
    exactly-once Parquet file sink.
    """
    deduped = source.read(spark).dropDuplicates(["id"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", f"{out}/items")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_order_items_dedup(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["shop_order_items"]).parquet(f"{out}/items")


# Order items upsert ----------------------------------------------------------

def start_order_items_upsert(spark: SparkSession, source: StreamSource, out: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge delivered item rows into a curated table keyed by id.

    Repeated deliveries of an id are identical.  Spark's streaming deduplication
    holds back those of this stream, and ``read_order_items_upsert`` resolves an
    id that another run delivered as well, so running the same files again (even
    with a new checkpoint) changes nothing and no file is rewritten.
    """
    fresh = source.read(spark).dropDuplicates(["id"])
    return _start_slices(fresh, f"{out}/items", checkpoint, available_now)


def read_order_items_upsert(spark: SparkSession, out: str) -> DataFrame:
    columns = [f.name for f in SCHEMAS["shop_order_items"].fields]
    return read_slices(spark, f"{out}/items").select(columns).dropDuplicates(["id"])


# Monthly activity -----------------------------------------------------------

def start_monthly_activity(spark: SparkSession, source: StreamSource, out: str,
                           checkpoint: str, status: str = "completed",
                           start: str = "2019-01-01", end: str = "2022-04-30",
                           available_now: bool = True) -> StreamingQuery:
    """Keep monthly completed-item buyers and item rows current.

    Streaming deduplication lets each (month, buyer) pair through once, whatever
    batch it first comes in, so buyer counts are exact; beside the pairs run all
    rows.  A batch writes what it adds to each month.
    """
    rows = completed_items_in_range(source.read(spark), status, start, end).select(
        month_label("created_at").alias("month_year"), "user_id", "order_id"
    )
    pairs = rows.filter(F.col("user_id").isNotNull()).select("month_year", "user_id").dropDuplicates()
    none = F.lit(0).cast("bigint")
    both = pairs.select("month_year", F.lit(1).cast("bigint").alias("total_users"), none.alias("total_orders"))
    both = both.unionByName(rows.select(
        "month_year", none.alias("total_users"),
        F.col("order_id").isNotNull().cast("bigint").alias("total_orders"),
    ))
    return _start_slices(both, f"{out}/result", checkpoint, available_now, change=_monthly_sums)


def _monthly_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month_year").agg(
        F.sum("total_users").alias("total_users"), F.sum("total_orders").alias("total_orders")
    )


def read_monthly_activity(spark: SparkSession, out: str) -> DataFrame:
    return _monthly_sums(read_newest_run(spark, f"{out}/result"))


# Daily category revenue ----------------------------------------------------

def start_daily_category_revenue(spark: SparkSession, source: StreamSource, products: DataFrame,
                                 out: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep daily revenue per category current, counting each item id once."""
    categories = products.select(F.col("id").alias("product_id"), "category")
    # Static rows join within the batch, where adaptive execution can pick the join.
    fresh = source.read(spark).select("id", "product_id", "created_at", "sale_price").dropDuplicates(["id"])

    def added(batch: DataFrame) -> DataFrame:
        return batch.join(categories, "product_id").groupBy(
            day_start("created_at").alias("day"), "category"
        ).agg(F.count(F.lit(1)).alias("items"), F.sum("sale_price").cast("decimal(28,2)").alias("revenue"))

    return _start_slices(fresh, f"{out}/result", checkpoint, available_now, change=added)


def read_daily_category_revenue(spark: SparkSession, out: str) -> DataFrame:
    return read_newest_run(spark, f"{out}/result").groupBy("day", "category").agg(
        F.sum("items").alias("items"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )


# Monthly TPV and TPO from two streams ---------------------------------------

def start_monthly_tpv_tpo(spark: SparkSession, orders: StreamSource, items: StreamSource,
                          out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep monthly payment value and item rows current from two streams.

    A stream-stream join keeps both sides in Spark's state store, so an item
    arriving before or long after its order is counted exactly once.
    """
    dated = orders.read(spark).select(
        "order_id", F.year("created_at").alias("year"), F.month("created_at").alias("month"), "num_of_item"
    )
    sold = items.read(spark).select("order_id", "sale_price").join(dated, "order_id")

    def added(batch: DataFrame) -> DataFrame:
        return batch.groupBy("year", "month").agg(
            F.sum(F.col("sale_price") * F.col("num_of_item")).cast("decimal(38,2)").alias("tpv"),
            F.count(F.lit(1)).alias("tpo"),
        )

    return _start_slices(sold, f"{out}/result", checkpoint, available_now, change=added)


def read_monthly_tpv_tpo(spark: SparkSession, out: str) -> DataFrame:
    return read_newest_run(spark, f"{out}/result").groupBy("year", "month").agg(
        F.sum("tpv").cast("decimal(38,2)").alias("tpv"), F.sum("tpo").alias("tpo")
    )


# First-purchase cohorts (Spark state store, update mode) ---------------------

def start_first_purchase_cohorts(spark: SparkSession, source: StreamSource, out: str,
                                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each buyer's first order time and order count current.

    The per-user aggregate lives in Spark's state store; each micro-batch
    emits only the users it changed, which are upserted as a slice of the
    output table (read with ``read_first_purchase_cohorts``).
    """
    agg = (
        source.read(spark).filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("created_at").alias("first_order_at"), F.count(F.lit(1)).alias("orders"))
    )
    return _start_slices(agg, f"{out}/users", checkpoint, available_now, mode="update")


def read_first_purchase_cohorts(spark: SparkSession, out: str) -> DataFrame:
    slices = read_slices(spark, f"{out}/users")
    latest = latest_per_key(slices, ["user_id"], ["first_order_at", "orders"])
    return latest.select(
        "user_id", "first_order_at", month_label("first_order_at").alias("cohort_month"), "orders"
    )


# Stock on hand (Spark state store, update mode) ------------------------------

def start_stock_on_hand(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep units, unsold units and their cost per product current."""
    on_hand = F.col("sold_at").isNull()
    agg = source.read(spark).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(on_hand).alias("on_hand"),
        F.sum(F.when(on_hand, F.col("cost"))).cast("decimal(28,2)").alias("on_hand_cost"),
    )
    return _start_slices(agg, f"{out}/products", checkpoint, available_now, mode="update")


def read_stock_on_hand(spark: SparkSession, out: str) -> DataFrame:
    slices = read_slices(spark, f"{out}/products")
    latest = latest_per_key(slices, ["product_id"], ["units", "on_hand", "on_hand_cost"])
    return latest.withColumn(
        "sell_through", ((F.col("units") - F.col("on_hand")) / F.col("units")).cast("double")
    )


# RFM metrics ---------------------------------------------------------------

def start_rfm_metrics(spark: SparkSession, purchases: StreamSource, customers: DataFrame,
                      out: str, checkpoint: str, as_of: str = "2024-01-01",
                      available_now: bool = True) -> StreamingQuery:
    """Keep per-customer recency, frequency and money current.

    Streaming deduplication lets each (customer, order) pair through once, so
    orders whose lines arrive apart count once.  A batch writes what it adds to
    the customers it touches.
    """
    lines = purchases.read(spark).filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "order_date", "sales"
    )
    orders = lines.filter(F.col("order_id").isNotNull()).select("customer_id", "order_id").dropDuplicates()
    both = lines.select("customer_id", "order_date", "sales", F.lit(0).cast("bigint").alias("f"))
    both = both.unionByName(orders.select("customer_id", F.lit(1).cast("bigint").alias("f")), True)
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull())

    def added(batch: DataFrame) -> DataFrame:
        return batch.groupBy("customer_id").agg(
            days_since(F.max("order_date"), as_of).cast("int").alias("r"),
            F.sum("f").alias("f"),
            F.sum("sales").cast("decimal(28,2)").alias("m"),
        ).join(known, "customer_id", "left_semi")

    return _start_slices(both, f"{out}/metrics", checkpoint, available_now, change=added)


def read_rfm_metrics(spark: SparkSession, out: str) -> DataFrame:
    return read_newest_run(spark, f"{out}/metrics").groupBy("customer_id").agg(
        F.min("r").alias("r"), F.sum("f").alias("f"), F.sum("m").cast("decimal(28,2)").alias("m")
    )


# Clean table ingestion ------------------------------------------------------

def start_order_lines_ingest(spark: SparkSession, source: StreamSource, out: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Type and enrich arriving raw lines; append complete rows, quarantine the rest.

    Outlier treatment needs the whole table and is left to the batch job.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        loadable, quarantined = cleaning.split_loadable(batch)
        write_slice(loadable, f"{out}/clean", checkpoint, batch_id)
        write_slice(quarantined, f"{out}/quarantine", checkpoint, batch_id)

    writer = source.read(spark).writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_order_lines_ingest(spark: SparkSession, out: str) -> DataFrame:
    return read_slices(spark, f"{out}/clean").drop("_run", "_batch", "_written")


# Orders upsert keeping the most advanced lifecycle state ---------------------

_ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_orders"].fields]


def start_orders_upsert_latest(spark: SparkSession, source: StreamSource, out: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge arriving order rows into a curated table keyed by order_id.

    Each micro-batch writes, per order_id, its most advanced row (the latest
    of returned, delivered, shipped and created times; later arrival on ties)
    as a slice.  ``read_orders_upsert_latest`` resolves the slices to one row
    per order with the same rule, later batches counting as later arrivals.
    Within a batch, newer files arrive later, and so do later rows of a file.
    Writes are proportional to the batch, and merging the same rows again
    leaves the resolved table unchanged.
    """

    def best(batch: DataFrame) -> DataFrame:
        rows = batch.withColumn(
            "_latest", F.greatest("returned_at", "delivered_at", "shipped_at", "created_at")
        ).withColumn("_seq", F.monotonically_increasing_id())
        kept = F.struct(*_ORDER_COLUMNS, "_latest")
        return rows.groupBy("order_id").agg(
            F.max_by(kept, F.struct("_latest", "_arrival", "_seq")).alias("_r")
        ).select("_r.*")

    place = [f"_metadata.{c}" for c in ("file_modification_time", "file_path", "file_block_start")]
    arriving = source.read(spark).withColumn("_arrival", F.struct(*place))
    return _start_slices(arriving, f"{out}/orders", checkpoint, available_now, change=best)


def read_orders_upsert_latest(spark: SparkSession, out: str) -> DataFrame:
    slices = read_slices(spark, f"{out}/orders")
    best = slices.groupBy("order_id").agg(
        F.max_by(F.struct(*_ORDER_COLUMNS), F.struct("_latest", "_written")).alias("_r")
    )
    return best.select("_r.*")
