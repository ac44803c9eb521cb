"""Incremental jobs: files arriving over several runs, stops and restarts.

The table is split into several files; the first half arrives, the job runs
until it has read everything available and stops, then the rest arrives and
the job restarts from its checkpoint.  The final result must equal the batch
result over all rows, and a further run with no new files must change nothing.
"""

import os

import pytest
from pyspark.sql import functions as F

from retailkit.plans import ecommerce, sql
from retailkit.sources.tables import read_table
from retailkit.streaming import jobs as sj

from .compare import canon_rows, duck


def _split(spark, tables, table, folder, parts=6):
    """Write ``table`` as ``parts`` files in file order (old rows first)."""
    df = read_table(spark, tables, table).withColumn("_part", F.floor(F.rand(11) * parts))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(paths, landing, upto):
    """Move the files of the first ``upto`` parts into the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(landing, f"{i}-{name}")):
                os.link(os.path.join(path, name), os.path.join(landing, f"{i}-{name}"))


def _source(landing, table):
    return sj.StreamSource(landing, table, max_files=1)


def _expected(data_root, name):
    return canon_rows(duck(os.path.join(data_root, "sf0.01")).execute(sql.load(name)).fetchall())


CASES = {
    "order_items_stream_dedup": ("shop_order_items", sj.start_order_items_dedup,
                                 sj.read_order_items_dedup),
    "order_items_upsert": ("shop_order_items", sj.start_order_items_upsert,
                           sj.read_order_items_upsert),
    "streaming_monthly_activity": ("shop_order_items", sj.start_monthly_activity,
                                   sj.read_monthly_activity),
    "streaming_first_purchase_cohorts": ("shop_orders", sj.start_first_purchase_cohorts,
                                         sj.read_first_purchase_cohorts),
    "streaming_stock_on_hand": ("stock_units", sj.start_stock_on_hand, sj.read_stock_on_hand),
    "orders_upsert_latest": ("shop_orders", sj.start_orders_upsert_latest,
                             sj.read_orders_upsert_latest),
    "ingest_order_lines_incremental": ("order_lines_raw", sj.start_order_lines_ingest,
                                       sj.read_order_lines_ingest),
}


def test_daily_category_revenue_counts_each_item_once(spark, sf01, data_root, scratch):
    paths = _split(spark, sf01, "shop_order_items", os.path.join(scratch, "p"))
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    products = read_table(spark, sf01, "shop_products")
    for upto in (3, 6):
        _land(paths, landing, upto)
        sj.start_daily_category_revenue(spark, _source(landing, "shop_order_items"), products,
                                        out, ckpt).awaitTermination()
    got = canon_rows(sj.read_daily_category_revenue(spark, out).collect())
    assert got == _expected(data_root, "streaming_daily_category_revenue")


def test_streams_read_tables_of_several_files(spark, sf01, scratch):
    from retailkit.jobs import shop, streams

    for table in ("stock_units", "shop_order_items"):
        whole = spark.read.parquet(f"{sf01}/{table}.parquet")
        whole.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
        whole.limit(5).write.parquet(f"{scratch}/{table}.parquet.old")
    found = streams.streaming_stock_on_hand(spark, scratch)
    assert found.count() == shop.stock_on_hand_by_product(spark, sf01).count() > 0
    ids = spark.read.parquet(f"{sf01}/shop_order_items.parquet").select("id").distinct().count()
    assert streams.order_items_stream_dedup(spark, scratch).count() == ids


def test_streams_refuse_a_missing_table(spark, scratch):
    from retailkit.jobs import streams

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.order_items_stream_dedup(spark, scratch)


def test_a_new_checkpoint_counts_as_later_arrival(spark, scratch):
    """Ties between runs go to the later one, and readers see its totals (rows made up here)."""
    schema = "order_id long, user_id long, status string, created_at timestamp_ntz"
    out = os.path.join(scratch, "out")
    for run in range(4):
        landing = os.path.join(scratch, f"landing{run}")
        rows = spark.createDataFrame([(1, 7, f"status {run}", None)] * (run + 1), schema)
        rows.withColumn("created_at", F.lit("2022-01-01").cast("timestamp_ntz")).write.parquet(landing)
        source = sj.StreamSource(landing, "shop_orders")
        for name, start in (("o", sj.start_orders_upsert_latest), ("u", sj.start_first_purchase_cohorts)):
            checkpoint = os.path.join(scratch, f"{name}{run}")
            start(spark, source, os.path.join(out, name), checkpoint).awaitTermination()
        order = sj.read_orders_upsert_latest(spark, os.path.join(out, "o")).first()
        buyer = sj.read_first_purchase_cohorts(spark, os.path.join(out, "u")).first()
        assert (order["status"], buyer["orders"]) == (f"status {run}", run + 1)


def test_a_batch_reads_nothing_that_earlier_ones_wrote(spark, sf01, scratch):
    """With the output of earlier batches out of reach, later ones still go on."""
    paths = _split(spark, sf01, "shop_order_items", os.path.join(scratch, "p"), parts=2)
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    for upto in (1, 2):
        _land(paths, landing, upto)
        # The same checkpoint with another folder each time.
        sj.start_monthly_activity(spark, _source(landing, "shop_order_items"), f"{scratch}/out{upto}", ckpt).awaitTermination()
    parts = [sj.read_monthly_activity(spark, f"{scratch}/out{n}") for n in (1, 2)]
    total = parts[0].unionByName(parts[1]).agg(F.sum("total_users"), F.sum("total_orders")).first()
    whole = ecommerce.monthly_activity(read_table(spark, sf01, "shop_order_items"))
    assert total == whole.agg(F.sum("total_users"), F.sum("total_orders")).first()
