"""Runners that drive each incremental job over a folder of tables.

Each runner streams a table of the folder through its job until every
available file is processed, in a fresh folder under the checkpoint root, and
returns the job's final result.  The same ``start_*`` functions run
continuously against a landing folder in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources.tables import read_table
from ..streaming import jobs as sj


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def order_items_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "order_items_stream_dedup")
    _run(sj.start_order_items_dedup(
        spark, sj.table_source(tables_dir, "shop_order_items"), f"{root}/out", f"{root}/checkpoint"
    ))
    return sj.read_order_items_dedup(spark, f"{root}/out")


def order_items_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "order_items_upsert")
    _run(sj.start_order_items_upsert(
        spark, sj.table_source(tables_dir, "shop_order_items"), f"{root}/out", f"{root}/checkpoint"
    ))
    return sj.read_order_items_upsert(spark, f"{root}/out")


def streaming_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming_monthly_activity")
    _run(sj.start_monthly_activity(
        spark, sj.table_source(tables_dir, "shop_order_items"), f"{root}/out", f"{root}/checkpoint"
    ))
    return sj.read_monthly_activity(spark, f"{root}/out")


def streaming_daily_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming_daily_category_revenue")
    _run(sj.start_daily_category_revenue(
        spark, sj.table_source(tables_dir, "shop_order_items"),
        read_table(spark, tables_dir, "shop_products"), f"{root}/out", f"{root}/checkpoint",
    ))
    return sj.read_daily_category_revenue(spark, f"{root}/out")


def streaming_monthly_tpv_tpo(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming_monthly_tpv_tpo")
    _run(sj.start_monthly_tpv_tpo(
        spark, sj.table_source(tables_dir, "shop_orders"),
        sj.table_source(tables_dir, "shop_order_items"), f"{root}/out", f"{root}/checkpoint",
    ))
    return sj.read_monthly_tpv_tpo(spark, f"{root}/out")


def streaming_first_purchase_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming_first_purchase_cohorts")
    _run(sj.start_first_purchase_cohorts(
        spark, sj.table_source(tables_dir, "shop_orders"), f"{root}/out", f"{root}/checkpoint"
    ))
    return sj.read_first_purchase_cohorts(spark, f"{root}/out")


def streaming_stock_on_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming_stock_on_hand")
    _run(sj.start_stock_on_hand(
        spark, sj.table_source(tables_dir, "stock_units"), f"{root}/out", f"{root}/checkpoint"
    ))
    return sj.read_stock_on_hand(spark, f"{root}/out")


def rfm_metrics_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "rfm_metrics_incremental")
    _run(sj.start_rfm_metrics(
        spark, sj.table_source(tables_dir, "rfm_purchases"),
        read_table(spark, tables_dir, "rfm_customers"), f"{root}/out", f"{root}/checkpoint",
    ))
    return sj.read_rfm_metrics(spark, f"{root}/out")


def ingest_order_lines_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "ingest_order_lines_incremental")
    _run(sj.start_order_lines_ingest(
        spark, sj.table_source(tables_dir, "order_lines_raw"), f"{root}/out", f"{root}/checkpoint"
    ))
    return sj.read_order_lines_ingest(spark, f"{root}/out")


def orders_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "orders_upsert_latest")
    _run(sj.start_orders_upsert_latest(
        spark, sj.table_source(tables_dir, "shop_orders"), f"{root}/out", f"{root}/checkpoint"
    ))
    return sj.read_orders_upsert_latest(spark, f"{root}/out")
