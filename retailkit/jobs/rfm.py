"""Runners for the RFM jobs over customers, purchases and segment codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import rfm
from ..session import scratch_path
from ..sources.sinks import publish_named_table, publish_tables, read_published
from ..sources.tables import read_table, read_tables


def _metrics(spark: SparkSession, tables_dir: str, as_of: str = rfm.DEFAULT_AS_OF) -> DataFrame:
    customers, purchases = read_tables(spark, tables_dir, "rfm_customers", "rfm_purchases")
    return rfm.rfm_metrics(customers, purchases, as_of)


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir)


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_scores_from_metrics(_metrics(spark, tables_dir)).select(
        "customer_id", "r_score", "f_score", "m_score", "rfm_score"
    )


def approx_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.approx_rfm_scores(_metrics(spark, tables_dir))


def rfm_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segment_counts(
        rfm_scores(spark, tables_dir), read_table(spark, tables_dir, "segment_codes")
    )


def rfm_best_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_best_customers(rfm_scores(spark, tables_dir))


def rfm_customer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_customer_ranking(rfm_scores(spark, tables_dir))


def _segmented(spark: SparkSession, tables_dir: str, as_of: str = rfm.DEFAULT_AS_OF) -> DataFrame:
    customers, purchases, codes = read_tables(
        spark, tables_dir, "rfm_customers", "rfm_purchases", "segment_codes"
    )
    return rfm.rfm_customer_segments(customers, purchases, codes, as_of)


def publish_rfm_customer_segments(
    spark: SparkSession, tables_dir: str, target: str, as_of: str = rfm.DEFAULT_AS_OF
) -> DataFrame:
    """Publish the scored customers of ``as_of`` under ``target``; return them.

    Each scoring date has its own versions, so a rerun replaces what readers see
    of that date and leaves the other dates alone.
    """
    root = f"{target.rstrip('/')}/as_of={as_of}"
    publish_tables(spark, {"segments": _segmented(spark, tables_dir, as_of)}, root)
    return read_published(spark, root, "segments")


def rfm_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_rfm_customer_segments(
        spark, tables_dir, scratch_path(spark, "rfm_customer_segments")
    )


def rfm_segment_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segment_by_country(_segmented(spark, tables_dir))


def rfm_segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segment_profile(_segmented(spark, tables_dir))


def rfm_segment_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segment_revenue_share(_segmented(spark, tables_dir))


def rfm_segment_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, purchases, codes = read_tables(
        spark, tables_dir, "rfm_customers", "rfm_purchases", "segment_codes"
    )
    return rfm.rfm_segment_transitions(customers, purchases, codes)


def publish_rfm_segment_history(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Replace the table of segment periods by its name."""
    customers, purchases, codes = read_tables(
        spark, tables_dir, "rfm_customers", "rfm_purchases", "segment_codes"
    )
    return publish_named_table(rfm.rfm_segment_history(customers, purchases, codes), name)


def rfm_segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_rfm_segment_history(spark, tables_dir, "rfm_segment_history")


def customer_activation(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, purchases = read_tables(spark, tables_dir, "rfm_customers", "rfm_purchases")
    return rfm.customer_activation(customers, purchases)


def refunds_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, purchases = read_tables(spark, tables_dir, "rfm_customers", "rfm_purchases")
    return rfm.refunds_by_country(customers, purchases)
