"""Joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_group(
    rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, spread: Column, parts: int = 1000
) -> DataFrame:
    """``rows`` and, as the struct ``group``, the one of ``groups`` with their ``key``, else null.

    ``key`` is text or binary in both and unique in ``groups``.  A group of
    ``size`` rows is hot if it holds at least one of ``parts`` equal shares of
    all ``total`` rows.  At most ``parts`` groups can be, so those are broadcast,
    and their rows are dealt by ``spread`` in the shuffle that joins the others.
    ``spread`` is any value that differs between most rows.
    """
    hot, whole = F.col(size) * parts >= total, F.struct(*groups.columns)
    large = groups.where(hot).select(F.col(key).alias("_hot_key"), whole.alias("_hot"))
    small = groups.where(~hot).select(F.col(key).cast("binary").alias("_group_key"), whole.alias("_group"))
    dealt = F.when(F.col("_hot").isNull(), F.col(key).cast("binary")).otherwise(
        F.concat(F.lit(b"spread "), spread.cast("string").cast("binary"))
    )
    return (
        rows.join(F.broadcast(large), F.col(key) == F.col("_hot_key"), "left")
        .withColumn("_dealt", dealt)
        .join(small, F.col("_dealt") == F.col("_group_key"), "left")
        .withColumn("group", F.coalesce("_hot", "_group"))
        .drop("_hot_key", "_hot", "_dealt", "_group_key", "_group")
    )
