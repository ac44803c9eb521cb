"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Alternates large-star and small-star steps: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of rounds grows with the logarithm of the longest path, no step
    gathers a node's neighbours in one row, and each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())

    pairs = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
        .checkpoint()
    )
    state = summary(pairs)
    while state[0]:
        both = pairs.select(F.explode(F.array(
            F.struct(F.col("hi").alias("node"), F.col("lo").alias("other")),
            F.struct(F.col("lo").alias("node"), F.col("hi").alias("other")),
        )).alias("e")).select("e.*")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        stars = (
            both.join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("hi"), F.col("least").alias("lo"))
            .distinct()
            .checkpoint()
        )
        least = stars.groupBy("hi").agg(F.min("lo").alias("least"))
        pairs = (
            stars.join(least, "hi")
            .select(F.explode(F.array(
                F.struct("hi", F.col("least").alias("lo")),
                F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")),
            )).alias("e"))
            .select("e.*")
            .where("hi <> lo")
            .distinct()
            .checkpoint()
        )
        before, state = state, summary(pairs)
        if state == before:
            break
    centers = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(centers)
