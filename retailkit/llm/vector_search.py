"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is summarised by the mean and deviation of its segments, at first few
and long, then more and shorter ones.  Two summaries give a lower bound of the
distance between their vectors, which is an upper bound of the inner product.
A candidate whose bound falls below a query's k-th best score is out; only the
survivors of all resolutions are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailkit.session import checkpoint_root

_TOP = "query_id long, vec_id long, score long"


def summarise(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of ``segments`` parts: their product bounds inner products."""
    edges = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    sizes = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / sizes
    centred = vectors - np.repeat(means, sizes, axis=1)
    spread = np.sqrt(np.add.reduceat(centred**2, edges[:-1], axis=1))
    return np.hstack([means * np.sqrt(sizes), spread])


def _resolutions(width: int) -> list[int]:
    """Numbers of segments from coarse to fine: 4, 16, ... while segments have 4 parts or more."""
    steps = [1]
    while steps[-1] * 16 <= width:
        steps.append(steps[-1] * 4)
    return steps[1:] or steps


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two whole-number matrices."""
    largest = [float(np.abs(m).max(initial=0)) for m in (left, right)]
    if largest[0] * largest[1] * left.shape[1] < 2**53:  # doubles are exact, and faster
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
    rows_at_once: int = 2048,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of each query's k best ``vectors``, ties to the smaller id.

    Vectors hold whole numbers.  A vector with the query's own id is no match.
    """
    levels = _resolutions(queries.shape[1])
    asked = [summarise(queries.astype(float), s) for s in levels]
    floor = np.full(len(queries), -np.inf)
    rows, found, scores = (np.empty(0, np.int64) for _ in range(3))
    for begin in range(0, len(vectors), rows_at_once):
        block = slice(begin, begin + rows_at_once)
        held, alive = vectors[block], query_ids[:, None] != ids[None, block]
        # Resolution by resolution, for the queries and vectors that still have a partner.
        for level, segments in enumerate(levels):
            i, j = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            bound = asked[level][i] @ summarise(held[j].astype(float), segments).T
            slack = 1e-9 * np.abs(bound).max(initial=0) + 1e-6
            alive[np.ix_(i, j)] &= bound >= floor[i, None] - slack
        i, j = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        if not len(i):
            continue
        exact = _products(queries[i], held[j])
        part = alive[np.ix_(i, j)] & (exact >= floor[i, None])
        if len(j) > k:  # only scores that reach the k-th best of this block
            lowest = np.iinfo(np.int64).min
            kth = -np.partition(-np.where(part, exact, lowest + 1), k - 1, axis=1)[:, k - 1]
            part &= exact >= kth[:, None]
        a, b = np.nonzero(part)
        rows = np.concatenate([rows, i[a]])
        found = np.concatenate([found, ids[block][j[b]]])
        scores = np.concatenate([scores, exact[a, b]])
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        rows, found, scores = (x[place < k] for x in (rows, found, scores))
        full = np.flatnonzero(np.bincount(rows, minlength=len(queries)) == k)
        floor[full] = scores[np.searchsorted(rows, full, "right") - 1]
    return rows, found, scores


def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    block_rows: int = 8192,
    query_block: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, over all vectors.

    Both inputs hold an id and an array of whole numbers.  Returns ``query_id,
    rank, vec_id, score``; fewer rows where there are fewer others, ties go to
    the smaller id.  A query is never matched with its own id, rows without an
    id or with a null vector or component take no part, vectors are compared
    only with vectors of equal length, and of rows that share an id the smallest
    vector counts.  Every block of queries meets every block of vectors in a
    task of its own, so memory per task is bounded whatever the sizes.
    """

    def prepared(df: DataFrame, id_name: str, vector_name: str) -> DataFrame:
        whole = F.col(vector_name).cast("array<bigint>")
        return (
            df.select(F.col(id_name).cast("long").alias("id"), whole.alias("v"))
            .where("id is not null and size(v) > 0 and not exists(v, x -> x is null)")
            .groupBy("id")
            .agg(F.min("v").alias("v"))
        )

    checkpoint_root(vectors.sparkSession)
    base, asked = prepared(vectors, id_col, vector_col), prepared(queries, id_col, vector_col)
    asked = asked.checkpoint()
    query_blocks = max(1, -(-asked.count() // query_block))
    base = base.checkpoint()
    vector_blocks = max(1, -(-base.count() // block_rows))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select(
            F.size("v").alias("width"),
            F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
            "id",
            "v",
        )

    def match(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        query_ids = asked["id"].to_numpy()
        rows, ids, scores = best_matches(
            query_ids, np.stack(asked["v"]), held["id"].to_numpy(), np.stack(held["v"]), k
        )
        return pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids, "score": scores})

    cell = ["width", "query_block", "vector_block"]
    matches = (
        dealt(asked, "query_block", query_blocks, "vector_block", vector_blocks)
        .groupBy(*cell)
        .cogroup(
            dealt(base, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*cell)
        )
        .applyInPandas(match, _TOP)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def quantised(vector: str = "embedding", scale: int = 256) -> Column:
    """Whole numbers ``floor(scale * x)`` of a vector; null if a component isn't a finite number."""
    wide = F.col(vector).cast("array<double>")
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(wide, lambda x: F.floor(x * F.lit(float(scale)))))
