"""Whitening of embeddings: components without correlation and with unit variance.

Many embeddings are copies of each other, so each distinct vector is fitted and
whitened once: it counts as often as it occurs (or once, by choice) in the
covariance, a product of centred matrices that tasks add up in parts, and its
whitened components are joined back to all its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.operators.joins import with_group
from retailkit.session import scratch_path

_LARGEST = 2**40  # keeps sums of the components within 64 bits


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _added_up(
    vectors: DataFrame, width: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, kind: str
) -> np.ndarray:
    """The sum over all batches of the ``size`` numbers that ``part(matrix, weights)`` gives.

    Each task sends one array of that size, whatever its number of rows.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(_matrix(batch.column(0), width), batch.column(1).to_numpy())
        if np.ndim(total):
            cells = np.arange(size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total)], ["cell", "value"])

    rows = vectors.mapInArrow(each, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value")).collect()
    sums = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for cell, value in rows:
        sums[cell] = value
    return sums


def covariance(vectors: DataFrame, width: int, total: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of ``vectors(vector, weight)`` with divisor ``total``, centred before multiplying."""

    def product(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return ((centred * weights[:, None]).T @ centred).ravel()

    return _added_up(vectors, width, product, width * width, "double").reshape(width, width) / total


@dataclass
class Whitening:
    """A fitted whitening: ``(x - sums / total) @ axes / sqrt(variances)``."""

    total: int
    sums: np.ndarray  # whole numbers
    axes: np.ndarray  # (width, components), unit vectors
    variances: np.ndarray
    explained: np.ndarray  # shares of the whole variance

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.total

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.mean) @ self.axes / np.sqrt(self.variances)

    def deviations(self, matrix: np.ndarray) -> list[int | None]:
        """Exact squared distances ``sum((total * x - sums)**2)``; None beyond 64 bits."""
        # About a whole number near the mean, products of the small rests stay exact.
        middle = np.round(self.mean).astype(np.int64)
        near, rest = matrix - middle, self.sums - self.total * middle
        largest = float(np.abs(near).max(initial=0))
        if largest * max(largest, self.total) * matrix.shape[1] >= 2**62:  # whole numbers of any size
            near, rest = near.astype(object), rest.astype(object)
        squares, mixed = (near * near).sum(axis=1).tolist(), (near @ rest).tolist()
        last = sum(int(r) ** 2 for r in rest.tolist())
        exact = (self.total**2 * a - 2 * self.total * b + last for a, b in zip(squares, mixed))
        return [d if d < 2**63 else None for d in exact]


def fit(vectors: DataFrame, width: int, components: int) -> Whitening | None:
    """Learn from ``vectors(vector, weight)``; None without vectors.

    Components without variance, as far as doubles can tell, are left out.
    """
    total = vectors.agg(F.sum("weight")).first()[0]
    if not total:
        return None
    sums = _added_up(vectors, width, lambda m, w: w @ m, width, "long")
    spread = covariance(vectors, width, total, sums / total)
    variances, axes = np.linalg.eigh(spread)
    whole = np.trace(spread)
    kept = [k for k in np.argsort(-variances, kind="stable")[:components] if variances[k] > 1e-12 * whole]
    return Whitening(total, sums, axes[:, kept], variances[kept], variances[kept] / (whole or 1))


def whiten(
    vectors: DataFrame,
    components: int = 8,
    count_copies: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Every vector's first ``components`` whitened components, one row each.

    Vectors are arrays of whole numbers, so that copies are equal exactly.
    Returns ``id, component, n, deviation, whitened, explained, identity_error``:
    components count from 1 by falling variance, ``n`` is the number of vectors
    fitted, ``deviation`` the exact ``sum((n * x - sums)**2)`` (null beyond 64
    bits), ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of all whitened vectors is from
    the identity.  ``count_copies=False`` fits each distinct vector once.

    Null and empty vectors, and those with a null component or one of 2**40 or
    more, take no part; nor do vectors of another length than most.  Repeated
    rows and ids give rows each.  Components without variance have no rows, so
    there are none for a single vector.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<bigint>").alias("vector")
    ).where("size(vector) > 0").where(
        ~F.exists("vector", lambda x: x.isNull() | (x >= _LARGEST) | (x <= -_LARGEST))
    )
    # Parquet stores the repeated small numbers in a fraction of their size.
    distinct = scratch_path(spark, "distinct-vectors")
    rows.groupBy("vector").agg(F.count(F.lit(1)).alias("copies")).write.parquet(distinct)
    found = spark.read.parquet(distinct)
    widths = found.groupBy(F.size("vector").alias("width")).agg(F.sum("copies").alias("n"))
    most = widths.orderBy(F.desc("n"), F.desc("width")).first()
    width, size = (most.width, most.n) if most else (1, 0)
    found = found.where(F.size("vector") == width)
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    weighted = found.select("vector", weight.alias("weight"))
    model = fit(weighted, width, components)
    count = len(model.variances) if model else 0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not model:
                continue
            matrix = _matrix(batch.column(0), width)
            white = model.apply(matrix)
            ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * count)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(ends, pa.array(white.ravel())),
                    batch.column(1),
                    batch.column(2),
                    batch.column(3),
                    pa.array(model.deviations(matrix), pa.int64()),
                ],
                ["whitened", "weight", "copies", "key", "deviation"],
            )

    path = scratch_path(spark, "whitened-vectors")
    key = F.unhex(F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256))
    found.select("vector", weight.alias("weight"), "copies", key.alias("key")).mapInArrow(
        apply, "whitened array<double>, weight long, copies long, key binary, deviation long"
    ).write.parquet(path)
    whitened = spark.read.parquet(path)
    error = 0.0
    if count:
        pairs = whitened.select("whitened", "weight")
        mean = _added_up(pairs, count, lambda m, w: w @ m, count, "double") / model.total
        error = float(np.abs(covariance(pairs, count, model.total, mean) - np.eye(count)).max())

    keyed = rows.where(F.size("vector") == width).select("id", key.alias("key"))
    joined = with_group(keyed, whitened.drop("weight"), "key", "copies", size, F.xxhash64("id"))
    shares = F.array(*[F.lit(float(share)) for share in (model.explained if model else [])])
    return joined.select(
        "id", F.col("group.deviation").alias("deviation"), F.posexplode("group.whitened").alias("k", "whitened")
    ).select(
        "id",
        (F.col("k") + 1).alias("component"),
        F.lit(model.total if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares.cast("array<double>"), "k").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
