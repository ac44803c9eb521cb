"""Ranking operators: top-k per group, keep-first deduplication, exact global ranks and ntile.

Per-group ranks use Spark windows, which Catalyst turns into a
``WindowGroupLimit`` before the shuffle when the rank is filtered.  A global
ntile cannot be a window without a partition key (that moves every row into
one task), so ``global_ntile`` computes exact row positions with a range
partition, per-partition counts and a broadcast of the (bounded, one row per
partition) offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .joins import with_group


def _order(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_per_group(
    df: DataFrame,
    keys: list[str],
    order: list,
    k: int = 1,
    method: str = "row_number",
    rank_col: str = "rank",
    keep_rank: bool = False,
) -> DataFrame:
    """Rows ranked at most ``k`` within each group of ``keys``.

    ``method`` is ``row_number`` (exactly k winners, ties broken by the full
    ``order``), ``rank`` (ties share a rank, gaps follow) or ``dense_rank``.
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    ranked = df.withColumn(rank_col, fn().over(w)).filter(F.col(rank_col) <= k)
    return ranked if keep_rank else ranked.drop(rank_col)


def dedup_keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first in ``order`` (deterministic, unlike dropDuplicates)."""
    return top_per_group(df, keys, order, k=1, method="row_number", rank_col="_rn")


def global_positions(
    df: DataFrame, order: list, pos_col: str = "_pos", num_partitions: int | None = None
) -> tuple[DataFrame, Column]:
    """Exact 0-based position of every row in a total ``order``.

    The order must be total (end it with a unique key).  Rows are range
    partitioned on the full order, so a value shared by a third of all rows is
    still split across tasks, then sorted within partitions; the position is
    the row's index in its partition plus the number of rows in all earlier
    partitions.  The partitioned frame is checkpointed so that the counts and
    the rows come from one evaluation (range bounds are sampled).  Returns the
    frame with ``pos_col`` and a column holding the total row count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _order(order)
    placed = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        # Row index within the partition: the low 33 bits of the increasing id.
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition: a proven bound, so the broadcast is safe.
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_total"),
    )
    out = (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + F.col("_idx"))
        .drop("_part", "_idx", "_offset")
    )
    return out, F.col("_total")


def ntile_from_position(pos: Column, total: Column, n: int) -> Column:
    """NTILE bucket (1..n) of a 0-based position among ``total`` rows.

    With q, m = divmod(total, n), the first m buckets hold q + 1 rows and the
    rest q rows, as SQL's NTILE does.
    """
    q = (total / F.lit(n)).cast("long")
    m = total - q * n
    big = m * (q + 1)
    return F.when(pos < big, (pos / (q + 1)).cast("long") + 1).otherwise(
        F.when(q > 0, m + ((pos - big) / F.greatest(q, F.lit(1))).cast("long") + 1)
    ).cast("int")


def global_ntile(df: DataFrame, n: int, order: list, out_col: str) -> DataFrame:
    """Add ``out_col`` = NTILE(n) over the whole frame in the total ``order``.

    Equal to ``F.ntile(n).over(Window.orderBy(*order))`` but runs on every
    executor instead of a single task.
    """
    placed, total = global_positions(df, order)
    return placed.withColumn(out_col, ntile_from_position(F.col("_pos"), total, n)).drop(
        "_pos", "_total"
    )


def grouped_ntile(
    df: DataFrame, n: int, group: str, order: list | dict[str, str], out_col: str = "tile", blocks: int = 1000
) -> DataFrame:
    """Add ``out_col`` = NTILE(n) within each ``group``, for few groups too large for one task each.

    Equal to ``F.ntile(n).over(Window.partitionBy(group).orderBy(*order))``.  The
    groups, such as months, must be few: each gives a row to broadcast.

    ``order`` may instead map the names of several columns to add to columns of
    places: whole numbers from 0 on that differ within each group.  So rows that
    count in many groups can be put in order once, before they are repeated.

    The rows stay where they are.  They are counted per group and block of places,
    and only the blocks in which a bucket begins are put in order, to find its first
    place.  ``df`` is read three times for that.
    """
    checkpoint_root(df.sparkSession)
    columns, places = df.columns, order
    if not isinstance(order, dict):
        df, places = global_positions(df, order, "_place")[0], {out_col: "_place"}
    width = df.agg(F.greatest(F.lit(0), *map(F.max, places.values()))).first()[0] // blocks + 1
    rows = df.unpivot(F.col(group).alias("_group"), [*places.values()], "_order", "_at").withColumn(
        "_block", F.floor(F.col("_at") / width)
    )
    whole = Window.partitionBy("_group", "_order")
    size, until = F.sum("_rows").over(whole), F.sum("_rows").over(whole.orderBy("_block"))
    # Buckets 1 to n begin after so many rows of their group; the first ones hold one row more.
    begin = F.expr(f"_k * (_size div {n}) + least(_k, _size % {n})")
    begins = (
        rows.groupBy("_group", "_order", "_block").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumns({"_size": size, "_until": until})
        .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        .withColumns({"_begin": begin, "_before": F.col("_until") - F.col("_rows")})
        .filter("_before <= _begin and _begin < _until")
        .selectExpr("_group as _g", "_order", "_block", "_k", "_begin - _before as _skip")
    )
    nth = F.row_number().over(Window.partitionBy("_group", "_order", "_k").orderBy("_at"))
    firsts = (
        rows.join(F.broadcast(begins), ["_order", "_block"]).filter(F.col("_group").eqNullSafe(F.col("_g")))
        .withColumn("_nth", nth)
        .filter("_nth = _skip + 1")
        .groupBy("_group")
        .agg(*[
            F.max(F.when((F.col("_order") == place) & (F.col("_k") == k), F.col("_at"))).alias(f"_{place}{k}")
            for place in places.values() for k in range(n)
        ])
        .checkpoint()
    )

    def bucket(place: str) -> Column:
        return sum((F.when(F.col(place) >= F.col(f"_{place}{k}"), 1).otherwise(0) for k in range(1, n)), F.lit(1))

    return df.join(F.broadcast(firsts), F.col(group).eqNullSafe(F.col("_group"))).select(
        *columns, *[bucket(place).alias(name) for name, place in places.items()]
    )


def global_dense_rank(
    df: DataFrame, value: str, out_col: str = "rank", descending: bool = True
) -> DataFrame:
    """Add ``out_col`` = DENSE_RANK() over the whole frame ordered by ``value``.

    Equal values share a rank and no number is left out; NULL ranks as the
    smallest value.  Only the distinct values are put in order, range
    partitioned over all tasks, and each takes its rank back to its rows; a
    value that many rows share doesn't meet them in one task.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(value).cast("string")), F.lit("null"))
    values = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    placed, _ = global_positions(values, [order], "_place")
    ranks = placed.select(key.alias("_value"), "_rows", (F.col("_place") + 1).cast("int").alias("_rank"))
    total = ranks.agg(F.sum("_rows")).first()[0] or 0
    ranked = with_group(
        df.withColumn("_value", key), ranks, "_value", "_rows", total, F.xxhash64(*df.columns)
    )
    return ranked.select(*df.columns, F.col("group._rank").alias(out_col))
