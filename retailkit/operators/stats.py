"""Whole-table statistics: exact and approximate percentiles, box-plot fences.

``exact_percentiles`` uses Spark's exact ``percentile`` aggregate: each task
keeps a count per distinct value of its rows (a map-side histogram) and the
final merge holds one entry per distinct value.  That suits measures such as
quantities, whose distinct values stay bounded however many rows there are.
For columns where nearly every row is distinct, ``method="brackets"`` and
``grouped_percentiles`` narrow each position down to a small range of values
first and put only those in order, without any single-task merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .joins import with_group


def exact_percentiles(
    df: DataFrame, col: str, ps: list[float], names: list[str], method: str = "histogram"
) -> DataFrame:
    """One row with the exact percentiles of ``col`` as doubles.

    Interpolates linearly at position p·(n−1) of the sorted non-NULL values,
    repeats counted (PostgreSQL's ``percentile_cont``).
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if method == "histogram":
        return values.agg(*[F.percentile("v", F.lit(p)).alias(n) for p, n in zip(ps, names)])
    if method != "brackets":
        raise ValueError(f"unknown method {method}")
    found = grouped_percentiles(values, [], "v", ps)
    return found.agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in zip(ps, names)])


def grouped_percentiles(
    df: DataFrame, keys: list[str], col: str, ps: list[float], accuracy: int = 1000
) -> DataFrame:
    """Exact percentiles of ``col`` per group: ``*keys, p, n, value``, as doubles.

    Interpolates linearly at position p·(n−1) of a group's sorted non-NULL
    values, repeats counted; ``n`` is their number.  Groups without values have
    no rows, and NULL is a key like any other.

    No task holds all values of a group, however many are distinct: a first pass
    brackets each position between two approximate percentiles, a second counts
    the values below the bracket, and only those inside, at most about 6 in
    ``accuracy``, are put in order, one entry per distinct value.  Groups of up
    to 100 times ``accuracy`` values are put in order whole.
    """
    checkpoint_root(df.sparkSession)
    key = F.concat_ws("|", *[F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("-")) for k in keys])
    values = df.select(
        *[F.col(k) for k in keys], key.alias("_key"), F.col(col).cast("double").alias("_v")
    ).filter(F.col("_v").isNotNull()).checkpoint()
    # The summary's rank is off by n / accuracy at most; twice that is left on either side.
    margin = 2 / accuracy
    edges = [min(max(p + side, 0.0), 1.0) for p in ps for side in (-margin, margin)]
    groups = values.groupBy("_key").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.first(k).alias(k) for k in keys],
        F.percentile_approx("_v", edges, accuracy).alias("_edges"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )

    def bracket(k: int, p: float) -> Column:
        """Where the value at ``p`` lies; the whole range in small groups and near its ends."""
        position, small = F.lit(p) * (F.col("n") - 1), F.col("n") <= 100 * accuracy
        return F.struct(
            F.lit(p).alias("p"),
            position.alias("at"),
            F.when(small | F.lit(p <= margin), F.col("_min")).otherwise(F.col("_edges")[2 * k]).alias("low"),
            F.when(small | F.lit(p >= 1 - margin), F.col("_max")).otherwise(F.col("_edges")[2 * k + 1]).alias("high"),
        )

    brackets = F.array(*[bracket(k, p) for k, p in enumerate(ps)])
    groups = groups.select("_key", *keys, "n", brackets.alias("brackets")).checkpoint()
    total = groups.agg(F.sum("n")).first()[0] or 0
    placed = with_group(values.select("_key", "_v"), groups, "_key", "n", total, F.xxhash64("_v"))
    # One row per value and bracket it isn't above: below it (only counted) or inside.
    parts = placed.select("_key", "_v", F.explode("group.brackets").alias("b")).filter("_v <= b.high")
    inside = F.when(F.col("_v") >= F.col("b.low"), F.col("_v"))
    counts = parts.groupBy("_key", F.col("b.p").alias("p"), F.col("b.at").alias("at"), inside.alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    order = Window.partitionBy("_key", "p").orderBy(F.asc_nulls_first("v"))
    after = F.sum("c").over(order)
    places = counts.select("_key", "p", "at", "v", (after - F.col("c")).alias("begin"), after.alias("end"))

    def value_at(position: Column) -> Column:
        found = F.max(F.when((F.col("begin") <= position) & (position < F.col("end")), F.col("v")))
        return F.coalesce(found, F.raise_error(F.lit("a percentile lies outside its bracket; raise accuracy")))

    low, high = value_at(F.floor("at")), value_at(F.ceil("at"))
    found = places.groupBy("_key", "p", "at").agg(low.alias("low"), high.alias("high"))
    share = F.col("at") - F.floor("at")
    return found.join(groups.select("_key", *keys, "n"), "_key").select(
        *keys, "p", "n", (F.col("low") + share * (F.col("high") - F.col("low"))).alias("value")
    )


def approx_percentiles(
    df: DataFrame, col: str, ps: list[float], names: list[str], accuracy: int = 10000
) -> DataFrame:
    """One row of approximate percentiles (values present in the data).

    Spark's Greenwald-Khanna summary guarantees a rank error of at most
    n / ``accuracy``; the default 10000 gives 0.01% of the rows.
    """
    q = F.percentile_approx(F.col(col).cast("double"), list(ps), accuracy)
    return df.agg(q.alias("_q")).select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def iqr_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """From a one-row frame of ``q1`` and ``q3`` add ``iqr`` and the fences."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_bound"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_bound"),
    )


def mean_and_stddev(df: DataFrame, col: str) -> DataFrame:
    """One row: mean and sample standard deviation (n−1) of ``col`` as doubles."""
    c = F.col(col).cast("double")
    return df.agg(F.avg(c).alias("avg"), F.stddev_samp(c).alias("stddev"))
