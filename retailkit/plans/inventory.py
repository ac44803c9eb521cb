"""Stock over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# The last moment that a timestamp can hold, for units that are never sold.
FOREVER = "+294247-01-10 04:00:54.775807"


def stock_roll_forward(stock: DataFrame) -> DataFrame:
    """Monthly ledger per category: opening + received - sold = closing, and the closing cost.

    A unit is received in the month of ``created_at`` and leaves in that of
    ``sold_at``, or never.  Every category has a row for each month from the first
    to the last in the whole table, also where nothing moved.  Units are reduced
    to one row per category and month before anything else happens.
    """
    checkpoint_root(stock.sparkSession)
    received, sold = (F.trunc(F.to_date(c), "month") for c in ("created_at", "sold_at"))
    none, units, cost = F.lit(0).cast("bigint"), F.col("units"), F.col("cost")

    def move(month: str, arrived: Column, left: Column, value: Column) -> Column:
        return F.struct(
            F.col(month).alias("month"), arrived.alias("received"), left.alias("sold"), value.alias("cost")
        )

    moves = (
        stock.groupBy(F.col("product_category"), received.alias("came"), sold.alias("went"))
        .agg(F.count(F.lit(1)).alias("units"), F.sum("cost").alias("cost"))
        .select(
            "product_category",
            F.inline(F.array(move("came", units, none, cost), move("went", none, units, -cost))),
        )
        .filter(F.col("month").isNotNull())
        .groupBy("product_category", "month")
        .agg(F.sum("received").alias("received"), F.sum("sold").alias("sold"), F.sum("cost").alias("cost"))
        .checkpoint()
    )
    first, last = moves.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    calendar = moves.select("product_category").distinct().select(
        F.col("product_category").alias("_category"), F.explode(months).alias("_month")
    )
    same = F.col("_category").eqNullSafe(F.col("product_category")) & (F.col("_month") == F.col("month"))
    # One row per month: the window's groups are bounded by the calendar.
    upto = Window.partitionBy("_category").orderBy("_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    came, went = F.coalesce("received", none), F.coalesce("sold", none)
    closing = F.sum(came - went).over(upto)
    return calendar.join(moves, same, "left").select(
        F.date_format("_month", "yyyy-MM").alias("month_year"),
        F.col("_category").alias("product_category"),
        (closing - came + went).alias("opening"),
        came.alias("received"),
        went.alias("sold"),
        closing.alias("closing"),
        F.coalesce(F.sum("cost").over(upto), F.lit(0)).cast("decimal(28,2)").alias("closing_cost"),
    )


def stockout_periods(stock: DataFrame) -> DataFrame:
    """Every period in which a product had no unit in stock: out_from, back_at, days_out.

    A unit is in stock from ``created_at`` until just before ``sold_at``, or for
    good.  Time before a product's first unit doesn't count, a period that still
    lasts has NULL in ``back_at``, and there is none where a unit arrives at the
    moment the last one leaves.

    A period begins where all units that came so far are gone before the next comes.
    That is found in two steps, over months and then within each month, so that no
    task holds all units of a product with very many.  Months that earlier units
    outlast are left out of the second step.
    """
    forever = F.lit(FOREVER).cast("timestamp_ntz")
    units = (
        stock.filter("sold_at is null or sold_at > created_at")
        .select(
            "product_id", F.trunc(F.to_date("created_at"), "month").alias("month"), "created_at",
            F.coalesce("sold_at", forever).alias("gone_at"),
        )
        # Asked for by the join below: filtered here, both uses of the units share one shuffle.
        .filter("product_id is not null and month is not null")
        .repartition("product_id", "month")
    )
    months = Window.partitionBy("product_id").orderBy("month")
    edges = units.groupBy("product_id", "month").agg(
        F.min("created_at").alias("_first"), F.max("gone_at").alias("_last")
    ).select(
        "product_id", "month",
        F.max("_last").over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.lead("_first").over(months).alias("_next_month"),
    ).filter(F.col("_before").isNull() | (F.col("_before") < F.coalesce("_next_month", forever)))
    within = Window.partitionBy("product_id", "month").orderBy("created_at")
    periods = (
        units.join(edges, ["product_id", "month"])
        .select(
            "product_id",
            F.greatest("_before", F.max("gone_at").over(within)).alias("out_from"),
            F.coalesce(F.lead("created_at").over(within), "_next_month").alias("back_at"),
        )
        .filter(F.col("out_from") < F.coalesce("back_at", forever))
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("out_from"), F.col("back_at")) / 1e6
    return periods.select("product_id", "out_from", "back_at", (seconds / 86400).alias("days_out"))
