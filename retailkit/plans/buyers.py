"""What buyers did and when: active buyers, the way to the second order, and order features.

A buyer may hold a large share of all orders.  Their rows are therefore summed per
day before anything runs over the buyer's whole history, so that a window holds at
most one row per day of a buyer, or the rows of one such day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ecommerce import distinct_items


def rolling_active_buyers(
    items: DataFrame, spans: tuple[int, ...] = (1, 7, 30), status: str = "completed"
) -> DataFrame:
    """Distinct buyers of the last 1, 7 and 30 days, for every day from the first to the last sale.

    A day's sale makes its buyer count for n days, or until they buy again, which
    starts anew.  Each day of a buyer thus adds one where it starts and takes one
    away where it ends, and running sums over the days count every buyer once; no
    row is repeated for all the days that it counts for.
    """
    bought = (
        items.filter((F.col("status") == status) & F.col("user_id").isNotNull())
        .select("user_id", F.to_date("created_at").alias("day"))
        .distinct()
        .withColumn("again", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))
    )

    def move(span: int, day: Column, change: int) -> Column:
        return F.struct(F.lit(span).alias("span"), day.alias("day"), F.lit(change).alias("change"))

    moves = [
        m for n in spans
        for m in (move(n, F.col("day"), 1), move(n, F.least(F.date_add("day", n), F.col("again")), -1))
    ]
    daily = bought.select(F.inline(F.array(*moves))).groupBy("day").agg(
        F.max(F.when(F.col("change") > 0, F.col("day"))).alias("_sale"),
        *[F.sum(F.when(F.col("span") == n, F.col("change")).otherwise(0)).alias(f"_{n}") for n in spans],
    )
    # From here on there is one row per date.
    upto = Window.orderBy("day")
    counted = daily.select(
        "day",
        F.date_sub(F.lead("day").over(upto), 1).alias("_until"),
        F.max("_sale").over(Window.partitionBy()).alias("_last"),
        *[F.sum(f"_{n}").over(upto).alias(f"buyers_{n}d") for n in spans],
    )
    days = F.explode(F.sequence("day", F.least("_until", "_last")))
    return counted.filter("day <= _last").select(days.alias("day"), *[f"buyers_{n}d" for n in spans])


def repeat_order_curve(orders: DataFrame) -> DataFrame:
    """Share of each year's new buyers who have ordered again by each day after their first order.

    Buyers without a second order are watched until the latest order of the table.
    They count as at risk up to then and not as lost afterwards (the Kaplan-Meier
    estimate), so recent buyers don't pull the share down.  There is a row for each
    day on which some of the year's buyers order again.
    """
    latest = orders.select(F.max(F.to_date("created_at"))).scalar()
    history = Window.partitionBy("user_id").orderBy("day")
    first = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumns({"again": F.lead("day").over(history), "nth": F.row_number().over(history)})
        .filter("nth = 1")
        .withColumn("again", F.when(F.col("orders") > 1, F.col("day")).otherwise(F.col("again")))
    )
    waits = first.groupBy(
        F.year("day").cast("int").alias("first_year"),
        F.datediff(F.coalesce("again", latest), F.col("day")).cast("int").alias("day"),
    ).agg(F.count(F.lit(1)).alias("buyers"), F.count("again").alias("reordered"))
    # One row per year and number of days.
    longest_first = Window.partitionBy("first_year").orderBy(F.desc("day"))
    shortest_first = Window.partitionBy("first_year").orderBy("day")
    still_one_order = F.product(1 - F.col("reordered") / F.col("at_risk")).over(shortest_first)
    return (
        waits.withColumn("at_risk", F.sum("buyers").over(longest_first))
        .filter("reordered > 0")
        .select("first_year", "day", "at_risk", "reordered", (1 - still_one_order).alias("reorder_share"))
    )


# What an event adds to a buyer's history.
_COUNTS = ("orders", "items", "spend", "returns")


def order_history_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """For every order of a known buyer, what was known of that buyer just before it.

    Earlier orders, their items, what those cost and how many had come back, each
    only if it happened before the order's own moment.  Nothing that is dated at
    that moment or later changes the row, and neither does any status.

    Orders, items and returns become dated events of the buyer.  What came before
    is the sum over the buyer's earlier days plus the sum over the earlier moments
    of the same day.
    """
    known = orders.filter(F.col("user_id").isNotNull()).select("order_id", "user_id", "created_at")

    def event(at: Column, orders: int = 0, items: int = 0, spend: Column | None = None, returns: int = 0) -> Column:
        money = F.lit(0) if spend is None else F.coalesce(spend, F.lit(0))
        return F.struct(
            at.alias("at"), F.lit(orders).alias("orders"), F.lit(items).alias("items"),
            money.cast("decimal(28,2)").alias("spend"), F.lit(returns).alias("returns"),
        )

    ordered = known.select("user_id", "order_id", F.inline(F.array(event(F.col("created_at"), orders=1))))
    # An item is known once both it and its order exist, and a return once its item is.
    bought = distinct_items(items.select("id", "order_id", "created_at", "returned_at", "sale_price")).select(
        "order_id", F.col("created_at").alias("_sold"), F.col("returned_at").alias("_back"), "sale_price"
    )
    sold = F.greatest("created_at", "_sold")
    returned = F.when(F.col("_back").isNotNull(), F.greatest(sold, F.col("_back")))
    item_events = (
        bought.join(known, "order_id")
        .select("user_id", F.lit(None).cast("bigint").alias("order_id"), F.inline(F.array(
            event(sold, items=1, spend=F.col("sale_price")), event(returned, returns=1),
        )))
        .filter(F.col("at").isNotNull())
    )
    events = ordered.unionByName(item_events).withColumn("day", F.to_date("at"))
    order_time = F.when(F.col("orders") > 0, F.col("at"))
    days_before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = (
        events.groupBy("user_id", "day")
        .agg(*[F.sum(n).alias(n) for n in _COUNTS], F.max(order_time).alias("last"))
        .select("user_id", "day", F.max("last").over(days_before).alias("_last"),
                *[F.sum(n).over(days_before).alias(f"_{n}") for n in _COUNTS])
    )

    def same_day(aggregate: str) -> Column:
        """``aggregate`` over the buyer's events of this day before this moment."""
        return F.expr(
            f"{aggregate} OVER (PARTITION BY user_id, day ORDER BY at"
            " RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
        )

    none = F.lit(0)
    before = {n: F.coalesce(f"_{n}", none) + F.coalesce(same_day(f"sum({n})"), none) for n in _COUNTS}
    last = F.coalesce(same_day("max(CASE WHEN orders > 0 THEN at END)"), "_last")
    return (
        events.join(earlier_days, ["user_id", "day"])
        .select("order_id", "user_id", F.col("at").alias("created_at"), last.alias("last"),
                *[before[n].alias(f"earlier_{n}") for n in _COUNTS])
        .filter(F.col("order_id").isNotNull())
        .select(
            "order_id", "user_id", "created_at", "earlier_orders",
            # Full days of 24 hours, whatever the session's time zone.
            F.extract(F.lit("DAY"), F.col("created_at") - F.col("last")).cast("bigint").alias("days_since_last"),
            "earlier_items", F.col("earlier_spend").cast("decimal(28,2)").alias("earlier_spend"), "earlier_returns",
        )
    )
