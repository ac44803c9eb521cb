"""Monthly cohorts: first-purchase months, activity matrix, retention and churn.

``cohort_base`` joins orders, items, users and products and keeps one row per
(order, product, item count).  The keep-first choice is a grouped aggregate
(map-side combined) rather than a window.  Each buyer's first purchase is a
grouped minimum joined back, so a buyer with very many purchases never lands
in one window partition.  Distinct buyers per (cohort, month) use Spark's
distinct aggregation, which first shuffles on (group, buyer) and so splits a
large cohort across tasks.  The matrix is a conditional pivot over the small
activity table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_label, month_number_since, percent_label
from ..operators.distinct import approx_distinct
from ..operators.table_ops import conditional_pivot
from .ecommerce import distinct_items

PERIODS = 13


def cohort_base(orders: DataFrame, items: DataFrame, users: DataFrame, products: DataFrame
                ) -> DataFrame:
    """Deduplicated purchases with a known buyer.

    Items join their order on order_id and user_id, the user must exist and
    the product must exist; num_of_item must be positive.  Per (order_id,
    product_id, num_of_item) the earliest order time wins, then the smallest
    sale_price with NULL smallest.  All rows of a group share the order's
    time and buyer, so the winner is the group's smallest price.
    """
    o = orders.filter(F.col("user_id").isNotNull() & (F.col("num_of_item") > 0)).select(
        "order_id", "user_id", "num_of_item", "created_at"
    )
    i = items.filter(F.col("user_id").isNotNull()).select(
        "order_id", "user_id", "product_id", "sale_price"
    )
    joined = (
        o.join(i, ["order_id", "user_id"])
        .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    )
    return joined.groupBy("order_id", "product_id", "num_of_item").agg(
        F.min("user_id").alias("user_id"),
        F.when(F.count_if(F.col("sale_price").isNull()) > 0, F.lit(None))
        .otherwise(F.min("sale_price")).cast("decimal(18,2)").alias("sale_price"),
        F.min("created_at").alias("created_at"),
    )


def cohort_index(base: DataFrame, as_written: bool = False) -> DataFrame:
    """Label purchases with the buyer's cohort month and the month number since.

    ``cohort_date`` is the 'yyyy-MM' of the buyer's first purchase (of the
    purchase itself when ``as_written``); ``index`` counts calendar months
    from the first purchase, starting at 1.
    """
    first = base.groupBy("user_id").agg(F.min("created_at").alias("_first"))
    joined = base.join(first, "user_id")
    label_of = "created_at" if as_written else "_first"
    return joined.select(
        "user_id", "sale_price", "created_at",
        month_label(label_of).alias("cohort_date"),
        month_number_since("created_at", "_first").cast("int").alias("index"),
    )


def cohort_activity(indexed: DataFrame) -> DataFrame:
    """Distinct buyers and revenue per cohort and month number."""
    return indexed.groupBy("cohort_date", "index").agg(
        F.countDistinct("user_id").alias("cnt"),
        F.sum("sale_price").cast("decimal(28,2)").alias("revenue"),
    )


def approx_cohort_activity(indexed: DataFrame) -> DataFrame:
    """As ``cohort_activity`` with approximate distinct buyers (exact when small)."""
    return indexed.groupBy("cohort_date", "index").agg(
        approx_distinct("user_id").alias("cnt"),
        F.sum("sale_price").cast("decimal(28,2)").alias("revenue"),
    )


def cohort_matrix(activity: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Active buyers in months 1..periods as columns m1..mN; empty cells are 0."""
    names = [f"m{i}" for i in range(1, periods + 1)]
    wide = conditional_pivot(
        activity, ["cohort_date"], "index", "cnt", list(range(1, periods + 1)), names
    )
    return wide.select("cohort_date", *[F.col(n).cast("bigint") for n in names])


def _shares(matrix: DataFrame, churn: bool, periods: int) -> DataFrame:
    m1 = F.col("m1").cast("decimal(20,0)")
    cols = []
    for i in range(1, periods + 1):
        share = F.try_divide(F.col(f"m{i}").cast("decimal(20,0)") * 100, m1)
        value = (F.lit(100) - share) if churn else share
        cols.append(percent_label(value).alias(f"m{i}"))
    return matrix.select("cohort_date", *cols)


def cohort_retention(matrix: DataFrame, periods: int = PERIODS) -> DataFrame:
    """100·mN/m1 rounded to 2 as labels; NULL when m1 is 0."""
    return _shares(matrix, churn=False, periods=periods)


def cohort_churn(matrix: DataFrame, periods: int = PERIODS) -> DataFrame:
    """100 − 100·mN/m1, rounded after subtracting, as labels; NULL when m1 is 0."""
    return _shares(matrix, churn=True, periods=periods)


def cohort_revenue_per_user(activity: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Cumulative revenue per cohort member over months 1..periods present.

    A cohort's members are the buyers of its month 1.
    """
    # A cohort has at most ``periods`` rows here, so each window partition is tiny.
    cohort = Window.partitionBy("cohort_date")
    so_far = cohort.orderBy("index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = F.max(F.when(F.col("index") == 1, F.col("cnt"))).over(cohort)
    cumulative = activity.filter(F.col("index").between(1, periods)).select(
        "cohort_date",
        "index",
        F.sum("revenue").over(so_far).cast("decimal(28,2)").alias("cumulative_revenue"),
        members.cast("decimal(20,0)").alias("_members"),
    )
    per_user = F.try_divide(F.col("cumulative_revenue").cast("decimal(20,2)"), F.col("_members"))
    return cumulative.select(
        "cohort_date",
        "index",
        "cumulative_revenue",
        F.round(per_user, 2).cast("decimal(28,2)").alias("revenue_per_user"),
    )


def cohort_revenue_retention(activity: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Revenue of months 1..periods as a percent of the cohort's first-month revenue.

    Labels have two decimals then '%'; NULL when the first month has no revenue.
    """
    names = [f"m{i}" for i in range(1, periods + 1)]
    revenue = activity.withColumn("_rev", F.coalesce("revenue", F.lit(0)))
    wide = conditional_pivot(
        revenue, ["cohort_date"], "index", "_rev", list(range(1, periods + 1)), names
    )
    m1 = F.col("m1").cast("decimal(20,2)")
    return wide.select(
        "cohort_date",
        *[
            percent_label(
                F.try_divide(F.col(n).cast("decimal(20,2)") * 100, F.when(m1 != 0, m1))
            ).alias(n)
            for n in names
        ],
    )


def cohort_basket_size(orders: DataFrame) -> DataFrame:
    """Buyers, orders and items per order by cohort month and month number.

    A buyer's cohort is the month of their first order (any status); the
    month number counts calendar months from it, starting at 1.  Items per
    order average ``num_of_item`` over the orders that state it (0 counts,
    NULL does not).  Orders are first reduced to one row per (buyer, month)
    with map-side partial aggregation, so the first-month window runs over
    rows that the calendar bounds per buyer, even for a buyer with very many
    orders.
    """
    per_month = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", F.trunc(F.to_date("created_at"), "month").alias("_month"))
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("num_of_item").alias("_items"),
            F.count("num_of_item").alias("_stated"),
        )
    )
    first = F.min("_month").over(Window.partitionBy("user_id"))
    labelled = per_month.withColumn("_first", first)
    return labelled.groupBy(
        month_label("_first").alias("cohort_month"),
        month_number_since(F.col("_month"), F.col("_first")).cast("int").alias("month_number"),
    ).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.try_divide(F.sum("_items").cast("double"), F.sum("_stated").cast("double"))
        .alias("items_per_order"),
    )


def cohort_category_mix(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue and buyers per product category, cohort month and month number.

    A buyer's cohort is the month of their first order (any status); an
    item's month number counts calendar months from it, starting at 1.
    Completed items (status exactly 'completed', each id once) with a buyer
    who has an order are reduced to one row per (buyer, product, month)
    map-side before they meet the catalogue, then to one row per (buyer,
    category, month) before they meet the buyers' first orders, so
    ``buyers`` is a plain count and a buyer with very many items is
    collapsed before any shuffle.
    """
    first = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("created_at").alias("_first"))
    )
    month = F.trunc(F.to_date("created_at"), "month")
    per_product = (
        distinct_items(
            items.filter((F.col("status") == F.lit("completed")) & F.col("user_id").isNotNull())
            .select("id", "user_id", "product_id", "created_at", "sale_price")
        )
        .groupBy("user_id", "product_id", month.alias("_month"))
        .agg(F.sum("sale_price").alias("_revenue"))
    )
    per_category = (
        per_product.join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
        .groupBy("user_id", "category", "_month")
        .agg(F.sum("_revenue").alias("_revenue"))
    )
    return (
        per_category.join(first, "user_id")
        .groupBy(
            month_label("_first").alias("cohort_month"),
            month_number_since(F.col("_month"), F.col("_first")).cast("int").alias("month_number"),
            "category",
        )
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("_revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )


def cohort_traffic_source_retention(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers and retention per traffic source, cohort month and month number.

    A buyer is active in a month when they place any order in it; their
    cohort is their first such month and the month number counts calendar
    months from it, starting at 1.  The traffic source is the user's; buyers
    missing from the users table form the NULL source.  ``retention`` is the
    month's active buyers over the cohort's size (its month 1).  Orders are
    first reduced to one row per (buyer, month), so the first-month window
    and the user lookup see rows that the calendar bounds per buyer; the
    cohort size is a window over the few (source, cohort) rows.
    """
    active = (
        orders.filter(F.col("user_id").isNotNull())
        .select("user_id", F.trunc(F.to_date("created_at"), "month").alias("_month"))
        .distinct()
        .withColumn("_first", F.min("_month").over(Window.partitionBy("user_id")))
    )
    sources = users.select(F.col("id").alias("user_id"), "traffic_source")
    counted = (
        active.join(sources, "user_id", "left")
        .groupBy(
            "traffic_source",
            month_label("_first").alias("cohort_month"),
            month_number_since(F.col("_month"), F.col("_first")).cast("int").alias("month_number"),
        )
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    size = F.max(F.when(F.col("month_number") == 1, F.col("buyers"))).over(
        Window.partitionBy("traffic_source", "cohort_month")
    )
    return counted.withColumn("retention", (F.col("buyers") / size).cast("double"))
