"""E-commerce reports over users, orders, order items, products and stock units.

Scale notes, applied throughout:

- Item tables are pre-aggregated to (month, product) or (order) grain before
  they meet a dimension, so joins see far fewer rows than the fact table and
  a hot product is collapsed by map-side partial aggregation.
- Dimension sides are not hinted: adaptive execution broadcasts them when
  their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
  falls back to a sort-merge join (with skew splitting) otherwise.
- Per-group extremes (youngest, oldest) come from a grouped aggregate joined
  back, not a window over a whole gender, so no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import day_start, month_label, month_start, round_half_up
from ..operators.distinct import approx_distinct
from ..operators.ranking import top_per_group


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def completed_items_in_range(
    items: DataFrame, status: str = "completed", start: str = "2019-01-01", end: str = "2022-04-30"
) -> DataFrame:
    """Items with exactly ``status`` created between start and end midnight, inclusive."""
    return items.filter(
        (F.col("status") == F.lit(status)) & F.col("created_at").between(_ts(start), _ts(end))
    )


def monthly_activity(items: DataFrame, status: str = "completed", start: str = "2019-01-01",
                     end: str = "2022-04-30") -> DataFrame:
    """Distinct buyers and item rows (not distinct orders) per 'yyyy-MM' month."""
    return (
        completed_items_in_range(items, status, start, end)
        .groupBy(month_label("created_at").alias("month_year"))
        .agg(
            F.countDistinct("user_id").alias("total_users"),
            F.count("order_id").alias("total_orders"),
        )
    )


def monthly_aov(items: DataFrame, status: str = "completed", start: str = "2019-01-01",
                end: str = "2022-04-30") -> DataFrame:
    """Distinct buyers and average order value (sales over distinct orders) per month."""
    per_order = (
        completed_items_in_range(items, status, start, end)
        .groupBy(month_label("created_at").alias("month_year"), "order_id", "user_id")
        .agg(F.sum("sale_price").alias("sales"))
    )
    per_month = per_order.groupBy("month_year").agg(
        F.countDistinct("user_id").alias("distinct_users"),
        F.sum("sales").alias("sales"),
        F.countDistinct("order_id").alias("orders"),
    )
    aov = F.try_divide(
        F.col("sales").cast("decimal(20,2)"), F.col("orders").cast("decimal(20,0)")
    )
    return per_month.select(
        "month_year", "distinct_users",
        round_half_up(aov, 6).cast("decimal(38,6)").alias("average_order_value"),
    )


def age_extremes(users: DataFrame) -> DataFrame:
    """Youngest and oldest users of each gender, with the size of each group.

    NULL gender is its own group; NULL age sorts smallest, so NULL-age users
    are a gender's youngest when it has any.  A user can carry both tags.
    """
    # Few (gender, age) pairs exist, so the extremes come from a small table.
    ages = users.groupBy("gender", "age").agg(F.count(F.lit(1)).alias("count"))
    extremes = ages.groupBy("gender").agg(
        F.min(F.struct("age", "count")).alias("youngest"),
        F.max(F.struct("age", "count")).alias("oldest"),
    )
    tags = extremes.select(
        F.col("gender").alias("_g"),
        F.explode(F.array(*[
            F.struct(F.lit(tag).alias("tag"), F.col(f"{tag}.age").alias("_a"), F.col(f"{tag}.count"))
            for tag in ("youngest", "oldest")
        ])).alias("_e"),
    ).select("_g", "_e.*")
    return users.join(
        tags, F.col("gender").eqNullSafe(F.col("_g")) & F.col("age").eqNullSafe(F.col("_a"))
    ).select("first_name", "last_name", "gender", "age", "tag", "count")


def product_cost_per_product(stock: DataFrame) -> DataFrame:
    """One row per product: smallest non-NULL name, mean unit cost rounded to 2."""
    return stock.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"),
        round_half_up(F.avg("cost"), 2).cast("decimal(18,2)").alias("unit_cost"),
    )


def top_products_by_profit(items: DataFrame, stock: DataFrame, k: int = 5) -> DataFrame:
    """Products at the k highest profit levels (dense rank) of each month.

    Every item row (all statuses) is costed at its product's mean stock cost;
    profit sums sale price minus cost, so a NULL price adds cost only.
    """
    per_month = items.groupBy(
        month_start("created_at").alias("month_year"), "product_id"
    ).agg(
        F.sum("sale_price").alias("_price_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("sale_price").alias("_priced"),
    )
    costed = per_month.join(product_cost_per_product(stock), "product_id").select(
        "month_year", "product_id", "product_name",
        F.col("_price_sum").cast("decimal(28,2)").alias("sales"),
        (F.col("unit_cost") * F.col("_rows")).cast("decimal(28,2)").alias("cost"),
        (F.col("_price_sum") - F.col("unit_cost") * F.col("_priced")).cast("decimal(28,2)")
        .alias("profit"),
    )
    return _rank_profit(costed, k)


def _rank_profit(costed: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(
        costed, ["month_year"], [F.col("profit").desc_nulls_last()], k=k, method="dense_rank",
        rank_col="rank_per_month", keep_rank=True,
    )
    return ranked.select(
        "month_year", "product_id", "product_name", "sales", "cost", "profit",
        F.col("rank_per_month").cast("int"),
    )


def top_products_by_profit_as_written(items: DataFrame, stock: DataFrame, k: int = 5) -> DataFrame:
    """The monthly top-k profit report with each item paired with every stock unit.

    Totals equal those of the item × unit join on product_id, grouped by month,
    product and the unit's product name, but no pair is produced: per group,
    sales = price sum × units, cost = unit cost sum × item rows and profit =
    price sum × units − unit cost sum × priced item rows.
    """
    item_side = items.groupBy(month_start("created_at").alias("month_year"), "product_id").agg(
        F.sum("sale_price").alias("_price_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("sale_price").alias("_priced"),
    )
    unit_side = stock.groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("_units"), F.sum("cost").alias("_cost_sum")
    )
    paired = item_side.join(unit_side, "product_id").select(
        "month_year", "product_id", "product_name",
        (F.col("_price_sum") * F.col("_units")).cast("decimal(28,2)").alias("sales"),
        (F.col("_cost_sum") * F.col("_rows")).cast("decimal(28,2)").alias("cost"),
        F.when(
            F.col("_priced") > 0,
            F.col("_price_sum") * F.col("_units") - F.col("_cost_sum") * F.col("_priced"),
        ).cast("decimal(28,2)").alias("profit"),
    )
    return _rank_profit(paired, k)


def trailing_category_revenue(
    items: DataFrame, orders: DataFrame, products: DataFrame, as_of: str = "2022-04-15",
    days: int = 90,
) -> DataFrame:
    """Daily revenue per category for orders created in [as_of − days, as_of] (midnights).

    Sorted by day and category.  Daily, not cumulative.
    """
    end = _ts(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    window_orders = orders.filter(F.col("created_at").between(start, end)).select(
        "order_id", day_start("created_at").alias("dates")
    )
    # The date filter reaches the orders scan; the filtered orders then prune
    # the item scan through the join (broadcast or runtime filter).
    joined = (
        items.select("order_id", "product_id", "sale_price")
        .join(window_orders, "order_id")
        .join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
    )
    return (
        joined.groupBy("dates", F.col("category").alias("product_categories"))
        .agg(round_half_up(F.sum("sale_price"), 2).cast("decimal(28,2)").alias("revenue"))
        .orderBy("dates", "product_categories")
    )


def daily_category_revenue_to_date(trailing: DataFrame) -> DataFrame:
    """Add each category's running revenue up to and including the day."""
    w = (
        Window.partitionBy("product_categories")
        .orderBy("dates")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return trailing.withColumn(
        "cumulative_revenue", F.sum("revenue").over(w).cast("decimal(28,2)")
    )


def _items_by_month_product(items: DataFrame) -> DataFrame:
    return items.groupBy(month_label("created_at").alias("month_year"), "product_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("sale_price").alias("_price_sum"),
        F.count("sale_price").alias("_priced"),
    )


def category_monthly_profit(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows, sales, cost and profit per month and category.

    Cost is the product cost once per item row; profit subtracts only the
    cost of rows with a sale price.
    """
    prod = products.select(F.col("id").alias("product_id"), "category", "cost")
    joined = _items_by_month_product(items).join(prod, "product_id")
    return joined.groupBy("month_year", "category").agg(
        F.sum("_rows").alias("items"),
        F.sum("_price_sum").cast("decimal(28,2)").alias("sales"),
        F.sum(F.col("cost") * F.col("_rows")).cast("decimal(28,2)").alias("cost"),
        F.sum(F.col("_price_sum") - F.col("cost") * F.col("_priced"))
        .cast("decimal(28,2)").alias("profit"),
    )


def category_revenue_share(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of the month's completed revenue.

    Revenue is the sum of sale prices of completed items (status exactly
    'completed'), each item id counted once since repeated rows of an id are
    copies of one delivery; the month is the item's created_at month.  Rows
    are aggregated per (month, product) before the product join and per
    (month, category) before the month totals, so the window that spreads a
    month's total over its categories sees one row per category.  ``share`` is
    NULL when the month has no priced revenue.
    """
    completed = distinct_items(
        items.filter(F.col("status") == F.lit("completed"))
        .select("id", "product_id", "created_at", "sale_price")
    )
    per_product = completed.groupBy(
        month_label("created_at").alias("month_year"), "product_id"
    ).agg(F.sum("sale_price").alias("_revenue"))
    prod = products.select(F.col("id").alias("product_id"), "category")
    per_category = (
        per_product.join(prod, "product_id")
        .groupBy("month_year", "category")
        .agg(F.sum("_revenue").cast("decimal(28,2)").alias("revenue"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month_year")).cast("double")
    return per_category.select(
        "month_year", "category", "revenue",
        F.try_divide(F.col("revenue").cast("double"), month_total).alias("share"),
    )


def brand_revenue_by_department(items: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue and distinct buyers per product brand, department and month.

    Completed means status exactly 'completed'; each item id counts once.  The
    month is the item's created_at month.  Items are first reduced to one row
    per (month, product, buyer), which keeps buyer identity for the distinct
    count while map-side aggregation collapses a hot product; only those rows
    meet the catalogue.  Brands of one department are compared side by side,
    so each row also carries the brand's share of its department's revenue
    that month (NULL when the department has no priced revenue).
    """
    completed = distinct_items(
        items.filter(F.col("status") == F.lit("completed"))
        .select("id", "user_id", "product_id", "created_at", "sale_price")
    )
    per_buyer = completed.groupBy(
        month_label("created_at").alias("month_year"), "product_id", "user_id"
    ).agg(F.sum("sale_price").alias("_revenue"))
    prod = products.select(F.col("id").alias("product_id"), "brand", "department")
    per_brand = (
        per_buyer.join(prod, "product_id")
        .groupBy("month_year", "department", "brand")
        .agg(
            F.sum("_revenue").cast("decimal(28,2)").alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )
    dept_total = F.sum("revenue").over(Window.partitionBy("month_year", "department"))
    return per_brand.select(
        "month_year", "department", "brand", "revenue", "buyers",
        F.try_divide(F.col("revenue").cast("double"), dept_total.cast("double"))
        .alias("department_share"),
    )


def brand_repeat_buyers(items: DataFrame, products: DataFrame) -> DataFrame:
    """Buyers of each brand and the share who bought it again in another order.

    Completed items (status exactly 'completed', each id once) with a buyer
    meet the catalogue on product id; a repeat buyer of a brand has completed
    items of it in at least two orders.  The distinct order count per (brand,
    buyer) is combined map-side and shuffles on (brand, buyer, order), so a
    dominant brand or buyer still spreads over many tasks.
    """
    bought = distinct_items(
        items.filter((F.col("status") == F.lit("completed")) & F.col("user_id").isNotNull())
        .select("id", "user_id", "product_id", "order_id")
    )
    prod = products.select(F.col("id").alias("product_id"), "brand")
    per_buyer = (
        bought.join(prod, "product_id")
        .groupBy("brand", "user_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return per_buyer.groupBy("brand").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_orders") > 1).alias("repeat_buyers"),
    ).withColumn("repeat_share", (F.col("repeat_buyers") / F.col("buyers")).cast("double"))


def distribution_center_fulfilment(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Mean hours from order placement to item shipment per distribution center and month.

    An item ships from the distribution center of its product; the clock
    starts at its order's created_at and the month is that order's month.
    Each item id counts once; items not yet shipped count towards ``items``
    but not the mean.  Items join orders on order_id (a sort-merge join whose
    skewed partitions adaptive execution splits), are reduced to one row per
    (month, product) and only then meet the catalogue.
    """
    hour_us = F.lit(3_600_000_000.0)
    item_rows = distinct_items(items.select("id", "order_id", "product_id", "shipped_at"))
    placed = orders.select("order_id", F.col("created_at").alias("_placed"))
    timed = item_rows.join(placed, "order_id").select(
        month_label("_placed").alias("month_year"),
        "product_id",
        "shipped_at",
        (F.timestamp_diff("MICROSECOND", F.col("_placed"), F.col("shipped_at")) / hour_us)
        .alias("_hours"),
    )
    per_product = timed.groupBy("month_year", "product_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.count("shipped_at").alias("_shipped"),
        F.sum("_hours").alias("_hours"),
    )
    prod = products.select(F.col("id").alias("product_id"), "distribution_center_id")
    return (
        per_product.join(prod, "product_id")
        .groupBy("distribution_center_id", "month_year")
        .agg(
            F.sum("_items").alias("items"),
            F.sum("_shipped").alias("shipped"),
            F.try_divide(F.sum("_hours"), F.sum("_shipped").cast("double"))
            .alias("hours_to_ship"),
        )
    )


def category_price_bands(items: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue products, completed items and revenue per category and price quartile.

    Cut points are the exact quartiles (linear interpolation) of retail price
    over the category's catalogue products, each product once; a product is
    in band 1 up to and including the first quartile, band 2 up to the
    median, band 3 up to the third quartile and band 4 above.  The quartile
    aggregate keeps one count per distinct price of a category, which the
    catalogue bounds.  Completed items (status exactly 'completed', each id
    once) are reduced to one row per product before they meet the catalogue;
    bands without sales show 0 items and NULL revenue.
    """
    price = F.col("retail_price").cast("double")
    cuts = products.groupBy("category").agg(
        F.percentile(price, F.lit(0.25)).alias("_q1"),
        F.percentile(price, F.lit(0.5)).alias("_q2"),
        F.percentile(price, F.lit(0.75)).alias("_q3"),
    )
    band = (
        F.when(price <= F.col("_q1"), 1)
        .when(price <= F.col("_q2"), 2)
        .when(price <= F.col("_q3"), 3)
        .otherwise(4)
    )
    banded = products.join(cuts, "category").select(
        F.col("id").alias("product_id"), "category", band.alias("price_band")
    )
    sold = (
        distinct_items(
            items.filter(F.col("status") == F.lit("completed"))
            .select("id", "product_id", "sale_price")
        )
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_items"), F.sum("sale_price").alias("_revenue"))
    )
    return (
        banded.join(sold, "product_id", "left")
        .groupBy("category", "price_band")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("items"),
            F.sum("_revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )


def stock_on_hand_by_product(stock: DataFrame) -> DataFrame:
    """Units, unsold units, their cost and the sell-through share per product."""
    on_hand = F.col("sold_at").isNull()
    agg = stock.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(on_hand).alias("on_hand"),
        F.sum(F.when(on_hand, F.col("cost"))).cast("decimal(28,2)").alias("on_hand_cost"),
    )
    return agg.withColumn(
        "sell_through",
        ((F.col("units") - F.col("on_hand")) / F.col("units")).cast("double"),
    )


def stock_days_to_sell(stock: DataFrame) -> DataFrame:
    """Units stocked per category and month, how many sold and how fast.

    The month is that of the unit's ``created_at`` (when it was stocked).
    ``avg_days_to_sell`` averages the days from stocking to sale over the
    sold units (NULL when none sold); ``sell_through`` is sold over stocked
    units.  One grouped aggregate, combined map-side, so the result is as
    small as categories × months however many units there are.
    """
    sold = F.col("sold_at").isNotNull()
    day_us = F.lit(86_400_000_000.0)
    days = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("sold_at")) / day_us
    return (
        stock.groupBy("product_category", month_label("created_at").alias("month_year"))
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count_if(sold).alias("sold_units"),
            F.avg(days).alias("avg_days_to_sell"),
        )
        .withColumn("sell_through", (F.col("sold_units") / F.col("units")).cast("double"))
    )


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per item id; repeated deliveries of an id are exact copies."""
    return items.dropDuplicates(["id"])


def _returns(items: DataFrame, products: DataFrame, by: list[str]) -> DataFrame:
    """Distinct items, returned items and their share per month and the product's columns ``by``."""
    per_month_product = (
        distinct_items(items)
        .groupBy(month_label("created_at").alias("month_year"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            F.count_if(F.col("status") == F.lit("returned")).alias("_returned"),
        )
    )
    prod = products.select(F.col("id").alias("product_id"), *by)
    return (
        per_month_product.join(prod, "product_id")
        .groupBy("month_year", *by)
        .agg(F.sum("_items").alias("items"), F.sum("_returned").alias("returned"))
        .withColumn("return_rate", (F.col("returned") / F.col("items")).cast("double"))
    )


def returns_rate_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct items, returned items and their share per month of sale and category."""
    return _returns(items, products, ["category"])


def returns_by_distribution_center(items: DataFrame, products: DataFrame) -> DataFrame:
    """As ``returns_rate_by_category``, told apart by the product's distribution center."""
    return _returns(items, products, ["category", "distribution_center_id"])


def revenue_by_gender_age_band(items: DataFrame, users: DataFrame) -> DataFrame:
    """Completed-item buyers, items and revenue per gender and ten-year age band."""
    completed = distinct_items(items.filter(F.col("status") == F.lit("completed")))
    per_user = completed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("sale_price").alias("_revenue")
    )
    people = users.select(
        F.col("id").alias("user_id"), "gender",
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
    )
    return (
        per_user.join(people, "user_id")
        .groupBy("gender", "age_band")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("_items").alias("items"),
            F.sum("_revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )


def top_products_by_revenue_per_category(
    items: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Products ranked at most k (with gaps for ties) by completed revenue per category."""
    completed = distinct_items(items.filter(F.col("status") == F.lit("completed")))
    per_product = completed.groupBy("product_id").agg(
        F.sum("sale_price").alias("revenue"), F.count(F.lit(1)).alias("items")
    )
    prod = products.select(F.col("id").alias("product_id"), "category")
    joined = per_product.join(prod, "product_id")
    ranked = top_per_group(
        joined, ["category"], [F.col("revenue").desc_nulls_last()], k=k, method="rank",
        keep_rank=True,
    )
    return ranked.select(
        "category", "product_id", F.col("revenue").cast("decimal(28,2)"), "items",
        F.col("rank").cast("int"),
    )


def customer_order_summary(users: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One profile row per user: orders, distinct items, spend, first and last order."""
    buyer_orders = orders.filter(F.col("user_id").isNotNull())
    per_user_orders = buyer_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    kept = ~F.col("status").isin("cancelled", "returned")
    per_order_items = distinct_items(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(F.when(kept, F.col("sale_price"))).alias("_spend"),
    )
    per_user_items = (
        per_order_items.join(buyer_orders.select("order_id", "user_id"), "order_id")
        .groupBy("user_id")
        .agg(F.sum("_items").alias("items"), F.sum("_spend").alias("spend"))
    )
    return (
        users.select(F.col("id").alias("user_id"))
        .join(per_user_orders, "user_id", "left")
        .join(per_user_items, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
            F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend"),
            "first_order_at", "last_order_at",
            month_label("first_order_at").alias("cohort_month"),
        )
    )


def monthly_new_vs_returning_users(orders: DataFrame) -> DataFrame:
    """Per month: first-time buyers, returning buyers and orders."""
    user_month = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", month_label("created_at").alias("month_year"))
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    # One row per user and month, so a user's partition is bounded by the calendar.
    first = user_month.withColumn(
        "_first", F.min("month_year").over(Window.partitionBy("user_id"))
    )
    is_new = F.col("month_year") == F.col("_first")
    return first.groupBy("month_year").agg(
        F.count_if(is_new).alias("new_users"),
        F.count_if(~is_new).alias("returning_users"),
        F.sum("_orders").cast("bigint").alias("orders"),
    )


def _active_buyer_months(orders: DataFrame) -> DataFrame:
    """One row per buyer and month with any order (map-side combined)."""
    return (
        orders.filter(F.col("user_id").isNotNull())
        .select("user_id", F.trunc(F.to_date("created_at"), "month").alias("_month"))
        .distinct()
    )


def _buyer_lifecycle(active: DataFrame, keys: list[str]) -> DataFrame:
    """Lifecycle counts per ``keys`` and month from (user_id, _month, *keys) rows.

    ``keys`` must be constant per buyer (a user attribute), so a churn booked
    against the following month carries the same keys.
    """
    month = F.col("_month")
    by_buyer = Window.partitionBy("user_id").orderBy("_month")
    steps = active.select(
        "user_id", "_month", *keys,
        F.lag("_month").over(by_buyer).alias("_prev"),
        F.lead("_month").over(by_buyer).alias("_next"),
    )
    prev = F.col("_prev")
    nxt = F.col("_next")
    last_month = F.add_months(month, -1)
    next_month = F.add_months(month, 1)
    # Each buyer-month row says how the buyer entered this month and, when
    # they are gone the month after, a churn booked against that month: one
    # pass over the rows, exploded into at most two events.
    entry = (F.when(prev.isNull(), F.lit("new"))
             .when(prev == last_month, F.lit("retained"))
             .otherwise(F.lit("reactivated")))
    leaves = nxt.isNull() | (nxt > next_month)
    events = steps.select(
        *keys,
        F.explode(
            F.array_compact(
                F.array(
                    F.struct(month.alias("_month"), entry.alias("_kind")),
                    F.when(leaves, F.struct(next_month.alias("_month"), F.lit("churned").alias("_kind"))),
                )
            )
        ).alias("_event"),
    ).select(*keys, "_event._month", "_event._kind")
    kind = F.col("_kind")
    return (
        events.groupBy(*keys, "_month")
        .agg(
            F.count_if(kind != F.lit("churned")).alias("active_buyers"),
            F.count_if(kind == F.lit("new")).alias("new_buyers"),
            F.count_if(kind == F.lit("retained")).alias("retained_buyers"),
            F.count_if(kind == F.lit("reactivated")).alias("reactivated_buyers"),
            F.count_if(kind == F.lit("churned")).alias("churned_buyers"),
        )
        .filter(F.col("active_buyers") > 0)
        .select(*keys, month_label("_month").alias("month_year"), "active_buyers", "new_buyers",
                "retained_buyers", "reactivated_buyers", "churned_buyers")
    )


def monthly_buyer_lifecycle(orders: DataFrame) -> DataFrame:
    """Per month: new, retained, reactivated and churned buyers (growth accounting).

    A buyer is active in a month when they place any order with a user in it.
    An active buyer is new in their first month, retained when they were also
    active the calendar month before, and reactivated otherwise.  A buyer
    active in a month and not in the next one counts as churned in that next
    month.  Rows are the months with at least one active buyer.

    Orders are first reduced to one row per buyer and month (map-side, so a
    buyer with very many orders is collapsed before the shuffle); the
    previous and next active month come from windows over those rows, which
    the calendar bounds per buyer.
    """
    return _buyer_lifecycle(_active_buyer_months(orders), [])


def monthly_buyer_lifecycle_by_country(orders: DataFrame, users: DataFrame) -> DataFrame:
    """``monthly_buyer_lifecycle`` per country of the buyer.

    The country is the user's; buyers missing from the users table form the
    NULL country.  Rows are the (country, month) pairs with an active buyer.
    The users meet the buyer-month rows, not the orders.
    """
    countries = users.select(F.col("id").alias("user_id"), "country")
    active = _active_buyer_months(orders).join(countries, "user_id", "left")
    return _buyer_lifecycle(active, ["country"])


def basket_size_by_month(items: DataFrame, status: str = "completed") -> DataFrame:
    """Orders, items and items per order per month, with single- and multi-item orders.

    Items with status exactly ``status`` count once per id.  An order's month
    is that of its earliest such item.  Items are reduced to one row per
    order (map-side partial aggregation collapses a very large order before
    the shuffle), then orders to one row per month.
    """
    per_order = (
        distinct_items(items.filter(F.col("status") == F.lit(status))
                       .select("id", "order_id", "created_at"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_items"), F.min("created_at").alias("_at"))
    )
    return per_order.groupBy(month_label("_at").alias("month_year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_items").cast("bigint").alias("items"),
        F.avg("_items").alias("items_per_order"),
        F.count_if(F.col("_items") == 1).alias("single_item_orders"),
        F.count_if(F.col("_items") > 1).alias("multi_item_orders"),
    )


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Orders per status and month of creation, and each status's share of the month.

    Shows how many orders of a month were completed, shipped, still
    processing, cancelled or returned.  The month total is a window over the
    grouped rows (a handful of statuses per month).
    """
    per_status = orders.groupBy(month_label("created_at").alias("month_year"), "status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    month_total = F.sum("orders").over(Window.partitionBy("month_year"))
    return per_status.select(
        "month_year", "status", "orders",
        (F.col("orders") / month_total).cast("double").alias("share"),
    )


def order_status_by_traffic_source(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per traffic source of the buyer and status, and each status's share.

    Shows whether some acquisition channels bring more cancellations or
    returns.  Orders without a user are left out; orders of users missing
    from the users table form the NULL source.  Orders are reduced to one row
    per (user, status) map-side before they meet the users, so a user with
    very many orders is collapsed before the shuffle; the source total is a
    window over the few (source, status) rows.
    """
    per_user = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "status")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    sources = users.select(F.col("id").alias("user_id"), "traffic_source")
    per_status = (
        per_user.join(sources, "user_id", "left")
        .groupBy("traffic_source", "status")
        .agg(F.sum("_orders").cast("bigint").alias("orders"))
    )
    total = F.sum("orders").over(Window.partitionBy("traffic_source"))
    return per_status.withColumn("share", (F.col("orders") / total).cast("double"))


def traffic_source_conversion(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users per traffic source and signup month, and the share who became buyers.

    A buyer is a user with at least one order of status exactly 'completed',
    at any time.  Completed orders are reduced to one row per buyer (map-side
    aggregation collapses a user with very many orders) before they meet the
    users, so the join pairs one row per user on each side.
    """
    buyers = (
        orders.filter((F.col("status") == F.lit("completed")) & F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.lit(True).alias("_buyer"))
    )
    return (
        users.select("id", "traffic_source", month_label("created_at").alias("signup_month"))
        .join(buyers, "id", "left")
        .groupBy("traffic_source", "signup_month")
        .agg(F.count(F.lit(1)).alias("users"), F.count("_buyer").alias("buyers"))
        .withColumn("conversion", (F.col("buyers") / F.col("users")).cast("double"))
    )


def repeat_buyer_interval(orders: DataFrame) -> DataFrame:
    """Per first-order month: buyers, repeat buyers and mean days between their orders.

    Every placed order with a user counts, whatever its status.  A buyer's
    mean gap between consecutive orders is (last − first) / (orders − 1),
    so it comes from one grouped aggregate per buyer (min, max, count; a user
    with very many orders is collapsed map-side) instead of a window over
    each buyer's orders.  ``avg_days_between_orders`` averages that gap over
    the cohort's repeat buyers (NULL when it has none).
    """
    day_us = F.lit(86_400_000_000.0)
    per_buyer = orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"),
        F.count(F.lit(1)).alias("_orders"),
    )
    repeat = F.col("_orders") > 1
    gap_days = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last")) / day_us / (
        F.col("_orders") - 1
    )
    return per_buyer.groupBy(month_label("_first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(repeat).alias("repeat_buyers"),
        F.avg(F.when(repeat, gap_days)).alias("avg_days_between_orders"),
    )


def order_fulfilment_times(orders: DataFrame) -> DataFrame:
    """Mean hours from order to shipment and shipment to delivery, per month."""
    hour_us = F.lit(3_600_000_000.0)
    ship_h = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("shipped_at")) / hour_us
    deliver_h = F.timestamp_diff("MICROSECOND", F.col("shipped_at"), F.col("delivered_at")) / hour_us
    both = F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull()
    return orders.groupBy(month_label("created_at").alias("month_year")).agg(
        F.count("shipped_at").alias("shipped"),
        F.avg(ship_h).alias("hours_to_ship"),
        F.count_if(both).alias("delivered"),
        F.avg(F.when(both, deliver_h)).alias("hours_to_deliver"),
    )


def approx_monthly_activity(items: DataFrame, status: str = "completed",
                            start: str = "2019-01-01", end: str = "2022-04-30") -> DataFrame:
    """``monthly_activity`` with estimated buyers (exact for small months)."""
    return (
        completed_items_in_range(items, status, start, end)
        .groupBy(month_label("created_at").alias("month_year"))
        .agg(
            approx_distinct("user_id").alias("total_users"),
            F.count("order_id").alias("total_orders"),
        )
    )


def approx_distinct_buyers_by_product(items: DataFrame) -> DataFrame:
    """Exact distinct items and estimated distinct buyers per product."""
    return (
        distinct_items(items.select("id", "product_id", "user_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("items"), approx_distinct("user_id").alias("buyers"))
    )
