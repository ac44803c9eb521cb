"""Monthly KPI dashboard: payment value, item rows, cost, profit, ratio and growth.

The three base metrics come from one pass: items join their orders once and are
reduced to one row per month and product, which then take the product's cost.
Months missing from the cost side are tracked with a matched-row count, so the
result is the same as joining three separate monthly aggregates.  A metric that
isn't asked for isn't computed.  Growth is a window over the monthly rows, whose
number is bounded by the calendar.

``as_written=True`` reproduces the legacy SQL dashboard: cost joins an item's id to
an order id, and growth is not multiplied by 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import percent_label, round_half_up, safe_ratio


def _year_month(col: str = "created_at"):
    return [F.year(col).cast("int").alias("year"), F.month(col).cast("int").alias("month")]


def monthly_base(orders: DataFrame, items: DataFrame, products: DataFrame | None,
                 as_written: bool = False, weight: str | None = "num_of_item") -> DataFrame:
    """year, month, tpv, tpo, total_cost and presence flags of each side.

    tpv sums sale_price × the order's ``weight`` column (num_of_item by
    default, as the dashboard has always reported it) over joined order-item
    rows, rounded to 2; ``weight=None`` sums the prices alone.  tpo counts
    those rows; total_cost sums the product cost once per row (rounded to 2),
    and is NULL throughout without ``products``.
    """
    w = F.col(weight) if weight else F.lit(1)
    dated = orders.select("order_id", w.alias("_weight"), *_year_month())
    paid = F.sum(F.col("sale_price") * F.col("_weight")).alias("_paid")
    rows = F.count(F.lit(1)).alias("_rows")
    tpv = round_half_up(F.sum("_paid"), 2).cast("decimal(38,2)").alias("tpv")
    by = ["year", "month"] if products is None else ["year", "month", "product_id"]
    sold = items.join(dated, "order_id").groupBy(*by).agg(paid, rows)
    totals = [tpv, F.sum("_rows").cast("bigint").alias("tpo")]
    if products is None:
        return sold.groupBy("year", "month").agg(*totals).select(
            "*", F.lit(None).cast("decimal(38,2)").alias("total_cost"),
            F.lit(True).alias("_has_sales"), F.lit(False).alias("_has_cost"),
        )
    costs = products.select(F.col("id").alias("product_id"), "cost", F.lit(1).alias("_known"))
    spent = round_half_up(F.sum(F.col("cost") * F.col("_rows")), 2).cast("decimal(38,2)").alias("total_cost")
    if not as_written:
        # The catalogue meets one row per month and product, not every item.
        return sold.join(costs, "product_id", "left").groupBy("year", "month").agg(
            *totals, spent, F.count("_known").alias("_costed")
        ).select(
            "year", "month", "tpv", "tpo", "total_cost",
            F.lit(True).alias("_has_sales"), (F.col("_costed") > 0).alias("_has_cost"),
        )
    # As written: the item's own id is matched against the order id.
    cost = (
        items.select(F.col("id").alias("order_id"), "product_id")
        .join(dated, "order_id")
        .groupBy("year", "month", "product_id")
        .agg(rows)
        .join(costs, "product_id")
        .groupBy("year", "month")
        .agg(spent)
    )
    return sold.groupBy("year", "month").agg(*totals).join(cost, ["year", "month"], "full").select(
        "year", "month", "tpv", "tpo", "total_cost",
        F.col("tpo").isNotNull().alias("_has_sales"),
        F.col("total_cost").isNotNull().alias("_has_cost"),
    )


def monthly_tpv(base: DataFrame) -> DataFrame:
    return base.filter("_has_sales").select("year", "month", "tpv")


def monthly_tpo(base: DataFrame) -> DataFrame:
    return base.filter("_has_sales").select("year", "month", "tpo")


def monthly_cost(base: DataFrame) -> DataFrame:
    return base.filter("_has_cost").select("year", "month", "total_cost")


def _with_profit(base: DataFrame) -> DataFrame:
    both = base.filter(F.col("_has_sales") & F.col("_has_cost"))
    return both.withColumn(
        "total_profit", (F.col("tpv") - F.col("total_cost")).cast("decimal(38,2)")
    ).withColumn("profit_to_cost_ratio", safe_ratio("total_profit", "total_cost"))


def monthly_profit(base: DataFrame) -> DataFrame:
    """tpv minus total cost, for months with both."""
    return _with_profit(base).select("year", "month", "total_profit")


def profit_to_cost_ratio(base: DataFrame) -> DataFrame:
    """Profit over cost rounded to 2; 0 when cost is 0."""
    return _with_profit(base).select("year", "month", "profit_to_cost_ratio")


def growth_label(col: str, as_written: bool = False):
    """Month-over-month growth of ``col`` as a percent label.

    '0%' when there is no previous month; NULL when the previous value is 0.
    The default scales by 100 ('50.00%'); ``as_written`` does not ('0.50%').
    """
    # One row per month: a single ordered window over the calendar is bounded.
    prev = F.lag(col).over(Window.orderBy("year", "month"))
    cur = F.col(col).cast("decimal(20,2)")
    change = cur - prev.cast("decimal(20,2)")
    if not as_written:
        change = change * 100
    ratio = F.try_divide(change, prev.cast("decimal(20,2)"))
    return F.when(prev.isNull(), F.lit("0%")).otherwise(percent_label(ratio))


def monthly_growth(base: DataFrame, as_written: bool = False) -> DataFrame:
    """Growth labels of tpv and tpo for months with item rows."""
    return base.filter("_has_sales").select(
        "year", "month",
        growth_label("tpv", as_written).alias("revenue_growth"),
        growth_label("tpo", as_written).alias("order_growth"),
    )


def kpi_dashboard(base: DataFrame, as_written: bool = False) -> DataFrame:
    """All KPIs side by side for months present in every metric, in month order."""
    rows = _with_profit(base)
    return rows.select(
        "year", "month", "tpv", "tpo",
        growth_label("tpv", as_written).alias("revenue_growth"),
        growth_label("tpo", as_written).alias("order_growth"),
        "total_cost", "total_profit", "profit_to_cost_ratio",
    ).orderBy("year", "month")
