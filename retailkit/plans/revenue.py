"""Shop revenue over time: the monthly net statement and days out of the ordinary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_label
from ..session import checkpoint_root
from .ecommerce import distinct_items


def net_sales_statement(items: DataFrame, stock: DataFrame) -> DataFrame:
    """Sales, refunds, cost and profit per month, without cancelled items.

    An item is sold in the month it was created and refunded in the month it came
    back, so net sales over all months are what buyers kept.  It costs what its own
    stock unit did, in the month of the sale; a return gives no cost back.  Items
    without a price count and add nothing, as do costs of unknown units.
    """
    kept = items.filter(~F.col("status").eqNullSafe("cancelled"))
    # Items are summed by unit first: a unit named by very many items is joined once a month.
    units = (
        distinct_items(kept)
        .groupBy("inventory_item_id", month_label("created_at").alias("sold"), month_label("returned_at").alias("back"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sale_price").alias("price"))
        .join(stock.select(F.col("id").alias("inventory_item_id"), "cost"), "inventory_item_id", "left")
    )
    n, price, no_items, no_money = F.col("n"), F.col("price"), F.lit(0).cast("bigint"), F.lit(0).cast("decimal(28,2)")

    def entry(month: str, **values: Column) -> Column:
        return F.struct(F.col(month).alias("month_year"), *[v.alias(name) for name, v in values.items()])

    entries = F.array(
        entry("sold", items=n, sales=price, returned_items=no_items, refunds=no_money,
              cost=(F.col("cost") * n).cast("decimal(28,2)")),
        entry("back", items=no_items, sales=no_money, returned_items=n, refunds=price, cost=no_money),
    )
    money = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("sales", "refunds", "cost")]
    monthly = (
        units.select(F.inline(entries))
        .filter(F.col("month_year").isNotNull())
        .groupBy("month_year")
        .agg(F.sum("items").alias("items"), F.sum("returned_items").alias("returned_items"), *money)
    )
    net = F.col("sales") - F.col("refunds")
    return monthly.select(
        "month_year", "items", "sales", "returned_items", "refunds", net.cast("decimal(28,2)").alias("net_sales"),
        "cost", (net - F.col("cost")).cast("decimal(28,2)").alias("profit"),
    )


def category_revenue_alerts(
    items: DataFrame, orders: DataFrame, products: DataFrame, days: int = 90, threshold: float = 3.0
) -> DataFrame:
    """Days on which a category sold far more or less than in the 90 days before.

    Revenue of a day belongs to the orders created on it.  A day is reported if it
    lies more than ``threshold`` sample standard deviations from the mean of the
    ``days`` before; days without sales count as 0 on either side.  Each day is
    judged by earlier days only, so later orders never change a report.
    """
    checkpoint_root(items.sparkSession)
    daily = (
        distinct_items(items.select("id", "order_id", "product_id", "sale_price"))
        .join(orders.select("order_id", F.to_date("created_at").alias("day")), "order_id")
        .groupBy("day", "product_id")
        .agg(F.sum("sale_price").alias("revenue"))
        .join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
        .groupBy("category", "day")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
        .checkpoint()
    )
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    calendar = daily.select(F.col("category").alias("_category")).distinct().select(
        "_category", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("_day")
    )
    same = F.col("_category").eqNullSafe(F.col("category")) & (F.col("_day") == F.col("day"))
    before = Window.partitionBy("category").orderBy("day").rowsBetween(-days, -1)
    revenue = F.col("revenue").cast("double")
    return (
        calendar.join(daily, same, "left")
        .select(F.col("_day").alias("day"), F.col("_category").alias("category"),
                F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))
        .withColumns({"mean": F.avg(revenue).over(before), "stddev": F.stddev_samp(revenue).over(before)})
        .filter((F.datediff("day", F.lit(first).cast("date")) >= days) & (F.col("stddev") > 0))
        .withColumn("z_score", (revenue - F.col("mean")) / F.col("stddev"))
        .filter(F.abs("z_score") > threshold)
    )
