"""Audits of the links between shop tables.

Reports join items to orders, users, products and stock, and an inner join
silently loses the rows that find no partner or doubles those that come twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKS = ["delivered_once", "order", "order_user", "user", "item_count", "product", "stock"]


def order_item_links(
    items: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Each item id once, with the names of the checks it fails in ``failed_checks``.

    ``delivered_once``: the id stands in one row.  ``order``: its order is known.
    ``order_user``: it names the same user as its order.  ``user``: the order's
    user is known.  ``item_count``: the order counts items.  ``product`` and
    ``stock``: its product is in the catalogue, and among the stock units.
    NULL never passes, and an item without a known order fails all checks that
    need one.
    """
    # Copies of an id are equal, so any of them will do.
    columns = ["order_id", "user_id", "product_id", "sale_price"]
    once = items.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.any_value(F.struct(*columns)).alias("_item")
    ).select("id", "deliveries", "_item.*")
    known = users.select(F.col("id").alias("_buyer"), F.lit(True).alias("_known_user")).distinct()
    placed = (
        orders.select("order_id", F.col("user_id").alias("_buyer"), "num_of_item")
        .join(known, "_buyer", "left")
        .withColumn("_order", F.lit(True))
    )
    # Both product lists become one lookup, so the items are joined once for them.
    listed = (
        products.select(F.col("id").alias("product_id"), F.lit(True).alias("c"), F.lit(False).alias("s"))
        .unionByName(stock.select("product_id", F.lit(False).alias("c"), F.lit(True).alias("s")))
        .groupBy("product_id")
        .agg(F.bool_or("c").alias("_catalogued"), F.bool_or("s").alias("_stocked"))
    )
    passes = {
        "delivered_once": F.col("deliveries") == 1,
        "order": F.col("_order"),
        "order_user": F.col("user_id") == F.col("_buyer"),
        "user": F.col("_known_user"),
        "item_count": F.col("num_of_item") > 0,
        "product": F.col("_catalogued"),
        "stock": F.col("_stocked"),
    }
    failed = [F.when(~F.coalesce(passes[name], F.lit(False)), name) for name in CHECKS]
    return (
        once.join(placed, "order_id", "left")
        .join(listed, "product_id", "left")
        .select("id", *columns, "deliveries", F.array_compact(F.array(*failed)).alias("failed_checks"))
    )


def order_item_link_audit(links: DataFrame) -> DataFrame:
    """One row per check: ids in all, ids that fail it and their sales; also when none fails."""
    fails = {name: F.array_contains("failed_checks", name) for name in CHECKS}
    totals = links.agg(
        F.count(F.lit(1)).alias("items"),
        *[F.count_if(fails[name]).alias(name) for name in CHECKS],
        *[F.sum(F.when(fails[name], F.col("sale_price"))).alias(f"{name}_sales") for name in CHECKS],
    )
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("check_name"),
            F.col("items"),
            F.col(name).alias("failed"),
            F.coalesce(f"{name}_sales", F.lit(0)).cast("decimal(28,2)").alias("failed_sales"),
        )
        for name in CHECKS
    ])
    return totals.select(F.inline(rows))
