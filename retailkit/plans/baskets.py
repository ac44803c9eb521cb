"""Orders as baskets: products bought together and how much orders are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.stats import grouped_percentiles
from ..session import checkpoint_root
from .ecommerce import distinct_items

PERCENTS = [1, 5, 10, 25, 50, 75, 90, 95, 99]


def _pairs(baskets: DataFrame, block: int) -> DataFrame:
    """``product_a < product_b`` once per basket that holds both.

    ``baskets`` has sorted arrays ``products``.  A basket of up to ``block``
    products gives its pairs where it is.  The pairs of a larger one grow with
    the square of its size, so it is cut into blocks, and each two blocks meet
    under a key of their own, which spreads them over all tasks.
    """
    small = (
        baskets.filter(F.size("products") <= block)
        .select("products", F.posexplode("products").alias("k", "product_a"))
        .select("product_a", F.explode(F.slice("products", F.col("k") + 2, F.lit(block))).alias("product_b"))
    )
    blocks = F.ceil(F.size("products") / block).cast("int")
    placed = baskets.filter(F.size("products") > block).select(
        "order_id", blocks.alias("blocks"), F.posexplode("products").alias("k", "product")
    ).withColumn("own", F.floor(F.col("k") / block).cast("int"))
    # Products are sorted, so the smaller of a pair never lies in a later block.
    first = placed.select(
        "order_id", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"),
        F.col("product").alias("product_a"),
    )
    second = placed.select(
        "order_id", F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"),
        F.col("product").alias("product_b"),
    )
    large = first.join(second, ["order_id", "i", "j"]).filter("product_a < product_b")
    return small.unionByName(large.select("product_a", "product_b"))


def products_ordered_together(items: DataFrame, block: int = 500) -> DataFrame:
    """Every pair of products found in one order, with support, confidence and lift.

    An order holds a product if any of its item rows does, so repeated rows and
    several items of a product count once.  No pair is left out, however rare.
    ``support`` is the share of all orders that hold both, ``confidence_ab`` the
    share of the orders with a that hold b too, and ``lift`` how many times more
    often the two meet than they would by chance.
    """
    checkpoint_root(items.sparkSession)
    baskets = (
        items.groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .checkpoint()  # one shuffle of the items for the pairs and all counts
    )
    orders = baskets.count()
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(
        F.count(F.lit(1)).alias("orders")
    )
    together = _pairs(baskets, block).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    a = held.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    b = held.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    both = F.col("orders_together").cast("double")
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (both / F.lit(orders)).alias("support"),
        (both / F.col("orders_a")).alias("confidence_ab"),
        (both / F.col("orders_b")).alias("confidence_ba"),
        (both * F.lit(orders) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def order_value_percentiles(
    orders: DataFrame, items: DataFrame, percents: list[int] = PERCENTS, status: str = "completed"
) -> DataFrame:
    """Exact percentiles of order value per year and, with NULL year, over all orders.

    An order's value is the sum of its distinct items with that status; orders
    without any price there have none.  Years are those of the order's creation.
    """
    values = (
        distinct_items(items.filter(F.col("status") == status))
        .groupBy("order_id")
        .agg(F.sum("sale_price").alias("value"))
        .filter(F.col("value").isNotNull())
        .join(orders.select("order_id", F.year("created_at").cast("int").alias("created")), "order_id")
        .select(F.explode(F.array("created", F.lit(None).cast("int"))).alias("year"), "value")
    )
    found = grouped_percentiles(values, ["year"], "value", [p / 100 for p in percents])
    return found.select(
        "year", F.round(F.col("p") * 100).cast("int").alias("percent"), F.col("n").alias("orders"),
        F.col("value").alias("order_value"),
    )
