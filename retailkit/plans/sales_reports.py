"""Reports over the clean sales table: revenue cubes, best months, top lines.

All reports aggregate first (partial aggregation before the shuffle) and rank
the small aggregated frame afterwards.  "Order" counts are counts of order
lines, as in the source reports.  Ties are broken by the smaller month or the
smaller product line, so each result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import days_since
from ..operators.ranking import global_ntile, top_per_group


def revenue_by_line_year_dealsize(clean: DataFrame) -> DataFrame:
    """Sum of sales per product line, year and deal size."""
    return clean.groupBy("productline", "year_id", "dealsize").agg(
        F.sum("sales").alias("revenue")
    )


def best_month_per_year(clean: DataFrame) -> DataFrame:
    """The month of each year with the highest revenue (earlier month on ties).

    ``order_number`` counts order lines of that month.
    """
    monthly = clean.groupBy("year_id", "month_id").agg(
        F.sum("sales").alias("revenue"), F.count(F.lit(1)).alias("order_number")
    )
    best = top_per_group(
        monthly, ["year_id"], [F.col("revenue").desc_nulls_first(), F.col("month_id").asc()]
    )
    return best.select("month_id", "year_id", "revenue", "order_number")


def top_line_in_month(clean: DataFrame, month: int = 11) -> DataFrame:
    """Per year, the product line with the most order lines in ``month``.

    Revenue is reported but does not decide; ties go to the smaller product
    line.  ``rank`` is 1 on every row.
    """
    counts = (
        clean.filter(F.col("month_id") == month)
        .groupBy("year_id", "month_id", "productline")
        .agg(F.sum("sales").alias("revenue"), F.count(F.lit(1)).alias("order_number"))
    )
    best = top_per_group(
        counts,
        ["year_id"],
        [F.col("order_number").desc(), F.col("productline").asc_nulls_last()],
        keep_rank=True,
    )
    return best.select(
        F.col("month_id").cast("int"), "year_id", "productline", "revenue", "order_number",
        F.col("rank").cast("int"),
    )


def top_line_in_country(clean: DataFrame, country: str = "UK") -> DataFrame:
    """Per year, the product line with the highest revenue in one country."""
    revenue = (
        clean.filter(F.col("country") == F.lit(country))
        .groupBy(F.year("orderdate").cast("int").alias("year_id"), "productline")
        .agg(F.sum("sales").alias("revenue"))
    )
    best = top_per_group(
        revenue,
        ["year_id"],
        [F.col("revenue").desc_nulls_first(), F.col("productline").asc_nulls_last()],
    )
    return best.select("year_id", "productline", "revenue")


def clean_sales_rfm(clean: DataFrame, as_of: str = "2005-06-01", n: int = 5) -> DataFrame:
    """RFM quintiles per customer name of the clean sales table.

    r is the days from the customer's latest order date to ``as_of``, f the
    number of distinct order numbers, m the sum of sales.  Scores are exact
    NTILE buckets (ties broken by customer name), 5 best.
    """
    # Pre-aggregate at order grain, so a customer holding a large share of the
    # lines is spread over many tasks before the per-customer merge.
    per_order = clean.groupBy("customername", "ordernumber").agg(
        F.max(F.to_date("orderdate")).alias("last_date"), F.sum("sales").alias("sales")
    )
    metrics = per_order.groupBy("customername").agg(
        days_since(F.max("last_date"), as_of).cast("int").alias("r"),
        F.count("ordernumber").alias("f"),
        F.sum("sales").cast("decimal(28,2)").alias("m"),
    )
    tie = F.col("customername").asc()
    scored = global_ntile(metrics, n, [F.col("r").desc_nulls_first(), tie], "r_score")
    scored = global_ntile(scored, n, [F.col("f").asc_nulls_last(), tie], "f_score")
    scored = global_ntile(scored, n, [F.col("m").asc_nulls_last(), tie], "m_score")
    return scored.select(
        "customername", "r", "f", "m", "r_score", "f_score", "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"),
            F.col("m_score").cast("string"),
        ).alias("rfm_score"),
    )


def country_revenue_by_year(clean: DataFrame) -> DataFrame:
    """Revenue, order lines, distinct orders and customers per country and year.

    The year is that of ``orderdate``.  ``year_share`` is the country's part
    of the year's revenue over all countries (NULL when the year has none).
    Per-country totals come from one grouped aggregate (distinct counts
    shuffle on (country, year, value), so a dominant country still spreads);
    the year total is a window over those few rows.
    """
    per_country = clean.groupBy(
        "country", F.year("orderdate").cast("int").alias("year_id")
    ).agg(
        F.sum("sales").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("ordernumber").alias("orders"),
        F.count_distinct("customername").alias("customers"),
    )
    year_total = F.sum("revenue").over(Window.partitionBy("year_id"))
    return per_country.select(
        "country", "year_id", "revenue", "order_lines", "orders", "customers",
        F.try_divide(F.col("revenue").cast("double"), year_total.cast("double"))
        .alias("year_share"),
    )


def product_line_revenue_year_to_date(clean: DataFrame) -> DataFrame:
    """Monthly revenue of each product line and its running total within the year.

    Months without sales of a line do not appear.  Lines are first reduced to
    one row per (line, year, month) by a grouped aggregate; the running total
    is a window over those rows, at most twelve per (line, year).
    """
    monthly = clean.groupBy("productline", "year_id", "month_id").agg(
        F.sum("sales").cast("decimal(28,2)").alias("revenue")
    )
    to_date = Window.partitionBy("productline", "year_id").orderBy("month_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "productline", "year_id", "month_id", "revenue",
        F.sum("revenue").over(to_date).cast("decimal(28,2)").alias("revenue_to_date"),
    )


def customer_revenue_deciles(clean: DataFrame, n: int = 10) -> DataFrame:
    """Customers and revenue per revenue decile, and the share each decile holds.

    Lines with a customer name are summed per customer (partial aggregation
    collapses a customer with very many lines before the shuffle); customers
    are cut into ``n`` equal-count tiles by revenue, largest first (NULL
    revenue last, ties by name), with the exact distributed NTILE.  Per tile:
    customers, revenue, its share of all revenue and the running share from
    the top tile down, so the first rows show how concentrated revenue is.
    The share windows run over the ``n`` tile rows only.
    """
    per_customer = clean.filter(F.col("customername").isNotNull()).groupBy("customername").agg(
        F.sum("sales").alias("revenue")
    )
    tiled = global_ntile(
        per_customer, n, [F.col("revenue").desc_nulls_last(), F.col("customername").asc()],
        "decile",
    )
    per_tile = tiled.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy()).cast("double")
    down = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_tile.select(
        "decile", "customers", "revenue",
        F.try_divide(F.col("revenue").cast("double"), total).alias("revenue_share"),
        F.try_divide(F.sum("revenue").over(down).cast("double"), total).alias("cumulative_share"),
    )


def yearly_sales_review(clean: DataFrame) -> DataFrame:
    """Each year's revenue, order lines, best month and leading product lines.

    The November line has the most order lines in that month, the UK line the
    highest revenue there; both are NULL in a year without such lines.  Ties go
    to the earlier month and the smaller product line.  All measures come from
    one pass that reduces the lines to year, month, product line and market.
    """
    in_uk = F.col("country") == "UK"
    parts = clean.groupBy("year_id", "month_id", "productline", in_uk.alias("uk")).agg(
        F.sum("sales").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )

    def leader(rows: DataFrame, what: str, by: str, *measures: str) -> DataFrame:
        """Per year the value of ``what`` with the largest sum of ``by``, the smaller one at a tie."""
        sums = rows.groupBy("year_id", what).agg(F.sum(by).alias(by))
        # min_by keeps the smaller value at a tie, as the order is on (-sum, value).
        first = F.min_by(F.struct(what, by), F.struct(-F.col(by), what))
        return sums.groupBy("year_id").agg(first.alias("_l")).select(
            "year_id", *[F.col(f"_l.{c}").alias(m) for c, m in zip((what, by), measures)]
        )

    years = parts.groupBy("year_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("order_lines")
    )
    november = parts.filter("month_id = 11")
    return (
        years.join(leader(parts, "month_id", "revenue", "best_month_id", "best_month_revenue"), "year_id")
        .join(leader(november, "productline", "lines", "november_productline", "november_lines"),
              "year_id", "left")
        .join(leader(parts.filter("uk"), "productline", "revenue", "uk_productline", "uk_revenue"),
              "year_id", "left")
        .select(
            "year_id",
            F.col("revenue").cast("decimal(28,2)"),
            "order_lines",
            F.col("best_month_id").cast("int"),
            F.col("best_month_revenue").cast("decimal(28,2)"),
            "november_productline",
            "november_lines",
            "uk_productline",
            F.col("uk_revenue").cast("decimal(28,2)"),
        )
        .orderBy("year_id")
    )


def sales_cube(clean: DataFrame) -> DataFrame:
    """Sales with all subtotals by product line, country, year and deal size.

    NULL stands for all values together, down to the grand total.  Lines are first
    reduced to one row per finest cell and order, and one per cell and customer.
    Those of an order or customer then meet in one task, which repeats them for the
    sixteen levels of detail and counts each order and customer once per total, so
    that only totals are shuffled after that.
    """
    sides, counted = ["productline", "country", "year_id", "dealsize"], ["ordernumber", "customername"]
    by_order = F.grouping("customername") == 1  # else the same lines by customer
    members = clean.groupingSets([[*sides, name] for name in counted], *sides, *counted).agg(
        F.when(by_order, F.sum("sales")).alias("_sales"), F.when(by_order, F.count(F.lit(1))).alias("_lines")
    )
    # With their number given, partitions aren't merged for being small before they grow sixteenfold.
    partitions = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = members.repartition(partitions, *counted).withColumn(
        "_level", F.explode(F.sequence(F.lit(0), F.lit(15)))
    )
    # Each bit of the level stands for a side whose values are taken together.
    kept = {side: F.when(F.col("_level").bitwiseAND(1 << k) == 0, F.col(side)) for k, side in enumerate(sides)}
    return (
        levels.withColumns(kept)
        .groupBy("_level", *sides, *counted)
        .agg(F.sum("_sales").alias("_sales"), F.sum("_lines").alias("_lines"))
        .groupBy("_level", *sides)
        .agg(
            F.sum("_sales").cast("decimal(28,2)").alias("revenue"),
            F.sum("_lines").alias("order_lines"),
            F.count("ordernumber").alias("orders"),
            F.count("customername").alias("customers"),
        )
        .drop("_level")
    )
