"""All subtotals of a few sales lines, counted one by one."""

import re
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from retailkit.plans.sales_reports import sales_cube

SIDES = ["productline", "country", "year_id", "dealsize"]


def test_each_total_counts_its_orders_and_customers_once(spark):
    # Made up for the test: an order of two customers and countries, a repeated line, blank text,
    # and missing sales, order and customer.
    lines = [
        ("Cars", "UK", 2003, "Small", 1, "A", 10), ("Cars", "UK", 2003, "Small", 1, "A", 10),
        ("Cars", "France", 2003, "Large", 1, "B", 5), ("Planes", "UK", 2004, "Small", 2, "A", 7),
        ("planes", "UK", 2004, "", 3, "", None), ("Cars", "UK", 2003, "Large", 1, "B", -2),
        ("Cars", "UK", 2004, "Small", None, "C", 1), ("Cars", "UK", 2004, "Small", 4, None, 1),
    ]
    clean = spark.createDataFrame(
        lines, [*SIDES, "ordernumber", "customername", "sales"]
    ).withColumn("sales", F.col("sales").cast("decimal(18,2)"))
    expected = {}
    for line, single in product(lines, product([True, False], repeat=4)):
        cell = tuple(value if one else None for value, one in zip(line, single))
        expected.setdefault(cell, []).append(line[4:])
    found = sales_cube(clean)
    assert found.columns == [*SIDES, "revenue", "order_lines", "orders", "customers"]
    rows = found.collect()
    assert len(rows) == len(expected)
    for *cell, revenue, order_lines, orders, customers in rows:
        held = expected[tuple(cell)]
        sales = [s for *_, s in held if s is not None]
        assert revenue == (Decimal(sum(sales)) if sales else None)
        assert order_lines == len(held)
        assert orders == len({o for o, _, _ in held} - {None})
        assert customers == len({c for _, c, _ in held} - {None})
    assert sales_cube(clean.limit(0)).count() == 0


def test_orders_are_not_shuffled_for_each_level(spark):
    columns = ["'x' productline", "'x' country", "1 year_id", "'x' dealsize", "id ordernumber", "'x' customername", "1.00 sales"]
    plan = sales_cube(spark.range(9).selectExpr(*columns))._jdf.queryExecution().executedPlan().toString()
    # The plan begins with the last step; what stands before the repetition for each level comes after it.
    after = re.split("Generate|Expand", plan)[0]
    shuffles = re.findall(r"hashpartitioning\((.*?)\)", after)
    assert shuffles and not any("ordernumber" in keys for keys in shuffles)
