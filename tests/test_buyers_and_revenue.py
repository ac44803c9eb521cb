"""Buyer activity, order features, revenue alerts and the net statement on small rows made here."""

import datetime as dt
from random import Random

import pytest
from pyspark.sql import functions as F

from retailkit.plans.buyers import order_history_features, repeat_order_curve, rolling_active_buyers
from retailkit.plans.revenue import category_revenue_alerts, net_sales_statement

ITEMS = ("id long, order_id long, product_id long, inventory_item_id long, status string,"
         " created_at timestamp_ntz, returned_at timestamp_ntz, price long")
ORDERS = "order_id long, user_id long, created_at timestamp_ntz"


def day(number, hours=0):
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=number, hours=hours)


def items_of(spark, rows):
    return spark.createDataFrame(rows, ITEMS).withColumn("sale_price", F.col("price").cast("decimal(18,2)"))


def test_active_buyers_count_once_in_each_span(spark):
    draw = Random(3)
    sales = [(draw.choice([1, 1, 1, 2, 3, 4, None]), draw.choice([*range(12), 40, 41, 90])) for _ in range(60)]
    items = spark.createDataFrame(
        [(u, "completed", day(d, 5)) for u, d in sales] + [(9, "returned", day(200))],
        "user_id long, status string, created_at timestamp_ntz",
    )
    known = {(u, d) for u, d in sales if u}
    expected = {
        day(d).date(): tuple(len({u for u, sold in known if d - n < sold <= d}) for n in (1, 7, 30))
        for d in range(min(d for _, d in known), max(d for _, d in known) + 1)
    }
    assert {r.day: tuple(r)[1:] for r in rolling_active_buyers(items).collect()} == expected
    assert rolling_active_buyers(items.limit(0)).count() == 0


def test_buyers_without_a_second_order_stay_at_risk_until_the_last_day(spark):
    orders = spark.createDataFrame(
        [(1, 1, day(0)), (2, 1, day(2, 20)), (3, 2, day(1, 23)), (4, 2, day(6)), (5, 2, day(6)), (6, 3, day(3)), (7, None, day(6))],
        ORDERS,
    )
    rows = sorted(map(tuple, repeat_order_curve(orders).collect()))
    assert [r[:4] for r in rows] == [(2021, 2, 3, 1), (2021, 5, 1, 1)]
    assert [r[4] for r in rows] == pytest.approx([1 / 3, 1])
    same_day = spark.createDataFrame([(1, 1, day(0)), (2, 1, day(0, 1)), (3, 1, day(9))], ORDERS)
    assert [tuple(r) for r in repeat_order_curve(same_day).collect()] == [(2021, 0, 1, 1, 1.0)]
    assert repeat_order_curve(orders.limit(0)).count() == 0


def test_order_features_know_only_what_came_before(spark):
    orders = [(1, 7, day(0, 1)), (2, 7, day(2)), (3, 7, day(2)), (4, 7, day(2, 3)), (5, 8, day(2)), (6, None, day(1))]
    items = [
        (1, 1, 5, 1, "returned", day(0, 2), day(2, 1), 10), (1, 1, 5, 1, "returned", day(0, 2), day(2, 1), 10),
        (2, 1, 5, 2, "completed", day(2, 2), None, 20), (3, 2, 5, 3, "completed", day(2), None, None),
        (4, 6, 5, 4, "completed", day(1), None, 99),
    ]
    found = order_history_features(spark.createDataFrame(orders, ORDERS), items_of(spark, items)).collect()
    assert {r.order_id: tuple(r)[3:] for r in found} == {
        1: (0, None, 0, 0, 0), 2: (1, 1, 1, 10, 0), 3: (1, 1, 1, 10, 0), 4: (3, 0, 3, 30, 1), 5: (0, None, 0, 0, 0),
    }


def test_days_out_of_the_ordinary(spark):
    sold = [(d, 1, 100 + d % 2) for d in range(100) if d != 97] + [(95, 1, 500), (99, 2, 40)]
    orders = spark.createDataFrame([(k, 1, day(d, 4)) for k, (d, _, _) in enumerate(sold)], ORDERS)
    items = items_of(spark, [(k, k, p, k, "completed", day(d), None, price) for k, (d, p, price) in enumerate(sold)])
    products = spark.createDataFrame([(1, "hats"), (2, "new")], "id long, category string")
    alerts = {(r.day, r.category): r for r in category_revenue_alerts(items, orders, products).collect()}
    # "new" had no sale in the 90 days before its first, so there is no spread to judge it by.
    assert set(alerts) == {(day(95).date(), "hats")}
    assert alerts[day(95).date(), "hats"].revenue == 601
    until = orders.filter(F.col("created_at") < F.lit(day(96)))
    assert category_revenue_alerts(items, until, products).collect() == list(alerts.values())
    assert category_revenue_alerts(items.limit(0), orders, products).count() == 0


def test_refunds_fall_in_the_month_of_the_return(spark):
    rows = [
        (1, 1, 5, 1, "returned", day(0), day(40), 30), (1, 1, 5, 1, "returned", day(0), day(40), 30),
        (2, 1, 5, 2, "completed", day(1), None, 50), (3, 1, 5, 3, "cancelled", day(1), None, 70),
        (4, 1, 5, 99, "shipped", day(2), None, None), (5, 1, 5, 4, "returned", day(33), day(70), 8),
    ]
    stock = spark.createDataFrame([(k, 10 * k) for k in range(1, 5)], "id long, c int").select(
        "id", F.col("c").cast("decimal(18,2)").alias("cost")
    )
    statement = net_sales_statement(items_of(spark, rows), stock)
    assert sorted(map(tuple, statement.collect())) == [
        ("2021-01", 3, 80, 0, 0, 80, 30, 50), ("2021-02", 1, 8, 1, 30, -22, 40, -62), ("2021-03", 0, 0, 1, 8, -8, 0, -8),
    ]
    assert net_sales_statement(items_of(spark, rows).limit(0), stock).count() == 0
