"""Product pairs, the stock ledger and the link audit on small rows made here."""

import datetime as dt
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from retailkit.jobs import shop
from retailkit.plans.audits import CHECKS, order_item_link_audit, order_item_links
from retailkit.plans.baskets import products_ordered_together
from retailkit.plans.inventory import stock_roll_forward, stockout_periods
from retailkit.sources.sinks import read_published


def items_of(spark, baskets):
    rows = [(order, product) for order, products in baskets for product in products]
    return spark.createDataFrame(rows, "order_id long, product_id long").repartition(4)


def test_pairs_of_four_orders(spark):
    items = items_of(spark, [(1, [1, 2, 1]), (2, [2, 1]), (3, [1]), (4, [3, None])])
    (row,) = products_ordered_together(items).collect()
    assert tuple(row)[:5] == (1, 2, 2, 3, 2)
    assert tuple(row)[5:] == pytest.approx((0.5, 2 / 3, 1, 4 / 3))
    assert products_ordered_together(items.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1, 3, 7, 500])
def test_large_orders_lose_no_pair(spark, block):
    draw = Random(5)
    baskets = [(k, draw.sample(range(60), draw.choice([1, 2, 7, 8, 40]))) for k in range(30)]
    expected = Counter(pair for _, held in baskets for pair in combinations(sorted(held), 2))
    found = products_ordered_together(items_of(spark, baskets), block).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in found} == expected


def test_stock_ledger_adds_up(spark):
    def day(text):
        return text and dt.datetime.fromisoformat(text)

    rows = [("a", "2021-01-31", "2021-03-01", 5), ("a", "2021-01-01", None, 7), ("b", "2021-04-02", "2021-04-30", 1),
            ("b", "2021-02-02", "2021-01-05", 2)]  # the last was sold before it came, by mistake
    stock = spark.createDataFrame(
        [(c, day(came), day(went), cost) for c, came, went, cost in rows],
        "product_category string, created_at timestamp_ntz, sold_at timestamp_ntz, cost int",
    ).withColumn("cost", F.col("cost").cast("decimal(18,2)"))
    ledger = {(r.product_category, r.month_year): r for r in stock_roll_forward(stock).collect()}
    months = ["2021-01", "2021-02", "2021-03", "2021-04"]
    assert set(ledger) == {(c, m) for c in "ab" for m in months}
    assert [tuple(ledger["a", m])[2:] for m in months] == [(0, 2, 0, 2, 12), (2, 0, 0, 2, 12), (2, 0, 1, 1, 7), (1, 0, 0, 1, 7)]
    assert [ledger["b", m].closing for m in months] == [-1, 0, 0, 0]
    assert stock_roll_forward(stock.limit(0)).count() == 0


def test_each_check_finds_its_items(spark):
    orders = spark.createDataFrame(
        [(1, 10, 2), (2, 99, 1), (3, None, 1), (4, 10, 0), (5, 10, None)], "order_id long, user_id long, num_of_item int"
    )
    fails = {
        (1, 1, 10, 5): [], (2, 1, 11, 5): ["order_user"], (3, 1, None, 5): ["order_user"],
        (4, 2, 99, 5): ["user"], (5, 3, None, 5): ["order_user", "user"], (6, 4, 10, 5): ["item_count"],
        (7, 5, 10, 5): ["item_count"], (8, 77, 10, 5): ["order", "order_user", "user", "item_count"],
        (9, 1, 10, 6): ["stock"], (10, 1, 10, 7): ["product"], (11, 1, 10, None): ["product", "stock"],
        (12, 1, 10, 5): ["delivered_once"],
    }
    rows = [*fails, (12, 1, 10, 5)]
    items = spark.createDataFrame(rows, "id long, order_id long, user_id long, product_id long").withColumn(
        "sale_price", F.when(F.col("id") != 6, F.col("id").cast("decimal(18,2)"))
    )
    users = spark.createDataFrame([(10,), (11,)], "id long")
    products = spark.createDataFrame([(5,), (6,)], "id long")
    stock = spark.createDataFrame([(5,), (5,), (7,)], "product_id long")
    links = order_item_links(items, orders, users, products, stock)
    assert {r.id: r.failed_checks for r in links.collect()} == {key[0]: names for key, names in fails.items()}
    audit = {r.check_name: (r["items"], r.failed, r.failed_sales) for r in order_item_link_audit(links).collect()}
    for name in CHECKS:
        ids = [key[0] for key, names in fails.items() if name in names]
        assert audit[name] == (12, len(ids), sum(i for i in ids if i != 6))
    nothing = order_item_link_audit(links.limit(0)).collect()
    assert [(r.check_name, r["items"], r.failed, r.failed_sales) for r in nothing] == [(n, 0, 0, 0) for n in CHECKS]


def test_failed_items_are_published(spark, sf01, scratch):
    audit = shop.publish_order_item_link_audit(spark, sf01, scratch).collect()
    failed = read_published(spark, scratch, "failed_items")
    counts = {r.name: r["count"] for r in failed.select(F.explode("failed_checks").alias("name")).groupBy("name").count().collect()}
    assert counts == {r.check_name: r.failed for r in audit if r.failed}


def test_stockout_periods(spark):
    def day(number):
        return number and dt.datetime(2021, 1, 1) + dt.timedelta(days=number - 1)

    units = [(1, 1, 5), (1, 3, 8), (1, 10, None), (2, 1, 4), (2, 4, 4.5), (2, 4.75, 6), (3, 5, 5), (3, 5, 2)]
    stock = spark.createDataFrame(
        [(p, day(a), day(b)) for p, a, b in units], "product_id long, created_at timestamp_ntz, sold_at timestamp_ntz"
    )
    assert sorted(map(tuple, stockout_periods(stock).collect())) == [
        (1, day(8), day(10), 2.0), (2, day(4.5), day(4.75), 0.25), (2, day(6), None, None)
    ]


def test_stockouts_over_months(spark):
    start = dt.datetime(2021, 1, 1)
    draw = Random(3)
    # Made up for the test: product 1 has short stays, 2 long ones, 3 a unit for good; two units have no product or no arrival.
    units = [(p, start + dt.timedelta(hours=at), start + dt.timedelta(hours=at + draw.randrange(-9, stay)))
             for p, stay in ((1, 30), (2, 2500), (3, 90)) for at in [draw.randrange(9000) for _ in range(80)]]
    units += [units[0], (3, start + dt.timedelta(hours=5000), None), (None, start, start + dt.timedelta(1)),
              (4, None, start), (4, None, None)]
    expected = []
    for product in (1, 2, 3):
        stays = sorted((a, b or dt.datetime.max) for p, a, b in units if p == product and (b is None or b > a))
        gone = stays[0][1]
        for came, left in [*stays[1:], (None, None)]:
            if came is None or came > gone:
                expected.append((product, gone, came))
            gone = max(gone, left) if left else gone
    expected = [e for e in expected if e[1] != dt.datetime.max]
    stock = spark.createDataFrame(units, "product_id long, created_at timestamp_ntz, sold_at timestamp_ntz")
    found = stockout_periods(stock)
    assert sorted(map(tuple, found.select("product_id", "out_from", "back_at").collect()), key=str) == sorted(expected, key=str)
    # A unit is one row in the shuffles, not one for its arrival and one for its leaving.
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
