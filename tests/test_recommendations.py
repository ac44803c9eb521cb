"""Recommendations on made-up buyers whose tastes are known, and on the shop tables."""

from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailkit.jobs import models
from retailkit.plans.recommendations import best_new, best_unowned, product_recommendations
from retailkit.sources.tables import read_tables


@pytest.fixture(scope="module")
def purchases(spark):
    """300 buyers of four tastes with 40 products each; everybody also buys popular products.

    Returns the items, the products and three later purchases per buyer, held out.
    """
    draw, rows, later, order = Random(2), [], {}, 0
    for user in range(300):
        own = draw.sample(range(user % 4 * 40, user % 4 * 40 + 40), 15)
        later[2**40 + user] = set(own[:3])
        for product in own[3:] + draw.sample(range(160, 172), 4):
            order += 1
            rows.append((2**40 + user, product, order, "2021-01-01"))
    rows += [(None, 1, 0, "2021-01-01"), (2**40, 999, 0, "2021-01-01"), (5, 3, 0, "2022-01-01")]
    items = spark.createDataFrame(rows, "user_id long, product_id long, order_id long, day string")
    items = items.selectExpr("user_id", "product_id", "order_id", "cast(day as timestamp_ntz) as created_at")
    return items, spark.range(172), later


def test_better_than_the_most_popular_products(purchases):
    items, products, later = purchases
    rows = items.collect()
    owned, sold = {}, {}
    for r in rows:
        owned.setdefault(r.user_id, set()).add(r.product_id)
        sold[r.product_id] = sold.get(r.product_id, 0) + 1
    found = {}
    for r in product_recommendations(items, products, before="2022-01-01").collect():
        found.setdefault(r.user_id, {})[r["rank"]] = r.product_id
    assert set(found) == set(later)
    popular = sorted(set(sold) - {999}, key=lambda p: -sold[p])
    hits = popular_hits = 0
    for user, best in found.items():
        assert sorted(best) == list(range(1, 11)) and len(set(best.values())) == 10
        assert not set(best.values()) & owned[user] and 999 not in best.values()
        hits += len(set(best.values()) & later[user])
        popular_hits += len(set([p for p in popular if p not in owned[user]][:10]) & later[user])
    # Within a taste purchases are random, so whoever knows the tastes meets 900 * 10 / 28 = 321.
    assert hits > 280 and hits > 5 * popular_hits


def test_buyers_of_nearly_everything_get_what_is_left(spark):
    rows = [(1, p, p) for p in range(97)] + [(2, p, 200 + p) for p in range(90, 100)]
    items = spark.createDataFrame(rows, "user_id long, product_id long, order_id long")
    found = product_recommendations(items, spark.range(100)).collect()
    assert {r.product_id for r in found if r.user_id == 1} == {97, 98, 99}
    assert sorted(r["rank"] for r in found if r.user_id == 2) == list(range(1, 11))
    assert product_recommendations(items.limit(0), spark.range(100)).count() == 0


@pytest.mark.parametrize("buyers, products, factors, at_once", [(50, 300, 4, (7, 33)), (64, 500, 1, (16, 50)), (20, 12, 1, (512, 4096))])
def test_best_unowned_products_are_those_of_a_full_comparison(buyers, products, factors, at_once):
    draw = np.random.default_rng(1)
    u, v = (draw.integers(-3, 4, (n, factors)).astype("float32") for n in (buyers, products))
    numbers = draw.permutation(2 * products)[:products]
    owned = [draw.choice(2 * products, draw.integers(0, products), replace=False) for _ in u]
    owners = np.repeat(np.arange(buyers), [len(o) for o in owned])
    rows, found, scores = best_unowned(u, v, numbers, owners, np.concatenate(owned), 10, *at_once)
    for i in range(buyers):
        expected = sorted((-float(u[i] @ v[j]), n) for j, n in enumerate(numbers) if n not in owned[i])[:10]
        assert [(-s, numbers[j]) for s, j in zip(scores[rows == i], found[rows == i])] == expected


def test_more_buyers_and_products_make_more_tasks_not_larger_ones(spark):
    """200 buyers who own 40 of 90 products each; more products score higher for everyone."""
    users = spark.range(200).selectExpr("concat('u', id) as user_id", "cast(id as int) as user")
    catalogue = spark.range(90).selectExpr("id + 1000 as product_id", "cast(id as int) as item")
    owned = users.crossJoin(catalogue).where("(item + user) % 9 < 4").select("user", "item")
    model = SimpleNamespace(
        userFactors=users.selectExpr("user as id", "array(1f) as features"),
        itemFactors=catalogue.selectExpr("item as id", "array(cast(item as float)) as features"),
    )
    best = best_new(model, owned, users, catalogue, 10, block_users=20, block_items=30).cache()
    found = {}
    for r in best.orderBy("user", "rank").collect():
        assert r.user_id == f"u{r.user}" and r.product_id == r.item + 1000 and r.rating == r.item
        found.setdefault(r.user, []).append(r.item)
    assert found == {u: [i for i in range(89, -1, -1) if (i + u) % 9 >= 4][:10] for u in range(200)}
    sizes = [r["count"] for r in best.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 500


def test_every_shop_buyer_gets_ten_new_products(spark, sf01):
    items, products = read_tables(spark, sf01, "shop_order_items", "shop_products")
    found = models.product_recommendations(spark, sf01).cache()
    buyers = items.join(products.selectExpr("id as product_id"), "product_id").where("user_id is not null")
    assert found.count() == 10 * buyers.select("user_id").distinct().count()
    assert found.join(items, ["user_id", "product_id"]).count() == 0
