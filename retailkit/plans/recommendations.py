"""Products that a buyer is likely to buy next, learned from what all buyers bought."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.ranking import global_positions, top_per_group
from ..session import checkpoint_root

RECOMMENDED = "user_id long, rank int, product_id long, score double"


def _numbered(df: DataFrame, col: str, name: str) -> DataFrame:
    """Each distinct ``col`` with a number from 0; the factorisation takes 32-bit ids only."""
    placed, _ = global_positions(df.select(col).distinct(), [col], name)
    return placed.select(col, F.col(name).cast("int"))


def best_unowned(
    buyers: np.ndarray, products: np.ndarray, numbers: np.ndarray,
    owners: np.ndarray, owned: np.ndarray, k: int,
    buyers_at_once: int = 512, products_at_once: int = 4096,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buyer row, product row, score) of each buyer's ``k`` best products that they don't own.

    Scores are inner products of the rows of ``buyers`` and ``products``; ties go
    to the smaller of ``numbers``, one per product.  Buyer row ``owners[i]``, in
    rising order, owns product number ``owned[i]``.  Long product vectors come
    first: no score exceeds the product of both lengths, so a buyer is done once
    that falls below their k-th best score.
    """
    order = np.argsort(-np.linalg.norm(products, axis=1), kind="stable")
    products, numbers = products[order], numbers[order]
    reach, lengths = np.linalg.norm(products, axis=1), np.linalg.norm(buyers, axis=1) * 1.0001
    by_number = np.argsort(numbers)
    near = by_number[np.minimum(np.searchsorted(numbers, owned, sorter=by_number), len(numbers) - 1)]
    present = numbers[near] == owned
    owners, places = owners[present], near[present]
    results = []
    for start in range(0, len(buyers), buyers_at_once):
        group = buyers[start : start + buyers_at_once]
        own = slice(*np.searchsorted(owners, [start, start + len(group)]))
        by_place = np.argsort(places[own])
        place, owner = places[own][by_place], owners[own][by_place] - start
        floor = np.full(len(group), -np.inf, np.float32)
        rows, found, scores = np.empty(0, int), np.empty(0, int), np.empty(0, np.float32)
        for begin in range(0, len(products), products_at_once):
            live = np.flatnonzero(lengths[start : start + len(group)] * reach[begin] >= floor)
            if not len(live):
                break
            block = products[begin : begin + products_at_once]
            score = np.full((len(group), len(block)), -np.inf, np.float32)
            score[live] = group[live] @ block.T
            taken = slice(*np.searchsorted(place, [begin, begin + len(block)]))
            score[owner[taken], place[taken] - begin] = -np.inf
            least, new = floor.copy(), np.flatnonzero(np.isinf(floor))
            if len(new) and len(block) > k:
                least[new] = np.partition(score[new], -k, axis=1)[:, -k]
            a, b = np.nonzero((score >= least[:, None]) & (score > -np.inf))
            rows, found = np.concatenate([rows, a]), np.concatenate([found, begin + b])
            scores = np.concatenate([scores, score[a, b]])
            best = np.lexsort((numbers[found], -scores, rows))
            best = best[np.arange(len(best)) - np.searchsorted(rows[best], rows[best]) < k]
            rows, found, scores = rows[best], found[best], scores[best]
            full = np.flatnonzero(np.bincount(rows, minlength=len(group)) == k)
            floor[full] = scores[np.searchsorted(rows, full, "right") - 1]
        results.append((rows + start, order[found], scores))
    return tuple(np.concatenate(part) for part in zip(*results))


def best_new(
    model: ALSModel, owned: DataFrame, users: DataFrame, catalogue: DataFrame, k: int,
    block_users: int = 32_768, block_items: int = 262_144,
) -> DataFrame:
    """The ``k`` best items for each of ``users`` among those not ``owned``.

    Returns ``user_id, product_id, user, item, rating, rank``.  Each block of users
    meets each block of items in a group of its own, which returns at most k rows
    a user.  So a task's memory doesn't grow with the tables, nor do rows meet by
    product, where nearly all could share the few most popular ones.
    """
    user_blocks = max(1, -(-users.count() // block_users))
    item_blocks = max(1, -(-catalogue.count() // block_items))

    def dealt(df: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select(
            F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
            *df.columns,
        ).repartition(blocks * others, "user_block", "item_block").groupBy("user_block", "item_block")

    buyers = (
        owned.repartition(user_blocks, "user")
        .join(users.repartition(user_blocks, "user"), "user")
        .groupBy("user", "user_id")
        .agg(F.collect_list("item").alias("owned"))
        .join(model.userFactors.withColumnRenamed("id", "user"), "user")
    )
    items = catalogue.join(model.itemFactors.withColumnRenamed("id", "item"), "item")
    id_types = [users.schema["user_id"], catalogue.schema["product_id"]]
    schema = StructType(id_types).add("user", "integer").add("item", "integer").add("rating", "float")

    def factors(table: pa.Table) -> np.ndarray:
        return table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            rows, found, ratings = np.empty(0, int), np.empty(0, int), np.empty(0, np.float32)
        else:
            lists = asked["owned"].combine_chunks()
            owners = np.repeat(np.arange(len(asked)), lists.value_lengths().to_numpy())
            rows, found, ratings = best_unowned(
                factors(asked), factors(held), held["item"].to_numpy(), owners, lists.flatten().to_numpy(), k
            )
        asked, held = asked.select(["user_id", "user"]).take(rows), held.select(["product_id", "item"]).take(found)
        columns = [asked["user_id"], held["product_id"], asked["user"], held["item"], pa.array(ratings)]
        return pa.table(columns, names=schema.names)

    found = (
        dealt(buyers, "user", "user_block", user_blocks, "item_block", item_blocks)
        .cogroup(dealt(items, "item", "item_block", item_blocks, "user_block", user_blocks))
        .applyInArrow(score, schema)
    )
    order = [F.desc("rating"), "item"]
    return top_per_group(found.repartition(user_blocks, "user"), ["user"], order, k, keep_rank=True)


def product_recommendations(
    items: DataFrame,
    products: DataFrame,
    k: int = 10,
    before: str | None = None,
    ranks: tuple[int, ...] = (1, 16),
    judges: int = 50_000,
    seed: int = 1,
) -> DataFrame:
    """The ``k`` best products of the catalogue for each buyer that they haven't bought yet.

    Returns ``user_id, rank, product_id, score``, rank 1 first.  A matrix
    factorisation learns from who bought what in how many orders (items created
    before ``before``, or all); cancelled and returned items show interest too.
    With one factor it ranks by popularity, with more it tells tastes apart.  Of
    ``ranks``, the number of factors is taken that finds most of a tenth of the
    purchases held back from it, judged by about ``judges`` buyers.

    Buyers who own nearly the whole catalogue get fewer rows; items without user
    or product don't count.
    """
    checkpoint_root(items.sparkSession)
    if before:
        items = items.filter(F.col("created_at") < F.lit(before).cast("timestamp_ntz"))
    bought = (
        items.filter("user_id is not null")
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .groupBy("user_id", "product_id")
        .agg(F.count_distinct("order_id").cast("float").alias("orders"))
    )
    users, catalogue = _numbered(bought, "user_id", "user"), _numbered(bought, "product_id", "item")
    owned = bought.join(users, "user_id").join(catalogue, "product_id").select("user", "item", "orders").checkpoint()
    purchases = owned.count()
    if not purchases:
        return items.sparkSession.createDataFrame([], RECOMMENDED)
    # The factorisation holds a block of purchases in memory: at most about a million.
    blocks = max(10, purchases // 1_000_000)

    def learn(rows: DataFrame, rank: int) -> ALSModel:
        return ALS(
            rank=rank, maxIter=10, regParam=0.1, alpha=20.0, implicitPrefs=True,
            userCol="user", itemCol="item", ratingCol="orders", seed=seed,
            numUserBlocks=blocks, numItemBlocks=blocks,
        ).fit(rows)

    held_back = F.pmod(F.xxhash64("user", "item"), F.lit(10)) == 0
    asked = users.filter(F.pmod(F.xxhash64("user"), F.lit(max(1, users.count() // judges))) == 0)
    known = owned.filter(~held_back)
    hits = {}
    for rank in ranks if len(ranks) > 1 and not known.isEmpty() else ():
        best = best_new(learn(known, rank), known, asked, catalogue, k, block_users=4096)
        hits[rank] = best.join(owned.filter(held_back), ["user", "item"], "left_semi").count()
    model = learn(owned, max(hits, key=hits.get) if hits else ranks[0])
    best = best_new(model, owned, users, catalogue, k)
    return best.select("user_id", "rank", "product_id", F.col("rating").cast("double").alias("score"))
