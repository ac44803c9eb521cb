"""Segment periods: complete, and equal to the scores of a single day."""

import datetime as dt
from itertools import product

from pyspark.sql import Window
from pyspark.sql import functions as F

from retailkit.operators.ranking import grouped_ntile
from retailkit.plans import rfm
from retailkit.sources.tables import read_tables


def test_ntile_of_each_group(spark):
    rows = spark.range(1000).select(
        F.when(F.col("id") % 5 < 3, F.lit("large")).when(F.col("id") < 12, F.lit("few")).alias("g"),
        (F.col("id") * 37 % 11).alias("v"), "id",
    )
    order = [F.col("v").desc(), F.col("id").asc()]
    expected = rows.withColumn("t", F.ntile(7).over(Window.partitionBy("g").orderBy(*order)))
    found = grouped_ntile(rows, 7, "g", order, "t")
    assert sorted(found.select("id", "t").collect()) == sorted(expected.select("id", "t").collect())


def test_ntile_by_places_moves_no_rows(spark):
    # No group uses all places, and one has fewer rows than buckets.
    rows = spark.range(4000).select(
        F.when(F.col("id") % 4 < 2, F.col("id") % 4).when(F.col("id") < 12, 2).alias("g"),
        (F.col("id") * 37 % 4001).alias("a"), (F.col("id") * 91 % 4001).alias("b"), "id",
    )
    tiles = {f"t{c}": F.ntile(7).over(Window.partitionBy("g").orderBy(c)) for c in "ab"}
    expected = rows.withColumns(tiles).select("id", *tiles).collect()
    for blocks in (1, 10, 1000):
        found = grouped_ntile(rows, 7, "g", {"ta": "a", "tb": "b"}, blocks=blocks)
        assert sorted(found.select("id", *tiles).collect()) == sorted(expected)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "partitioning(" not in plan


def test_each_month_has_the_scores_of_its_day(spark):
    def day(month, number=1):
        return dt.date(2021, month, number)

    # Made up for the test: a repeated line, an order over two months, an unknown customer, and
    # lines without customer, order, date or sales.
    lines = [
        (1, 1, 1, day(1, 5), 10), (1, 1, 1, day(1, 5), 10), (1, 2, 1, day(2, 3), 5), (2, 1, 2, day(1, 5), 10),
        (3, 1, 3, day(1, 9), None), (4, 1, 4, day(2, 1), 70), (None, 1, 4, day(3, 1), 1), (5, 1, None, day(1, 2), 9),
        (6, 1, 99, day(1, 2), 9), (7, 1, 2, None, 9), (8, 1, 5, day(3, 31), -4), (9, 1, 2, day(3, 2), 80),
        (10, 1, 6, day(1, 31), 0),
    ]
    purchases = spark.createDataFrame(
        lines, "order_id long, line_number int, customer_id long, order_date date, sales int"
    ).withColumn("sales", F.col("sales").cast("decimal(18,2)"))
    customers = spark.createDataFrame(
        [(c, None, "x") for c in [*range(1, 8), None]], "customer_id long, customer_name string, country string"
    )
    named = [(c, f"is {c}") for c in map("".join, product("12", repeat=3)) if c != "121"]
    codes = spark.createDataFrame(named, "scores string, segment string")
    periods = rfm.rfm_segment_history(customers, purchases, codes, n=2).collect()
    for taken in (day(2), day(3), day(4)):
        known = purchases.filter(F.col("order_date") < F.lit(taken))
        scored = rfm.rfm_customer_segments(customers, known, codes, taken.isoformat(), n=2)
        held = {
            p.customer_id: p.segment for p in periods
            if p.valid_from <= taken and (p.valid_to is None or taken < p.valid_to)
        }
        assert held == {r.customer_id: r.segment for r in scored.collect()}


def test_periods_leave_no_gap_and_end_with_the_segments_of_today(spark, sf01):
    tables = read_tables(spark, sf01, "rfm_customers", "rfm_purchases", "segment_codes")
    periods = {}
    for row in rfm.rfm_segment_history(*tables).collect():
        periods.setdefault(row.customer_id, []).append((row.valid_from, row.valid_to, row.segment))
    for held in periods.values():
        held.sort()
        for (_, ends, segment), (starts, _, following) in zip(held, held[1:]):
            assert ends == starts and segment != following
    today = {r.customer_id: r.segment for r in rfm.rfm_customer_segments(*tables, as_of="2024-01-01").collect()}
    assert {c: held[-1][1:] for c, held in periods.items()} == {c: (None, s) for c, s in today.items()}


def test_no_purchases_no_periods(spark, sf01):
    customers, purchases, codes = read_tables(spark, sf01, "rfm_customers", "rfm_purchases", "segment_codes")
    assert rfm.rfm_segment_history(customers, purchases.limit(0), codes).count() == 0
