"""Approximate queries within their error bounds; models against held-out labels."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from retailkit.jobs import models, rfm, sales, shop
from retailkit.sources.tables import read_table


def _within(approx, exact, key, col):
    a = {tuple(r[k] for k in key): r[col] for r in approx.collect()}
    e = {tuple(r[k] for k in key): r[col] for r in exact.collect()}
    assert a.keys() == e.keys()
    for k, v in e.items():
        if v < 100:
            assert a[k] == v, (k, a[k], v)
        else:
            assert abs(a[k] - v) <= 0.05 * v, (k, a[k], v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_counts(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _within(shop.approx_monthly_activity(spark, tables), shop.monthly_activity(spark, tables),
            ["month_year"], "total_users")
    _within(shop.approx_cohort_activity(spark, tables), shop.cohort_activity(spark, tables),
            ["cohort_date", "index"], "cnt")
    items = read_table(spark, tables, "shop_order_items")
    exact = items.groupBy("product_id").agg(F.countDistinct("user_id").alias("buyers"))
    approx = shop.approx_distinct_buyers_by_product(spark, tables)
    _within(approx, exact, ["product_id"], "buyers")
    ids = items.groupBy("product_id").agg(F.countDistinct("id").alias("items"))
    _within(approx, ids, ["product_id"], "items")


def test_approx_quantity_fences_rank_error(spark, sf01):
    typed = sales.cast_sales_types(spark, sf01)
    q = [float(r.q) for r in typed.select(F.col("quantityordered").cast("double").alias("q"))
         .filter("q is not null").collect()]
    q.sort()
    n = len(q)
    f = sales.approx_quantity_fences(spark, sf01).first()
    for value, p in ((f.q1, 0.25), (f.q3, 0.75)):
        ranks = [i + 1 for i, v in enumerate(q) if v == value]
        assert ranks, value
        assert min(abs(r - p * n) for r in ranks) <= 0.01 * n
    assert f.lower_bound == pytest.approx(f.q1 - 1.5 * (f.q3 - f.q1))


def test_approx_rfm_scores_near_exact_cuts(spark, sf01):
    approx = rfm.approx_rfm_scores(spark, sf01)
    metrics = rfm.rfm_metrics(spark, sf01)
    assert approx.count() == metrics.count()
    assert approx.filter(~F.col("r_score").between(1, 5)).count() == 0
    joined = approx.join(metrics, "customer_id")
    # Equal metrics get equal scores.
    assert joined.groupBy("f").agg(F.countDistinct("f_score").alias("n")).filter("n > 1").count() == 0


def _auc(df, score):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label").evaluate(df)


def test_repeat_purchase_propensity_auc(spark, sf01):
    scored = models.repeat_purchase_propensity(spark, sf01)
    purchases = read_table(spark, sf01, "rfm_purchases")
    labels = purchases.filter(F.col("order_date") >= "2023-10-01").select("customer_id").distinct()
    before = purchases.filter((F.col("order_date") < "2023-10-01") & F.col("customer_id").isNotNull())
    baseline = before.groupBy("customer_id").agg(F.countDistinct("order_id").cast("double").alias("n"))
    df = (scored.join(labels.withColumn("label", F.lit(1.0)), "customer_id", "left")
          .fillna({"label": 0.0}).join(baseline, "customer_id"))
    assert df.filter(~F.col("probability").between(0, 1)).count() == 0
    auc, base = _auc(df, "probability"), _auc(df, "n")
    assert auc >= 0.57 and auc >= base - 0.01, (auc, base)


def test_shop_user_repeat_propensity_auc(spark, sf01):
    scored = models.shop_user_repeat_propensity(spark, sf01)
    orders = read_table(spark, sf01, "shop_orders")
    cut = F.lit("2022-10-01").cast("timestamp_ntz")
    labels = orders.filter(F.col("created_at") >= cut).select("user_id").distinct()
    before = orders.filter((F.col("created_at") < cut) & F.col("user_id").isNotNull())
    baseline = before.groupBy("user_id").agg(F.count("*").cast("double").alias("n"))
    df = (scored.join(labels.withColumn("label", F.lit(1.0)), "user_id", "left")
          .fillna({"label": 0.0}).join(baseline, "user_id"))
    assert scored.count() == baseline.count()
    auc, base = _auc(df, "probability"), _auc(df, "n")
    assert auc > 0.5 and auc >= base - 0.01, (auc, base)


def test_item_return_risk_beats_chance_after_cutoff(spark, sf01):
    scored = models.item_return_risk(spark, sf01)
    items = read_table(spark, sf01, "shop_order_items").dropDuplicates(["id"])
    held_out = items.filter(F.col("created_at") >= F.lit("2022-07-01").cast("timestamp_ntz")).select(
        "id", (F.col("status") == "returned").cast("double").alias("label")
    )
    df = scored.join(held_out, "id")
    assert scored.count() == items.count()
    assert _auc(df, "probability") > 0.5


def test_kmeans_clusters_every_customer(spark, sf01):
    clusters = models.rfm_kmeans_clusters(spark, sf01)
    assert clusters.count() == rfm.rfm_metrics(spark, sf01).count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} == {0, 1, 2, 3}


def test_product_demand_is_not_negative(spark, sf01):
    demand = models.product_demand_forecast(spark, sf01)
    assert demand.filter("forecast_units < 0 or to_order < 0").count() == 0


def test_revenue_forecast_continues_trend_and_season(spark):
    from retailkit.plans.models import monthly_revenue_forecast

    def value(month):  # months since January 2020; every December sells half as much again
        return (1000 + 10 * month) * (1.5 if month % 12 == 11 else 1.0)

    months = spark.range(36).select(
        F.col("id").alias("order_id"), F.lit(1).alias("num_of_item"),
        F.add_months(F.lit("2020-01-15").cast("date"), F.col("id").cast("int")).cast("timestamp_ntz").alias("created_at"),
    )
    items = spark.createDataFrame([(m, value(m)) for m in range(36)], "order_id long, sale_price double")
    found = {(r.year, r.month): r.tpv_forecast for r in monthly_revenue_forecast(months, items, 12).collect()}
    assert found.keys() == {(2023, m) for m in range(1, 13)}
    for (_, month), forecast in found.items():
        assert forecast == pytest.approx(value(35 + month), rel=0.05), month


def test_lifetime_value_against_held_out_spend(spark, data_root):
    from retailkit.plans.models import customer_lifetime_value_forecast

    tables = os.path.join(data_root, "sf0.1")
    customers, purchases = (read_table(spark, tables, t) for t in ("rfm_customers", "rfm_purchases"))
    cut = F.lit("2023-01-01").cast("date")
    spent = purchases.filter(F.col("order_date") >= cut).groupBy("customer_id").agg(
        F.sum("sales").cast("double").alias("spent")
    )
    forecast = customer_lifetime_value_forecast(
        customers, purchases.filter(F.col("order_date") < cut), as_of="2023-01-01"
    )
    ranked = forecast.join(spent, "customer_id", "left").fillna({"spent": 0.0}).toPandas()
    total = ranked.expected_spend.sum() / ranked.spent.sum()
    best = ranked.nlargest(len(ranked) // 5, "expected_spend").spent.mean() / ranked.spent.mean()
    assert 0.75 < total < 1.33 and best > 1.5, (total, best)


def test_buyer_history_knows_only_earlier_months(spark):
    from retailkit.plans.models import buyer_history

    sold = spark.sql("""
        select user_id, cast(sold as timestamp_ntz) created_at, cast(back as timestamp_ntz) returned_at,
               if(back is null, 0D, 1D) label
        from values (1, '2022-01-05', '2022-03-02'), (1, '2022-02-05', null), (1, '2022-03-05', null),
                    (1, '2022-04-05', '2022-09-01'), (1, '2022-10-05', null), (null, '2022-01-05', null)
             as t(user_id, sold, back)""")
    found = {
        r["sold_month"].month: (r["known_items"], r["known_returns"])
        for r in buyer_history(sold, "2022-07-01").collect()
    }
    # The January item came back in March, so April is the first month that knows of it;
    # the return of September lies after the cutoff.
    assert found == {1: (0, 0), 2: (1, 0), 3: (2, 0), 4: (3, 1), 9: (4, 1), 10: (4, 1)}
